"""Jobs: read a folder of tables (or a stage), run operators, write or return results."""
