"""Table and file-stage sources, and the sinks jobs write to."""
