"""arledger: accounts-receivable data jobs on Apache Spark.

The package loads JSON feed files from a stage into staging tables, keeps
per-feed file manifests and a pipeline audit log, and rates customers by how
punctually they pay.  Every job is a DataFrame plan: reads and writes sit at
the edges, and the work in between is left to Catalyst and the executors.

Layout:

- ``sources``   reading tables and the file stage, writing sinks
- ``functions`` column expressions shared by the jobs (lateness, buckets, ...)
- ``operators`` DataFrame -> DataFrame building blocks, one module per domain
- ``plans``     end-to-end jobs that chain operators with their reads/writes
- ``streaming`` Structured Streaming versions of the recurring jobs
"""

__all__ = ["feeds", "schemas", "session"]
