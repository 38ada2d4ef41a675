"""runlog: command-run history and build-log analytics on Apache Spark.

The store holds shell and CI command runs (starts, ends, sessions), the
output they captured (deduplicated by content hash) and the diagnostics
parsed from that output.  Every job is a plain function from DataFrames to
DataFrames, so Catalyst plans, prunes and pushes down the whole query.

Sub-packages:

* ``runlog.sources``   - reading and writing tables and stores (Parquet).
* ``runlog.functions`` - column expressions: globs, redaction, text, metadata.
* ``runlog.operators`` - DataFrame jobs: runs, outputs, diagnostics, reports,
  ingest, maintenance, staging and sync.
* ``runlog.plans``     - the named reports, each a function ``(spark, path)``.
* ``runlog.streaming`` - Structured Streaming jobs.
"""

__version__ = "0.1.0"
