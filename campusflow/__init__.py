"""campusflow: learning-platform analytics as Spark DataFrame and Structured Streaming jobs.

Subpackages:
  sources    table schemas, readers and writers (CSV, XML, Parquet, JSON)
  functions  column-level helpers built from native Spark expressions
  operators  reusable DataFrame operators (filters, joins, aggregates, windows, audits)
  plans      named jobs over a folder of tables: each takes (spark, base_dir)
  streaming  Structured Streaming jobs over the event log
"""

__version__ = "0.1.0"
