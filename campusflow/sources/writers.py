"""Report sinks: delimited text, JSON Lines, Parquet and XML, written as part files.

Outputs never overwrite an existing folder: a job writes to a new folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

FORMATS = ("csv", "json", "parquet", "xml")


def write_report(df: DataFrame, path: str, fmt: str = "csv", partition_by: list[str] | None = None) -> str:
    """Export rows: CSV with a header, comma and double-quote quoting; JSON Lines; Parquet."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).option("sep", ",").option("quote", '"').option("escape", '"').csv(path)
    elif fmt == "json":
        writer.json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        writer.option("rootTag", "results").option("rowTag", "result").xml(path)
    return path


def write_grades_xml(df: DataFrame, path: str) -> str:
    """results/result/{student, assignment, score}; text is escaped by the XML writer."""
    return write_report(df.select("student", "assignment", "score"), path, "xml")
