"""Saved custom reports: a spec of columns, joins, filters and aggregates run as one DataFrame plan.

A spec names a base table, joins (each applied once, in first-seen order, however often it
is requested), filters and output columns as Spark SQL expressions, and aggregates. Rows
are grouped by the non-aggregated columns. Spark's own parser and optimizer handle the
expressions, so filters reach the Parquet scans and only used columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.sources.tables import load

AGGREGATES = {
    "count": lambda c: F.count(c),
    "countdistinct": lambda c: F.count_distinct(c),
    "sum": lambda c: F.sum(c),
    "avg": lambda c: F.avg(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
}

# A sample saved report: live students and teachers per course and role, and when
# the latest of them was created.
ENROLMENTS_BY_COURSE = {
    "base": "enrolments",
    "joins": [("courses", "courseid"), ("learners", "userid"), ("courses", "courseid")],
    "filters": ["NOT learners.deleted", "enrolments.status = 0"],
    "columns": [("course", "courses.shortname"), ("role", "enrolments.role")],
    "aggregates": [("users", "countdistinct", "enrolments.userid"),
                   ("latest_user_created", "max", "learners.timecreated")],
    "order": ["course", "role"],
}


def run_report(tables: dict[str, DataFrame], spec: dict) -> DataFrame:
    base = spec["base"]
    df = tables[base].alias(base)
    seen = {base}
    for name, key in spec.get("joins", []):
        if name in seen:
            continue
        seen.add(name)
        df = df.join(tables[name].alias(name), F.col(f"{base}.{key}") == F.col(f"{name}.{key}"),
                     spec.get("join_type", "inner"))
    for cond in spec.get("filters", []):
        df = df.where(F.expr(cond))
    cols = [F.expr(expr).alias(alias) for alias, expr in spec.get("columns", [])]
    aggs = [AGGREGATES[fn](F.expr(expr)).alias(alias) for alias, fn, expr in spec.get("aggregates", [])]
    out = df.groupBy(*cols).agg(*aggs) if aggs else df.select(*cols)
    order = spec.get("order")
    return out.orderBy(*order) if order else out


def custom_report(spark: SparkSession, base_dir: str, spec: dict | None = None) -> DataFrame:
    """Run a saved report over the learner, enrolment and course tables."""
    tables = {name: load(spark, base_dir, name) for name in ("learners", "enrolments", "courses")}
    return run_report(tables, spec or ENROLMENTS_BY_COURSE)


CUSTOM_REPORT_SQL = """
SELECT c.shortname AS course, e.role AS role, count(DISTINCT e.userid) AS users,
       max(l.timecreated) AS latest_user_created
FROM enrolments e JOIN courses c ON e.courseid = c.courseid JOIN learners l ON e.userid = l.userid
WHERE NOT l.deleted AND e.status = 0 GROUP BY ALL
"""


def prioritize_fields(contents: DataFrame, by: list[str]) -> DataFrame:
    """Position of each field within its record: required first, then higher priority, then
    original position. A record's fields are few, so the window per record stays small."""
    from pyspark.sql import Window

    w = Window.partitionBy(*by).orderBy(F.desc("required"), F.desc("priority"), F.asc("position"))
    return contents.withColumn("rank", F.row_number().over(w))
