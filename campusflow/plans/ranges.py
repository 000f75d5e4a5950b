"""Time splitting: the ranges over which indicators are computed and predictions made.

Each analysable is a course with a start and an end (epoch seconds). Ranges are rows
(courseid, range_index, range_start, range_end, predict_time), produced by exploding a
per-course ``sequence`` — no driver loop and no cross join. Calendar months are added
on UTC dates (clamped to the month's last day) so the session time zone never matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.plans.grades import NOW
from campusflow.sources.tables import load

MAX_TIME = 9223372036854775807
RANGE_COLUMNS = ["courseid", "range_index", "range_start", "range_end", "predict_time"]

# Fixed periods in seconds; "month" is a calendar month.
PERIODS = {"3 days": 3 * 86400, "1 week": 7 * 86400, "2 weeks": 14 * 86400, "1 month": None}


def _courses(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "courses", ["courseid", "startdate", "enddate"])


def add_months_seconds(seconds: Column, months: Column) -> Column:
    """Epoch seconds plus whole calendar months in UTC, clamped to the month's last day."""
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    return F.unix_date(F.add_months(day, months)).cast("long") * 86400 + F.pmod(seconds, F.lit(86400))


def _range_end(n: int) -> Column:
    """End of accumulative range i: start + floor((end - start) / n * (i + 1)); the last is exact."""
    span = (F.col("enddate") - F.col("startdate")).cast("double")
    step = F.floor(span / F.lit(float(n)) * (F.col("i") + 1)).cast("long")
    return F.when(F.col("i") == n - 1, F.col("enddate")).otherwise(F.col("startdate") + step)


def accumulative_ranges_of(courses: DataFrame, n: int = 4) -> DataFrame:
    """n ranges that share the course start; range i ends at the (i+1)-th n-th of the duration."""
    if n not in (4, 10):
        raise ValueError("n must be 4 (quarters) or 10 (deciles)")
    valid = courses.where((F.col("startdate") > 0) & (F.col("enddate") > F.col("startdate")))
    exploded = valid.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return exploded.select("courseid", F.col("i").cast("int").alias("range_index"),
                           F.col("startdate").alias("range_start"), _range_end(n).alias("range_end"),
                           _range_end(n).alias("predict_time"))


def ranges_accumulative(spark: SparkSession, base_dir: str, n: int = 4) -> DataFrame:
    """n ranges per course that share the course start (quarters or deciles)."""
    return accumulative_ranges_of(_courses(spark, base_dir), n)


RANGES_ACCUMULATIVE_SQL = """
SELECT courseid, CAST(i AS INTEGER) AS range_index, startdate AS range_start,
       CASE WHEN i = 3 THEN enddate ELSE startdate + CAST(floor((enddate - startdate) / 4.0 * (i + 1)) AS BIGINT) END
         AS range_end,
       CASE WHEN i = 3 THEN enddate ELSE startdate + CAST(floor((enddate - startdate) / 4.0 * (i + 1)) AS BIGINT) END
         AS predict_time
FROM courses, range(0, 4) t(i) WHERE startdate > 0 AND enddate > startdate
"""


def equal_ranges_of(courses: DataFrame, n: int = 4) -> DataFrame:
    """Consecutive ranges with the accumulative ends: range i starts where range i-1 ended."""
    if n not in (4, 10):
        raise ValueError("n must be 4 (quarters) or 10 (deciles)")
    valid = courses.where((F.col("startdate") > 0) & (F.col("enddate") > F.col("startdate")))
    exploded = valid.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    prev_end = F.when(F.col("i") == 0, F.col("startdate")).otherwise(
        F.col("startdate") + F.floor((F.col("enddate") - F.col("startdate")).cast("double")
                                     / F.lit(float(n)) * F.col("i")).cast("long"))
    return exploded.select("courseid", F.col("i").cast("int").alias("range_index"), prev_end.alias("range_start"),
                           _range_end(n).alias("range_end"), _range_end(n).alias("predict_time"))


def ranges_equal(spark: SparkSession, base_dir: str, n: int = 4) -> DataFrame:
    """n consecutive ranges per course (quarters or deciles)."""
    return equal_ranges_of(_courses(spark, base_dir), n)


RANGES_EQUAL_SQL = """
SELECT courseid, CAST(i AS INTEGER) AS range_index,
       CASE WHEN i = 0 THEN startdate ELSE startdate + CAST(floor((enddate - startdate) / 4.0 * i) AS BIGINT) END
         AS range_start,
       CASE WHEN i = 3 THEN enddate ELSE startdate + CAST(floor((enddate - startdate) / 4.0 * (i + 1)) AS BIGINT) END
         AS range_end,
       CASE WHEN i = 3 THEN enddate ELSE startdate + CAST(floor((enddate - startdate) / 4.0 * (i + 1)) AS BIGINT) END
         AS predict_time
FROM courses, range(0, 4) t(i) WHERE startdate > 0 AND enddate > startdate
"""


def single_range_of(courses: DataFrame, bounded: bool = True) -> DataFrame:
    """One range per course: its own dates (bounded) or everything (unbounded); always ready."""
    if bounded:
        rows = courses.where((F.col("startdate") != 0) & (F.col("enddate") != 0))
        return rows.select("courseid", F.col("startdate").alias("range_start"),
                           F.col("enddate").alias("range_end"), F.lit(0).cast("long").alias("predict_time"))
    return courses.select("courseid", F.lit(0).cast("long").alias("range_start"),
                          F.lit(MAX_TIME).cast("long").alias("range_end"), F.lit(0).cast("long").alias("predict_time"))


def ranges_single(spark: SparkSession, base_dir: str, bounded: bool = True) -> DataFrame:
    """One range per course: its own dates, or unbounded; always ready to predict."""
    return single_range_of(_courses(spark, base_dir), bounded)


def periodic_ranges_of(courses: DataFrame, period: str = "1 week", direction: str = "past",
                       now: int = NOW) -> DataFrame:
    """Rolling ranges: ticks t_i = start + i * period up to min(now, end).

    Past ranges are [t_i - period, t_i) for i >= 1; upcoming ones [t_i, t_i + period) for i >= 0.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {sorted(PERIODS)}")
    if direction not in ("past", "upcoming"):
        raise ValueError("direction must be past or upcoming")
    seconds = PERIODS[period]
    rows = courses.where(F.col("startdate") > 0)
    stop = F.when(F.col("enddate") > 0, F.least(F.col("enddate"), F.lit(now))).otherwise(F.lit(now))
    rows = rows.withColumn("stop", stop).where(F.col("stop") >= F.col("startdate"))
    if seconds is not None:
        count = F.floor((F.col("stop") - F.col("startdate")) / seconds).cast("int")
        ticks = rows.withColumn("i", F.explode(F.sequence(F.lit(0), count)))
        t = F.col("startdate") + F.col("i").cast("long") * seconds
        before, after = t - seconds, t + seconds
    else:
        months = F.ceil(F.months_between(F.date_from_unix_date(F.floor(F.col("stop") / 86400).cast("int")),
                                         F.date_from_unix_date(F.floor(F.col("startdate") / 86400).cast("int"))))
        ticks = rows.withColumn("i", F.explode(F.sequence(F.lit(0), months.cast("int") + 1)))
        t = add_months_seconds(F.col("startdate"), F.col("i"))
        before, after = add_months_seconds(t, F.lit(-1)), add_months_seconds(t, F.lit(1))
    ticks = ticks.withColumn("t", t).where(F.col("t") <= F.col("stop"))
    if direction == "past":
        out = ticks.where(F.col("i") >= 1).select("courseid", "i", before.alias("range_start"),
                                                  F.col("t").alias("range_end"), F.col("t").alias("predict_time"))
    else:
        out = ticks.select("courseid", "i", F.col("t").alias("range_start"), after.alias("range_end"),
                           F.col("t").alias("predict_time"))
    return out.select("courseid", F.col("i").cast("int").alias("range_index"), "range_start", "range_end",
                      "predict_time")


def ranges_periodic(spark: SparkSession, base_dir: str, period: str = "1 week", direction: str = "past",
                    now: int = NOW) -> DataFrame:
    """Rolling past or upcoming ranges of a fixed period per course, up to now."""
    return periodic_ranges_of(_courses(spark, base_dir), period, direction, now)


RANGES_PERIODIC_SQL = f"""
WITH c AS (SELECT courseid, startdate, CASE WHEN enddate > 0 THEN least(enddate, {NOW}) ELSE {NOW} END stop
           FROM courses WHERE startdate > 0)
SELECT courseid, CAST(i AS INTEGER) AS range_index, startdate + i * 604800 - 604800 AS range_start,
       startdate + i * 604800 AS range_end, startdate + i * 604800 AS predict_time
FROM c, range(1, 10000) t(i) WHERE startdate + i * 604800 <= stop
"""


def after_start_range_of(courses: DataFrame, wait: str = "week") -> DataFrame:
    """One early-warning range: [start, start + one week or one calendar month)."""
    if wait not in ("week", "month"):
        raise ValueError("wait must be week or month")
    rows = courses.where(F.col("startdate") > 0)
    end = (F.col("startdate") + 604800) if wait == "week" else add_months_seconds(F.col("startdate"), F.lit(1))
    return rows.select("courseid", F.col("startdate").alias("range_start"), end.alias("range_end"),
                       end.alias("predict_time"))


def range_after_start(spark: SparkSession, base_dir: str, wait: str = "week") -> DataFrame:
    """One early-warning range per course: the first week or calendar month after the start."""
    return after_start_range_of(_courses(spark, base_dir), wait)
