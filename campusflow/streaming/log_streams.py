"""Structured Streaming jobs over the event log.

Every job reads the log with its declared schema through ``spark.readStream`` and is
restartable from the checkpoint kept in its output folder. Two sink patterns are used:

* **Id-keyed append** (ingest, live tail): each micro-batch is de-duplicated on ``id`` and
  anti-joined with the ids already in the output (only the output partitions the batch
  touches are read), then appended. A replayed batch therefore writes nothing twice, and
  no per-id state is held by the stream, however long it runs.
* **Days kept current** (online users, presence spells, monitor alerts, statistics refresh): each
  micro-batch adds its new rows to a table by day, then summarises the days it touches anew. Rows that
  arrive late, by however much, change the day they belong to; a replayed batch changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campusflow.session import new_work_dir
from campusflow.sources.tables import load, schema_of, table_path

NOW = 1769904000
ONLINE_SECONDS = 300
VALID_CRUD = ["c", "r", "u", "d"]
VALID_EDULEVEL = [0, 1, 2]
VALID_CONTEXTLEVEL = [10, 30, 40, 50, 70, 80]
QUIZ_ATTEMPT_EVENT = "\\mod_quiz\\event\\attempt_"


# ---------------------------------------------------------------- sources and sinks

def read_log_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored log as a stream of rows with the declared schema.

    A folder of Parquet files is read as it grows; a single Parquet file is picked out of
    its folder by name.
    """
    path = table_path(base_dir, "logstore")
    reader = spark.readStream.schema(schema_of("logstore"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def with_event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", F.timestamp_seconds("timecreated"))


def run_available(df: DataFrame, checkpoint: str, batch_fn=None, mode: str = "append", sink_path: str | None = None,
                  partition_by: list[str] | None = None) -> StreamingQuery:
    """Process everything available now, then stop; a later call resumes from the checkpoint."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if batch_fn is not None:
        query = writer.foreachBatch(batch_fn).start()
    else:
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        query = writer.format("parquet").start(sink_path)
    query.awaitTermination()
    return query


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or none written yet
            raise
        return False


def new_rows(batch: DataFrame, path: str, keys: list[str], partition_col: str | None = None) -> DataFrame:
    """The rows of ``batch``, one for each value of ``keys``, whose keys are not yet in the table at ``path``.

    Equal copies share their partition value, so only the partitions this batch touches are
    read back (the filter reaches the folder listing as partition pruning).
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(keys)
    if _exists(spark, path):
        existing = spark.read.parquet(path)
        if partition_col is not None:
            touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
            existing = existing.where(F.col(partition_col).isin(touched))
        fresh = fresh.join(existing.select(*keys), keys, "left_anti")
    if partition_col is not None:
        # Rebalancing brings the rows of a partition value together, so a batch writes few files, and splits
        # a value with many rows by size. Unlike range partitioning, it takes no sample, for which
        # Spark would compute the new rows twice.
        fresh = fresh.hint("rebalance", partition_col)
    return fresh


def append_new_ids(batch: DataFrame, path: str, keys: list[str], partition_col: str | None = None) -> None:
    """Append the rows of ``batch`` whose keys are not yet in the table at ``path``."""
    writer = new_rows(batch, path, keys, partition_col).write.mode("append")
    if partition_col is not None:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def keep_days(rows: DataFrame, out_dir: str, keys: list[str], summary: Callable[[DataFrame], DataFrame],
              schema: str) -> DataFrame:
    """Run the stream ``rows`` and return ``summary`` of all days delivered so far, with the columns of ``schema``.

    ``rows`` and its summary both carry a ``log_date``; rows with equal ``keys`` count once. The days are
    taken from the whole batch, not from its new rows, so a batch that failed half-way is made good when replayed.
    """
    spark, table, days = rows.sparkSession, f"{out_dir}/rows", f"{out_dir}/days"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("log_date").isNotNull()).persist()
        try:
            touched = [r[0] for r in batch.select("log_date").distinct().collect()]
            if touched:
                append_new_ids(batch, table, keys, "log_date")
                stored = batch.sparkSession.read.parquet(table).where(F.col("log_date").isin(touched))
                (summary(stored).repartitionByRange("log_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("log_date").parquet(days))
        finally:
            batch.unpersist()

    run_available(rows, f"{out_dir}/_checkpoint", write)
    found = spark.read.parquet(days) if _exists(spark, days) else spark.createDataFrame([], schema)
    return found.select(*[c.split()[0] for c in schema.split(",")])


# ---------------------------------------------------------------- log ingest

def validation_reason(df: DataFrame) -> Column:
    """Why a log row is rejected (null when it is valid); the first failing rule is named."""
    def blank(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")
    return (F.when(blank("eventname"), "missing eventname")
            .when(blank("component"), "missing component")
            .when(blank("action"), "missing action")
            .when(blank("target"), "missing target")
            .when(~F.coalesce(F.col("crud").isin(VALID_CRUD), F.lit(False)), "invalid crud")
            .when(~F.coalesce(F.col("edulevel").isin(VALID_EDULEVEL), F.lit(False)), "invalid edulevel")
            .when(~F.coalesce(F.col("contextlevel").isin(VALID_CONTEXTLEVEL), F.lit(False)), "invalid contextlevel")
            .when(~F.coalesce(F.col("timecreated") > 0, F.lit(False)), "invalid timecreated"))


def log_date(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def ingest_batch_writer(table: str, quarantine: str):
    """foreachBatch function of the ingest stream: quarantine bad rows, append new valid ids."""

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("reject_reason", validation_reason(batch)).persist()
        try:
            (checked.where(F.col("reject_reason").isNotNull())
             .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}"))
            valid = (checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
                     .withColumn("log_date", log_date(F.col("timecreated"))))
            append_new_ids(valid, table, ["id"], "log_date")
        finally:
            checked.unpersist()

    return write


def stream_log_ingest(spark: SparkSession, base_dir: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> dict[str, str]:
    """Ingest the log stream into ``out_dir``/log (by log_date) and ``out_dir``/quarantine."""
    paths = {"table": f"{out_dir}/log", "quarantine": f"{out_dir}/quarantine",
             "checkpoint": f"{out_dir}/_checkpoint"}
    run_available(read_log_stream(spark, base_dir, max_files_per_trigger), paths["checkpoint"],
                  ingest_batch_writer(paths["table"], paths["quarantine"]))
    return paths


def log_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated, de-duplicated log rows (one per id) with their UTC log_date."""
    out = out_dir or new_work_dir(spark, "log-ingest")
    paths = stream_log_ingest(spark, base_dir, out)
    cols = [f.name for f in schema_of("logstore").fields] + ["log_date"]
    if not _exists(spark, paths["table"]):
        return spark.createDataFrame([], schema_of("logstore").add("log_date", "date"))
    return spark.read.parquet(paths["table"]).select(*cols)


def quarantined_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine")


# ---------------------------------------------------------------- live tail

TAIL_COLUMNS = ["id", "timecreated", "courseid", "userid", "relateduserid", "eventname", "contextinstanceid",
                "origin", "ip"]


def live_log_rows(df: DataFrame, course: int | None, since: int) -> DataFrame:
    rows = df.where(F.col("timecreated") >= since)
    if course is not None:
        rows = rows.where(F.col("courseid") == course)
    return rows.select(*TAIL_COLUMNS)


def live_log_tail(spark: SparkSession, base_dir: str, course: int | None = None, since: int | None = None,
                  now: int = NOW, out_dir: str | None = None) -> DataFrame:
    """Events of a course (or the site) from a cursor time; no upper bound, so late rows count.

    The stream's checkpoint is the cursor: rerunning with the same ``out_dir`` continues after
    the last file read. Without a cursor the tail starts one hour before ``now``.
    """
    start = now - 3600 if since is None else since
    out = out_dir or new_work_dir(spark, "live-log")
    table = f"{out}/rows"

    def write(batch: DataFrame, batch_id: int) -> None:
        append_new_ids(batch.withColumn("log_date", log_date(F.col("timecreated"))), table, ["id"], "log_date")

    run_available(live_log_rows(read_log_stream(spark, base_dir), course, start), f"{out}/_checkpoint", write)
    if not _exists(spark, table):
        return load(spark, base_dir, "logstore", TAIL_COLUMNS).limit(0)
    return spark.read.parquet(table).select(*TAIL_COLUMNS)


# ---------------------------------------------------------------- online users

def _online_span(idle_seconds: int) -> tuple[Column, Column]:
    """The first and the last of the minutes M with t - 60 < M < t + idle, for an event at t."""
    t = F.col("timecreated")
    return F.floor(t / 60) * 60, F.floor((t + idle_seconds - 1) / 60) * 60


def online_minutes(df: DataFrame, idle_seconds: int = ONLINE_SECONDS, day: str | None = None) -> DataFrame:
    """(minute, userid) for every UTC minute M with an event in (M - idle, M + 60) of a signed-in user.

    Events close together give the same pair again, unless ``day`` names a column to go by: then
    each pair comes once for each value of that column, which is kept.
    """
    first, last = _online_span(idle_seconds)
    keep = ["userid"] if day is None else ["userid", day]
    if day is not None:
        # only the minutes after those of the user's event before
        first = F.greatest(first, F.lag(last + 60).over(Window.partitionBy(*keep).orderBy("timecreated")))
    return (df.where(F.col("userid") > 1)
            .select(*keep, first.alias("first"), last.alias("last")).where("first <= last")
            .select(*keep, F.explode(F.sequence("first", "last", F.lit(60).cast("bigint"))).alias("m"))
            .select(F.timestamp_seconds("m").alias("minute"), *keep))


def online_users_of(df: DataFrame, idle_seconds: int = ONLINE_SECONDS) -> DataFrame:
    """Batch form: distinct signed-in users online in each minute."""
    return (online_minutes(df, idle_seconds).groupBy("minute")
            .agg(F.count_distinct("userid").alias("online_users")))


def online_users(spark: SparkSession, base_dir: str, idle_seconds: int = ONLINE_SECONDS,
                 out_dir: str | None = None) -> DataFrame:
    """Users online per minute, kept current by a stream; late events change the minutes they fall into.

    The stream keeps events, not the minutes that follow from them, with every day that their minutes lie in.
    Of a user's events with the same minutes it keeps one.
    """
    first, last = _online_span(idle_seconds)
    day = lambda seconds: F.floor(seconds / 86400).cast("int")
    events = (read_log_stream(spark, base_dir).where(F.col("userid") > 1)
              # the earliest time with the same minutes
              .select("userid", F.greatest(first, last - idle_seconds + 1).alias("timecreated"),
                      F.explode(F.sequence(day(first), day(last))).alias("day"))
              .select("userid", "timecreated", F.date_from_unix_date("day").alias("log_date")))

    def counts(rows: DataFrame) -> DataFrame:
        return (online_minutes(rows, idle_seconds, "log_date")
                .where(log_date(F.unix_seconds("minute")) == F.col("log_date"))
                .groupBy("log_date", "minute").agg(F.count("*").alias("online_users")))

    # a folder of its own, as earlier versions kept minutes in out_dir itself
    return keep_days(events, f"{out_dir or new_work_dir(spark, 'online-users')}/events", ["log_date", "userid", "timecreated"],
                     counts, "minute timestamp, online_users bigint")


# ---------------------------------------------------------------- presence spells

def joined_spells(parts: DataFrame, keys: list[str], idle_seconds: int) -> DataFrame:
    """Join stretches of presence (``first``, ``last``, ``events``) that lie less than ``idle_seconds`` apart."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    apart = F.coalesce(F.col("first") - F.lag("last").over(order) >= idle_seconds, F.lit(True))
    return (parts.withColumn("apart", apart.cast("int")).withColumn("spell", F.sum("apart").over(order))
            .groupBy(*keys, "spell").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"))
            .drop("spell"))


def _stretches(events: DataFrame) -> DataFrame:
    """Each event as a stretch of presence of its own."""
    return events.withColumns({"first": F.col("timecreated"), "last": F.col("timecreated"), "events": F.lit(1).cast("bigint")})


def _spells(parts: DataFrame, idle_seconds: int) -> DataFrame:
    return joined_spells(parts, ["userid"], idle_seconds).select(
        "userid", F.col("first").alias("spell_start"), (F.col("last") + idle_seconds).alias("spell_end"), "events")


def presence_spells_of(df: DataFrame, idle_seconds: int = ONLINE_SECONDS) -> DataFrame:
    """Batch form: a spell ends ``idle_seconds`` after its last event; a gap of that much starts a new one."""
    return _spells(_stretches(df.where(F.col("userid") > 1).dropDuplicates(["id"])), idle_seconds)


def presence_spells(spark: SparkSession, base_dir: str, idle_seconds: int = ONLINE_SECONDS,
                    out_dir: str | None = None) -> DataFrame:
    """Spells of continuous presence per user, kept current by a stream.

    The stream keeps each user's spells within a day; late events, however old, change the day that they
    belong to and may join two spells. Spells that go on past midnight are put together from these few rows.
    Give the ``out_dir`` of earlier runs to add what has arrived since.
    """
    events = (read_log_stream(spark, base_dir).where(F.col("userid") > 1)
              .select("id", "userid", "timecreated", log_date(F.col("timecreated")).alias("log_date")))
    days = keep_days(events, out_dir or new_work_dir(spark, "presence-spells"), ["id"],
                     lambda rows: joined_spells(_stretches(rows), ["log_date", "userid"], idle_seconds),
                     "userid bigint, first bigint, last bigint, events bigint")
    return _spells(days, idle_seconds)


# ---------------------------------------------------------------- monitor alerts

SUBSCRIPTION_SCHEMA = "subscriptionid bigint, courseid bigint, eventname string, n int, window_seconds int"
def subscriptions_frame(spark: SparkSession, subscriptions) -> DataFrame:
    """Subscriptions as rows (subscriptionid, courseid or None for any, eventname, n, window_seconds)."""
    if isinstance(subscriptions, DataFrame):
        return subscriptions.select(*[c.strip().split(" ")[0] for c in SUBSCRIPTION_SCHEMA.split(",")])
    return spark.createDataFrame(list(subscriptions), SUBSCRIPTION_SCHEMA)


def _matched_events(log: DataFrame, subs: DataFrame) -> DataFrame:
    """Log rows paired with each subscription whose event name and course they match."""
    s = subs.select("subscriptionid", F.col("courseid").alias("sub_course"), F.col("eventname").alias("sub_event"),
                    "window_seconds")
    cond = (F.col("eventname") == F.col("sub_event")) & (
        F.col("sub_course").isNull() | (F.col("sub_course") == F.col("courseid")))
    return (log.join(s, cond, "inner")
            .withColumn("window_start", F.floor(F.col("timecreated") / F.col("window_seconds"))
                        * F.col("window_seconds")))


def _alerts(counts: DataFrame, subs: DataFrame) -> DataFrame:
    """The windows whose events reach the number that their subscription asks for."""
    return (counts.join(subs.select("subscriptionid", "n"), "subscriptionid")
            .where(F.col("events") >= F.col("n"))
            .select("subscriptionid", "courseid", F.col("window_start").cast("bigint").alias("window_start"), "events"))


def event_monitor_alerts_of(log: DataFrame, subs: DataFrame) -> DataFrame:
    counts = (_matched_events(log, subs).groupBy("subscriptionid", "courseid", "window_start")
              .agg(F.count_distinct("id").alias("events")))
    return _alerts(counts, subs)


def event_monitor_alerts(spark: SparkSession, base_dir: str, subscriptions, out_dir: str | None = None) -> DataFrame:
    """Windows in which a subscribed course saw at least n events of the subscribed name.

    Events are counted by day, and a window adds up its days, so windows may be of any length.
    """
    subs = subscriptions_frame(spark, subscriptions)
    window = ["subscriptionid", "courseid", "window_start"]
    matched = (_matched_events(read_log_stream(spark, base_dir), subs)
               .select("id", *window, log_date(F.col("timecreated")).alias("log_date")))
    days = keep_days(matched, out_dir or new_work_dir(spark, "monitor"), ["subscriptionid", "id"],
                     lambda rows: rows.groupBy("log_date", *window).agg(F.count("*").alias("events")),
                     "subscriptionid bigint, courseid bigint, window_start bigint, events bigint")
    return _alerts(days.groupBy(*window).agg(F.sum("events").alias("events")), subs)


# ---------------------------------------------------------------- statistics refresh queue

def attempt_changes(log: DataFrame) -> DataFrame:
    return log.where(F.col("eventname").startswith(QUIZ_ATTEMPT_EVENT) & (F.col("contextlevel") == 70))


def quiz_stats_refresh_of(log: DataFrame, delay_seconds: int = 3600) -> DataFrame:
    return (attempt_changes(log)
            .groupBy(F.col("contextinstanceid").alias("quiz"),
                     (F.floor(F.col("timecreated") / 3600) * 3600).cast("bigint").alias("window_start"))
            .agg(F.count_distinct("id").alias("changes"),
                 (F.max("timecreated") + delay_seconds).alias("refresh_at")))


def quiz_stats_refresh(spark: SparkSession, base_dir: str, delay_seconds: int = 3600,
                       out_dir: str | None = None) -> DataFrame:
    """One statistics recalculation per quiz and hour with attempt changes, due after ``delay_seconds``."""
    changes = (attempt_changes(read_log_stream(spark, base_dir))
               .select("id", "eventname", "contextlevel", "contextinstanceid", "timecreated",
                       log_date(F.col("timecreated")).alias("log_date")))
    return keep_days(changes, out_dir or new_work_dir(spark, "stats-refresh"), ["id"],
                     lambda rows: quiz_stats_refresh_of(rows, delay_seconds)
                     .withColumn("log_date", log_date(F.col("window_start"))),
                     "quiz bigint, window_start bigint, changes bigint, refresh_at bigint")


# ---------------------------------------------------------------- DuckDB check SQL of the batch results

LOG_INGEST_SQL = """
SELECT DISTINCT *, CAST(to_timestamp(timecreated) AS DATE) AS log_date FROM logstore
WHERE eventname <> '' AND component <> '' AND action <> '' AND target <> ''
  AND crud IN ('c', 'r', 'u', 'd') AND edulevel IN (0, 1, 2) AND contextlevel IN (10, 30, 40, 50, 70, 80)
  AND timecreated > 0
"""

LIVE_LOG_TAIL_SQL = f"""
SELECT DISTINCT id, timecreated, courseid, userid, relateduserid, eventname, contextinstanceid, origin, ip
FROM logstore WHERE timecreated >= {NOW - 3600}
"""

ONLINE_USERS_SQL = """
WITH e AS (SELECT DISTINCT userid, timecreated FROM logstore WHERE userid > 1),
m AS (SELECT userid, unnest(generate_series(CAST(floor(timecreated / 60) AS BIGINT) * 60,
                                            CAST(floor((timecreated + 299) / 60) AS BIGINT) * 60, 60)) AS m FROM e)
SELECT to_timestamp(m) AS minute, count(DISTINCT userid) AS online_users FROM m GROUP BY m
"""

PRESENCE_SPELLS_SQL = """
WITH e AS (SELECT DISTINCT id, userid, timecreated FROM logstore WHERE userid > 1),
g AS (SELECT *, CASE WHEN timecreated - lag(timecreated) OVER (PARTITION BY userid ORDER BY timecreated, id) < 300
                     THEN 0 ELSE 1 END AS brk FROM e),
s AS (SELECT *, sum(brk) OVER (PARTITION BY userid ORDER BY timecreated, id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT userid, min(timecreated) AS spell_start, max(timecreated) + 300 AS spell_end, count(DISTINCT id) AS events
FROM s GROUP BY userid, sid
"""

QUIZ_STATS_REFRESH_SQL = """
WITH e AS (SELECT DISTINCT id, contextinstanceid AS quiz, timecreated FROM logstore
           WHERE starts_with(eventname, '\\mod_quiz\\event\\attempt_') AND contextlevel = 70)
SELECT quiz, CAST(floor(timecreated / 3600) AS BIGINT) * 3600 AS window_start, count(DISTINCT id) AS changes,
       max(timecreated) + 3600 AS refresh_at
FROM e GROUP BY ALL
"""
