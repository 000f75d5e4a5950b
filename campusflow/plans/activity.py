"""Event-log analytics: outlines, participation, rollups, reports, payload fields, deadlines.

The log may deliver an event twice (equal rows with one id), so counts are of distinct
ids. Dense outputs (every enrolled user times every activity) are expanded inside a
course by joining on courseid, never across the whole site.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from campusflow.operators.ordered import top_k
from campusflow.plans.grades import NOW, active_enrolment
from campusflow.session import new_work_dir
from campusflow.sources.tables import load

ACTIVITY_LEVEL = 70
WRITE_CRUD = ["c", "u", "d"]
MAX_TIME = 9223372036854775807


def log_table(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return load(spark, base_dir, "logstore", columns)


def distinct_events(log: DataFrame) -> DataFrame:
    """One row per event id (repeated deliveries carry equal rows)."""
    return log.dropDuplicates(["id"])


def utc_day(seconds: Column) -> Column:
    """Calendar date (UTC) of an epoch-seconds value, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def activity_outline_of(log: DataFrame, modules: DataFrame) -> DataFrame:
    """Per activity: views, distinct viewers and last access; activities never viewed are kept."""
    at = log.where(F.col("contextlevel") == ACTIVITY_LEVEL).select(
        F.col("contextinstanceid").alias("cmid"), "id", "crud", "userid", "timecreated")
    viewed = F.when((F.col("crud") == "r") & (F.col("userid") > 0), F.col("id"))
    viewer = F.when((F.col("crud") == "r") & (F.col("userid") > 0), F.col("userid"))
    per_cm = at.groupBy("cmid").agg(F.count_distinct(viewed).alias("views"),
                                    F.count_distinct(viewer).alias("viewers"),
                                    F.max("timecreated").alias("last_access"))
    return (modules.select("cmid", "courseid", "modname").join(per_cm, "cmid", "left")
            .select("cmid", "courseid", "modname", F.coalesce("views", F.lit(0)).alias("views"),
                    F.coalesce("viewers", F.lit(0)).alias("viewers"), "last_access"))


def activity_outline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per activity: views, distinct viewers and last access, activities never viewed included."""
    return activity_outline_of(
        log_table(spark, base_dir, ["id", "contextlevel", "contextinstanceid", "crud", "userid", "timecreated"]),
        load(spark, base_dir, "course_modules"))


ACTIVITY_OUTLINE_SQL = """
WITH a AS (SELECT contextinstanceid cmid, count(DISTINCT CASE WHEN crud = 'r' AND userid > 0 THEN id END) views,
                  count(DISTINCT CASE WHEN crud = 'r' AND userid > 0 THEN userid END) viewers,
                  max(timecreated) last_access
           FROM logstore WHERE contextlevel = 70 GROUP BY 1)
SELECT m.cmid, m.courseid, m.modname, coalesce(a.views, 0) AS views, coalesce(a.viewers, 0) AS viewers,
       a.last_access FROM course_modules m LEFT JOIN a USING (cmid)
"""


def course_participation_of(log: DataFrame, enrolments: DataFrame, modules: DataFrame,
                            start: int | None = None, end: int | None = None) -> DataFrame:
    """Reads and writes per enrolled user and activity of each course, zeros included."""
    at = log.where(F.col("contextlevel") == ACTIVITY_LEVEL)
    if start is not None:
        at = at.where(F.col("timecreated") >= start)
    if end is not None:
        at = at.where(F.col("timecreated") < end)
    counts = (at.groupBy("userid", F.col("contextinstanceid").alias("cmid"))
              .agg(F.count_distinct(F.when(F.col("crud") == "r", F.col("id"))).alias("reads"),
                   F.count_distinct(F.when(F.col("crud").isin(WRITE_CRUD), F.col("id"))).alias("writes")))
    pairs = (enrolments.select("courseid", "userid").distinct()
             .join(modules.select("courseid", "cmid"), "courseid"))
    return (pairs.join(counts, ["userid", "cmid"], "left")
            .select("courseid", "userid", "cmid", F.coalesce("reads", F.lit(0)).alias("reads"),
                    F.coalesce("writes", F.lit(0)).alias("writes")))


def course_participation(spark: SparkSession, base_dir: str, start: int | None = None,
                         end: int | None = None) -> DataFrame:
    """Reads and writes per enrolled user and activity of each course, zeros included."""
    return course_participation_of(
        log_table(spark, base_dir, ["id", "contextlevel", "contextinstanceid", "crud", "userid", "timecreated"]),
        load(spark, base_dir, "enrolments"), load(spark, base_dir, "course_modules"), start, end)


COURSE_PARTICIPATION_SQL = """
WITH c AS (SELECT userid, contextinstanceid cmid, count(DISTINCT CASE WHEN crud = 'r' THEN id END) reads,
                  count(DISTINCT CASE WHEN crud IN ('c','u','d') THEN id END) writes
           FROM logstore WHERE contextlevel = 70 GROUP BY ALL),
p AS (SELECT DISTINCT e.courseid, e.userid, m.cmid FROM enrolments e JOIN course_modules m USING (courseid))
SELECT p.courseid, p.userid, p.cmid, coalesce(c.reads, 0) AS reads, coalesce(c.writes, 0) AS writes
FROM p LEFT JOIN c USING (userid, cmid)
"""


def _period_start(level: str, day: Column) -> Column:
    if level == "day":
        return day
    if level == "week":
        # Monday start; 1970-01-01 was a Thursday
        n = F.unix_date(day)
        return F.date_from_unix_date(n - F.pmod(n + 3, F.lit(7)))
    return F.trunc(day, "MM")


def rollup_level(daily_users: DataFrame, level: str) -> DataFrame:
    """Aggregate (courseid, day, userid, reads, writes) pre-aggregates to one period level."""
    return (daily_users.groupBy("courseid", _period_start(level, F.col("day")).alias("period_start"))
            .agg(F.sum("reads").cast("bigint").alias("reads"), F.sum("writes").cast("bigint").alias("writes"),
                 F.count_distinct(F.when(F.col("userid") > 0, F.col("userid"))).alias("users"))
            .withColumn("period_type", F.lit(level))
            .select("courseid", "period_type", "period_start", "reads", "writes", "users"))


def daily_user_activity(log: DataFrame) -> DataFrame:
    """(courseid, day, userid) with read and write counts over distinct events of courses."""
    return (distinct_events(log.where(F.col("courseid") > 0).select("id", "courseid", "userid", "crud",
                                                                     "timecreated"))
            .groupBy("courseid", utc_day(F.col("timecreated")).alias("day"), "userid")
            .agg(F.count_if(F.col("crud") == "r").alias("reads"),
                 F.count_if(F.col("crud").isin(WRITE_CRUD)).alias("writes")))


@dataclass
class RollupRun:
    out_dir: str
    last_day: str | None


_USER_DAYS = "courseid bigint, userid bigint, reads bigint, writes bigint, day date"
_DAY_ROWS = "day date, log_rows bigint"


def log_rows_by_day(log: DataFrame) -> dict[date, int]:
    """How many rows the log holds for each UTC day, from one column of it."""
    return {r.day: r.n for r in log.groupBy(utc_day(F.col("timecreated")).alias("day")).agg(F.count("*").alias("n")).collect()}


def rolled_up_days(spark: SparkSession, out_dir: str) -> dict[date, int]:
    """The days that earlier runs have finished, with the number of log rows that each had then."""
    try:
        return {r.day: r.log_rows for r in spark.read.schema(_DAY_ROWS).json(f"{out_dir}/_state").collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}


def run_activity_rollup(log: DataFrame, out_dir: str, since_day: str | None = None, max_days: int = 31,
                        found: dict[date, int] | None = None) -> RollupRun:
    """Bring the totals up to date for the first ``max_days`` days (after ``since_day``) that have new log rows.

    A day is due when its number of log rows differs from that of its last run, so rows that arrive late count
    however old they are. Only the due days are read from the log. Their users are kept with their reads and
    writes, and weeks and months are recomputed from these, as distinct users do not add up. Days are written
    before weeks and weeks before months; only then are the days recorded, and a failed run starts with them again.
    ``found`` may hold the result of ``log_rows_by_day``, which is read otherwise.
    """
    spark = log.sparkSession
    done, found = rolled_up_days(spark, out_dir), found or log_rows_by_day(log)
    due = sorted(d for d, n in found.items() if done.get(d) != n and (since_day is None or str(d) > since_day))[:max_days]
    if due:
        second = lambda day: (day - date(1970, 1, 1)).days * 86_400
        rows = log.where(F.col("timecreated").between(second(due[0]), second(due[-1]) + 86_399) & utc_day(F.col("timecreated")).isin(due))

        def write(table: DataFrame, name: str, period: str) -> None:
            (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(period).parquet(f"{out_dir}/{name}"))

        write(daily_user_activity(rows), "users", "day")
        users = spark.read.schema(_USER_DAYS).parquet(f"{out_dir}/users")
        for level in ("day", "week", "month"):
            starts = [r.p for r in spark.createDataFrame([(d,) for d in due], "day date")
                      .select(_period_start(level, F.col("day")).alias("p")).distinct().collect()]
            write(rollup_level(users.where(_period_start(level, F.col("day")).isin(starts)), level), level, "period_start")
        done |= {d: found[d] for d in due}
        spark.createDataFrame(list(done.items()), _DAY_ROWS).coalesce(1).write.mode("overwrite").json(f"{out_dir}/_state")
    return RollupRun(out_dir, str(max(done)) if done else None)


def read_rollup_state(spark: SparkSession, out_dir: str) -> str | None:
    """The last day that has totals."""
    done = rolled_up_days(spark, out_dir)
    return str(max(done)) if done else None


def read_rollups(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "courseid bigint, period_type string, reads bigint, writes bigint, users bigint, period_start date"
    if not rolled_up_days(spark, out_dir):
        return spark.createDataFrame([], schema).select("courseid", "period_type", "period_start", "reads", "writes", "users")
    parts = [spark.read.schema(schema).parquet(f"{out_dir}/{lvl}") for lvl in ("day", "week", "month")]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("courseid", "period_type", "period_start", "reads", "writes", "users")


def activity_rollup(spark: SparkSession, base_dir: str, since: str | None = None, max_days: int = 31,
                    out_dir: str | None = None) -> DataFrame:
    """Daily, weekly (Monday) and monthly reads, writes and distinct users per course.

    Runs in steps of ``max_days`` days until all days with new log rows are done. Give the
    ``out_dir`` of earlier runs to add what has arrived since, late rows included.
    """
    log = log_table(spark, base_dir, ["id", "courseid", "userid", "crud", "timecreated"])
    target = out_dir or new_work_dir(spark, "activity-rollup")
    found = log_rows_by_day(log)
    before = None
    while before != (done := rolled_up_days(spark, target)):
        before = done
        run_activity_rollup(log, target, since, max_days, found)
    return read_rollups(spark, target)


ACTIVITY_ROLLUP_SQL = """
WITH e AS (SELECT DISTINCT id, courseid, userid, crud, CAST(to_timestamp(timecreated) AS DATE) d
           FROM logstore WHERE courseid > 0),
lv AS (SELECT 'day' pt, d AS ps, * FROM e
       UNION ALL SELECT 'week', CAST(date_trunc('week', d) AS DATE), * FROM e
       UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), * FROM e)
SELECT courseid, pt AS period_type, ps AS period_start, count(*) FILTER (WHERE crud = 'r') AS reads,
       count(*) FILTER (WHERE crud IN ('c','u','d')) AS writes,
       count(DISTINCT CASE WHEN userid > 0 THEN userid END) AS users
FROM lv GROUP BY ALL
"""


def recent_items_of(log: DataFrame, k: int = 9) -> DataFrame:
    """Each user's k most recently accessed activities (ties: greater cmid first)."""
    last = (log.where((F.col("contextlevel") == ACTIVITY_LEVEL) & (F.col("userid") > 1))
            .groupBy("userid", F.col("contextinstanceid").alias("cmid"))
            .agg(F.max("timecreated").alias("last_access")))
    ranked = top_k(last, ["userid"], [F.desc("last_access"), F.desc("cmid")], k)
    return ranked.select("userid", F.col("rank").cast("int").alias("rank"), "cmid", "last_access")


def recent_items(spark: SparkSession, base_dir: str, k: int = 9) -> DataFrame:
    """Each user's last k distinct activities accessed."""
    return recent_items_of(log_table(spark, base_dir, ["contextlevel", "userid", "contextinstanceid",
                                                       "timecreated"]), k)


RECENT_ITEMS_SQL = """
WITH l AS (SELECT userid, contextinstanceid cmid, max(timecreated) last_access FROM logstore
           WHERE contextlevel = 70 AND userid > 1 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY userid ORDER BY last_access DESC, cmid DESC) rk FROM l)
SELECT userid, CAST(rk AS INTEGER) AS rank, cmid, last_access FROM r WHERE rk <= 9
"""


def _names(learners: DataFrame, key: str, alias: str) -> DataFrame:
    """firstname, one space, lastname of each user, as stored (null if either part is null)."""
    return learners.select(F.col("userid").alias(key),
                           F.concat(F.col("firstname"), F.lit(" "), F.col("lastname")).alias(alias))


def log_report_of(log: DataFrame, learners: DataFrame, course: int | None = None, user: int | None = None,
                  origin: str | None = None) -> DataFrame:
    """Filter the log and name the actor, the affected user and the real user behind log-in-as."""
    rows = log
    if course is not None:
        rows = rows.where(F.col("courseid") == course)
    if user is not None:
        rows = rows.where(F.col("userid") == user)
    if origin is not None:
        rows = rows.where(F.col("origin") == origin)
    rows = distinct_events(rows.select("id", "timecreated", "courseid", "eventname", "origin", "ip", "userid",
                                       "relateduserid", "realuserid"))
    out = (rows.join(_names(learners, "userid", "actor_name"), "userid", "left")
           .join(_names(learners, "relateduserid", "related_name"), "relateduserid", "left")
           .join(_names(learners, "realuserid", "real_name"), "realuserid", "left"))
    return out.select("id", "timecreated", "courseid", "eventname", "origin", "ip", "actor_name", "related_name",
                      "real_name")


def log_report(spark: SparkSession, base_dir: str, course: int | None = None, user: int | None = None,
               origin: str | None = None) -> DataFrame:
    """The log filtered by course, user and origin, naming the actor, the affected user and the real user."""
    return log_report_of(log_table(spark, base_dir), load(spark, base_dir, "learners"), course, user, origin)


LOG_REPORT_SQL = """
WITH l AS (SELECT DISTINCT id, timecreated, courseid, eventname, origin, ip, userid, relateduserid, realuserid
           FROM logstore)
SELECT l.id, l.timecreated, l.courseid, l.eventname, l.origin, l.ip,
       a.firstname || ' ' || a.lastname AS actor_name, r.firstname || ' ' || r.lastname AS related_name,
       x.firstname || ' ' || x.lastname AS real_name
FROM l LEFT JOIN learners a ON a.userid = l.userid LEFT JOIN learners r ON r.userid = l.relateduserid
LEFT JOIN learners x ON x.userid = l.realuserid
"""

# Typed fields read from the JSON payload of an event.
PAYLOAD_SCHEMA = ("quizid bigint, discussionid bigint, itemid bigint, extensionduedate bigint, "
                  "finalgrade double, rating int, scaleid bigint, overridden boolean")


def payload_fields(other: Column) -> Column:
    """Struct of typed payload fields; a missing key, JSON null or a mismatched type gives null."""
    # In brackets, since a parser stops at the end of the object and takes no notice of what follows.
    whole = F.json_array_length(F.concat(F.lit("["), other, F.lit("]"))) == 1
    return F.when(whole, F.from_json(other, PAYLOAD_SCHEMA))


def log_payload_fields_of(log: DataFrame) -> DataFrame:
    return (distinct_events(log.select("id", "eventname", "other"))
            .select("id", "eventname", payload_fields(F.col("other")).alias("p"))
            .select("id", "eventname", "p.*"))


def log_payload_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields of the JSON event payload promoted to typed columns."""
    return log_payload_fields_of(log_table(spark, base_dir, ["id", "eventname", "other"]))


def daily_user_sketches(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per course and UTC day: a mergeable HLL sketch of active users and the exact event count.

    The sketch is exact while a group is small and has about 0.8% relative error at
    lg_k = 14 once large; sketches of days union into weeks or months without rescanning.
    """
    rows = log.where((F.col("userid") > 1) & (F.col("courseid") > 0))
    return (rows.groupBy("courseid", utc_day(F.col("timecreated")).alias("day"))
            .agg(F.hll_sketch_agg("userid", lg_k).alias("users_sketch"),
                 F.count_distinct("id").alias("events")))


def daily_active_estimate_of(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct active users per course and UTC day, exact event counts."""
    return daily_user_sketches(log, lg_k).select(
        "courseid", "day", F.hll_sketch_estimate("users_sketch").cast("double").alias("active_users"), "events")


def daily_active_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct active users per course and UTC day."""
    return daily_active_estimate_of(log_table(spark, base_dir, ["id", "userid", "courseid", "timecreated"]))


SUBMIT_SUFFIXES = ("assessable_submitted", "attempt_submitted")


def submitted_pairs(log: DataFrame) -> DataFrame:
    """(userid, cmid) pairs with a submission event at the activity."""
    cond = F.lit(False)
    for suffix in SUBMIT_SUFFIXES:
        cond = cond | F.col("eventname").endswith(suffix)
    return (log.where((F.col("contextlevel") == ACTIVITY_LEVEL) & cond)
            .select("userid", F.col("contextinstanceid").alias("cmid")).distinct())


def deadline_worklist_of(modules: DataFrame, enrolments: DataFrame, log: DataFrame, now: int = NOW,
                         horizon: int = 86400) -> DataFrame:
    """Per user: unsubmitted activities due soon, overdue, due within a week, or opening soon."""
    users = enrolments.where((F.col("role") == "student") & active_enrolment(now)).select(
        "courseid", "userid").distinct()
    acts = modules.where(F.col("visible")).select("courseid", "cmid", "duedate", "cutoffdate", "timeopen")
    open_work = (users.join(acts, "courseid").join(submitted_pairs(log), ["userid", "cmid"], "left_anti"))
    due = F.col("duedate")
    lists = F.array(
        F.when((due >= now) & (due < now + horizon), F.lit("due_soon")),
        F.when((due > 0) & (due < now) & ((F.col("cutoffdate") == 0) | (F.lit(now) < F.col("cutoffdate"))),
               F.lit("overdue")),
        F.when((due >= now + horizon) & (due < now + 7 * 86400), F.lit("due_week")),
        F.when((F.col("timeopen") >= now) & (F.col("timeopen") < now + horizon), F.lit("opening_soon")))
    return (open_work.select("userid", "courseid", "cmid", "duedate",
                             F.explode(F.filter(lists, lambda x: x.isNotNull())).alias("list"))
            .select("userid", "courseid", "cmid", "list", "duedate"))


def deadline_worklist(spark: SparkSession, base_dir: str, now: int = NOW, horizon: int = 86400) -> DataFrame:
    """Per user: activities due soon, overdue, due within a week or opening soon, skipping submitted work."""
    return deadline_worklist_of(load(spark, base_dir, "course_modules"), load(spark, base_dir, "enrolments"),
                                log_table(spark, base_dir, ["contextlevel", "eventname", "userid",
                                                            "contextinstanceid"]), now, horizon)


DEADLINE_WORKLIST_SQL = f"""
WITH u AS (SELECT DISTINCT courseid, userid FROM enrolments WHERE role = 'student' AND status = 0
           AND (timestart = 0 OR timestart <= {NOW}) AND (timeend = 0 OR timeend > {NOW})),
s AS (SELECT DISTINCT userid, contextinstanceid cmid FROM logstore WHERE contextlevel = 70
      AND (eventname LIKE '%assessable_submitted' OR eventname LIKE '%attempt_submitted')),
w AS (SELECT u.userid, u.courseid, m.cmid, m.duedate, m.cutoffdate, m.timeopen FROM u
      JOIN course_modules m ON m.courseid = u.courseid AND m.visible
      WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.userid = u.userid AND s.cmid = m.cmid))
SELECT userid, courseid, cmid, 'due_soon' AS list, duedate FROM w
  WHERE duedate >= {NOW} AND duedate < {NOW} + 86400
UNION ALL SELECT userid, courseid, cmid, 'overdue', duedate FROM w
  WHERE duedate > 0 AND duedate < {NOW} AND (cutoffdate = 0 OR {NOW} < cutoffdate)
UNION ALL SELECT userid, courseid, cmid, 'due_week', duedate FROM w
  WHERE duedate >= {NOW} + 86400 AND duedate < {NOW} + 604800
UNION ALL SELECT userid, courseid, cmid, 'opening_soon', duedate FROM w
  WHERE timeopen >= {NOW} AND timeopen < {NOW} + 86400
"""

EXTENSION_EVENT = "\\mod_assign\\event\\extension_granted"


def effective_deadlines_of(modules: DataFrame, enrolments: DataFrame, log: DataFrame) -> DataFrame:
    """Each student's due date per assignment after the latest granted extension (never earlier)."""
    pairs = (modules.where((F.col("modname") == "assign") & (F.col("duedate") > 0))
             .select("cmid", "courseid", "duedate")
             .join(enrolments.where(F.col("role") == "student").select("courseid", "userid").distinct(), "courseid"))
    ext_value = F.get_json_object("other", "$.extensionduedate")
    granted = (log.where((F.col("eventname") == EXTENSION_EVENT) & (F.col("contextlevel") == ACTIVITY_LEVEL))
               .select(F.col("contextinstanceid").alias("cmid"), F.col("relateduserid").alias("userid"),
                       "timecreated", "id", ext_value.try_cast("bigint").alias("extension"))
               .where(F.col("extension").isNotNull() & F.col("userid").isNotNull())
               .groupBy("cmid", "userid")
               .agg(F.max_by("extension", F.struct("timecreated", "id")).alias("extension")))
    return (pairs.join(granted, ["cmid", "userid"], "left")
            .select("cmid", "userid", "duedate", "extension",
                    F.greatest("duedate", "extension").alias("effective")))


def effective_deadlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each student's due date per assignment after granted extensions."""
    return effective_deadlines_of(load(spark, base_dir, "course_modules"), load(spark, base_dir, "enrolments"),
                                  log_table(spark, base_dir, ["eventname", "contextlevel", "contextinstanceid",
                                                              "relateduserid", "timecreated", "id", "other"]))


RATING_EVENT = "\\core\\event\\rating_created"


def ratings(log: DataFrame) -> DataFrame:
    """Distinct rating events with numeric rating and rated item."""
    p = payload_fields(F.col("other"))
    raw = (distinct_events(log.where(F.col("eventname") == RATING_EVENT).select("id", "userid", "other",
                                                                                 "timecreated"))
           .select("id", F.col("userid").alias("rater"), "timecreated",
                   F.get_json_object("other", "$.rating").try_cast("double").alias("rating"),
                   F.coalesce(p["itemid"], F.get_json_object("other", "$.itemid").try_cast("bigint"))
                   .alias("itemid"),
                   p["scaleid"].alias("scaleid")))
    return raw.where(F.col("rating").isNotNull() & F.col("itemid").isNotNull())


def rating_grades_of(log: DataFrame, posts: DataFrame, scale_max: float = 10) -> DataFrame:
    """Each forum author's grade from ratings on their posts; the sum is capped at the scale."""
    rated = ratings(log).join(posts.select(F.col("id").alias("itemid"), "cmid", F.col("userid")), "itemid")
    return (rated.groupBy("cmid", "userid")
            .agg(F.count(F.lit(1)).alias("count"), F.least(F.sum("rating"), F.lit(float(scale_max))).alias("sum"),
                 F.avg("rating").alias("mean"), F.min("rating").alias("min"), F.max("rating").alias("max")))


def rating_grades(spark: SparkSession, base_dir: str, scale_max: float = 10) -> DataFrame:
    """Each forum author's grade from ratings on their posts: count, sum (capped), mean, minimum and maximum."""
    return rating_grades_of(log_table(spark, base_dir, ["id", "eventname", "userid", "other", "timecreated"]),
                            load(spark, base_dir, "forum_posts"), scale_max)


RATING_GRADES_SQL = r"""
WITH r AS (SELECT DISTINCT id, TRY_CAST(json_extract_string(other, '$.rating') AS DOUBLE) rating,
                  TRY_CAST(json_extract_string(other, '$.itemid') AS BIGINT) itemid
           FROM logstore WHERE eventname = '\core\event\rating_created' AND json_valid(other))
SELECT p.cmid, p.userid, count(*) AS count, least(sum(rating), 10.0) AS sum, avg(rating) AS mean,
       min(rating) AS min, max(rating) AS max
FROM r JOIN forum_posts p ON p.id = r.itemid WHERE rating IS NOT NULL GROUP BY p.cmid, p.userid
"""
