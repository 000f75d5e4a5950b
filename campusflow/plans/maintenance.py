"""Table maintenance: retention, orphans, deletion cascades, course hiding, privacy expiry, context paths.

Maintenance never updates a table in place: each job computes the rows to keep (or the
changes to make) with filters and anti/semi joins, and writes the new table to a new
folder. Deletion lists are parameters, so they are broadcast to the big tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators.joins import unreferenced_rows
from campusflow.session import new_work_dir, written_table
from campusflow.sources.tables import load

NOW = 1769904000
DAY = 86400
SITE_CONTEXT = 1
CATEGORY_BASE = 1_000_000
COURSE_BASE = 10_000_000
MODULE_BASE = 20_000_000


def _ids(spark: SparkSession, ids, name: str) -> DataFrame:
    return spark.createDataFrame([(int(i),) for i in dict.fromkeys(ids or [])], f"{name} bigint")


# ---------------------------------------------------------------- retention

def expired(time_col: str, lifetime_days: int | None, now: int = NOW, inclusive: bool = False) -> Column:
    """True for rows older than the lifetime; null times and an unset lifetime never expire."""
    if lifetime_days is None:
        return F.lit(False)
    cutoff = now - lifetime_days * DAY
    older = F.col(time_col) <= cutoff if inclusive else F.col(time_col) < cutoff
    return F.coalesce(older, F.lit(False))


def apply_retention(df: DataFrame, time_col: str, lifetime_days: int | None, now: int = NOW,
                    inclusive: bool = False) -> DataFrame:
    return df.where(~expired(time_col, lifetime_days, now, inclusive))


def log_retention(spark: SparkSession, base_dir: str, lifetime: int | None = None, now: int = NOW,
                  inclusive: bool = False, out_dir: str | None = None) -> DataFrame:
    """Keep log rows and grade history within ``lifetime`` days of ``now``; write both as new tables.

    The lifetime is unset by default, as on a fresh site, which keeps everything.
    """
    out = out_dir or new_work_dir(spark, "retention")
    apply_retention(load(spark, base_dir, "logstore"), "timecreated", lifetime, now, inclusive) \
        .write.mode("errorifexists").parquet(f"{out}/logstore")
    apply_retention(load(spark, base_dir, "grade_history"), "timemodified", lifetime, now, inclusive) \
        .write.mode("errorifexists").parquet(f"{out}/grade_history")
    return spark.read.parquet(f"{out}/logstore").select("id", "timecreated", "courseid", "userid", "eventname")


# ---------------------------------------------------------------- orphans

def orphan_reasons(enrolments: DataFrame, learners: DataFrame, courses: DataFrame,
                   have_users: bool, have_courses: bool) -> DataFrame:
    """Each enrolment with the first orphan reason that applies (null when it is kept).

    Like SQL ``NOT IN``: a null key is an orphan, except that an empty parent table
    removes nothing.
    """
    users = learners.select("userid", F.col("deleted").alias("user_deleted"), F.lit(True).alias("user_found"))
    known = courses.select("courseid", F.lit(True).alias("course_found"))
    j = enrolments.join(users, "userid", "left").join(known, "courseid", "left")
    reason = (F.when(F.lit(have_users) & F.col("user_found").isNull(), "unknown_user")
              .when(F.coalesce(F.col("user_deleted"), F.lit(False)), "deleted_user")
              .when(F.lit(have_courses) & F.col("course_found").isNull(), "unknown_course"))
    return j.withColumn("reason", reason).drop("user_deleted", "user_found", "course_found")


def orphan_enrolments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag orphaned enrolments and write the kept ones as a new table."""
    learners = load(spark, base_dir, "learners", ["userid", "deleted"])
    courses = load(spark, base_dir, "courses", ["courseid"])
    flagged = orphan_reasons(load(spark, base_dir, "enrolments"), learners, courses,
                             bool(learners.limit(1).count()), bool(courses.limit(1).count()))
    out = out_dir or new_work_dir(spark, "orphans")
    flagged.write.mode("errorifexists").parquet(f"{out}/flagged")
    flagged = spark.read.parquet(f"{out}/flagged")
    flagged.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(f"{out}/enrolments")
    return flagged.select("enrolid", F.col("reason").isNotNull().alias("orphan"), "reason")


# ---------------------------------------------------------------- deletion cascade

def cascade_tables(spark: SparkSession, base_dir: str, deleted_courses) -> dict[str, tuple[DataFrame, DataFrame, str]]:
    """Each dependent table with the column that ties its rows to a deleted course (or activity)."""
    gone = F.broadcast(_ids(spark, deleted_courses, "courseid"))
    modules = load(spark, base_dir, "course_modules")
    gone_cms = modules.join(gone, "courseid", "left_semi").select(F.col("cmid").alias("itemid"))
    return {
        "course_modules": (modules, gone, "courseid"),
        "enrolments": (load(spark, base_dir, "enrolments"), gone, "courseid"),
        "forum_posts": (load(spark, base_dir, "forum_posts"), gone, "courseid"),
        "grade_history": (load(spark, base_dir, "grade_history"), gone_cms, "itemid"),
        "logstore": (load(spark, base_dir, "logstore"), gone, "courseid"),
    }


def course_deletion_cascade(spark: SparkSession, base_dir: str, deleted_courses=(3,),
                            out_dir: str | None = None) -> DataFrame:
    """Remove the rows of deleted courses and their activities from every dependent table.

    Each table's kept rows are written as a new table; the result counts removed and kept rows.
    The activity list of the deleted courses is bounded by those courses, and semi/anti joins
    against it are planned by size (broadcast when small).
    """
    out = out_dir or new_work_dir(spark, "cascade")
    counts = []
    for name, (table, keys, key) in cascade_tables(spark, base_dir, deleted_courses).items():
        kept = table.join(keys, key, "left_anti")
        kept.write.mode("errorifexists").parquet(f"{out}/{name}")
        total = table.count()
        left = spark.read.parquet(f"{out}/{name}").count()
        counts.append((name, total - left, left))
    return spark.createDataFrame(counts, "table_name string, removed bigint, kept bigint")


# ---------------------------------------------------------------- ended courses

def ended_courses(courses: DataFrame, now: int = NOW) -> DataFrame:
    return (courses.where(F.col("visible") & (F.col("enddate") > 0) & (F.col("enddate") <= now)
                          & (F.col("courseid") != 1))
            .select("courseid", "enddate", F.lit(False).alias("new_visible")))


def hide_ended_courses(spark: SparkSession, base_dir: str, now: int = NOW, out_dir: str | None = None) -> DataFrame:
    """Visible courses that have ended become hidden; the transitions are returned, the table written."""
    courses = load(spark, base_dir, "courses")
    changes = ended_courses(courses, now)
    out = out_dir or new_work_dir(spark, "hide-courses")
    changes.write.mode("errorifexists").parquet(f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    hidden = changes.select("courseid", "new_visible")
    (courses.join(hidden, "courseid", "left").withColumn("visible", F.coalesce("new_visible", "visible"))
     .drop("new_visible").write.mode("errorifexists").parquet(f"{out}/courses"))
    return changes


# ---------------------------------------------------------------- privacy expiry

def expired_course_users(courses: DataFrame, enrolments: DataFrame, log: DataFrame, retention_days: int,
                         now: int, approved: DataFrame) -> DataFrame:
    gone = courses.where((F.col("enddate") > 0) & (F.col("enddate") + retention_days * DAY < now)).select("courseid")
    from_enrol = enrolments.select("courseid", "userid")
    from_log = log.where(F.col("userid") > 1).select("courseid", "userid")
    users = from_enrol.unionByName(from_log).join(gone, "courseid", "left_semi").distinct()
    return (users.join(approved.withColumn("approved", F.lit(True)), "courseid", "left")
            .select("courseid", "userid", F.coalesce("approved", F.lit(False)).alias("approved")))


def privacy_expiry(spark: SparkSession, base_dir: str, retention: int = 365, now: int = NOW, approved=None,
                   out_dir: str | None = None) -> DataFrame:
    """Users of expired course contexts; only approved courses have their rows erased (new tables)."""
    approved_df = F.broadcast(_ids(spark, approved, "courseid"))
    enrolments = load(spark, base_dir, "enrolments")
    log = load(spark, base_dir, "logstore")
    found = expired_course_users(load(spark, base_dir, "courses", ["courseid", "enddate"]), enrolments, log,
                                 retention, now, approved_df)
    out = out_dir or new_work_dir(spark, "privacy")
    found.write.mode("errorifexists").parquet(f"{out}/subjects")
    found = spark.read.parquet(f"{out}/subjects")
    erase = found.where("approved").select("courseid", "userid")
    enrolments.join(erase, ["courseid", "userid"], "left_anti").write.mode("errorifexists").parquet(
        f"{out}/enrolments")
    log.join(erase, ["courseid", "userid"], "left_anti").write.mode("errorifexists").parquet(f"{out}/logstore")
    return found


# ---------------------------------------------------------------- context tree

def course_contexts(courses: DataFrame, modules: DataFrame) -> DataFrame:
    """(contextid, parentid) of the site, categories, courses and activities."""
    spark = courses.sparkSession
    site = spark.createDataFrame([(SITE_CONTEXT, None)], "contextid bigint, parentid bigint")
    cats = (courses.where(F.col("category") != 0).select("category").distinct()
            .select((F.lit(CATEGORY_BASE) + F.col("category")).alias("contextid"),
                    F.lit(SITE_CONTEXT).cast("bigint").alias("parentid")))
    crs = courses.select((F.lit(COURSE_BASE) + F.col("courseid")).alias("contextid"),
                         F.when(F.col("category") == 0, F.lit(SITE_CONTEXT))
                         .otherwise(F.lit(CATEGORY_BASE) + F.col("category")).cast("bigint").alias("parentid"))
    mods = modules.select((F.lit(MODULE_BASE) + F.col("cmid")).alias("contextid"),
                          (F.lit(COURSE_BASE) + F.col("courseid")).alias("parentid"))
    return site.unionByName(cats).unionByName(crs).unionByName(mods)


def hierarchy_paths(contexts: DataFrame) -> DataFrame:
    """Ancestor path (root first) and depth of every node of a (contextid, parentid) tree.

    Each round joins the open paths' top nodes with their parents, until every path has
    reached a root. A node whose chain meets a missing parent or itself gets null path and depth.
    """
    edges = contexts.select(F.col("contextid").alias("top"), F.col("parentid").alias("next_parent"))
    frontier = contexts.select("contextid", "parentid", F.array("contextid").alias("path"),
                               F.col("parentid").alias("up"))
    ended = frontier.where("up is null")
    while not (frontier := frontier.where("up is not null")).isEmpty():
        lost = F.col("top").isNull() | F.array_contains("path", F.col("up"))
        stepped = frontier.join(edges, frontier.up == edges.top, "left").select(
            "contextid", "parentid", F.when(~lost, F.concat(F.array("up"), F.col("path"))).alias("path"),
            F.when(~lost, F.col("next_parent")).alias("up"))
        frontier = written_table(stepped, "open-paths")
        ended = ended.unionByName(frontier.where("up is null"))
    return ended.select("contextid", "parentid", "path", F.when(F.col("path").isNotNull(), F.size("path")).cast("int").alias("depth"))


def context_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paths of the site, category, course and activity contexts."""
    ctx = course_contexts(load(spark, base_dir, "courses", ["courseid", "category"]),
                          load(spark, base_dir, "course_modules", ["cmid", "courseid"]))
    return hierarchy_paths(ctx)


# ---------------------------------------------------------------- activity counts

def instance_counts(df: DataFrame, scope: list[str], visible: str = "visible") -> DataFrame:
    """Total, visible and hidden rows per scope (hidden: visible false or null)."""
    return df.groupBy(*scope).agg(F.count("*").alias("total"),
                                  F.count_if(F.col(visible)).alias("visible"),
                                  F.count_if(~F.coalesce(F.col(visible), F.lit(False))).alias("hidden"))


def activity_instance_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, visible and hidden activities per course and activity type."""
    return instance_counts(load(spark, base_dir, "course_modules", ["courseid", "modname", "visible"]),
                           ["courseid", "modname"])


# ---------------------------------------------------------------- DuckDB check SQL

LOG_RETENTION_SQL = "SELECT id, timecreated, courseid, userid, eventname FROM logstore"

ORPHAN_ENROLMENTS_SQL = """
WITH r AS (
  SELECT e.enrolid,
         CASE WHEN l.userid IS NULL AND EXISTS (SELECT 1 FROM learners) THEN 'unknown_user'
              WHEN l.deleted THEN 'deleted_user'
              WHEN c.courseid IS NULL AND EXISTS (SELECT 1 FROM courses) THEN 'unknown_course' END AS reason
  FROM enrolments e LEFT JOIN learners l ON e.userid = l.userid LEFT JOIN courses c ON e.courseid = c.courseid)
SELECT enrolid, reason IS NOT NULL AS orphan, reason FROM r
"""

COURSE_DELETION_CASCADE_SQL = """
WITH cms AS (SELECT cmid FROM course_modules WHERE courseid IN (3))
SELECT 'course_modules' AS table_name, count(*) FILTER (WHERE courseid IN (3)) AS removed,
       count(*) FILTER (WHERE courseid NOT IN (3)) AS kept FROM course_modules
UNION ALL SELECT 'enrolments', count(*) FILTER (WHERE courseid IN (3)), count(*) FILTER (WHERE courseid NOT IN (3))
FROM enrolments
UNION ALL SELECT 'forum_posts', count(*) FILTER (WHERE courseid IN (3)), count(*) FILTER (WHERE courseid NOT IN (3))
FROM forum_posts
UNION ALL SELECT 'grade_history', count(*) FILTER (WHERE itemid IN (SELECT cmid FROM cms)),
       count(*) FILTER (WHERE itemid NOT IN (SELECT cmid FROM cms)) FROM grade_history
UNION ALL SELECT 'logstore', count(*) FILTER (WHERE courseid IN (3)), count(*) FILTER (WHERE courseid NOT IN (3))
FROM logstore
"""

HIDE_ENDED_COURSES_SQL = f"""
SELECT courseid, enddate, false AS new_visible FROM courses
WHERE visible AND enddate > 0 AND enddate <= {NOW} AND courseid <> 1
"""

PRIVACY_EXPIRY_SQL = f"""
WITH x AS (SELECT courseid FROM courses WHERE enddate > 0 AND enddate + 365 * 86400 < {NOW}),
u AS (SELECT courseid, userid FROM enrolments UNION SELECT courseid, userid FROM logstore WHERE userid > 1)
SELECT DISTINCT u.courseid, u.userid, false AS approved FROM u JOIN x USING (courseid)
"""

CONTEXT_PATHS_SQL = """
WITH cats AS (SELECT DISTINCT category FROM courses WHERE category <> 0),
crs AS (SELECT 10000000 + courseid AS contextid,
               CASE WHEN category = 0 THEN 1 ELSE 1000000 + category END AS parentid,
               CASE WHEN category = 0 THEN [1, 10000000 + courseid]
                    ELSE [1, 1000000 + category, 10000000 + courseid] END AS path, courseid FROM courses)
SELECT CAST(1 AS BIGINT) AS contextid, CAST(NULL AS BIGINT) AS parentid, [CAST(1 AS BIGINT)] AS path, 1 AS depth
UNION ALL SELECT 1000000 + category, 1, [1, 1000000 + category], 2 FROM cats
UNION ALL SELECT contextid, parentid, path, len(path) FROM crs
UNION ALL SELECT 20000000 + m.cmid, 10000000 + m.courseid, list_append(c.path, 20000000 + m.cmid),
                 CASE WHEN c.path IS NULL THEN NULL ELSE len(c.path) + 1 END
FROM course_modules m LEFT JOIN crs c ON m.courseid = c.courseid
"""

ACTIVITY_INSTANCE_COUNTS_SQL = """
SELECT courseid, modname, count(*) AS total, count(*) FILTER (WHERE visible) AS visible,
       count(*) FILTER (WHERE NOT coalesce(visible, false)) AS hidden
FROM course_modules GROUP BY ALL
"""


# ---------------------------------------------------------------- conditional updates

def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on the rows meeting ``predicate``; one ``withColumns`` so every right-hand
    side sees the old values (as in a SQL UPDATE)."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def backfill_section_names(sections: DataFrame, courses: DataFrame) -> DataFrame:
    """Name unnamed sections of topic-format courses "Topic <n>" (section 0 keeps its name)."""
    fmt = courses.select("courseid", F.col("format").alias("__format"))
    blank = F.col("name").isNull() | (F.col("name") == "")
    return (update_where(sections.join(fmt, "courseid", "left"),
                         (F.col("section") > 0) & blank & (F.col("__format") == "topics"),
                         {"name": F.concat(F.lit("Topic "), F.col("section").cast("string"))})
            .drop("__format"))


def replace_text(tables: dict[str, DataFrame], search: str, replacement: str, skip: tuple[str, ...] = (),
                 columns: dict[str, list[str]] | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Literal, case-sensitive replacement in the string columns of every table not skipped
    (all of them, or those named in ``columns``).

    Returns the new tables and (table_name, column, rows_changed) counts; the count is one
    aggregation per table, all columns at once.
    """
    spark = next(iter(tables.values())).sparkSession
    out, counts = {}, []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        if columns and name in columns:
            cols = [c for c in cols if c in columns[name]]
        if name in skip or not cols:
            out[name] = df
            continue
        out[name] = df.withColumns({c: F.replace(F.col(c), F.lit(search), F.lit(replacement)) for c in cols})
        row = df.agg(*[F.count_if(F.col(c).contains(search)).alias(c) for c in cols]).collect()[0]
        counts += [(name, c, int(row[c])) for c in cols if row[c]]
    return out, spark.createDataFrame(counts, "table_name string, column string, rows_changed bigint")


# ---------------------------------------------------------------- unreferenced records

def unreferenced_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Courses, activities and groups that nothing refers to; a view alone doesn't make an activity used."""
    courses = load(spark, base_dir, "courses").where("courseid <> 1").select(
        F.lit("course").alias("kind"), F.col("courseid").alias("id"), F.col("fullname").alias("name"))
    enrolled = load(spark, base_dir, "enrolments").select(F.col("courseid").alias("id"))
    modules = load(spark, base_dir, "course_modules").select(F.lit("activity").alias("kind"), F.col("cmid").alias("id"), "name")
    used = (load(spark, base_dir, "logstore").where("contextlevel = 70 and crud <> 'r'")
            .select(F.col("contextinstanceid").alias("id")))
    for table, key in (("quiz_attempts", "quiz"), ("grade_history", "itemid"), ("forum_posts", "cmid")):
        used = used.unionByName(load(spark, base_dir, table).select(F.col(key).alias("id")))
    groups = (load(spark, base_dir, "group_members").groupBy(F.col("groupid").alias("id"))
              .agg(F.min_by("groupname", "memberid").alias("name"), F.count("userid").alias("members"))
              .where("members = 0").select(F.lit("group").alias("kind"), "id", "name"))
    return (unreferenced_rows(courses, enrolled.distinct(), "id")
            .unionByName(unreferenced_rows(modules, used.distinct(), "id")).unionByName(groups))


UNREFERENCED_RECORDS_SQL = """
SELECT 'course' AS kind, courseid AS id, fullname AS name FROM courses c
WHERE courseid <> 1 AND NOT EXISTS (SELECT 1 FROM enrolments e WHERE e.courseid = c.courseid)
UNION ALL SELECT 'activity', cmid, name FROM course_modules m
WHERE NOT EXISTS (SELECT 1 FROM logstore WHERE contextlevel = 70 AND crud <> 'r' AND contextinstanceid = m.cmid)
  AND NOT EXISTS (SELECT 1 FROM quiz_attempts WHERE quiz = m.cmid)
  AND NOT EXISTS (SELECT 1 FROM grade_history WHERE itemid = m.cmid)
  AND NOT EXISTS (SELECT 1 FROM forum_posts p WHERE p.cmid = m.cmid)
UNION ALL SELECT 'group', groupid, arg_min(groupname, memberid) FROM group_members
GROUP BY groupid HAVING count(userid) = 0
"""
