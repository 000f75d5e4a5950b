"""Enrolments that end, and enrolments called for by a user upload file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.plans.membership import NOW, label_upload, merged_learners
from campusflow.session import new_work_dir, written_table
from campusflow.sources.tables import load


def enrolment_expirations(spark: SparkSession, base_dir: str, now: int = NOW, notice: int = 604800,
                          out_dir: str | None = None) -> DataFrame:
    """Enrolments to suspend because they have ended, and those that end soon; the new table is written."""
    enrolments = load(spark, base_dir, "enrolments")
    live = (F.col("status") == 0) & (F.col("timeend") > 0)
    ended = live & (F.col("timeend") <= now)
    out = out_dir or new_work_dir(spark, "expirations")
    (enrolments.withColumn("status", F.when(ended, F.lit(1)).otherwise(F.col("status")))
     .write.parquet(f"{out}/enrolments"))
    return (enrolments.where(live & (F.col("timeend") <= now + notice))
            .select("enrolid", "userid", "courseid", "timeend", F.when(ended, "suspend").otherwise("notify").alias("action")))


ENROLMENT_EXPIRATIONS_SQL = """
SELECT enrolid, userid, courseid, timeend, CASE WHEN timeend <= 1769904000 THEN 'suspend' ELSE 'notify' END AS action
FROM enrolments WHERE status = 0 AND timeend > 0 AND timeend <= 1769904000 + 604800
"""


def called_for(lines: DataFrame, courses: DataFrame) -> DataFrame:
    """(``line``, ``username``, ``courseid``, ``method``, ``role``) that upload lines call for.

    A line names a course by its short name, and those linked to its cohort.
    """
    plain = lambda name: F.lower(F.trim(name))
    named = (courses.groupBy(plain("shortname").alias("course")).agg(F.min("courseid").alias("courseid"))
             .where("course <> ''"))
    role = F.coalesce(F.nullif(plain("role1"), F.lit("")), F.lit("student"))
    manual = (lines.withColumn("course", plain("course1")).join(named, "course")
              .select("line", "username", "courseid", F.lit("manual").alias("method"), role.alias("role")))
    linked = courses.select("courseid", F.explode(F.array_distinct("cohort_links")).alias("cohort")).where("cohort <> ''")
    cohort = (lines.withColumn("cohort", F.trim("cohort1")).join(linked, "cohort")
              .select("line", "username", "courseid", F.lit("cohort").alias("method"), F.lit("student").alias("role")))
    return manual.unionByName(cohort)


def upload_enrolments(spark: SparkSession, base_dir: str, now: int = NOW, out_dir: str | None = None) -> DataFrame:
    """Enrol the users of an upload file in the courses it names and in those linked to their cohorts.

    Writes the learners with the new accounts and the uploaded cohorts, the enrolments with the new rows,
    and the lines that name an unknown course.
    """
    learners, courses, enrolments = (load(spark, base_dir, name) for name in ("learners", "courses", "enrolments"))
    upload = load(spark, base_dir, "user_uploads")
    out = out_dir or new_work_dir(spark, "upload-enrolments")
    # A deleted account doesn't take part: its user gets a new one.
    labels = written_table(label_upload(upload, learners.where("not deleted")), "upload-labels")
    lines = (labels.where("action <> 'reject'").select("line", "username", "match_id")
             .join(upload.select("line", "cohort1", "course1", "role1"), "line"))
    wanted = called_for(lines, courses).join(lines.select("line", "match_id"), "line")
    current = enrolments.select(F.col("userid").alias("match_id"), "courseid", "method").distinct().withColumn("held", F.lit(True))
    plan = written_table(wanted.join(current, ["match_id", "courseid", "method"], "left").select(
        "line", "username", "courseid", "method", "role", F.col("match_id").alias("userid"),
        F.when(F.col("held"), "keep").otherwise("add").alias("action")), "upload-plan")

    last_user, last_enrolment = (table.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
                                 for table, key in ((learners, "userid"), (enrolments, "enrolid")))
    userid = F.coalesce("match_id", F.lit(last_user) + F.col("line"))
    cohorts = lines.where("trim(cohort1) <> ''").groupBy(userid.alias("userid")).agg(F.collect_set(F.trim("cohort1")).alias("more"))
    (merged_learners(learners, labels, last_user).join(cohorts, "userid", "left")
     .withColumn("cohorts", F.when(F.col("more").isNull(), F.col("cohorts")).otherwise(F.array_union("cohorts", "more")))
     .drop("more").write.parquet(f"{out}/learners"))
    # A line calls for few courses, which are numbered within the line.
    turn = F.row_number().over(Window.partitionBy("line").orderBy("courseid", "method"))
    most = F.lit(2 * max(courses.count(), 1))
    added = plan.where("action = 'add'").select(
        (F.lit(last_enrolment) + F.col("line") * most + turn).alias("enrolid"),
        F.coalesce("userid", F.lit(last_user) + F.col("line")).alias("userid"), "courseid", "method", "role",
        F.lit(0).alias("status"), F.lit(now).cast("bigint").alias("timestart"), F.lit(0).cast("bigint").alias("timeend"),
        *[F.lit(now).cast("bigint").alias(c) for c in ("timecreated", "timemodified")])
    enrolments.unionByName(added).write.parquet(f"{out}/enrolments")
    found = plan.where("method = 'manual'").select("line")
    lines.where("trim(course1) <> ''").join(found, "line", "left_anti").drop("match_id").write.parquet(f"{out}/unknown-courses")
    return plan.drop("line")


UPLOAD_ENROLMENTS_SQL = """
WITH u AS (SELECT *, lower(nfc_normalize(trim(username))) AS name FROM user_uploads),
ok AS (SELECT * FROM u WHERE name <> '' AND len(email) - len(replace(email, '@', '')) = 1
         AND name IN (SELECT name FROM u GROUP BY name HAVING count(*) = 1)),
called AS (
  SELECT name, (SELECT min(courseid) FROM courses WHERE lower(trim(shortname)) = lower(trim(course1))) AS courseid,
         'manual' AS method, coalesce(nullif(lower(trim(role1)), ''), 'student') AS role FROM ok WHERE trim(course1) <> ''
  UNION ALL
  SELECT name, courseid, 'cohort', 'student' FROM ok JOIN courses
    ON trim(cohort1) <> '' AND list_contains(cohort_links, trim(cohort1))),
live AS (SELECT lower(username) AS name, min(userid) AS userid FROM learners WHERE NOT deleted GROUP BY ALL)
SELECT c.name AS username, c.courseid, c.method, c.role, l.userid,
       CASE WHEN EXISTS (SELECT 1 FROM enrolments e WHERE e.userid = l.userid AND e.courseid = c.courseid
                         AND e.method = c.method) THEN 'keep' ELSE 'add' END AS action
FROM called c LEFT JOIN live l USING (name) WHERE c.courseid IS NOT NULL
"""
