"""Users and memberships: upload merges, cohort sync, participant filters and user lists.

Every job returns a new table and never rewrites its input. Reconciliations are set
operations expressed as one full outer join on the membership key; skew on a shared
value (an empty e-mail, a blank upload username) is aggregated before it is joined back.
"""

from __future__ import annotations

import unicodedata
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from campusflow.session import new_work_dir, written_table
from campusflow.sources.tables import load

NOW = 1769904000
GUEST = 1
SHALLOW = 10_000  # rows up to which a page is found by sorting from the start


@pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC normal form (decomposed accents become single code points)."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def normalized_username(c: Column) -> Column:
    return F.lower(nfc(F.trim(c)))


def normalized_name(c: Column) -> Column:
    return nfc(F.trim(c))


# ---------------------------------------------------------------- upload merge

def label_upload(upload: DataFrame, learners: DataFrame) -> DataFrame:
    """One row per upload line: create, update, unchanged or reject (with a reason).

    Repeated usernames are counted by a group-by on the non-blank usernames and joined
    back, so blank lines (which may be many) never form one hot group.
    """
    lines = upload.select("line", normalized_username(F.col("username")).alias("username"),
                          normalized_name(F.col("firstname")).alias("firstname"),
                          normalized_name(F.col("lastname")).alias("lastname"), "email")
    blank = F.col("username").isNull() | (F.col("username") == "")
    repeats = (lines.where(~blank).groupBy("username").agg(F.count("*").alias("copies"))
               .where(F.col("copies") > 1))
    at_signs = F.length("email") - F.length(F.regexp_replace("email", "@", ""))
    current = (learners.select(F.lower("username").alias("username"), F.col("userid").alias("match_id"),
                               F.col("firstname").alias("cur_first"), F.col("lastname").alias("cur_last"),
                               F.col("email").alias("cur_email"))
               .groupBy("username").agg(F.min_by(F.struct("match_id", "cur_first", "cur_last", "cur_email"),
                                                 "match_id").alias("cur"))
               .select("username", "cur.*"))
    joined = lines.join(repeats, "username", "left").join(current, "username", "left")
    reason = (F.when(blank, "missing username").when(F.col("copies").isNotNull(), "repeated username")
              .when(F.coalesce(at_signs, F.lit(0)) != 1, "invalid email"))
    differs = ((~F.col("firstname").eqNullSafe(F.col("cur_first")))
               | (~F.col("lastname").eqNullSafe(F.col("cur_last")))
               | (~F.lower("email").eqNullSafe(F.lower("cur_email"))))
    action = (F.when(reason.isNotNull(), "reject").when(F.col("match_id").isNull(), "create")
              .when(differs, "update").otherwise("unchanged"))
    return joined.select("line", "username", action.alias("action"), reason.alias("reason"), "match_id",
                         "firstname", "lastname", "email")


def merged_learners(learners: DataFrame, labelled: DataFrame, new_id_base: int) -> DataFrame:
    """The learner table after the upload: updated names and e-mails, and new accounts.

    New accounts get ``new_id_base + line``: line numbers are unique within a file, so ids
    are assigned without ordering the upload in one task.
    """
    updates = labelled.where(F.col("action") == "update").select(
        F.col("match_id").alias("userid"), F.col("firstname").alias("new_first"),
        F.col("lastname").alias("new_last"), F.col("email").alias("new_email"))
    kept = (learners.join(updates, "userid", "left")
            .withColumns({"firstname": F.coalesce("new_first", "firstname"),
                          "lastname": F.coalesce("new_last", "lastname"),
                          "email": F.coalesce("new_email", "email")})
            .drop("new_first", "new_last", "new_email"))
    created = labelled.where(F.col("action") == "create").select(
        (F.lit(new_id_base) + F.col("line")).alias("userid"), "username", "firstname", "lastname", "email",
        F.lit("manual").alias("auth"), F.lit("").alias("country"), F.lit("en").alias("lang"),
        *[F.lit(False).alias(c) for c in ("suspended", "deleted", "trackforums")],
        *[F.lit(0).cast("bigint").alias(c) for c in ("timecreated", "firstaccess", "lastaccess")],
        F.array().cast("array<string>").alias("cohorts"))
    return kept.unionByName(created, allowMissingColumns=True)


def merge_user_upload(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label every upload line; write the merged learner table and the rejected lines."""
    learners = load(spark, base_dir, "learners")
    labelled = label_upload(load(spark, base_dir, "user_uploads"), learners)
    out = out_dir or new_work_dir(spark, "user-upload")
    labelled.write.mode("errorifexists").parquet(f"{out}/labels")
    labels = spark.read.parquet(f"{out}/labels")
    labels.where(F.col("action") == "reject").write.mode("errorifexists").parquet(f"{out}/quarantine")
    top = learners.agg(F.max("userid")).collect()[0][0] or 0
    merged_learners(learners, labels, int(top)).write.mode("errorifexists").parquet(f"{out}/learners")
    return labels.select("line", "username", "action", "reason")


# ---------------------------------------------------------------- cohort enrolment sync

def wanted_cohort_members(courses: DataFrame, learners: DataFrame) -> DataFrame:
    links = courses.select("courseid", F.explode("cohort_links").alias("cohort"))
    members = (learners.where(~F.col("deleted"))
               .select("userid", F.explode("cohorts").alias("cohort")))
    return links.join(members, "cohort").select("courseid", "userid").distinct()


def cohort_sync_plan(courses: DataFrame, learners: DataFrame, enrolments: DataFrame) -> DataFrame:
    wanted = wanted_cohort_members(courses, learners).withColumn("wanted", F.lit(True))
    current = (enrolments.where(F.col("method") == "cohort").select("courseid", "userid").distinct()
               .withColumn("current", F.lit(True)))
    both = wanted.join(current, ["courseid", "userid"], "full_outer")
    action = (F.when(F.col("wanted") & F.col("current"), "keep").when(F.col("wanted"), "add")
              .otherwise("remove"))
    return both.select("courseid", "userid", action.alias("action"))


def apply_cohort_sync(enrolments: DataFrame, plan: DataFrame, new_id_base: int, now: int = NOW) -> DataFrame:
    """The enrolment table after the sync; rows of other methods are untouched.

    New rows get ids above ``new_id_base``, by their partition and place in it.
    """
    removed = plan.where(F.col("action") == "remove").select("courseid", "userid")
    cohort_rows = (enrolments.where(F.col("method") == "cohort")
                   .join(removed, ["courseid", "userid"], "left_anti"))
    others = enrolments.where(~F.col("method").eqNullSafe(F.lit("cohort")))
    added = (plan.where(F.col("action") == "add")
             .select((F.lit(new_id_base + 1) + F.monotonically_increasing_id()).alias("enrolid"), "userid", "courseid", F.lit("cohort").alias("method"),
                     F.lit("student").alias("role"), F.lit(0).alias("status"), F.lit(0).cast("bigint").alias(
                         "timestart"), F.lit(0).cast("bigint").alias("timeend"),
                     F.lit(now).cast("bigint").alias("timecreated"), F.lit(now).cast("bigint").alias("timemodified")))
    return others.unionByName(cohort_rows).unionByName(added)


def sync_cohort_enrolments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """add / keep / remove per (course, user) for cohort enrolments; the new table is written."""
    enrolments = load(spark, base_dir, "enrolments")
    out = out_dir or new_work_dir(spark, "cohort-sync")
    plan = cohort_sync_plan(load(spark, base_dir, "courses"), load(spark, base_dir, "learners"), enrolments)
    plan.write.mode("errorifexists").parquet(f"{out}/plan")
    plan = spark.read.parquet(f"{out}/plan")
    top = enrolments.agg(F.max("enrolid")).collect()[0][0] or 0
    apply_cohort_sync(enrolments, plan, int(top)).write.mode("errorifexists").parquet(f"{out}/enrolments")
    return plan


# ---------------------------------------------------------------- participants filter

def keyword_match(fields: list[str], keywords: list[str], mode: str = "ANY") -> Column:
    """Case-insensitive substring match of keywords over several fields (ANY, ALL or NONE)."""
    words = list(dict.fromkeys(keywords))
    if not words:
        return F.lit(True)
    hits = []
    for w in words:
        hit = F.lit(False)
        for f in fields:
            hit = hit | F.coalesce(F.lower(F.col(f)).contains(w.lower()), F.lit(False))
        hits.append(hit)
    mode = mode.upper()
    if mode == "ALL":
        out = hits[0]
        for h in hits[1:]:
            out = out & h
        return out
    anyhit = hits[0]
    for h in hits[1:]:
        anyhit = anyhit | h
    if mode == "NONE":
        return ~anyhit
    if mode == "ANY":
        return anyhit
    raise ValueError(f"unknown keyword mode {mode!r}")


def participants_of(enrolments: DataFrame, learners: DataFrame, course: int, roles=None, status: str | None = None,
                    keywords=None, mode: str = "ANY", country=None, accesssince: int | None = None,
                    now: int = NOW) -> DataFrame:
    e = enrolments.where(F.col("courseid") == course)
    if roles:
        e = e.where(F.col("role").isin(list(dict.fromkeys(roles))))
    if status == "active":
        e = e.where(F.col("status") == 0)
    elif status == "suspended":
        e = e.where(F.col("status") == 1)
    elif status is not None:
        raise ValueError(f"unknown status {status!r}")
    u = learners.where(~F.col("deleted"))
    u = u.where(keyword_match(["firstname", "lastname", "email", "username"], list(keywords or []), mode))
    if country:
        u = u.where(F.col("country").isin(list(dict.fromkeys(country))))
    if accesssince is not None:
        u = u.where((F.col("lastaccess") == 0) | (F.col("lastaccess") < now - accesssince))
    members = e.select("userid").distinct()
    return u.join(members, "userid", "left_semi").select("userid", "username", "firstname", "lastname")


def participants_filter(spark: SparkSession, base_dir: str, course: int = 2, roles=None, status: str | None = None,
                        keywords=None, mode: str = "ANY", country=None, accesssince: int | None = None,
                        now: int = NOW) -> DataFrame:
    """A course's participants under the optional role, status, keyword, country and access filters."""
    return participants_of(load(spark, base_dir, "enrolments", ["courseid", "userid", "role", "status"]),
                           load(spark, base_dir, "learners"), course, roles, status, keywords, mode, country,
                           accesssince, now)


# ---------------------------------------------------------------- enrolled or not

def users_by_enrolment(learners: DataFrame, enrolments: DataFrame, enrolled: bool) -> DataFrame:
    """Learners in some course (semi join) or in none (anti join); both empty without enrolments."""
    users = learners.where((F.col("userid") != GUEST) & ~F.col("deleted")).select("userid", "username")
    if not enrolments.limit(1).count():
        return users.limit(0)
    ids = enrolments.select("userid")
    return users.join(ids, "userid", "left_semi" if enrolled else "left_anti")


def unenrolled_learners(spark: SparkSession, base_dir: str, enrolled: bool = False) -> DataFrame:
    """Learners enrolled in no course (or in some course); empty when there are no enrolments."""
    return users_by_enrolment(load(spark, base_dir, "learners", ["userid", "username", "deleted"]),
                              load(spark, base_dir, "enrolments", ["userid"]), enrolled)


# ---------------------------------------------------------------- duplicate e-mails

def duplicate_emails_of(learners: DataFrame) -> DataFrame:
    live = learners.where(~F.col("deleted")).select("userid", F.lower(F.trim("email")).alias("email_norm"))
    sizes = live.groupBy(F.col("email_norm").alias("size_key")).agg(F.count("*").alias("group_size"))
    usable = F.col("email_norm").isNotNull() & (F.col("email_norm") != "")
    return (live.join(sizes, live.email_norm.eqNullSafe(sizes.size_key), "left")
            .select("userid", "email_norm", (usable & (F.col("group_size") > 1)).alias("duplicate"),
                    "group_size"))


def duplicate_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each live learner's normalised e-mail, whether another learner shares it, and how many do."""
    return duplicate_emails_of(load(spark, base_dir, "learners", ["userid", "email", "deleted"]))


# ---------------------------------------------------------------- enrolment status

def status_label(now: int = NOW) -> Column:
    s = F.col("status")
    not_current = (F.col("timestart") > now) | ((F.col("timeend") > 0) & (F.col("timeend") <= now))
    return (F.when(s == 1, "suspended").when((s == 0) & not_current, "not current")
            .when(s == 0, "active"))


def enrolment_status_labels(spark: SparkSession, base_dir: str, now: int = NOW) -> DataFrame:
    """Each enrolment labelled active, suspended or not current."""
    e = load(spark, base_dir, "enrolments", ["enrolid", "status", "timestart", "timeend"])
    return e.select("enrolid", status_label(now).alias("label"))


# ---------------------------------------------------------------- user list page

def default_order() -> list[Column]:
    """Most recent access first, then last and first name."""
    return [F.desc("lastaccess"), F.asc("lastname"), F.asc("firstname")]


def sorted_page(df: DataFrame, order: list[Column], offset: int, limit: int, tiebreak: str) -> DataFrame:
    """Rows offset+1 .. offset+limit of ``order`` (ending in a unique column), with their position.

    For a page near the start, Spark keeps only the first offset+limit rows of each partition. For a
    deeper one, the rows are dealt into ranges of the order; their sizes tell in which ranges the page
    lies, and only those are sorted.
    """
    full, before = order + [F.asc(tiebreak)], 0
    if offset + limit > SHALLOW:
        df = written_table(df.repartitionByRange(*full).withColumn("page_range", F.spark_partition_id()), "page-ranges")
        sizes = sorted(df.groupBy("page_range").count().collect())
        ends = dict(zip((part for part, _ in sizes), accumulate(size for _, size in sizes)))
        before = max((end for end in ends.values() if end <= offset), default=0)
        held = [part for part, size in sizes if ends[part] > offset and ends[part] - size < offset + limit]
        df = df.where(F.col("page_range").isin(held)).drop("page_range")
    head = df.orderBy(*full).limit(offset + limit - before)
    ranked = head.withColumn("position", (F.row_number().over(Window.orderBy(*full)) + before).cast("int"))
    return ranked.where(F.col("position") > offset)


def user_browse_page(spark: SparkSession, base_dir: str, order: list[Column] | None = None, offset: int = 0,
                     limit: int = 30, predicate: Column | None = None) -> DataFrame:
    """A page of the user list plus total and matching counts (guest and deleted users left out)."""
    users = load(spark, base_dir, "learners").where((F.col("userid") != GUEST) & ~F.col("deleted"))
    match = predicate if predicate is not None else F.lit(True)
    counts = users.agg(F.count("*").alias("total"),
                       F.count_if(F.coalesce(match, F.lit(False))).alias("matching")).collect()[0]
    page = sorted_page(users, order or default_order(), offset, limit, "userid")
    return page.select("position", "userid", "username", "lastaccess",
                       F.lit(counts.total).cast("bigint").alias("total"),
                       F.lit(counts.matching).cast("bigint").alias("matching"))


# ---------------------------------------------------------------- DuckDB check SQL

MERGE_USER_UPLOAD_SQL = """
WITH u AS (SELECT line, lower(nfc_normalize(trim(username))) AS un, nfc_normalize(trim(firstname)) AS fn,
                  nfc_normalize(trim(lastname)) AS ln, email FROM user_uploads),
d AS (SELECT un FROM u WHERE un <> '' GROUP BY un HAVING count(*) > 1),
cur AS (SELECT lower(username) AS un, min(userid) AS id, arg_min(firstname, userid) AS cf,
               arg_min(lastname, userid) AS cl, arg_min(email, userid) AS ce FROM learners GROUP BY 1),
r AS (SELECT u.*, cur.id, cur.cf, cur.cl, cur.ce,
             CASE WHEN u.un IS NULL OR u.un = '' THEN 'missing username'
                  WHEN u.un IN (SELECT un FROM d) THEN 'repeated username'
                  WHEN length(email) - length(replace(email, '@', '')) <> 1 THEN 'invalid email' END AS reason
      FROM u LEFT JOIN cur ON u.un = cur.un)
SELECT line, un AS username,
       CASE WHEN reason IS NOT NULL THEN 'reject' WHEN id IS NULL THEN 'create'
            WHEN fn IS DISTINCT FROM cf OR ln IS DISTINCT FROM cl OR lower(email) IS DISTINCT FROM lower(ce)
            THEN 'update' ELSE 'unchanged' END AS action, reason
FROM r
"""

SYNC_COHORT_ENROLMENTS_SQL = """
WITH w AS (SELECT DISTINCT c.courseid, l.userid
           FROM (SELECT courseid, unnest(cohort_links) AS cohort FROM courses) c
           JOIN (SELECT userid, unnest(cohorts) AS cohort FROM learners WHERE NOT deleted) l USING (cohort)),
cur AS (SELECT DISTINCT courseid, userid FROM enrolments WHERE method = 'cohort')
SELECT coalesce(w.courseid, cur.courseid) AS courseid, coalesce(w.userid, cur.userid) AS userid,
       CASE WHEN w.userid IS NOT NULL AND cur.userid IS NOT NULL THEN 'keep'
            WHEN w.userid IS NOT NULL THEN 'add' ELSE 'remove' END AS action
FROM w FULL OUTER JOIN cur ON w.courseid = cur.courseid AND w.userid = cur.userid
"""

PARTICIPANTS_FILTER_SQL = """
SELECT userid, username, firstname, lastname FROM learners
WHERE NOT deleted AND userid IN (SELECT userid FROM enrolments WHERE courseid = 2)
"""

UNENROLLED_LEARNERS_SQL = """
SELECT userid, username FROM learners
WHERE userid <> 1 AND NOT deleted AND userid NOT IN (SELECT userid FROM enrolments)
  AND EXISTS (SELECT 1 FROM enrolments)
"""

DUPLICATE_EMAILS_SQL = """
WITH l AS (SELECT userid, lower(trim(email)) AS email_norm FROM learners WHERE NOT deleted)
SELECT userid, email_norm,
       coalesce(email_norm <> '' AND count(*) OVER (PARTITION BY email_norm) > 1, false) AS duplicate,
       count(*) OVER (PARTITION BY email_norm) AS group_size
FROM l
"""

ENROLMENT_STATUS_LABELS_SQL = f"""
SELECT enrolid, CASE WHEN status = 1 THEN 'suspended'
                     WHEN status = 0 AND (timestart > {NOW} OR (timeend > 0 AND timeend <= {NOW})) THEN 'not current'
                     WHEN status = 0 THEN 'active' END AS label
FROM enrolments
"""

USER_BROWSE_PAGE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY lastaccess DESC, lastname, firstname, userid) AS INTEGER) AS position,
         userid, username, lastaccess, count(*) OVER () AS total, count(*) OVER () AS matching
  FROM learners WHERE NOT deleted AND userid <> 1) WHERE position <= 30
"""


def missing_plans(template_cohorts: DataFrame, learners: DataFrame, plans: DataFrame) -> DataFrame:
    """(templateid, userid) pairs of cohort members who still need a learning plan from the template."""
    members = learners.where(~F.col("deleted")).select("userid", F.explode("cohorts").alias("cohort"))
    wanted = template_cohorts.join(members, "cohort").select("templateid", "userid").distinct()
    return wanted.join(plans.select("templateid", "userid"), ["templateid", "userid"], "left_anti")
