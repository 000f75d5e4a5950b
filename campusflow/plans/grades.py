"""Gradebook jobs over the grade history.

Every change of a grade is a ``grade_history`` row. A user's *current* grade on an item
is the row with the greatest ``timemodified`` (ties: greatest id); it does not count
when that row is a delete (action 3) or has no final grade. The current grade is found
with ``max_by`` — a partial aggregation, so a hot (item, user) pair is combined on the
map side rather than sorted in one task. Grade arithmetic stays in exact decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators.joins import latest_row
from campusflow.operators.ordered import group_scan
from campusflow.session import new_work_dir
from campusflow.sources.tables import load
from campusflow.sources.writers import write_grades_xml, write_report

NOW = 1769904000

# Default letter boundaries: (letter, lowest percentage that earns it).
DEFAULT_LETTERS = [("A", 93), ("A-", 90), ("B+", 87), ("B", 83), ("B-", 80), ("C+", 77), ("C", 73),
                   ("C-", 70), ("D+", 67), ("D", 60), ("F", 0)]

# Default lateness rules: (seconds late up to, percent of the maximum deducted).
DEFAULT_PENALTY_RULES = [(86400, 10), (604800, 25), (31536000, 50)]


def current_grades(history: DataFrame) -> DataFrame:
    """(itemid, userid, finalgrade, timemodified) of each pair's live current grade."""
    latest = latest_row(history.select("itemid", "userid", "id", "timemodified", "action", "finalgrade"),
                        ["itemid", "userid"], ["timemodified", "id"])
    return (latest.where((F.col("action") != 3) & F.col("finalgrade").isNotNull())
            .select("itemid", "userid", "finalgrade", "timemodified"))


CURRENT_GRADES_SQL = """
SELECT itemid, userid, finalgrade FROM (
  SELECT *, row_number() OVER (PARTITION BY itemid, userid ORDER BY timemodified DESC, id DESC) rn
  FROM grade_history) WHERE rn = 1 AND action <> 3 AND finalgrade IS NOT NULL
"""


def active_enrolment(now: int) -> Column:
    """Status 0 and inside [timestart, timeend), with 0 meaning unset."""
    return ((F.col("status") == 0) & ((F.col("timestart") == 0) | (F.col("timestart") <= now))
            & ((F.col("timeend") == 0) | (F.col("timeend") > now)))


def graded_items(modules: DataFrame, positive: bool = False) -> DataFrame:
    cond = F.col("grademax").isNotNull()
    if positive:
        cond = cond & (F.col("grademax") > 0)
    return modules.where(cond).select(F.col("cmid").alias("itemid"), "courseid", "grademax")


def grade_export_rows(history: DataFrame, modules: DataFrame, enrolments: DataFrame, learners: DataFrame,
                      course: int | None = None, decimals: int = 1, now: int = NOW) -> DataFrame:
    """Active students' current grades for a course's items, formatted at fixed decimals."""
    items = graded_items(modules)
    students = enrolments.where((F.col("role") == "student") & active_enrolment(now))
    if course is not None:
        items = items.where(F.col("courseid") == course)
        students = students.where(F.col("courseid") == course)
    students = (students.select("userid", "courseid").distinct()
                .join(learners.where(~F.col("deleted")).select("userid", "idnumber"), "userid"))
    grades = current_grades(history).join(items, "itemid")
    score = F.round(F.col("finalgrade"), decimals).cast(f"decimal(38,{decimals})").cast("string")
    return (grades.join(students, ["userid", "courseid"])
            .select("userid", "idnumber", "itemid", score.alias("score")))


def grade_export(spark: SparkSession, base_dir: str, course: int | None = None, decimals: int = 1,
                 now: int = NOW, out_dir: str | None = None) -> DataFrame:
    """Write the export as CSV (header, double quotes) and as results/result XML; return the rows."""
    rows = grade_export_rows(load(spark, base_dir, "grade_history"), load(spark, base_dir, "course_modules"),
                             load(spark, base_dir, "enrolments"), load(spark, base_dir, "learners"),
                             course, decimals, now)
    target = out_dir or new_work_dir(spark, "grade-export")
    write_report(rows, f"{target}/csv", "csv")
    write_grades_xml(rows.select(F.coalesce("idnumber", F.col("userid").cast("string")).alias("student"),
                                 F.col("itemid").cast("string").alias("assignment"), "score"),
                     f"{target}/xml")
    return spark.read.schema("userid bigint, idnumber string, itemid bigint, score string").parquet(
        _write_parquet(rows, f"{target}/rows"))


def _write_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


GRADE_EXPORT_SQL = f"""
WITH cur AS ({CURRENT_GRADES_SQL}),
st AS (SELECT DISTINCT e.userid, e.courseid, l.idnumber FROM enrolments e JOIN learners l USING (userid)
       WHERE NOT l.deleted AND e.role = 'student' AND e.status = 0
         AND (e.timestart = 0 OR e.timestart <= {NOW}) AND (e.timeend = 0 OR e.timeend > {NOW}))
SELECT st.userid, st.idnumber, cur.itemid,
       CAST(CAST(round(cur.finalgrade, 1) AS DECIMAL(38,1)) AS VARCHAR) AS score
FROM cur JOIN course_modules m ON m.cmid = cur.itemid AND m.grademax IS NOT NULL
JOIN st ON st.userid = cur.userid AND st.courseid = m.courseid
"""


def gradebook_totals_of(history: DataFrame, modules: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Course total per enrolled student: 100 * sum(capped grade) / sum(max) over graded items."""
    items = graded_items(modules, positive=True)
    capped = F.least(F.greatest(F.col("finalgrade"), F.lit(0).cast("decimal(18,5)")),
                     F.col("grademax").cast("decimal(18,5)"))
    per_user = (current_grades(history).join(items, "itemid")
                .groupBy("courseid", "userid")
                .agg(F.count(F.lit(1)).alias("graded_items"), F.sum(capped).alias("got"),
                     F.sum("grademax").alias("possible")))
    students = enrolments.where(F.col("role") == "student").select("courseid", "userid").distinct()
    # Whole hundredths of a percent by integer division: half up, rounded once.
    hundredths = F.expr("(cast(got * 100000 as bigint) * 20000 + cast(possible * 100000 as bigint))"
                        " div (2 * cast(possible * 100000 as bigint))")
    pct = hundredths.cast("decimal(18,0)") * F.lit(Decimal("0.01"))
    return (students.join(per_user, ["courseid", "userid"], "left")
            .select("courseid", "userid", F.coalesce("graded_items", F.lit(0)).cast("bigint").alias("graded_items"),
                    F.when(F.col("graded_items") > 0, pct).cast("decimal(8,2)").alias("total_pct")))


def gradebook_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per course and enrolled student: graded items and the course total as a percentage."""
    return gradebook_totals_of(load(spark, base_dir, "grade_history"), load(spark, base_dir, "course_modules"),
                               load(spark, base_dir, "enrolments"))


GRADEBOOK_TOTALS_SQL = f"""
WITH cur AS ({CURRENT_GRADES_SQL}),
g AS (SELECT m.courseid, cur.userid, count(*) n,
             sum(least(greatest(cur.finalgrade, 0), m.grademax)) got, sum(m.grademax) possible
      FROM cur JOIN course_modules m ON m.cmid = cur.itemid AND m.grademax > 0 GROUP BY ALL),
s AS (SELECT DISTINCT courseid, userid FROM enrolments WHERE role = 'student')
SELECT s.courseid, s.userid, coalesce(g.n, 0) AS graded_items,
       CAST(CAST((CAST(g.got * 100000 AS HUGEINT) * 20000 + CAST(g.possible * 100000 AS HUGEINT))
                 // (2 * CAST(g.possible * 100000 AS HUGEINT)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(8,2)) AS total_pct
FROM s LEFT JOIN g USING (courseid, userid)
"""


def grade_summary_of(history: DataFrame, modules: DataFrame) -> DataFrame:
    """Per graded item: users with a current grade and their mean grade (5 places, half up)."""
    per_item = (current_grades(history).groupBy("itemid")
                .agg(F.count(F.lit(1)).alias("graded"), F.sum("finalgrade").alias("total")))
    # Whole hundred-thousandths by one division: half up, rounded once.
    mean = F.expr("(cast(total * 100000 as decimal(38,0)) * 2 + graded) div (2 * graded)").cast("decimal(18,0)")
    return (graded_items(modules).join(per_item, "itemid", "left")
            .select("courseid", "itemid", F.coalesce("graded", F.lit(0)).cast("bigint").alias("graded"),
                    (mean * F.lit(Decimal("0.00001"))).cast("decimal(18,5)").alias("mean_grade")))


def grade_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per graded item: the mean current grade and the number of users graded."""
    return grade_summary_of(load(spark, base_dir, "grade_history"), load(spark, base_dir, "course_modules"))


GRADE_SUMMARY_SQL = f"""
WITH cur AS ({CURRENT_GRADES_SQL})
SELECT m.courseid, m.cmid AS itemid, count(cur.userid) AS graded,
       CAST(CAST((CAST(sum(cur.finalgrade) * 100000 AS HUGEINT) * 2 + count(cur.userid))
                 // (2 * count(cur.userid)) AS DECIMAL(18,0)) * 0.00001 AS DECIMAL(18,5)) AS mean_grade
FROM course_modules m LEFT JOIN cur ON cur.itemid = m.cmid
WHERE m.grademax IS NOT NULL GROUP BY m.courseid, m.cmid
"""


def letter_for(grade: Column, top: Column, boundaries: list[tuple[str, float]]) -> Column:
    """The letter with the greatest lower bound, in percent of ``top``, that ``grade`` reaches; null below every bound."""
    expr = None
    for letter, lower in sorted(boundaries, key=lambda b: -b[1]):
        cond = grade * F.lit(Decimal(100)) >= top * F.lit(Decimal(str(lower))).cast("decimal(10,5)")
        expr = F.when(cond, F.lit(letter)) if expr is None else expr.when(cond, F.lit(letter))
    return expr


def grade_letters_of(history: DataFrame, modules: DataFrame,
                     boundaries: list[tuple[str, float]] | None = None,
                     course_boundaries: dict[int, list[tuple[str, float]]] | None = None) -> DataFrame:
    """Percentage of each current grade and its letter (lower bound inclusive, exact decimals).

    The rule lists are user parameters, so they become one CASE expression: no join at all.
    """
    site = boundaries or DEFAULT_LETTERS
    items = graded_items(modules, positive=True)
    graded = current_grades(history).join(items, "itemid")
    percent = F.col("finalgrade").cast("decimal(30,10)") * F.lit(100) / F.col("grademax").cast("decimal(30,10)")
    letter = letter_for(F.col("finalgrade"), F.col("grademax"), site)
    for cid, rules in (course_boundaries or {}).items():
        letter = F.when(F.col("courseid") == cid, letter_for(F.col("finalgrade"), F.col("grademax"), rules)).otherwise(letter)
    return (graded.withColumn("pct_exact", percent)
            .select("itemid", "userid", F.col("pct_exact").cast("decimal(18,5)").alias("percent"),
                    letter.alias("letter")))


def grade_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current grade's percentage mapped to a letter by lower-inclusive bands."""
    return grade_letters_of(load(spark, base_dir, "grade_history"), load(spark, base_dir, "course_modules"))


GRADE_LETTERS_SQL = f"""
WITH cur AS ({CURRENT_GRADES_SQL}),
p AS (SELECT cur.itemid, cur.userid,
             CAST(cur.finalgrade AS DECIMAL(38,10)) * 100 / CAST(m.grademax AS DECIMAL(38,10)) AS pct
      FROM cur JOIN course_modules m ON m.cmid = cur.itemid AND m.grademax > 0)
SELECT itemid, userid, CAST(pct AS DECIMAL(18,5)) AS percent,
  CASE WHEN pct >= 93 THEN 'A' WHEN pct >= 90 THEN 'A-' WHEN pct >= 87 THEN 'B+' WHEN pct >= 83 THEN 'B'
       WHEN pct >= 80 THEN 'B-' WHEN pct >= 77 THEN 'C+' WHEN pct >= 73 THEN 'C' WHEN pct >= 70 THEN 'C-'
       WHEN pct >= 67 THEN 'D+' WHEN pct >= 60 THEN 'D' WHEN pct >= 0 THEN 'F' END AS letter
FROM p
"""


def attempt_grades_of(attempts: DataFrame, modules: DataFrame) -> DataFrame:
    """One grade per (quiz, user) by the quiz's method: 1 highest, 2 mean, 3 first, 4 last attempt."""
    used = attempts.where((F.col("state") == "finished") & ~F.col("preview") & F.col("sumgrades").isNotNull())
    per_user = (used.groupBy("quiz", "userid")
                .agg(F.max("sumgrades").alias("g1"), F.avg("sumgrades").alias("g2"),
                     F.min_by("sumgrades", F.struct("attempt", "attemptid")).alias("g3"),
                     F.max_by("sumgrades", F.struct("attempt", "attemptid")).alias("g4"),
                     F.count(F.lit(1)).alias("attempts")))
    methods = modules.select(F.col("cmid").alias("quiz"), "grademethod")
    method = F.coalesce(F.col("grademethod"), F.lit(1))
    grade = (F.when(method == 2, F.col("g2")).when(method == 3, F.col("g3"))
             .when(method == 4, F.col("g4")).otherwise(F.col("g1")))
    return (per_user.join(methods, "quiz", "left")
            .select("quiz", "userid", F.round(grade, 5).cast("decimal(18,5)").alias("grade"), "attempts"))


def attempt_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's quiz attempts reduced to one grade by the quiz's grading method."""
    return attempt_grades_of(load(spark, base_dir, "quiz_attempts"), load(spark, base_dir, "course_modules"))


ATTEMPT_GRADES_SQL = """
WITH u AS (SELECT * FROM quiz_attempts WHERE state = 'finished' AND NOT preview AND sumgrades IS NOT NULL),
a AS (SELECT quiz, userid, max(sumgrades) g1, avg(sumgrades) g2,
             arg_min(sumgrades, attempt * 1000000000 + attemptid) g3,
             arg_max(sumgrades, attempt * 1000000000 + attemptid) g4, count(*) n FROM u GROUP BY ALL)
SELECT a.quiz, a.userid,
       CAST(round(CASE coalesce(m.grademethod, 1) WHEN 2 THEN g2 WHEN 3 THEN g3 WHEN 4 THEN g4 ELSE g1 END, 5)
            AS DECIMAL(18,5)) AS grade, a.n AS attempts
FROM a LEFT JOIN course_modules m ON m.cmid = a.quiz
"""


SUBMITTED_EVENT = "\\mod_assign\\event\\assessable_submitted"


def penalty_for(lateness: Column, rules: list[tuple[int, float]]) -> Column:
    """Penalty of the smallest threshold >= lateness, else of the last (largest) rule."""
    ordered = sorted(rules)
    expr = None
    for threshold, pct in ordered:
        cond = lateness <= F.lit(threshold)
        value = F.lit(pct).cast("decimal(5,2)")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(ordered[-1][1]).cast("decimal(5,2)"))


def late_penalties_of(history: DataFrame, modules: DataFrame, log: DataFrame,
                      rules: list[tuple[int, float]] | None = None) -> DataFrame:
    """Deduct the lateness penalty (percent of the maximum) from late current grades, floored at 0."""
    rules = rules or DEFAULT_PENALTY_RULES
    submitted = (log.where((F.col("eventname") == SUBMITTED_EVENT) & (F.col("contextlevel") == 70))
                 .groupBy(F.col("contextinstanceid").alias("itemid"), "userid")
                 .agg(F.max("timecreated").alias("submitted")))
    due = modules.where((F.col("duedate") > 0) & F.col("grademax").isNotNull()).select(
        F.col("cmid").alias("itemid"), "duedate", "grademax")
    late = (submitted.join(due, "itemid")
            .withColumn("lateness", F.col("submitted") - F.col("duedate")).where(F.col("lateness") > 0))
    pct = penalty_for(F.col("lateness"), rules)
    deducted = F.col("finalgrade") - F.col("grademax").cast("decimal(18,5)") * F.col("penalty_pct") / F.lit(100)
    return (late.join(current_grades(history), ["itemid", "userid"])
            .withColumn("penalty_pct", pct)
            .select("itemid", "userid", F.col("lateness").cast("bigint"), "penalty_pct",
                    F.greatest(deducted, F.lit(0)).cast("decimal(18,5)").alias("penalized")))


def late_penalties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current assignment grades less the late-submission penalty that the lateness rules give."""
    log = load(spark, base_dir, "logstore", ["eventname", "contextlevel", "contextinstanceid", "userid",
                                             "timecreated"])
    return late_penalties_of(load(spark, base_dir, "grade_history"), load(spark, base_dir, "course_modules"), log)


LATE_PENALTIES_SQL = f"""
WITH cur AS ({CURRENT_GRADES_SQL}),
s AS (SELECT contextinstanceid itemid, userid, max(timecreated) t FROM logstore
      WHERE eventname = '\\mod_assign\\event\\assessable_submitted' AND contextlevel = 70 GROUP BY ALL),
l AS (SELECT s.itemid, s.userid, s.t - m.duedate AS lateness, m.grademax FROM s
      JOIN course_modules m ON m.cmid = s.itemid AND m.duedate > 0 AND m.grademax IS NOT NULL
      WHERE s.t - m.duedate > 0),
p AS (SELECT l.*, cur.finalgrade,
        CAST(CASE WHEN lateness <= 86400 THEN 10 WHEN lateness <= 604800 THEN 25 ELSE 50 END AS DECIMAL(5,2)) pp
      FROM l JOIN cur USING (itemid, userid))
SELECT itemid, userid, lateness, pp AS penalty_pct,
       CAST(greatest(finalgrade - grademax * pp / 100, 0) AS DECIMAL(18,5)) AS penalized FROM p
"""


def grade_as_of_of(history: DataFrame, at: int = 1764547200) -> DataFrame:
    """Each (item, user) grade as it stood at ``at``: the latest change at or before it."""
    rows = history.where(F.col("timemodified") <= at).select("itemid", "userid", "id", "timemodified", "action",
                                                             "finalgrade")
    latest = latest_row(rows, ["itemid", "userid"], ["timemodified", "id"])
    return latest.select("itemid", "userid",
                         F.when(F.col("action") != 3, F.col("finalgrade")).alias("finalgrade"), "timemodified")


def grade_as_of(spark: SparkSession, base_dir: str, at: int = 1764547200) -> DataFrame:
    """Each user's grade on an item as it stood at the given time."""
    return grade_as_of_of(load(spark, base_dir, "grade_history"), at)


GRADE_AS_OF_SQL = """
SELECT itemid, userid, CASE WHEN action <> 3 THEN finalgrade END AS finalgrade, timemodified FROM (
  SELECT *, row_number() OVER (PARTITION BY itemid, userid ORDER BY timemodified DESC, id DESC) rn
  FROM grade_history WHERE timemodified <= 1764547200) WHERE rn = 1
"""


def grade_criteria_report_of(history: DataFrame, modules: DataFrame, criterion: str | Column = "finalgrade >= gradepass") -> DataFrame:
    """Per graded item, the current grades that meet ``criterion`` and the spread of all of them.

    ``criterion`` sees the grade's and its item's columns; where it is null, the grade doesn't match.
    """
    items = modules.where(F.col("grademax").isNotNull()).withColumn("itemid", F.col("cmid"))
    rows = current_grades(history).join(items, "itemid")
    rows = rows.select("itemid", "userid", "finalgrade", (F.expr(criterion) if isinstance(criterion, str) else criterion).alias("hit"))
    grade, hit = F.col("finalgrade"), lambda value: F.when(F.col("hit"), F.col(value))
    equal = F.min(grade) == F.max(grade)  # rounding could leave a trace of a spread
    per_item = rows.groupBy("itemid").agg(
        F.count("*").alias("graded"), F.count(hit("userid")).alias("matched"), F.sum(hit("finalgrade")).alias("total"),
        F.min(hit("userid")).alias("userid"),
        F.when(F.count("*") > 1, F.when(equal, 0.0).otherwise(F.stddev_samp(grade))).alias("deviation"),
        F.when(equal, 0.0).otherwise(F.stddev_pop(grade)).alias("deviation_pop"))
    none = lambda name: F.coalesce(name, F.lit(0))
    return items.select("itemid").join(per_item, "itemid", "left").select(
        "itemid", none("graded").alias("graded"), none("matched").alias("matched"),
        none("total").cast("decimal(28,5)").alias("total"),
        F.when(F.col("matched") > 0, F.col("total").cast("double") / F.col("matched")).alias("mean"),
        F.when(F.col("matched") == 1, F.col("userid")).alias("only_userid"), "deviation", "deviation_pop")


def grade_criteria_report(spark: SparkSession, base_dir: str, criterion: str | Column = "finalgrade >= gradepass") -> DataFrame:
    """Per graded item: how many current grades meet a criterion, their total and mean, and the spread of all grades."""
    return grade_criteria_report_of(load(spark, base_dir, "grade_history"), load(spark, base_dir, "course_modules"), criterion)


GRADE_CRITERIA_REPORT_SQL = f"""
WITH g AS ({CURRENT_GRADES_SQL}),
r AS (SELECT cmid AS itemid, g.userid, finalgrade, coalesce(finalgrade >= gradepass, false) AS hit
      FROM course_modules LEFT JOIN g ON g.itemid = cmid WHERE grademax IS NOT NULL)
SELECT itemid, count(finalgrade) AS graded, count(*) FILTER (hit) AS matched,
       coalesce(sum(finalgrade) FILTER (hit), 0) AS total, CAST(sum(finalgrade) FILTER (hit) AS DOUBLE) / nullif(count(*) FILTER (hit), 0) AS mean,
       CASE WHEN count(*) FILTER (hit) = 1 THEN max(userid) FILTER (hit) END AS only_userid,
       stddev_samp(CAST(finalgrade AS DOUBLE)) AS deviation, stddev_pop(CAST(finalgrade AS DOUBLE)) AS deviation_pop
FROM r GROUP BY itemid
"""


def grade_changes_of(history: DataFrame) -> DataFrame:
    """The versions of each (item, user) grade whose value differs from the one before.

    A deleted grade (action 3) has no value, as there is none before the first version.
    """
    versions = history.select("id", "itemid", "userid", "loggeduser", "source", "timemodified",
                              F.when(F.col("action") != 3, F.col("finalgrade")).alias("newgrade"))
    scanned = group_scan(versions, ["itemid", "userid"], ["timemodified", "id"], cut=F.expr("timemodified div 2592000"),
                         carry=["newgrade"])
    return (scanned.where(~F.col("newgrade").eqNullSafe(F.col("prev_newgrade")))
            .select("id", "itemid", "userid", "loggeduser", "source", "timemodified",
                    F.col("prev_newgrade").alias("oldgrade"), "newgrade"))


def grade_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade history report: every change of a grade, the value before and after it, and who made it."""
    return grade_changes_of(load(spark, base_dir, "grade_history"))


GRADE_CHANGES_SQL = """
WITH v AS (SELECT *, CASE WHEN action <> 3 THEN finalgrade END AS newgrade FROM grade_history),
c AS (SELECT *, lag(newgrade) OVER (PARTITION BY itemid, userid ORDER BY timemodified, id) AS oldgrade FROM v)
SELECT id, itemid, userid, loggeduser, source, timemodified, oldgrade, newgrade FROM c WHERE newgrade IS DISTINCT FROM oldgrade
"""
