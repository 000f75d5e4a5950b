"""Instructor and student dashboard jobs over the exported score sheet.

The score sheet (``submissions``) has one row per answered question: course shortname,
assignment name, student number, question, score and plagiarism share. Values compare
exactly (case and trailing spaces make different courses). Every job computes all
groups at once: scan, partial aggregate, shuffle on the group key, final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.operators.joins import join_on_keys
from campusflow.operators.ordered import group_scan
from campusflow.sources.tables import load

GROUP = ["course", "assignment"]


def submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The score sheet, read with its declared schema."""
    return load(spark, base_dir, "submissions")


def assignment_kpis_of(sub: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Per course and assignment: distinct students, mean score (half-even, 2 places), flagged rows.

    The mean is over rows, not students; a row is flagged when plagiarism is strictly
    above the threshold. Null course or assignment values form their own groups.
    """
    return (sub.groupBy(*GROUP)
            .agg(F.count_distinct("student").alias("students"),
                 F.bround(F.avg("score"), 2).alias("avg_score"),
                 F.count_if(F.col("plagiarism") > F.lit(threshold)).alias("plagiarism_flags")))


def assignment_kpis(spark: SparkSession, base_dir: str, threshold: float = 0.15) -> DataFrame:
    """Per course and assignment: distinct students, mean score (2 places, half to even) and rows flagged for plagiarism."""
    return assignment_kpis_of(submissions(spark, base_dir), threshold)


ASSIGNMENT_KPIS_SQL = """
SELECT course, assignment,
       count(DISTINCT student) AS students,
       round_even(avg(score), 2) AS avg_score,
       count(*) FILTER (WHERE plagiarism > 0.15) AS plagiarism_flags
FROM submissions GROUP BY course, assignment
"""


def question_means_of(sub: DataFrame) -> DataFrame:
    """Mean score and row count per question within each course and assignment."""
    return (sub.where(F.col("question").isNotNull())
            .groupBy(*GROUP, "question")
            .agg(F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("rows")))


def question_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean score and row count per question within each course and assignment."""
    return question_means_of(submissions(spark, base_dir))


QUESTION_MEANS_SQL = """
SELECT course, assignment, question, avg(score) AS mean_score, count(*) AS rows
FROM submissions WHERE question IS NOT NULL GROUP BY course, assignment, question
"""


def student_progress_of(sub: DataFrame) -> DataFrame:
    """Each student's score series per question, numbered by assignment then score (nulls last).

    Rows equal in every column are interchangeable, so ordering by all columns makes
    the numbering well defined. The per-(student, question) mean is aggregated and
    joined back instead of being computed in a window.
    """
    rows = sub.where(F.col("student").isNotNull() & F.col("question").isNotNull())
    missing = F.col("score").isNull()
    scanned = group_scan(rows, ["student", "question"], ["assignment", missing, "score", "course", "plagiarism"],
                         cut=F.struct("assignment", missing, F.rint("score")))
    means = rows.groupBy("student", "question").agg(F.avg("score").alias("question_mean"))
    return (scanned.join(means, ["student", "question"], "left")
            .select("student", "question", F.col("position").cast("int").alias("position"),
                    "course", "assignment", "score", "question_mean"))


def student_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each student's score series per question across assignments, with the student's mean per question."""
    return student_progress_of(submissions(spark, base_dir))


STUDENT_PROGRESS_SQL = """
SELECT student, question,
       CAST(row_number() OVER (PARTITION BY student, question
                               ORDER BY assignment, score NULLS LAST, course, plagiarism) AS INTEGER) AS position,
       course, assignment, score,
       avg(score) OVER (PARTITION BY student, question) AS question_mean
FROM submissions WHERE student IS NOT NULL AND question IS NOT NULL
"""


def score_histogram_of(sub: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width bins from each group's minimum to maximum; the last bin includes the maximum.

    Every bin is listed, zero counts included; a constant group gets one bin.
    """
    scored = sub.where(F.col("score").isNotNull())
    bounds = scored.groupBy(*GROUP).agg(F.min("score").alias("lo"), F.max("score").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    grid = (bounds.withColumn("n_bins", F.when(F.col("lo") < F.col("hi"), F.lit(bins)).otherwise(F.lit(1)))
            .withColumn("bin", F.explode(F.sequence(F.lit(1), F.col("n_bins"))))
            .withColumn("lower", F.when(F.col("n_bins") == 1, F.col("lo"))
                        .otherwise(F.col("lo") + (F.col("bin") - 1) * width))
            .withColumn("upper", F.when(F.col("n_bins") == 1, F.col("lo"))
                        .otherwise(F.col("lo") + F.col("bin") * width)))
    # bin of each row: the bounds side is one row per group, joined on the group key
    located = (join_on_keys(scored, bounds, GROUP, "inner")
               .withColumn("bin", F.when(F.col("lo") < F.col("hi"),
                                         F.least(F.lit(bins), F.floor((F.col("score") - F.col("lo")) / width) + 1))
                           .otherwise(F.lit(1)).cast("int"))
               .groupBy(*GROUP, "bin").agg(F.count(F.lit(1)).alias("count")))
    joined = join_on_keys(grid, located, GROUP + ["bin"], "left")
    return joined.select(*GROUP, F.col("bin").cast("int").alias("bin"), "lower", "upper",
                         F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def score_histogram(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width score bins per course and assignment from the group's minimum to its maximum, empty bins included."""
    return score_histogram_of(submissions(spark, base_dir), bins)


SCORE_HISTOGRAM_SQL = """
WITH b AS (SELECT course, assignment, min(score) lo, max(score) hi FROM submissions
           WHERE score IS NOT NULL GROUP BY course, assignment),
grid AS (SELECT course, assignment, lo, hi, CAST(i AS INTEGER) AS bin FROM b,
         range(1, CASE WHEN lo < hi THEN 11 ELSE 2 END) t(i)),
located AS (SELECT s.course, s.assignment,
              CAST(CASE WHEN lo < hi THEN least(10, floor((score - lo) / ((hi - lo) / 10)) + 1) ELSE 1 END AS INTEGER) bin,
              count(*) n
            FROM submissions s JOIN b ON s.course IS NOT DISTINCT FROM b.course
                                   AND s.assignment IS NOT DISTINCT FROM b.assignment
            WHERE score IS NOT NULL GROUP BY ALL)
SELECT g.course, g.assignment, g.bin,
       CASE WHEN lo < hi THEN lo + (g.bin - 1) * ((hi - lo) / 10) ELSE lo END AS lower,
       CASE WHEN lo < hi THEN lo + g.bin * ((hi - lo) / 10) ELSE lo END AS upper,
       coalesce(l.n, 0) AS count
FROM grid g LEFT JOIN located l ON g.course IS NOT DISTINCT FROM l.course
  AND g.assignment IS NOT DISTINCT FROM l.assignment AND g.bin = l.bin
"""


def standardized_scores_of(sub: DataFrame) -> DataFrame:
    """z = (score - group mean) / group sample deviation; null for a null score or sd <= 0."""
    stats = sub.groupBy(*GROUP).agg(F.avg("score").alias("mu"), F.stddev_samp("score").alias("sd"))
    joined = join_on_keys(sub, stats, GROUP, "left")
    z = F.when(F.col("sd") > 0, (F.col("score") - F.col("mu")) / F.col("sd"))
    return joined.select(*GROUP, "student", "question", "score", z.alias("z"))


def standardized_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each submission score standardised within its course and assignment (sample deviation; null when it is 0)."""
    return standardized_scores_of(submissions(spark, base_dir))


STANDARDIZED_SCORES_SQL = """
WITH st AS (SELECT course, assignment, avg(score) mu, stddev_samp(score) sd FROM submissions GROUP BY ALL)
SELECT s.course, s.assignment, s.student, s.question, s.score,
       CASE WHEN sd > 0 THEN (s.score - mu) / sd END AS z
FROM submissions s JOIN st ON s.course IS NOT DISTINCT FROM st.course
                          AND s.assignment IS NOT DISTINCT FROM st.assignment
"""


def score_trend_of(sub: DataFrame, kind: str = "linear") -> DataFrame:
    """Per student, least squares of mean score against assignment order (x = 1, 2, ... by name).

    ``kind='log'`` fits y = a + b ln x. Points are (x, y) pairs with a non-null mean;
    students with fewer than two points are left out.
    """
    if kind not in ("linear", "log"):
        raise ValueError("kind must be 'linear' or 'log'")
    points = (sub.where(F.col("student").isNotNull())
              .groupBy("student", "assignment").agg(F.avg("score").alias("y")))
    # one row per (student, assignment) remains, so this window sees bounded groups
    ranked = points.withColumn("x", F.dense_rank().over(
        Window.partitionBy("student").orderBy(F.col("assignment").asc_nulls_first())).cast("double"))
    xv = F.ln(F.col("x")) if kind == "log" else F.col("x")
    ranked = ranked.withColumn("xv", xv)
    return (ranked.groupBy("student")
            .agg(F.regr_count("y", "xv").alias("n"), F.regr_intercept("y", "xv").alias("intercept"),
                 F.regr_slope("y", "xv").alias("slope"), F.regr_r2("y", "xv").alias("r2"))
            .where(F.col("n") >= 2))


def score_trend(spark: SparkSession, base_dir: str, kind: str = "linear") -> DataFrame:
    """Per student, the least-squares trend of score against assignment order, linear or logarithmic."""
    return score_trend_of(submissions(spark, base_dir), kind)


def score_quantiles_of(sub: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per group (each within 1/accuracy of the exact rank)."""
    q = F.percentile_approx("score", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return (sub.where(F.col("score").isNotNull()).groupBy(*GROUP)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(*GROUP, "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


def score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate score quartiles per course and assignment."""
    return score_quantiles_of(submissions(spark, base_dir))
