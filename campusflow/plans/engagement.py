"""Engagement indicators, the feature matrix, and the prediction models built on it.

Indicators are computed for every student enrolment and time range at once. Log rows
are joined to activities on the cmid and to the course's ranges on courseid (a keyed
join; the range side holds n rows per course), so no join is ever unkeyed. Dense
outputs (students times ranges) are expanded inside a course.

The depth and breadth levels follow the activity types' potential levels; the rules
for what reaches each level are this library's reading of the indicator names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.plans.grades import NOW, active_enrolment, gradebook_totals_of
from campusflow.plans.ranges import accumulative_ranges_of
from campusflow.session import cut_lineage, new_work_dir, written_table
from campusflow.sources.tables import load

WRITES = ["c", "u", "d"]

# Potential cognitive depth per activity type (choice and feedback depend on their options).
COGNITIVE_LEVELS = {"assign": 5, "quiz": 5, "workshop": 5, "forum": 4, "bigbluebuttonbn": 4,
                    "lti": 3, "scorm": 3, "lesson": 3, "data": 2, "glossary": 2, "wiki": 2}

# Activity types whose potential social breadth is 2; all others are 1.
SOCIAL_TWO = ["assign", "quiz", "workshop", "forum", "lesson", "lti", "scorm", "choice", "feedback"]


def cognitive_potential(modname: Column, options: Column) -> Column:
    showresults = F.get_json_object(options, "$.showresults").try_cast("int")
    publish = F.get_json_object(options, "$.publish_stats").try_cast("int")
    expr = F.when(modname == "choice", F.when(showresults.isin(0, 4), F.lit(2)).otherwise(F.lit(3)))
    expr = expr.when(modname == "feedback", F.when(publish == 1, F.lit(3)).otherwise(F.lit(2)))
    for name, level in COGNITIVE_LEVELS.items():
        expr = expr.when(modname == name, F.lit(level))
    return expr.otherwise(F.lit(1))


def social_potential(modname: Column) -> Column:
    return F.when(modname.isin(SOCIAL_TWO), F.lit(2)).otherwise(F.lit(1))


@dataclass
class Inputs:
    log: DataFrame
    enrolments: DataFrame
    modules: DataFrame
    courses: DataFrame
    learners: DataFrame | None = None
    history: DataFrame | None = None


def load_inputs(spark: SparkSession, base_dir: str) -> Inputs:
    return Inputs(
        log=load(spark, base_dir, "logstore", ["id", "eventname", "crud", "contextlevel", "contextinstanceid",
                                               "userid", "courseid", "timecreated"]),
        enrolments=load(spark, base_dir, "enrolments"),
        modules=load(spark, base_dir, "course_modules"),
        courses=load(spark, base_dir, "courses"),
        learners=load(spark, base_dir, "learners"),
        history=load(spark, base_dir, "grade_history"))


def student_samples(enrolments: DataFrame) -> DataFrame:
    return enrolments.where(F.col("role") == "student").select("courseid", "userid").distinct()


def course_bounds(ranges: DataFrame) -> DataFrame:
    """Per course: the shared start of its accumulative ranges, the sorted range ends, and n.

    One small row per course; it grows with the number of courses, so the join to the log is
    left to Spark's size check (broadcast while small, else a shuffle join with AQE skew
    splitting of a busy course).
    """
    return ranges.groupBy("courseid").agg(F.min("range_start").alias("c_start"),
                                          F.array_sort(F.collect_list("range_end")).alias("ends"),
                                          F.count(F.lit(1)).alias("n_ranges"))


MAX_RANGES = 10


def bucket_of(t: Column) -> Column:
    """Index of the first range an event falls in (ranges share their start, so range i holds
    buckets 0..i); -1 before the start, n at or after the last end. Plain comparisons against
    the at most ten range ends keep the expression in generated code."""
    passed = F.lit(0)
    for j in range(1, MAX_RANGES + 1):
        passed = passed + F.coalesce((t >= F.try_element_at(F.col("ends"), F.lit(j))).cast("int"), F.lit(0))
    return F.when(t < F.col("c_start"), F.lit(-1)).otherwise(passed)


def _activity_rows(inp: Inputs, ranges: DataFrame) -> DataFrame:
    """Log rows at the course's activities inside its ranges, each with one bucket.

    Each row lands in exactly one bucket, so nothing is multiplied by the number of ranges.
    Rows of non-students are left to the map-side partial aggregation (dropping them first
    would need a shuffle of the whole log against the enrolments) and fall out at the grid.
    """
    acts = inp.modules.select("cmid", "courseid")
    rows = (inp.log.where(F.col("contextlevel") == 70)
            .select("id", "eventname", "crud", "userid", "timecreated", F.col("contextinstanceid").alias("cmid"))
            .join(acts, "cmid")
            .join(course_bounds(ranges), "courseid")
            .withColumn("bucket", bucket_of(F.col("timecreated"))))
    return rows.where((F.col("bucket") >= 0) & (F.col("bucket") < F.col("n_ranges")))


def activity_range_flags(inp: Inputs, ranges: DataFrame) -> DataFrame:
    """Per (course, user, activity, range): every flag and time the depth and breadth rules use.

    One aggregation over the log rows per bucket, written once; buckets 0..i are then
    combined into range i (min, max and any combine exactly). The first view after the first
    write needs the activity's first write, so it is a second, narrow pass over the reads.
    Accumulative ranges share their start, so an activity's first write in a range is its
    first write overall whenever that falls in the range.
    """
    name, crud, t = F.col("eventname"), F.col("crud"), F.col("timecreated")
    is_w = crud.isin(WRITES)
    rows = _activity_rows(inp, ranges)
    key = ["courseid", "userid", "cmid"]
    per_bucket = written_table(rows.groupBy(*key, "bucket", "n_ranges").agg(
        F.bool_or(crud == "r").alias("has_r"), F.bool_or(is_w).alias("has_w"),
        F.min(F.when(is_w, t)).alias("first_w"),
        F.min(F.when(name.endswith("\\feedback_viewed"), t)).alias("first_fv"),
        F.bool_or(name.endswith("\\assessable_uploaded")).alias("uploaded"),
        F.bool_or(name.endswith("\\submission_assessed")).alias("assessed"),
        F.max(F.when(name.endswith("\\assessable_submitted") | name.endswith("\\attempt_submitted"), t))
        .alias("last_submit"),
        F.bool_or(name.endswith("\\feedback_viewed") | name.endswith("\\discussion_viewed")
                  | name.endswith("\\attempt_reviewed")).alias("fb"),
        F.max(F.when(crud == "r", t)).alias("last_r"),
        F.min(F.when(crud.isin("c", "u"), t)).alias("first_cu")), "activity-buckets")
    writes = (per_bucket.groupBy(*key).agg(F.min("first_w").alias("w_all"))
              .where(F.col("w_all").isNotNull()))
    after = (rows.where(crud == "r").select(*key, "timecreated").join(writes, key)
             .where(F.col("timecreated") > F.col("w_all"))
             .groupBy(*key).agg(F.min("timecreated").alias("read_after_w")))
    per_range = (per_bucket
                 .withColumn("range_index", F.explode(F.sequence(F.col("bucket"), F.col("n_ranges") - 1)))
                 .groupBy(*key, "range_index")
                 .agg(F.bool_or("has_r").alias("has_r"), F.bool_or("has_w").alias("has_w"),
                      F.min("first_w").alias("first_w"), F.min("first_fv").alias("first_fv"),
                      F.bool_or("uploaded").alias("uploaded"), F.bool_or("assessed").alias("assessed"),
                      F.max("last_submit").alias("last_submit"), F.bool_or("fb").alias("fb"),
                      F.max("last_r").alias("last_r"), F.min("first_cu").alias("first_cu")))
    ends = ranges.select("courseid", "range_index", "range_end")
    return (per_range.join(after, key, "left").join(ends, ["courseid", "range_index"])
            .withColumn("view_after_write",
                        F.when(F.col("first_w").isNotNull() & (F.col("read_after_w") < F.col("range_end")),
                               F.col("read_after_w")))
            .drop("read_after_w", "range_end"))


def _with_types(flags: DataFrame, inp: Inputs) -> DataFrame:
    return flags.join(inp.modules.select("cmid", "modname", "options"), "cmid")


# Potential levels are 1 to 5, so each activity's share min(reached, potential) / potential is a
# whole number of sixtieths; summing those integers makes the score exact and independent of
# the order in which partial sums arrive.
SHARE_UNITS = 60


def _score(reached_per_activity: DataFrame, inp: Inputs, ranges: DataFrame) -> DataFrame:
    """2 * mean over the course's activities of min(reached, potential) / potential - 1."""
    units = (F.least("reached", "potential") * F.lit(SHARE_UNITS) / F.col("potential")).cast("long")
    per_sample = (reached_per_activity
                  .groupBy("courseid", "userid", "range_index")
                  .agg(F.sum(units).alias("got")))
    n_acts = inp.modules.groupBy("courseid").agg(F.count(F.lit(1)).alias("n_acts"))
    grid = student_samples(inp.enrolments).join(ranges.select("courseid", "range_index"), "courseid")
    got = F.coalesce(F.col("got"), F.lit(0)).cast("double")
    score = F.when(F.col("n_acts") > 0, 2 * got / (F.col("n_acts") * SHARE_UNITS) - 1)
    return (grid.join(per_sample, ["courseid", "userid", "range_index"], "left")
            .join(n_acts, "courseid", "left")
            .select("courseid", "userid", F.col("range_index").cast("int").alias("range_index"),
                    score.cast("double").alias("score")))


def cognitive_depth_of(inp: Inputs, ranges: DataFrame, flags: DataFrame | None = None) -> DataFrame:
    f = _with_types(flags if flags is not None else activity_range_flags(inp, ranges), inp)
    m = F.col("modname")
    level4 = ((m == "forum") & F.col("uploaded")) | ((m == "workshop") & F.col("assessed"))
    t3 = (F.when(m == "assign", F.col("first_fv"))
          .when(m.isin("quiz", "workshop"), F.col("view_after_write")))
    reached = (F.when(t3.isNotNull() & (F.col("last_submit") > t3), F.lit(5))
               .when(level4, F.lit(4))
               .when(t3.isNotNull(), F.lit(3))
               .when(F.col("has_w"), F.lit(2))
               .when(F.col("has_r"), F.lit(1)).otherwise(F.lit(0)))
    per_act = f.select("courseid", "userid", "range_index", "cmid", reached.alias("reached"),
                       cognitive_potential(m, F.col("options")).alias("potential"))
    return _score(per_act, inp, ranges)


def cognitive_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per enrolled student and accumulative quarter: depth reached in the course's activities against their potential."""
    inp = load_inputs(spark, base_dir)
    return cognitive_depth_of(inp, accumulative_ranges_of(inp.courses, 4))


def social_breadth_of(inp: Inputs, ranges: DataFrame, flags: DataFrame | None = None) -> DataFrame:
    f = _with_types(flags if flags is not None else activity_range_flags(inp, ranges), inp)
    reached = F.when(F.col("fb") | (F.col("last_r") > F.col("first_cu")), F.lit(2)).otherwise(F.lit(1))
    per_act = f.select("courseid", "userid", "range_index", "cmid", reached.alias("reached"),
                       social_potential(F.col("modname")).alias("potential"))
    return _score(per_act, inp, ranges)


def social_breadth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per enrolled student and accumulative quarter: social engagement reached against each activity's level."""
    inp = load_inputs(spark, base_dir)
    return social_breadth_of(inp, accumulative_ranges_of(inp.courses, 4))


def forum_tracking_indicator_of(learners: DataFrame) -> DataFrame:
    """+1 when the user tracks forums, else -1; deleted users are left out."""
    return learners.where(~F.col("deleted")).select(
        "userid", F.when(F.col("trackforums"), F.lit(1.0)).otherwise(F.lit(-1.0)).alias("value"))


def forum_tracking_indicator(spark: SparkSession, base_dir: str) -> DataFrame:
    """+1 for users who track forums, -1 otherwise."""
    return forum_tracking_indicator_of(load(spark, base_dir, "learners"))


FORUM_TRACKING_INDICATOR_SQL = """
SELECT userid, CASE WHEN trackforums THEN 1.0 ELSE -1.0 END AS value FROM learners WHERE NOT deleted
"""


def courses_without_teaching_of(courses: DataFrame, enrolments: DataFrame, now: int = NOW) -> DataFrame:
    """Flag courses (not the site) that lack an active teacher or an active student."""
    active = enrolments.where(active_enrolment(now))
    counts = (active.groupBy("courseid")
              .agg(F.count_distinct(F.when(F.col("role").isin("editingteacher", "teacher"), F.col("userid")))
                   .alias("teachers"),
                   F.count_distinct(F.when(F.col("role") == "student", F.col("userid"))).alias("students")))
    out = (courses.where(F.col("courseid") != 1).select("courseid").join(counts, "courseid", "left")
           .select("courseid", F.coalesce("teachers", F.lit(0)).alias("teachers"),
                   F.coalesce("students", F.lit(0)).alias("students")))
    return (out.withColumn("no_teacher", F.col("teachers") == 0).withColumn("no_student", F.col("students") == 0)
            .withColumn("flagged", F.col("no_teacher") | F.col("no_student")))


def courses_without_teaching(spark: SparkSession, base_dir: str, now: int = NOW) -> DataFrame:
    """Courses lacking an active teacher or an active student."""
    return courses_without_teaching_of(load(spark, base_dir, "courses"), load(spark, base_dir, "enrolments"), now)


COURSES_WITHOUT_TEACHING_SQL = f"""
WITH a AS (SELECT * FROM enrolments WHERE status = 0 AND (timestart = 0 OR timestart <= {NOW})
           AND (timeend = 0 OR timeend > {NOW})),
c AS (SELECT courseid, count(DISTINCT CASE WHEN role IN ('editingteacher','teacher') THEN userid END) t,
             count(DISTINCT CASE WHEN role = 'student' THEN userid END) s FROM a GROUP BY 1)
SELECT k.courseid, coalesce(t, 0) AS teachers, coalesce(s, 0) AS students, coalesce(t, 0) = 0 AS no_teacher,
       coalesce(s, 0) = 0 AS no_student, coalesce(t, 0) = 0 OR coalesce(s, 0) = 0 AS flagged
FROM courses k LEFT JOIN c USING (courseid) WHERE k.courseid <> 1
"""

FEATURES = ["cognitive", "social", "track_forums", "reads", "writes", "any_access"]


def course_activity_counts(inp: Inputs, ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reads and writes per (course, user, range) and who was active in the last quarter.

    One aggregation over the course log rows per bucket, written once (distinct ids per
    bucket are disjoint, so range totals are sums over buckets 0..i); rows at or after the
    start of the last quarter are buckets n-1 and n (after the course end).
    """
    rows = (inp.log.select("id", "courseid", "userid", "crud", "timecreated")
            .join(course_bounds(ranges), "courseid")
            .withColumn("bucket", bucket_of(F.col("timecreated")))
            .where(F.col("bucket") >= 0))
    per_bucket = written_table(rows.groupBy("courseid", "userid", "bucket", "n_ranges").agg(
        F.count_distinct(F.when(F.col("crud") == "r", F.col("id"))).alias("reads"),
        F.count_distinct(F.when(F.col("crud").isin(WRITES), F.col("id"))).alias("writes")), "course-buckets")
    counts = (per_bucket.where(F.col("bucket") < F.col("n_ranges"))
              .withColumn("range_index", F.explode(F.sequence(F.col("bucket"), F.col("n_ranges") - 1)))
              .groupBy("courseid", "userid", "range_index")
              .agg(F.sum("reads").alias("reads"), F.sum("writes").alias("writes")))
    late = (per_bucket.where(F.col("bucket") >= F.col("n_ranges") - 1).select("courseid", "userid").distinct()
            .withColumn("late_active", F.lit(True)))
    return counts, late


def engagement_features_of(inp: Inputs, n: int = 4) -> DataFrame:
    """One row per student enrolment and range with nullable indicators and the dropout label.

    label = 1 when the student has no log row in the course from the start of the
    course's last quarter on.
    """
    ranges = accumulative_ranges_of(inp.courses, n)
    samples = student_samples(inp.enrolments)
    grid = samples.join(ranges, "courseid")
    counts, late = course_activity_counts(inp, ranges)
    flags = activity_range_flags(inp, ranges)
    cog = cognitive_depth_of(inp, ranges, flags).withColumnRenamed("score", "cognitive")
    soc = social_breadth_of(inp, ranges, flags).withColumnRenamed("score", "social")
    track = forum_tracking_indicator_of(inp.learners).withColumnRenamed("value", "track_forums")
    key = ["courseid", "userid", "range_index"]
    out = (grid.select(*key).join(cog, key, "left").join(soc, key, "left").join(track, "userid", "left")
           .join(counts, key, "left").join(late, ["courseid", "userid"], "left"))
    reads = F.coalesce("reads", F.lit(0)).cast("bigint")
    writes = F.coalesce("writes", F.lit(0)).cast("bigint")
    return out.select("courseid", "userid", F.col("range_index").cast("int").alias("range_index"),
                      "cognitive", "social", "track_forums", reads.alias("reads"), writes.alias("writes"),
                      F.when(reads + writes > 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("any_access"),
                      F.when(F.col("late_active"), F.lit(0)).otherwise(F.lit(1)).alias("label"))


def engagement_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per student enrolment and quarter with the indicator columns and the dropout label."""
    return engagement_features_of(load_inputs(spark, base_dir))


def _train_flag(seed: int, share: int = 80) -> Column:
    """Seeded, deterministic 80/20 split by sample (stable across reruns and executors)."""
    return F.pmod(F.xxhash64("courseid", "userid", F.lit(seed)), F.lit(100)) < share


def _assembled(df: DataFrame) -> DataFrame:
    return df.select("courseid", "userid", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                             for c in FEATURES], *[c for c in df.columns if c in ("label", "target")])


def _half_course_samples(inp: Inputs) -> DataFrame:
    return _assembled(engagement_features_of(inp).where(F.col("range_index") == 1))


def fit_classifier(train: DataFrame) -> PipelineModel:
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)]
    return Pipeline(stages=stages).fit(train)


def fit_regressor(train: DataFrame) -> PipelineModel:
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"),
              LinearRegression(featuresCol="features", labelCol="target", regParam=0.01)]
    return Pipeline(stages=stages).fit(train)


def dropout_classifier_of(samples: DataFrame, model_dir: str, seed: int = 42) -> DataFrame:
    """Fit a logistic model on the seeded 80%, save it, load it back and score every sample."""
    data = samples.withColumn("label", F.col("label").cast("double"))
    model = fit_classifier(data.where(_train_flag(seed)))
    model.write().overwrite().save(model_dir)
    loaded = PipelineModel.load(model_dir)
    scored = loaded.transform(data)
    prob = vector_to_array("probability")[1]
    return scored.select("courseid", "userid", prob.alias("probability"),
                         (prob >= 0.5).cast("int").alias("prediction"))


def dropout_classifier(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """A dropout classifier trained on the engagement features, scoring every sample."""
    samples = cut_lineage(_half_course_samples(load_inputs(spark, base_dir)))
    return dropout_classifier_of(samples, f"{new_work_dir(spark, 'dropout-model')}/model", seed)


def _regression_samples(inp: Inputs, samples: DataFrame | None = None) -> DataFrame:
    """``samples`` (those at half of each course, if not given) with the course total as the target in place of the label."""
    samples = _half_course_samples(inp) if samples is None else samples
    totals = gradebook_totals_of(inp.history, inp.modules, inp.enrolments).select(
        "courseid", "userid", F.col("total_pct").cast("double").alias("target"))
    return samples.drop("label").join(totals, ["courseid", "userid"], "left")


def final_grade_regressor_of(samples: DataFrame, seed: int = 42) -> DataFrame:
    """Linear model of the course total on early engagement; samples without a total are only scored."""
    model = fit_regressor(samples.where(F.col("target").isNotNull() & _train_flag(seed)))
    return model.transform(samples).select("courseid", "userid", F.col("prediction").alias("predicted_pct"))


def final_grade_regressor(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """A regression of the course total on early engagement, predicting every student's total."""
    inp = load_inputs(spark, base_dir)
    samples = cut_lineage(_regression_samples(inp, _half_course_samples(inp)))
    return final_grade_regressor_of(samples, seed)


def positive_f1(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    """F1 of the positive class, from one aggregation of the confusion counts."""
    c = scored.agg(F.count_if((F.col(label) == 1) & (F.col(prediction) == 1)).alias("tp"),
                   F.count_if((F.col(label) == 0) & (F.col(prediction) == 1)).alias("fp"),
                   F.count_if((F.col(label) == 1) & (F.col(prediction) == 0)).alias("fn")).collect()[0]
    denom = 2 * c.tp + c.fp + c.fn
    return 2 * c.tp / denom if denom else 0.0


def rmse(scored: DataFrame, label: str = "target", prediction: str = "prediction") -> float:
    r = scored.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).alias("e")).collect()[0]
    return float(r.e or 0.0)


def model_evaluation_of(specs: dict[str, DataFrame], iterations: int = 10, max_deviation: float = 0.05,
                        base_seed: int = 1000) -> DataFrame:
    """Repeated seeded 80/20 evaluation of each spec: mean and population deviation of the score."""
    spark = next(iter(specs.values())).sparkSession
    rows = []
    for spec, data in specs.items():
        scores = []
        for it in range(iterations):
            seed = base_seed + it
            test = data.where(~_train_flag(seed))
            if spec == "classification":
                d = data.withColumn("label", F.col("label").cast("double"))
                model = fit_classifier(d.where(_train_flag(seed)))
                scores.append(positive_f1(model.transform(d.where(~_train_flag(seed)))))
                metric = "f1"
            else:
                labelled = data.where(F.col("target").isNotNull())
                model = fit_regressor(labelled.where(_train_flag(seed)))
                scores.append(rmse(model.transform(labelled.where(~_train_flag(seed)))))
                metric = "rmse"
            del test
        mean = sum(scores) / len(scores)
        dev = (sum((s - mean) ** 2 for s in scores) / len(scores)) ** 0.5
        rows.append((spec, metric, float(mean), float(dev), iterations, dev <= max_deviation))
    return spark.createDataFrame(rows, "spec string, metric string, mean double, deviation double, "
                                       "iterations int, accepted boolean")


def model_evaluation(spark: SparkSession, base_dir: str, iterations: int = 10, max_deviation: float = 0.05,
                     spec: str | None = None) -> DataFrame:
    """Mean and deviation of a model's score over repeated seeded splits; ``spec`` names one model, else both run."""
    if spec not in (None, "classification", "regression"):
        raise ValueError(f"unknown spec {spec!r}")
    inp = load_inputs(spark, base_dir)
    samples = cut_lineage(_half_course_samples(inp))
    specs = {}
    if spec != "regression":
        specs["classification"] = samples
    if spec != "classification":
        specs["regression"] = cut_lineage(_regression_samples(inp, samples))
    return model_evaluation_of(specs, iterations, max_deviation)


def prediction_stats(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Counts over the dropout model's predictions at mid-course and what followed them.

    enabled_models: models fitted; predictions: samples flagged at risk; actions: flagged
    students who were active in the course after the prediction time; not_useful: flagged
    students who did not drop out (incorrectly flagged); samples: all scored samples.
    """
    inp = load_inputs(spark, base_dir)
    samples = cut_lineage(_half_course_samples(inp))
    scored = dropout_classifier_of(samples, f"{new_work_dir(spark, 'prediction-stats')}/model", seed)
    ranges = accumulative_ranges_of(inp.courses, 4).where(F.col("range_index") == 1).select(
        "courseid", F.col("predict_time"))
    after = (inp.log.select("courseid", "userid", "timecreated").join(ranges, "courseid")
             .where(F.col("timecreated") >= F.col("predict_time")).select("courseid", "userid").distinct()
             .withColumn("acted", F.lit(True)))
    joined = (scored.join(samples.select("courseid", "userid", "label"), ["courseid", "userid"])
              .join(after, ["courseid", "userid"], "left"))
    flagged = F.col("prediction") == 1
    return joined.agg(F.lit(1).cast("bigint").alias("enabled_models"),
                      F.count(F.lit(1)).alias("samples"),
                      F.count_if(flagged).alias("predictions"),
                      F.count_if(flagged & F.coalesce(F.col("acted"), F.lit(False))).alias("actions"),
                      F.count_if(flagged & (F.col("label") == 0)).alias("not_useful"))
