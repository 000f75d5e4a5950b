import pytest
from pyspark.sql import functions as F

from campusflow.plans import engagement as e
from campusflow.plans import ranges as r
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (r.ranges_accumulative, r.RANGES_ACCUMULATIVE_SQL),
    (r.ranges_equal, r.RANGES_EQUAL_SQL),
    (r.ranges_periodic, r.RANGES_PERIODIC_SQL),
    (e.forum_tracking_indicator, e.FORUM_TRACKING_INDICATOR_SQL),
    (e.courses_without_teaching, e.COURSES_WITHOUT_TEACHING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same_rows(job(spark, base), base, sql)


def test_month_ranges_clamp_to_month_end(spark):
    jan31 = 1769817600  # 2026-01-31 00:00 UTC
    courses = spark.createDataFrame([(1, jan31 + 3600, 0)], "courseid long, startdate long, enddate long")
    got = r.periodic_ranges_of(courses, "1 month", "upcoming", now=jan31 + 80 * 86400).orderBy("range_index").collect()
    # Feb 28 and Mar 31 at 01:00 UTC
    assert [x.range_start for x in got[:3]] == [jan31 + 3600, 1772240400, 1774918800]
    after = r.after_start_range_of(courses, "month").collect()[0]
    assert after.range_end == 1772240400


def test_tiles_and_edges(spark, sf001):
    acc = {(x.courseid, x.range_index): x for x in r.ranges_accumulative(spark, sf001, 10).collect()}
    eq = {(x.courseid, x.range_index): x for x in r.ranges_equal(spark, sf001, 10).collect()}
    for (cid, i), x in eq.items():
        if i > 0:
            assert x.range_start == eq[(cid, i - 1)].range_end
        assert x.range_end == acc[(cid, i)].range_end
    _, courses = duckdb_rows(sf001, "select courseid, enddate from courses where startdate > 0 and enddate > startdate")
    for cid, end in courses:
        assert acc[(cid, 9)].range_end == end
    single = r.ranges_single(spark, sf001, bounded=False).collect()
    assert all(x.range_end == r.MAX_TIME and x.predict_time == 0 for x in single)


def test_indicators_cover_every_sample_and_range(spark, sf001):
    feats = e.engagement_features(spark, sf001).cache()
    _, n = duckdb_rows(sf001, """select count(*) from (select distinct e.courseid, e.userid from enrolments e
        join courses c using (courseid) where role = 'student' and startdate > 0 and enddate > startdate)""")
    assert feats.count() == n[0][0] * 4
    bad = feats.where("cognitive < -1 or cognitive > 1 or social < -1 or social > 1").count()
    assert bad == 0
    assert feats.where("label not in (0, 1)").count() == 0


def test_planted_depth_levels(spark):
    # a made-up course: one quiz and one page, one student
    courses = spark.createDataFrame([(1, 1000, 2000)], "courseid long, startdate long, enddate long")
    modules = spark.createDataFrame([(10, 1, "quiz", None), (11, 1, "page", None)],
                                    "cmid long, courseid long, modname string, options string")
    enrol = spark.createDataFrame([(1, 5, "student")], "courseid long, userid long, role string")
    sub = "\\mod_quiz\\event\\attempt_submitted"
    log = spark.createDataFrame([
        (1, "\\mod_quiz\\event\\course_module_viewed", "r", 70, 10, 5, 1, 1100),
        (2, "\\mod_quiz\\event\\attempt_started", "c", 70, 10, 5, 1, 1200),
        (3, "\\mod_quiz\\event\\attempt_reviewed", "r", 70, 10, 5, 1, 1300),
        (4, sub, "u", 70, 10, 5, 1, 1400),
        (5, "\\mod_page\\event\\course_module_viewed", "r", 70, 11, 5, 1, 1500)],
        "id long, eventname string, crud string, contextlevel int, contextinstanceid long, userid long, "
        "courseid long, timecreated long")
    inp = e.Inputs(log=log, enrolments=enrol, modules=modules, courses=courses)
    got = {x.range_index: x.score for x in e.cognitive_depth_of(inp, r.accumulative_ranges_of(courses)).collect()}
    # range 3 covers everything: quiz reaches 5/5, page 1/1 -> 2 * 1 - 1
    assert got[3] == pytest.approx(1.0)
    # range 0 ends at 1250: quiz viewed then written (2/5), page untouched -> 2 * 0.2 - 1
    assert got[0] == pytest.approx(2 * (2 / 5) / 2 - 1)


def test_models_meet_held_out_bars(spark, sf001):
    inp = e.load_inputs(spark, sf001)
    samples = e._half_course_samples(inp).cache()
    scored = e.dropout_classifier(spark, sf001).join(samples.select("courseid", "userid", "label"),
                                                     ["courseid", "userid"])
    held = scored.where(~e._train_flag(42)).toPandas()
    assert len(held) > 0 and held["probability"].between(0, 1).all()
    pos = held["label"].mean()
    baseline = 2 * pos / (1 + pos) if pos >= 0.5 else 0.0
    f1 = e.positive_f1(spark.createDataFrame(held[["label", "prediction"]]))
    pairs = [(p, l) for p, l in zip(held["probability"], held["label"])]
    posv = [p for p, l in pairs if l == 1]
    negv = [p for p, l in pairs if l == 0]
    auc = (sum((a > b) + 0.5 * (a == b) for a in posv for b in negv) / (len(posv) * len(negv))
           if posv and negv else 1.0)
    assert f1 >= baseline + 0.10 or auc >= 0.6
    reg = e._regression_samples(inp).cache()
    pred = e.final_grade_regressor(spark, sf001).join(reg, ["courseid", "userid"])
    test = pred.where(~e._train_flag(42) & F.col("target").isNotNull()).toPandas()
    train_mean = reg.where(e._train_flag(42) & F.col("target").isNotNull()).agg(F.avg("target")).collect()[0][0]
    model_rmse = ((test["predicted_pct"] - test["target"]) ** 2).mean() ** 0.5
    base_rmse = ((train_mean - test["target"]) ** 2).mean() ** 0.5
    assert model_rmse <= base_rmse


def test_model_evaluation_shape(spark, sf001):
    out = {x.spec: x for x in e.model_evaluation(spark, sf001, iterations=3).collect()}
    assert out["classification"].iterations == 3 and 0 <= out["classification"].mean <= 1
    assert out["regression"].mean >= 0
