"""Cases asserted by the platform's own tests, replayed on the Spark jobs."""

from pyspark.sql import functions as F

from campusflow.operators.filters import filter_by_tags
from campusflow.plans import activity, maintenance, membership


def test_rating_count_aggregate(spark):
    # ratings 5 and 7 on one author's post and 10 on another's: counts 2 and 1
    ev = "\\core\\event\\rating_created"
    log = spark.createDataFrame(
        [(1, ev, 50, '{"itemid": 11, "rating": 5}', 10), (2, ev, 51, '{"itemid": 11, "rating": 7}', 11),
         (3, ev, 52, '{"itemid": 12, "rating": 10}', 12)],
        "id long, eventname string, userid long, other string, timecreated long")
    posts = spark.createDataFrame([(11, 9, 100), (12, 9, 101)], "id long, cmid long, userid long")
    got = {r.userid: (r["count"], r["mean"]) for r in activity.rating_grades_of(log, posts).collect()}
    assert got == {100: (2, 6.0), 101: (1, 10.0)}


def test_tag_filter_keeps_only_tagged_question(spark):
    items = spark.createDataFrame([(1,), (2,)], "id long")
    tags = spark.createDataFrame([(1, "foo"), (2, "bar")], "id long, tag string")
    assert [r.id for r in filter_by_tags(items, tags, ["foo"]).collect()] == [1]


def test_cohort_members_join_only_their_course(spark):
    courses = spark.createDataFrame([(1, ["cohort1"]), (2, ["cohort2"])], "courseid long, cohort_links array<string>")
    learners = spark.createDataFrame([(10, ["cohort1"], False), (20, ["cohort2"], False)],
                                     "userid long, cohorts array<string>, deleted boolean")
    got = sorted(map(tuple, membership.wanted_cohort_members(courses, learners).collect()))
    assert got == [(1, 10), (2, 20)]


def test_progress_cleanup_removes_only_rows_older_than_a_day(spark):
    now = 1_000_000
    rows = spark.createDataFrame([(1, None), (2, now), (3, now - 23 * 3600), (4, now - 86401)],
                                 "id long, timemodified long")
    kept = maintenance.apply_retention(rows, "timemodified", 1, now)
    assert sorted(r.id for r in kept.collect()) == [1, 2, 3]
    assert maintenance.apply_retention(rows, "timemodified", 1, now).where(F.col("id") == 4).count() == 0
