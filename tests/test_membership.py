import pytest
from pyspark.sql import functions as F

from campusflow.plans import maintenance as mt
from campusflow.plans import membership as m
from tests.oracle import assert_same_rows

CASES = [
    (m.merge_user_upload, m.MERGE_USER_UPLOAD_SQL),
    (m.sync_cohort_enrolments, m.SYNC_COHORT_ENROLMENTS_SQL),
    (m.participants_filter, m.PARTICIPANTS_FILTER_SQL),
    (m.unenrolled_learners, m.UNENROLLED_LEARNERS_SQL),
    (m.duplicate_emails, m.DUPLICATE_EMAILS_SQL),
    (m.enrolment_status_labels, m.ENROLMENT_STATUS_LABELS_SQL),
    (m.user_browse_page, m.USER_BROWSE_PAGE_SQL),
    (mt.orphan_enrolments, mt.ORPHAN_ENROLMENTS_SQL),
    (mt.course_deletion_cascade, mt.COURSE_DELETION_CASCADE_SQL),
    (mt.hide_ended_courses, mt.HIDE_ENDED_COURSES_SQL),
    (mt.privacy_expiry, mt.PRIVACY_EXPIRY_SQL),
    (mt.context_paths, mt.CONTEXT_PATHS_SQL),
    (mt.activity_instance_counts, mt.ACTIVITY_INSTANCE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_upload_labels_by_hand(spark):
    # upload lines and accounts made up for the test, with a decomposed accent and padding
    learners = spark.createDataFrame(
        [(10, "anna", "Anna", "Berg", "anna@x.test"), (11, "bo", "Bo", "Lind", "bo@x.test")],
        "userid long, username string, firstname string, lastname string, email string")
    upload = spark.createDataFrame(
        [(1, " ANNA ", "Anna", "Berg", "ANNA@x.test"), (2, "bo", "Bö", "Lind", "bo@x.test"),
         (3, "new", "N", "N", "n@x.test"), (4, "", "E", "E", "e@x.test"), (5, "dup", "D", "D", "d@x.test"),
         (6, "DUP", "D", "D", "d@x.test"), (7, "bad", "B", "B", "no-at-sign"), (8, "café", "C", "C", "c@x.test")],
        "line long, username string, firstname string, lastname string, email string")
    got = {r.line: (r.username, r.action, r.reason) for r in m.label_upload(upload, learners).collect()}
    assert got[1] == ("anna", "unchanged", None)
    assert got[2] == ("bo", "update", None)
    assert got[3] == ("new", "create", None)
    assert got[4][1:] == ("reject", "missing username")
    assert got[5][1:] == got[6][1:] == ("reject", "repeated username")
    assert got[7][1:] == ("reject", "invalid email")
    assert got[8][0] == "café"


def test_cohort_sync_leaves_other_methods_alone(spark):
    enrol = spark.createDataFrame(
        [(1, 5, 9, "cohort", "student", 0, 0, 0, 0, 0), (2, 6, 9, "manual", "student", 0, 0, 0, 0, 0),
         (3, 6, 9, "cohort", "student", 0, 0, 0, 0, 0)],
        "enrolid long, userid long, courseid long, method string, role string, status int, timestart long, "
        "timeend long, timecreated long, timemodified long")
    plan = spark.createDataFrame([(9, 5, "remove"), (9, 6, "keep"), (9, 7, "add")],
                                 "courseid long, userid long, action string")
    after = m.apply_cohort_sync(enrol, plan, 100)
    rows = sorted((r.userid, r.method) for r in after.collect())
    assert rows == [(6, "cohort"), (6, "manual"), (7, "cohort")]
    again = m.cohort_sync_plan(spark.createDataFrame([(9, ["c1"])], "courseid long, cohort_links array<string>"),
                               spark.createDataFrame([(6, ["c1"], False), (7, ["c1"], False)],
                                                     "userid long, cohorts array<string>, deleted boolean"),
                               after)
    assert {r.action for r in again.collect()} == {"keep"}


def test_keyword_modes(spark):
    users = spark.createDataFrame([(1, "ann", "x"), (2, "bob", "y"), (3, "annbob", None)],
                                  "userid long, firstname string, lastname string")
    pick = lambda words, mode: sorted(r.userid for r in users.where(
        m.keyword_match(["firstname", "lastname"], words, mode)).collect())
    assert pick(["ANN", "bob"], "ANY") == [1, 2, 3]
    assert pick(["ann", "bob"], "ALL") == [3]
    assert pick(["ann"], "NONE") == [2]
    assert pick([], "ALL") == [1, 2, 3]


def test_empty_enrolments_guard(spark):
    learners = spark.createDataFrame([(2, "a", False), (3, "b", False)], "userid long, username string, deleted boolean")
    none = spark.createDataFrame([], "userid long")
    assert m.users_by_enrolment(learners, none, True).count() == 0
    assert m.users_by_enrolment(learners, none, False).count() == 0


def test_orphans_with_empty_parent_remove_nothing(spark):
    enrol = spark.createDataFrame([(1, None, 5), (2, 7, 5)], "enrolid long, userid long, courseid long")
    learners = spark.createDataFrame([], "userid long, deleted boolean")
    courses = spark.createDataFrame([(5,)], "courseid long")
    got = {r.enrolid: r.reason for r in mt.orphan_reasons(enrol, learners, courses, False, True).collect()}
    assert got == {1: None, 2: None}
    learners = spark.createDataFrame([(7, False)], "userid long, deleted boolean")
    got = {r.enrolid: r.reason for r in mt.orphan_reasons(enrol, learners, courses, True, True).collect()}
    assert got == {1: "unknown_user", 2: None}


def test_retention_boundaries(spark):
    df = spark.createDataFrame([(1, 100), (2, 99), (3, None), (4, 101)], "id long, t long")
    keep = lambda **kw: sorted(r.id for r in mt.apply_retention(df, "t", **kw).collect())
    day = mt.DAY
    assert keep(lifetime_days=1, now=100 + day) == [1, 3, 4]
    assert keep(lifetime_days=1, now=100 + day, inclusive=True) == [3, 4]
    assert keep(lifetime_days=None, now=100 + day) == [1, 2, 3, 4]


def test_hierarchy_marks_orphans_and_cycles(spark):
    ctx = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 5)],
                                "contextid long, parentid long")
    got = {r.contextid: (r.path, r.depth) for r in mt.hierarchy_paths(ctx).collect()}
    assert got[3] == ([1, 2, 3], 3)
    assert got[1] == ([1], 1)
    assert got[4] == (None, None)
    assert got[5] == (None, None)


def test_user_page_positions(spark, sf001):
    page = m.user_browse_page(spark, sf001, offset=5, limit=4)
    rows = page.orderBy("position").collect()
    assert [r.position for r in rows] == [6, 7, 8, 9]
    matching = m.user_browse_page(spark, sf001, limit=1, predicate=F.col("lastaccess") == 0).collect()[0]
    assert matching.matching <= matching.total
