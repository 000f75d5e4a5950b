"""Unusual rows, made up for the tests, that the jobs must take as they are defined."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from campusflow.plans import content, engagement, grades, membership
from campusflow.sources.tables import load


def test_new_enrolments_have_ids_of_their_own(spark):
    plan = spark.createDataFrame([(c, u, "add") for c in (1, 2, 3) for u in (5, 10**9 + 5, 2 * 10**9 + 5)], "courseid long, userid long, action string")
    none = spark.createDataFrame([], "enrolid bigint, userid bigint, courseid bigint, method string, role string, status int, "
                                     "timestart bigint, timeend bigint, timecreated bigint, timemodified bigint")
    ids = [r.enrolid for r in membership.apply_cohort_sync(none, plan.repartition(3), 70).collect()]
    assert len(set(ids)) == 9 and min(ids) > 70


def test_mean_grade_is_rounded_once(spark):
    history = spark.createDataFrame([(i, 1, 4, i, Decimal("0.1") if i == 0 else Decimal(0), 1) for i in range(20_001)],
                                    "id long, action int, itemid long, userid long, finalgrade decimal(18,5), timemodified long")
    modules = spark.createDataFrame([(4, 1, Decimal(10))], "cmid long, courseid long, grademax decimal(10,5)")
    assert grades.grade_summary_of(history, modules).first().mean_grade == 0


def test_only_real_mail_links_are_masked(spark):
    messages = ['<a data-href="mailto:x">here</a>', '<a class="b" href="mailto:x@y.test">here</a>']
    got = content.protect_emails_of(spark.createDataFrame(list(enumerate(messages)), "id long, message string")).collect()
    assert {r.postid: r.message for r in got} == {0: messages[0], 1: content.MASK}


def test_one_model_is_evaluated(spark, sf001):
    got = engagement.model_evaluation(spark, sf001, iterations=2, spec="regression").collect()
    assert [(r.spec, r.iterations) for r in got] == [("regression", 2)]
    with pytest.raises(ValueError):
        engagement.model_evaluation(spark, sf001, spec="other")


@pytest.mark.parametrize("offset, limit", [(0, 30), (95, 10), (290, 40), (10**6, 5)])
def test_deep_pages(spark, sf001, monkeypatch, offset, limit):
    monkeypatch.setattr(membership, "SHALLOW", 50)
    users = load(spark, sf001, "learners").repartition(5)
    order = [F.desc("country"), F.asc("lastname")]
    wanted = [r.userid for r in users.orderBy(*order, "userid").collect()][offset:offset + limit]
    page = sorted(membership.sorted_page(users, order, offset, limit, "userid").collect(), key=lambda r: r.position)
    assert [r.userid for r in page] == wanted and [r.position for r in page] == list(range(offset + 1, offset + 1 + len(wanted)))
