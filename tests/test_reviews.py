import pytest

from campusflow.plans import reports
from tests.oracle import assert_same_rows


def test_custom_report_matches_sql(spark, odd):
    assert_same_rows(reports.custom_report(spark, odd), odd, reports.CUSTOM_REPORT_SQL)


def test_report_applies_repeated_join_once(spark, sf001):
    spec = dict(reports.ENROLMENTS_BY_COURSE, joins=[("courses", "courseid")] * 3 + [("learners", "userid")])
    assert reports.custom_report(spark, sf001, spec).count() == reports.custom_report(spark, sf001).count()
