"""Small inputs, made up for the tests, on which an approximate or greedy version goes wrong."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from campusflow.plans import activity, content, grades, maintenance
from campusflow.sources import statements


def _posts(spark, *messages):
    return spark.createDataFrame(list(enumerate(messages)), "id bigint, message string")


def test_text_between_language_groups_stays():
    span = lambda lang, text: f'<span lang="{lang}" class="multilang">{text}</span>'
    html = f"{span('en', 'One')} and {span('de', 'Zwei')}{span('en', 'Two')}"
    assert content.choose_language(html, "en") == ("One and Two", 2)


def test_text_after_a_bare_less_sign_stays(spark):
    got = _posts(spark, "if a < b and <b>bold</b> end").select(content.html_text(F.col("message"))).first()[0]
    assert got == "if a < b and bold end"


def test_links_take_href_only_and_know_hosts_without_scheme(spark):
    rows = content.link_inventory_of(_posts(spark, '<a data-href="http://no.test/" href="//other.test/x">x</a>')).collect()
    assert [(r.url, r.host, r.internal) for r in rows] == [("//other.test/x", "other.test", False)]


def test_mailto_without_an_at_sign_is_hidden(spark):
    row = content.protect_emails_of(_posts(spark, '<a href="mailto:joe%40x.test">write</a>')).first()
    assert row.hits == 1 and "joe" not in row.message


def test_payload_must_be_one_json_object(spark):
    rows = spark.createDataFrame([('{"quizid":5} x',), ('{"quizid":5}',), ("null",)], "other string")
    assert [r[0] for r in rows.select(activity.payload_fields(F.col("other"))["quizid"]).collect()] == [None, 5, None]


@pytest.mark.parametrize("payload, reason", [
    ('{"actor":null,"verb":{"id":"v"},"object":{"id":"o"}}', "malformed"),
    ('{"actor":{},"verb":{"id":"v"},"object":{"id":"o"},"attachments":[{"usageType":"http://u.test/a","display":{"en":"d"},'
     '"contentType":"text/plain","length":true,"sha2":"s"}]}', "attachment_length")])
def test_statement_parts_need_their_type(spark, payload, reason):
    rows = spark.createDataFrame([("s", payload)], "statement_id string, payload string")
    assert reason in list(statements.flatten_statements(rows).first())


def test_letters_and_totals_are_exact(spark):
    history = spark.createDataFrame([(1, 1, 0, 7, 1, Decimal("2231.99999"), 1), (2, 1, 0, 7, 2, Decimal("296.27999"), 1)],
                                    "id bigint, action int, oldid bigint, itemid bigint, userid bigint, finalgrade decimal(18,5), "
                                    "timemodified bigint")
    modules = spark.createDataFrame([(7, 3, Decimal(2400), "assign")], "cmid bigint, courseid bigint, grademax decimal(10,5), modname string")
    students = spark.createDataFrame([(1, 3, "student"), (2, 3, "student")], "userid bigint, courseid bigint, role string")
    letters = {r.userid: r.letter for r in grades.grade_letters_of(history, modules).collect()}
    totals = {r.userid: r.total_pct for r in grades.gradebook_totals_of(history, modules, students).collect()}
    assert letters[1] == "A-" and totals == {1: Decimal("93.00"), 2: Decimal("12.34")}


def test_deep_trees_get_all_their_paths(spark):
    tree = spark.createDataFrame([(k, k - 1 if k > 1 else None) for k in range(1, 21)], "contextid bigint, parentid bigint")
    assert {r.contextid: r.depth for r in maintenance.hierarchy_paths(tree).collect()} == {k: k for k in range(1, 21)}
