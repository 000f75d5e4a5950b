import bisect
import random

from pyspark.sql import functions as F

from campusflow.operators.joins import lookup_value
from campusflow.plans import content, maintenance, membership, reports
from tests.oracle import assert_same_rows


def test_asof_lookup_by_brute_force(spark):
    random.seed(5)
    table = [(g, k, f"v{g}{k}") for g in (1, 2) for k in random.sample(range(0, 500), 40)]
    probes = [(i, random.choice([1, 2, 3]), random.choice([None] + list(range(-5, 520)))) for i in range(300)]
    t = spark.createDataFrame(table, "g long, k long, v string")
    p = spark.createDataFrame(probes, "id long, g long, x long")
    got = {r.id: r.v for r in lookup_value(p, t, "x", "k", "v", exact=False, by=["g"]).collect()}
    for i, g, x in probes:
        keys = sorted(k for gg, k, _ in table if gg == g)
        pos = bisect.bisect_right(keys, x) if x is not None else 0
        want = f"v{g}{keys[pos - 1]}" if x is not None and pos else None
        assert got[i] == want, (i, g, x)
    assert len(got) == len(probes)


def test_exact_lookup_is_case_insensitive_and_takes_first(spark):
    t = spark.createDataFrame([("Apple", 1, 2), ("APPLE", 2, 1), ("pear", 3, 3)], "k string, v long, o long")
    p = spark.createDataFrame([(1, "apple"), (2, "plum"), (3, None)], "id long, x string")
    got = {r.id: r.v for r in lookup_value(p, t, "x", "k", "v", exact=True, order="o").collect()}
    assert got == {1: 2, 2: None, 3: None}


def test_update_sees_old_values(spark):
    df = spark.createDataFrame([(1, 5, 0), (2, 7, 1)], "id long, a long, b long")
    got = maintenance.update_where(df, F.col("b") == 0, {"a": F.col("b"), "b": F.col("a")}).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 5), (2, 7, 1)]


def test_section_names_backfilled_for_topics_only(spark):
    sections = spark.createDataFrame([(1, 0, None), (1, 2, ""), (1, 3, "Intro"), (2, 4, None)],
                                     "courseid long, section int, name string")
    courses = spark.createDataFrame([(1, "topics"), (2, "weeks")], "courseid long, format string")
    got = {(r.courseid, r.section): r.name for r in maintenance.backfill_section_names(sections, courses).collect()}
    assert got == {(1, 0): None, (1, 2): "Topic 2", (1, 3): "Intro", (2, 4): None}


def test_replace_text_counts_and_skips(spark):
    a = spark.createDataFrame([(1, "see http://x.test", "http://"), (2, "none", None)], "id long, s string, t string")
    b = spark.createDataFrame([(1, "http://y")], "id long, s string")
    new, counts = maintenance.replace_text({"a": a, "b": b}, "http://", "https://", skip=("b",))
    assert [r.s for r in new["a"].orderBy("id").collect()] == ["see https://x.test", "none"]
    assert new["b"].collect()[0].s == "http://y"
    assert sorted(map(tuple, counts.collect())) == [("a", "s", 1), ("a", "t", 1)]


def test_missing_plans(spark):
    templates = spark.createDataFrame([(1, "c1"), (2, "c2")], "templateid long, cohort string")
    learners = spark.createDataFrame([(5, ["c1", "c2"], False), (6, ["c1"], True)],
                                     "userid long, cohorts array<string>, deleted boolean")
    plans = spark.createDataFrame([(1, 5)], "templateid long, userid long")
    assert [tuple(r) for r in membership.missing_plans(templates, learners, plans).collect()] == [(2, 5)]


def test_field_priorities(spark):
    fields = spark.createDataFrame([(1, "a", False, 5, 1), (1, "b", True, 0, 2), (1, "c", False, 5, 0)],
                                   "rec long, f string, required boolean, priority int, position int")
    order = [r.f for r in reports.prioritize_fields(fields, ["rec"]).orderBy("rank").collect()]
    assert order == ["b", "c", "a"]


def test_corpus_and_link_upgrade_match_sql(spark, odd):
    assert_same_rows(content.content_corpus(spark, odd), odd, content.CONTENT_CORPUS_SQL)
    assert_same_rows(content.link_upgrade(spark, odd), odd, content.LINK_UPGRADE_SQL)
