import re
from collections import Counter

import numpy as np
import pytest

from campusflow.llm import quality_rules


def statistics_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeated))


def test_statistics_equal_those_by_hand(docs, texts):
    extra = ["a b c d e a b c d e f", "x x x x x x", "l\nl\n l\nm\n\n\n"]
    spark = docs.sparkSession
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(extra)], "doc_id bigint, text string")
    got = {r.doc_id: tuple(r)[1:] for r in quality_rules.text_statistics(docs.select("doc_id", "text").union(more))
           .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert got == {i: statistics_by_hand(t) for i, t in [*enumerate(texts), *((1000 + i, t) for i, t in enumerate(extra))]}


def test_rules_find_the_bad_and_spare_the_good():
    rng = np.random.default_rng(3)
    values = {name: rng.random(3000) for name in quality_rules.SHARES}
    bad = (values["symbol_share"] > 0.9) | ((values["upper_share"] > 0.8) & (values["mark_share"] > 0.5))
    rules = quality_rules.learn_rules(values, bad[:])
    fresh = {name: rng.random(3000) for name in quality_rules.SHARES}
    truth = (fresh["symbol_share"] > 0.9) | ((fresh["upper_share"] > 0.8) & (fresh["mark_share"] > 0.5))
    found = np.zeros(3000, bool)
    for rule in rules:
        found[quality_rules._covers(fresh, rule, np.arange(3000))] = True
    assert found[truth].mean() > 0.9 and found[~truth].mean() < 0.02


def test_held_out_documents(spark, sf001):
    """Rules learned from documents with an even id judge those with an odd one."""
    docs, labels = (quality_rules.read(spark, sf001, t) for t in ("documents", "labels"))
    judged = quality_rules.judge_quality(docs, labels.where("doc_id % 2 = 0")).where("not base_failed")
    rows = judged.join(labels.where("doc_id % 2 = 1"), "doc_id").select("kept", "quality").collect()
    kept = {q: np.mean([r.kept for r in rows if r.quality == q]) for q in (0, 1)}
    assert kept[1] > 0.97 and kept[0] < 0.3


@pytest.mark.parametrize("labels", [[], [(1, None)], [(1, 1), (2, 1)], [(1, 0)]])
def test_without_examples_only_the_base_rules_hold(spark, docs, no_docs, labels):
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    judged = quality_rules.judge_quality(docs, labels).collect()
    assert len(judged) == docs.count() and all(r.kept != r.base_failed for r in judged)
    assert quality_rules.judge_quality(no_docs, labels).count() == 0


def test_filter_keeps_rows_and_columns(spark, docs, no_docs):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    doubled = docs.union(docs).union(docs.selectExpr("cast(null as bigint)", *docs.columns[1:]).limit(3))
    left = quality_rules.drop_low_quality(doubled, labels)
    failed = quality_rules.judge_quality(docs, labels).where("base_failed").count()
    assert left.schema == docs.schema and left.count() == 2 * (docs.count() - failed) + 3
    assert quality_rules.drop_low_quality(no_docs, labels).count() == 0
