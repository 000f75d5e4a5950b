import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from campusflow.llm import mixing

words_in = lambda text: re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace(mixing.DOCUMENT_END, " "))
count = lambda text: len(words_in(text))


def targets_by_hand(sizes):
    """Share by weight, cut at the limit, and share the excess again until no source is above."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, full = dict.fromkeys(names, 0.0), set()
    left = 1.5 * sum(sizes.values())
    while left > 1e-6:
        open_ = [s for s in names if s not in full]
        total, rest = sum(weight[s] for s in open_), 0.0
        for s in open_:
            target[s] += left * weight[s] / total
            if target[s] >= 2 * sizes[s]:
                rest += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                full.add(s)
        left = rest
    return target


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 5000, "c": 5000, "d": 3000, None: 10}, {"z": 7}, {None: 4, "x": 0},
                                   {chr(97 + k): (k * 7919) % 1000 + 1 for k in range(20)}])
def test_targets(spark, sizes):
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint"))
    assert {r.source: r.target for r in got.collect()} == pytest.approx(targets_by_hand(sizes))


def test_permutation_takes_every_number_once(spark):
    for n in (1, 2, 3, 100, 1021):
        got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("bigint"), F.lit(9)).alias("x")).collect()
        order = [r.x for r in got]
        assert sorted(order) == list(range(n))
    assert sum(abs(a - b) == 1 for a, b in zip(order, order[1:])) < 20


def test_words_taken_are_those_of_the_blocks(docs, texts):
    taken = mixing.words_taken(docs, block_words=16, shard_blocks=20)
    rows = taken.collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: count(t) for i, t in enumerate(texts)}
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    assert sorted(rows) == sorted(mixing.words_taken(docs.repartition(7), block_words=16, shard_blocks=20).collect())
    blocks = mixing.mixed_blocks(docs, block_words=16, shard_blocks=20).collect()
    by_source = Counter()
    source = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    for r in rows:
        by_source[source[r.doc_id]] += r.taken
    for name in set(source.values()):
        words = Counter(w for b in blocks if b.source == name for w in words_in(b.text))
        assert sum(words.values()) == by_source[name]
        target = next(r.target for r in rows if source[r.doc_id] == name)
        assert abs(by_source[name] - target) <= 16 + 0.01 * target
    assert len({b.shard for b in blocks}) > 5
    assert max(count(b.text) for b in blocks) == 16


def test_documents_stay_whole(docs, texts):
    """In blocks that hold a whole source, every document stands as it was, in the order of ``doc_ids``."""
    blocks = mixing.mixed_blocks(docs, block_words=100_000).collect()
    assert blocks
    for b in blocks:
        *pieces, rest = b.text.split(mixing.DOCUMENT_END)
        assert rest == "" and pieces == [texts[i] for i in b.doc_ids]
    cut = mixing.mixed_blocks(docs, block_words=16).collect()
    assert all(b.doc_ids and count(b.text.split(mixing.DOCUMENT_END)[0]) <= count(texts[b.doc_ids[0]]) for b in cut)
    assert all(piece in texts[i] for b in cut for i, piece in zip(b.doc_ids, b.text.split(mixing.DOCUMENT_END)))


def test_odd_tables(docs, no_docs):
    assert mixing.words_taken(no_docs).count() == 0 and mixing.mixed_blocks(no_docs).count() == 0
    empty = docs.where("text is null or trim(text) = ''")
    assert {(r.taken, r.target) for r in mixing.words_taken(empty).collect()} == {(0, 0.0)}
    assert mixing.words_taken(docs.union(docs)).count() == 2 * docs.count()
