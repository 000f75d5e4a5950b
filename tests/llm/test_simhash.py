import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from campusflow.llm import simhash
from campusflow.llm.components import connected_components


def print_by_hand(text):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = "".join(" " if c in "\t\n\x0b\f\r" else c for c in (text or "").translate(lower)).split(" ")
    words = [w for w in words if w]
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_by_hand(prints, distance=3):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= distance:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: find(i) for i in prints}


def test_equals_all_pairs(docs, texts):
    prints = {i: print_by_hand(t) for i, t in enumerate(texts)}
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == components_by_hand(prints)


def test_on_tables(spark, sf001):
    got = simhash.near_duplicate_components(spark, sf001).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got}
    assert len(got) == 1000 and {r.doc_id: r.component_id for r in got} == components_by_hand(prints)


@pytest.mark.parametrize("block", [8192, 16])
def test_links_of_made_up_fingerprints(spark, monkeypatch, block):
    """A dense cluster, chains of three-bit steps and scattered numbers; small blocks split the large entries."""
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(200)}
    center = rng.getrandbits(64)
    prints |= {center ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(150)}
    step = rng.getrandbits(64)
    for _ in range(60):
        step ^= 1 << rng.randrange(64) | 1 << rng.randrange(64) | 1 << rng.randrange(64)
        prints.add(step)
    prints = dict(enumerate(rng.sample(sorted(prints), len(prints))))
    signed = [(i, p - 2**64 if p >> 63 else p) for i, p in prints.items()]
    found = connected_components(simhash.near_links(spark.createDataFrame(signed, "first bigint, fingerprint bigint")))
    got = dict.fromkeys(prints) | {r.node: r.component for r in found.collect()}
    assert {i: i if c is None else c for i, c in got.items()} == components_by_hand(prints)


def test_links_in_groups_connect_what_all_pairs_connect():
    rng = np.random.default_rng(1)
    group = np.sort(rng.integers(0, 30, 500))
    prints = rng.integers(0, 2**7, 500).astype(np.uint64)
    i, j = simhash.link_groups(group, prints, 1, 7)
    for g in range(30):
        rows = np.flatnonzero(group == g)
        wanted = components_by_hand({int(r): int(prints[r]) for r in rows}, 1)
        got = {int(r): int(r) for r in rows} | {int(a): int(b) for a, b in zip(i, j) if group[a] == g}
        assert got == wanted


def test_components(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 7), (9, 7), (5, 5), (None, 3), (1, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {3: 1, 7: 1, 9: 1}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_one_of_each_group_stays(docs, no_docs, texts):
    left = simhash.drop_near_duplicates(docs)
    wanted = {c for c in components_by_hand({i: print_by_hand(t) for i, t in enumerate(texts)}).values()}
    assert left.schema == docs.schema and sorted(r.doc_id for r in left.collect()) == sorted(wanted)
    assert simhash.drop_near_duplicates(no_docs).count() == 0
    nameless = docs.selectExpr("cast(null as bigint) as doc_id", *[f"`{c}`" for c in docs.columns[1:]])
    assert simhash.drop_near_duplicates(nameless).count() == docs.count()
