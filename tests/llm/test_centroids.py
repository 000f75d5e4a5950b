import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from campusflow.llm import centroids
from campusflow.llm.common import read

FIELDS = "vec_id bigint, embedding array<float>, cluster string, ids string"


def by_hand(rows, clusters, rounds, dimensions):
    """K-means over (id, components) with Python's whole numbers."""
    kept = [(i, tuple(max(-centroids.LARGEST, min(centroids.LARGEST, math.floor(256 * x))) for x in v)) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    name = lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1])
    centers = [v for _, v in sorted(kept, key=name)[:clusters]]
    apart = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centers))
    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v in kept:
            groups[apart(v)[1]].append(v)
        for k, group in groups.items():
            centers[k] = tuple(sum(x) // len(group) for x in zip(*group))
    found = [(i, *apart(v)[::-1]) for i, v in kept]
    inertia = defaultdict(int)
    for _, k, d in found:
        inertia[k] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return sorted(((i, k, d, inertia[k], sum(inertia.values()), digest[k]) for i, k, d in found), key=str)


@pytest.mark.parametrize("dimensions, chunk", [(6, 4096), (5, 7)])
def test_equals_plain_k_means(spark, monkeypatch, dimensions, chunk):
    """Repeated vectors and ids, ties, large numbers, and vectors that fall out."""
    monkeypatch.setattr(centroids, "CHUNK", chunk)
    rng = random.Random(3)
    rows = [(i, [rng.randint(-8, 8) / 64 for _ in range(dimensions)]) for i in range(150)]
    inf, nan, rest = float("inf"), float("nan"), [0.5] * (dimensions - 1)
    rows += rows[:20] + [(7, [0.0] * dimensions), (None, [0.25] * dimensions), (None, [0.25] * dimensions), (900, [3e30, *rest])]
    rows += [(901, None), (902, []), (903, rest), (904, [nan, *rest]), (905, [-inf, *rest]), (906, [None, *rest])]
    frame = spark.createDataFrame([(*r, "c", "i") for r in rows], FIELDS).repartition(3)
    got = centroids.clustered(frame, 9, 4, dimensions).collect()
    assert sorted(map(tuple, got), key=str) == by_hand(rows, 9, 4, dimensions)


def test_few_and_no_vectors(spark):
    rows = [(1, [0.5, 0.5]), (2, [0.0, 0.25])]
    frame = spark.createDataFrame([(*r, "c", "i") for r in rows], FIELDS)
    assert sorted(map(tuple, centroids.clustered(frame, 40, 5, 2).collect()), key=str) == by_hand(rows, 40, 5, 2)
    assert centroids.clustered(frame.where("false"), 40, 5, 2).count() == 0


def test_on_tables(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in read(spark, sf001, "embeddings").collect()]
    got = centroids.embedding_clusters(spark, sf001).collect()
    assert sorted(map(tuple, got), key=str) == by_hand(rows, 40, 5, 64)


def test_codes_give_the_vectors_back():
    vectors = np.random.default_rng(1).integers(-3, 3, (50, 8)).astype(np.int32)
    row = centroids.encoded(np.arange(50), vectors)
    entries = np.frombuffer(row["entries"], np.int32).reshape(-1, centroids.BLOCK)
    codes = np.frombuffer(row["codes"], np.int32).reshape(-1, 50)
    assert (entries[codes].transpose(1, 0, 2).reshape(50, 8) == vectors).all()
    assert len(entries) <= 4 * 36
