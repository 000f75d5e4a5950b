"""K-means clustering of embeddings in whole numbers, with dictionaries of subvectors.

The dimensions are cut into blocks. Vectors are kept in chunks, where each block has a dictionary of its
distinct subvectors and a vector is a list of codes. A round computes the exact distance of each dictionary
entry to each centroid once; a vector's distance is the sum over its codes. Nothing is rounded, so the result
does not depend on how the vectors are spread. Only centroids and their sums travel between rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.common import read
from campusflow.session import written_table

BLOCK = 2  # dimensions that share a dictionary
CHUNK = 4096  # vectors that share dictionaries
LARGEST = 1 << 27  # squared distances of 64 such components still fit a long


def whole_components(embedding: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component, cut off at ``LARGEST`` on either side."""
    return F.transform(embedding, lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(F.greatest(F.lit(-1e9), F.least(F.lit(1e9), x.cast("double") * scale))))).cast("int"))


def usable(embedding: Column, dimensions: int) -> Column:
    """Whether a vector has exactly ``dimensions`` components, all of them finite numbers."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf"))
    return F.coalesce((F.size(embedding) == dimensions) & ~F.exists(embedding, odd), F.lit(False))


def encoded(ids: np.ndarray, vectors: np.ndarray) -> dict[str, bytes]:
    """A chunk as its ids, the dictionaries of all blocks one after the other, and the vectors' codes in them."""
    entries, codes, size = [], [], 0
    for start in range(0, vectors.shape[1], BLOCK):
        part = np.zeros((len(vectors), BLOCK), np.int32)
        part[:, :vectors[:, start:start + BLOCK].shape[1]] = vectors[:, start:start + BLOCK]
        distinct, code = np.unique(part, axis=0, return_inverse=True)
        entries.append(distinct)
        codes.append(code.reshape(-1) + size)
        size += len(distinct)
    return {"ids": ids.astype(np.int64).tobytes(), "entries": np.concatenate(entries).tobytes(),
            "codes": np.stack(codes).astype(np.int32).tobytes()}


def chunks_of(vectors: DataFrame) -> DataFrame:
    """One row per chunk of ``vectors`` (``vec_id``, ``vector``), written once; ``named`` tells which ids are not null."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                part = batch.slice(start, CHUNK)
                values = part.column(1).flatten().to_numpy().reshape(part.num_rows, -1)
                ids = part.column(0)
                row = encoded(ids.fill_null(0).to_numpy(), values) | {"named": ids.is_valid().to_numpy(zero_copy_only=False).tobytes()}
                yield pa.RecordBatch.from_arrays([pa.array([v], pa.binary()) for v in row.values()], names=list(row))

    return written_table(vectors.mapInArrow(encode, "ids binary, entries binary, codes binary, named binary"), "vector-chunks")


def nearest(entries: np.ndarray, codes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smallest of equals, and the squared distance to it."""
    blocks = len(codes)
    padded = np.zeros((len(centroids), blocks * BLOCK), np.int64)
    padded[:, :centroids.shape[1]] = centroids
    total = np.zeros((codes.shape[1], len(centroids)), np.int64)
    first = 0
    for code, center in zip(codes, padded.reshape(len(centroids), blocks, BLOCK).transpose(1, 0, 2)):
        last = int(code.max()) + 1  # every entry of a block's dictionary has a vector
        apart = ((entries[first:last, None, :] - center[None]) ** 2).sum(axis=2)
        total += apart[code - first]
        first = last
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for k in range(batch.num_rows):
            ids, entries, codes, named = (column[k].as_py() for column in batch.columns)
            ids = np.frombuffer(ids, np.int64)
            yield (ids, np.frombuffer(entries, np.int32).astype(np.int64).reshape(-1, BLOCK),
                   np.frombuffer(codes, np.int32).reshape(-1, len(ids)), np.frombuffer(named, bool))


def moved(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of each centroid's vectors; a centroid without vectors stays."""
    dimensions = centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((len(centroids), dimensions), np.int64), np.zeros(len(centroids), np.int64)
        for _, entries, codes, _ in _chunks(batches):
            cluster, _ = nearest(entries, codes, centroids)
            counts += np.bincount(cluster, minlength=len(centroids))
            for start, code in zip(range(0, dimensions, BLOCK), codes):
                width = min(BLOCK, dimensions - start)
                np.add.at(sums[:, start:start + width], cluster, entries[code, :width])
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some]), pa.array(sums[some].tolist(), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "sums"])

    parts = chunks.mapInArrow(add, "cluster bigint, n bigint, sums array<bigint>")
    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
    totals = (parts.select("cluster", "n", F.posexplode("sums").alias("place", "part"))
              .groupBy("cluster", "place").agg(exact("part"), exact("n")))
    centroids = centroids.copy()
    for cluster, place, total, n in totals.collect():  # a number for each component of each centroid
        centroids[cluster, place] = int(total) // int(n)
    return centroids


def clustered(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2) -> DataFrame:
    """Cluster of each usable row of ``vectors`` (``vec_id``, ``embedding``) after ``rounds`` rounds of k-means.

    Components become whole numbers (``whole_components``). The first centroids are the vectors whose ids
    have the smallest digests with ``seed``; of fewer vectors, each is one. A vector belongs to the nearest
    centroid, the one with the smaller number where two are as near. Vectors of another length or with a
    component that is null or not finite fall out. Repeated rows count each; a null id has an empty name.

    Returns ``vec_id``, ``cluster``, the squared ``distance``, its sums over the cluster (``cluster_inertia``)
    and over all (``inertia``), and ``centroid_sha256``, the digest of the centroid's components.
    """
    spark = vectors.sparkSession
    whole = (vectors.where(usable(F.col("embedding"), dimensions))
             .select(F.col("vec_id").cast("bigint"), whole_components(F.col("embedding")).alias("vector")))
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.select("vector", name.alias("name")).orderBy("name", "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dimensions)
    chunks = chunks_of(whole)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(chunks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, entries, codes, named in _chunks(batches):
            cluster, distance = nearest(entries, codes, centroids)
            yield pa.RecordBatch.from_arrays([pa.array(ids, mask=~named), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    found = written_table(chunks.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), "clustered")
    inertia = {r.cluster: int(r.inertia) for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [(k, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
               for k, total in inertia.items()]
    of_cluster = spark.createDataFrame(digests, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(of_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster all embeddings around 40 centroids."""
    return clustered(read(spark, sf_dir, "embeddings"))
