"""Near-duplicate documents by SimHash fingerprints.

Of two 64-bit fingerprints that differ in at most 3 bits, at least 5 of the 8 bytes are equal at
the same position. An inverted index on the bytes finds such pairs: of five equal bytes, three lie
in one half of the fingerprint, so entries are kept by three positions of a half and their bytes.
In each entry the equal bytes of a pair are tallied, pairs with fewer than 5 fall out, and the rest
is verified by the bit distance. Only enough links to connect an entry's groups leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.common import join_counted, read
from campusflow.llm.components import connected_components
from campusflow.session import written_table

# Entries of more members are compared in pairs of blocks of this size, each pair in a group of its own.
BLOCK = 8192


def simhash(text: bytes, words: int = 3) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number; 0 without words.

    A bit is set where over half of the word shingles' XXH64 values (seed 42) have it.
    """
    tokens = text.lower().split()  # of bytes: ASCII letters and white space only
    if not tokens:
        return 0
    shingles = zip(*(tokens[k:] for k in range(words))) if len(tokens) > words else [tokens]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(``doc_id``, ``fingerprint``) per row; a null text has no words."""

    @F.arrow_udf("bigint")
    def sign(texts: pa.Array) -> pa.Array:
        return pa.array([simhash((t.as_py() or "").encode(), words) for t in texts], pa.int64())

    return docs.select("doc_id", sign("text").alias("fingerprint"))


def _merge(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the sets of rows i and j; a row's label is the first row of its set."""
    a, b = labels[i], labels[j]
    while len(apart := np.flatnonzero(a != b)):
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, up := labels[labels]):
            labels = up
        a, b = labels[a], labels[b]
    return labels


def link_groups(group: np.ndarray, prints: np.ndarray, distance: int, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within groups of equal neighbours in ``group``, as few as keep what is linked together.

    Rows k places apart are compared for all groups at once, for k = 1, 2, ... up to the largest group.
    """
    labels, i, k = np.arange(len(group)), np.arange(len(group)), 0
    found: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    while True:
        k += 1
        i = i[i < len(group) - k]
        i = i[group[i] == group[i + k]]
        if not len(i):
            break
        bits = prints[i] ^ prints[i + k]
        tally = (bits.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = i[(tally >= shared) & (np.bitwise_count(bits) <= distance)]
        if len(near):
            found.append((near, near + k))
            held += len(near)
        if held > 1 << 20:
            labels, found, held = _merge(labels, *map(np.concatenate, zip(*found))), [], 0
    if found:
        labels = _merge(labels, *map(np.concatenate, zip(*found)))
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return linked, labels[linked]


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Edges (``a``, ``b``) between the ``first`` documents of fingerprints within ``distance`` bits.

    ``prints`` has one row per fingerprint. ``distance`` bits lie in as many bytes at most, so with
    up to 3 of them at least 5 bytes are equal.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the index finds fingerprints that differ in at most 3 bits")
    postings = []
    for half in (0, 1):
        for left_out in range(4):
            mask = 0xFFFFFFFF & ~(0xFF << 8 * left_out)
            value = F.shiftrightunsigned("fingerprint", 32 * half).bitwiseAND(F.lit(mask))
            postings.append(F.lit((4 * half + left_out) << 32).bitwiseOR(value))
    index = prints.select("first", "fingerprint", F.explode(F.array(*postings)).alias("entry"))
    large = index.groupBy("entry").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    blocks = F.ceil(F.coalesce("n", F.lit(1)) / BLOCK)
    own = F.pmod(F.xxhash64("fingerprint"), "blocks")
    index = (index.join(large, "entry", "left").withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("entry", F.least("own", "other"), F.greatest("own", "other")).alias("group"),
                     "fingerprint", "first"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in range(3)])
            rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
            last = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0  # its group may go on
            yield from edges_of(rows[:, :last])
            rest = rows[:, last:]
        if rest is not None:
            yield from edges_of(rest)

    def edges_of(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        i, j = link_groups(rows[0], np.ascontiguousarray(rows[1]).view(np.uint64), distance, 8 - distance)
        if len(i):
            yield pa.RecordBatch.from_arrays([pa.array(rows[2, i]), pa.array(rows[2, j])], names=["a", "b"])

    return index.repartition("group").sortWithinPartitions("group").mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``) per row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; ``component_id`` is
    the smallest doc_id that links lead to, the document's own included. Texts without words have
    fingerprint 0 and are linked like any other. Rows without a doc_id get no component of their own
    but take that of their fingerprint, null if no other row has it.
    """
    signed = written_table(fingerprints(docs, words), "fingerprints")
    prints = written_table(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")),
                           "distinct-fingerprints")
    linked = connected_components(near_links(prints.where("first is not null"), distance))
    classes = (prints.join(linked, prints["first"] == linked["node"], "left")
               .select("fingerprint", "n", F.coalesce("component", "first").alias("component_id")))
    return join_counted(signed, written_table(classes, "fingerprint-classes"), ["fingerprint"], "n").select(
        "doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    repeated = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return (near_duplicates(read(spark, sf_dir, "documents"))
            .withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")))
