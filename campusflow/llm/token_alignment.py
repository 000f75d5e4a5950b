"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Both tokenizers cut the same bytes. Where both have a token end, the text is cut into groups, and the
tokens of the two sides are linked within a group. A pair of ids counts once for each document that
links it; the pair with the highest count is the best match of its first id.

Documents are read in runs. The records (pair, document) of a run are dealt into parts by the low bits
of the first id, sorted by pair and compressed. The pairs of a part, without their documents, are merged
over all runs by a heap, which sums their counts; as they come in order of the first id, its highest
count is known as soon as the id changes. The counts then go back to each run, whose records turn them
into sums per document. So no pair, however frequent, brings its documents together in one task.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from campusflow.llm.common import read
from campusflow.session import written_table

PARTS = 128
RUN_LINKS = 1 << 22  # links after which a run ends with its document
BATCH_CHARS = 1 << 20  # texts are aligned together up to this length
FAN_IN = 64  # runs that are merged at once

# How the first tokenizer cuts a text before it joins bytes; very long stretches are left to its own library.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG = re.compile(r"\s{2000}|\S{20000}")

RUNS = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
        "run bigint, place bigint, part int, pairs binary, records binary")


def packed(*columns: np.ndarray) -> bytes:
    """Whole numbers in columns of one length, compressed; equal bytes of a column lie side by side."""
    values = np.stack([np.asarray(c, np.int64) for c in columns])
    return zstandard.compress(values.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes(), 1)


def unpacked(data: bytes, columns: int = 2) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(columns, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[:, :, 0]


def byte_of_character() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in order for those from U+0100.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Aligner:
    """Encodes texts by both tokenizers and links their tokens."""

    def __init__(self, first: str, second: str):
        self.whole = Tokenizer.from_file(first)
        self.whole.encode_special_tokens = True
        of = byte_of_character()
        added = {t.content for t in self.whole.get_added_tokens_decoder().values()}
        ranks = {bytes(of[c] for c in t): i for t, i in self.whole.get_vocab().items() if t not in added}
        self.a = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=second)
        bytes_a = dict.fromkeys(range(max(ranks.values()) + 1), b"") | {i: t for t, i in ranks.items()}
        pieces = map(self.b.id_to_piece, range(self.b.vocab_size()))
        self.bytes = [*bytes_a.values()], [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                                           for i, p in enumerate(pieces)]
        self.lengths = [np.array([*map(len, x)]) for x in self.bytes]
        # Each id as it stands within its side of a group, and at its end.
        self.names = [b"%d%s" % (i, end) for size, last in zip(map(len, self.bytes), (b"|", b";"))
                      for i in range(size) for end in (b",", last)]

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """The ids of a blank and the text by either tokenizer; none if one does not give the same bytes back."""
        spaced = " " + text
        a = self.whole.encode(spaced, add_special_tokens=False).ids if LONG.search(text) else self.a.encode_ordinary(spaced)
        b = self.b.encode(text)
        data = spaced.encode()
        same = all(b"".join(map(of.__getitem__, ids)) == data for of, ids in zip(self.bytes, (a, b)))
        return (a, b) if text and same else ([], [])

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of both sides, groups and links of each text; digests of its groups; and its distinct linked pairs.

        The pairs come as the number of the text, the pair and how often it is linked, in order of the texts.
        """
        encoded = [self.encode(t) for t in texts]
        sizes = np.array([(len(a), len(b)) for a, b in encoded], np.int64).reshape(-1, 2).T
        ids = [np.concatenate([np.array(pair[side], np.int64) for pair in [*encoded, ([], [])]]) for side in (0, 1)]
        ends = [np.cumsum(lengths[i]) for lengths, i in zip(self.lengths, ids)]
        last = [np.isin(x, y, assume_unique=True) for x, y in (ends, ends[::-1])]
        group = [np.cumsum(x) - x for x in last]
        of_group = np.stack([np.bincount(g, minlength=last[0].sum()) for g in group])
        doc = np.repeat(np.arange(len(texts)), sizes[0])
        doc_of_group = doc[last[0]]
        links = of_group[0] * of_group[1]
        totals = np.zeros((4, len(texts)), np.int64)
        totals[:2] = sizes
        totals[2] = np.bincount(doc_of_group, minlength=len(texts))
        np.add.at(totals[3], doc_of_group, links)

        # A group's tokens of the first side, then those of the second, by their names.
        before = np.cumsum(of_group, axis=1) - of_group
        names = np.empty(sizes.sum(), np.int64)
        names[np.arange(len(ids[0])) + before[1][group[0]]] = 2 * ids[0] + last[0]
        names[np.arange(len(ids[1])) + (before[0] + of_group[0])[group[1]]] = 2 * (len(self.bytes[0]) + ids[1]) + last[1]
        cuts = np.cumsum([0, *sizes.sum(axis=0)])
        named = list(map(self.names.__getitem__, names.tolist()))
        digests = [hashlib.sha256(b"".join(named[lo:hi])[:-1]).hexdigest() if hi > lo else "" for lo, hi in zip(cuts, cuts[1:])]

        # A group of very many links has few distinct ids, so each side's ids are counted before they are paired.
        sides = [distinct(g, i) if links.max(initial=0) > 1000 else (g, i, np.ones(len(i), np.int64)) for g, i in zip(group, ids)]
        (group_a, a, times_a), (group_b, b, times_b) = sides
        each = np.bincount(group_b, minlength=len(links))
        start, each = (np.cumsum(each) - each)[group_a], each[group_a]
        at_a = np.repeat(np.arange(len(a)), each)
        at_b = np.repeat(start - (np.cumsum(each) - each), each) + np.arange(each.sum())
        pair = (a % PARTS << 56 | a << 32)[at_a] | b[at_b]
        return totals, digests, *distinct(doc_of_group[group_a][at_a], pair, times_a[at_a] * times_b[at_b])


def distinct(group: np.ndarray, value: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Each value once in its group, in order of both, and how often it is there; ``group`` is in order."""
    order = np.lexsort((value, group))
    group, value = group[order], value[order]
    first = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (np.diff(value, prepend=-1) != 0))
    times = np.ones(len(value), np.int64) if times is None else times[order]
    return group[first], value[first], np.add.reduceat(times, first) if len(first) else times


@lru_cache(maxsize=1)
def _aligner(first: str, second: str) -> Aligner:
    return Aligner(first, second)


def document_rows(run: int, place: int, ids: list[int | None], totals: np.ndarray, digests: list[str]) -> pa.RecordBatch:
    return _batch(doc_id=ids, run=np.full(len(ids), run), place=place + np.arange(len(ids)), groups_sha256=digests,
                  **dict(zip(("n_a", "n_b", "n_groups", "n_links"), totals)))


def run_rows(run: int, size: int, doc: np.ndarray, pair: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    """A row for each part of a run: its pairs with their numbers of documents, and those documents in the same order."""
    order = np.argsort(pair, kind="stable")
    doc, pair, times = doc[order], pair[order], times[order]
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    pairs, holders = pair[first], np.diff([*first, len(pair)])
    parts, begin = np.unique(pairs >> 56, return_index=True)
    bounds, ends = [*begin, len(pairs)], [*first, len(pair)]
    return _batch(run=np.full(len(parts), run), place=np.full(len(parts), size), part=parts,
                  pairs=[packed(pairs[lo:hi], holders[lo:hi]) for lo, hi in zip(bounds, bounds[1:])],
                  records=[packed(doc[ends[lo]:ends[hi]], times[ends[lo]:ends[hi]]) for lo, hi in zip(bounds, bounds[1:])])


def _batch(**columns) -> pa.RecordBatch:
    """Columns of ``RUNS``; those that are not given are null."""
    kinds = {"string": pa.string(), "int": pa.int32(), "binary": pa.binary(), "bigint": pa.int64()}
    fields = [f.split() for f in RUNS.split(", ")]
    size = len(columns["run"])
    return pa.RecordBatch.from_arrays([pa.array(columns[name], kinds[kind]) if name in columns else pa.nulls(size, kinds[kind])
                                       for name, kind in fields], names=[name for name, _ in fields])


def aligned_runs(docs: DataFrame, first: str, second: str) -> DataFrame:
    """The documents' tokens and groups, and the runs' pairs and records by part (``RUNS``), written once.

    A row with a ``part`` holds a part of a run, where ``place`` is the run's number of documents.
    ``first`` and ``second`` are paths that every executor can open.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
        ids, found, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                found.append(text.as_py() or "")
                size += len(found[-1])
                if size >= BATCH_CHARS:
                    yield ids, found
                    ids, found, size = [], [], 0
        yield ids, found

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(first, second)
        run, place, held = TaskContext.get().partitionId() << 32, 0, []
        for ids, some in texts(batches):
            totals, digests, doc, pair, times = aligner.align(some)
            yield document_rows(run, place, ids, totals, digests)
            held.append((doc + place, pair, times))
            place += len(ids)
            if sum(len(h[0]) for h in held) >= RUN_LINKS:
                yield run_rows(run, place, *map(np.concatenate, zip(*held)))
                run, place, held = run + 1, 0, []
        if held:
            yield run_rows(run, place, *map(np.concatenate, zip(*held)))

    return written_table(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(align, RUNS), "token-runs")


def _stream(run: bytes) -> Iterator[tuple[int, int]]:
    codes, counts = unpacked(run)
    return zip(codes.tolist(), counts.tolist())


def merged(runs: list[bytes]) -> bytes:
    """One run with the pairs of all ``runs`` in order, their counts summed."""
    sums = [(code, sum(n for _, n in same)) for code, same in groupby(heapq.merge(*map(_stream, runs)), itemgetter(0))]
    return packed(*np.array(sums, np.int64).reshape(-1, 2).T)


def counted(runs: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs in order, in how many documents each is linked, and whether none of its first id has more."""
    held: list[bytes] = []
    for run in runs:
        held.append(run)
        if len(held) == FAN_IN:
            held = [merged(held)]
    codes, counts = unpacked(merged(held))
    starts = np.flatnonzero(np.diff(codes >> 32, prepend=-1))
    highest = np.maximum.reduceat(counts, starts) if len(starts) else counts
    return codes, counts, counts == np.repeat(highest, np.diff([*starts, len(codes)]))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield tuple(column[k].as_py() for column in batch.columns)


def linked_pairs(runs: DataFrame) -> DataFrame:
    """(``a``, ``b``, ``documents``, ``best``) for each pair of token ids that any document links."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_rows(batches), itemgetter(0)):
            codes, counts, best = counted(r[1] for r in rows)
            yield pa.RecordBatch.from_arrays([pa.array(codes >> 32 & 0xFFFFFF), pa.array(codes & 0xFFFFFFFF), pa.array(counts),
                                              pa.array(best)], names=["a", "b", "documents", "best"])

    parts = runs.where("part is not null").select("part", "pairs")
    return (parts.repartition("part").sortWithinPartitions("part")
            .mapInArrow(count, "a bigint, b bigint, documents bigint, best boolean"))


def _answers(runs: DataFrame) -> DataFrame:
    """For each part of a run the corpus-wide counts of its pairs, in their order, and which are best."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in groupby(_rows(batches), itemgetter(0)):
            for again, same in groupby(rows, itemgetter(1)):
                if not again:
                    codes, counts, best = counted(r[3] for r in same)
                    continue
                for _, _, run, pairs in same:
                    at = np.searchsorted(codes, unpacked(pairs)[0])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([run]), pa.array([part], pa.int32()), pa.array([packed(counts[at], best[at])])],
                        names=["run", "part", "counts"])

    # Each part's runs come twice: to be merged, and to be answered.
    parts = (runs.where("part is not null")
             .select("part", F.explode(F.array(F.lit(False), F.lit(True))).alias("again"), "run", "pairs"))
    return (parts.repartition("part").sortWithinPartitions("part", "again")
            .mapInArrow(answer, "run bigint, part int, counts binary"))


def document_sums(runs: DataFrame) -> DataFrame:
    """(``run``, ``place``, ``n_best``, ``count_sum``) for each document that has links."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, rows in groupby(_rows(batches), itemgetter(0)):
            sums = None
            for _, same in groupby(rows, itemgetter(1)):
                (*_, counts), (_, _, n, pairs, records, _) = same  # the answer sorts before the records
                sums = np.zeros((2, n), np.int64) if sums is None else sums
                holders = unpacked(pairs)[1]
                doc, weight = unpacked(records)
                count, best = np.repeat(unpacked(counts), holders, axis=1)
                np.add.at(sums[0], doc, weight * best)
                np.add.at(sums[1], doc, weight * count)
            some = np.flatnonzero(sums[1])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), run)), pa.array(some), *map(pa.array, sums[:, some])],
                                             names=["run", "place", "n_best", "count_sum"])

    records = runs.where("part is not null").select("run", "part", "place", "pairs", "records", F.lit(None).cast("binary").alias("counts"))
    rows = records.unionByName(_answers(runs), allowMissingColumns=True)
    return (rows.repartition("run").sortWithinPartitions("run", "part", F.col("place").asc_nulls_first())
            .mapInArrow(add, "run bigint, place bigint, n_best bigint, count_sum bigint"))


def aligned_documents(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Tokens, groups and links of each row of ``docs``, and how usual its links are in the corpus.

    ``n_best`` of the ``n_links`` links join a token with its best match, ``count_sum`` adds up the links'
    counts, and ``groups_sha256`` is the digest of the groups ``a1,a2|b1;a3|b2,b3``. A text that is null or
    empty, or that a tokenizer does not give back byte by byte, has no tokens: its numbers are 0 and its
    digest is empty. Repeated rows count as documents of their own; a null ``doc_id`` stays null.
    """
    runs = aligned_runs(docs, first, second)
    return (runs.where("part is null").join(document_sums(runs), ["run", "place"], "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))


def tokenizer_links(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Align the byte-level and the word-piece tokens of every document.

    ``folder`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; without it, ``TOKENIZER_DIR`` names it.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    return aligned_documents(read(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                             os.path.join(folder, "piece_bpe_32k.model"))
