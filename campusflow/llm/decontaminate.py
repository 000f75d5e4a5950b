"""Removal of documents that hold passages of a benchmark.

Every task builds suffix arrays over shards of its documents' words. All suffixes of the benchmark
items are searched in each of them by bisection, word after word, which gives the places where a
window of the item stands and how far the longest match goes on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.common import read

# Bytes that part words become blanks and A-Z lower case; bytes of other letters than ASCII stay.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
# Stands after each text of a shard, so that no match runs from one into the next.
_END = np.iinfo(np.int64).min
SHARD_WORDS = 1 << 20
FOUND = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>,longest:bigint>"


def word_codes(text: str | None) -> np.ndarray:
    """A number for each word: a run of letters, digits or characters beyond ASCII."""
    words = (text or "").encode().translate(_PLAIN).split()
    return np.fromiter(map(hash, words), dtype=np.int64, count=len(words))


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``codes`` ordered by what follows them, to ``depth`` places at least.

    Ranks by the first 1, 2, 4, ... codes; positions whose rank is already their own are left out
    of further sorting.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    new = np.r_[True, codes[order][1:] != codes[order][:-1]] if n else np.zeros(0, bool)
    rank = np.empty(n + 1, dtype=np.int64)
    rank[n] = -1
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    known = 1
    while known < depth:
        # Members of groups of equal rank, where they stand in the order.
        tied = np.flatnonzero(~(new & np.r_[new[1:], True]))
        if not len(tied):
            break
        at = order[tied]
        key = rank[at] * (n + 1) + rank[np.minimum(at + known, n)] + 1
        turn = np.argsort(key, kind="stable")
        at, key = at[turn], key[turn]
        order[tied] = at
        new[tied] = np.r_[True, key[1:] != key[:-1]]
        first = np.flatnonzero(new)
        rank[order[tied]] = first[np.searchsorted(first, tied, side="right") - 1]
        known *= 2
    return order


def _bisect(values: np.ndarray, order: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray, wanted: np.ndarray,
            right: bool) -> np.ndarray:
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        here = values[np.minimum(order[np.minimum(middle, len(order) - 1)] + offset, len(values) - 1)]
        before = open_ & ((here <= wanted) if right else (here < wanted))
        low = np.where(before, middle + 1, low)
        high = np.where(open_ & ~before, middle, high)
    return low


def search(codes: np.ndarray, items: list[np.ndarray],
           window: int) -> Iterator[tuple[int, np.ndarray, int, list[tuple[np.ndarray, int]]]]:
    """(item, positions where a window starts, its words, matches) for each suffix found.

    The matches share the positions out by how many words of the suffix stand there.
    ``codes`` ends with a code that no item holds.
    """
    depth = max(map(len, items), default=0)
    order = suffix_array(codes, depth)
    # A window is an item's next ``window`` words, or the whole of a shorter item.
    starts = [(i, s, min(window, len(x))) for i, x in enumerate(items) for s in range(max(1, len(x) - window + 1)) if len(x)]
    if not starts:
        return
    item, start, size = np.array(starts).T
    length = np.array([len(x) for x in items])[item] - start
    text = np.concatenate(items)
    begin = np.r_[0, np.cumsum([len(x) for x in items])][item] + start
    low, high = np.zeros(len(item), np.int64), np.full(len(item), len(order), np.int64)
    live, best = np.arange(len(item)), np.zeros(len(item), np.int64)
    places: dict[int, np.ndarray] = {}
    ended: dict[int, list[tuple[np.ndarray, int]]] = {}
    for k in range(depth):
        live = live[length[live] > k]
        wanted = text[begin[live] + k]
        a = _bisect(codes, order, k, low[live], high[live], wanted, False)
        b = _bisect(codes, order, k, a, high[live], wanted, True)
        some = a < b
        # Places of a whole window where the match goes no further, while it does elsewhere.
        fewer = some & (size[live] <= k) & ((a > low[live]) | (b < high[live]))
        for q, first, last in zip(live[fewer], a[fewer], b[fewer]):
            ended.setdefault(q, []).append((np.r_[order[low[q]:first], order[last:high[q]]], k))
        live, a, b = live[some], a[some], b[some]
        if not len(live):
            break
        low[live], high[live], best[live] = a, b, k + 1
        for q in live[size[live] == k + 1]:
            places[q] = order[low[q]:high[q]]
    for q, at in places.items():
        yield int(item[q]), at, int(size[q]), [*ended.get(q, []), (order[low[q]:high[q]], int(best[q]))]


def _shard(texts: list[np.ndarray], ids: list[str], items: list[np.ndarray], window: int) -> list[dict]:
    """What a shard's texts hold of the items."""
    sizes = np.array([len(t) + 1 for t in texts])
    begin = np.r_[0, np.cumsum(sizes)]
    codes = np.concatenate([x for t in texts for x in (t, [_END])])
    change = np.zeros(len(codes) + 1, np.int64)
    longest = np.zeros(len(texts), np.int64)
    held: dict[int, set[str]] = {}
    for item, at, size, matches in search(codes, items, window):
        np.add.at(change, at, 1)
        np.add.at(change, at + size, -1)
        for doc in np.unique(np.searchsorted(begin, at, side="right") - 1):
            held.setdefault(int(doc), set()).add(ids[item])
        for places, n in matches:
            np.maximum.at(longest, np.searchsorted(begin, places, side="right") - 1, n)
    hit = np.diff(np.r_[0, np.cumsum(change) > 0].astype(np.int8))
    first, last = np.flatnonzero(hit == 1), np.flatnonzero(hit == -1)
    found = [{"n_words": len(t), "spans": [], "items": [], "longest": 0} for t in texts]
    for a, b, doc in zip(first, last, np.searchsorted(begin, first, side="right") - 1):
        found[doc]["spans"].append({"start": int(a - begin[doc]), "end": int(b - begin[doc])})
    for doc, names in held.items():
        found[doc] |= {"items": sorted(names), "longest": int(longest[doc])}
    return found


def _blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of bounded size, one at a time on the driver; those without text are left out."""
    block, size = [], 0
    for row in items.where("text is not null").select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if block and size + len(row.text) > block_chars:
            yield block
            block, size = [], 0
        block.append((row.item_id or "", row.text))
        size += len(row.text)
    yield block


def _search_block(docs: DataFrame, block: list[tuple[str, str]], window: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        coded = [(i, c) for i, t in shared.value if len(c := word_codes(t))]
        ids, items = [i for i, _ in coded], [c for _, c in coded]
        found, shard, size = [], [], 0
        for text in texts:
            shard.append(word_codes(text.as_py()))
            size += len(shard[-1])
            if size >= SHARD_WORDS:
                found += _shard(shard, ids, items, window)
                shard, size = [], 0
        if shard:
            found += _shard(shard, ids, items, window)
        return pa.array(found, pa.struct([
            ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ("items", pa.list_(pa.string())), ("longest", pa.int64())]))

    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = 10, block_chars: int = 16_000_000) -> DataFrame:
    """Per doc_id: ``n_words``, matched word ``spans``, the ``items`` found and the ``longest`` match in words.

    A span covers words inside an occurrence of ``window`` successive words of an item; an item of
    fewer words counts as a whole. Spans are sorted and apart. The items go out in blocks of at most
    ``block_chars`` characters (or one item), and each block is searched in all documents. Null and empty texts hold
    nothing. Rows that share a doc_id (or have none) are taken as one document: its spans are those of any of them.
    """
    found = None
    for block in _blocks(items, block_chars):
        part = _search_block(docs, block, window)
        found = part if found is None else found.unionByName(part)
    # Spans of several blocks may overlap: take them in order and join those that touch.
    spans = F.array_sort(F.flatten(F.collect_list("spans")))
    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def add(done, span):
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when(F.coalesce(span["start"] <= last["end"], F.lit(False)),
                       F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer)))
                .otherwise(F.concat(done, F.array(span))))

    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.aggregate(spans, empty, add).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.max("longest").alias("longest"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark; one without an id stays."""
    leaks = benchmark_matches(docs, items).where(F.size("spans") > 0).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = benchmark_matches(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return (found.withColumn("n_hit", n_hit)
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                    F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"), "longest"))
