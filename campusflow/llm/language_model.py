"""Scores of texts by a small causal self-attention model over subword ids.

The model sees up to ``SPAN`` subwords and predicts the next one: its class first, then the subword
in the class. Rare subwords share what is predicted for them by their counts over all training texts.
It is trained in numpy on all subwords of the training texts, side by side on every part of them, and the parts'
weights are averaged after each round. A text is scored in overlapping windows, each subword once.
"""

from __future__ import annotations

import base64
import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.common import read
from campusflow.session import written_table

SPAN, OVERLAP = 32, 4  # subwords in a window, and how many of them only give context
WIDTH, CLASSES, SYMBOLS = 16, 32, 1024
VOCABULARY = 50_257  # the rank file's subwords and one more, which ends a text
END = VOCABULARY - 1
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer stretches of one kind are cut before they are encoded, as the pattern above goes through them again and again.
LONG = re.compile(r"(\s{1000}|\S{1000})")
# Bytes that begin a character other than white space; some characters that begin with the last four are white space.
_INK = ~np.isin(np.arange(256), [*b" \t\n\v\f\r", 0xC2, 0xE1, 0xE2, 0xE3])
# Weights in the order in which they are stored one after the other.
SHAPES = {"symbol": (SYMBOLS + 1, WIDTH), "place": (SPAN, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
          "value": (WIDTH, WIDTH), "class": (WIDTH, CLASSES), "class_bias": (CLASSES,),
          "member": (CLASSES, WIDTH, SYMBOLS // CLASSES), "member_bias": (CLASSES, SYMBOLS // CLASSES)}
_EARLIER = np.tril(np.ones((SPAN, SPAN), dtype=np.float32))
_SCALE = np.float32(WIDTH ** -0.5)
_BLOCK, _ROWS = 128, 1024  # windows and rows at a time, so that they stay in the processor's cache


def _exp(values: np.ndarray) -> np.ndarray:
    """In place; what is far above any trained value is cut, so that sums stay finite."""
    if values.max(initial=0) > 60:
        np.minimum(values, 60, out=values)
    return np.exp(values, out=values)


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs},
                             special_tokens={})


def _flat(column: pa.Array, kind: type = np.uint16) -> tuple[np.ndarray, np.ndarray]:
    """The subwords or bytes of all texts of a column, and where each text begins and the last one ends."""
    if not len(column):
        return np.zeros(0, kind), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64) // kind().itemsize
    data = np.frombuffer(data, kind, offsets[-1]) if offsets[-1] else np.zeros(0, kind)
    return data[offsets[0]:], offsets - offsets[0]


def _runs(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """The texts in runs that hold a bounded number of subwords or bytes, or one text."""
    done = 0
    while done < len(offsets) - 1:
        end = max(done + 1, int(np.searchsorted(offsets, offsets[done] + most, side="right")) - 1)
        yield done, end
        done = end


def _lower(texts: pa.Array, most: int = 1 << 23) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' UTF-8 with A-Z in lower case, and where each begins and the last one ends, some MB at a time."""
    data, offsets = _flat(pc.fill_null(pc.ascii_lower(texts), ""), np.uint8)
    for first, end in _runs(offsets, most):
        part = offsets[first:end + 1]
        yield data[part[0]:part[-1]], part - part[0]


def _distinct(data: np.ndarray, cuts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The different pieces of text between the cuts, and which of them stands after each cut but the last."""
    pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
    return pieces.dictionary, pieces.indices.to_numpy()


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words between ASCII white space begin and end, and how many each text has.

    The last word of each text is an empty one, for its end.
    """
    ink = (data != 32) & (data - np.uint8(9) > 4)
    begins, ends = ink.copy(), ink.copy()
    begins[1:] &= ~ink[:-1]
    ends[:-1] &= ~ink[1:]
    some = np.flatnonzero(np.diff(offsets))  # texts that are not empty
    begins[offsets[some]] = ink[offsets[some]]
    ends[offsets[some + 1] - 1] = ink[offsets[some + 1] - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    at = np.searchsorted(begins, offsets)
    return np.insert(begins, at[1:], offsets[1:]), np.insert(ends, at[1:], offsets[1:]), np.diff(at) + 1


def _distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words and gaps of the texts, which of them each word is, and how many words each text has."""
    begins, ends, sizes = _words(data, offsets)
    pieces, which = _distinct(data, np.column_stack([begins, ends]).ravel())
    return pieces, which[::2], sizes


def _encoded(encoder: tiktoken.Encoding, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The subwords of each text and its end, two bytes each.

    No subword goes on over a blank before a character that is none, so texts are cut there and each different piece
    is encoded once.
    """
    cuts = np.zeros(len(data), bool)
    cuts[:-1] = (data[:-1] == 32) & _INK[data[1:]]
    some = np.flatnonzero(np.diff(offsets))
    cuts[offsets[some + 1] - 1] = False  # what follows there is another text
    cuts[offsets[some]] = True
    cuts = np.flatnonzero(cuts)
    pieces, which = _distinct(data, np.append(cuts, len(data)))
    ids, ends = array("H"), array("i", [0])
    for piece in pieces.to_numpy(zero_copy_only=False):
        for part in LONG.split(piece) if len(piece) >= 1000 else [piece]:
            ids.extend(encoder.encode_ordinary(part))
        ends.append(2 * len(ids))
    ids.append(END)
    ends.append(2 * len(ids))
    ids = pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(ids)])
    at = np.searchsorted(cuts, offsets)
    _, ends, values = ids.take(pa.array(np.insert(which, at[1:], len(ids) - 1))).buffers()
    ends = np.frombuffer(ends, np.int32)[at + np.arange(len(at))]
    return pa.BinaryArray.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(ends), values])


def subwords(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(``doc_id``, ``held_out``, ``n_tokens``, ``ids``): words and subwords of each text in lower case, the end included.

    ``ids`` holds two bytes for each subword.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = pa.struct([("n_tokens", pa.int64()), ("ids", pa.binary())])

    @F.arrow_udf("struct<n_tokens:bigint,ids:binary>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value)
        parts = [pa.StructArray.from_arrays([pa.array(_words(*part)[2]), _encoded(encoder, *part)], fields=list(kind))
                 for part in _lower(texts)]
        return pa.concat_arrays(parts or [pa.array([], kind)])

    return docs.select("doc_id", held_out().alias("held_out"), encode("text").alias("s")).select("doc_id", "held_out", "s.*")


def held_out():
    """A tenth of the documents, by the checksum of their id, is not learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))


def subword_counts(ids: DataFrame) -> np.ndarray:
    """How often each subword stands in the training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(VOCABULARY, np.int64)
        for batch in batches:
            total += np.bincount(_flat(batch.column(0))[0], minlength=VOCABULARY)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["id", "n"])

    rows = ids.where("not held_out").select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n"))
    counts = np.zeros(VOCABULARY, np.int64)
    for k, n in rows.collect():  # one row per subword at most
        counts[k] = n
    return counts


class Model:
    """Symbols for the subwords, by frequency, and the attention weights that predict the next symbol."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray | None = None):
        order = np.argsort(-counts, kind="stable")
        # Frequent subwords are symbols of their own; the others share the last one by their counts.
        self.symbol = np.empty(VOCABULARY, np.int32)
        self.symbol[order] = np.minimum(np.arange(VOCABULARY), SYMBOLS - 1)
        mass = counts + 0.1
        of_symbol = np.bincount(self.symbol, weights=mass, minlength=SYMBOLS)
        self.log_share = np.log(mass / of_symbol[self.symbol])
        if weights is None:
            weights = np.random.default_rng(1).normal(0, 0.1, sum(map(math.prod, SHAPES.values())))
            start = self.parts(weights)
            start["member_bias"][:] = np.log(of_symbol / of_symbol.sum()).reshape(-1, CLASSES).T
            start["class_bias"][:] = np.log(np.exp(start["member_bias"]).sum(axis=1))
        self.weights = weights.astype(np.float32)

    def parts(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        ends = np.cumsum([math.prod(s) for s in SHAPES.values()])
        return {name: part.reshape(shape) for (name, shape), part in zip(SHAPES.items(), np.split(weights, ends[:-1]))}

    def windows(self, ids: np.ndarray, offsets: np.ndarray, starts: np.ndarray, doc: np.ndarray):
        """Inputs, targets and which of them exist for windows that begin at ``starts`` in their texts."""
        places = starts[:, None] + np.arange(SPAN)
        real = places < np.diff(offsets)[doc][:, None]
        at = np.where(real, places + offsets[doc][:, None], 0)
        return np.where(places == 0, SYMBOLS, self.symbol[ids[at - 1]]), ids[at], real

    def seen(self) -> tuple[np.ndarray, np.ndarray]:
        """What each symbol and each place add to a window's input, queries, keys and values, side by side."""
        w = self.parts(self.weights)
        return tuple(np.concatenate([w[m], w[m] @ (w["query"] * _SCALE), w[m] @ w["key"], w[m] @ w["value"]], axis=1)
                     for m in ("symbol", "place"))

    def attend(self, inputs: np.ndarray, seen: tuple[np.ndarray, np.ndarray] | None = None) -> dict[str, np.ndarray]:
        """The hidden state ``h`` at each place, from the inputs up to there, and the steps to it."""
        symbol, place = seen or self.seen()
        every = symbol.take(inputs, axis=0)
        every += place
        x, q, k, v = (every[:, :, n:n + WIDTH] for n in range(0, 4 * WIDTH, WIDTH))
        a = _exp(q @ np.ascontiguousarray(k.transpose(0, 2, 1)))
        a *= _EARLIER
        total = (a.reshape(-1, SPAN) @ np.ones(SPAN, np.float32)).reshape(-1, SPAN, 1)
        mean = a @ v
        mean /= total
        return {"x": x, "q": q, "k": k, "v": v, "a": a, "total": total, "mean": mean, "h": mean + x}

    def predict(self, hidden: np.ndarray, wanted: np.ndarray, slope: dict[str, np.ndarray] | None = None):
        """The log probability of each wanted symbol: that of its class, and of the symbol in the class.

        With ``slope``, the gradient of the negative sum is added there, and that of ``hidden`` is returned too.
        """
        w = self.parts(self.weights)
        of_class = (wanted % CLASSES).astype(np.uint8)
        order = np.argsort(of_class, kind="stable")
        ends = np.r_[0, np.cumsum(np.bincount(of_class, minlength=CLASSES))]
        place = np.empty_like(order)  # of each row among those in order
        place[order] = np.arange(len(order))
        r = np.ones((len(order), WIDTH + 1), np.float32)  # the last column is for the bias
        np.maximum(hidden.take(order, axis=0), 0, out=r[:, :WIDTH])
        of_class, member = of_class[order], wanted[order] // CLASSES
        logs, back = np.zeros(len(r), np.float32), np.zeros((len(r), WIDTH), np.float32) if slope is not None else None

        def choose(first: int, end: int, matrix: str, bias: str, at, choice: np.ndarray) -> None:
            table = np.concatenate([w[matrix][at], w[bias][at][None]])
            across, ones = np.ascontiguousarray(w[matrix][at].T), np.ones(table.shape[1], np.float32)
            for k in range(first, end, _ROWS):
                rows = slice(k, min(k + _ROWS, end))
                z = _exp(r[rows] @ table)
                chosen = np.arange(0, z.size, z.shape[1]) + choice[rows]
                total = z @ ones
                share = z.take(chosen) / total
                logs[rows] += np.log(share)
                if slope is not None:
                    z *= (1 / total)[:, None]
                    z.reshape(-1)[chosen] = share - 1
                    g = r[rows].T @ z
                    slope[matrix][at] += g[:WIDTH]
                    slope[bias][at] += g[WIDTH]
                    back[rows] += z @ across

        choose(0, len(r), "class", "class_bias", ..., of_class)
        for c in range(CLASSES):
            choose(ends[c], ends[c + 1], "member", "member_bias", c, member)
        if slope is not None:
            back *= r[:, :WIDTH] > 0
            back = back.take(place, axis=0)
        return logs[place], back

    def gradient(self, inputs: np.ndarray, wanted: np.ndarray, real: np.ndarray) -> np.ndarray:
        """Of the mean negative log probability of the ``wanted`` symbols where they are ``real``."""
        w, out, seen = self.parts(self.weights), np.zeros_like(self.weights), self.seen()
        g, some = self.parts(out), np.flatnonzero(real)
        flat = lambda m: m.reshape(-1, m.shape[-1])
        blocks = [slice(k, k + _BLOCK) for k in range(0, len(inputs), _BLOCK)]
        steps = [self.attend(inputs[b], seen) for b in blocks]
        hidden = flat(np.concatenate([f["h"] for f in steps]))
        dx = np.zeros((*inputs.shape, WIDTH), np.float32)  # at first that of the hidden states
        flat(dx)[some] = self.predict(hidden.take(some, axis=0), wanted.ravel()[some], g)[1]
        back = np.concatenate([w["query"].T * _SCALE, w["key"].T, w["value"].T])
        for b, f in zip(blocks, steps):
            dh = dx[b] / f["total"]
            ds = dh @ np.ascontiguousarray(f["v"].transpose(0, 2, 1))
            ds -= np.einsum("bij,bij->bi", dh, f["mean"])[:, :, None]
            ds *= f["a"]
            parts = np.empty((*dh.shape[:2], 3 * WIDTH), np.float32)  # of queries, keys and values
            np.matmul(ds, f["k"], out=parts[:, :, :WIDTH])
            np.matmul(ds.transpose(0, 2, 1), f["q"], out=parts[:, :, WIDTH:2 * WIDTH])
            np.matmul(f["a"].transpose(0, 2, 1), dh, out=parts[:, :, 2 * WIDTH:])
            # Window by window, as small products are quicker than one long one.
            for name, part in zip(("query", "key", "value"), np.split((f["x"].transpose(0, 2, 1) @ parts).sum(axis=0), 3, axis=1)):
                g[name] += part
            dx[b] += parts @ back
        g["query"] *= _SCALE
        g["place"] += dx.sum(axis=0)
        symbols = inputs.ravel().astype(np.uint16)
        order = np.argsort(symbols, kind="stable")
        first = np.flatnonzero(np.diff(symbols[order], prepend=SYMBOLS + 1))
        g["symbol"][symbols[order[first]]] += np.add.reduceat(flat(dx).take(order, axis=0), first, axis=0)
        return out / max(len(some), 1)

    def score(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The log10 probability of each text."""
        sizes, step = np.diff(offsets), SPAN - OVERLAP
        n = np.maximum(1, -(-(sizes - OVERLAP) // step))
        doc = np.repeat(np.arange(len(sizes)), n)
        turn = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
        total = np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights=self.log_share[ids], minlength=len(sizes))
        seen = self.seen()
        for k in range(0, len(doc), 32 * _BLOCK):
            part, first = doc[k:k + 32 * _BLOCK], turn[k:k + 32 * _BLOCK]
            inputs, targets, real = self.windows(ids, offsets, first * step, part)
            scored = real & ((np.arange(SPAN) >= OVERLAP) | (first == 0)[:, None])
            some = np.flatnonzero(scored)
            hidden = np.concatenate([self.attend(inputs[b:b + _BLOCK], seen)["h"] for b in range(0, len(part), _BLOCK)])
            logs = self.predict(hidden.reshape(-1, WIDTH).take(some, axis=0), self.symbol[targets.ravel()[some]])[0]
            total += np.bincount(part[some // SPAN], weights=logs, minlength=len(sizes))
        return total / math.log(10)


def lessons(sizes: np.ndarray, turn: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts and places of the windows to learn from in a round. Over all rounds, each subword is in one of them."""
    each = -(-sizes // SPAN)
    doc = np.repeat(np.arange(len(sizes)), each)
    window = np.arange(len(doc)) - np.repeat(np.cumsum(each) - each, each)
    now = (doc + window) % rounds == turn
    return doc[now], window[now] * SPAN


def train(ids: DataFrame, counts: np.ndarray, rounds: int = 2, batch: int = 1024, rate: float = 0.03) -> Model:
    """Train on every subword of every training text once; the windows of each text are dealt out over the rounds."""
    model = Model(counts)
    for turn in range(rounds):

        def learn(batches: Iterator[pa.RecordBatch], start: np.ndarray = model.weights, turn: int = turn):
            own, rng, steps = Model(counts, start), np.random.default_rng(turn), 0
            mean, square = np.zeros_like(own.weights), np.zeros_like(own.weights)
            for rows in batches:
                values, offsets = _flat(rows.column(0))
                doc, begin = lessons(np.diff(offsets), turn, rounds)
                order = rng.permutation(len(doc))
                for k in range(0, len(order), batch):
                    some = order[k:k + batch]
                    inputs, targets, real = own.windows(values, offsets, begin[some], doc[some])
                    g = own.gradient(inputs, own.symbol[targets], real)
                    steps += 1
                    mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
                    own.weights -= rate * (mean / (1 - 0.9 ** steps)) / (np.sqrt(square / (1 - 0.99 ** steps)) + 1e-6)
            if steps:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(start))), pa.array(own.weights.astype(float) * steps),
                                                  pa.array(np.full(len(start), steps))], names=["at", "weight", "steps"])

        parts = ids.where("not held_out").select("ids").mapInArrow(learn, "at bigint, weight double, steps bigint")
        merged = parts.groupBy("at").agg(F.sum("weight") / F.sum("steps")).collect()  # one row per weight
        if merged:
            weights = np.empty_like(model.weights)
            weights[[r[0] for r in merged]] = [r[1] for r in merged]
            model = Model(counts, weights)
    return model


def model_scores(ids: DataFrame, model: Model, most: int = 1 << 19) -> DataFrame:
    """``ids`` with the model's ``score`` in place of the subwords."""
    shared = ids.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        values, offsets = _flat(column)
        scores = []
        for first, end in _runs(offsets, most):
            part = offsets[first:end + 1]
            scores.append(shared.value.score(values[part[0]:part[-1]], part - part[0]))
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return ids.withColumn("score", score("ids")).drop("ids")


def word_counts(docs: DataFrame) -> DataFrame:
    """(``word``, ``n``): how often each token stands in the training texts; the end of a text is the empty word.

    The words of some MB of texts are added up before they are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _lower(batch.column(0)):
                words, which, _ = _distinct_words(*part)
                n = np.bincount(which, minlength=len(words))
                some = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([words.take(pa.array(some)), pa.array(n[some])], names=["word", "n"])

    return (docs.where(~held_out()).select("text").mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def word_scores(docs: DataFrame, sizes: DataFrame, share: int = 100_000) -> DataFrame:
    """``sizes`` (one row per doc_id, with ``n_tokens``) with ``n_known``, ``train_tokens`` and the unigram ``base_score``.

    A token that stands c times among the N training tokens, V of them distinct, has the
    probability (c + 0.1) / (N + 0.1 (V + 1)). Fewer than ``share`` words can each be over 1/``share`` of all
    tokens: those are looked up where the text is, and only the rest, once per text, is shuffled to its counts.
    """
    counts = written_table(word_counts(docs), "word-counts")
    n_train, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = F.col("n") * share > n_train
    found = counts.where(often).toArrow()
    frequent = docs.sparkSession.sparkContext.broadcast(
        (found["word"].combine_chunks(), np.append(np.log10(found["n"].to_numpy() + 0.1), np.nan)))
    kind = pa.struct([("n_known", pa.int64()), ("known", pa.float64()), ("words", pa.list_(pa.string())),
                      ("times", pa.list_(pa.int64()))])

    def look_up_some(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        known, logs = frequent.value
        words, which, sizes = _distinct_words(data, offsets)
        log = logs[pc.fill_null(pc.index_in(words, known), -1).to_numpy()][which]
        text, rare = np.repeat(np.arange(len(sizes)), sizes), np.isnan(log)
        rest, times = np.unique(text[rare] * len(words) + which[rare], return_counts=True)
        ends = pa.array(np.searchsorted(rest, np.arange(len(sizes) + 1) * len(words)), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(sizes - np.bincount(text[rare], minlength=len(sizes))),
             pa.array(np.bincount(text, np.where(rare, 0, log), len(sizes))),
             pa.ListArray.from_arrays(ends, words.take(pa.array(rest % len(words)))),
             pa.ListArray.from_arrays(ends, pa.array(times))], fields=list(kind))

    @F.arrow_udf("struct<n_known:bigint,known:double,words:array<string>,times:array<bigint>>")
    def look_up(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([look_up_some(*part) for part in _lower(texts)] or [pa.array([], kind)])

    looked_up = written_table(docs.where("doc_id is not null").select("doc_id", look_up("text").alias("w"))
                              .select("doc_id", "w.*"), "words")
    rest = (looked_up.select("doc_id", F.explode(F.arrays_zip("words", "times")).alias("w"))
            .select("doc_id", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
            .join(counts.where(~often), "word")
            .select("doc_id", F.col("times").alias("n_known"), (F.col("times") * F.log10(F.col("n") + 0.1)).alias("known")))
    known = (looked_up.select("doc_id", "n_known", "known").unionByName(rest)
             .groupBy("doc_id").agg(F.sum("n_known").alias("n_known"), F.sum("known").alias("known")))
    score = (F.col("known") - (F.col("n_tokens") - F.col("n_known"))
             - F.col("n_tokens") * math.log10(n_train + 0.1 * (n_distinct + 1)))
    return sizes.join(known, "doc_id").withColumns({
        "base_score": score, "train_tokens": F.lit(n_train).cast("bigint")})


def score_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """The log10 probability of every document, by its words (``base_score``) and by the model (``score``).

    ``ranks`` is the content of a tiktoken rank file. A null text is an empty one. Rows that share a
    doc_id are parts of one document; rows without one are learned from but not scored. With nothing
    to learn from, the model keeps its first weights.
    """
    docs = docs.select("doc_id", "text")
    ids = written_table(subwords(docs, ranks), "subwords")
    scores = (model_scores(ids.where("doc_id is not null"), train(ids, subword_counts(ids))).groupBy("doc_id")
              .agg(F.first("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"), F.sum("score").alias("score")))
    return word_scores(docs, scores).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def scored_documents(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Score every document by what is learned from nine tenths of them.

    ``folder`` holds the tokenizer files; by default it is that of the environment's TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return score_texts(read(spark, sf_dir, "documents"), f.read())
