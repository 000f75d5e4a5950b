import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from campusflow.llm import language_model as lm


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def scores_by_hand(texts):
    """(held out, tokens, known tokens, training tokens, score) of each document, by word counts."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), None] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    total = counts.total()
    chance = lambda w: math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1)))
    return {i: (held[i], len(ws), sum(counts[w] > 0 for w in ws), total, sum(map(chance, ws))) for i, ws in tokens.items()}


def test_word_scores_equal_those_by_hand(docs, texts, ranks):
    got = {r.doc_id: tuple(r)[1:] for r in lm.score_texts(docs, ranks).collect()}
    for i, wanted in scores_by_hand(dict(enumerate(texts))).items():
        assert got[i][:4] == wanted[:4] and got[i][4] == pytest.approx(wanted[4])
        assert math.isfinite(got[i][5]) and got[i][5] < 0


def some_model(seed=0):
    rng = np.random.default_rng(seed)
    counts = rng.integers(0, 50, lm.VOCABULARY)
    weights = lm.Model(counts).weights
    return lm.Model(counts, weights + rng.normal(0, 0.1, len(weights)))


def test_probabilities_add_up():
    model = some_model()
    hidden = np.repeat(np.random.default_rng(1).normal(size=(1, lm.WIDTH)).astype(np.float32), lm.VOCABULARY, axis=0)
    logs = model.predict(hidden, model.symbol)[0] + model.log_share
    assert np.exp(logs).sum() == pytest.approx(1, abs=1e-3)


def test_gradient_is_the_slope():
    model, rng = some_model(), np.random.default_rng(2)
    inputs, wanted = (rng.integers(0, lm.SYMBOLS, (3, lm.SPAN)) for _ in range(2))
    real = rng.random((3, lm.SPAN)) < 0.8
    slope = model.gradient(inputs, wanted, real).astype(float)
    loss = lambda: -model.predict(model.attend(inputs)["h"][real], wanted[real])[0].mean(dtype=float)
    kept, step = model.weights.copy(), (slope / np.linalg.norm(slope) * 0.01).astype(np.float32)
    model.weights = kept + step
    up = loss()
    model.weights = kept - step
    assert (up - loss()) / 0.02 == pytest.approx(np.linalg.norm(slope), rel=0.02)


def test_windows_score_each_subword_once_from_earlier_ones():
    model = some_model()
    ids = np.random.default_rng(3).integers(0, 2000, 400).astype(np.int32)
    ends = np.array([0, 1, 33, 34, 400])
    whole = model.score(ids, ends)
    one = [model.score(ids[a:b], np.array([0, b - a]))[0] for a, b in zip(ends, ends[1:])]
    assert whole == pytest.approx(one)
    changed = ids[:lm.SPAN].copy()
    changed[-1] += 1
    inputs = model.windows(changed, np.array([0, lm.SPAN]), np.array([0]), np.array([0]))[0]
    assert np.allclose(model.attend(inputs)["h"], model.attend(model.windows(ids[:lm.SPAN], np.array([0, lm.SPAN]), np.array([0]),
                                                                            np.array([0]))[0])["h"])


def test_training_helps_on_texts_held_out(spark, sf001, ranks):
    ids = lm.subwords(lm.read(spark, sf001, "documents"), ranks).cache()
    counts = lm.subword_counts(ids)
    score = lambda model: lm.model_scores(ids.where("held_out"), model).agg({"score": "sum"}).first()[0]
    assert score(lm.train(ids, counts)) > 0.9 * score(lm.Model(counts))


def test_training_covers_whole_texts(spark):
    """Each subword stands once in a long text, so the vector of one that was passed over would stay as it was."""
    text = np.random.default_rng(4).permutation(1000).astype(np.uint16)
    ids = spark.createDataFrame([(False, bytearray(text.tobytes()))], "held_out boolean, ids binary")
    counts = lm.subword_counts(ids)
    start, model = lm.Model(counts), lm.train(ids, counts)
    moved = (start.parts(start.weights)["symbol"] != model.parts(model.weights)["symbol"]).any(axis=1)
    assert moved[model.symbol[text[:-1]]].all()


def test_windows_to_learn_from_meet_each_subword_once():
    sizes = np.array([1, 32, 33, 1000, 64])
    seen = [np.zeros(n, int) for n in sizes]
    for turn in range(3):
        for doc, begin in zip(*lm.lessons(sizes, turn, 3)):
            seen[doc][begin:begin + lm.SPAN] += 1
    assert all((s == 1).all() for s in seen)


def test_empty_tables(no_docs, ranks):
    assert lm.score_texts(no_docs, ranks).count() == 0


def test_very_long_stretches(spark, ranks):
    """A million blanks, and a word as long, made up for the test."""
    texts = [" " * 1_000_000, "ab" * 500_000, "two words"]
    rows = lm.subwords(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), ranks).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {0: 1, 1: 2, 2: 3}
    encoder = lm._encoder(ranks)
    assert {r.doc_id: encoder.decode(np.frombuffer(r.ids, np.uint16)[:-1].tolist()) for r in rows} == dict(enumerate(texts))


def test_equal_pieces_are_encoded_once_and_as_in_whole_texts(ranks):
    """Words and white space of many kinds, put together at random for the test."""
    rng = np.random.default_rng(5)
    bits = [" ", "  ", "   ", "\n", "\t", "\r\n", "\xa0", "\u3000", "\x85", "\x1c", "ab", "don't", "'s", "é", "12", "!?", "漢字", "«", "слово"]
    texts = ["".join(rng.choice(bits, n)) for n in rng.integers(0, 12, 5000)] + ["several words " * 1000, "", " ", "a ", " a"]
    encoder, met = lm._encoder(ranks), []

    class Watched:
        def encode_ordinary(self, text):
            met.append(text)
            return encoder.encode_ordinary(text)

    (data, offsets), = lm._lower(pa.array(texts))
    got = [np.frombuffer(ids, np.uint16).tolist() for ids in lm._encoded(Watched(), data, offsets).to_pylist()]
    assert got == [encoder.encode_ordinary(text) + [lm.END] for text in texts]
    assert len(met) == len(set(met))
