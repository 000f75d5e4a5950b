import hashlib
import random
import re

import pytest
import xxhash

from campusflow.llm import fingerprints
from campusflow.llm.common import read


def signed(n):
    return n - 2**64 if n >> 63 else n


def print_by_hand(text):
    words = [w for w in re.split(r"[ \t-\r]+", text.lower()) if w]
    hashes = []
    for a, b in zip(words, [*words[1:], None]):
        h = xxhash.xxh64_intdigest(a.encode(), 42)
        h = h if b is None else xxhash.xxh64_intdigest(b.encode(), h)
        hashes.append(h << 64 | xxhash.xxh64_intdigest(h.to_bytes(8, "little"), 42))
    return sum(1 << k for k in range(128) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def by_hand(rows):
    """Rows (doc_id, text) in the order of the report, each with its edited text and the next one."""
    rows = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1].encode()))
    for (i, text), (_, other) in zip(rows, [*rows[1:], *rows[:1]]):
        half = len(text) // 2
        yield i, text, text[:len(text) - half] + other[:half], other


def check(got, rows):
    prints = {}
    of = lambda t: prints.setdefault(t, print_by_hand(t))
    wanted = list(by_hand(rows))
    close = lambda i, t: None if i is None or i % 20 else sum((of(t) ^ of(x)).bit_count() <= 6 for _, x, _, _ in wanted)
    key = lambda r: (r[0] is None, r[0], r[2], r[1])
    assert sorted(map(tuple, got), key=key) == sorted(
        ((i, len(t), hashlib.sha256(e.encode()).hexdigest(), f"{of(t):032x}", f"{of(e):032x}",
          1 - (of(t) ^ of(e)).bit_count() / 128, 1 - (of(t) ^ of(n)).bit_count() / 128, close(i, t)) for i, t, e, n in wanted), key=key)


@pytest.mark.parametrize("stretch", [32_767, 50])
def test_equals_plain_votes(docs, texts, monkeypatch, stretch):
    """Texts of all kinds; short stretches split the long ones."""
    monkeypatch.setattr(fingerprints, "STRETCH", stretch)
    check(fingerprints.fingerprint_report(docs).collect(), enumerate(texts))


def test_odd_ids(spark, docs, no_docs):
    """Far apart, negative, repeated and missing ids; one row follows itself."""
    rows = [(10**15, "a b c d"), (-40, "e f g h"), (3, "x y z"), (3, "x y"), (3, "x y"), (None, "v w"), (None, None), (20, "a b c d")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    check(fingerprints.fingerprint_report(frame).collect(), rows)
    check(fingerprints.fingerprint_report(frame.where("doc_id = 20")).collect(), rows[-1:])
    assert fingerprints.fingerprint_report(no_docs).count() == 0


def test_tables_find_all_close_fingerprints(spark):
    """Clusters with up to eight changed bits around each centre, compared pair by pair."""
    rng = random.Random(4)
    prints = {rng.getrandbits(128) for _ in range(300)}
    for center in rng.sample(sorted(prints), 20):
        for _ in range(15):
            changed = center
            for k in rng.sample(range(128), rng.randint(1, 8)):
                changed ^= 1 << k
            prints.add(changed)
    rows = [(signed(p >> 64), signed(p & (2**64 - 1))) for p in sorted(prints)]
    frame = spark.createDataFrame(rows, "high bigint, low bigint")
    whole = lambda high, low: (high % 2**64) << 64 | low % 2**64
    for radius in (0, 3, 6):
        found = fingerprints.close_fingerprints(frame, frame, radius).selectExpr("q.high", "q.low", "p.high", "p.low").collect()
        got = [(whole(a, b), whole(c, d)) for a, b, c, d in found]
        wanted = {(p, q) for p in prints for q in prints if (p ^ q).bit_count() <= radius}
        assert len(got) == len(wanted) and set(got) == wanted


def test_edits_stay_closer_than_other_texts(spark, sf001):
    got = fingerprints.document_fingerprints(spark, sf001).where("n_chars > 200").collect()
    assert sum(r.near_edited > r.near_next for r in got) > 0.95 * len(got)
    texts = {r.doc_id: r.text for r in read(spark, sf001, "documents").collect()}
    assert len({(texts[r.doc_id], r.fingerprint) for r in got}) == len({texts[r.doc_id] for r in got})
