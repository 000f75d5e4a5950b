import hashlib
import re

import numpy as np
import pytest

from campusflow.llm import decontaminate

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
UPPER = {low: high for high, low in LOWER.items()}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def matches_by_hand(texts, items, window=10):
    """(words, words hit, items found) of each document."""
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[k:k + window]), set()).add(item)
    sizes = {len(w) for w in windows}
    out = {}
    for i, text in texts.items():
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for k in range(len(w) - size + 1):
                if names := windows.get(tuple(w[k:k + size])):
                    found |= names
                    hit |= set(range(k, k + size))
        out[i] = (len(w), len(hit), sorted(map(str, found)))
    return out


@pytest.mark.parametrize("block_chars", [10_000, 60])
def test_equals_search_by_hand(spark, docs, texts, block_chars):
    part = lambda i, a, b: " ".join(words(texts[i])[a:b])
    items = [(1, part(3, 0, 14)), (2, part(9, 5, 30).translate(UPPER)), (11, part(4, 2, 6)), (12, "same same same, SAME"), (5, None),
             (6, " .. "), (7, "nowhere to be found at all in any of these texts"), (8, part(3, 0, 14)),
             (9, part(5, 0, 12) + " " + part(6, 0, 11)), (None, part(7, 0, 9))]
    found = decontaminate.benchmark_matches(docs, spark.createDataFrame(items, "item_id bigint, text string"),
                                            block_chars=block_chars).collect()
    got = {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) for r in found}
    wanted = matches_by_hand(dict(enumerate(texts)), [("" if i is None else i, t) for i, t in items])
    assert got == wanted
    assert all(a.end < b.start for r in found for a, b in zip(r.spans, r.spans[1:]))
    assert {r.doc_id: r.longest for r in found}[9] == len(words(texts[9])[5:30])


def test_longest_match_of_each_document(spark):
    item = [f"w{k}" for k in range(40)]
    texts = [item[:30], ["x", *item[5:25], "y"], item[3:15], item[:9], [*item[2:14], "z", *item[20:38]], item]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string").coalesce(1)
    found = decontaminate.benchmark_matches(docs, spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string"))
    assert {r.doc_id: r.longest for r in found.collect()} == {0: 30, 1: 20, 2: 12, 3: 0, 4: 18, 5: 40}


def test_on_tables(spark, sf001):
    tables = {t: decontaminate.read(spark, sf001, t).collect() for t in ("documents", "benchmark")}
    wanted = matches_by_hand({r.doc_id: r.text for r in tables["documents"]},
                             [(r.item_id, r.text) for r in tables["benchmark"]])
    got = {r.doc_id: tuple(r)[1:6] for r in decontaminate.contaminated_documents(spark, sf001).collect()}
    assert got == {i: (n, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), hit > 0)
                   for i, (n, hit, found) in wanted.items()}


@pytest.mark.parametrize("high", [2, 5, 1000])
def test_suffix_array_is_sorted(high):
    codes = np.random.default_rng(high).integers(0, high, 400)
    codes[100:200] = codes[:100]
    order = decontaminate.suffix_array(codes, 400)
    assert order.tolist() == sorted(range(400), key=lambda i: codes[i:].tolist())


def test_filter_drops_affected_documents(spark, docs, no_docs, texts):
    items = spark.createDataFrame([(1, texts[9])], "item_id bigint, text string")
    left = decontaminate.drop_contaminated(docs, items)
    hit = {i for i, m in matches_by_hand(dict(enumerate(texts)), [(1, texts[9])]).items() if m[1]}
    assert hit >= {9, 10, 11, 12, 13}
    assert left.schema == docs.schema and {r.doc_id for r in left.collect()} == set(range(len(texts))) - hit
    assert decontaminate.drop_contaminated(no_docs, items).count() == 0
    assert decontaminate.drop_contaminated(docs, items.where("false")).count() == docs.count()
