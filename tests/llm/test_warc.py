import base64
import hashlib
import random

import pytest

from campusflow.llm import warc

# Invented pages: copies, null and empty payloads, line ends and records inside the html, and odd addresses.
PAGES = [(5, "http://www.b.test/x", "<p>é\r\n\r\nWARC/1.1\r\n</p>"), (2, "https://a.test:80/Y?q#f", "same"), (9, None, "same"),
         (1, "http://a.test/y?q", None), (7, "no address", ""), (3, "http://b.test/x y\r\nz", "same"), (4, "http://[", "漢字\n"),
         (6, "http://a.test/", "x" * 100_000)]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, f"k{p[0]}") for p in PAGES], "page_id bigint, url string, html string, digest string").repartition(3)


def records_by_hand(pages, min_bytes=0):
    out = {}
    for page, _, html in pages:
        payload = (html or "").encode()
        first = min(p for p, _, h in pages if (h or "") == (html or ""))
        again = len(payload) >= min_bytes and first != page
        out[page] = (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if again else "response",
                     first if again else None)
    return out


@pytest.mark.parametrize("min_bytes", [0, 3, 1000])
def test_round_trip(pages, min_bytes):
    rows = warc.archive_index(pages, min_bytes).collect()
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows}
    assert got == records_by_hand(PAGES, min_bytes)
    keys = [(r.url_key, r.captured, r.page_id) for r in rows]
    assert keys == sorted(keys) and len(keys) == len(PAGES)


def test_on_tables(spark, sf001):
    pages = [tuple(r) for r in warc.read(spark, sf001, "pages").select("page_id", "url", "html").collect()]
    got = {r.page_id: tuple(r)[1:5] for r in warc.archived_pages(spark, sf001).collect()}
    assert got == records_by_hand(pages)


@pytest.mark.parametrize("k", [0, 1, 2, 3, 7, 16])
def test_merge_of_runs(k):
    rng = random.Random(k)
    runs = [sorted((rng.randrange(50), rng.random()) for _ in range(rng.randrange(40))) for _ in range(k)]
    assert list(warc.merge_runs(runs)) == sorted(x for run in runs for x in run)


@pytest.mark.parametrize("url, key", [("http://www.Shop.Example.test:8080/A?b#c", "test,example,shop)/a?b"),
                                      ("https://u:p@x.test", "test,x)/"), ("mailto:A", "mailto:a")])
def test_url_keys(url, key):
    assert warc.url_key(url) == key


def test_empty_and_nameless_pages(pages):
    assert warc.archive_index(pages.where("false")).count() == 0
    assert warc.archive_index(pages.selectExpr("cast(null as bigint) page_id", "url", "html")).count() == 0
    assert warc.archive_index(pages.union(pages)).count() == 2 * len(PAGES)


def test_very_large_page_ids(spark):
    ids = [5, 3 * 10**11, 10**15 + 7, 2**63 - 1, -4]
    pages = spark.createDataFrame([(k, "http://a.test/", f"page {k}") for k in ids], "page_id bigint, url string, html string")
    index = warc.archive_index(pages).collect()
    assert sorted(r.page_id for r in index) == sorted(ids) and all(len(r.captured) == 20 for r in index)
