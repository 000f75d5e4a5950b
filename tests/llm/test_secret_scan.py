import hashlib

import pytest

from campusflow.llm import secret_scan

LABELLED = "before string, token string, is_secret boolean"
digest = lambda k: hashlib.sha1(str(k).encode()).hexdigest()


def findings(start, n):
    """Invented findings: secrets in assignments, checksums, and names that are as long."""
    for k in range(start, start + n):
        yield f'word {"token" if k % 2 else "password"} = "', digest(k), True
        yield "export ", f"API_KEY={digest(k + 0.5)}", True
        yield f"word {'sha1' if k % 2 else 'commit'} ", digest(-k - 1), False
        yield "see ", f"some/longer/path{k}/index.html", False
        yield "the ", "presentationManagement" + "Letter" * (k % 5), False


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(list(findings(0, 150)), LABELLED)


def test_held_out_findings_and_odd_texts(spark, labelled):
    fresh = list(findings(1000, 50))
    texts = [(k, f"First line.\n{before}{token}\" end") for k, (before, token, _) in enumerate(fresh)]
    texts += [(900, None), (901, ""), (902, f"a {digest(1)} b {digest(2)}"), (903, "x" * 1_000_000), (904, "short=a1")]
    texts += [(905, "some longer path index the presentation management letter " * 5)]
    found = secret_scan.scan_secrets(spark.createDataFrame(texts, "doc_id bigint, text string"), labelled).collect()
    assert {r.token for r in found if r.doc_id == 902} == {digest(1), digest(2)}
    assert {r.doc_id for r in found if r.doc_id >= 900} == {902, 903}
    verdicts = {r.doc_id: (r.token, r.is_secret) for r in found if r.doc_id < 900}
    right = sum(verdicts.get(k) == (token.removeprefix("API_KEY="), secret) for k, (_, token, secret) in enumerate(fresh))
    assert right > 0.95 * len(fresh)


def test_tables_of_all_kinds(spark, labelled, docs, no_docs):
    """Repeated rows give their findings again; empty tables and missing labels have defined results."""
    secret = docs.limit(1).selectExpr("cast(null as bigint) as doc_id", f"'token = {digest(5)}' as text", *[f"`{c}`" for c in docs.columns[2:]])
    found = secret_scan.scan_secrets(docs.union(secret).union(secret), labelled).where("doc_id is null").collect()
    assert [(r.place, r.token, r.is_secret) for r in found] == [(1, digest(5), True)] * 2
    assert secret_scan.scan_secrets(no_docs, labelled).count() == 0
    unlabelled = secret_scan.scan_secrets(secret, labelled.where("false")).collect()
    assert [(r.token, r.score, r.is_secret) for r in unlabelled] == [(digest(5), None, None)]


def test_places_and_lines(spark):
    text = f"first\nkey: {digest(1)} and {'w' * 50} {digest(2)}, DB_KEY={digest(3)}."
    found = secret_scan.candidates(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).collect()
    assert [(r.place, r.before, r.token) for r in found] == [
        (1, "key: ", digest(1)), (2, " and ", "w" * 50), (3, " ", digest(2)), (4, ", DB_KEY=", digest(3))]


def test_coverage(spark):
    found = spark.createDataFrame([("summerHouse99/SUN",), ("qx7qx7qx7qx7",)], "token string")
    words = spark.createDataFrame([("summer",), ("house",), ("sun",)], "part string")
    got = {r.token: r.dictionary for r in secret_scan.with_coverage(found, words).collect()}
    assert got == {"summerHouse99/SUN": 14 / 17, "qx7qx7qx7qx7": 0}
