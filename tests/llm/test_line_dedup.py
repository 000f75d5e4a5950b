import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from campusflow.llm import line_dedup


def lines_by_hand(texts):
    """(lines, lines lost, text left) of each document."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(lower)
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    out = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_equals_removal_by_hand(docs, texts):
    done = line_dedup.deduplicate_lines(docs)
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.left)
           for r in done.withColumn("left", F.array_join("lines", "\n")).collect()}
    wanted = lines_by_hand(dict(enumerate(texts)))
    assert sum(w[1] for w in wanted.values()) > 50
    assert got == wanted


def test_on_tables(spark, sf001):
    texts = {r.doc_id: r.text for r in line_dedup.read(spark, sf001, "documents").select("doc_id", "text").collect()}
    got = {r.doc_id: tuple(r)[1:] for r in line_dedup.kept_lines(spark, sf001).collect()}
    assert got == {i: (n, lost, hashlib.sha256(left.encode()).hexdigest())
                   for i, (n, lost, left) in lines_by_hand(texts).items()}


def test_runs_are_compacted_and_remember(spark):
    runs = line_dedup.LineRuns(spark, fan_in=2)
    batch = lambda low, high: spark.range(low, high).selectExpr("id as hash1", "-id as hash2", "id as doc_id")
    for k in range(5):
        fresh = runs.unseen(batch(k * 10, k * 10 + 15))
        assert fresh.count() == (15 if k == 0 else 10)
        runs.add(fresh)
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert runs.rows(runs.tables()).count() == 55
    runs.close()


def test_columns_stay_and_no_row_is_lost(docs, no_docs):
    nameless = docs.selectExpr("cast(null as bigint) as doc_id", *[f"`{c}`" for c in docs.columns[1:]])
    left = line_dedup.drop_repeated_lines(docs.union(nameless))
    assert left.schema == docs.schema and left.count() == 2 * docs.count()
    assert left.where("doc_id is null").exceptAll(nameless).count() == 0
    assert left.where("doc_id is not null and rest <> concat('r', doc_id)").count() == 0
    assert left.where("n_chars <> length(text)").count() == 0
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_rows_that_share_an_id(spark):
    """Invented rows: document 1 stands there twice and once with another text."""
    shared = "a line that every one of these documents holds"
    rows = [(1, f"first\n{shared}\nlast")] * 2 + [(1, f"{shared}\nclean\nend")] + [(k, shared) for k in range(2, 7)]
    left = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.text for r in left if r.doc_id == 1) == ["clean\nend", "first\nlast", "first\nlast"]
    assert [r.text for r in left if r.doc_id == 6] == [shared]
