import pytest

from campusflow.plans import dashboard as d
from tests.oracle import assert_same_rows

CASES = [
    (d.assignment_kpis, d.ASSIGNMENT_KPIS_SQL),
    (d.question_means, d.QUESTION_MEANS_SQL),
    (d.student_progress, d.STUDENT_PROGRESS_SQL),
    (d.score_histogram, d.SCORE_HISTOGRAM_SQL),
    (d.standardized_scores, d.STANDARDIZED_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same_rows(job(spark, base), base, sql)


def test_threshold_is_strict(spark):
    rows = [("C", "A1", "s1", "q1", 10.0, 0.15), ("C", "A1", "s1", "q2", 20.0, 0.16),
            ("C", "A1", "s2", "q1", None, None), ("c ", "A1", "s3", "q1", 1.0, 0.9)]
    df = spark.createDataFrame(rows, "course string, assignment string, student string, question string, "
                                     "score double, plagiarism double")
    got = {(r.course, r.assignment): r for r in d.assignment_kpis_of(df).collect()}
    assert got[("C", "A1")].students == 2
    assert got[("C", "A1")].avg_score == 15.0
    assert got[("C", "A1")].plagiarism_flags == 1
    assert got[("c ", "A1")].plagiarism_flags == 1


def test_histogram_constant_group_and_edges(spark):
    rows = [("C", "A", 5.0), ("C", "A", 5.0), ("C", "B", 0.0), ("C", "B", 10.0), ("C", "B", 9.99)]
    df = spark.createDataFrame(rows, "course string, assignment string, score double")
    got = {(r.assignment, r.bin): r["count"] for r in d.score_histogram_of(df).collect()}
    assert got[("A", 1)] == 2 and ("A", 2) not in got
    assert got[("B", 1)] == 1 and got[("B", 10)] == 2 and got[("B", 5)] == 0
    assert sum(v for (a, _), v in got.items() if a == "B") == 3


def test_trend_recovers_a_line(spark):
    rows = [("s", f"A{i}", 3.0 + 2.0 * i) for i in range(1, 6)] + [("t", "A1", 1.0)]
    df = spark.createDataFrame(rows, "student string, assignment string, score double")
    got = {r.student: r for r in d.score_trend_of(df).collect()}
    assert "t" not in got
    assert abs(got["s"].slope - 2.0) < 1e-9 and abs(got["s"].intercept - 3.0) < 1e-9


def test_quantiles_within_rank_tolerance(spark, sf001):
    import duckdb
    got = d.score_quantiles(spark, sf001).collect()
    con = duckdb.connect()
    for r in got[:10]:
        scores = sorted(x[0] for x in con.execute(
            f"select score from '{sf001}/submissions.parquet' where course = ? and assignment = ? "
            f"and score is not null", [r.course, r.assignment]).fetchall())
        n = len(scores)
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i + 1 for i, s in enumerate(scores) if s == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= max(1, 0.01 * n)
