import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from campusflow.operators.ordered import group_scan, top_k


def _brute(rows, flagged):
    out = {}
    by = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by.setdefault(r[0], []).append(r)
    for g, rs in by.items():
        n_flag = 0
        last = None
        for i, r in enumerate(rs):
            out[r[2]] = (i + 1, n_flag, last)
            if flagged(r):
                n_flag += 1
                last = r[3]
    return out


def test_group_scan_matches_brute_force_with_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 else f"g{rnd.randint(0, 40)}"
        rows.append((g, rnd.randint(0, 50), i, rnd.choice([None, rnd.randint(0, 9)]), rnd.random() < 0.4))
    df = spark.createDataFrame(rows, "g string, t int, id int, v int, f boolean")
    res = group_scan(df, ["g"], ["t", "id"], flag=F.col("f"), carry=["v"], cut=F.expr("t div 7")).collect()
    expect = _brute(rows, lambda r: r[4])
    assert len(res) == len(rows)
    for r in res:
        assert (r.position, r.flagged_before, r.prev_v) == expect[r.id]


def test_group_scan_without_flag_counts_all_rows(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), (None, 3), (None, 4)], "g string, t int")
    res = {(r.g, r.t): (r.position, r.flagged_before, r.prev_t)
           for r in group_scan(df, ["g"], ["t"], carry=["t"], cut=F.col("t")).collect()}
    assert res[("a", 2)] == (2, 1, 1)
    assert res[("b", 1)] == (1, 0, None)
    assert res[(None, 4)] == (2, 1, 3)


def test_top_k_equals_window_rank(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["x", "y", "z"]) if i % 4 else "x", i, rnd.randint(0, 100)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, id int, v int")
    order = [F.desc("v"), F.asc("id")]
    got = sorted((r.g, r.rank, r.id) for r in top_k(df, ["g"], order, 5).collect())
    ref = (df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
           .where("rank <= 5"))
    assert got == sorted((r.g, r.rank, r.id) for r in ref.collect())
