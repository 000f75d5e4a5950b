import math
import random

import pytest
from pyspark.sql import functions as F

from campusflow.functions import columns as fc
from campusflow.operators import aggregates as ag
from campusflow.operators import filters as fl


@pytest.fixture(scope="module")
def rows(spark):
    random.seed(3)
    data = [(i, random.choice(["a", "b", "c"]), random.choice([None, 1.5, 2.0, -3.0, 10.0]),
             random.choice(["x", "y", None])) for i in range(200)]
    return data, spark.createDataFrame(data, "id long, g string, v double, t string")


def test_filters_by_brute_force(spark, rows):
    data, df = rows
    assert fl.filter_ids(df, "g", []).count() == len(data)
    assert fl.filter_ids(df, "g", ["a", "a"]).count() == sum(r[1] == "a" for r in data)
    assert fl.filter_equals(df, g="b", t=None).count() == sum(r[1] == "b" for r in data)
    names = spark.createDataFrame([(1, "Report_2024.PDF"), (2, "notes"), (3, None), (4, ""), (5, "a*b")],
                                  "id long, name string")
    pick = lambda p: sorted(r.id for r in fl.filter_wildcard(names, "name", p).collect())
    assert pick("*.pdf") == [1]
    assert pick("n?tes") == [2]
    assert pick("*") == [1, 2, 5]
    assert pick("a~*b") == [5]
    kw = lambda words, mode: sorted(r.id for r in fl.filter_keywords(names, ["name"], words, mode).collect())
    assert kw(["REPORT"], "ANY") == [1]
    assert kw(["r_p"], "ANY") == [1]
    assert kw(["o"], "NONE") == [4, 5]


def test_tags_and_nesting(spark):
    items = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    tags = spark.createDataFrame([(1, "Math"), (1, "exam"), (2, "math"), (3, "EXAM"), (3, "math")],
                                 "id long, tag string")
    assert sorted(r.id for r in fl.filter_by_tags(items, tags, ["math", "Exam"]).collect()) == [1, 3]
    nested = fl.nest_columns(spark.createDataFrame([(1, "u", 2)], "p_id long, p_name string, x long"), {"p_": "post"})
    r = nested.collect()[0]
    assert r.x == 2 and r.post.id == 1 and r.post.name == "u"


def test_aggregates_by_brute_force(spark, rows):
    data, df = rows
    crit = [{"t": F.col("t") == "x"}, {"g": F.col("g") == "c", "v": F.col("v") > 0}]
    got = {r.g: r for r in ag.criteria_totals(df, ["g"], "v", crit).collect()}
    disp = {r.g: r for r in ag.dispersion(df, ["g"], "v").collect()}
    for g in "abc":
        hit = [r[2] for r in data if r[1] == g and (r[3] == "x" or (r[1] == "c" and r[2] is not None and r[2] > 0))]
        nums = [v for v in hit if v is not None]
        assert got[g].dcount == len(nums)
        assert math.isclose(got[g].dsum or 0.0, sum(nums))
        assert got[g].dmax == (max(nums) if nums else 0.0)
        assert math.isclose(got[g].dproduct, math.prod(nums)) if nums else got[g].dproduct is None
        allv = [r[2] for r in data if r[1] == g and r[2] is not None]
        mean = sum(allv) / len(allv)
        assert math.isclose(disp[g].var_pop, sum((x - mean) ** 2 for x in allv) / len(allv))
    dup = ag.flag_duplicates(df, ["g", "t"])
    counts = {}
    for r in data:
        counts[(r[1], r[3])] = counts.get((r[1], r[3]), 0) + 1
    for r in dup.collect():
        assert r.copies == counts[(r.g, r.t)] and r.duplicate == (r.copies > 1)
    assert dup.count() == len(data)
    one = ag.unique_match(df, ["g"], "id", [{"id": F.col("id") == 7}]).collect()
    assert {r.g: (r.matches, r.value) for r in one if r.matches} == {data[7][1]: (1, 7)}


def test_extremes_refuse_text(spark, rows):
    _, df = rows
    with pytest.raises(TypeError):
        ag.column_extremes(df, ["g"], ["t"])
    assert ag.column_extremes(df, [], ["v"]).collect()[0].max_v == 10.0


def test_column_functions(spark):
    df = spark.createDataFrame([("  a \x07 b  ", 2, 0.256, 3.0)], "s string, code int, f double, x double")
    r = df.select(fc.trim_spaces(fc.clean_text("s")).alias("s"), fc.decode_labels(F.col("code"), ["p", "q"]).alias("l"),
                  fc.decode_labels(F.lit(9), ["p"]).alias("none"), fc.percent_text(F.col("f")).alias("pct"),
                  fc.poisson(F.col("x"), F.lit(2.0), False).alias("pp"),
                  fc.poisson(F.col("x"), F.lit(2.0), True).alias("pc"),
                  fc.exponential(F.col("x"), F.lit(0.5), True).alias("ec"),
                  fc.weibull(F.col("x"), F.lit(1.0), F.lit(2.0), True).alias("wc"),
                  fc.weibull(F.lit(-1.0), F.lit(1.0), F.lit(2.0), True).alias("wneg"),
                  fc.mask_array(F.array(F.lit(1), F.lit(2), F.lit(3)),
                                F.array(F.lit(True), F.lit(None), F.lit(True))).alias("m"),
                  fc.measures(F.lit(-2.5))["trunc"].alias("tr")).collect()[0]
    assert r.s == "a b" and r.l == "q" and r.none is None and r.pct == "26%"
    assert math.isclose(r.pp, math.exp(-2) * 8 / 6)
    assert math.isclose(r.pc, math.exp(-2) * (1 + 2 + 2 + 8 / 6))
    assert math.isclose(r.ec, 1 - math.exp(-1.5)) and math.isclose(r.wc, 1 - math.exp(-1.5))
    assert r.wneg is None and r.m == [1, 3] and r.tr == -2
