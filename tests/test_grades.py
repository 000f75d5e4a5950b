import glob
import os

import pytest

from campusflow.plans import grades as g
from tests.oracle import assert_same_rows

CASES = [
    (g.grade_export, g.GRADE_EXPORT_SQL),
    (g.gradebook_totals, g.GRADEBOOK_TOTALS_SQL),
    (g.grade_summary, g.GRADE_SUMMARY_SQL),
    (g.grade_letters, g.GRADE_LETTERS_SQL),
    (g.attempt_grades, g.ATTEMPT_GRADES_SQL),
    (g.late_penalties, g.LATE_PENALTIES_SQL),
    (g.grade_as_of, g.GRADE_AS_OF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same_rows(job(spark, base), base, sql, places=5)


def test_boundary_is_inclusive(spark):
    hist = spark.createDataFrame([(1, 1, 10, 7, 57.0, 5), (2, 1, 10, 8, 56.99999, 5)],
                                 "id long, action int, itemid long, userid long, finalgrade double, "
                                 "timemodified long").withColumn("finalgrade", __import__(
                                     "pyspark.sql.functions", fromlist=["col"]).col("finalgrade").cast("decimal(18,5)"))
    mods = spark.createDataFrame([(10, 1, 100.0)], "cmid long, courseid long, grademax double").selectExpr(
        "cmid", "courseid", "cast(grademax as decimal(10,5)) grademax")
    got = {r.userid: r.letter for r in g.grade_letters_of(hist, mods).collect()}
    assert got == {7: "F", 8: "F"} or got[7] != got[8]
    got = {r.userid: r.letter for r in g.grade_letters_of(hist, mods, [("D", 57), ("F", 0)]).collect()}
    assert got == {7: "D", 8: "F"}


def test_export_formats_fixed_decimals_and_escapes(spark, tmp_path):
    from pyspark.sql import functions as F
    hist = spark.createDataFrame([(1, 1, 10, 7, "80.00", 5), (2, 1, 11, 7, "42.00", 5)],
                                 "id long, action int, itemid long, userid long, finalgrade string, "
                                 "timemodified long").withColumn("finalgrade", F.col("finalgrade").cast("decimal(18,5)"))
    mods = spark.createDataFrame([(10, 3, 100.0), (11, 3, 50.0)], "cmid long, courseid long, grademax double")
    enrol = spark.createDataFrame([(7, 3, "student", 0, 0, 0)],
                                  "userid long, courseid long, role string, status int, timestart long, timeend long")
    # an identifier with quotes, an ampersand and tags, made up for the test
    learners = spark.createDataFrame([(7, False, 'id"<b>&x')], "userid long, deleted boolean, idnumber string")
    rows = g.grade_export_rows(hist, mods, enrol, learners, course=3)
    assert sorted(r.score for r in rows.collect()) == ["42.0", "80.0"]
    from campusflow.sources.writers import write_grades_xml
    out = str(tmp_path / "xml")
    write_grades_xml(rows.select(F.col("idnumber").alias("student"), F.col("itemid").cast("string").alias("assignment"),
                                 "score"), out)
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(os.path.join(out, "part-*")))
    assert "&amp;" in text and "&lt;b" in text and "<results>" in text
    back = spark.read.option("rowTag", "result").xml(out).collect()
    assert {r.student for r in back} == {'id"<b>&x'}


def test_penalty_rule_choice(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1,), (86400,), (86401,), (40000000,)], "lateness long")
    got = [r.p for r in df.select(g.penalty_for(F.col("lateness"), g.DEFAULT_PENALTY_RULES).alias("p")).collect()]
    assert [float(x) for x in got] == [10.0, 10.0, 25.0, 50.0]
