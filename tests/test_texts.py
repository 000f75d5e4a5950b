import random

import pytest

from campusflow.plans import enrolling, grades, maintenance, texts
from tests.oracle import assert_same_rows

CASES = [
    (enrolling.enrolment_expirations, enrolling.ENROLMENT_EXPIRATIONS_SQL),
    (enrolling.upload_enrolments, enrolling.UPLOAD_ENROLMENTS_SQL),
    (grades.grade_criteria_report, grades.GRADE_CRITERIA_REPORT_SQL),
    (maintenance.unreferenced_records, maintenance.UNREFERENCED_RECORDS_SQL),
    (texts.plagiarism_check, texts.PLAGIARISM_CHECK_SQL),
    (texts.question_bank_search, texts.QUESTION_BANK_SEARCH_SQL),
    (texts.token_usage, texts.TOKEN_USAGE_SQL),
    (texts.version_history, texts.VERSION_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), base, sql)


# One page that fails each check once, and one that passes them all; made up for the test.
FAILING = """<body text="#777777" bgcolor="#888888"><img usemap="#Plan"><map name="plan"><area></map>
<a href="x"><img alt=" "></a><fieldset><legend>&nbsp;<!-- text --></legend></fieldset><object title=" Image "></object>
<input type="text" tabindex="first"></body>"""
PASSING = """<body text="#000000" bgcolor="#ffffff"><img usemap="#plan"><map id="plan"><area alt=""></map>
<a href="x"><img alt="">Home</a><fieldset><legend>Name</legend></fieldset><object title="Tide chart"></object><object></object>
<INPUT type="text" tabindex="1"><script>"<area>"</script><!-- <area> --></body>"""


def test_each_page_check_fails_and_passes(spark):
    pages = spark.createDataFrame([(1, FAILING), (2, PASSING), (3, None), (4, ""), (5, "<img>")], "textid long, body string")
    got = {tuple(r) for r in texts.page_accessibility_of(pages).collect()}
    assert got == {(1, "usemap_unknown", 1), (1, "linked_image_blank", 2), (1, "area_alt_missing", 1), (1, "legend_blank", 1),
                   (1, "object_title_invalid", 1), (1, "body_contrast", 1), (1, "tabindex_missing", 1)}


def test_question_search_modes(spark):
    rows = spark.createDataFrame(
        [(1, 1, 1, "Tides", "ready", ["Exam "]), (1, 2, 2, "Tides and moon", "draft", []), (2, 3, 1, "Moon", "hidden", ["exam"]),
         (3, 4, 1, "Rivers", "ready", ["EXAM", "easy"])],
        "entryid long, textid long, version int, name string, status string, tags array<string>")
    found = lambda *args: sorted(r.textid for r in texts.question_bank_search_of(rows, *args).collect())
    assert found(["exam"]) == [4]  # an earlier version never stands in for the current one
    assert found([], ["moon", "t_des"], "ALL") == [2]
    assert found([], ["moon"], "NONE") == [4]
    assert found(["exam"], [], "ANY", True) == [3, 4]


def test_written_upload_has_accounts_cohorts_and_enrolments(spark, sf001, tmp_path):
    out = str(tmp_path / "upload")
    plan = enrolling.upload_enrolments(spark, sf001, out_dir=out)
    learners, enrolments = spark.read.parquet(f"{out}/learners"), spark.read.parquet(f"{out}/enrolments")
    new = plan.where("action = 'add'").count()
    assert new and enrolments.where("enrolid is null or userid is null").count() == 0
    assert enrolments.select("enrolid").distinct().count() == enrolments.count()
    unknown = enrolments.where("timecreated = 1769904000").join(learners.where("not deleted"), "userid", "left_anti")
    assert unknown.count() == 0


@pytest.mark.parametrize("often", [1, 5])
def test_plagiarism_where_everybody_quotes_the_question(spark, often):
    """Made-up submissions: most hold the question or a part of it, and some copy from each other."""
    rnd = random.Random(often)
    question = "explain in your own words how tides follow the moon and the sun".split()
    word = lambda: f"w{rnd.randrange(4000)}"
    bodies = []
    for k in range(120):
        own = [word() for _ in range(rnd.randrange(12))]
        copied = rnd.choice(bodies).split()[-8:] if k > 5 and rnd.random() < 0.3 else []
        bodies.append(" ".join(question[rnd.choice([0, 0, 0, 4, 20]):] + own + copied))
    rows = [(k, k % 2, rnd.randrange(40), body) for k, body in enumerate(bodies)]
    passages = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, bodies)]
    expected = set()
    for k, cmid, user, _ in rows:
        shared = [(len(passages[k] & passages[o]), -o) for o, c, u, _ in rows if c == cmid and u != user]
        n, other = max(shared)
        expected.add((k, round(n / len(passages[k]), 9) if passages[k] else None, -other if n else None))
    df = spark.createDataFrame(rows, "textid bigint, cmid bigint, userid bigint, body string")
    got = texts.plagiarism_check_of(df, often=often).collect()
    assert {(r.textid, None if r.overlap is None else round(r.overlap, 9), r.matched_textid) for r in got} == expected
