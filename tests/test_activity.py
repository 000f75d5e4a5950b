import pytest
from pyspark.sql import functions as F

from campusflow.plans import activity as a
from tests.oracle import assert_same_rows

CASES = [
    (a.activity_outline, a.ACTIVITY_OUTLINE_SQL),
    (a.course_participation, a.COURSE_PARTICIPATION_SQL),
    (a.activity_rollup, a.ACTIVITY_ROLLUP_SQL),
    (a.recent_items, a.RECENT_ITEMS_SQL),
    (a.log_report, a.LOG_REPORT_SQL),
    (a.deadline_worklist, a.DEADLINE_WORKLIST_SQL),
    (a.rating_grades, a.RATING_GRADES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same_rows(job(spark, base), base, sql)


def test_payload_fields_types(spark):
    # event payloads made up for the test
    df = spark.createDataFrame([(1, "e", '{"quizid":"abc","itemid":5,"rating":8.5,"finalgrade":16}'),
                                (2, "e", "null"), (3, "e", "[1,2]"), (4, "e", '{"quizid":7,"overridden":false}'),
                                (4, "e", '{"quizid":7,"overridden":false}')], "id long, eventname string, other string")
    got = {r.id: r for r in a.log_payload_fields_of(df).collect()}
    assert len(got) == 4
    assert got[1].quizid is None and got[1].itemid == 5 and got[1].rating is None and got[1].finalgrade == 16.0
    assert got[2].itemid is None and got[3].quizid is None
    assert got[4].quizid == 7 and got[4].overridden is False


def test_daily_estimate_within_tolerance(spark, sf001):
    import duckdb
    got = {(r.courseid, r.day): r for r in a.daily_active_estimate(spark, sf001).collect()}
    exact = duckdb.sql(f"""select courseid, cast(to_timestamp(timecreated) as date) d, count(distinct userid),
                           count(distinct id) from '{sf001}/logstore.parquet' where userid > 1 and courseid > 0
                           group by all""").fetchall()
    assert len(exact) == len(got)
    for cid, d, users, events in exact:
        r = got[(cid, d)]
        assert abs(r.active_users - users) <= 0.05 * users and r.events == events


def test_rollup_resumes_from_recorded_day(spark, sf001, tmp_path):
    out = str(tmp_path / "rollup")
    log = a.log_table(spark, sf001, ["id", "courseid", "userid", "crud", "timecreated"])
    first = a.run_activity_rollup(log, out, None, max_days=10)
    assert a.read_rollup_state(spark, out) == first.last_day
    full = a.activity_rollup(spark, sf001, out_dir=out)
    fresh = a.activity_rollup(spark, sf001)
    key = lambda r: (r.courseid, r.period_type, str(r.period_start))
    assert sorted(map(tuple, full.collect()), key=str) == sorted(map(tuple, fresh.collect()), key=str)


def test_rollup_counts_late_rows(spark, sf001, tmp_path, monkeypatch):
    """A first delivery lacks every fifth row of three weeks; the second brings them, and only their days are read."""
    log = a.log_table(spark, sf001, ["id", "courseid", "userid", "crud", "timecreated"])
    start = log.agg({"timecreated": "min"}).first()[0] + 40 * 86400
    late = (F.col("id") % 5 == 0) & F.col("timecreated").between(start, start + 21 * 86400)
    out, read = str(tmp_path / "rollup"), []
    a.run_activity_rollup(log.where(~late), out, max_days=1000)
    of_rows = a.daily_user_activity
    monkeypatch.setattr(a, "daily_user_activity", lambda rows: read.append(rows) or of_rows(rows))
    a.run_activity_rollup(log, out, max_days=1000)
    days = lambda rows: {r.d for r in rows.select(a.utc_day(F.col("timecreated")).alias("d")).distinct().collect()}
    assert days(read[0]) == days(log.where(late))
    assert_same_rows(a.read_rollups(spark, out), sf001, a.ACTIVITY_ROLLUP_SQL)
    assert a.activity_rollup(spark, sf001, out_dir=out).count() == a.read_rollups(spark, out).count() and len(read) == 1


def test_rollup_of_an_empty_log(spark, sf001, tmp_path):
    log = a.log_table(spark, sf001).where("false")
    assert a.run_activity_rollup(log, str(tmp_path)).last_day is None and a.read_rollups(spark, str(tmp_path)).count() == 0


def test_extension_moves_deadline_later_only(spark):
    mods = spark.createDataFrame([(5, 1, "assign", 1000)], "cmid long, courseid long, modname string, duedate long")
    enrol = spark.createDataFrame([(1, 7, "student"), (1, 8, "student")], "courseid long, userid long, role string")
    ev = "\\mod_assign\\event\\extension_granted"
    log = spark.createDataFrame([(ev, 70, 5, 7, 10, 1, '{"extensionduedate": 5000}'),
                                 (ev, 70, 5, 7, 20, 2, '{"extensionduedate": 3000}'),
                                 (ev, 70, 5, 8, 10, 3, '{"extensionduedate": 500}')],
                                "eventname string, contextlevel int, contextinstanceid long, relateduserid long, "
                                "timecreated long, id long, other string")
    got = {r.userid: (r.extension, r.effective) for r in a.effective_deadlines_of(mods, enrol, log).collect()}
    assert got == {7: (3000, 3000), 8: (500, 1000)}
