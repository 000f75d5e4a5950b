import pytest
from pyspark.sql import functions as F

from campusflow.sources.tables import load
from campusflow.streaming import log_streams as ls
from tests.oracle import assert_same_rows

CASES = [
    (ls.log_ingest, ls.LOG_INGEST_SQL),
    (ls.live_log_tail, ls.LIVE_LOG_TAIL_SQL),
    (ls.online_users, ls.ONLINE_USERS_SQL),
    (ls.presence_spells, ls.PRESENCE_SPELLS_SQL),
    (ls.quiz_stats_refresh, ls.QUIZ_STATS_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_result_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_ingest_resumes_without_loss_or_double_writes(spark, sf001, tmp_path):
    log = load(spark, sf001, "logstore")
    src = str(tmp_path / "src")
    ids = sorted(r.id for r in log.select("id").distinct().collect())
    cut = ids[len(ids) // 2]
    log.where(F.col("id") <= cut).write.parquet(f"{src}/logstore.parquet")
    out = str(tmp_path / "out")
    first = ls.log_ingest(spark, src, out).count()
    again = ls.log_ingest(spark, src, out).count()
    assert again == first
    # the second file repeats some rows already delivered and adds the rest
    log.where(F.col("id") >= cut - 50).write.mode("append").parquet(f"{src}/logstore.parquet")
    final = ls.log_ingest(spark, src, out)
    expected = ls.log_ingest(spark, sf001, str(tmp_path / "fresh"))
    assert final.count() == final.select("id").distinct().count() == expected.count()


def test_invalid_rows_are_quarantined(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    kept = ls.log_ingest(spark, odd, out)
    bad = ls.quarantined_rows(spark, out)
    assert kept.join(bad, "id", "left_semi").count() == 0
    assert bad.where(F.col("reject_reason").isNull()).count() == 0


def test_online_minutes_window_edges(spark):
    df = spark.createDataFrame([(5, 120), (6, 130)], "userid long, timecreated long")
    got = {}
    for r in ls.online_minutes(df).collect():
        got.setdefault(r.userid, []).append(int(r.minute.timestamp()))
    # an event on a minute boundary is online for 5 minutes, one inside a minute for 6
    assert sorted(got[5]) == [120, 180, 240, 300, 360]
    assert sorted(got[6]) == [120, 180, 240, 300, 360, 420]


@pytest.mark.parametrize("idle", [300, 90, 100_000])
def test_online_users_keeps_events_instead_of_minutes(spark, tmp_path, idle):
    """Events made up for the test: bursts, midnight, repeats, a guest and missing values, in two deliveries."""
    day = 86_400
    times = [0, 59, 60, 61, 100, 100, 119, 130, 700, day - 61, day - 60, day - 1, day, day + 30, 2 * day - 10]
    log = [(i, user, t) for i, (user, t) in enumerate((u, t + 7 * u) for u in (5, 6) for t in times)]
    log += [log[3], (90, 1, 60), (91, None, 60), (92, 7, None)]
    src, out = str(tmp_path / "src"), str(tmp_path / "online")
    for part in (log[::2], log[1::2] + log[:4]):
        spark.createDataFrame(part, "id long, userid long, timecreated long").coalesce(1).write.mode("append").parquet(f"{src}/logstore.parquet")
        found = ls.online_users(spark, src, idle, out)
    wanted = {}
    for _, user, t in log:
        if user and user > 1 and t is not None:
            for m in range(t // 60 * 60, t + idle, 60):
                wanted.setdefault(m, set()).add(user)
    assert sorted((int(r.minute.timestamp()), r.online_users) for r in found.collect()) == sorted((m, len(u)) for m, u in wanted.items())
    stored = spark.read.parquet(f"{out}/events/rows")
    assert stored.select("userid", "timecreated").distinct().count() < len(log)


def test_spell_gap_of_exactly_idle_starts_new_spell(spark):
    df = spark.createDataFrame([(1, 5, 0), (2, 5, 299), (3, 5, 599), (4, 5, 599), (5, 5, 899)],
                               "id long, userid long, timecreated long")
    got = sorted((r.spell_start, r.spell_end, r.events) for r in ls.presence_spells_of(df).collect())
    assert got == [(0, 599, 2), (599, 899, 2), (899, 1199, 1)]


def test_monitor_counts_per_subscription(spark, sf001, tmp_path):
    subs = [(1, None, "\\core\\event\\course_viewed", 3, 3600), (2, 2, "\\core\\event\\course_viewed", 1, 86400)]
    streamed = ls.event_monitor_alerts(spark, sf001, subs, out_dir=str(tmp_path / "m"))
    batch = ls.event_monitor_alerts_of(load(spark, sf001, "logstore"), ls.subscriptions_frame(spark, subs))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    assert streamed.where(F.col("subscriptionid") == 2).where(F.col("courseid") != 2).count() == 0


def test_late_events_join_spells(spark, tmp_path):
    """Events made up for the test; the second delivery is days late and closes gaps, one of them at midnight."""
    day = 86_400
    first = [(1, 5, 10), (2, 5, 500), (3, 5, day - 200), (4, 5, day + 250), (5, 6, 3 * day), (6, 1, 20)]
    late = [(7, 5, 250), (8, 5, day + 1), (2, 5, 500), (9, 6, 3 * day + 300)]
    log = lambda rows: spark.createDataFrame(rows, "id long, userid long, timecreated long")
    src, out = str(tmp_path / "src"), str(tmp_path / "spells")
    found = []
    for delivery in (first, late):
        log(delivery).write.mode("append").parquet(f"{src}/logstore.parquet")
        found.append({tuple(r) for r in ls.presence_spells(spark, src, out_dir=out).collect()})
    assert found[0] == {(5, 10, 310, 1), (5, 500, 800, 1), (5, day - 200, day + 100, 1), (5, day + 250, day + 550, 1),
                        (6, 3 * day, 3 * day + 300, 1)}
    assert found[1] == {(5, 10, 800, 3), (5, day - 200, day + 550, 3), (6, 3 * day, 3 * day + 300, 1), (6, 3 * day + 300, 3 * day + 600, 1)}
    assert found[1] == {tuple(r) for r in ls.presence_spells_of(log(first + late)).collect()}


def test_appended_rows_are_new_and_computed_once(spark, tmp_path):
    """Rows made up for the test: repeated ids, one of them with two days, and missing values."""
    rows = lambda *r: spark.createDataFrame(r, "id long, day int, text string")
    path = str(tmp_path / "table")
    ls.append_new_ids(rows((1, 1, "a"), (1, 1, "a"), (2, 1, None), (3, 2, "c"), (3, 4, "c"), (4, None, "d")), path, ["id"], "day")
    first = spark.read.parquet(path).collect()
    assert sorted(r.id for r in first) == [1, 2, 3, 4] and {r.id: r.text for r in first} == {1: "a", 2: None, 3: "c", 4: "d"}
    second = rows((1, 1, "a"), (2, 1, None), (5, 1, "e"), (5, 1, "e"), (6, 3, ""))
    # range partitioning would run everything before it once more for its sample
    assert "rangepartitioning" not in ls.new_rows(second, path, ["id"], "day")._jdf.queryExecution().executedPlan().toString()
    ls.append_new_ids(second, path, ["id"], "day")
    ls.append_new_ids(second, path, ["id"], "day")
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4, 5, 6]


def test_live_tail_resumes_from_its_checkpoint(spark, sf001, tmp_path):
    log = load(spark, sf001, "logstore")
    src = str(tmp_path / "src")
    since = 1767225600
    ids = sorted(r.id for r in log.select("id").distinct().collect())
    cut = ids[len(ids) // 2]
    log.where(F.col("id") <= cut).write.parquet(f"{src}/logstore.parquet")
    out = str(tmp_path / "tail")
    first = ls.live_log_tail(spark, src, since=since, out_dir=out).count()
    # the next file repeats some delivered rows and adds newer ones
    log.where(F.col("id") >= cut - 50).write.mode("append").parquet(f"{src}/logstore.parquet")
    final = ls.live_log_tail(spark, src, since=since, out_dir=out)
    expected = log.where(F.col("timecreated") >= since).select("id").distinct().count()
    assert final.count() == final.select("id").distinct().count() == expected >= first


def test_rows_days_late_still_count(spark, sf001, tmp_path):
    log = load(spark, sf001, "logstore").where(F.col("timecreated") >= ls.NOW - 8 * 86400)
    subs = [(1, None, "\\core\\event\\course_viewed", 2, 7 * 86400), (2, None, "\\core\\event\\course_viewed", 1, 60)]
    jobs = {
        "online": (ls.online_users, ls.online_users_of(log)),
        "spells": (ls.presence_spells, ls.presence_spells_of(log)),
        "refresh": (ls.quiz_stats_refresh, ls.quiz_stats_refresh_of(log)),
        "monitor": (lambda *a, **k: ls.event_monitor_alerts(*a, subs, **k),
                    ls.event_monitor_alerts_of(log, ls.subscriptions_frame(spark, subs))),
    }
    src = str(tmp_path / "src")
    # the first delivery holds the even ids of all days, the second the rest and some rows again
    for part in (F.col("id") % 2 == 0, (F.col("id") % 2 == 1) | (F.col("id") % 10 == 0)):
        log.where(part).write.mode("append").parquet(f"{src}/logstore.parquet")
        got = {name: job(spark, src, out_dir=str(tmp_path / name)) for name, (job, _) in jobs.items()}
    for name, (_, wanted) in jobs.items():
        assert sorted(map(str, got[name].collect())) == sorted(map(str, wanted.collect())), name
