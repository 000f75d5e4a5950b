import json
import os

import pytest

from campusflow.plans import grades, personal_data
from campusflow.sources import statements
from campusflow.sources.tables import schema_of
from tests.oracle import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_grade_changes(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same_rows(grades.grade_changes(spark, base), base, grades.GRADE_CHANGES_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_personal_data_counts(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same_rows(personal_data.personal_data_export(spark, base), base, personal_data.PERSONAL_DATA_EXPORT_SQL)


def test_one_persons_export_is_theirs_alone_and_complete(spark, odd, tmp_path):
    everyone = {(r.userid, r.table_name): r.records for r in personal_data.personal_data_export(spark, odd).collect()}
    user = max(everyone, key=everyone.get)[0]
    out = str(tmp_path / "export")
    one = personal_data.personal_data_export(spark, odd, users=[user, -5], out_dir=out).collect()
    assert {(r.userid, r.table_name): r.records for r in one} == {k: n for k, n in everyone.items() if k[0] == user}
    record = json.loads(spark.read.parquet(os.path.join(out, "records")).where("table_name = 'learners'").first().record)
    assert record["userid"] == user and set(record) == set(schema_of("learners").names)


def test_records_are_shuffled_once(spark):
    records = spark.createDataFrame([(k % 3, "texts", f"record {k % 7}") for k in range(200)], "userid bigint, table_name string, record string")
    done = personal_data.in_order(records)
    assert done._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted(map(tuple, done.collect())) == sorted({(k % 3, "texts", f"record {k % 7}") for k in range(200)})


def test_records_of_few_and_of_most_people(spark):
    records = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (3, "d"), (None, "e")], "userid bigint, record string")
    for wanted in ([3], [1, 3, 9], []):
        users = spark.createDataFrame([(u,) for u in wanted], "userid bigint")
        got = personal_data.about(records, records.select("userid"), users).collect()
        assert sorted(r.record for r in got) == [x for u, x in ((1, "a"), (2, "b"), (3, "c"), (3, "d")) if u in wanted]


def statement(cmid=7, raw=4, most=8, **result):
    """A made-up learning statement."""
    return json.dumps({"actor": {"name": "A"}, "verb": {"id": "http://verbs.test/answered"},
                       "object": {"id": f"https://lms.test/mod/view.php?id={cmid}"},
                       "result": {"score": {"raw": raw, "max": most}, **result}})


def test_statement_attempts(spark):
    rows = [("a", "2025-01-02", 1, statement(completion=True)),
            ("a", "2025-01-03", 1, statement(raw=8)),  # delivered again
            ("b", "2025-01-02", 1, statement(raw=10, success="true")),  # text is not the value true
            ("c", "2025-01-02", 1, statement(raw="8")),
            ("d", "2025-01-02", 1, statement(most=0)),
            ("e", "2025-01-02", None, statement()),
            ("f", "2025-01-02", 2, statement(raw=-1, success=True)),
            ("g", "2025-01-02", 2, statement(cmid="7x")),
            ("h", "2025-01-02", 2, "{"),
            ("i", "2025-01-02", 2, statement(cmid="9" * 30))]
    df = spark.createDataFrame(rows, "statement_id string, received string, userid bigint, payload string")
    got = statements.statement_attempts_of(df.withColumn("received", df.received.cast("timestamp"))).collect()
    assert sorted(tuple(r) for r in got) == [(7, 1, 2, 125.0, True, False), (7, 2, 1, -12.5, False, True)]


def test_statement_attempts_over_all_statements(spark, odd):
    """Compared with a plain loop over the rows that the validation accepts."""
    df = statements.load(spark, odd, "xapi_statements")
    used = {}
    for r in statements.flatten_statements(df.withColumn("text", df.payload)).collect():
        if r.reason is None and r.object_type == "Activity" and r.userid is not None:
            used[r.statement_id] = min(used.get(r.statement_id, (r.received, r.text, r.userid)), (r.received, r.text, r.userid))
    number = lambda x: isinstance(x, (int, float)) and not isinstance(x, bool)
    expected = {}
    for _, text, user in used.values():
        found = json.loads(text)
        result = found.get("result") or {}
        score, tail = result.get("score") or {}, found["object"]["id"].rpartition("id=")
        if number(score.get("raw")) and number(score.get("max")) and score["max"] > 0 and tail[1] and tail[2].isdigit():
            expected.setdefault((int(tail[2]), user), []).append(
                (100 * score["raw"] / score["max"], result.get("completion") is True, result.get("success") is True))
    got = {(r.cmid, r.userid): (r.attempts, round(r.best_pct, 6), r.completed, r.successful)
           for r in statements.statement_attempts_of(df).collect()}
    assert got == {k: (len(a), round(max(x[0] for x in a), 6), any(x[1] for x in a), any(x[2] for x in a)) for k, a in expected.items()}
    assert got
