from pyspark.sql import functions as F

from campusflow.sources.statements import flatten_statements, ingest_xapi_statements
from campusflow.sources.transfer import extract_course_log, load_mapped

GOOD = '{"actor": {"name": "a"}, "verb": {"id": "http://v/x"}, "object": {"id": "o"}, "result": {"score": {"scaled": 0.5}}}'


def _reasons(spark, payloads):
    # statements made up for the test, one rule broken per row
    df = spark.createDataFrame([(str(i), p) for i, p in enumerate(payloads)], "statement_id string, payload string")
    return {int(r.statement_id): r for r in flatten_statements(df).collect()}


def test_reject_reasons_in_order(spark):
    def att(**fields):
        body = ", ".join(f'"{k}": {v}' for k, v in fields.items())
        return '{"actor": {}, "verb": {"id": "v"}, "object": {}, "attachments": [{' + body + '}]}'

    full = dict(usageType='"http://u"', display='{"en": "d"}', contentType='"text/plain"', length="5",
                sha2='"abc"')
    rows = _reasons(spark, [
        GOOD, "", "[1, 2]", '{"actor": {}, "object": {}}', '{"actor": {"objectType": "Person"}, "verb": {"id": "v"}, '
        '"object": {}}', '{"actor": {"objectType": "Group"}, "verb": {"id": "v"}, "object": {"objectType": "Thing"}}',
        att(**{**full, "usageType": '"no scheme"'}), att(**{k: v for k, v in full.items() if k != "display"}),
        att(**{**full, "contentType": '""'}), att(**{**full, "length": "0"}), att(**{**full, "length": '"12"'}),
        att(**{k: v for k, v in full.items() if k != "sha2"}), '{"actor": {}, "verb": {"id": "v"}, "object": {"id": "o"'])
    reasons = [rows[i].reason for i in range(len(rows))]
    assert reasons == [None, "malformed", "malformed", "malformed", "actor_type", "object_type",
                       "attachment_usagetype", "attachment_display", "attachment_contenttype", "attachment_length",
                       "attachment_length", "attachment_sha2", "malformed"]
    assert (rows[0].actor_type, rows[0].object_type, rows[0].verb, rows[0].score_scaled) == (
        "Agent", "Activity", "http://v/x", 0.5)
    assert rows[1].actor_type is None and rows[1].verb is None


def test_valid_statements_stored_once(spark, odd, tmp_path):
    out = str(tmp_path / "xapi")
    checked = ingest_xapi_statements(spark, odd, out)
    stored = spark.read.parquet(f"{out}/statements")
    assert stored.count() == stored.select("statement_id").distinct().count()
    assert stored.count() == checked.where(F.col("reason").isNull()).select("statement_id").distinct().count()
    assert spark.read.parquet(f"{out}/quarantine").count() == checked.where(F.col("reason").isNotNull()).count()


def test_base64_round_trip_and_mapping(spark):
    # a payload long enough to be split into MIME lines by a chunking encoder
    other = '{"text": "' + "é" * 120 + '"}'
    log = spark.createDataFrame([(1, 5, 2, 70, 9, 6, 100, "e", other), (1, 5, 2, 70, 9, 6, 100, "e", other),
                                 (2, 5, 2, 70, 8, None, 100, "e", None), (3, 4, 2, 50, 2, 7, 100, "e", "null")],
                                "id long, userid long, courseid long, contextlevel int, contextinstanceid long, "
                                "relateduserid long, timecreated long, eventname string, other string")
    ext = extract_course_log(log, 2)
    decoded = ext.select("id", F.decode(F.unbase64("other_b64"), "UTF-8").alias("o")).collect()
    assert {r.id: r.o for r in decoded} == {1: other, 2: None, 3: "null"}
    assert ext.where(F.col("other_b64").contains("\n")).count() == 0
    mapping = spark.createDataFrame([("user", 5, 105), ("course", 2, 102), ("module", 9, 109)],
                                    "kind string, old_id bigint, new_id bigint")
    got = {r.id: r for r in load_mapped(ext, mapping).collect()}
    assert set(got) == {1}
    assert (got[1].userid, got[1].courseid, got[1].contextinstanceid, got[1].relateduserid) == (105, 102, 109, None)
