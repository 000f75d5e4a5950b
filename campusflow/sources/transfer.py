"""Move one course's log to another site: extract with the payload base64-encoded, load under new ids.

The id mapping is a table ``(kind, old_id, new_id)`` with kind ``user``, ``course`` or
``module``; it can be as large as the user table, so it is joined like any other table
and Spark picks broadcast or shuffle by its measured size.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.session import new_work_dir

MAPPING_SCHEMA = "kind string, old_id bigint, new_id bigint"
EXTRACT_COLUMNS = ["id", "userid", "courseid", "contextlevel", "contextinstanceid", "relateduserid", "timecreated",
                   "eventname", "other"]


def extract_course_log(log: DataFrame, course: int) -> DataFrame:
    """One row per distinct id of the course, with ``other`` as standard padded base64 of its UTF-8 bytes."""
    rows = log.where(F.col("courseid") == course).select(*EXTRACT_COLUMNS).dropDuplicates(["id"])
    # Spark may break base64 output into MIME lines; the transfer format is one unbroken string.
    encoded = F.regexp_replace(F.base64(F.encode(F.col("other"), "UTF-8")), r"[\r\n]", "")
    return rows.withColumn("other_b64", encoded).drop("other")


def _kind(mapping: DataFrame, kind: str, old: str, new: str) -> DataFrame:
    return mapping.where(F.col("kind") == kind).select(F.col("old_id").alias(old), F.col("new_id").alias(new))


def load_mapped(extracted: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rows under their new ids; a row whose user, course or activity has no mapping is dropped,
    and an unmapped related user becomes null."""
    users = _kind(mapping, "user", "userid", "new_userid")
    related = _kind(mapping, "user", "relateduserid", "new_relateduserid")
    courses = _kind(mapping, "course", "courseid", "new_courseid")
    modules = _kind(mapping, "module", "contextinstanceid", "new_cm")
    activity = F.col("contextlevel") == 70
    j = (extracted.join(users, "userid").join(courses, "courseid")
         .join(modules, "contextinstanceid", "left").join(related, "relateduserid", "left")
         .where(~activity | F.col("new_cm").isNotNull()))
    return j.select("id", F.col("new_userid").alias("userid"), F.col("new_courseid").alias("courseid"),
                    F.when(activity, F.col("new_cm")).otherwise(F.col("contextinstanceid")).alias("contextinstanceid"),
                    F.col("new_relateduserid").alias("relateduserid"), "timecreated", "eventname", "other_b64")


def transfer_log(log: DataFrame, mapping: DataFrame, course: int, out_dir: str | None = None) -> DataFrame:
    """Extract the course's rows to ``out_dir``/extract, load them mapped into ``out_dir``/loaded,
    and record the number of dropped rows in ``out_dir``/report.json."""
    spark: SparkSession = log.sparkSession
    out = out_dir or new_work_dir(spark, "log-transfer")
    extract_course_log(log, course).write.mode("errorifexists").parquet(f"{out}/extract")
    extracted = spark.read.parquet(f"{out}/extract")
    load_mapped(extracted, mapping).write.mode("errorifexists").parquet(f"{out}/loaded")
    loaded = spark.read.parquet(f"{out}/loaded")
    report = {"extracted": extracted.count(), "loaded": loaded.count()}
    report["dropped"] = report["extracted"] - report["loaded"]
    spark.createDataFrame([(json.dumps(report),)], "value string").write.mode("errorifexists").text(
        f"{out}/report.json")
    return loaded
