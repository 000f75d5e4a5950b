"""Learning statements (xAPI): flatten, validate and store once per statement id.

Each payload is parsed once into Spark's VARIANT type; every field is then read with
``try_variant_get``, so a malformed payload yields nulls rather than a failed task. Rows
are never rejected by an exception: each gets the first failing rule as its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.session import new_work_dir
from campusflow.sources.tables import load

ACTOR_TYPES = ["Agent", "Group"]
OBJECT_TYPES = ["Activity", "Agent", "Group"]
# An IRI starts with a scheme: a letter, then letters, digits, "+", "-" or ".", then ":".
IRI_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
REASONS = ["malformed", "actor_type", "object_type", "attachment_usagetype", "attachment_display",
           "attachment_contenttype", "attachment_length", "attachment_sha2"]


def _get(v: Column, path: str, kind: str = "string") -> Column:
    return F.try_variant_get(v, path, kind)


def _number(v: Column, path: str) -> Column:
    """A number as double; null for anything else, such as digits in quotes."""
    kind = F.schema_of_variant(_get(v, path, "variant"))
    return F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), _get(v, path, "double"))


def _is_true(v: Column, path: str) -> Column:
    """Whether the value is the boolean true; the text "true" is not."""
    return F.coalesce((F.schema_of_variant(_get(v, path, "variant")) == "BOOLEAN") & _get(v, path, "boolean"), F.lit(False))


def _filled(c: Column) -> Column:
    return c.isNotNull() & (F.trim(c) != "")


def flatten_statements(df: DataFrame, payload: str = "payload", **more: Column) -> DataFrame:
    """Flattened fields and the reject reason of every statement row (repeats included).

    ``more`` names further columns, which may read the parsed payload as the variant ``_v``.
    """
    v = F.try_parse_json(F.col(payload))
    parsed = df.withColumn("_v", v)
    pv = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(pv).startswith("OBJECT"), F.lit(False))
    given = lambda path: _get(pv, path, "variant").isNotNull() & ~F.is_variant_null(_get(pv, path, "variant"))
    has_parts = given("$.actor") & _get(pv, "$.verb.id").isNotNull() & given("$.object")
    malformed = ~(is_object & has_parts)
    actor_type = F.coalesce(_get(pv, "$.actor.objectType"), F.lit("Agent"))
    object_type = F.coalesce(_get(pv, "$.object.objectType"), F.lit("Activity"))
    att = F.coalesce(_get(pv, "$.attachments", "array<variant>"), F.array().cast("array<variant>"))

    def any_bad(ok) -> Column:
        return F.exists(att, lambda a: ~F.coalesce(ok(a), F.lit(False)))

    reason = (F.when(malformed, "malformed")
              .when(~actor_type.isin(ACTOR_TYPES), "actor_type")
              .when(~object_type.isin(OBJECT_TYPES), "object_type")
              .when(any_bad(lambda a: _get(a, "$.usageType").rlike(IRI_SCHEME)), "attachment_usagetype")
              .when(any_bad(lambda a: _get(a, "$.display", "variant").isNotNull()), "attachment_display")
              .when(any_bad(lambda a: _filled(_get(a, "$.contentType"))), "attachment_contenttype")
              .when(any_bad(lambda a: _number(a, "$.length") != 0), "attachment_length")
              .when(any_bad(lambda a: _filled(_get(a, "$.sha2"))), "attachment_sha2"))

    def keep(c: Column) -> Column:
        return F.when(~malformed, c)

    return parsed.select(
        *[c for c in df.columns if c != payload],
        keep(actor_type).alias("actor_type"), keep(_get(pv, "$.verb.id")).alias("verb"),
        keep(object_type).alias("object_type"), keep(_get(pv, "$.result.score.scaled", "double")).alias(
            "score_scaled"),
        reason.alias("reason"), *[c.alias(name) for name, c in more.items()])


def ingest_statements(df: DataFrame, out_dir: str) -> DataFrame:
    """Write valid statements once per statement_id and quarantine the rejected rows."""
    flat = flatten_statements(df)
    flat.write.mode("errorifexists").parquet(f"{out_dir}/checked")
    checked = df.sparkSession.read.parquet(f"{out_dir}/checked")
    (checked.where(F.col("reason").isNull()).dropDuplicates(["statement_id"]).drop("reason")
     .write.mode("errorifexists").parquet(f"{out_dir}/statements"))
    checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return checked


def ingest_xapi_statements(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every statement row with its flattened fields and reject reason (null when valid)."""
    out = out_dir or new_work_dir(spark, "xapi")
    checked = ingest_statements(load(spark, base_dir, "xapi_statements"), out)
    return checked.select("statement_id", "received", "actor_type", "verb", "object_type", "score_scaled", "reason")


def statement_attempts_of(statements: DataFrame) -> DataFrame:
    """Scored attempts per activity and user, from valid statements about activities.

    A statement delivered more than once counts as it was first received. The activity's cmid stands at the
    end of its address (``id=`` and digits). Rows are combined per statement and then per user before they
    are shuffled, so a busy activity is no hot spot.
    """
    v = F.col("_v")
    cmid = F.regexp_extract(_get(v, "$.object.id"), r"id=([0-9]+)\z", 1).try_cast("bigint")
    flat = flatten_statements(
        statements.withColumn("order", F.struct("received", "payload")), cmid=cmid,
        raw=_number(v, "$.result.score.raw"), max=_number(v, "$.result.score.max"),
        completed=_is_true(v, "$.result.completion"), successful=_is_true(v, "$.result.success"))
    used = flat.where("reason is null and object_type = 'Activity' and userid is not null")
    first = (used.groupBy("statement_id")
             .agg(F.min_by(F.struct("cmid", "userid", "raw", "max", "completed", "successful"), "order").alias("s")).select("s.*"))
    return (first.where("cmid is not null and raw is not null and max > 0").groupBy("cmid", "userid")
            .agg(F.count("*").alias("attempts"), F.max(100 * F.col("raw") / F.col("max")).alias("best_pct"),
                 F.bool_or("completed").alias("completed"), F.bool_or("successful").alias("successful")))


def statement_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts report for interactive activities: attempts, best score, completion and success per learner."""
    return statement_attempts_of(load(spark, base_dir, "xapi_statements"))
