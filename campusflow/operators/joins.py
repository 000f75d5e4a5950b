"""Join operators: null-safe key joins, rows without a reference, latest rows, exact and as-of lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.operators.ordered import group_scan


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key (group keys may be null).

    The right side's key columns are renamed first, so joining a DataFrame with an
    aggregate of itself is unambiguous; the output carries the left side's keys.
    """
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])


def unreferenced_rows(parent: DataFrame, child: DataFrame, key: str, child_key: str | None = None) -> DataFrame:
    """Parents with no child row (an anti join)."""
    ck = child_key or key
    return parent.join(child.select(F.col(ck).alias(key)).where(F.col(key).isNotNull()), key, "left_anti")


def latest_row(facts: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """Per key, the row with the greatest ``order_cols`` (a partial aggregation, not a window)."""
    cols = [c for c in facts.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order_cols])
    return (facts.groupBy(*keys)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("__row"))
            .select(*keys, "__row.*"))


def lookup_value(df: DataFrame, table: DataFrame, probe: str, key: str, value: str, exact: bool = True,
                 order: str | None = None, by: list[str] | None = None) -> DataFrame:
    """Add ``value`` looked up from ``table`` for each row's ``probe``.

    Exact mode matches keys case-insensitively and takes the first matching table row by
    ``order`` (a partial aggregation per key). Approximate mode is an as-of lookup: the
    table row with the greatest key <= probe (within ``by`` groups; among equal keys, any).
    It runs as one ordered scan over the table rows and the distinct probe values, cut at equal
    distances of a numeric key, so that neither a group nor the whole table goes to one task;
    the values found are joined back to the rows.
    """
    by = list(by or [])
    if exact:
        ordered_by = F.col(order) if order else F.lit(0)
        firsts = (table.groupBy(*by, F.lower(F.col(key).cast("string")).alias("__k"))
                  .agg(F.min_by(F.col(value), ordered_by).alias("__v")))
        return (df.withColumn("__k", F.lower(F.col(probe).cast("string"))).join(firsts, by + ["__k"], "left")
                .drop("__k").withColumnRenamed("__v", value))
    rows = table.select(*by, F.col(key).alias("__k"), F.col(value).alias("__v"), F.lit(0).alias("__probe"))
    probes = (df.select(*by, F.col(probe).alias("__k")).distinct()
              .select(*by, "__k", F.lit(None).cast(table.schema[value].dataType).alias("__v"),
                      F.lit(1).alias("__probe")))
    number = F.col("__k").try_cast("double")
    least, greatest = rows.agg(F.min(number), F.max(number)).first()
    slice_of = F.width_bucket(number, F.lit(least), F.lit(greatest), F.lit(1000)) if least != greatest else F.lit(0)
    scanned = group_scan(rows.unionByName(probes), by, ["__k", "__probe"], cut=slice_of, flag=F.col("__probe") == 0,
                         carry=["__v"])
    found = scanned.where(F.col("__probe") == 1).select(*by, "__k", F.col("prev___v").alias(value))
    return df.withColumn("__k", F.col(probe)).join(found, by + ["__k"], "left").drop("__k")
