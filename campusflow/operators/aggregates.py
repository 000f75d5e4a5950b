"""Report aggregates: distinct counts, typed extremes, criteria totals, dispersion, unique matches, duplicates.

All of them are single ``groupBy().agg()`` passes, so Spark combines partial results on the
map side before the shuffle; per-row flags (duplicates) are aggregated and joined back
rather than computed with a window over a possibly huge group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType, TimestampType


EXTREME_TYPES = (NumericType, TimestampType, TimestampNTZType, DateType, BooleanType)


def column_extremes(df: DataFrame, by: list[str], cols: list[str]) -> DataFrame:
    """MIN and MAX of numeric, time and boolean columns, keeping their type; other types are refused."""
    for c in cols:
        if not isinstance(df.schema[c].dataType, EXTREME_TYPES):
            raise TypeError(f"column {c!r} of type {df.schema[c].dataType.simpleString()} has no extremes")
    aggs = [F.min(c).alias(f"min_{c}") for c in cols] + [F.max(c).alias(f"max_{c}") for c in cols]
    return df.groupBy(*by).agg(*aggs)


def criteria_condition(criteria: list[dict[str, Column]] | None) -> Column:
    """An OR of AND-ed predicates: each dict is one criteria row, each value a Column predicate."""
    if not criteria:
        return F.lit(True)
    rows = []
    for row in criteria:
        cond = F.lit(True)
        for pred in row.values():
            cond = cond & pred
        rows.append(cond)
    out = rows[0]
    for r in rows[1:]:
        out = out | r
    return F.coalesce(out, F.lit(False))


def criteria_totals(df: DataFrame, by: list[str], field: str, criteria=None) -> DataFrame:
    """Database functions over the rows meeting ``criteria``: DSUM, DAVERAGE, DCOUNT (numbers),
    DCOUNTA (non-empty), DMIN, DMAX (0 when no number matches) and DPRODUCT."""
    hit = criteria_condition(criteria)
    num = F.when(hit, F.col(field).cast("double"))
    filled = F.when(hit & F.col(field).isNotNull() & (F.col(field).cast("string") != ""), F.lit(1))
    return df.groupBy(*by).agg(
        F.sum(num).alias("dsum"), F.avg(num).alias("daverage"), F.count(num).alias("dcount"),
        F.count(filled).alias("dcounta"), F.coalesce(F.min(num), F.lit(0.0)).alias("dmin"),
        F.coalesce(F.max(num), F.lit(0.0)).alias("dmax"), F.product(num).alias("dproduct"))


def dispersion(df: DataFrame, by: list[str], field: str, criteria=None) -> DataFrame:
    """Sample and population variance and deviation (DVAR, DVARP, DSTDEV, DSTDEVP) per group."""
    x = F.when(criteria_condition(criteria), F.col(field).cast("double"))
    return df.groupBy(*by).agg(F.count(x).alias("n"), F.var_samp(x).alias("var_samp"),
                               F.var_pop(x).alias("var_pop"), F.stddev_samp(x).alias("stddev_samp"),
                               F.stddev_pop(x).alias("stddev_pop"))


def unique_match(df: DataFrame, by: list[str], field: str, criteria=None) -> DataFrame:
    """DGET: the field of the only matching row, else null, with the number of matches."""
    hit = criteria_condition(criteria)
    n = F.count_if(hit)
    return df.groupBy(*by).agg(n.alias("matches"), F.when(n == 1, F.max(F.when(hit, F.col(field)))).alias("value"))


def flag_duplicates(df: DataFrame, cols: list[str], flag: str = "duplicate", copies: str = "copies") -> DataFrame:
    """Mark each row whose values in ``cols`` occur more than once (null-safe), with the count."""
    keyed = df.withColumn("__dup_key", F.struct(*[F.col(c) for c in cols]))
    counts = keyed.groupBy("__dup_key").agg(F.count("*").alias(copies))
    return (keyed.join(counts, "__dup_key").withColumn(flag, F.col(copies) > 1).drop("__dup_key"))
