"""Exact per-group ordering that does not put a whole group into one task.

Window functions with ``partitionBy(key)`` send every row of a key to one task, so a key
holding a third of the data becomes a straggler. The operators here give the same
answers as ``row_number``/``lag``/running counts but split hot groups:

* ``group_scan`` cuts each group into pieces that follow each other in its order, such as
  days. The pieces' totals, summed up along the group, are joined to the rows of the next
  pieces; within a piece a plain window does the rest.
* ``top_k`` ranks inside (key, salt) sub-groups first, then ranks the at most
  ``k * salt`` survivors per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PIECE = "__piece"
_FLAG = "__flag"


def group_scan(df: DataFrame, keys: list[str], order: list[Column | str], cut: Column, flag: Column | None = None,
               carry: list[str] | None = None, prefix: str = "prev_", position: str = "position",
               flagged_before: str = "flagged_before") -> DataFrame:
    """Add, for every row, values that depend on the earlier rows of its group.

    ``position``: 1-based position in the group by ``order``: ascending values, nulls first, the last of
    them unique. ``flagged_before``: number of earlier rows of the group whose ``flag`` is true (all rows
    when no flag is given). ``prefix + c`` for each ``carry`` column: the value of ``c`` on the latest
    earlier flagged row.

    ``cut`` names a row's piece of the group. It must never fall along ``order``, and should be coarse enough
    to leave a group far fewer pieces than rows, yet fine enough for one task to sort a piece.
    Rows with null keys form groups too.
    """
    carry = list(carry or [])
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    group = F.struct(*keys) if keys else F.struct(F.lit(0))
    rows = (df.withColumn(_PIECE, F.struct(group.alias("group"), cut.alias("cut")))
            .withColumn(_FLAG, F.lit(True) if flag is None else F.coalesce(flag, F.lit(False))))
    values = F.struct(F.lit(0), *carry)  # never null, even if all that it carries is

    pieces = rows.groupBy(_PIECE).agg(
        F.count("*").alias("n"), F.count_if(_FLAG).alias("n_flagged"),
        F.max_by(values, F.when(F.col(_FLAG), F.struct(*order))).alias("latest"))
    ahead = Window.partitionBy(f"{_PIECE}.group").orderBy(f"{_PIECE}.cut").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        _PIECE, F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("__n"),
        F.coalesce(F.sum("n_flagged").over(ahead), F.lit(0)).alias("__n_flagged"),
        F.last("latest", ignorenulls=True).over(ahead).alias("__latest"))

    within = Window.partitionBy(_PIECE).orderBy(*order)
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    latest = F.coalesce(F.last(F.when(F.col(_FLAG), values), ignorenulls=True).over(earlier), F.col("__latest"))
    added = {position: F.col("__n") + F.row_number().over(within),
             flagged_before: F.col("__n_flagged") + F.count(F.when(F.col(_FLAG), 1)).over(earlier)}
    scanned = rows.join(offsets, _PIECE).withColumns(added | ({"__latest": latest} if carry else {}))
    return scanned.select(*df.columns, position, flagged_before, *[F.col("__latest")[c].alias(prefix + c) for c in carry])


def top_k(df: DataFrame, keys: list[str], order: list[Column], k: int, rank: str = "rank",
          salt_col: Column | None = None, salts: int = 32) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` (which must be total) and number them.

    The first pass ranks inside (keys, salt) so that a hot key is split into ``salts``
    tasks; the second pass sees at most ``k * salts`` rows per key.
    """
    salt = salt_col if salt_col is not None else F.pmod(F.xxhash64(*df.columns), F.lit(salts))
    stage = (df.withColumn("__salt", salt)
             .withColumn("__r", F.row_number().over(Window.partitionBy(*keys, "__salt").orderBy(*order)))
             .where(F.col("__r") <= k))
    return (stage.withColumn(rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
            .where(F.col(rank) <= k).drop("__salt", "__r"))
