"""Text expressions, table reads and a skew-safe join shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Blank, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The runs of characters between ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in ``rest``, where their names can clash with nothing."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", (F.struct(*rest) if rest else F.lit(None)).alias("rest"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that ``packed`` had put away, in their old order."""
    return rows.select(*[F.col(c) if c in ("doc_id", "text") else F.col("rest").getField(c).alias(c) for c in columns])


def join_counted(rows: DataFrame, values: DataFrame, keys: list[str], size: str, share: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with ``values``, safe when one key holds much of ``rows``.

    ``values`` has one row per key, and its column ``size`` says how many of ``rows`` hold
    that key. Fewer than ``share`` keys can each hold more than 1/``share`` of the rows: those
    are broadcast. All others are shuffled, and none of them can fill a task.
    """
    total = values.agg(F.sum(size)).first()[0] or 0
    often = values.where(F.col(size) * share > total)
    seldom = values.where(F.col(size) * share <= total)
    rest = rows.join(F.broadcast(often.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(often), keys).unionByName(rest.join(seldom, keys))
