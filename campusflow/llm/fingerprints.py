"""Fingerprints of documents that tell how alike two texts are, and a search for close ones.

Each pair of neighbouring words is a term, which weighs as much as it occurs. The bits of a term's hash vote
for or against the bits of the fingerprint, so texts that share much of their weight agree in most bits, and
unrelated texts in about half. The search cuts fingerprints into blocks and keeps a table for each choice of
blocks that two close fingerprints must share, so it only compares those that agree in a whole choice.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.common import let, read, words_of
from campusflow.session import written_table

# A fingerprint has 128 bits in 8 blocks of 16. Two that differ in at most 6 bits have two equal blocks.
BLOCKS, SHARED = 8, 2
RADIUS = BLOCKS - SHARED
# Votes are counted four to a long, 16 bits each, over stretches of a text that fill no counter.
STRETCH = 32_767
FOUR, TWO = 0x0001000100010001, 0x0000FFFF0000FFFF


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the fingerprint (``high``, ``low``) of the column ``text``, one row per distinct key.

    Letters count without case. The last word is a term of its own. Null and empty texts, and those of white
    space alone, have the fingerprint 0. Rows with equal keys are taken as one text.
    """
    pairs = let(words_of(F.lower("text")), lambda w: F.arrays_zip(
        w.alias("a"), F.slice(w, 2, F.greatest(F.size(w), F.lit(1))).alias("b")))
    terms = (texts.select(*keys, F.posexplode_outer(pairs).alias("at", "pair"))
             .select(*keys, F.expr(f"at div {STRETCH}").alias("stretch"), F.xxhash64("pair.a", "pair.b").alias("hash_0"),
                     F.col("pair").isNotNull().cast("long").alias("one"))
             .withColumn("hash_1", F.xxhash64("hash_0")))
    votes = [(i, k) for i in (0, 1) for k in range(16)]
    part = terms.groupBy(*keys, "stretch").agg(F.sum("one").alias("terms"), *[
        F.sum(F.shiftrightunsigned(f"hash_{i}", k).bitwiseAND(F.lit(FOUR))).alias(f"v_{i}_{k}") for i, k in votes])
    whole = part.groupBy(*keys).agg(F.sum("terms").alias("terms"), *[
        F.sum(F.shiftrightunsigned(f"v_{i}_{k}", s).bitwiseAND(F.lit(TWO))).alias(f"v_{i}_{k + s}")
        for i, k in votes for s in (0, 16)])

    def half(i: int) -> Column:
        bit = lambda k, high: F.when(
            F.shiftrightunsigned(f"v_{i}_{k}", high).bitwiseAND(F.lit(0xFFFFFFFF)) * 2 > F.col("terms"),
            F.shiftleft(F.lit(1).cast("long"), k + high)).otherwise(F.lit(0).cast("long"))
        return reduce(Column.bitwiseOR, [bit(k, high) for k in range(32) for high in (0, 32)])

    return whole.select(*keys, *[F.when(F.col("terms") > 0, half(i)).otherwise(F.lit(0).cast("long")).alias(name)
                                 for i, name in enumerate(("high", "low"))])


def different_bits(a: str, b: str) -> Column:
    """In how many bits the fingerprints of two tables with the aliases ``a`` and ``b`` differ."""
    return sum(F.bit_count(F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}"))) for half in ("high", "low"))


def likeness(a: str, b: str) -> Column:
    """Share of equal bits, from 0 to 1; about 0.5 for unrelated texts."""
    return 1 - different_bits(a, b) / 128.0


def _tables(prints: DataFrame) -> DataFrame:
    """Each fingerprint once for each choice of ``SHARED`` blocks: the choice as a bit mask above the blocks' bits."""
    block = lambda k: F.shiftrightunsigned("high" if k < 4 else "low", 16 * (k % 4)).bitwiseAND(F.lit(0xFFFF))
    entries = [F.lit((1 << i | 1 << j) << 32).bitwiseOR(F.shiftleft(block(i), 16)).bitwiseOR(block(j))
               for i, j in combinations(range(BLOCKS), SHARED)]
    return prints.select("*", F.explode(F.array(*entries)).alias("entry"))


def close_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All rows of ``prints`` within ``radius`` bits of each row of ``queries`` (aliases ``q`` and ``p``).

    Both have the columns ``high`` and ``low`` and should hold each fingerprint once. A pair comes from the
    first table that both share, so it comes once.
    """
    if not 0 <= radius <= RADIUS:
        raise ValueError(f"the tables find fingerprints that differ in at most {RADIUS} bits")
    q, p = _tables(queries).alias("q"), _tables(prints).alias("p")
    equal = lambda k: F.when(F.shiftrightunsigned(F.col(f"q.{(h := 'high' if k < 4 else 'low')}").bitwiseXOR(F.col(f"p.{h}")), 16 * (k % 4))
                             .bitwiseAND(F.lit(0xFFFF)) == 0, F.lit(1 << k)).otherwise(F.lit(0))
    shared = reduce(Column.bitwiseOR, map(equal, range(BLOCKS)))
    lowest = lambda mask: mask.bitwiseAND(-mask)
    first_two = lowest(shared).bitwiseOR(lowest(shared.bitwiseXOR(lowest(shared))))
    return q.join(p, (F.col("q.entry") == F.col("p.entry")) & (different_bits("q", "p") <= radius)
                  & (first_two == F.shiftright("q.entry", 32)))


def close_documents(prints: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(``high``, ``low``, ``n_close``): for each fingerprint of ``queries``, how many rows of ``prints`` are close."""
    counted = prints.groupBy("high", "low").agg(F.count("*").alias("n"))
    return (close_fingerprints(queries.select("high", "low").distinct(), counted, radius)
            .groupBy("q.high", "q.low").agg(F.sum("p.n").alias("n_close")))


def with_next(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (``row``, ``doc_id``, ``text``) with the ``next_row`` and ``next_text`` by descending id.

    After the last comes the first. Rows without an id come last, and equal ids go by their texts. Ids are
    cut into ranges at some of them. The row at the upper end of a range also goes to the range above, where
    it follows the last, so no range needs another one.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("order", F.coalesce("doc_id", F.lit(-(1 << 63))))
    ranges = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.percentile_approx("order", [k / ranges for k in range(1, ranges)] or [0.5], 10 * ranges).alias("ends"),
                     F.max("order").alias("last")).first()
    ends = sorted({*(found.ends or []), found.last or 0})
    bounds = F.split(F.lit(",".join(map(str, ends))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(ends).bit_length()))])
    below = F.aggregate(steps, F.lit(0), lambda i, step: F.when(F.get(bounds, i + step - 1) < F.col("order"), i + step).otherwise(i))
    own = F.struct(F.col("range").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(((F.col("range") + 1) % len(ends)).alias("range"), F.lit(True).alias("guest"))
    placed = (docs.withColumn("range", below)
              .select("row", "doc_id", "text", "order",
                      F.inline(F.when(F.get(bounds, "range") == F.col("order"), F.array(own, guest)).otherwise(F.array(own)))))
    line = Window.partitionBy("range").orderBy("guest", F.desc("order"), "text", "row")
    return (placed.select("row", "doc_id", "text", "guest", F.lead("row").over(line).alias("next_row"),
                          F.lead("text").over(line).alias("next_text"))
            .where("not guest").drop("guest"))


def half_replaced(text: Column, other: Column) -> Column:
    """``text`` with its last half replaced by as many characters from the start of ``other``, or all it has."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """How far fingerprints follow an edit that replaces half of each text by the next document's.

    Per row of ``docs``: ``n_chars``, the digest of the edited text, both fingerprints as 32 hexadecimal
    digits, and their likeness to each other (``near_edited``) and to the next document's (``near_next``).
    For ids divisible by 20, ``n_close`` counts the rows within 6 bits, the row's own included; for others it
    is null. A null text counts as empty; repeated rows and rows without an id each give a row.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"),
                           F.coalesce("text", F.lit("")).alias("text"))
    version = lambda digest, text: F.struct(digest.alias("digest"), text.alias("text"))
    edited = (with_next(numbered).withColumn("edited", half_replaced(F.col("text"), F.col("next_text")))
              .select("row", "doc_id", "next_row", F.length("text").alias("n_chars"), F.inline(F.array(
                  version(F.lit(None).cast("binary"), F.col("text")),
                  version(F.unhex(F.sha2("edited", 256)), F.col("edited"))))))
    prints = written_table(fingerprints(edited, ["row", "doc_id", "next_row", "n_chars", "digest"]), "fingerprints")
    own = prints.where("digest is null")
    queries = own.where("doc_id % 20 = 0")
    close = close_documents(own, queries)
    text = lambda alias: F.lower(F.concat(*[F.lpad(F.hex(f"{alias}.{half}"), 16, "0") for half in ("high", "low")]))
    return (own.alias("a").join(prints.where("digest is not null").alias("e"), F.col("a.row") == F.col("e.row"))
            .join(own.select("row", "high", "low").alias("n"), F.col("a.next_row") == F.col("n.row"))
            .join(close.alias("c"), (F.col("a.high") == F.col("c.high")) & (F.col("a.low") == F.col("c.low"))
                  & (F.col("a.doc_id") % 20 == 0), "left")
            .select("a.doc_id", F.col("a.n_chars").cast("long").alias("n_chars"), F.lower(F.hex("e.digest")).alias("edited_sha256"), text("a").alias("fingerprint"),
                    text("e").alias("edited_fingerprint"), likeness("a", "e").alias("near_edited"),
                    likeness("a", "n").alias("near_next"), "c.n_close"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document and its edited text."""
    return fingerprint_report(read(spark, sf_dir, "documents"))
