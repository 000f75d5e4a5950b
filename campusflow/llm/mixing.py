"""Mixing sources to target weights, in blocks of fixed length.

A source's texts are packed end to end into blocks of ``block_words`` words. Each source gets as
many slots of the mixture as its target is worth; every slot draws an output shard, so that a
shard's counts of sources are multinomial draws while each source's total is exact. Slots are mapped
to blocks by a pseudorandom permutation of the source's block numbers, begun anew after each full
pass, and slots and blocks are joined by number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.common import read, words_of
from campusflow.session import written_table

# Parts into which each source's documents are dealt, to add up their sizes side by side.
PARTS = 4096
# Slots that one row stands for before they are dealt out.
CHUNK = 1 << 12
# Stands in the mixture after the last word and white space of each document.
DOCUMENT_END = "<|endoftext|>"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), total_share: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with each source's ``target``.

    Sources in code point order, null last, take the weights in turn and share ``total_share`` of
    all words by weight. No target exceeds ``most_repeats`` times the source's size: what is above
    goes to the other sources by weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    weighed = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
               .withColumn("limit", most_repeats * F.col("source_size")).withColumn("fill", F.col("limit") / F.col("weight")))
    # Sources reach their limit in order of limit per weight. The level at which the rest shares
    # what is left rises until the last source that is full.
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("limit").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    return (weighed.withColumn("level", (total_share * F.sum("source_size").over(everything) - full) / rest)
            .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def permuted(x: Column, n: Column, key: Column, rounds: int = 24) -> Column:
    """The place of ``x`` in a pseudorandom permutation of 0 to ``n`` - 1, chosen by ``key``.

    The swap-or-not shuffle: each round pairs the numbers anew and swaps a pair or leaves it.
    """
    def swap(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(F.lit("pair"), turn, key), n) - x, n)
        coin = F.xxhash64(F.lit("swap"), turn, key, F.greatest(x, partner)).bitwiseAND(F.lit(1))
        return F.when(coin == 1, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), x.cast("bigint"), swap)


def lay_out(docs: DataFrame, **targets) -> DataFrame:
    """``docs`` with ``size`` in words, ``start`` (words of the source before it), ``source_size`` and ``target``."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    docs = docs.withColumns({"part": part, "size": F.size(words_of(F.col("text"))).cast("bigint")})
    parts = written_table(docs.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "source-parts")
    sources = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), **targets)
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (parts.withColumn("before", F.coalesce(F.sum("part_size").over(before), F.lit(0)))
             .join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
             .select(F.col("source").alias("name"), F.col("part").alias("number"), "before", "source_size", "target"))
    in_part = Window.partitionBy("source", "part").orderBy("doc_id", "size")
    so_far = F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return (docs.join(parts.hint("merge"), F.col("source").eqNullSafe(F.col("name")) & (F.col("part") == F.col("number")))
            .withColumn("start", F.col("before") + so_far).drop("name", "number", "part", "before"))


def draw_slots(sources: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """(``source``, ``slot``, ``shard``, ``block``): the block of its source that each slot takes.

    ``sources`` has ``source``, ``source_size`` and ``target``.
    """
    sources = (sources.where("source_size > 0").withColumn("n_blocks", F.ceil(F.col("source_size") / block_words))
               .withColumn("n_slots", F.round(F.col("n_blocks") * F.col("target") / F.col("source_size")).cast("bigint")))
    n_shards = F.ceil(F.sum("n_slots").over(Window.partitionBy()) / shard_blocks)
    chunks = (sources.withColumn("n_shards", n_shards).where("n_slots > 0")
              .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("n_slots") - 1) / CHUNK))))
              .repartition(int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source", "chunk"))
    first = F.col("chunk") * CHUNK
    slots = chunks.withColumn("slot", F.explode(F.sequence(first, F.least(first + CHUNK, F.col("n_slots")) - 1)))
    turn = F.floor(F.col("slot") / F.col("n_blocks"))
    return slots.select(
        "source", "slot", F.pmod(F.xxhash64(F.lit(seed), "source", "slot"), "n_shards").alias("shard"),
        permuted(F.pmod("slot", "n_blocks"), F.col("n_blocks"), F.xxhash64(F.lit(seed), "source", turn)).alias("block"))


def _pieces(block_words: int, piece) -> Column:
    """For each block that a document's words reach, ``block`` and what ``piece(first word, words)`` makes."""
    end = F.col("start") + F.col("size")
    blocks = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words)))

    def cut(block: Column) -> Column:
        first = F.greatest(block * block_words, F.col("start"))
        return F.struct(block.alias("block"), *piece(first, F.least((block + 1) * block_words, end) - first))

    return F.explode(F.transform(blocks, cut))


def mixed_blocks(docs: DataFrame, block_words: int = 256, shard_blocks: int = 4096, seed: int = 1, **targets) -> DataFrame:
    """The mixture: ``shard``, ``source``, ``slot``, and the block's ``doc_ids`` and ``text``.

    A text keeps its white space, and ``DOCUMENT_END`` follows each document that ends in the block.
    ``doc_ids`` names the documents in the block, in order, one for each piece of a document.
    Write it partitioned or sorted by ``shard`` to get the output shards. Null and empty texts add
    nothing, rows without a source form a source of their own, and repeated rows count each time.
    """
    laid = lay_out(docs.select("doc_id", "text", "source"), **targets)
    # Each word with the white space after it, the first one also with what stands before it.
    words = F.regexp_extract_all("text", F.lit(r"(?:\A[ \t-\r]++)?[^ \t-\r]++[ \t-\r]*+"), F.lit(0))
    laid = laid.withColumn("words", words).drop("text")

    def piece(first: Column, n: Column) -> tuple[Column, ...]:
        text = F.array_join(F.slice("words", (first - F.col("start") + 1).cast("int"), n.cast("int")), "")
        ends = first + n == F.col("start") + F.col("size")
        return (first.alias("first"), F.col("doc_id").alias("doc_id"),
                F.concat(text, F.when(ends, DOCUMENT_END).otherwise("")).alias("text"))

    blocks = (laid.select("source", _pieces(block_words, piece).alias("p")).groupBy("source", "p.block")
              .agg(F.array_sort(F.collect_list(F.struct("p.first", "p.doc_id", "p.text"))).alias("pieces"))
              .select(F.col("source").alias("name"), F.col("block").alias("number"),
                      F.col("pieces.doc_id").alias("doc_ids"), F.array_join("pieces.text", "").alias("text")))
    sources = laid.select("source", "source_size", "target").distinct()
    slots = draw_slots(sources, block_words, shard_blocks, seed)
    return (slots.join(blocks, F.col("source").eqNullSafe(F.col("name")) & (F.col("block") == F.col("number")))
            .select("shard", "source", "slot", "doc_ids", "text"))


def words_taken(docs: DataFrame, block_words: int = 256, shard_blocks: int = 4096, seed: int = 1, **targets) -> DataFrame:
    """Per row of ``docs``, the words that ``mixed_blocks`` takes from it, repeats counted.

    Columns ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``.
    """
    laid = written_table(lay_out(docs.select("doc_id", "text", "source"), **targets).drop("text"), "mixture-layout")
    sources = laid.select("source", "source_size", "target").distinct()
    times = draw_slots(sources, block_words, shard_blocks, seed).groupBy("source", "block").agg(F.count("*").alias("times"))
    pieces = laid.select("doc_id", "source", "start", _pieces(block_words, lambda first, n: (n.alias("n"),)).alias("p"))
    taken = (pieces.select("doc_id", "start", F.col("source").alias("name"), "p.*")
             .join(times.withColumnRenamed("block", "number"),
                   F.col("source").eqNullSafe(F.col("name")) & (F.col("block") == F.col("number")))
             .groupBy("source", "start").agg(F.sum(F.col("n") * F.col("times")).alias("taken"))
             .select(F.col("source").alias("name"), F.col("start").alias("begin"), "taken"))
    # Only texts without words share their start with another text.
    same = F.col("source").eqNullSafe(F.col("name")) & (F.col("start") == F.col("begin")) & (F.col("size") > 0)
    return (laid.join(taken, same, "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mixture takes of every document."""
    return words_taken(read(spark, sf_dir, "documents"))
