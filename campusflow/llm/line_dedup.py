"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

Documents arrive in batches, the newest (largest ids) first. The runs hold the lines that an
earlier batch has claimed; each batch is anti-joined with them, keeps what no run holds, and
adds that as a run of its own. Full levels are merged into one run of the next level.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.common import WHITE_SPACE, join_counted, lower_ascii, packed, read, unpacked
from campusflow.session import new_work_dir, written_table

KEY = ["hash1", "hash2"]


class LineRuns:
    """Line hashes with the document that claimed each, in sorted runs.

    Runs are bucketed by hash, so a batch is shuffled once and joined with all runs in place.
    At most ``fan_in`` - 1 runs stand on a level.
    """

    def __init__(self, spark: SparkSession, fan_in: int = 3):
        self.spark, self.fan_in = spark, fan_in
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def tables(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def _write(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.write.format("parquet").bucketBy(self.buckets, *KEY).sortBy(*KEY)
         .option("path", new_work_dir(self.spark, "line-run")).saveAsTable(name))
        return name

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The lines whose hash is in no run."""
        for name in self.tables():
            lines = lines.join(self.spark.table(name), KEY, "left_anti")
        return lines

    def add(self, lines: DataFrame) -> None:
        """Add a run; merge each level that is full into a run of the next."""
        fresh = self._write(lines)
        for level in range(len(self.levels) + 1):
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(fresh)
            if len(self.levels[level]) < self.fan_in:
                return
            merged = self.rows(self.levels[level])
            fresh = self._write(merged.repartition(self.buckets, *KEY))
            self._forget(self.levels[level])
            self.levels[level] = []

    def rows(self, names: list[str]) -> DataFrame:
        found = self.spark.table(names[0])
        for name in names[1:]:
            found = found.unionByName(self.spark.table(name))
        return found

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> None:
        self._forget(self.tables())
        self.levels = []


def shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Each place (doc_id, version, at, hash1, hash2) of a line that at least ``min_docs`` documents hold.

    ``version`` is the hash of the row's text, as rows of one document may differ in text.
    Lines are compared without white space at their ends and without regard to the case of A-Z.
    """
    key = lower_ascii(F.btrim("line", F.lit(WHITE_SPACE)))
    lines = (docs.where("doc_id is not null")
             .select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .select("doc_id", "version", "at", key.alias("key")).where(F.length("key") >= min_chars)
             .select("doc_id", "version", "at", F.xxhash64("key").alias("hash1"), F.xxhash64(F.lit(1), "key").alias("hash2")))
    lines = written_table(lines, "lines")
    counts = lines.groupBy("doc_id", *KEY).agg(F.count("*").alias("n")).groupBy(*KEY).agg(
        F.count("*").alias("n_docs"), F.sum("n").alias("n_places"))
    often = written_table(counts.where(F.col("n_docs") >= min_docs).drop("n_docs"), "shared-lines")
    return written_table(join_counted(lines, often, KEY, "n_places").drop("n_places"), "shared-places")


def repeated_places(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 6) -> DataFrame:
    """Per document and ``version`` of its text, the sorted positions ``dropped`` of the lines it loses."""
    places = shared_lines(docs, min_chars, min_docs)
    cuts = places.approxQuantile("doc_id", [k / batches for k in range(1, batches)], 0.01)
    bounds = [None, *sorted(set(cuts), reverse=True), None]
    runs = LineRuns(docs.sparkSession)
    for above, low in zip(bounds, bounds[1:]):
        batch = places if above is None else places.where(F.col("doc_id") < above)
        batch = batch if low is None else batch.where(F.col("doc_id") >= low)
        runs.add(runs.unseen(batch.groupBy(*KEY).agg(F.max("doc_id").alias("doc_id"))))
    lost = (places.join(runs.rows(runs.tables()), [*KEY, "doc_id"], "left_anti")
            .groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("at")).alias("dropped")))
    lost = written_table(lost, "dropped-lines")
    runs.close()
    return lost


def deduplicate_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 6) -> DataFrame:
    """The packed documents with ``lines`` (those that stay), ``n_lines`` (before) and ``n_dropped``.

    A line of at least ``min_chars`` characters that ``min_docs`` documents hold stays only in the
    one with the largest id, there at every place. A null or empty text is one empty line. A
    document without an id keeps all its lines and is not counted; rows that share an id are taken
    as one document, and each loses its own lines.
    """
    lost = repeated_places(docs, min_chars, min_docs, batches)
    # Merged at every size: a broadcast of the lost lines would not last as the corpus grows.
    joined = (packed(docs).withColumn("version", F.xxhash64("text")).join(lost.hint("merge"), ["doc_id", "version"], "left")
              .withColumn("lines", F.split(F.coalesce("text", F.lit("")), "\n"))
              .withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>"))))
    # What lies between two dropped lines stays.
    after = F.concat(F.array(F.lit(-1)), "dropped")
    before = F.concat("dropped", F.array(F.size("lines")))
    kept = F.flatten(F.zip_with(after, before, lambda a, b: F.slice(F.col("lines"), a + 2, b - a - 1)))
    return (joined.withColumns({"n_lines": F.size("lines").cast("bigint"), "n_dropped": F.size("dropped").cast("bigint"),
                                "lines": F.when(F.size("dropped") == 0, F.col("lines")).otherwise(kept)})
            .drop("dropped", "version"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with the lines that stay; texts that lose none are unchanged."""
    changed = F.col("n_dropped") > 0
    done = deduplicate_lines(docs).withColumn("text", F.when(changed, F.array_join("lines", "\n")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        n_chars = F.when(changed, F.length("text").cast("bigint")).otherwise(F.col("rest.n_chars"))
        done = done.withColumn("rest", F.col("rest").withField("n_chars", n_chars))
    return unpacked(done, docs.columns)


def kept_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many lines it had and lost, and a digest of what is left."""
    return (deduplicate_lines(read(spark, sf_dir, "documents").select("doc_id", "text"))
            .select("doc_id", "n_lines", "n_dropped",
                    F.sha2(F.array_join("lines", "\n").cast("binary"), 256).alias("kept_sha256")))
