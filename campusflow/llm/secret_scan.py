"""Secrets in texts: long tokens, sifted by a random forest that learned from labelled findings."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.session import written_table

# What may be a secret: a run of at least 16 characters of keys and encodings.
CANDIDATE = r"(?<![A-Za-z0-9_+/=.-])[A-Za-z0-9_+/=.-]{16,}+"
# A name that is given a value without blanks, as in settings and addresses of pages.
NAMED = r"^([A-Za-z_][A-Za-z0-9_.-]*=)([^=].*)$"
# Words near a secret, and near tokens that only look like one.
SECRET_WORDS = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|credential|auth|bearer|private)"
PUBLIC_WORDS = r"(?i)(sha|md5|checksum|digest|commit|revision|uuid|etag|build|version|integrity|example|hash)"
FEATURES = ["length", "changes", "digits", "upper", "hex", "distinct", "dictionary", "path", "secret_word", "public_word",
            "assigned"]


def named_apart(before: Column, token: Column) -> list[Column]:
    """A finding as ``before`` and ``token``, where a name and ``=`` within the token belong to what stands before it."""
    return [F.concat(before, F.regexp_extract(token, NAMED, 1)).alias("before"),
            F.regexp_replace(F.when(token.rlike(NAMED), F.regexp_extract(token, NAMED, 2)).otherwise(token), r"^[=.]+|[.]+$", "").alias("token")]


def candidates(docs: DataFrame, near: int = 40) -> DataFrame:
    """Each candidate of a text with its 1-based ``place`` and the ``before`` text of up to ``near`` characters on its line."""
    # What lies between the candidates is only cut to length where there is one.
    found = F.arrays_zip(F.split("text", CANDIDATE).alias("before"), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("token"))
    rows = (docs.where(F.col("text").rlike(CANDIDATE)).select("doc_id", F.posexplode(found).alias("place", "c"))
            .where("c.token is not null"))
    before = F.regexp_extract(F.right("c.before", F.lit(near)), r"[^\n]*\z", 0)
    return (rows.select("doc_id", (F.col("place") + 1).alias("place"), *named_apart(before, F.col("c.token")))
            .where(F.length("token") >= 16))


def parts_of(text: Column) -> Column:
    """The stretches of at least three letters in a text, also where only capitals tell them apart, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[A-Z]?[a-z]{2,}+|[A-Z]{3,}+"), F.lit(0)), F.lower)


def word_list(docs: DataFrame, least: int = 5) -> DataFrame:
    """(``part``): the words of three and more letters a-z that stand at least ``least`` times in all texts."""
    return (docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("part")).where(F.length("part") >= 3)
            .groupBy("part").count().where(F.col("count") >= least).select("part"))


def with_coverage(found: DataFrame, words: DataFrame) -> DataFrame:
    """``found`` with ``dictionary``, the share of each token that is made of words of the list."""
    parts = found.select("token").distinct().select("token", F.explode(parts_of(F.col("token"))).alias("part"))
    known = parts.join(words, "part").groupBy("token").agg(F.sum(F.length("part")).alias("letters"))
    return (found.join(known, "token", "left")
            .withColumn("dictionary", F.coalesce("letters", F.lit(0)) / F.greatest(F.length("token"), F.lit(1))).drop("letters"))


def with_features(found: DataFrame, words: DataFrame) -> DataFrame:
    """The statistics that the forest reads, as columns and as the vector ``features``."""
    token, size = F.col("token"), F.greatest(F.length("token"), F.lit(1))
    part = lambda pattern: F.regexp_count(token, F.lit(pattern)) / size
    flag = lambda column: F.coalesce(column, F.lit(False)).cast("double")
    columns: dict[str, Column] = {
        "length": F.length(token).cast("double"),
        "changes": part(r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])"),
        "digits": part("[0-9]"), "upper": part("[A-Z]"), "hex": part("[0-9a-f]"),
        "distinct": F.size(F.array_distinct(F.split(token, ""))) / size,
        "path": part(r"[/.]"),
        "secret_word": flag(F.col("before").rlike(SECRET_WORDS)), "public_word": flag(F.col("before").rlike(PUBLIC_WORDS)),
        "assigned": flag(F.col("before").rlike("[:=]\\s*[\"']?$"))}
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_coverage(found, words).withColumns(columns))


def sampled(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """At most ``most`` rows, those whose ``keys`` have the smallest hashes.

    Only rows under a threshold are put in order, about twice as many as are wanted.
    """
    share = min(1.0, 2 * most / max(rows.count(), 1))
    order = F.xxhash64(*keys)
    under = rows if share == 1 else rows.where(order < int(-2**63 + share * 2**64))
    return under.orderBy(order, *keys).limit(most)


def train_filter(labelled: DataFrame, words: DataFrame, fit_rows: int = 20_000, trees: int = 40,
                 seed: int = 3) -> RandomForestClassificationModel | None:
    """Fit the forest on findings ``token``, ``before`` and ``is_secret``; at most ``fit_rows`` of them, by their hash.

    Without any there is no forest.
    """
    labelled = labelled.where("token is not null and is_secret is not null").select(
        *named_apart(F.coalesce("before", F.lit("")), F.col("token")), F.col("is_secret").cast("double").alias("label"))
    rows = written_table(with_features(sampled(labelled, ["token", "before"], fit_rows), words).select("features", "label"), "secret-findings")
    return None if rows.isEmpty() else RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed).fit(rows)


def scan_secrets(docs: DataFrame, labelled: DataFrame, fit_rows: int = 20_000) -> DataFrame:
    """One row per candidate: ``doc_id``, ``place`` among the text's candidates, ``token``, ``score`` and ``is_secret``.

    The dictionary that tells names from random tokens is counted from the texts. Texts without candidates,
    null ones and empty tables included, give no row; repeated rows give theirs again. Findings that the
    forest takes for false stay, with ``is_secret`` false, so that they can be reviewed. Without labelled
    findings, ``score`` and ``is_secret`` are null.
    """
    docs = docs.select("doc_id", "text")
    words = written_table(word_list(docs), "secret-words")
    found = written_table(candidates(docs), "secret-candidates")
    forest = train_filter(labelled, words, fit_rows)
    if forest is None:
        return found.select("doc_id", "place", "token", F.lit(None).cast("double").alias("score"), F.lit(None).cast("boolean").alias("is_secret"))
    judged = forest.transform(with_features(found, words))
    return judged.select("doc_id", "place", "token", vector_to_array("probability")[1].alias("score"),
                         (F.col("prediction") == 1).alias("is_secret"))
