"""Quality rules learned as a decision list over text statistics.

Sequential covering: one rule at a time grows by the threshold that gains most, is pruned on
rows held back from growing, and takes the rows it covers out of the sample. The list becomes
one Spark ``CASE WHEN``, so judging a corpus needs no Python on the executors.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.common import WHITE_SPACE, let, read, words_of
from campusflow.session import written_table

# One condition of a rule: (statistic, is an upper bound, threshold).
Condition = tuple[str, bool, float]

# Statistics the rules may test, as shares, so that they mean the same for every length.
SHARES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "mark_share": ("n_marks", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "line_words": ("n_words", "n_lines"),
}


def repeated_words(words: Column, window: int = 5) -> Column:
    """How many words lie in a window of ``window`` words that occurs twice or more in the text."""
    hashes = F.when(F.size(words) >= window, F.transform(
        F.sequence(F.lit(0), F.size(words) - window),
        lambda i: F.xxhash64(*[words[i + k] for k in range(window)]))).otherwise(F.array().cast("array<bigint>"))

    def covered(found: Column) -> Column:
        # Equal windows stand side by side once sorted; each repeated one covers the words from its start on.
        at = lambda i: F.get(found, i)["hash"]
        starts = F.array_sort(F.transform(
            F.filter(found, lambda x, i: F.coalesce(x["hash"] == at(i - 1), F.lit(False))
                     | F.coalesce(x["hash"] == at(i + 1), F.lit(False))), lambda x: x["at"]))
        first = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        step = lambda acc, start: F.struct((start + window).alias("end"),
                                           (acc["n"] + start + window - F.greatest(acc["end"], start)).alias("n"))
        return F.aggregate(starts, first, step, lambda acc: acc["n"])

    def count(found: Column) -> Column:
        pairs = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(let(pairs, covered))

    return let(hashes, count).cast("bigint")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts per document: ``doc_id`` and the statistics; a null text counts as an empty one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("bigint")
    spaces = F.regexp_count(text, F.lit(r"[ \t-\r]"))
    line_counts = let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("once")))
    word_counts = let(words_of(F.col("text")),
                      lambda x: F.struct(F.size(x).alias("all"), repeated_words(x).alias("repeated")))
    return (docs.select("doc_id", word_counts.alias("w"), line_counts.alias("l"),
                        (F.length(text) - spaces).cast("bigint").alias("word_chars"),
                        count(r"[#*$%&|<>]").alias("n_symbols"), count("[A-Z]").alias("n_upper"),
                        count("[0-9]").alias("n_digits"), count("[!?]").alias("n_marks"))
            .select("doc_id", F.col("w.all").cast("bigint").alias("n_words"), "word_chars", "n_symbols",
                    (F.col("l.all") - F.col("l.once")).cast("bigint").alias("n_dup_lines"),
                    F.col("w.repeated").alias("n_repeat_words"), F.col("l.all").cast("bigint").alias("n_lines"),
                    "n_upper", "n_digits", "n_marks"))


def share(name: str) -> Column:
    part, whole = SHARES[name]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _covers(values: dict[str, np.ndarray], rule: list[Condition], rows: np.ndarray) -> np.ndarray:
    for name, upper, bound in rule:
        rows = rows[values[name][rows] <= bound] if upper else rows[values[name][rows] > bound]
    return rows


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray, cuts: int, longest: int) -> list[Condition]:
    """Add the condition with the largest information gain until only bad rows are covered."""
    rule: list[Condition] = []
    while len(rule) < longest and len(rows) and not bad[rows].all():
        before = math.log2(max(bad[rows].mean(), 1e-9))
        best, gain = None, 1e-6
        for name, column in values.items():
            order = rows[np.argsort(column[rows], kind="stable")]
            sorted_values, hits = column[order], np.cumsum(bad[order])
            for bound in np.unique(np.quantile(sorted_values, np.linspace(0, 1, cuts + 2)[1:-1], method="lower")):
                k = np.searchsorted(sorted_values, bound, side="right")
                for upper, n, p in ((True, k, hits[k - 1]), (False, len(rows) - k, hits[-1] - hits[k - 1])):
                    if p and (new := p * (math.log2(p / n) - before)) > gain:
                        best, gain = (name, upper, float(bound)), new
        if best is None:
            break
        rule.append(best)
        rows = _covers(values, [best], rows)
    return rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.97, most_rules: int = 12,
                cuts: int = 64, longest: int = 4, seed: int = 7) -> list[list[Condition]]:
    """Rules in order, each a conjunction that marks bad rows.

    A third of the rows is held back: a grown rule loses its last conditions as long as that
    serves those rows better, and learning ends with the first rule of less than ``precision`` there.
    """
    order = np.random.default_rng(seed).permutation(len(bad))
    grow, prune = order[len(bad) // 3:], order[: len(bad) // 3]
    rules: list[list[Condition]] = []
    while len(rules) < most_rules and bad[grow].any():
        rule = _grow(values, bad, grow, cuts, longest)
        if not rule:
            break
        worth = lambda r: (2 * bad[c].sum() - len(c)) / len(c) if len(c := _covers(values, r, prune)) else -1.0
        rule = max((rule[: k + 1] for k in range(len(rule))), key=lambda r: (worth(r), -len(r)))
        held = _covers(values, rule, prune)
        if not len(held) or bad[held].mean() < precision:
            break
        rules.append(rule)
        grow = np.setdiff1d(grow, _covers(values, rule, grow))
        prune = np.setdiff1d(prune, held)
    return rules


def fit_quality_rules(statistics: DataFrame, labels: DataFrame, fit_rows: int = 20_000, **options) -> list[list[Condition]]:
    """Learn the decision list from documents labelled with ``quality`` 0 or 1.

    At most ``fit_rows`` labelled documents are used, those with the smallest hash of their id,
    so that a rerun takes the same ones. Rows without a label or an id are not used. With no bad
    or no good example, there are no rules.
    """
    sample = (labels.where("quality is not null").select("doc_id", "quality").join(statistics, "doc_id")
              .select("quality", F.xxhash64("doc_id").alias("turn"), "doc_id", *[share(x).alias(x) for x in SHARES])
              .orderBy("turn", "doc_id", "quality").limit(fit_rows).collect())
    bad = np.array([r.quality == 0 for r in sample], dtype=bool)
    if not len(bad) or bad.all():
        return []
    return learn_rules({x: np.array([r[x] for r in sample], dtype=float) for x in SHARES}, bad, **options)


def rejected(rules: list[list[Condition]]) -> Column:
    """The decision list as one ordered conditional: true where a rule applies."""
    verdict = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        test = F.lit(True)
        for name, upper, bound in rule:
            test = test & (share(name) <= bound if upper else share(name) > bound)
        verdict = verdict.when(test, F.lit(True))
    return verdict.otherwise(F.lit(False))


def judge_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000) -> DataFrame:
    """Statistics and verdict per document.

    ``base_failed`` marks texts of fewer than 10 words and those with over 20 % of their words in
    repeated 5-word windows; ``kept`` is false for them, else what the learned list says. Null and
    empty texts fail. Every input row gives a row, repeated ones included.
    """
    statistics = written_table(text_statistics(docs), "text-statistics")
    rules = fit_quality_rules(statistics, labels, fit_rows)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return statistics.withColumns({"base_failed": failed, "kept": ~failed & ~rejected(rules)})


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass; a document without an id stays, since no verdict can name it."""
    judged = judge_quality(docs, labels)
    return docs.join(judged.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document by rules learned from the labelled ones."""
    return (judge_quality(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept"))
