"""Jobs over the site's texts: page audits, plagiarism, the question bank and generated text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.operators.filters import filter_keywords, filter_visible
from campusflow.operators.html import TEXT, html_nodes
from campusflow.operators.joins import latest_row
from campusflow.operators.ordered import top_k
from campusflow.plans.content import luminance
from campusflow.plans.membership import nfc
from campusflow.session import written_table
from campusflow.sources.tables import load

# Titles that say nothing about an object.
EMPTY_TITLES = ["", "nbsp", "object", "an object", "spacer", "image", "img", "photo"]


def of_kind(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    return load(spark, base_dir, "texts").where(F.col("kind") == kind)


def stripped(text: Column) -> Column:
    """Without Unicode white space at both ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


# ---------------------------------------------------------------- page accessibility

def page_accessibility_of(pages: DataFrame) -> DataFrame:
    """Failing elements of pages (``textid``, ``body``), one row per element and check.

    Everything a check needs from elsewhere in the page (its maps, and which elements hold
    text) comes from one window over the page's nodes, so pages are parsed and shuffled once.
    """
    nodes = html_nodes(pages.where(F.col("body").isNotNull()), "textid", "body")
    attr = lambda name: F.col("attrs")[name]
    blank = lambda text: stripped(F.coalesce(text, F.lit(""))) == ""
    is_text = F.col("tag") == TEXT
    holders = lambda condition: F.array_distinct(F.flatten(F.collect_list(F.when(condition, F.col("ancestors"))).over(page)))
    page = Window.partitionBy("item_id")
    wanted = F.col("tag").isin("img", "map", "a", "area", "legend", "object", "body", "input")
    in_wanted = is_text & F.arrays_overlap("ancestor_tags", F.array(F.lit("a"), F.lit("legend")))
    nodes = (nodes.where(wanted | in_wanted)
             .withColumns({
                 "maps": F.flatten(F.collect_list(F.when(F.col("tag") == "map", F.array_compact(
                     F.array(attr("id"), attr("name"))))).over(page)),
                 "with_text": holders(is_text),
                 "with_words": holders(is_text & ~blank(F.col("text"))),
                 "element": F.row_number().over(Window.partitionBy("item_id", "tag").orderBy("node_id"))})
             .where(wanted))
    tag = lambda name: F.col("tag") == name
    title = F.lower(stripped(attr("title")))
    fore, back = F.lower(attr("text")), F.lower(attr("bgcolor"))
    light, dark = F.greatest(luminance(fore), luminance(back)), F.least(luminance(fore), luminance(back))
    colours = fore.rlike(r"^#[0-9a-f]{6}\z") & back.rlike(r"^#[0-9a-f]{6}\z")
    checks = {
        "usemap_unknown": tag("img") & attr("usemap").isNotNull()
        & ~F.exists("maps", lambda name: F.concat(F.lit("#"), name) == attr("usemap")),
        "linked_image_blank": tag("img") & (F.try_element_at("ancestor_tags", F.lit(-1)) == "a") & blank(attr("alt"))
        & ~F.array_contains("with_text", F.col("parent_id")),
        "area_alt_missing": tag("area") & attr("alt").isNull(),
        "legend_blank": tag("legend") & ~F.array_contains("with_words", F.col("node_id")),
        "object_title_invalid": tag("object") & title.isin(EMPTY_TITLES),
        "body_contrast": tag("body") & colours & ((light + 0.05) / (dark + 0.05) < 5),
        "tabindex_missing": tag("input") & (F.lower(attr("type")) == "text")
        & ~F.coalesce(attr("tabindex").rlike(r"^\s*[+-]?\d+\s*$"), F.lit(False)),
    }
    failed = F.array_compact(F.array(*[F.when(condition, name) for name, condition in checks.items()]))
    return nodes.select(F.col("item_id").alias("textid"), F.explode(failed).alias("check"), "element")


def page_accessibility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Image maps, linked images, legends, object titles, page colours and form fields that exclude some readers."""
    return page_accessibility_of(of_kind(spark, base_dir, "page").select("textid", "body"))


# ---------------------------------------------------------------- plagiarism

def _rare_pairs(held: DataFrame, frequent: DataFrame) -> DataFrame:
    """(``textid``, ``other``, ``n``): how many of the passages that few texts hold two users' texts share."""
    shared = (held.join(frequent, ["cmid", "passage"], "left_anti")
              .groupBy("cmid", "passage").agg(F.array_sort(F.collect_list(F.struct("textid", "userid"))).alias("texts"))
              .where(F.size("texts") > 1).groupBy("texts").agg(F.count("*").alias("n")))
    return (shared.select("texts", "n", F.explode("texts").alias("a")).select("a", "n", F.explode("texts").alias("b"))
            .where("a.userid <> b.userid")
            .groupBy(F.col("a.textid").alias("textid"), F.col("b.textid").alias("other")).agg(F.sum("n").alias("n")))


def _best_by_frequent(quoting: DataFrame) -> DataFrame:
    """(``textid``, ``best``): for each text, the other user's text that shares most frequent passages with it.

    Texts with the same frequent passages form a kind, and only kinds are compared. Of a kind, the lowest
    texts of two users are enough: one of them is by somebody else than the author of any text.
    """
    authors = quoting.groupBy("cmid", "kind", "userid").agg(F.min("textid").alias("textid"))
    lowest = top_k(authors, ["cmid", "kind"], [F.asc("textid")], 2).drop("rank")
    marks = quoting.groupBy("cmid", "kind").agg(F.first("frequent").alias("frequent")).select("cmid", "kind", F.explode("frequent").alias("passage"))
    near = (marks.join(marks.withColumnRenamed("kind", "other"), ["cmid", "passage"])
            .groupBy("cmid", "kind", "other").agg(F.count("*").alias("n")))
    others = (near.join(lowest.withColumnRenamed("kind", "other"), ["cmid", "other"])
              .groupBy("cmid", "kind", "userid").agg(F.max(F.struct("n", (-F.col("textid")).alias("other"))).alias("best")))
    best = top_k(others, ["cmid", "kind"], [F.desc("best")], 2).select("cmid", "kind", F.col("userid").alias("author"), "best")
    return quoting.join(best, ["cmid", "kind"]).where("userid <> author").select("textid", "best")


def plagiarism_check_of(texts: DataFrame, size: int = 5, threshold: float = 0.15, often: int = 64) -> DataFrame:
    """Per text, the greatest share of its passages that one text of another user holds too.

    Texts are paired by the passages that at most ``often`` texts of an assignment hold. More frequent ones,
    such as the question that everybody quotes, would pair each text with each: they are counted for
    these pairs, and beyond them compared once for all texts that hold the same ones.
    """
    words = F.array_remove(F.split(F.lower(nfc(F.coalesce("body", F.lit("")))), r"[^\p{L}\p{Nd}]+"), "")
    passages = F.when(F.size("words") >= size, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size("words") - (size - 1)),
        lambda k: F.md5(F.array_join(F.slice("words", k, size), " ").cast("binary")))))
    texts = written_table(texts.select("textid", "cmid", "userid", words.alias("words"))
                          .select("textid", "cmid", "userid", passages.alias("passages")), "passages")
    held = texts.select("cmid", "textid", "userid", F.explode("passages").alias("passage"))
    frequent = written_table(held.groupBy("cmid", "passage").count().where(F.col("count") > often).drop("count"), "frequent-passages")
    quoting = written_table(
        held.join(frequent, ["cmid", "passage"]).groupBy("cmid", "textid", "userid").agg(F.sort_array(F.collect_list("passage")).alias("frequent"))
        .withColumn("kind", F.md5(F.array_join("frequent", "").cast("binary"))), "quoting-texts")

    quoted = quoting.select("textid", "frequent")
    both = F.size(F.array_intersect("frequent", "also"))
    pairs = (_rare_pairs(held, frequent).join(quoted, "textid", "left")
             .join(quoted.toDF("other", "also"), "other", "left")
             .select("textid", F.struct((F.col("n") + F.when(both > 0, both).otherwise(0)).alias("n"), (-F.col("other")).alias("other")).alias("best")))
    best = pairs.unionByName(_best_by_frequent(quoting)).groupBy("textid").agg(F.max("best").alias("best"))
    overlap = F.when(F.col("n_passages") > 0, F.coalesce("best.n", F.lit(0)) / F.col("n_passages"))
    return (texts.select("textid", "cmid", "userid", F.size(F.coalesce("passages", F.array())).alias("n_passages"))
            .join(best, "textid", "left")
            .select("textid", "cmid", "userid", overlap.alias("overlap"), (-F.col("best.other")).alias("matched_textid"),
                    F.coalesce(overlap > threshold, F.lit(False)).alias("flagged")))


def plagiarism_check(spark: SparkSession, base_dir: str, size: int = 5, threshold: float = 0.15) -> DataFrame:
    """Assignment texts scored by the passages they share with a fellow learner's text."""
    return plagiarism_check_of(of_kind(spark, base_dir, "submission"), size, threshold)


PLAGIARISM_CHECK_SQL = r"""
WITH t AS (SELECT textid, cmid, userid, list_filter(regexp_split_to_array(
             lower(nfc_normalize(coalesce(body, ''))), '[^\p{L}\p{Nd}]+'), lambda x: x <> '') w
           FROM texts WHERE kind = 'submission'),
p AS (SELECT DISTINCT textid, cmid, userid, array_to_string(w[i:i+4], ' ') passage
      FROM (SELECT *, unnest(range(1, len(w) - 3)) i FROM t WHERE len(w) >= 5)),
size AS (SELECT textid, count(*) n FROM p GROUP BY textid),
pairs AS (SELECT a.textid, b.textid other, count(*) n FROM p a JOIN p b
          ON a.cmid = b.cmid AND a.passage = b.passage AND a.userid <> b.userid GROUP BY ALL),
best AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY textid ORDER BY n DESC, other) = 1)
SELECT t.textid, cmid, userid, CASE WHEN size.n > 0 THEN coalesce(best.n, 0) / size.n END AS overlap,
       other AS matched_textid, coalesce(coalesce(best.n, 0) / size.n > CAST(0.15 AS DOUBLE), false) AS flagged
FROM t LEFT JOIN size USING (textid) LEFT JOIN best USING (textid)
"""


# ---------------------------------------------------------------- question bank

def question_bank_search_of(versions: DataFrame, tags: list[str] | None = None, keywords: list[str] | None = None,
                            mode: str = "ANY", show_hidden: bool = False) -> DataFrame:
    """Questions whose current version carries all ``tags`` and matches the ``keywords``."""
    current = filter_visible(latest_row(
        versions.select("entryid", "textid", "version", "name", "status", "tags"), ["entryid"], ["version", "textid"]),
        show_hidden)
    own = F.transform("tags", lambda tag: F.lower(stripped(tag)))
    for tag in tags or []:
        current = current.where(F.array_contains(own, F.lower(stripped(F.lit(tag)))))
    return filter_keywords(current, ["name"], keywords, mode).select("entryid", "textid", "version", "name", "status")


def question_bank_search(spark: SparkSession, base_dir: str, tags: tuple[str, ...] = ("exam",),
                         keywords: tuple[str, ...] = (), mode: str = "ANY", show_hidden: bool = False) -> DataFrame:
    """The question bank by tags and name, showing each question's current version."""
    return question_bank_search_of(of_kind(spark, base_dir, "question"), tags, keywords, mode, show_hidden)


QUESTION_BANK_SEARCH_SQL = r"""
SELECT entryid, textid, version, name, status FROM (
  SELECT * FROM texts WHERE kind = 'question'
  QUALIFY row_number() OVER (PARTITION BY entryid ORDER BY version DESC, textid DESC) = 1)
WHERE status <> 'hidden'
  AND list_contains(list_transform(tags, lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))), 'exam')
"""


def version_history_of(versions: DataFrame) -> DataFrame:
    """Versions in order, with the latest and the latest ready one marked.

    A question has as many versions as people edited it, so one task can order them.
    """
    entry = Window.partitionBy("entryid")
    order = F.struct("version", "textid")
    in_order = entry.orderBy("version", "textid")
    return versions.select(
        "textid", "entryid", F.row_number().over(in_order).alias("position"), "status",
        (order == F.max(order).over(entry)).alias("latest"),
        F.coalesce(order == F.max(F.when(F.col("status") == "ready", order)).over(entry), F.lit(False)).alias("latest_ready"),
        F.lead("timemodified").over(in_order).alias("superseded"))


def version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each question's versions in order, marking the latest one and the latest that is ready for use."""
    return version_history_of(of_kind(spark, base_dir, "question"))


VERSION_HISTORY_SQL = """
SELECT textid, entryid, row_number() OVER w AS position, status, lead(textid) OVER w IS NULL AS latest,
       status = 'ready' AND count(*) FILTER (status = 'ready') OVER (
         PARTITION BY entryid ORDER BY version, textid ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) = 0 AS latest_ready,
       lead(timemodified) OVER w AS superseded
FROM texts WHERE kind = 'question' WINDOW w AS (PARTITION BY entryid ORDER BY version, textid)
"""


# ---------------------------------------------------------------- generated text

def token_usage_of(calls: DataFrame) -> DataFrame:
    """Calls, failures, users and tokens per course and calendar month (UTC).

    Users are added up first, so that calls outside any course, which may be most, spread over many tasks.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("timemodified") / 86400).cast("int"))
    tokens = lambda name: F.sum(F.coalesce(name, F.lit(0)))
    by_user = calls.groupBy("courseid", F.trunc(day, "month").alias("month"), "userid").agg(
        F.count("*").alias("calls"), F.count_if(F.col("status") == "failed").alias("failed"),
        tokens("prompttokens").alias("prompt_tokens"), tokens("completiontokens").alias("completion_tokens"))
    total = lambda name: F.sum(name).alias(name)
    return by_user.groupBy("courseid", "month").agg(
        total("calls"), total("failed"), F.count("userid").alias("users"), total("prompt_tokens"),
        total("completion_tokens"))


def token_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usage of text generation per course and month; course 0 stands for calls outside any course."""
    return token_usage_of(of_kind(spark, base_dir, "generated"))


TOKEN_USAGE_SQL = """
SELECT courseid, CAST(date_trunc('month', make_timestamp(timemodified * 1000000)) AS DATE) AS month, count(*) AS calls,
       count(*) FILTER (status = 'failed') AS failed, count(DISTINCT userid) AS users,
       CAST(sum(coalesce(prompttokens, 0)) AS BIGINT) AS prompt_tokens,
       CAST(sum(coalesce(completiontokens, 0)) AS BIGINT) AS completion_tokens
FROM texts WHERE kind = 'generated' GROUP BY ALL
"""
