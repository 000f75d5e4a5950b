"""Tags and glossary terms in the site's texts, by the context that they stand in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.plans.content import posts
from campusflow.plans.membership import nfc
from campusflow.plans.texts import of_kind, stripped
from campusflow.sources.tables import load

SITE = 1  # the course that stands for the site


# ---------------------------------------------------------------- tag clouds by context

def clean_tags(tags: Column) -> Column:
    """Tags in lower case without white space around them, each once and none empty."""
    return F.array_distinct(F.filter(F.transform(tags, lambda t: F.lower(stripped(t))), lambda t: t.isNotNull() & (t != "")))


def context_tags_of(post_df: DataFrame, questions: DataFrame, modules: DataFrame, courses: DataFrame) -> DataFrame:
    """Uses of each tag in each context (``uses``) and in all contexts below it (``uses_below``).

    Tags are counted in their own context first; only these counts, one per context and tag, go up the tree
    of site, categories, courses and activities. Of a question, the latest version counts. What stands in an
    unknown activity or course counts for the site alone, as below it.
    """
    latest = questions.groupBy("entryid").agg(F.max_by(F.struct("cmid", "courseid", "tags"), F.struct("version", "textid")).alias("q"))
    level = F.when(F.col("cmid") != 0, "activity").when(F.col("courseid") != 0, "course").otherwise("site")
    items = (post_df.select(F.lit("activity").alias("level"), F.col("cmid").alias("id"), "tags")
             .unionByName(latest.select("q.*").select(
                 level.alias("level"), F.when(F.col("cmid") != 0, F.col("cmid")).otherwise(F.col("courseid")).alias("id"), "tags")))
    own = items.select("level", "id", F.explode(clean_tags(F.col("tags"))).alias("tag")).groupBy("level", "id", "tag").agg(F.count("*").alias("n"))

    parents = (modules.join(courses, "courseid").select(F.lit("activity").alias("level"), F.col("cmid").alias("id"), "courseid", "category")
               .unionByName(courses.select(F.lit("course").alias("level"), F.col("courseid").alias("id"), "courseid", "category"))
               .withColumn("known", F.lit(True)))
    context = lambda name, key: F.struct(F.lit(name).alias("level"), key.cast("bigint").alias("id"))
    known, here = F.col("known").isNotNull() | (F.col("level") == "site"), F.struct("level", "id")
    above = F.array(F.when(known & (F.col("level") == "activity"), context("course", F.col("courseid"))),
                    F.when(F.col("category") != 0, context("category", F.col("category"))),
                    F.when(F.col("level") != "site", context("site", F.lit(0))))
    places = F.array(F.struct(F.when(known, here).alias("at"), F.lit(True).alias("own")))
    below = F.transform(above, lambda c: F.struct(c.alias("at"), F.lit(False).alias("own")))
    return (own.join(parents, ["level", "id"], "left")
            .select("tag", "n", F.inline(F.concat(places, below))).where("at is not null")
            .groupBy("at.level", "at.id", "tag")
            .agg(F.sum(F.when(F.col("own"), F.col("n")).otherwise(0)).alias("uses"),
                 F.sum(F.when(F.col("own"), 0).otherwise(F.col("n"))).alias("uses_below")))


def context_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag clouds for the site and every category, course and activity, with and without what is below."""
    return context_tags_of(posts(spark, base_dir, ["cmid", "tags"]), of_kind(spark, base_dir, "question"),
                           load(spark, base_dir, "course_modules", ["cmid", "courseid"]),
                           load(spark, base_dir, "courses", ["courseid", "category"]))


CONTEXT_TAGS_SQL = r"""
WITH q AS (SELECT entryid, unnest(arg_max({'cmid': cmid, 'courseid': courseid, 'tags': tags}, version * 1000000000000 + textid))
           FROM texts WHERE kind = 'question' GROUP BY entryid),
i AS (SELECT row_number() OVER () AS item, * FROM (
        SELECT cmid, 0 AS courseid, tags FROM forum_posts UNION ALL SELECT cmid, courseid, tags FROM q)),
t AS (SELECT DISTINCT item, cmid, courseid, lower(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS tag FROM i, unnest(tags) u(tag)),
p AS (SELECT t.*, m.cmid AS a, c.courseid AS c, nullif(c.category, 0) AS k
      FROM t LEFT JOIN course_modules m ON m.cmid = t.cmid AND t.cmid <> 0
      LEFT JOIN courses c ON c.courseid = CASE WHEN t.cmid <> 0 THEN m.courseid ELSE t.courseid END
      WHERE tag <> ''),
r AS (SELECT 'activity' AS level, a AS id, tag, 1 AS own FROM p WHERE a IS NOT NULL AND c IS NOT NULL
      UNION ALL SELECT 'course', c, tag, CAST(cmid = 0 AS INTEGER) FROM p WHERE c IS NOT NULL
      UNION ALL SELECT 'category', k, tag, 0 FROM p WHERE k IS NOT NULL
      UNION ALL SELECT 'site', 0, tag, CAST(cmid = 0 AND courseid = 0 AS INTEGER) FROM p)
SELECT level, id, tag, sum(own) AS uses, sum(1 - own) AS uses_below FROM r GROUP BY ALL
"""


# ---------------------------------------------------------------- glossary

# Comments, scripts and styles with their content, and tags.
_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\z)|<(?=[a-z/!?])[^>]*>"
_WORD = r"[\p{L}\p{N}]"


def comparable(text: Column) -> Column:
    """Composed characters in lower case."""
    return F.lower(nfc(text))


def first_part(text: Column) -> Column:
    """The letters and digits with which a text begins, or its first character if it is neither."""
    return F.regexp_extract(text, rf"(?s)^({_WORD}+|.)", 1)


def glossary_entries(modules: DataFrame) -> DataFrame:
    """(entryid, courseid, alias): the words of each visible activity's concept, its name after the first colon."""
    concept = F.regexp_replace("name", r"(?s)^[^:]*:", "")
    words = F.array_distinct(F.array_remove(F.split(comparable(concept), r"(?U)\s+"), ""))
    return modules.where("visible").select(F.col("cmid").alias("entryid"), "courseid", F.explode(words).alias("alias"))


def glossary_links_of(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Places in ``texts`` (area, item, courseid, body) where an entry of the same course or the site is mentioned.

    Each word of a concept is an alias, so a mention of the whole concept begins with an alias and counts by
    it. Places where an alias can begin are joined with the aliases by their first part: the work grows with
    the mentions, not with texts times terms. Equal words of a text are joined once, with their number.
    """
    longest = entries.agg(F.max(F.length("alias"))).first()[0] or 0
    body = comparable(F.regexp_replace(F.coalesce("body", F.lit("")), _MARKUP, " "))
    # One character more than any alias shows whether a letter follows.
    places = F.regexp_extract_all(body, F.lit(rf"(?U)(?<!{_WORD})(?=(\S{{1,{longest + 1}}}))"), 1)
    words = (texts.select("area", "item", "courseid", F.explode(places).alias("word"))
             .groupBy("area", "item", "courseid", "word").agg(F.count("*").alias("n"))
             .select("area", "item", "word", "n", first_part(F.col("word")).alias("part"),
                     F.explode(F.array_distinct(F.array(F.col("courseid"), F.lit(SITE).cast("bigint")))).alias("courseid")))
    ends = ~F.substring(F.col("word"), F.length("alias") + 1, F.lit(1)).rlike(_WORD)
    return (words.join(entries.withColumn("part", first_part(F.col("alias"))), ["courseid", "part"])
            .where(F.startswith("word", "alias") & ends)
            .groupBy("area", "item", "entryid", "word").agg(F.max("n").alias("n"))
            .groupBy("area", "item", "entryid").agg(F.sum("n").alias("mentions")))


def glossary_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions of glossary entries in forum posts and course pages, to be linked."""
    messages = posts(spark, base_dir, ["id", "courseid", "message"]).select(
        F.lit("post").alias("area"), F.col("id").alias("item"), "courseid", F.col("message").alias("body"))
    pages = of_kind(spark, base_dir, "page").select(F.lit("page").alias("area"), F.col("textid").alias("item"), "courseid", "body")
    return glossary_links_of(messages.unionByName(pages), glossary_entries(load(spark, base_dir, "course_modules")))
