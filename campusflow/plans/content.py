"""Content audits and text jobs over forum posts.

The accessibility checks run on the node table (``operators.html``), each as a filter,
join or aggregate; findings are (postid, check, ...) rows. Text jobs — plain text,
links, e-mail masking, tags, spam terms, search — are native regular expressions and
array functions, so they stay in the JVM. Only the language selection, which needs a
per-match choice, uses a vectorised pandas UDF.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.operators.html import TEXT, html_nodes
from campusflow.operators.ordered import group_scan
from campusflow.session import new_work_dir
from campusflow.sources.tables import load

DEPRECATED_TAGS = ["b", "basefont", "blink", "marquee", "strike", "i"]
HEADINGS = ["h1", "h2", "h3", "h4", "h5", "h6"]
SITE_HOST = "lms.northvale.test"
BLOCKED = ["spamhub"]
SPAM_TERMS = ["quickloan", "freecoins", "zorbax pills", "casino-bonus", "cheap essays"]
MASK = "[email hidden]"


def posts(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return load(spark, base_dir, "forum_posts", columns)


def post_nodes(post_df: DataFrame) -> DataFrame:
    """Node table of every post message (item_id is the post id)."""
    return html_nodes(post_df.select("id", "message"), "id", "message")


def html_node_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every forum post's HTML as a node table of elements and text nodes with parent links."""
    return post_nodes(posts(spark, base_dir, ["id", "message"])).withColumnRenamed("item_id", "postid")


def _ordinal(nodes: DataFrame, name: str) -> DataFrame:
    """Number the given nodes per post in document order (a post is one bounded document)."""
    return nodes.withColumn(name, F.row_number().over(Window.partitionBy("item_id").orderBy("node_id")))


def audit_deprecated_tags_of(nodes: DataFrame) -> DataFrame:
    """Start tags of b, basefont, blink, marquee, strike and i; an icon i (fa- class, aria-hidden) is exempt."""
    cls = F.coalesce(nodes.attrs["class"], F.lit(""))
    icon = (nodes.tag == "i") & cls.contains("fa-") & (F.coalesce(nodes.attrs["aria-hidden"], F.lit("")) == "true")
    return (nodes.where(F.col("tag").isin(DEPRECATED_TAGS) & ~icon)
            .groupBy(F.col("item_id").alias("postid"), "tag").agg(F.count(F.lit(1)).alias("count")))


def audit_deprecated_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bold, italic, strike, blink, marquee and basefont elements in forum posts."""
    return audit_deprecated_tags_of(html_node_table_raw(spark, base_dir))


def written_nodes(post_df: DataFrame) -> DataFrame:
    """Parse the posts once and write the node table to the shared work folder.

    Every audit reads the node table several times (self-joins, windows, unions); reading
    the written Parquet table keeps the Python parser to a single pass over the messages.
    """
    spark = post_df.sparkSession
    path = f"{new_work_dir(spark, 'html-nodes')}/nodes"
    post_nodes(post_df).write.parquet(path)
    return spark.read.parquet(path)


def html_node_table_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return written_nodes(posts(spark, base_dir, ["id", "message"]))


FILE_NAME_ALT = r"(.jpg|.png|.gif|.jpeg|.JPG|.PNG|.GIF|.JPEG$)"


def audit_images_of(nodes: DataFrame) -> DataFrame:
    """Image checks per img in document order; a descriptive alt raises nothing."""
    imgs = _ordinal(nodes.where(F.col("tag") == "img"), "image_index")
    alt, src, role = F.col("attrs")["alt"], F.col("attrs")["src"], F.col("attrs")["role"]
    checks = F.array(
        F.when(alt.isNull() & (F.coalesce(role, F.lit("")) != "presentation"), F.lit("alt_missing")),
        F.when((alt == "") | (alt == " "), F.lit("alt_blank")),
        F.when(alt == src, F.lit("alt_is_src")),
        F.when(alt.rlike(FILE_NAME_ALT), F.lit("alt_file_name")),
        F.when(F.length(alt) > 750, F.lit("alt_too_long")))
    return imgs.select(F.col("item_id").alias("postid"), F.col("image_index").cast("int"),
                       F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("check"))


def audit_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Images whose alternative text is missing, blank, equal to the source, a file name or too long."""
    return audit_images_of(html_node_table_raw(spark, base_dir))


def _readable_ancestors(nodes: DataFrame) -> DataFrame:
    """(item_id, node_id) of every element with readable text below it (text or an img alt)."""
    readable = nodes.where(((F.col("tag") == TEXT) & F.col("text").rlike(r"(?U)\S"))
                           | ((F.col("tag") == "img") & F.coalesce(F.col("attrs")["alt"], F.lit("")).rlike(r"(?U)\S")))
    return (readable.select("item_id", F.explode("ancestors").alias("node_id")).distinct())


def audit_empty_links_of(nodes: DataFrame) -> DataFrame:
    """Links with an href and headings that hold no readable text."""
    links = _ordinal(nodes.where((F.col("tag") == "a") & F.col("attrs")["href"].isNotNull()), "index") \
        .withColumn("kind", F.lit("link"))
    heads = _ordinal(nodes.where(F.col("tag").isin(HEADINGS)), "index").withColumn("kind", F.lit("heading"))
    cands = links.unionByName(heads).select("item_id", "node_id", "kind", "index")
    empty = cands.join(_readable_ancestors(nodes), ["item_id", "node_id"], "left_anti")
    return empty.select(F.col("item_id").alias("postid"), "kind", F.col("index").cast("int"))


def audit_empty_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and headings with no readable text."""
    return audit_empty_links_of(html_node_table_raw(spark, base_dir))


def _nearest(tag: str) -> Column:
    """Node id of the nearest enclosing element with the given tag (null if none)."""
    pairs = F.arrays_zip(F.col("ancestors").alias("id"), F.col("ancestor_tags").alias("tag"))
    matching = F.filter(pairs, lambda p: p["tag"] == tag)
    return F.try_element_at(matching, F.lit(-1))["id"]


def audit_tables_of(nodes: DataFrame) -> DataFrame:
    tables = _ordinal(nodes.where(F.col("tag") == "table"), "table_index").select(
        "item_id", F.col("node_id").alias("table_id"), "table_index", F.col("attrs")["summary"].alias("summary"))
    cells = nodes.where(F.col("tag").isin("th", "td")).withColumn("table_id", _nearest("table"))
    scope = F.lower(F.coalesce(F.col("attrs")["scope"], F.lit("")))
    th_bad = (cells.where((F.col("tag") == "th") & ~scope.isin("col", "row"))
              .groupBy("item_id", "table_id").agg(F.count(F.lit(1)).alias("count"))
              .withColumn("check", F.lit("th_scope")))
    in_body = F.array_contains("ancestor_tags", "tbody")
    spans = (cells.where(in_body & (F.col("attrs")["colspan"].isNotNull() | F.col("attrs")["rowspan"].isNotNull()))
             .groupBy("item_id", "table_id").agg(F.count(F.lit(1)).alias("count"))
             .withColumn("check", F.lit("span_in_body")))
    captions = nodes.where(F.col("tag") == "caption").select(
        "item_id", F.col("node_id").alias("caption_id"), _nearest("table").alias("table_id"))
    cap_text = (nodes.where(F.col("tag") == TEXT).select("item_id", "node_id", "text",
                                                          _nearest("caption").alias("caption_id"))
                .where(F.col("caption_id").isNotNull())
                .groupBy("item_id", "caption_id")
                .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("node_id", "text"))),
                                              lambda s: s["text"]), "").alias("caption")))
    first_caption = (captions.join(cap_text, ["item_id", "caption_id"], "left")
                     .groupBy("item_id", "table_id")
                     .agg(F.min_by(F.coalesce("caption", F.lit("")), "caption_id").alias("caption")))
    norm = lambda c: F.lower(F.trim(c))
    dup = (tables.join(first_caption, ["item_id", "table_id"])
           .where((norm(F.col("summary")) == norm(F.col("caption"))) & (norm(F.col("summary")) != ""))
           .select("item_id", "table_id", F.lit(1).cast("bigint").alias("count"),
                   F.lit("summary_is_caption").alias("check")))
    found = th_bad.unionByName(spans).unionByName(dup)
    return (found.join(tables.select("item_id", "table_id", "table_index"), ["item_id", "table_id"])
            .select(F.col("item_id").alias("postid"), F.col("table_index").cast("int"), "check", "count"))


def audit_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header cells without a valid scope, merged body cells, and summaries repeating the caption."""
    return audit_tables_of(html_node_table_raw(spark, base_dir))


def audit_embeds_of(nodes: DataFrame) -> DataFrame:
    """Objects without title or embed child; embeds without a following or child noembed."""
    objects = _ordinal(nodes.where(F.col("tag") == "object"), "index")
    title = F.trim(F.coalesce(F.col("attrs")["title"], F.lit("")))
    no_title = objects.where(title == "").select("item_id", "index", F.lit("object_no_title").alias("check"))
    embed_inside = (nodes.where(F.col("tag") == "embed").select("item_id", F.explode("ancestors").alias("node_id"))
                    .distinct())
    no_embed = (objects.join(embed_inside, ["item_id", "node_id"], "left_anti")
                .select("item_id", "index", F.lit("object_no_embed").alias("check")))
    embeds = _ordinal(nodes.where(F.col("tag") == "embed"), "index")
    noembeds = nodes.where(F.col("tag") == "noembed").select("item_id", "parent_id", "element_pos")
    next_sibling = noembeds.select("item_id", "parent_id", (F.col("element_pos") - 1).alias("element_pos"))
    child = noembeds.select("item_id", F.col("parent_id").alias("node_id")).distinct()
    lonely = (embeds.join(next_sibling, ["item_id", "parent_id", "element_pos"], "left_anti")
              .join(child, ["item_id", "node_id"], "left_anti")
              .select("item_id", "index", F.lit("embed_no_noembed").alias("check")))
    obj = no_title.unionByName(no_embed).withColumn("element", F.lit("object"))
    emb = lonely.withColumn("element", F.lit("embed"))
    return obj.unionByName(emb).select(F.col("item_id").alias("postid"), "element", F.col("index").cast("int"),
                                       "check")


def audit_embeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Objects without a title or an embed child, and embeds without a noembed alternative."""
    return audit_embeds_of(html_node_table_raw(spark, base_dir))


def audit_structure_of(nodes: DataFrame, max_words: int = 500, max_para_bytes: int = 1800) -> DataFrame:
    """Long content (over 500 words), long paragraph text (over 1,800 bytes) with no heading,
    and headings more than one level deeper than the previous heading."""
    texts = nodes.where(F.col("tag") == TEXT)
    words = texts.groupBy("item_id").agg(
        F.sum(F.size(F.filter(F.split(F.col("text"), r"\s+"), lambda w: w != ""))).alias("words"))
    long_content = words.where(F.col("words") > max_words).select(
        "item_id", F.lit("content_too_long").alias("check"), F.col("words").cast("string").alias("detail"))
    para = (texts.where(F.array_contains("ancestor_tags", "p")).groupBy("item_id")
            .agg(F.sum(F.octet_length("text")).alias("bytes")))
    has_heading = nodes.where(F.col("tag").isin(HEADINGS)).select("item_id").distinct()
    no_headings = (para.where(F.col("bytes") > max_para_bytes).join(has_heading, "item_id", "left_anti")
                   .select("item_id", F.lit("no_headings").alias("check"), F.col("bytes").cast("string").alias("detail")))
    heads = nodes.where(F.col("tag").isin(HEADINGS)).select(
        "item_id", "node_id", F.substring("tag", 2, 1).cast("int").alias("level"))
    w = Window.partitionBy("item_id").orderBy("node_id")
    skipped = (heads.withColumn("prev", F.lag("level").over(w))
               .where(F.col("prev").isNotNull() & (F.col("level") > F.col("prev") + 1))
               .select("item_id", F.lit("heading_skipped").alias("check"),
                       F.concat(F.lit("h"), F.col("prev").cast("string"), F.lit("->h"),
                                F.col("level").cast("string")).alias("detail")))
    return (long_content.unionByName(no_headings).unionByName(skipped)
            .select(F.col("item_id").alias("postid"), "check", "detail"))


def audit_structure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long content, long paragraphs without headings, and skipped heading levels."""
    return audit_structure_of(html_node_table_raw(spark, base_dir))


def _hex_channel(color: Column, i: int) -> Column:
    return F.conv(F.substring(color, 2 + 2 * i, 2), 16, 10).cast("double")


def _linear(c: Column) -> Column:
    s = c / 255.0
    return F.when(s <= 0.03928, s / 12.92).otherwise(F.pow((s + 0.055) / 1.055, 2.4))


def luminance(color: Column) -> Column:
    """Relative luminance of an #rrggbb colour."""
    red, green, blue = (_linear(_hex_channel(color, i)) for i in range(3))
    return 0.2126 * red + 0.7152 * green + 0.0722 * blue


def audit_contrast_of(nodes: DataFrame) -> DataFrame:
    """Colour pairs (style color/background-color, or text/bgcolor attributes) of elements:
    WCAG 2.0 luminosity ratio < 5, AERT colour difference < 500, brightness difference < 125."""
    style = F.lower(F.coalesce(F.col("attrs")["style"], F.lit("")))
    fg = F.coalesce(F.nullif(F.regexp_extract(style, r"(?:^|;)\s*color\s*:\s*(#[0-9a-f]{6})", 1), F.lit("")),
                    F.lower(F.col("attrs")["text"]), F.lower(F.col("attrs")["color"]))
    bg = F.coalesce(F.nullif(F.regexp_extract(style, r"background(?:-color)?\s*:\s*(#[0-9a-f]{6})", 1), F.lit("")),
                    F.lower(F.col("attrs")["bgcolor"]))
    pairs = (nodes.where(F.col("tag") != TEXT)
             .select("item_id", "node_id", "tag", F.nullif(fg, F.lit("")).alias("fg"),
                     F.nullif(bg, F.lit("")).alias("bg"))
             .where(F.col("fg").rlike("^#[0-9a-f]{6}$") & F.col("bg").rlike("^#[0-9a-f]{6}$")))
    f = [_hex_channel(F.col("fg"), i) for i in range(3)]
    b = [_hex_channel(F.col("bg"), i) for i in range(3)]
    bright = lambda ch: (ch[0] * 299 + ch[1] * 587 + ch[2] * 114) / 1000
    l1, l2 = luminance(F.col("fg")), luminance(F.col("bg"))
    ratio = (F.greatest(l1, l2) + 0.05) / (F.least(l1, l2) + 0.05)
    diff = sum(F.greatest(x, y) - F.least(x, y) for x, y in zip(f, b))
    bdiff = F.abs(bright(f) - bright(b))
    checks = F.array(F.when(ratio < 5, F.lit("luminosity")), F.when(diff < 500, F.lit("colour_difference")),
                     F.when(bdiff < 125, F.lit("brightness")))
    return pairs.select(F.col("item_id").alias("postid"), "node_id", "fg", "bg",
                        F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("check"))


def audit_contrast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text and background colour pairs with too little luminosity, colour or brightness contrast."""
    return audit_contrast_of(html_node_table_raw(spark, base_dir))


def accessibility_findings(nodes: DataFrame) -> DataFrame:
    """(postid, check) of every finding of the tag, image, link, table and embed audits."""
    dep = audit_deprecated_tags_of(nodes).select("postid", F.lit("deprecated_tag").alias("check"))
    img = audit_images_of(nodes).select("postid", "check")
    links = audit_empty_links_of(nodes).select(
        "postid", F.when(F.col("kind") == "link", "empty_link").otherwise("empty_heading").alias("check"))
    tables = audit_tables_of(nodes).select("postid", "check")
    embeds = audit_embeds_of(nodes).select("postid", "check")
    return dep.unionByName(img).unionByName(links).unionByName(tables).unionByName(embeds)


def accessibility_summary_of(post_df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per course and check: posts, posts failing it and the failure rate (half up, 2 places)."""
    per_course = post_df.groupBy("courseid").agg(F.count(F.lit(1)).alias("posts"))
    failed = (accessibility_findings(nodes).distinct()
              .join(post_df.select(F.col("id").alias("postid"), "courseid"), "postid")
              .groupBy("courseid", "check").agg(F.count_distinct("postid").alias("failed")))
    rate = F.round(F.lit(100).cast("decimal(20,0)") * F.col("failed") / F.col("posts"), 2).cast("double")
    return failed.join(per_course, "courseid").select("courseid", "check", "posts", "failed", rate.alias("rate_pct"))


def accessibility_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per course and check: posts, posts with findings and the failure rate."""
    p = posts(spark, base_dir, ["id", "courseid", "message"])
    return accessibility_summary_of(p.select("id", "courseid"), written_nodes(p.select("id", "message")))


BLOCK_TAGS = r"(?i)</?(p|br|div|li|tr|h[1-6]|table)\b[^>]*>"


def html_text(message: Column) -> Column:
    """Plain text of an HTML fragment with native regular expressions.

    Script and style elements go with their content, block boundaries become line
    breaks, other tags are dropped, the five basic entities are decoded, spaces and
    tabs collapse, spaces before a line break and extra blank lines go, and the result
    is trimmed.
    """
    t = F.coalesce(message, F.lit(""))
    t = F.regexp_replace(t, r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>", "")
    t = F.regexp_replace(t, BLOCK_TAGS, "\n")
    t = F.regexp_replace(t, r"(?s)<!--.*?-->", "")
    t = F.regexp_replace(t, r"<(?=[A-Za-z/!?])[^>]*>", "")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&apos;", "'"),
                         ("&amp;", "&")):
        t = F.replace(t, F.lit(entity), F.lit(char))
    t = F.regexp_replace(t, r"[ \t]+", " ")
    t = F.regexp_replace(t, r" +\n", "\n")
    t = F.regexp_replace(t, r"\n{3,}", "\n\n")
    return F.regexp_replace(t, r"^\s+|\s+$", "")


def html_to_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post's HTML as plain text for search and export."""
    return posts(spark, base_dir, ["id", "message"]).select(F.col("id").alias("postid"),
                                                              html_text(F.col("message")).alias("text"))


_TOKEN = r"(?is)<(?=[a-z/!?])[^>]*>|https?://[^\s<>\"']+"
_ATTR = r"(?is)(?<=[\s\"'/]){name}\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))"


def _attr_value(tag: Column, name: str) -> Column:
    pattern = _ATTR.format(name=name)
    return F.when(tag.rlike(pattern), F.concat(F.regexp_extract(tag, pattern, 1), F.regexp_extract(tag, pattern, 2),
                                               F.regexp_extract(tag, pattern, 3)))


def link_inventory_of(post_df: DataFrame, site_host: str = SITE_HOST, blocked: list[str] | None = None) -> DataFrame:
    """Link targets and bare web addresses per post, parsed, classed internal/blocked/nofollow."""
    blocked = BLOCKED if blocked is None else blocked
    tokens = post_df.select(F.col("id").alias("postid"),
                            F.posexplode(F.regexp_extract_all(F.coalesce("message", F.lit("")), F.lit(_TOKEN), 0))
                            .alias("pos", "tok"))
    is_a = F.col("tok").rlike(r"(?is)^<a\b")
    href = _attr_value(F.col("tok"), "href")
    is_tag = F.col("tok").startswith("<")
    links = (tokens.withColumn("url", F.when(is_a, href).when(~is_tag, F.col("tok")))
             .withColumn("rel", F.when(is_a, F.lower(F.coalesce(_attr_value(F.col("tok"), "rel"), F.lit("")))))
             .where(F.col("url").isNotNull()))
    scheme = F.lower(F.nullif(F.regexp_extract("url", r"^([A-Za-z][A-Za-z0-9+.-]*):", 1), F.lit("")))
    host = F.lower(F.nullif(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1),
                            F.lit("")))
    links = links.withColumn("scheme", scheme).withColumn("host", host)
    internal = F.col("host").isNull() | (F.col("host") == site_host) | F.col("host").endswith("." + site_host)
    is_blocked = F.lit(False)
    for frag in blocked:
        is_blocked = is_blocked | F.coalesce(F.col("host").contains(frag), F.lit(False))
    nofollow = F.when(F.col("rel").isNull(), ~internal).otherwise(~internal & ~F.col("rel").contains("nofollow"))
    w = Window.partitionBy("postid").orderBy("pos")
    return links.select("postid", F.row_number().over(w).cast("int").alias("link_index"), "url", "scheme", "host",
                        internal.alias("internal"), is_blocked.alias("is_blocked"), nofollow.alias("needs_nofollow"))


def link_inventory(spark: SparkSession, base_dir: str, site_host: str = SITE_HOST,
                   blocked: list[str] | None = None) -> DataFrame:
    return link_inventory_of(posts(spark, base_dir, ["id", "message"]), site_host, blocked)


MAILTO = r"(?is)<a\b[^>]*(?<=[\s\"'/])href\s*=\s*[\"']?\s*mailto:[^>]*>.*?</a\s*>"
BARE_EMAIL = r"(?<=^|[\s>])[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,4}(?=$|[\s<]|\.(?:$|[\s<]))"


def protect_emails_of(post_df: DataFrame) -> DataFrame:
    """Mask mailto links, then bare addresses, with a fixed mask; count the replacements."""
    msg = F.col("message")
    step1 = F.regexp_replace(msg, MAILTO, MASK)
    hits = F.regexp_count(msg, F.lit(MAILTO)) + F.regexp_count(step1, F.lit(BARE_EMAIL))
    masked = F.regexp_replace(step1, BARE_EMAIL, MASK)
    return post_df.select(F.col("id").alias("postid"), masked.alias("message"),
                          F.coalesce(hits, F.lit(0)).cast("bigint").alias("hits"))


def protect_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post messages with e-mail addresses masked, and the number of addresses hidden."""
    return protect_emails_of(posts(spark, base_dir, ["id", "message"]))


_SPAN_GROUP = re.compile(r"(?:<span\b[^>]*\bclass\s*=\s*[\"']?multilang[\"']?[^>]*>(?:(?!</span).)*</span\s*>\s*)*"
                         r"<span\b[^>]*\bclass\s*=\s*[\"']?multilang[\"']?[^>]*>(?:(?!</span).)*</span\s*>", re.I | re.S)
_SPAN = re.compile(r"<span\b([^>]*)>(.*?)</span\s*>", re.I | re.S)
_LANG = re.compile(r"\blang\s*=\s*[\"']?([^\"'\s>]+)", re.I)


def choose_language(html: str | None, lang: str) -> tuple[str | None, int]:
    """Replace each run of adjacent multilang spans by the wanted (else the first) span's content."""
    if html is None:
        return None, 0
    count = 0

    def pick(m: re.Match) -> str:
        nonlocal count
        count += 1
        spans = _SPAN.findall(m.group(0))
        for attrs, inner in spans:
            found = _LANG.search(attrs)
            if found and found.group(1).lower() == lang.lower():
                return inner
        return spans[0][1]

    return _SPAN_GROUP.sub(pick, html), count


def select_language_of(post_df: DataFrame, lang: str = "en") -> DataFrame:
    @F.pandas_udf("message string, groups long")
    def rewrite(messages: pd.Series) -> pd.DataFrame:
        out = [choose_language(m if isinstance(m, str) else None, lang) for m in messages]
        return pd.DataFrame({"message": [o[0] for o in out], "groups": [o[1] for o in out]})

    return (post_df.select(F.col("id").alias("postid"), rewrite(F.col("message")).alias("r"))
            .select("postid", "r.message", "r.groups"))


def select_language(spark: SparkSession, base_dir: str, lang: str = "en") -> DataFrame:
    """Post messages keeping one language from each group of adjacent multilang spans."""
    return select_language_of(posts(spark, base_dir, ["id", "message"]), lang)


def term_pattern(term: str, whole_word: bool) -> str:
    """Java regular expression for one term, case-insensitive, optionally whole-word."""
    body = _java_escape(term)
    if whole_word:
        return rf"(?iu)(?<![\p{{L}}\p{{N}}]){body}(?![\p{{L}}\p{{N}}])"
    return rf"(?iu){body}"


def _java_escape(term: str) -> str:
    return "".join("\\" + ch if ch in r"\.[]{}()*+?^$|" else ch for ch in term)


def spam_term_mentions_of(post_df: DataFrame, learners: DataFrame, terms: list[str] | None = None,
                          whole_word: bool = True) -> DataFrame:
    """Mentions of listed terms in post subjects and messages and in learner names.

    The term list is a parameter, so each term is one ``regexp_count`` column and the
    counts are unpivoted: no join of texts with terms.
    """
    terms = SPAM_TERMS if terms is None else terms
    texts = (post_df.select(F.lit("post").alias("area"), F.col("id").alias("item_id"), "userid",
                            F.array(F.col("subject"), F.col("message")).alias("texts"))
             .unionByName(learners.select(F.lit("profile").alias("area"), F.col("userid").alias("item_id"),
                                          "userid", F.array(F.col("firstname"), F.col("lastname")).alias("texts"))))
    def mentions(pattern: str) -> Column:
        per_text = F.transform("texts", lambda t: F.coalesce(F.regexp_count(t, F.lit(pattern)), F.lit(0)))
        return F.aggregate(per_text, F.lit(0), lambda acc, x: acc + x).cast("bigint")

    counted = texts.select("area", "item_id", "userid", *[
        mentions(term_pattern(term, whole_word)).alias(f"t{i}") for i, term in enumerate(terms)])
    stacked = counted.select("area", "item_id", "userid", F.explode(F.array(*[
        F.struct(F.lit(term).alias("term"), F.col(f"t{i}").alias("mentions")) for i, term in enumerate(terms)]))
        .alias("m"))
    return (stacked.select("area", "item_id", "m.term", "userid", "m.mentions").where(F.col("mentions") > 0))


def spam_term_mentions(spark: SparkSession, base_dir: str, terms: list[str] | None = None,
                       whole_word: bool = True) -> DataFrame:
    """Posts and profiles mentioning listed spam terms."""
    return spam_term_mentions_of(posts(spark, base_dir, ["id", "userid", "subject", "message"]),
                                 load(spark, base_dir, "learners", ["userid", "firstname", "lastname"]),
                                 terms, whole_word)


def normalized_tags(tags: Column) -> Column:
    """Trimmed, lower-cased, non-empty, de-duplicated tags."""
    return F.array_distinct(F.filter(F.transform(tags, lambda t: F.lower(F.trim(t))),
                                     lambda t: t.isNotNull() & (t != "")))


def tag_cloud_of(post_df: DataFrame) -> DataFrame:
    return (post_df.select("courseid", F.explode(normalized_tags(F.col("tags"))).alias("tag"))
            .groupBy("courseid", "tag").agg(F.count(F.lit(1)).alias("uses")))


def tag_cloud(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag use counts per course, case-insensitive."""
    return tag_cloud_of(posts(spark, base_dir, ["courseid", "tags"]))


TAG_CLOUD_SQL = """
SELECT courseid, tag, count(*) AS uses FROM (
  SELECT DISTINCT id, courseid, lower(trim(t)) AS tag FROM forum_posts, unnest(tags) u(t)
  WHERE t IS NOT NULL AND trim(t) <> '') GROUP BY courseid, tag
"""


def posts_by_tags_of(post_df: DataFrame, tags: list[str] | None = None) -> DataFrame:
    """Posts carrying every requested tag (compared trimmed and lower-cased); none requested keeps all."""
    wanted = sorted({t.strip().lower() for t in (tags or []) if t and t.strip()})
    rows = post_df.select(F.col("id").alias("postid"), "courseid", normalized_tags(F.col("tags")).alias("t"))
    if wanted:
        rows = rows.where(F.size(F.array_intersect("t", F.array(*[F.lit(w) for w in wanted]))) == len(wanted))
    return rows.select("postid", "courseid")


def posts_by_tags(spark: SparkSession, base_dir: str, tags: list[str] | None = None) -> DataFrame:
    """Posts carrying all of a set of tags."""
    return posts_by_tags_of(posts(spark, base_dir, ["id", "courseid", "tags"]), tags)


def thread_depths_of(post_df: DataFrame) -> DataFrame:
    """Depth and root of each post by pointer doubling over parent links.

    Each round joins every unresolved post with the post it points at and either takes
    that post's resolved depth and root or jumps twice as far, so a thread of depth d
    resolves in about log2(d) rounds. Posts whose chain meets a missing parent or a
    cycle never resolve and get nulls; a jump longer than the number of posts can only go
    round a cycle, so cycles end after about log2(posts) rounds. Each round is
    checkpointed to cut the lineage.
    """
    from campusflow.session import cut_lineage
    p = post_df.select(F.col("id").alias("postid"), "discussion", "parent")
    ids = p.select(F.col("postid").alias("ptr"))
    state = (p.join(ids.withColumn("found", F.lit(True)), F.col("parent") == F.col("ptr"), "left")
             .select("postid", "discussion",
                     F.when(F.col("parent") == 0, F.lit(True)).otherwise(F.lit(False)).alias("done"),
                     F.when(F.col("parent") == 0, F.col("postid")).alias("root"),
                     F.when(F.col("parent") == 0, F.lit(0)).alias("depth"),
                     F.when((F.col("parent") != 0) & F.col("found").isNotNull(), F.col("parent")).alias("ptr"),
                     F.when(F.col("parent") != 0, F.lit(1)).otherwise(F.lit(0)).alias("dist")))
    state = cut_lineage(state)
    total = p.count()
    while True:
        nxt = state.select(F.col("postid").alias("ptr"), F.col("done").alias("n_done"), F.col("root").alias("n_root"),
                           F.col("depth").alias("n_depth"), F.col("ptr").alias("n_ptr"), F.col("dist").alias("n_dist"))
        j = state.join(nxt, "ptr", "left")
        active = ~F.col("done") & F.col("ptr").isNotNull()
        resolve = active & F.coalesce(F.col("n_done"), F.lit(False))
        # a chain to a root has fewer hops than there are posts, so a longer jump means a cycle
        jump = active & ~resolve & F.col("n_ptr").isNotNull() & (F.col("dist") + F.col("n_dist") < total)
        new = j.select("postid", "discussion",
                       (F.col("done") | resolve).alias("done"),
                       F.when(resolve, F.col("n_root")).otherwise(F.col("root")).alias("root"),
                       F.when(resolve, F.col("dist") + F.col("n_depth")).otherwise(F.col("depth")).alias("depth"),
                       F.when(resolve, F.lit(None)).when(jump, F.col("n_ptr"))
                       .when(active & ~resolve, F.lit(None)).otherwise(F.col("ptr")).alias("ptr"),
                       F.when(jump, F.col("dist") + F.col("n_dist")).otherwise(F.col("dist")).alias("dist"),
                       jump.alias("moved"), resolve.alias("resolved"))
        new = cut_lineage(new)
        progress = new.where(F.col("moved") | F.col("resolved")).limit(1).count()
        state = new.drop("moved", "resolved")
        if progress == 0:
            break
    return state.select("postid", "discussion", F.col("depth").cast("int").alias("depth"), "root")


def thread_depths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post's depth and root in its discussion thread."""
    return thread_depths_of(posts(spark, base_dir, ["id", "discussion", "parent"]))


THREAD_DEPTHS_SQL = """
WITH RECURSIVE t(postid, depth, root) AS (
  SELECT id, 0, id FROM forum_posts WHERE parent = 0
  UNION ALL SELECT p.id, t.depth + 1, t.root FROM forum_posts p JOIN t ON p.parent = t.postid AND p.parent <> 0
  WHERE t.depth < 100000)
SELECT p.id AS postid, p.discussion, CAST(t.depth AS INTEGER) AS depth, t.root
FROM forum_posts p LEFT JOIN t ON t.postid = p.id
"""


def post_terms(post_df: DataFrame) -> DataFrame:
    """Lower-cased letter-and-digit runs of subject and plain-text message, one row per occurrence."""
    text = F.concat_ws(" ", F.coalesce("subject", F.lit("")), html_text(F.col("message")))
    return post_df.select(F.col("id").alias("postid"), "cmid",
                          F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)).alias("term"))


def build_postings(post_df: DataFrame) -> DataFrame:
    """The postings table (term, postid, cmid, count)."""
    return post_terms(post_df).groupBy("term", "postid", "cmid").agg(F.count(F.lit(1)).alias("count"))


def search_postings(postings: DataFrame, modules: DataFrame, query: str) -> DataFrame:
    """Posts holding every query term, hidden activities excluded, ranked by occurrences then id."""
    terms = sorted({t for t in query.lower().split() if t})
    if not terms:
        return postings.sparkSession.createDataFrame([], "rank int, postid bigint, score bigint")
    hits = postings.where(F.col("term").isin(terms))
    matched = (hits.groupBy("postid", "cmid").agg(F.count_distinct("term").alias("n"), F.sum("count").alias("score"))
               .where(F.col("n") == len(terms)))
    visible = matched.join(modules.where(~F.coalesce(F.col("visible"), F.lit(True))).select("cmid"), "cmid",
                           "left_anti")
    ranked = group_scan(visible.select("postid", F.col("score").cast("bigint")), [], [-F.col("score"), "postid"],
                        cut=F.struct(-F.col("score"), F.expr("postid div 100000")))
    return ranked.select(F.col("position").cast("int").alias("rank"), "postid", "score")


def forum_search(spark: SparkSession, base_dir: str, query: str = "see", out_dir: str | None = None) -> DataFrame:
    """Build and store the postings table, then answer the query from it."""
    target = out_dir or new_work_dir(spark, "forum-postings")
    build_postings(posts(spark, base_dir, ["id", "cmid", "subject", "message"])).write.mode(
        "errorifexists").parquet(f"{target}/postings")
    postings = spark.read.parquet(f"{target}/postings")
    return search_postings(postings, load(spark, base_dir, "course_modules", ["cmid", "visible"]), query)


# ---------------------------------------------------------------- corpus and link upgrade

def collect_content(areas: dict[str, tuple[DataFrame, str, list[str]]]) -> DataFrame:
    """Gather (table, id, text fields) content areas into one corpus (area, item_id, field, body).

    Each area is unpivoted (one row per field) and the areas are unioned; nothing is
    collected, so the corpus is as distributed as its tables.
    """
    parts = []
    for area, (df, id_col, fields) in areas.items():
        long = (df.select(F.col(id_col).cast("bigint").alias("item_id"), *[F.col(f).cast("string") for f in fields])
                .unpivot("item_id", fields, "field", "body"))
        parts.append(long.select(F.lit(area).alias("area"), "item_id", "field", "body"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("body").isNotNull() & (F.col("body") != ""))


def content_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text area an audit or search looks at: post subjects and messages, course names and
    summaries' identifiers, activity names and intros."""
    return collect_content({
        "forum_posts": (load(spark, base_dir, "forum_posts", ["id", "subject", "message"]), "id",
                        ["subject", "message"]),
        "courses": (load(spark, base_dir, "courses", ["courseid", "fullname", "shortname"]), "courseid",
                    ["fullname", "shortname"]),
        "course_modules": (load(spark, base_dir, "course_modules", ["cmid", "name", "intro"]), "cmid",
                           ["name", "intro"]),
    })


CONTENT_CORPUS_SQL = """
SELECT 'forum_posts' AS area, id AS item_id, 'subject' AS field, subject AS body FROM forum_posts WHERE subject <> ''
UNION ALL SELECT 'forum_posts', id, 'message', message FROM forum_posts WHERE message <> ''
UNION ALL SELECT 'courses', courseid, 'fullname', fullname FROM courses WHERE fullname <> ''
UNION ALL SELECT 'courses', courseid, 'shortname', shortname FROM courses WHERE shortname <> ''
UNION ALL SELECT 'course_modules', cmid, 'name', name FROM course_modules WHERE name <> ''
UNION ALL SELECT 'course_modules', cmid, 'intro', intro FROM course_modules WHERE intro <> ''
"""


TEXT_COLUMNS = {"forum_posts": ["subject", "message"], "course_modules": ["name", "intro"]}


def link_upgrade(spark: SparkSession, base_dir: str, search: str = "http://", replacement: str = "https://",
                 out_dir: str | None = None) -> DataFrame:
    """Move links from http to https in post and activity texts.

    The rewritten tables are written to a new folder; the result counts the changed rows per
    table and column.
    """
    from campusflow.plans.maintenance import replace_text

    tables = {"forum_posts": load(spark, base_dir, "forum_posts"),
              "course_modules": load(spark, base_dir, "course_modules")}
    new, counts = replace_text(tables, search, replacement, columns=TEXT_COLUMNS)
    out = out_dir or new_work_dir(spark, "link-upgrade")
    for name, df in new.items():
        df.write.parquet(f"{out}/{name}")
    return counts


LINK_UPGRADE_SQL = """
SELECT * FROM (
  SELECT 'forum_posts' AS table_name, 'subject' AS column, count(*) FILTER (WHERE contains(subject, 'http://'))
         AS rows_changed FROM forum_posts
  UNION ALL SELECT 'forum_posts', 'message', count(*) FILTER (WHERE contains(message, 'http://')) FROM forum_posts
  UNION ALL SELECT 'course_modules', 'name', count(*) FILTER (WHERE contains(name, 'http://')) FROM course_modules
  UNION ALL SELECT 'course_modules', 'intro', count(*) FILTER (WHERE contains(intro, 'http://')) FROM course_modules
) WHERE rows_changed > 0
"""
