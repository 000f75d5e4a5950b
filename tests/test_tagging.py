import re
import unicodedata
from collections import Counter

import pytest

from campusflow.plans import tagging
from campusflow.sources.tables import load
from tests.oracle import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_context_tags(spark, data_root, folder):
    assert_same_rows(tagging.context_tags(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", tagging.CONTEXT_TAGS_SQL)


def mentions_by_hand(texts, modules):
    """Looks for every concept and alias at every place of each readable stretch."""
    norm = lambda t: unicodedata.normalize("NFC", t or "").lower()
    entries = []
    for m in modules:
        concept = " ".join(norm(m.name.split(":", 1)[-1]).split())
        if m.visible and concept:
            entries.append((m.cmid, m.courseid, {concept, *concept.split()}))
    word = lambda c: unicodedata.category(c)[0] in "LN"
    found = Counter()
    for area, item, course, body in texts:
        markup = r"(?is)<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(?=[a-z/!?])[^>]*>"
        for stretch in re.sub(markup, "\0", body or "").split("\0"):
            text = re.sub(r"\s+", " ", norm(stretch))
            for entry, of, terms in entries:
                if of in (course, 1):
                    starts = {k.start() for t in terms for k in re.finditer(rf"(?={re.escape(t)})", text)
                              if not (k.start() and word(text[k.start() - 1]))
                              and not (k.start() + len(t) < len(text) and word(text[k.start() + len(t)]))}
                    if starts:
                        found[area, item, entry] += len(starts)
    return found


def test_glossary_on_tables(spark, odd):
    modules = load(spark, odd, "course_modules").collect()
    texts = [("post", r.id, r.courseid, r.message) for r in load(spark, odd, "forum_posts").collect()]
    texts += [("page", r.textid, r.courseid, r.body) for r in load(spark, odd, "texts").collect() if r.kind == "page"]
    got = {(r.area, r.item, r.entryid): r.mentions for r in tagging.glossary_links(spark, odd).collect()}
    assert got == mentions_by_hand(texts, modules) and got


def test_glossary_on_made_up_texts(spark):
    """Names and texts made up for the test: signs in terms, composed letters, terms cut by markup."""
    modules = spark.createDataFrame(
        [(1, 5, "Quiz: C++ & café-bar", True), (2, 5, "Quiz:  ", True), (3, 1, "Ring ring (a) a-b", True), (4, 5, "hidden", False), (5, 6, "ring", True)],
        "cmid long, courseid long, name string, visible boolean")
    bodies = ["c++ C++x xc++ &amp; & CAFÉ-bar café", "ring<b>ring</b> rings (a) a-b a-bc <!-- ring --> <script>ring</script> ring", "hidden", None,
              "ring " * 1000, "&&& c<i>++</i>", "Ring ring"]
    texts = [("page", i, 5, b) for i, b in enumerate(bodies)]
    frame = spark.createDataFrame(texts, "area string, item long, courseid long, body string")
    got = {(r.area, r.item, r.entryid): r.mentions for r in tagging.glossary_links_of(frame, tagging.glossary_entries(modules)).collect()}
    assert got == mentions_by_hand(texts, modules.collect())
