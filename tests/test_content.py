import re

import pytest
from campusflow.plans import content as c
from tests.oracle import assert_same_rows, duckdb_rows


def _posts(spark, rows):
    return spark.createDataFrame(rows, "id long, courseid long, message string")


def _nodes(spark, rows):
    return c.post_nodes(_posts(spark, rows))


@pytest.mark.parametrize("job,sql", [(c.tag_cloud, c.TAG_CLOUD_SQL), (c.thread_depths, c.THREAD_DEPTHS_SQL)],
                         ids=["tag_cloud", "thread_depths"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same_rows(job(spark, base), base, sql)


def test_images_pass_and_fail(spark):
    nodes = _nodes(spark, [(1, 1, '<img src="pond-7.png" alt="pond-7.png">'), (2, 1, '<img src="pond-7.png" alt="Ducks on a pond">'),
                           (3, 1, '<img src="a.png"><img src="b" alt=" "><img src="c" role="presentation">'),
                           (4, 1, '<img src="d" alt="photo.JPEG">')])
    got = sorted((r.postid, r.image_index, r.check) for r in c.audit_images_of(nodes).collect())
    assert got == [(1, 1, "alt_file_name"), (1, 1, "alt_is_src"), (3, 1, "alt_missing"), (3, 2, "alt_blank"),
                   (4, 1, "alt_file_name")]


def test_links_and_headings(spark):
    nodes = _nodes(spark, [(1, 1, '<a href="x"></a><a href="y">text</a><a name="z"></a>'),
                           (2, 1, '<h2>Title</h2><h4> </h4><a href="q"><img alt="logo"></a>')])
    got = sorted((r.postid, r.kind, r["index"]) for r in c.audit_empty_links_of(nodes).collect())
    assert got == [(1, "link", 1), (2, "heading", 2)]


def test_deprecated_tags_and_icon_exemption(spark):
    nodes = _nodes(spark, [(1, 1, '<b>x</b><B>y</B><i class="fa fa-star" aria-hidden="true"></i><i>z</i>'
                                  '<marquee>m</marquee>')])
    got = {(r.tag, r["count"]) for r in c.audit_deprecated_tags_of(nodes).collect()}
    assert got == {("b", 2), ("i", 1), ("marquee", 1)}


def test_tags_are_counted_across_frames(spark):
    """A post with more nodes than a frame holds, among others, is still counted whole."""
    nodes = _nodes(spark, [(1, 1, "<b>x</b>"), (2, 1, "<p>" + "<b>x</b><i>y</i>" * 9000), (3, 1, "<i>z</i>")])
    got = {(r.postid, r.tag, r["count"]) for r in c.audit_deprecated_tags_of(nodes).collect()}
    assert got == {(1, "b", 1), (2, "b", 9000), (2, "i", 9000), (3, "i", 1)}


def test_tables_and_embeds(spark):
    nodes = _nodes(spark, [(1, 1, '<table summary="DEPELJU"><caption> depelju </caption><thead><tr>'
                                  '<th scope="col">A</th><th>B</th></tr></thead><tbody><tr><td colspan="2">1</td>'
                                  '</tr></tbody></table>'),
                           (2, 1, '<object data="m.swf"><embed src="m.swf"></object><object title="Clip">x</object>'
                                  '<embed src="a"><noembed>alt</noembed>')])
    got = sorted((r.postid, r.table_index, r.check, r["count"]) for r in c.audit_tables_of(nodes).collect())
    assert got == [(1, 1, "span_in_body", 1), (1, 1, "summary_is_caption", 1), (1, 1, "th_scope", 1)]
    emb = sorted((r.element, r["index"], r.check) for r in c.audit_embeds_of(nodes).collect())
    assert emb == [("embed", 1, "embed_no_noembed"), ("object", 1, "object_no_title"),
                   ("object", 2, "object_no_embed")]


def test_html_to_text_rules(spark):
    df = _posts(spark, [(1, 1, '<p>Hello  &amp; <b>bye</b>  </p>\n\n\n<script>x="</p>"</script><br>Line&lt;2&gt;'),
                        (2, 1, None)])
    got = {r.postid: r.text for r in df.select(c.F.col("id").alias("postid"),
                                               c.html_text(c.F.col("message")).alias("text")).collect()}
    assert got[1] == "Hello & bye\n\nLine<2>"
    assert got[2] == ""


def test_protect_emails_cases(spark):
    # addresses made up for the test
    df = _posts(spark, [(1, 1, "Plain text only."), (2, 1, "Write to beto@northvale.test."),
                        (3, 1, '<p><a href="mailto:ra@post.kestrel.invalid">ra</a> or x@y.info</p>'), (4, 1, None)])
    got = {r.postid: (r.message, r.hits) for r in c.protect_emails_of(df).collect()}
    assert got[1] == ("Plain text only.", 0)
    assert got[2] == ("Write to [email hidden].", 1)
    assert got[3] == ("<p>[email hidden] or [email hidden]</p>", 2)
    assert got[4] == (None, 0)


def test_select_language_groups(spark):
    df = _posts(spark, [(1, 1, 'A <span lang="es" class="multilang">Hola</span> <span lang="EN" class="multilang">'
                               'Hi</span> B <span class="multilang" lang="fr">Salut</span>')])
    got = c.select_language_of(df, "en").collect()[0]
    assert got.message == "A Hi B Salut" and got.groups == 2


def test_links_inventory(spark):
    df = _posts(spark, [(1, 1, '<a href="https://lms.northvale.test/x">in</a> see http://spamhub.invalid/p '
                               '<a href="/local" rel="nofollow">rel</a><a href="https://ext.test" rel="nofollow">e</a>'
                               '<img src="https://img.test/a.png">')])
    got = [(r.link_index, r.url, r.scheme, r.host, r.internal, r.is_blocked, r.needs_nofollow)
           for r in c.link_inventory_of(df).orderBy("link_index").collect()]
    assert got == [(1, "https://lms.northvale.test/x", "https", "lms.northvale.test", True, False, False),
                   (2, "http://spamhub.invalid/p", "http", "spamhub.invalid", False, True, True),
                   (3, "/local", None, None, True, False, False),
                   (4, "https://ext.test", "https", "ext.test", False, False, False)]


def test_spam_terms_whole_word(spark):
    # made-up spam text for the test
    posts = spark.createDataFrame([(1, 7, "QuickLoan now", "get quickloans or quickloan! zorbax pills")],
                                  "id long, userid long, subject string, message string")
    learners = spark.createDataFrame([(9, "Casino-Bonus", "x")], "userid long, firstname string, lastname string")
    got = {(r.area, r.item_id, r.term): r.mentions for r in c.spam_term_mentions_of(posts, learners).collect()}
    assert got == {("post", 1, "quickloan"): 2, ("post", 1, "zorbax pills"): 1, ("profile", 9, "casino-bonus"): 1}


def test_search_hides_hidden_activities(spark, tmp_path):
    posts = spark.createDataFrame([(1, 10, "message", "<p>hello message</p>"), (2, 11, "note", "message message")],
                                  "id long, cmid long, subject string, message string")
    mods = spark.createDataFrame([(10, False), (11, True)], "cmid long, visible boolean")
    postings = c.build_postings(posts)
    got = [(r.rank, r.postid, r.score) for r in c.search_postings(postings, mods, "Message").collect()]
    assert got == [(1, 2, 2)]


def test_posts_by_tags(spark):
    df = spark.createDataFrame([(1, 1, [" Exam", "week1"]), (2, 1, ["exam"]), (3, 2, [])],
                               "id long, courseid long, tags array<string>")
    assert sorted(r.postid for r in c.posts_by_tags_of(df, ["exam", "WEEK1 "]).collect()) == [1]
    assert sorted(r.postid for r in c.posts_by_tags_of(df, []).collect()) == [1, 2, 3]


def test_thread_cycles_and_missing_parents(spark):
    df = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (3, 1, 2), (4, 2, 5), (5, 2, 4), (6, 3, 99), (7, 3, 6)],
                               "id long, discussion long, parent long")
    got = {r.postid: (r.depth, r.root) for r in c.thread_depths_of(df).collect()}
    assert got == {1: (0, 1), 2: (1, 1), 3: (2, 1), 4: (None, None), 5: (None, None), 6: (None, None),
                   7: (None, None)}


def test_jobs_run_on_tables(spark, sf001):
    for job in (c.audit_deprecated_tags, c.audit_images, c.audit_empty_links, c.audit_tables, c.audit_embeds,
                c.audit_structure, c.audit_contrast, c.accessibility_summary, c.html_to_text, c.link_inventory,
                c.protect_emails, c.select_language, c.spam_term_mentions, c.forum_search, c.html_node_table):
        job(spark, sf001).collect()
    _, n = duckdb_rows(sf001, "select count(*) from forum_posts")
    assert c.html_to_text(spark, sf001).count() == n[0][0]
