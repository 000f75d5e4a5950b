import random

import pytest

from campusflow.llm import licence_scan


def test_size_bounds_lose_no_template():
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 30))) for _ in range(300)]
    known = [(f"t{k}", t) for k, t in enumerate(texts[:40])]
    for least in (0.3, 0.6, 0.8):
        templates = licence_scan.Templates(known, least)
        for text in texts[40:]:
            a = licence_scan.bigrams(text)
            dice = [2 * len(a & b) / (len(a) + len(b)) for _, t in known if (b := licence_scan.bigrams(t))]
            best = templates.best(a)
            assert (best[0] if best else None) == (max(dice) if max(dice) >= least else None)


def test_finds_notices(spark, docs, no_docs):
    mit = next(t for n, t in licence_scan.TEMPLATES if n == "MIT" and len(t) > 500)
    words = mit.split(" ")
    wrapped = "\n".join(" ".join(words[k:k + 12]) for k in range(0, len(words), 12))
    texts = [(1, "Some text.\n  licensed under the APACHE license, version 2.0\nmore"), (2, f"Title\n\n{wrapped}\n\nEnd"),
             (3, "A licence to fish is needed here."), (4, None), (5, "")]
    found = licence_scan.find_licences(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert [(r.doc_id, r.licence, r.first_line) for r in found] == [(1, "Apache-2.0", 1), (2, "MIT", 2)]
    assert found[1].last_line == 2 + (len(words) - 1) // 12
    assert licence_scan.find_licences(docs).count() == 0 and licence_scan.find_licences(no_docs).count() == 0


@pytest.mark.parametrize("text", ["", " ", "..."])
def test_no_words_no_bigrams(text):
    assert not licence_scan.bigrams(text)


@pytest.mark.parametrize("name,breaks", [
    ("MIT", ["The above copyright", "THE SOFTWARE IS"]), ("Apache-2.0", ["You may obtain", "http:", "Unless required"]),
    ("BSD-2-Clause", ["1. Redis", "2. Redis", "THIS SOFTWARE IS"]), ("BSD-3-Clause", ["1. Redis", "2. Redis", "3. Neither", "THIS SOFTWARE IS"])])
def test_whole_licences_with_blank_lines(spark, name, breaks):
    text = next(t for n, t in licence_scan.TEMPLATES if n == name and len(t) > 400)
    for at in breaks:
        text = text.replace(at, "\n\n" + at)
    text = f"Tide tables\n\nCopyright (c) 2020 Some Author\n\n{text}\n\nThe tables begin here, with the moon of May.\n\nEnd"
    found = licence_scan.find_licences(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).collect()
    assert [(r.licence, r.first_line, r.last_line) for r in found] == [(name, 4, 4 + 2 * len(breaks))]


def test_many_short_paragraphs(spark):
    text = "of the\n\n" * 50_000 + "\n\n".join(f"to the {k} of the software" for k in range(2_000))
    assert licence_scan.find_licences(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).count() == 0
