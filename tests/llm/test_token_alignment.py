import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from campusflow.llm import token_alignment as alignment

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups_by_hand(text):
    """Groups of token ids of a whole text, encoded in one piece."""
    if not text:
        return []
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    of = alignment.byte_of_character()
    data = (" " + text).encode()
    a = [(i, bytes(of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes.fromhex(second.id_to_piece(i)[3:5]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
         for i in second.encode(text)]
    if b"".join(x for _, x in a) != data or b"".join(x for _, x in b) != data:
        return []
    ends = []
    for side in (a, b):
        at, found = 0, []
        for i, x in side:
            at += len(x)
            found.append((at, i))
        ends.append(found)
    cuts = sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]})
    return [tuple([i for e, i in side if lo < e <= hi] for side in ends) for lo, hi in zip([0, *cuts], cuts)]


def by_hand(texts):
    groups = [groups_by_hand(t) for t in texts]
    links = [Counter((a, b) for of_a, of_b in g for a in of_a for b in of_b) for g in groups]
    counts = Counter(pair for x in links for pair in x)
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    return [(sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), x.total(),
             sum(n for (a, b), n in x.items() if counts[a, b] == highest[a]), sum(n * counts[p] for p, n in x.items()),
             hashlib.sha256(";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g).encode()).hexdigest()
             if g else "") for g, x in zip(groups, links)], counts, highest


ODD = [" ", "  two  blanks ", "line\nnext \n line\n", "<s> <|endoftext|> </s>", "a▁b", " x 　 y", "漢字 かな 𝒳",
       "tab\t and \x1c sign", "a\x85 b", " " * 3000 + "x", "ab" * 15_000, "\u3042\u8a9e" * 50]


@pytest.mark.parametrize("links, chars", [(1 << 22, 1 << 20), (40, 100)])
def test_equals_plain_counts(spark, texts, monkeypatch, links, chars):
    """Many small runs give the same as one run."""
    monkeypatch.setattr(alignment, "RUN_LINKS", links)
    monkeypatch.setattr(alignment, "BATCH_CHARS", chars)
    texts = texts[:60] + texts[-11:-1] + ODD
    wanted, counts, highest = by_hand(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.aligned_documents(docs, *FILES).collect()}
    assert [got[i] for i in range(len(texts))] == wanted
    pairs = alignment.linked_pairs(alignment.aligned_runs(docs, *FILES)).collect()
    assert {(r.a, r.b): (r.documents, r.best) for r in pairs} == {
        (a, b): (n, n == highest[a]) for (a, b), n in counts.items()} and len(pairs) == len(counts)


def test_columns_and_odd_rows(docs, no_docs):
    """Extra columns do no harm, repeated rows and rows without an id stay, and an empty table gives none."""
    nameless = docs.selectExpr("cast(null as bigint) as doc_id", *[f"`{c}`" for c in docs.columns[1:]])
    got = alignment.aligned_documents(docs.union(docs).union(nameless), *FILES)
    assert got.count() == 3 * docs.count() and got.where("doc_id is null").count() == docs.count()
    assert alignment.aligned_documents(no_docs, *FILES).count() == 0


def test_runs_merge_in_steps(monkeypatch):
    monkeypatch.setattr(alignment, "FAN_IN", 3)
    runs = [{(a, b): a + b + k for a in range(k, 6) for b in range(4)} for k in range(8)]
    codes, counts, best = alignment.counted(
        alignment.packed([a << 32 | b for a, b in run], list(run.values())) if run else alignment.packed([], []) for run in runs)
    wanted = Counter()
    for run in runs:
        wanted.update(run)
    assert list(zip(codes.tolist(), counts.tolist())) == [(a << 32 | b, n) for (a, b), n in sorted(wanted.items())]
    assert best.tolist() == [b == 3 for _, b in sorted(wanted)]
