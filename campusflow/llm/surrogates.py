"""Surrogates for personal data: replacements of the same type, form, script and gender.

An entity's surrogate is made from a keyed hash, so it is the same wherever the entity stands, in any
document and any run with the same key. All distinct entities are then compared: where a surrogate
equals another entity's, or an entity that exists, the entity takes its next surrogate until all differ.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from bisect import bisect, insort

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.common import packed, read, unpacked
from campusflow.session import written_table

# Titles that a name follows, with the gender they tell.
TITLES = {"Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Herr": "m", "Frau": "f", "Monsieur": "m", "Madame": "f",
          "Señor": "m", "Señora": "f", "Dr": "", "Prof": "", "Господин": "m", "Госпожа": "f"}
_CAPITAL = r"[^\W\d_a-zа-я]"
# A part of a name, such as Roe or O'Brien; the ending of "Roe's" is none of it.
_PART = rf"(?!(?:{'|'.join(TITLES)})\b|I['’]){_CAPITAL}(?:(?:['’](?!s\b))?[^\W\d_])+"
# Initials and particles that stand before a part.
_LEAD = (rf"(?:{_CAPITAL}(?:\. ?| ))*"
         r"(?:(?:van(?: de[nr]?)?|von(?: de[mr])?|vom|de(?: l[ao]s?)?|del|della|di|da|dos|du|al|bin|ibn) )?")
NAME_PARTS = re.compile(rf"\b(?:{_PART}|(?P<initial>{_CAPITAL})(?=[. ]))")
# Calling codes of countries and of worldwide services.
COUNTRY = re.compile(
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|21[12368]|2[2346]\d|25[0-8]|29[01789]|35\d|37\d"
    r"|38[0-35-79]|42[013]|50\d|59\d|67[02-9]|68[0-35-9]|69[0-2]|80[08]|85[02356]|87[08]|88[0-368]|96[0-8]|97[0-79]|99[2-68])")
PATTERN = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]++(?<=\w)@\w[\w-]*(?:\.\w[\w-]*)+)"
    r"|(?P<card>(?<![\w.])(?!1\d{12}\b)\d(?:[ -]?\d){12,18}(?![\w]))"
    r"|(?P<phone>(?<!\w)\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\w)|(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\w)"
    r"|(?<![\w.-])(?:\d{3}([.-])\d{3}\4\d{4}|0\d{2,4}[ /]\d{6,8})(?![\w-]|\.\d))"
    r"|(?P<address>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d))"
    rf"|\b(?P<title>{'|'.join(TITLES)})\.? (?P<name>{_LEAD}{_PART}(?:(?:-| {_LEAD}){_PART})*)")
# What every number and every titled name that PATTERN finds contains, for Java's regular expressions. # stands for a digit,
# or for a character that a newer Unicode may have made one.
NUMBER_SIGN = r"(?=[+#])(?:\+#|(?:#{1,3}\.){3}#|#{3}[.-]#{4}|#[ /]#{6}|#(?:[ -]?#){12})".replace("#", r"[\p{Nd}\p{Cn}]")
TITLE_SIGN = rf"(?=[{''.join(sorted({t[0] for t in TITLES}))}])(?<!\w)(?:{'|'.join(TITLES)})\.? "
# Syllables of invented names by script, and the endings that mark them as a woman's or a man's.
SYLLABLES = {"latin": "ba be bi bo da de di do fa fe ga go ka ke ki la le li lo ma me mi mo na ne ni no pa pe ra re ri ro sa "
                      "se ta te ti to va ve vi".split(),
             "cyrillic": "ба бе ви во га да де до за ка ки ла ле ли ма ми на не но па ра ре ри ро са се та те ти".split()}
ENDINGS = {"latin": {"f": "na", "m": "n", "": "s"}, "cyrillic": {"f": "на", "m": "н", "": "с"}}


def luhn(digits: str) -> int:
    """The check digit that completes a card number."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return -total % 10


class _Stream:
    """Numbers drawn from the keyed hash of an entity and its attempt."""

    def __init__(self, key: bytes, kind: str, value: str, attempt: int):
        seed = hashlib.blake2b(f"{kind}\0{value}\0{attempt}".encode(), key=key, digest_size=32).digest()
        self.number = int.from_bytes(hashlib.shake_256(seed).digest(128), "big")

    def below(self, n: int) -> int:
        self.number, drawn = divmod(self.number, n)
        return drawn


def _like(text: str, draw: _Stream) -> str:
    """Other digits for digits and other letters for letters; all else stays."""
    out = []
    for c in text:
        if c.isdecimal():
            out.append(str(draw.below(10)))
        elif c.isalpha():
            letter = chr(97 + draw.below(26))
            out.append(letter.upper() if c.isupper() else letter)
        else:
            out.append(c)
    return "".join(out)


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The ``attempt``-th replacement of an entity; ``kind`` of a name part ends with its gender."""
    draw = _Stream(key, kind, value, attempt)
    if kind == "email":
        local, _, host = value.partition("@")
        # Two more letters, as short local parts leave too few choices. The host is one that nobody can own.
        return f"{_like(local, draw)}{_like('aa' + 'a' * min(attempt, 8), draw)}@{_like(host.split('.')[0], draw)}.example.com"
    if kind == "address":
        # Private addresses first, then those that nobody uses, then any: they never run out.
        first = 10 if attempt < 8 else 240 + draw.below(16) if attempt < 16 else draw.below(256)
        return ".".join(map(str, [first, *(draw.below(256) for _ in range(3))]))
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        new = digits[0] + _like(digits[1:-1], draw)
        valid = luhn(digits[:-1]) == int(digits[-1])
        rest = iter(new + str((luhn(new) + (0 if valid else 1 + draw.below(9))) % 10))
        return "".join(next(rest) if c.isdecimal() else c for c in value)
    if kind == "phone":
        # A short number may have too few others of its country: after some attempts the code changes too.
        country = COUNTRY.match(value) if attempt < 8 else None
        head = country[0] if country else ""
        return head + _like(value[len(head):], draw)
    script = "cyrillic" if re.search("[а-яё]", value, re.I) else "latin"
    parts = SYLLABLES[script]
    if kind == "initial":
        return parts[draw.below(len(parts))][0].upper()
    name = "".join(parts[draw.below(len(parts))] for _ in range(3 + attempt // 8))
    return (name + ENDINGS[script][kind.partition("-")[2]]).capitalize()


def _name_parts(name: str, gender: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of the parts of a name; those after its last blank are the family name."""
    family, found = name.rfind(" ") + 1, []
    for m in NAME_PARTS.finditer(name):
        if m[0][0].islower():
            break
        kind = "initial" if m["initial"] else "family-" if m.start() >= family else f"given-{gender}"
        found.append((m.start(), m.end(), kind, m[0].replace("’", "'")))
    return found


def _add_mentions(text: str, names: dict[str, str], found: list[tuple[int, int, str, str]]) -> None:
    """Add to the sorted ``found`` every other place where a part of ``names`` stands as a word."""
    for value in sorted(names, key=len, reverse=True):
        for spelt in {value, value.replace("'", "’")}:
            start = text.find(spelt)
            while start >= 0:
                end = start + len(spelt)
                if not (text[max(start - 1, 0):start].isalnum() or text[end:end + 1].isalnum()):
                    k = bisect(found, (start,))
                    if (k == 0 or found[k - 1][1] <= start) and (k == len(found) or found[k][0] >= end):
                        insort(found, (start, end, names[value], value))
                start = text.find(spelt, end)


def entities(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of each entity in order; equal values name the same one.

    The parts of a name are entities of their own, so "Ms Ada Roe" and "Ms Roe" keep their family name in common.
    A part that follows a title anywhere in the text is found at all its places, with or without a title.
    """
    found, names = [], {}
    for m in PATTERN.finditer(text):
        if m["name"]:
            at = m.start("name")
            for start, end, kind, value in _name_parts(m["name"], TITLES[m["title"]]):
                if kind != "initial":
                    kind = names.setdefault(value, kind)
                found.append((at + start, at + end, kind, value))
        else:
            kind = m.lastgroup
            found.append((m.start(), m.end(), kind, m[0].lower() if kind == "email" else m[0]))
    _add_mentions(text, names, found)
    return found


def may_have_entities(text: Column) -> Column:
    """Whether ``entities`` can find any: never false where it does, and far cheaper."""
    return F.coalesce(text.contains("@") | text.rlike(NUMBER_SIGN) | text.rlike(TITLE_SIGN), F.lit(False))


def _names(key: bytes):
    @F.arrow_udf("string")
    def name(kinds: pa.Array, values: pa.Array, attempts: pa.Array) -> pa.Array:
        return pa.array([surrogate(key, *row) for row in zip(*(c.to_pylist() for c in (kinds, values, attempts)))], pa.string())

    return name


def distinct_surrogates(found: DataFrame, key: bytes) -> DataFrame:
    """Entities (``kind``, ``value``) that need another than their first surrogate, with its ``attempt``.

    ``found`` has each entity once. Of those that meet at a surrogate, the first in order keeps it.
    """
    name, asked = _names(key), found.withColumn("attempt", F.lit(0))
    while True:
        named = written_table(asked.withColumn("surrogate", name("kind", "value", "attempt")), "surrogates")
        same = named.groupBy("surrogate").agg(F.count("*").alias("n"), F.min(F.struct("kind", "value")).alias("first"))
        shared = named.join(same.where("n > 1"), "surrogate").where(F.struct("kind", "value") != F.col("first"))
        real = named.join(found.select(F.col("value").alias("surrogate")).distinct(), "surrogate", "left_semi")
        clash = written_table(shared.select("kind", "value").union(real.select("kind", "value")).distinct(), "surrogate-clashes")
        if clash.isEmpty():
            return named.where("attempt > 0").select("kind", "value", "attempt")
        asked = named.join(clash.withColumn("clash", F.lit(1)), ["kind", "value"], "left").select(
            "kind", "value", (F.col("attempt") + F.coalesce("clash", F.lit(0))).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """The packed documents with personal data replaced in ``text``, and ``n_replaced``.

    E-mail addresses, card and phone numbers, IP addresses and names after a title are replaced, and
    all other mentions of these names in the same text. A null text stays null. Rows that share a doc_id are taken as one document; every row is kept.
    Texts that cannot have any such data stay out of the search and of the join with the entities' attempts.
    """
    kind = "array<struct<kind:string,value:string>>"

    @F.arrow_udf(kind)
    def find(texts: pa.Array) -> pa.Array:
        # There are too few letters for initials to differ, so they take no part in the comparison.
        return pa.array([[{"kind": k, "value": v} for _, _, k, v in entities(t.as_py() or "") if k != "initial"] for t in texts],
                        pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))

    likely = may_have_entities(F.col("text"))
    searched, others = docs.where(likely), docs.where(~likely)
    places = written_table(searched.select("doc_id", F.explode(find("text")).alias("e")).select("doc_id", "e.*").distinct(), "entities")
    again = distinct_surrogates(places.select("kind", "value").distinct(), key)
    attempts = places.join(again, ["kind", "value"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("kind", "value", "attempt")).alias("attempts"))

    @F.arrow_udf("struct<text:string,n:bigint>")
    def replace(texts: pa.Array, attempts: pa.Array) -> pa.Array:
        out = []
        for text, known in zip(texts.to_pylist(), attempts.to_pylist()):
            turn = {(a["kind"], a["value"]): a["attempt"] for a in known or []}
            done, pieces, n = 0, [], 0
            for start, end, kind, value in entities(text or ""):
                pieces += [text[done:start], surrogate(key, kind, value, turn.get((kind, value), 0))]
                done, n = end, n + 1
            out.append({"text": text if text is None else "".join(pieces) + text[done:], "n": n})
        return pa.array(out, pa.struct([("text", pa.string()), ("n", pa.int64())]))

    replaced = (packed(searched).join(attempts, "doc_id", "left").withColumn("new", replace("text", "attempts"))
                .select("doc_id", F.col("new.text").alias("text"), "rest", F.col("new.n").alias("n_replaced")))
    return replaced.unionByName(packed(others).withColumn("n_replaced", F.lit(0).cast("bigint")))


def private_documents(spark: SparkSession, sf_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with surrogates in place of personal data.

    Who knows ``key`` can tell which surrogate a name gets, so keep it secret. Without one, a new key is drawn:
    the surrogates of two runs then have nothing in common.
    """
    return replace_personal_data(read(spark, sf_dir, "documents"), key or secrets.token_bytes(32)).select("doc_id", "text", "n_replaced")
