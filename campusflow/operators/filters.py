"""Row filters used by reports and selectors, built from native predicates so they reach the scan."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Chained equality filters; ``None`` means no filter on that column.

    For yes/no fields an empty selection (``None`` or an empty list) keeps every row.
    """
    for col, value in values.items():
        if value is None or (isinstance(value, (list, tuple, set)) and not value):
            continue
        df = df.where(F.col(col) == F.lit(value))
    return df


def filter_ids(df: DataFrame, col: str, ids) -> DataFrame:
    """``col IN ids``; an empty list keeps every row (a selector with nothing chosen)."""
    chosen = list(dict.fromkeys(ids or []))
    return df.where(F.col(col).isin(chosen)) if chosen else df


def keyword_condition(cols: list[str], values: list[str], mode: str = "ANY") -> Column:
    """Case-insensitive ``LIKE %v%`` over the concatenation of ``cols``.

    Values are not escaped, so ``%`` and ``_`` inside a keyword act as wildcards. ANY is an
    OR of the matches, ALL an AND, NONE an AND of NOT LIKE; a null field fails all three.
    """
    words = list(dict.fromkeys(values or []))
    if not words:
        return F.lit(True)
    text = F.col(cols[0]) if len(cols) == 1 else F.concat_ws("", *[F.col(c) for c in cols])
    likes = [text.ilike(f"%{w}%") for w in words]
    mode = mode.upper()
    if mode == "NONE":
        likes = [~x for x in likes]
    if mode not in ("ANY", "ALL", "NONE"):
        raise ValueError(f"unknown keyword mode {mode!r}")
    out = likes[0]
    for x in likes[1:]:
        out = (out | x) if mode == "ANY" else (out & x)
    return F.coalesce(out, F.lit(False))


def filter_keywords(df: DataFrame, cols: list[str], values: list[str], mode: str = "ANY") -> DataFrame:
    return df.where(keyword_condition(cols, values, mode))


def filter_visible(df: DataFrame, show_hidden: bool = False, status_col: str = "status") -> DataFrame:
    """Drop rows whose status is ``hidden`` unless hidden rows are asked for; drafts stay."""
    if show_hidden:
        return df
    return df.where(~F.coalesce(F.col(status_col) == "hidden", F.lit(False)))


def wildcard_regex(pattern: str) -> str:
    """Whole-value, case-insensitive regex of a ``*``/``?`` pattern, where ``~`` escapes the next character."""
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "~" and i + 1 < len(pattern):
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "*" else "." if ch == "?" else re.escape(ch))
        i += 1
    return "(?is)^" + "".join(out) + "$"


def filter_wildcard(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose value matches the wildcard pattern; null and empty values never match."""
    value = F.col(col).cast("string")
    return df.where(F.coalesce((value != "") & value.rlike(wildcard_regex(pattern)), F.lit(False)))


def nest_columns(df: DataFrame, prefixes: dict[str, str]) -> DataFrame:
    """Turn ``alias_field`` columns of a joined row into one struct per alias (prefix -> struct name)."""
    taken, out = set(), []
    for prefix, name in prefixes.items():
        cols = [c for c in df.columns if c.startswith(prefix)]
        taken.update(cols)
        out.append(F.struct(*[F.col(c).alias(c[len(prefix):]) for c in cols]).alias(name))
    rest = [c for c in df.columns if c not in taken]
    return df.select(*rest, *out)


def filter_by_tags(items: DataFrame, item_tags: DataFrame, tags, item: str = "id", tag: str = "tag") -> DataFrame:
    """Items carrying every one of ``tags`` (case-insensitive); no tags keeps every item.

    Matches are counted per item and semi-joined back, so no item's tag list is gathered.
    """
    wanted = sorted({t.lower() for t in tags or []})
    if not wanted:
        return items
    hits = (item_tags.where(F.lower(F.col(tag)).isin(wanted))
            .groupBy(item).agg(F.count_distinct(F.lower(F.col(tag))).alias("n"))
            .where(F.col("n") == len(wanted)))
    return items.join(hits.select(item), item, "left_semi")
