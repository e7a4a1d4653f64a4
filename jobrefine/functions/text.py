"""Text helpers: case and space folding, tag cleaning, word sets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, used for trimming and collapsing.
_WS = r"(?U)\s"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode)."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def fold_text(c: Column) -> Column:
    """Lower-case, trim white space at both ends, collapse inner runs to one space."""
    return F.regexp_replace(strip_ws(F.lower(c)), rf"{_WS}+", " ")


def clean_tags(tags: Column) -> Column:
    """Lower-cased, stripped, non-empty tags, each once per posting."""
    cleaned = F.transform(tags, lambda t: strip_ws(F.lower(t)))
    kept = F.filter(cleaned, lambda t: t.isNotNull() & (t != F.lit("")))
    return F.array_distinct(F.coalesce(kept, F.array().cast("array<string>")))


def word_set(c: Column) -> Column:
    """Distinct maximal runs of Unicode letters or digits in the lower-cased text."""
    words = F.regexp_extract_all(F.lower(c), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.array_distinct(F.coalesce(words, F.array().cast("array<string>")))


def contains_any(c: Column, needles: Iterable[str]) -> Column:
    """True when any needle occurs in the text as a substring."""
    out = None
    for n in needles:
        term = c.contains(n)
        out = term if out is None else (out | term)
    return out if out is not None else F.lit(False)
