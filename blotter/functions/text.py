"""Trimming, blank handling and white-space clean-up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space as Java and Python see it: spaces, tabs, newlines, form feeds.
_OUTER_WS = r"^\s+|\s+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing spaces, tabs and newlines (Spark's trim only removes spaces)."""
    return F.regexp_replace(col(c), _OUTER_WS, "")


def blank_to_null(c: str | Column) -> Column:
    """Null when the value is null or empty; the value unchanged otherwise."""
    c = col(c)
    return F.when(c != "", c)


def clean(c: str | Column) -> Column:
    """Stripped text, with blank (empty after stripping) as null."""
    return blank_to_null(strip(c))


def collapse(c: str | Column) -> Column:
    """Stripped text with every inner run of white space replaced by one space."""
    return F.regexp_replace(strip(c), r"\s+", " ")


def clean_collapsed(c: str | Column) -> Column:
    return blank_to_null(collapse(c))


def clean_upper(c: str | Column) -> Column:
    return F.upper(clean(c))


def words(c: str | Column) -> Column:
    """Array of the words of a stripped text, split on runs of white space; empty text gives []."""
    s = strip(c)
    return F.when(s == "", F.array().cast("array<string>")).otherwise(F.split(s, r"\s+"))


def compound(c: str | Column, pattern: str, names: Sequence[str]) -> Column:
    """Struct of the groups of ``pattern`` where it fits the whole text, else all nulls. Earlier groups take what they can."""
    c, whole = col(c), f"(?s)^{pattern}$"
    fits = c.rlike(whole)
    return F.struct(*(F.when(fits, F.regexp_extract(c, whole, i)).alias(n) for i, n in enumerate(names, 1)))


def joined_text(separator: str, *parts: Column) -> Column:
    """The parts that are not null, joined; null if there are none."""
    return blank_to_null(F.concat_ws(separator, *parts))
