"""Numbers and yes/no flags read from text without ever raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import col, strip

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

TRUE_TOKENS = ("1", "true", "yes")
FALSE_TOKENS = ("0", "false", "no")


def strict_int(c: str | Column) -> Column:
    """Integer when the whole stripped text is an integer in range, else null."""
    t = strip(col(c))
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))


def strict_long(c: str | Column) -> Column:
    t = strip(col(c))
    return F.when(t.rlike(_INTEGER), t.try_cast("long"))


def as_double(c: str | Column) -> Column:
    """Decimal text as a double, else null (no exponents, NaN or infinities)."""
    t = strip(col(c))
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def lenient_int(c: str | Column) -> Column:
    """Decimal text truncated toward zero to an integer; null when not a number or out of range."""
    return as_double(c).try_cast("int")


def bool_tokens(c: str | Column) -> Column:
    """true for 1/true/yes, false for 0/false/no (any case, stripped), else null."""
    t = F.lower(strip(col(c)))
    return F.when(t.isin(*TRUE_TOKENS), True).when(t.isin(*FALSE_TOKENS), False)


def bool_true_only(c: str | Column) -> Column:
    """true for 1/true/yes, false for any other text, null for null."""
    t = F.lower(strip(col(c)))
    return F.when(t.isNull(), None).otherwise(t.isin(*TRUE_TOKENS))


def bool_present(c: str | Column) -> Column:
    return col(c).isNotNull()
