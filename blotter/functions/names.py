"""Person names split into first, middle and last in the layouts sources use.

All splitting happens with native string and array functions over whole columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import col, strip, words

# Whole words that mark a party as an organisation or unit rather than a person.
ORGANISATION_WORDS = (
    "UNIVERSITY EMS ENGINE FIRE RESCUE JCAS AMB JCSO UNITS UI DPS HONDA LP REHABILITATION "
    "INC IOWA ADT VERIZON SPRINT SANDWICHES AT&T BLDG CENTER CELLULAR INTERNATIONAL SCIENCES"
).split()

# Generational suffixes, matched as whole upper-case words.
SUFFIX_WORDS = ("JR", "JR.", "SR", "SR.", "I", "II", "III", "IV", "V", "VI")

_WORD_EDGE_BEFORE = r"(?<![\p{L}\p{N}_])"
_WORD_EDGE_AFTER = r"(?![\p{L}\p{N}_])"


def _alternation(items) -> str:
    import re

    return "|".join(re.escape(w) for w in sorted(items, key=len, reverse=True))


ORGANISATION_PATTERN = "(?i)" + _WORD_EDGE_BEFORE + "(" + _alternation(ORGANISATION_WORDS) + ")" + _WORD_EDGE_AFTER
# A suffix token stands between white space or commas and the text's ends.
SUFFIX_PATTERN = r"(?<![^\s,])(" + _alternation(SUFFIX_WORDS) + r")(?![^\s,])"
TRAILING_SUFFIX_PATTERN = r"(?:^|\s+)(" + _alternation(SUFFIX_WORDS) + r")$"


def without_digits(c: str | Column) -> Column:
    return strip(F.regexp_replace(col(c), r"[0-9]", ""))


def is_organisation(c: str | Column) -> Column:
    """true when the name, with digits removed, holds an organisation word (case-insensitive, whole word)."""
    return without_digits(c).rlike(ORGANISATION_PATTERN)


def _before_first_comma(t: Column) -> Column:
    return F.substring_index(t, ",", 1)


def _after_first_comma(t: Column) -> Column:
    return F.regexp_extract(t, r"(?s)^[^,]*,(.*)$", 1)


def free_text_parts(c: str | Column) -> Column:
    """Struct(is_org, first_name, middle_names, last_name) of a free-text dispatch name.

    Digits are removed first. Organisations get null parts. 'LAST, FIRST MIDDLE…'
    when there is a comma, otherwise 'FIRST MIDDLE… LAST'; one word is both first
    and last.
    """
    t = without_digits(c)
    org = t.rlike(ORGANISATION_PATTERN)
    has_comma = t.contains(",")
    after = words(_after_first_comma(t))
    all_words = words(t)
    n = F.size(all_words)
    comma_last = F.nullif(strip(_before_first_comma(t)), F.lit(""))
    plain_middle = F.when(n > 2, F.slice(all_words, 2, n - 2)).otherwise(F.array().cast("array<string>"))
    first = F.when(has_comma, F.get(after, 0)).otherwise(F.get(all_words, 0))
    middle = F.when(has_comma, F.when(F.size(after) > 1, F.slice(after, 2, F.size(after))).otherwise(
        F.array().cast("array<string>"))).otherwise(plain_middle)
    last = F.when(has_comma, comma_last).otherwise(F.get(all_words, n - 1))
    usable = t.isNotNull() & (t != "") & ~org
    return F.struct(
        org.alias("is_org"),
        F.when(usable, first).alias("first_name"),
        F.when(usable, middle).alias("middle_names"),
        F.when(usable, last).alias("last_name"),
    )


def last_first_one_middle(c: str | Column) -> Column:
    """Struct(first_name, middle_name, last_name) of 'LAST, FIRST MIDDLE' keeping one middle word.

    Without a comma the whole text is the last name. The part after the first comma
    runs to the next comma; when it is at most one character, first and middle are null.
    """
    t = strip(col(c))
    has_comma = t.contains(",")
    part = F.substring_index(_after_first_comma(t), ",", 1)
    w = words(part)
    ok = has_comma & (F.length(part) > 1)
    return F.struct(
        F.when(ok, F.get(w, 0)).alias("first_name"),
        F.when(ok, F.get(w, 1)).alias("middle_name"),
        F.when(has_comma, strip(_before_first_comma(t))).otherwise(t).alias("last_name"),
    )


def last_first_all_middles(c: str | Column) -> Column:
    """Struct(first_name, middle_name, last_name) of 'LAST, FIRST MIDDLE…', every later word a middle name."""
    t = strip(col(c))
    has_comma = t.contains(",")
    w = words(_after_first_comma(t))
    rest = F.when(F.size(w) > 1, F.array_join(F.slice(w, 2, F.size(w)), " "))
    return F.struct(
        F.when(has_comma, F.get(w, 0)).alias("first_name"),
        F.when(has_comma, rest).alias("middle_name"),
        F.when(has_comma, strip(_before_first_comma(t))).otherwise(t).alias("last_name"),
    )


def suffixes(c: str | Column) -> Column:
    """Sorted distinct generational suffix words anywhere in the name."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(col(c), F.lit(SUFFIX_PATTERN), 1)))


def without_suffixes(c: str | Column) -> Column:
    """The name with suffix words removed and the white space left behind collapsed."""
    return strip(F.regexp_replace(F.regexp_replace(col(c), SUFFIX_PATTERN, ""), r"\s+", " "))


def first_middle_last(c: str | Column) -> Column:
    """Struct(first_name, middle_name, last_name) of 'FIRST [MIDDLE] LAST': word 0, word 1 of three or more, final word."""
    w = words(c)
    n = F.size(w)
    return F.struct(
        F.get(w, 0).alias("first_name"),
        F.when(n > 2, F.get(w, 1)).alias("middle_name"),
        F.get(w, n - 1).alias("last_name"),
    )


def match_name(c: str | Column) -> Column:
    """Upper-cased, stripped, collapsed name with one trailing suffix word removed, for matching.

    A name that is blank or nothing but a suffix is null.
    """
    t = F.upper(F.regexp_replace(strip(col(c)), r"\s+", " "))
    return F.nullif(strip(F.regexp_replace(t, TRAILING_SUFFIX_PATTERN, "")), F.lit(""))


def surname_first(c: str | Column) -> Column:
    """Struct(first_name, middle_name, last_name) of 'LAST FIRST MIDDLE…' split at white space.

    JR and SR, in any case, with or without dots and commas, are taken out first and follow the last
    name as ' Jr' or ' Sr'; ' Jr' if both occur. Commas of the last name go. Missing parts are null.
    """
    everything = words(c)
    junior = F.exists(everything, lambda w: w.rlike(r"(?i)^,*JR[.,]*$"))
    senior = F.exists(everything, lambda w: w.rlike(r"(?i)^,*SR[.,]*$"))
    rest = F.filter(everything, lambda w: ~w.rlike(r"(?i)^,*(JR|SR)[.,]*$"))
    last = F.nullif(F.replace(F.get(rest, 0), F.lit(",")), F.lit(""))
    return F.struct(
        F.get(rest, 1).alias("first_name"),
        F.when(F.size(rest) > 2, F.array_join(F.slice(rest, 3, F.size(rest)), " ")).alias("middle_name"),
        F.concat(last, F.when(junior, " Jr").when(senior, " Sr").otherwise("")).alias("last_name"),
    )
