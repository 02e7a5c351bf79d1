"""Street addresses: split into number, name and suffix; standardise; key; read coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import col, strip

# Address texts that name no single street: the whole text is the street name.
NON_STREET_MARKERS = ("VARIOUS", "HOMELESS", "LAT:", "TRANSIENTS", "/")


def street_parts(c: str | Column) -> Column:
    """Struct(number, name, suffix) of a stripped address; markers are case-sensitive."""
    t = strip(col(c))
    no_slash = ~t.contains("/")
    before_bracket = F.substring_index(t, "[", 1)
    first_before = F.split(before_bracket, " +", 2).getItem(0)
    number = F.when(no_slash & first_before.rlike("^[0-9]"), first_before)
    special = F.lit(False)
    for m in NON_STREET_MARKERS:
        special = special | t.contains(m)
    first_word = F.split(t, " +", 2).getItem(0)
    rest = F.regexp_replace(t, "^[^ ]+ *", "")
    name = F.when(special, t).when(first_word.rlike("^[0-9]"), rest).otherwise(t)
    suffix = F.when(~special, F.regexp_extract(t, "([^ ]*)$", 1))
    return F.struct(number.alias("number"), name.alias("name"), suffix.alias("suffix"))


def standard_address(c: str | Column) -> Column:
    """Struct(street, intersection, address_key) of a stripped address.

    Text with '/' is an intersection with each '/' as ' & ', case kept. Other text is
    a street, upper-cased with one space after every comma. The key is the street or
    intersection upper-cased with all white space removed; entities and edges share it.
    """
    t = strip(col(c))
    is_cross = t.contains("/")
    intersection = F.when(is_cross, F.replace(t, F.lit("/"), F.lit(" & ")))
    street = F.when(~is_cross, F.regexp_replace(F.upper(t), r",\s*", ", "))
    key = F.regexp_replace(F.upper(F.coalesce(street, intersection)), r"\s", "")
    return F.struct(street.alias("street"), intersection.alias("intersection"), key.alias("address_key"))


def address_key(c: str | Column) -> Column:
    return standard_address(c)["address_key"]


_TRAILING_PAIR = r"\(\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*,\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*\)\s*$"


def trailing_coordinates(c: str | Column) -> Column:
    """Struct(lat, lon) of a final '(number, number)' group in multi-line text, else nulls (never 0.0)."""
    t = col(c)
    hit = t.rlike(_TRAILING_PAIR)
    lat = F.when(hit, F.regexp_extract(t, _TRAILING_PAIR, 1).try_cast("double"))
    lon = F.when(hit, F.regexp_extract(t, _TRAILING_PAIR, 2).try_cast("double"))
    return F.struct(lat.alias("lat"), lon.alias("lon"))
