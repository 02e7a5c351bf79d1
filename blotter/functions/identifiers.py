"""Identifiers: phone numbers, case-number stems, officer ids, UUIDs and entity ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import clean, col, strip


def phone_digits(c: str | Column) -> Column:
    """Phone text with '(', ')', '-' and spaces removed; other characters kept."""
    return F.translate(col(c), "()- ", "")


def case_stem(c: str | Column) -> Column:
    """Text before the first hyphen that is directly followed by a letter (17-123-AR gives 17-123)."""
    return F.regexp_replace(col(c), r"(?s)-\p{L}.*$", "")


def officer_id(c: str | Column) -> Column:
    """Officer id stripped, with a leading x_ (any case) inactive marker removed; blank is null."""
    return clean(F.regexp_replace(strip(col(c)), r"^[xX]_", ""))


def officer_inactive(c: str | Column) -> Column:
    """true when the stripped id carries the x_ inactive marker, false when otherwise not blank."""
    t = clean(c)
    return F.when(t.isNotNull(), F.lower(t).startswith("x_"))


def canonical_uuid(c: str | Column) -> Column:
    """Lower-case canonical UUID text, or null when the text is not a UUID."""
    t = F.lower(strip(col(c)))
    return F.when(t.rlike(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"), t)


def encode_part(c: Column) -> Column:
    """Key part as text that cannot collide: N for null, V<length>:<value> otherwise."""
    s = c.cast("string")
    return F.coalesce(F.concat(F.lit("V"), F.length(s).cast("string"), F.lit(":"), s), F.lit("N"))


def entity_id(set_name: str, *parts: Column) -> Column:
    """Repeatable id of a typed natural key within an entity set.

    SHA-256 over the set name and each encoded part. Equal keys get equal ids in
    every run and partitioning; keys whose plain concatenations coincide, or that
    differ only by a null versus the text 'N' or 'null', get different ids.
    A wholly null key gives a null id.
    """
    head = F.lit(f"{len(set_name)}:{set_name}")
    digest = F.sha2(F.concat_ws("|", head, *[encode_part(p) for p in parts]), 256)
    any_part = F.coalesce(*[p.cast("string") for p in parts]) if len(parts) > 1 else parts[0]
    return F.when(any_part.isNotNull(), digest)


def prefixed(prefix: Column, value: Column, sep: str = ":") -> Column:
    """prefix + sep + value, null when the value is null."""
    return F.when(value.isNotNull(), F.concat(prefix, F.lit(sep), value))


def first_known(*ids: Column) -> Column:
    """The first id that is not null, marked with its place so that ids of different kinds never meet."""
    return F.coalesce(*(prefixed(F.lit(str(i)), c) for i, c in enumerate(ids, 1)))


def encoded_key(*parts: Column) -> Column:
    """Text parts in base64, joined by '|'; a null part is left empty."""
    encoded = (F.coalesce(F.translate(F.base64(F.encode(p, "UTF-8")), "\r\n", ""), F.lit("")) for p in parts)
    return F.concat_ws("|", *encoded)
