"""Parsing wall-clock date text in several layouts, with two-digit year windows and zones.

A layout is a Spark datetime pattern. Text is tried against each layout in order
and the first that fits wins. Patterns with a two-digit year (``yy``) are
resolved into a 100-year window that starts at ``pivot_year`` instead of Spark's
fixed 2000-2099 window. Sessions run in UTC (see ``blotter.session.use_utc``),
so a parsed wall-clock value renders as the text it came from.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import col, strip

# Dispatch database text times: date, time, optional fraction of a second.
DISPATCH_LAYOUTS = ("yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]",)
DISPATCH_ZONE = "America/Chicago"

# Agency arrest files: each agency writes dates its own way; fixed offset, no daylight saving.
AGENCY_LAYOUTS = ("M/d/yy", "M/d/yy H:mm", "M/d/yyyy", "M/d/yyyy h:mm:ss a", "yyyy-MM-dd HH:mm:ss.SSS")
AGENCY_ZONE = "-06:00"

# Jail extracts: day-month-name-year, or US dates with an optional time; no zone.
JAIL_LAYOUTS = ("dd-MMM-yy", "MM/dd/yyyy", "MM/dd/yyyy HH:mm:ss")

# Birth dates in dispatch person rows.
DISPATCH_DOB_LAYOUTS = ("yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy", "MM/dd/yy")

DEFAULT_PIVOT_YEAR = 1930


def _two_digit_year(layout: str) -> bool:
    # A run of exactly two y letters, not part of yyyy.
    return re.search(r"(?<!y)yy(?!y)", layout) is not None


def parse_wall(c: str | Column, layouts: Sequence[str], pivot_year: int = DEFAULT_PIVOT_YEAR) -> Column:
    """Wall-clock timestamp of stripped text in the first layout that fits, else null.

    Never raises: impossible dates and unknown layouts give null. Pass an already
    stripped column (see ``with_walls``) when several expressions use the result.
    """
    text = col(c) if isinstance(c, Column) else strip(col(c))
    tries = []
    for layout in layouts:
        ts = F.try_to_timestamp(text, F.lit(layout))
        if _two_digit_year(layout):
            ts = _window_year(ts, pivot_year)
        tries.append(ts)
    return F.coalesce(*tries) if len(tries) > 1 else tries[0]


def _window_year(ts: Column, pivot_year: int) -> Column:
    # Spark reads yy as 2000-2099; move it into [pivot_year, pivot_year + 100).
    if pivot_year <= 2000:
        back = F.when(F.year(ts) >= pivot_year + 100, 100).otherwise(0)
    else:
        back = F.when(F.year(ts) < pivot_year, -100).otherwise(0)
    return ts - F.make_interval(years=back)


def with_walls(df: DataFrame, spec: Mapping[str, tuple[str, Sequence[str]]], placeholders: Sequence[str] = (),
               contains: Sequence[str] = ("#",), pivot_year: int = DEFAULT_PIVOT_YEAR) -> DataFrame:
    """Add parsed wall-clock columns in stages, so each text is stripped and parsed once.

    ``spec`` maps an output name to (source column, layouts). For each output three
    columns are added: ``<out>`` (the wall-clock value or null), ``<out>_text`` (the
    stripped text, null when blank) and ``<out>_failed`` (text present, not a
    placeholder, and no layout fits).
    """
    texts = {f"{o}_text": F.nullif(strip(F.col(f"`{c}`")), F.lit("")) for o, (c, _) in spec.items()}
    staged = df.withColumns(texts)
    walls = {}
    for o, (_, layouts) in spec.items():
        t = F.col(f"{o}_text")
        skip = t.isin(*placeholders) if placeholders else F.lit(False)
        for s in contains:
            skip = skip | t.contains(s)
        walls[f"{o}_skip"] = F.coalesce(skip, F.lit(False))
        walls[o] = F.when(~F.coalesce(skip, F.lit(False)), parse_wall(t, layouts, pivot_year))
    staged = staged.withColumns(walls)
    fails = {f"{o}_failed": F.col(f"{o}_text").isNotNull() & ~F.col(f"{o}_skip") & F.col(o).isNull() for o in spec}
    return staged.withColumns(fails).drop(*[f"{o}_skip" for o in spec])


def wall_to_instant(wall: Column, zone: str) -> Column:
    """The instant at which clocks in ``zone`` (a region or a fixed offset) showed ``wall``."""
    return F.to_utc_timestamp(wall, zone)


def to_ntz(wall: Column) -> Column:
    """Wall-clock value as a timestamp without zone."""
    return wall.cast("timestamp_ntz")


def parse_instant(c: str | Column, layouts: Sequence[str], zone: str, pivot_year: int = DEFAULT_PIVOT_YEAR) -> Column:
    return wall_to_instant(parse_wall(c, layouts, pivot_year), zone)


def parse_ntz(c: str | Column, layouts: Sequence[str], pivot_year: int = DEFAULT_PIVOT_YEAR) -> Column:
    return to_ntz(parse_wall(c, layouts, pivot_year))


def parse_date(c: str | Column, layouts: Sequence[str], pivot_year: int = DEFAULT_PIVOT_YEAR) -> Column:
    return F.to_date(parse_wall(c, layouts, pivot_year))


def dispatch_instant(c: str | Column) -> Column:
    """Dispatch text time (local to the dispatch centre) as a UTC instant."""
    return parse_instant(c, DISPATCH_LAYOUTS, DISPATCH_ZONE)


def dispatch_wall(c: str | Column) -> Column:
    return parse_wall(c, DISPATCH_LAYOUTS)


def agency_instant(c: str | Column) -> Column:
    return parse_instant(c, AGENCY_LAYOUTS, AGENCY_ZONE)


JAIL_PLACEHOLDERS = ("0", "-1", "CNTM")


def hours_between(later: Column, earlier: Column) -> Column:
    """Hours from ``earlier`` to ``later`` as a double, exact to the microsecond."""
    micros = F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))
    return micros / F.lit(3_600_000_000.0)


def seconds_between(later: Column, earlier: Column) -> Column:
    micros = F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))
    return micros / F.lit(1_000_000.0)
