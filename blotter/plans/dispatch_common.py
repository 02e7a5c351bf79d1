"""Shared pieces of the dispatch jobs: tables, newest versions, parsed times and person routing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import dates
from blotter.functions.names import is_organisation, without_digits
from blotter.functions.text import clean

STAFF, CALLS, UNITS, PERSONS = "dispatch_staff", "dispatch_calls", "dispatch_units", "dispatch_persons"
VEHICLE_FIELDS = ("MAKE", "MODEL", "LIC", "LIS")
UNIT_TIMES = {"dispatched": "TimeDisp", "enroute": "TimeEnroute", "arrived": "TimeArr", "completed": "TimeComp",
              "received": "Timercvd"}


def newest_versions(df: DataFrame, key: str, version: str = "upsize_ts") -> DataFrame:
    """The row with the greatest ``version`` per ``key`` (copies share a version, so any copy will do).

    A ``max_by`` aggregate rather than a window: it combines map-side, so a key
    with very many versions never gathers them all in one task.
    """
    others = [c for c in df.columns if c != key]
    latest = F.max_by(F.struct(*[F.col(f"`{c}`") for c in others]), F.col(version))
    return df.groupBy(key).agg(latest.alias("_v")).select(key, "_v.*")


def wall(c: str) -> Column:
    """Dispatch text time as local wall-clock time (UTC session rendering)."""
    return dates.parse_wall(c, dates.DISPATCH_LAYOUTS)


def instant_of(wall_col: Column) -> Column:
    return dates.wall_to_instant(wall_col, dates.DISPATCH_ZONE)


def is_person(name: Column) -> Column:
    """A person party: the name without digits is not blank and holds no organisation word."""
    t = without_digits(name)
    return F.coalesce(t.isNotNull() & (t != "") & ~is_organisation(name), F.lit(False))


def has_vehicle() -> Column:
    present = [clean(c).isNotNull() for c in VEHICLE_FIELDS]
    out = present[0]
    for p in present[1:]:
        out = out | p
    return out


def with_route(df: DataFrame) -> DataFrame:
    """Add is_person, has_vehicle and route (person_vehicle, person, vehicle or none); routes partition the rows."""
    staged = df.withColumns({"is_person": is_person(F.col("OName")), "has_vehicle": has_vehicle()})
    p, v = F.col("is_person"), F.col("has_vehicle")
    route = F.when(p & v, "person_vehicle").when(p, "person").when(v, "vehicle").otherwise("none")
    return staged.withColumn("route", route)
