"""The sizes of all sets of the dispatch graph, counted again in plain Python."""

import datetime as dt
import os
import re

from blotter.plans.dispatch_common import with_route
from blotter.plans.dispatch_graph import dispatch_graph


def key(value):
    return (value or "").strip() or None


def badge(value):
    return key(re.sub("^[xX]_", "", (value or "").strip()))


def time(value):
    try:
        return dt.datetime.fromisoformat((value or "").strip())
    except ValueError:
        return None


def address(value):
    return re.sub(r"\s", "", (value or "").upper().replace("/", "&")) or None


def phone(value):
    return key(re.sub("[()\\- ]", "", value or ""))


def expected(spark, folder):
    def rows(name):
        return spark.read.parquet(os.path.join(folder, f"dispatch_{name}.parquet"))

    staff, calls, units = (rows(n).collect() for n in ("staff", "calls", "units"))
    people = with_route(rows("persons")).collect()
    named = [r for r in people if r.is_person]
    users = {}
    for r in staff:
        if badge(r.OfficerId):
            users[badge(r.OfficerId)] = min(r.SystemUserId, users.get(badge(r.OfficerId), r.SystemUserId))
    operator = lambda r: int(r.Operator) if re.fullmatch(r"\s*[+-]?\d+\s*", r.Operator or "") else None
    personnel = {r.SystemUserId for r in staff} | {operator(r) for r in calls} | {users.get(badge(r.OfficerID), badge(r.OfficerID)) for r in units}
    unit = lambda r: (key((r.Unit or "").upper()), time(r.TimeDisp), time(r.TimeComp))
    vehicle = lambda r: tuple(key((r[c] or "").upper()) for c in ("MAKE", "MODEL", "LIC", "LIS"))
    personnel -= {None}
    return {
        "call": {r.Dis_ID for r in calls},
        "person": personnel | {("id", r.ID) for r in named},
        "personnel": personnel,
        "works_as": personnel,
        "unit": {unit(r) for r in units if any(unit(r))},
        "zone": {key(r.ZONE_ID) for r in calls} - {None},
        "address": {address(r.LAddress) for r in calls} | {address(r.OAddress) for r in named} - {None},
        "contact": {("call", r.Dis_ID) for r in calls if phone(r.LPhone)} | {("person", r.ID) for r in people if phone(r.OPhone)},
        "vehicle": {vehicle(r) for r in people if any(vehicle(r))},
        "occurred_at": {(r.Dis_ID, address(r.LAddress)) for r in calls if address(r.LAddress)},
        "zoned_within": {(r.Dis_ID, key(r.ZONE_ID)) for r in calls if key(r.ZONE_ID)},
        "received_by": {(r.Dis_ID, operator(r)) for r in calls if operator(r) is not None},
        "appears_in": {("person", r.ID, r.Dis_ID) for r in named} | {(unit(r), r.Dis_ID) for r in units if any(unit(r))},
        "contact_given": {("call", r.Dis_ID) for r in calls if phone(r.LPhone)} | {(r.ID, r.Dis_ID) for r in people if phone(r.OPhone)},
        "contacted_at": {(r.ID, address(r.OAddress)) for r in named if address(r.OAddress)},
        "involved_in": {(vehicle(r), r.Dis_ID) for r in people if any(vehicle(r))},
    }


def test_sizes_of_all_sets(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        want = {name: len(found - {None}) for name, found in expected(spark, folder).items()}
        assert {r.set_name: r.rows for r in dispatch_graph(spark, folder).collect()} == want
