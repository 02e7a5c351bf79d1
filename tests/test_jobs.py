"""Jobs without a DuckDB statement, checked against brute-force versions, round trips or held-out accuracy."""

import collections
import datetime as dt
import os

import pyarrow.parquet as pq

from blotter.plans import cad, dispatch_fields, jail, matching


def rows(path, columns=None):
    return pq.read_table(path, columns=columns).to_pylist()


def test_person_match_model_separates_held_out_pairs(spark, sf01):
    scored = matching.person_match_model(spark, sf01).collect()
    assert len(scored) > 20
    correct = sum(1 for r in scored if (r.score >= 0.5) == (r.label == 1.0))
    assert correct / len(scored) > 0.9


def test_connected_groups_are_closed_and_minimal(spark, sf01):
    groups = {r.xref: (r.group_id, r.size) for r in cad.connected_person_groups(spark, sf01).collect()}
    for r in rows(os.path.join(sf01, "cad_events.parquet"), ["XREF", "RelatedXREFs"]):
        x = (r["XREF"] or "").strip()
        for item in (r["RelatedXREFs"] or "").split(","):
            item = item.strip()
            if x and item:
                assert groups[x][0] == groups[item][0]
    sizes = collections.Counter(g for g, _ in groups.values())
    assert all(groups[n][1] == sizes[groups[n][0]] and groups[n][0] <= n for n in groups)


def test_surrogate_ids_repeat_across_partitionings(spark, sf01):
    def key(r):
        return tuple("" if v is None else v for v in r)

    a = sorted((tuple(r) for r in cad.surrogate_row_ids(spark, sf01).collect()), key=key)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted((tuple(r) for r in cad.surrogate_row_ids(spark, sf01).collect()), key=key)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    assert len({r[2] for r in a}) == len(a) == len(rows(os.path.join(sf01, "cad_events.parquet"), ["XREF"]))


def test_population_matches_brute_force(spark, sf01):
    got = {r.day: r.in_custody for r in jail.jail_population_daily(spark, sf01).collect()}
    stays = [(r.booked_in, r.released) for r in jail.booking_times(spark, sf01).collect() if r.booked_in]
    for day in [dt.date(2015, 3, 1), dt.date(2016, 6, 15), dt.date(2017, 12, 31)]:
        end = dt.datetime.combine(day, dt.time(23, 59, 59))
        want = sum(1 for b, r in stays if b <= end and (r is None or r > end))
        assert got[day] == want


def test_stay_quantiles_within_rank_tolerance(spark, sf01):
    import math

    stays = collections.defaultdict(list)
    agencies = {r["Jail_ID"]: (r["Arrest_Agency"] or "").strip() or None
                for r in rows(os.path.join(sf01, "jail_bookings.parquet"), ["Jail_ID", "Arrest_Agency"])}
    for r in jail.booking_times(spark, sf01).collect():
        if r.stay_hours is not None:
            stays[agencies[r.Jail_ID]].append(r.stay_hours)
    for r in jail.stay_quantiles(spark, sf01).collect():
        values = sorted(stays[r.agency])
        assert r.stays == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            exact = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * len(values))


def test_coordinates_never_zero_for_missing(spark):
    # Made-up location texts for the test.
    df = spark.createDataFrame([("1 OAK ST\nTOWN\n(40.5, -95.25)",), ("1 OAK ST\nTOWN",), (None,)], "location string")
    got = {r.location: (r.lat, r.lon) for r in dispatch_fields.coordinates_of(df).collect()}
    assert got["1 OAK ST\nTOWN\n(40.5, -95.25)"] == (40.5, -95.25)
    assert got["1 OAK ST\nTOWN"] == (None, None)


def test_surrogate_ids_for_many_copies_use_small_chunks(spark, tmp_path):
    # Made-up event rows for the test: one row repeated 10,000 times and one odd row with nulls.
    rows = [("X1", "E1", "2, 3", "1 OAK ST", None, None, "T", "CHECK")] * 10_000 + [(None, "E2", None, None, None, None, None, "X")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cad.COLUMNS))
    df.write.parquet(str(tmp_path / "cad_events.parquet"))
    ids = cad.surrogate_row_ids(spark, str(tmp_path), chunk=1000).collect()
    assert len(ids) == 10_001 and len({r.row_id for r in ids}) == 10_001
    again = cad.surrogate_row_ids(spark, str(tmp_path), chunk=300).collect()
    assert {r.row_id for r in ids} == {r.row_id for r in again}
