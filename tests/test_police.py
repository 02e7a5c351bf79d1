"""Police extracts: packed text, keys, and the graphs against plain counts over the tables."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from blotter.functions.identifiers import encoded_key, first_known
from blotter.plans import police


def rows_of(spark, folder, name):
    return [r.asDict() for r in police.extract(spark, folder, name).collect()]


def key(value):
    return (value or "").strip() or None


def sizes(result):
    return {(r.set_name, r.kind): r.rows for r in result.collect()}


def test_packed_arrest_rows_are_taken_apart(spark):
    # Made-up rows for the test.
    columns = "Name DOB Charge arr_date Time bookingnum type_charge sex_race arrest_incident_addresses Height_Weight Case_Number".split()
    rows = [
        ("DOE  JR, ANN MAE LEE", "1990/02/03", "THEFT", "2016/07/01", "09:30", "7", "WARRANT", "MALE - WHITE", "1 OAK ST|2 ELM ST", "5'10'' - 180 LBS.", "16-1"),
        ("ROE", "1990/02/30", None, "2016/01/01", None, "8", "", "N.A. - N.A.", "1 A|2 B|3 C", "5'10'' - 180 LBS. OR MORE", "16-2"),
        (None, None, None, None, "10:00", None, None, "MALE", "3 ASH ST", None, None),
    ]
    a, b, c = police.typed_arrests(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in columns))).collect()
    assert (a.first_name, a.middle_name, a.last_name, a.suffixes, a.birth_date) == ("ANN", "MAE LEE", "DOE", ["JR"], dt.date(1990, 2, 3))
    assert (a.sex, a.race, a.height_in, a.weight_lb, a.arrest_address, a.incident_address) == ("M", "white", 70, 180, "1 OAK ST", "2 ELM ST")
    assert a.arrested == dt.datetime(2016, 7, 1, 13, 30)  # daylight saving time on the east coast
    assert (b.last_name, b.first_name, b.birth_date, b.height_in, b.weight_lb) == ("ROE", None, None, None, None)
    assert (b.arrest_address, b.incident_address, b.arrested) == ("1 A|2 B", "3 C", dt.datetime(2016, 1, 1, 17))  # no time: noon
    assert (c.name, c.sex, c.incident_address, c.arrested) == (None, None, None, None)


def test_keys_of_different_kinds_never_meet(spark):
    df = spark.createDataFrame([("1", "x"), (None, "1"), (None, None)], "a string, b string")
    assert [r[0] for r in df.select(first_known(F.col("a"), F.col("b"))).collect()] == ["1:1", "2:1", None]
    long = spark.createDataFrame([("é" * 60, None, "|")], "a string, b string, c string").select(encoded_key(F.col("a"), F.col("b"), F.col("c"))).first()[0]
    assert long.count("|") == 2 and not re.search(r"\s", long)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_arrests_and_reports_match_plain_counts(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    arrests, years = rows_of(spark, base, "packed_arrests"), [rows_of(spark, base, f"incidents_{y}") for y in (2016, 2017)]
    got = sizes(police.arrest_incident_graph(spark, base))
    cases = {key(r["Case_Number"]) for r in arrests} | {key(r["Case_Off_Seq"]) for year in years for r in year}
    assert got["incident", "entity"] == len(cases - {None})
    assert got["offence", "entity"] == len({key(r["bookingnum"]) for r in arrests} - {None})

    kinds = [rows_of(spark, base, f"{kind}_reports") for kind in ("arrest", "other")]
    got = sizes(police.police_report_graph(spark, base))
    stem = lambda r: key(r["casenum"]) and re.sub(r"-[^\W\d_].*$", "", key(r["casenum"]), flags=re.S)
    assert got["incident", "entity"] == len({stem(r) for rows in kinds for r in rows} - {None})
    numbers = [{key(r["SSN"]) for r in rows} - {None} for rows in kinds]
    assert got["arrestee", "entity"] >= len(numbers[0]) and got["involved_person", "entity"] >= len(numbers[1])
    assert len([k for k in got if k[1] == "edge"]) == 5


def test_reports_of_one_stem_meet_in_one_incident(spark, tmp_path):
    # Made-up reports for the test: one case under three report numbers, and a person without a number.
    shared = "casenum string, ibrcode string, reporteddate string, SSN string, lastname string, firstname string, DOB string, Sex string, race string, StreetNum string, StreetName string, City string, State string, "
    place = ("1", "OAK ST", "X", "IA")
    arrests = spark.createDataFrame([("16-5-AR", "13A", "20160102", "900", "DOE", "ANN", "19900203", "F", "W", *place, "T")], shared + "TypeOfArrest string")
    others = spark.createDataFrame(
        [("16-5", "13A", "20160101", "900", "DOE", "ANN", "19900203", "F", "W", *place, "Victim"), ("16-5-supp", None, "x", "", "roe ", None, None, None, "Q", None, None, None, None, "Witness")],
        shared + "PersonType string",
    )
    graph = police.report_graph(police.typed_reports(arrests, others))
    incident = graph.entities["incident"].first()
    assert (incident.case, incident.report) == ("16-5", ["16-5", "16-5-AR", "16-5-supp"]) and graph.entities["incident"].count() == 1
    assert [r.last_name for r in graph.entities["arrestee"].collect()] == [["DOE"]]
    assert sorted(r.last_name[0] for r in graph.entities["involved_person"].collect()) == ["DOE", "roe"]
    assert {r.dst_id for n in ("arrested_in", "involved_appears_in") for r in graph.edges[n].collect()} == {incident.entity_id}
    assert graph.entities["address"].first().address == "1 OAK ST X, IA"


def test_late_incident_files_add_to_stored_incidents(spark, sf001, tmp_path):
    from blotter.operators.sync import SnapshotStore

    root = f"{tmp_path}/store"
    first = sizes(police.arrest_incident_graph(spark, sf001, root))
    assert sizes(police.arrest_incident_graph(spark, sf001, root)) == first  # loading again changes nothing
    stored = {r.case: r for r in SnapshotStore(spark, root).current("incident").collect()}
    one = next(r for r in rows_of(spark, sf001, "incidents_2016") if key(r["Class"]))
    assert key(one["Class"]) in stored[key(one["Case_Off_Seq"])]["class"]


def test_bookings_and_members_match_plain_counts(spark, sf001, odd_dir, tmp_path):
    for folder in (sf001, odd_dir):
        bookings = rows_of(spark, folder, "county_bookings")
        got = sizes(police.booking_home_graph(spark, folder))
        assert got["person", "entity"] == len({key(r["insno_a"]) for r in bookings} - {None})
        pairs = {(key(r["insno_a"]), key(r["dockno"])) for r in bookings}
        assert got["booked_in", "edge"] == len([p for p in pairs if None not in p])

        members = [{c: None if key(v) == "NULL" else v for c, v in r.items()} for r in rows_of(spark, folder, "group_members")]
        out = f"{tmp_path}/{os.path.basename(folder)}"
        got = sizes(police.group_membership_graph(spark, folder, out))
        pairs = {(key(r["xref"]), key(r["Gang_Code"])) for r in members}
        assert got["member_of", "edge"] == got["has_members", "edge"] == len([p for p in pairs if None not in p])
        assert got["gang", "entity"] == len({key(r["Gang_Code"]) for r in members} - {None})
        there, back = ({(r.src_id, r.dst_id) for r in spark.read.parquet(f"{out}/edge/{n}").collect()} for n in ("member_of", "has_members"))
        assert there == {(b, a) for a, b in back}
