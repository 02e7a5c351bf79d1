import os

from blotter.plans import records


def raw(spark, folder, table):
    return [r.asDict(recursive=True) for r in spark.read.parquet(os.path.join(folder, f"{table}.parquet")).collect()]


def key(value):
    return (value or "").strip() or None


def test_justice_sets(spark, odd_dir, sf001):
    for folder in (sf001, odd_dir):
        rows = raw(spark, folder, "justice_records")
        got = {(r.set_name, r.kind): r.rows for r in records.justice_record_graph(spark, folder).collect()}
        badges = ("ArrestingOfficerBadgeID", "TranspOfficerBadgeID", "ReleaseOfficerBadgeID")
        assert len(got) == 15
        assert got["officer", "entity"] == len({key(r[b]) for r in rows for b in badges} - {None})
        for name, column in (("person", "SubjectIdentification"), ("incident", "IncidentID"), ("charge", "ChargeID"), ("case", "CaseID")):
            assert got[name, "entity"] == len({key(r[column]) for r in rows} - {None})
        for name, column in (("arrested_in", "ArrestNumber"), ("appears_in_booking", "BookingID"), ("released_by", badges[2])):
            pairs = {(key(r["SubjectIdentification"]), key(r[column])) for r in rows}
            assert got[name, "edge"] == len([p for p in pairs if None not in p])


def test_health_sets(spark, odd_dir, sf001):
    for folder in (sf001, odd_dir):
        rows = raw(spark, folder, "health_visits")
        got = {(r.set_name, r.kind): r.rows for r in records.health_visit_graph(spark, folder).collect()}
        visits = {r["id"] for r in rows} - {None}
        pairs = {(key(r["SubjectIdentification"]), r["id"]) for r in rows}
        assert got["admission", "entity"] == got["assessment", "entity"] == len(visits)
        assert got["admitted_in", "edge"] == got["assessed_in", "edge"] == len([p for p in pairs if None not in p])


def test_flat_sets(spark, odd_dir, sf001):
    for folder in (sf001, odd_dir):
        rows = raw(spark, folder, "flat_files")
        got = {r.set_name: r.rows for r in records.flat_entity_load(spark, folder).collect()}
        lists = {name: [r[name] for r in rows if r[name]] for name in got}
        assert len(got) == 8
        assert got["deidentified_arrests"] == len(lists["deidentified_arrests"])  # equal rows stay apart
        for name, column in (("airports", "Airport_ID"), ("shelter_arrests", "person_id_no"), ("stolen_cars", "CASE")):
            assert got[name] == len({key(r[column]) for r in lists[name]} - {None})


def test_stolen_cars_are_typed(spark):
    # Made-up rows for the test; the second has an impossible date and no point.
    rows = [("A", "1", "CAR", "01/09/2015", "1/9/2015", "5", "1 OAK ST\nX, NE\n(40.5, -95.25)"), (" B", "1", "CAR", "02/30/2015", None, "5", "2 OAK ST")]
    df = spark.createDataFrame(rows, "CASE string, OFFENSE_CODE string, OFFENSE_DESCRIPTION string, REPORT_DATE string, OCC_DATE string, DAY_OF_WEEK string, LOCATION string")
    entities, rejects = records.flat_entities(df, "stolen_cars", records.flat_lists()["stolen_cars"])
    a, b = sorted(entities.collect(), key=lambda r: r.case)
    assert (a.latitude, a.longitude, [str(d) for d in a.report_date], a.report_date) == ([40.5], [-95.25], ["2015-01-09"], a.occ_date)
    assert (b.case, b.latitude, b.report_date) == ("B", [], [])
    assert [(r.property, r.raw) for r in rejects.collect()] == [("REPORT_DATE", "02/30/2015")]
