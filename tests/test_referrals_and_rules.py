"""Prosecutor referrals and edge type rules on small rows."""

import datetime as dt

from blotter.operators.edge_rules import EdgeRule, with_fault
from blotter.plans.courts import prosecutor_referral_graph
from blotter.plans.records import edge_type_check, flat_entities, flat_lists


def test_equal_referrals_have_defendants_of_their_own(spark, tmp_path):
    # Made-up referrals for the test.
    rows = [("DA-1", "Doe, John Q Jr", "01/02/2016 10:00:00")] * 3 + [("DA-1", "ROE", "02-JAN-16"), ("DA-2", " sr., DOE ANN MAE LEE jr", "0"), (None, None, None)]
    df = spark.createDataFrame(rows, "da_case string, defendant string, referred string")
    first = sorted(map(tuple, prosecutor_referral_graph(df, f"{tmp_path}/a").collect()))
    assert sorted(map(tuple, prosecutor_referral_graph(df.repartition(5), f"{tmp_path}/b").collect())) == first
    assert len({r[0] for r in first}) == len(first) == 6
    got = sorted((r[1:] for r in first), key=str)
    day = dt.date(2016, 1, 2)
    assert got[:3] == [("DA-1", day, "John", "Q", "Doe Jr")] * 3
    assert got[3:] == [("DA-1", day, None, None, "ROE"), ("DA-2", None, "ANN", "MAE LEE", "DOE Jr"), (None, None, None, None, None)]
    assert spark.read.parquet(f"{tmp_path}/a/graph/entity/case").count() == 2
    assert spark.read.parquet(f"{tmp_path}/a/graph/edge/appears_in").count() == 5


def test_edges_that_break_a_rule_are_set_aside(spark, tmp_path):
    edges = [("arrested_in", "person", "1", "arrest", "2"), ("arrested_in", "officer", "1", "arrest", "2"), ("arrested_in", "person", "1", "booking", "2")]
    edges += [("arrested_by", "officer", "1", "person", "2"), ("unknown", "person", "1", "arrest", "2"), ("arrested_in", "person", "1", "booking", "2")]
    df = spark.createDataFrame(edges, "edge_set string, src_type string, src_id string, dst_type string, dst_id string")
    broken = sorted((r.edge_set, r.src_type, r.dst_type, r.fault) for r in edge_type_check(df, out=f"{tmp_path}/checked").collect())
    assert broken == [("arrested_by", "officer", "person", "both"), ("arrested_in", "officer", "arrest", "source"), ("arrested_in", "person", "booking", "target"), ("unknown", "person", "arrest", "both")]
    assert [r.dst_type for r in spark.read.parquet(f"{tmp_path}/checked/edges").collect()] == ["arrest"]
    pairs = [EdgeRule("e", ["a"], ["x"]), EdgeRule("e", ["b"], ["y"])]
    mixed = spark.createDataFrame([("e", "a", "y"), ("e", "b", "y"), ("e", None, "y")], "edge_set string, src_set string, dst_set string")
    assert [r.fault for r in with_fault(mixed, pairs).collect()] == ["both", None, "source"]


def test_blank_addresses_make_no_entity(spark):
    rows = [(" ", None, "", "", None), (None, None, None, "AMES", None), ("1", "OAK ST", None, "AMES", "50010")]
    df = spark.createDataFrame(rows, "NUMBER string, STREET string, UNIT string, CITY string, POSTCODE string")
    entities, _ = flat_entities(df, "address_list", flat_lists()["address_list"])
    assert sorted(r.address for r in entities.collect()) == ["1 OAK ST, AMES, 50010", "AMES"]


def test_registered_people_have_canonical_ids(spark):
    # Made-up rows for the test.
    good = "0F8FAD5B-D9CB-469F-A165-70867728950E"
    rows = [("ANN", "DOE", "1990-02-03", f" {good} ", "9"), ("BOB", "ROE", "1990-02-30", "not one", None)]
    df = spark.createDataFrame([(*r, None, None, None) for r in rows], ", ".join(f"{c} string" for c in "first_name last_name dob uuid ssn sex race ethnicity".split()))
    entities, rejects = flat_entities(df, "registered_people", flat_lists()["registered_people"])
    assert {r.first_name: r.uuid for r in entities.collect()} == {"ANN": [good.lower()], "BOB": []}
    assert [r.raw for r in rejects.collect()] == ["1990-02-30"]
