"""The bucketed graph store, and streams that load whole graphs into it."""

import os
from pathlib import Path

from pyspark.sql import functions as F

from blotter.operators.graph import EntitySet, build_entity_set, short_ids, text_ids
from blotter.operators.sync import SnapshotStore
from blotter.plans.streams import dispatch_graph_stream
from blotter.session import new_run_dir


def load(spark, rows):
    return build_entity_set([(spark.createDataFrame(rows, "k string, v string"), [EntitySet("thing", {"k": F.col("k")}, {"v": F.col("v")})])])


def test_a_small_load_rewrites_only_the_buckets_it_touches(spark):
    store = SnapshotStore(spark, new_run_dir(spark, "test_store"), buckets=8)
    store.publish({"thing": ("entity", load(spark, [(f"k{i}", "old") for i in range(200)]), ["k"])})
    before = dict(store.manifest()[0]["buckets"])
    assert len(before) == 8
    store.publish({"thing": ("entity", load(spark, [("k7", "new")]), ["k"])})
    after = SnapshotStore(spark, store.root, buckets=8).manifest()[0]["buckets"]
    assert sum(before[b] != after[b] for b in after) == 1
    second = next(p for p in Path(store.root.removeprefix("file:")).glob("load=2-*/thing"))
    assert len(list(second.glob("bucket=*/part-*"))) == 1
    got = {r.k: r.v for r in store.current("thing").collect()}
    assert len(got) == 200 and got["k7"] == ["new", "old"] and got["k8"] == ["old"]


def test_empty_loads_new_columns_and_replacing(spark):
    store = SnapshotStore(spark, new_run_dir(spark, "test_store"))
    store.publish({"thing": ("entity", load(spark, []), ["k"])})
    assert store.current("thing").count() == 0 and store.current("other") is None
    store.publish({"thing": ("entity", load(spark, [("a", "1"), ("b", "2")]), ["k"])})
    more = load(spark, [("a", "x")]).withColumnRenamed("v", "w")
    store.publish({"thing": ("entity", more, ["k"])})
    assert sorted((r.k, r.v, r.w or []) for r in store.current("thing").collect()) == [("a", ["1"], ["x"]), ("b", ["2"], [])]
    store.publish({"thing": ("entity", load(spark, [("c", "3")]), ["k"])}, mode={"thing": "replace"})
    assert [r.k for r in SnapshotStore(spark, store.root).current("thing").collect()] == ["c"]


def expected_calls(spark, base):
    """What the stream has to end with, from the whole tables by plain Python."""
    from blotter.plans.dispatch_common import with_route

    def rows(name):
        return spark.read.parquet(os.path.join(base, f"dispatch_{name}.parquet"))

    text = lambda v: (v or "").strip() or None
    found = {}
    new = lambda: {"has": False, "zones": set(), "units": set(), "persons": set(), "vehicles": set()}
    for r in rows("calls").select("Dis_ID", "ZONE_ID").collect():
        call = found.setdefault(r.Dis_ID, new())
        call["has"] = True
        call["zones"] |= {text(r.ZONE_ID)} - {None}
    for r in rows("units").select("Dis_ID", "Unit", "TimeDisp", "TimeComp").collect():
        call, unit = found.setdefault(r.Dis_ID, new()), tuple(map(text, r[1:]))
        if any(unit):
            call["units"].add(unit)
    for r in with_route(rows("persons")).select("Dis_ID", "ID", "route", "MAKE", "MODEL", "LIC", "LIS").collect():
        call, vehicle = found.setdefault(r.Dis_ID, new()), tuple(text((v or "").upper()) for v in r[3:])
        if r.route.startswith("person"):
            call["persons"].add(r.ID)
        if any(vehicle):
            call["vehicles"].add(vehicle)
    return sorted((k, c["has"], sorted(c["zones"]), len(c["units"]), len(c["persons"]), len(c["vehicles"])) for k, c in found.items())


def test_graph_stream_that_stops_midway_ends_like_the_whole_tables(spark, odd_dir, tmp_path):
    for name in ("calls", "units", "persons"):
        spark.read.parquet(os.path.join(odd_dir, f"dispatch_{name}.parquet")).repartition(2).write.parquet(f"{tmp_path}/dispatch_{name}.parquet")
    root = new_run_dir(spark, "test_graph_stream")
    columns = ["Dis_ID", "has_call", "zones", "units", "persons", "vehicles"]
    part = dispatch_graph_stream(spark, str(tmp_path), 1, root, most_batches=1).count()
    whole = sorted(map(tuple, dispatch_graph_stream(spark, str(tmp_path), 1, root).select(*columns).collect()))
    assert 0 < part < len(whole)
    assert whole == expected_calls(spark, odd_dir)
    assert sorted(map(tuple, dispatch_graph_stream(spark, str(tmp_path), 1, root).select(*columns).collect())) == whole


def test_ids_keep_their_text_in_half_the_space(spark):
    hashed = "0123456789abcdef" * 4
    ids = [hashed, hashed.upper(), "k" * 64, "k", "", "é" * 16, "a" * 32, None]
    rows = spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "entity_id string, n int")
    short = short_ids(rows)
    assert [len(r.entity_id) for r in short.where("n = 0").collect()] == [32] and short.distinct().count() == len(ids)
    assert [r.entity_id for r in text_ids(short).orderBy("n").collect()] == ids
    plan = load(spark, [("a", "1"), ("a", "2")])._jdf.queryExecution().optimizedPlan().toString()
    assert "unhex" in plan
