"""Operators on small rows built here: repair steps, filters, graph merging, snapshots, components, streams."""

import os
import random

import pytest
from pyspark.sql import functions as F

from blotter.operators.components import component_labels, connected_components
from blotter.operators.graph import EdgeSet, EntitySet, build_edge_set, build_entity_set
from blotter.operators.joins import geocode_join, salted_join
from blotter.operators.order import numbered
from blotter.operators.sync import SnapshotStore
from blotter.session import new_run_dir


def test_merge_is_idempotent_and_order_free(spark):
    rows = [("a", "x"), ("a", "y"), ("b", None), ("a", "x"), (None, "z")]
    df = spark.createDataFrame(rows, "k string, v string")
    ent = EntitySet("thing", key={"k": F.col("k")}, props={"v": F.col("v")})
    once = sorted((r.k, tuple(r.v)) for r in build_entity_set([(df, [ent])]).collect())
    twice = sorted((r.k, tuple(r.v)) for r in build_entity_set([(df.unionByName(df).repartition(3), [ent])]).collect())
    assert once == twice == [("a", ("x", "y")), ("b", ())]


def test_edges_need_both_endpoints(spark):
    df = spark.createDataFrame([("p1", "c1"), ("p1", "c1"), (None, "c2"), ("p2", None)], "p string, c string")
    person = EntitySet("person", key={"p": F.col("p")})
    call = EntitySet("call", key={"c": F.col("c")})
    edges = build_edge_set([(df, [EdgeSet("appears_in", person, call)])])
    assert edges.count() == 1


def test_snapshot_merge_equals_single_build_and_replay_is_noop(spark):
    df = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "3"), ("c", None)], "k string, v string")
    ent = EntitySet("thing", key={"k": F.col("k")}, props={"v": F.col("v")})
    first, second = df.filter("v = '1' or v is null"), df.filter("not (v = '1' or v is null)")
    store = SnapshotStore(spark, new_run_dir(spark, "test_store"))
    store.publish({"thing": ("entity", build_entity_set([(first, [ent])]), ["k"])})
    store.publish({"thing": ("entity", build_entity_set([(second, [ent])]), ["k"])})
    merged = sorted((r.k, tuple(r.v)) for r in store.current("thing").collect())
    store.publish({"thing": ("entity", build_entity_set([(second, [ent])]), ["k"])})
    again = sorted((r.k, tuple(r.v)) for r in SnapshotStore(spark, store.root).current("thing").collect())
    whole = sorted((r.k, tuple(r.v)) for r in build_entity_set([(df, [ent])]).collect())
    assert merged == again == whole
    store.publish({"thing": ("entity", build_entity_set([(second, [ent])]), ["k"])}, mode={"thing": "replace"})
    assert sorted(r.k for r in store.current("thing").collect()) == ["a", "b"]


def _brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("one_task", [0, 20, 500_000])
def test_connected_components_match_union_find(spark, one_task):
    rnd = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(100, 119)]  # a long chain
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: (r.group_id, r.size) for r in connected_components(ndf, edf, one_task).collect()}
    assert got == _brute_components(nodes, edges)


def test_size_estimates_do_not_grow_with_the_rounds(spark):
    chain = spark.range(2000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    labels = component_labels(chain, one_task=0)
    assert labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**40
    assert labels.agg(F.count("node"), F.max("label")).first() == (2001, 0)


def test_salted_join_spreads_a_key_that_holds_a_third_of_the_rows(spark):
    key = F.when(F.col("id") % 3 == 0, "often").when(F.col("id") % 3 == 1, F.concat(F.lit("k"), F.col("id") % 50))
    rows = spark.range(3000).withColumn("k", key)
    table = spark.createDataFrame([("often", 1), ("k7", 2), ("k7", 3), ("unknown", 4)], "k string, v int")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = salted_join(rows, table, "k", shares=16)
        tasks = joined.where("k = 'often'").select(F.spark_partition_id()).distinct().count()
        got = sorted(map(tuple, joined.select("id", "k", "v").collect()), key=str)
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert got == sorted(map(tuple, rows.join(table, "k", "left").select("id", "k", "v").collect()), key=str)
    assert tasks > 1
    assert salted_join(rows.limit(0), table, "k").count() == 0


def test_geocoding_takes_the_best_match_and_keeps_all_rows(spark):
    calls = spark.createDataFrame([(1, "1 OAK"), (2, "1 OAK"), (3, "9 ELM"), (4, None)], "id long, addr string")
    places = spark.createDataFrame([("1 OAK", 2, "far"), ("1 OAK", 1, "near")], "key string, rank int, place string")
    got = geocode_join(calls, F.col("addr"), places, "key", "rank", ["place"]).orderBy("id").collect()
    assert [r.place for r in got] == ["near", "near", None, None]


def test_numbers_run_on_over_the_parts_of_a_large_key(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 == 0, F.col("id") % 11).otherwise(-1).alias("k"), ((F.col("id") * 7919) % 5000).alias("at"))
    got = numbered(rows.repartition(6), "k", ["at"], f"{new_run_dir(spark, 'test')}/parts").collect()
    keys = {r.k for r in got}
    for key in keys:
        own = sorted((r.at, r.number) for r in got if r.k == key)
        assert [n for _, n in own] == list(range(1, len(own) + 1))
    assert len(got) == 5000
