import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.operators.components import connected_components, renamed
from blotter.operators.sync import SnapshotStore
from blotter.plans import cad, streams
from blotter.plans.dispatch_graph import dispatch_mirror
from blotter.session import new_run_dir
from blotter.sources.files import read_csv, write_csv


def test_load_stopped_before_its_manifest_can_restart(spark):
    things = spark.createDataFrame([("a", ["1"])], "k string, v array<string>")
    store = SnapshotStore(spark, new_run_dir(spark, "test_store"))
    published = spark.createDataFrame
    try:
        spark.createDataFrame = lambda *a, **b: (_ for _ in ()).throw(KeyboardInterrupt())
        with pytest.raises(KeyboardInterrupt):
            store.publish({"thing": ("entity", things, ["k"])})
    finally:
        spark.createDataFrame = published
    again = SnapshotStore(spark, store.root)
    assert again.current("thing") is None
    again.publish({"thing": ("entity", things, ["k"])})
    assert SnapshotStore(spark, store.root).current("thing").count() == 1


def test_stream_reads_a_table_of_several_files(spark, sf001, tmp_path):
    calls = spark.read.parquet(os.path.join(sf001, "dispatch_calls.parquet"))
    calls.repartition(4).write.parquet(f"{tmp_path}/dispatch_calls.parquet")
    got = streams.dispatch_stream_load(spark, str(tmp_path)).select("Dis_ID").collect()
    assert sorted(r.Dis_ID for r in got) == sorted(r.Dis_ID for r in calls.select("Dis_ID").distinct().collect())


def test_csv_keeps_empty_text_apart_from_null(spark, tmp_path):
    # Made-up cells.
    rows = [("", None, " a "), (None, "", 'q"x'), ("1", "2", "\\")]
    write_csv(spark.createDataFrame(rows, "a string, b string, c string"), f"{tmp_path}/csv")
    assert Counter(map(tuple, read_csv(spark, f"{tmp_path}/csv").collect())) == Counter(rows)


def test_repaired_related_ids_survive_the_export(spark, sf01):
    exported = cad.cad_repair_export(spark, sf01)
    assert any(exported.where(F.col(c) == "").count() for c in exported.columns)


def test_mirror_keeps_every_column(spark, sf001, tmp_path):
    dispatch_mirror(spark, sf001, out=f"{tmp_path}/mirror").collect()
    for name, table in (("calls", "dispatch_calls"), ("persons", "dispatch_persons"), ("units", "dispatch_units"), ("staff", "dispatch_staff")):
        assert spark.read.parquet(f"{tmp_path}/mirror/{name}").columns == spark.read.parquet(f"{sf001}/{table}.parquet").columns


def test_one_long_chain(spark):
    order = [i * 7919 % 1000 for i in range(1000)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    got = connected_components(spark.range(1001).withColumnRenamed("id", "node"), edges).collect()
    assert Counter((r.group_id, r.size) for r in got) == {(0, 1000): 1000, (1000, 1): 1}


def test_copied_names_are_not_broadcast(spark):
    rows = spark.createDataFrame([(1, 2), (2, 3)], "src long, dst long")
    new = renamed(rows, "dst", spark.createDataFrame([(3, 1)], "old long, new long"))
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, new.collect())) == [(1, 2), (2, 1)]
