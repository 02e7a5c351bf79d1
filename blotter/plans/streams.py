"""Streaming jobs over the dispatch extracts and custody drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import numbers
from blotter.functions.text import clean, clean_collapsed, clean_upper
from blotter.operators.graph import EdgeSet, EntitySet, Graph, build_edge_set, build_entity_set
from blotter.plans import custody
from blotter.plans.dispatch_common import VEHICLE_FIELDS, with_route
from blotter.session import new_run_dir
from blotter.streaming.loads import append_csv_drops, run_graph_load, run_newest_load, stream_table


def dispatch_stream_load(spark: SparkSession, base: str, files_per_batch: int | None = None,
                         run_root: str | None = None) -> DataFrame:
    """Load dispatch calls as a stream of polls into the stored call set; newest version per call wins.

    ``run_root`` names the store and checkpoint folder; passing the same root
    again resumes the load.
    """
    root = run_root or new_run_dir(spark, "dispatch_stream_load")
    stream = stream_table(spark, base, "dispatch_calls.parquet", files_per_batch)
    calls = run_newest_load(stream, f"{root}/store", f"{root}/checkpoint", "call", "Dis_ID")
    return calls.select("Dis_ID", "upsize_ts", clean("ClearedBy").alias("cleared_by"),
                        numbers.strict_int("Priority").alias("priority"))


def dispatch_persons_stream_load(spark: SparkSession, base: str, files_per_batch: int | None = None,
                                 run_root: str | None = None) -> DataFrame:
    """Load dispatch person rows as a stream into the stored person-in-call set, newest version per ID."""
    root = run_root or new_run_dir(spark, "dispatch_persons_stream_load")
    stream = stream_table(spark, base, "dispatch_persons.parquet", files_per_batch)
    persons = run_newest_load(stream, f"{root}/store", f"{root}/checkpoint", "person_in_call", "ID")
    return persons.select("ID", "Dis_ID", "upsize_ts", clean_collapsed("OName").alias("name"))


def custody_file_stream(spark: SparkSession, folder: str, run_root: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Ingest custody CSV drops from ``folder`` as a stream, repair them, append them to a table; return it."""
    root = run_root or new_run_dir(spark, "custody_file_stream")
    append_csv_drops(spark, folder, custody.CUSTODY_SCHEMA, custody.repair, f"{root}/table", f"{root}/checkpoint",
                     files_per_batch)
    return spark.read.parquet(f"{root}/table")


def polled_graph(tables: dict[str, DataFrame]) -> Graph:
    """Calls, zones, units, people and vehicles named in some rows of calls, units and persons, with their edges to the calls."""
    calls, units, persons = tables["calls"], tables["units"], with_route(tables["persons"])
    call = EntitySet("call", {"dis_id": F.col("Dis_ID")}, {"zones": F.lit(None).cast("string"), "listed": F.lit(None).cast("boolean")})
    listed = EntitySet("call", call.key, {"zones": clean("ZONE_ID"), "listed": F.lit(True)})
    zone = EntitySet("zone", {"zone_id": clean("ZONE_ID")})
    unit = EntitySet("unit", {n: clean(c) for n, c in (("unit", "Unit"), ("dispatched", "TimeDisp"), ("completed", "TimeComp"))})
    person = EntitySet("person", {"person_id": F.col("ID")}, where=F.col("is_person"))
    vehicle = EntitySet("vehicle", {c.lower(): clean_upper(c) for c in VEHICLE_FIELDS})
    return Graph(
        {
            "call": build_entity_set([(calls, [listed]), (units, [call]), (persons, [call])]),
            "zone": build_entity_set([(calls, [zone])]),
            "unit": build_entity_set([(units, [unit])]),
            "person": build_entity_set([(persons, [person])]),
            "vehicle": build_entity_set([(persons, [vehicle])]),
        },
        {
            "zoned_within": build_edge_set([(calls, [EdgeSet("zoned_within", call, zone)])]),
            "responded_to": build_edge_set([(units, [EdgeSet("responded_to", unit, call)])]),
            "appears_in": build_edge_set([(persons, [EdgeSet("appears_in", person, call)])]),
            "involved_in": build_edge_set([(persons, [EdgeSet("involved_in", vehicle, call)])]),
        },
    )


GRAPH_KEYS = {"call": ["dis_id"], "zone": ["zone_id"], "unit": ["unit", "dispatched", "completed"], "person": ["person_id"], "vehicle": [c.lower() for c in VEHICLE_FIELDS]}


def dispatch_graph_stream(spark: SparkSession, base: str, files_per_batch: int | None = None, run_root: str | None = None,
                          most_batches: int | None = None) -> DataFrame:
    """Keep a stored graph of calls and all that took part in them current from polls; one row per call known so far.

    ``run_root`` names the store and checkpoint folder; passing the same root again resumes the load.
    """
    root = run_root or new_run_dir(spark, "dispatch_graph_stream")
    streams = {n: stream_table(spark, base, f"dispatch_{n}.parquet", files_per_batch) for n in ("calls", "units", "persons")}
    store = run_graph_load(streams, f"{root}/store", f"{root}/checkpoint", polled_graph, GRAPH_KEYS, most_batches)
    calls = store.current("call").select("entity_id", F.col("dis_id").alias("Dis_ID"), (F.size("listed") > 0).alias("has_call"), "zones")
    for name, edges in (("units", "responded_to"), ("persons", "appears_in"), ("vehicles", "involved_in")):
        counts = store.current(edges).groupBy(F.col("dst_id").alias("entity_id")).agg(F.count(F.lit(1)).alias(name))
        calls = calls.join(counts, "entity_id", "left").na.fill(0, [name])
    return calls.drop("entity_id")
