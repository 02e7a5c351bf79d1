"""Streaming loads that survive stop and restart without loss or duplicates.

Polled extracts are read as a file stream and merged batch by batch into a
stored set, where per key the newest version wins, or mapped to all sets of a
stored graph; both are idempotent and independent of batch boundaries. Each batch records its id in the store's
manifest; a batch replayed after a restart finds its id already published and
changes nothing. Folders of CSV drops are appended through Spark's file sink,
whose checkpoint takes every file exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.graph import Graph
from blotter.operators.sync import SnapshotStore
from blotter.plans.dispatch_common import newest_versions
from blotter.session import new_run_dir, written


def merge_newest(store: SnapshotStore, set_name: str, batch: DataFrame, key: str, version: str, batch_id: int) -> None:
    """Merge one batch into the stored set by ``key``, keeping the greatest ``version``; replays are no-ops."""
    if batch_id <= store.last_batch():
        return
    store.publish({set_name: ("entity", newest_versions(batch, key, version), [key])}, batch_id=batch_id,
                  merge={set_name: lambda rows: newest_versions(rows, key, version)})


def stream_table(spark: SparkSession, folder: str, table_file: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table in ``folder``, one file or a folder of part files, read as a stream."""
    path = f"{folder.rstrip('/')}/{table_file}"
    table = spark.read.parquet(path)
    own = {name.rsplit("/", 2)[-2] for name in table.inputFiles()}  # the folder that the data files stand in
    reader = spark.readStream.schema(table.schema)
    if own == {table_file}:
        folder = path
    else:
        reader = reader.option("pathGlobFilter", table_file)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_newest_load(stream: DataFrame, store_root: str, checkpoint: str, set_name: str, key: str,
                    version: str = "upsize_ts", prepare: Callable[[DataFrame], DataFrame] | None = None):
    """Start (or resume) a load that merges every micro-batch into the stored set, and wait for it.

    Processes what is available now and stops; running it again later picks up
    where the checkpoint and the store's progress record left off.
    """
    spark = stream.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        store = SnapshotStore(spark, store_root)
        rows = prepare(batch) if prepare else batch
        merge_newest(store, set_name, rows, key, version, batch_id)

    q = (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return SnapshotStore(spark, store_root).current(set_name)


def run_graph_load(tables: Mapping[str, DataFrame], store_root: str, checkpoint: str,
                   build: Callable[[dict[str, DataFrame]], Graph], keys: Mapping[str, Sequence[str]],
                   most_batches: int | None = None) -> SnapshotStore:
    """Start (or resume) a load of several streamed tables into one stored graph, and wait for it.

    The tables form one stream, so a batch holds new rows of any of them. ``build`` maps these to all
    entity and edge sets, which are published as one version: readers see all of a batch or nothing.
    ``keys`` names each set's key columns. With ``most_batches`` it stops after so many.
    """
    spark = next(iter(tables.values())).sparkSession
    stream = None
    for name, rows in tables.items():
        packed = rows.select(*(F.struct("*").alias(n) if n == name else F.lit(None).cast(t.schema).alias(n) for n, t in tables.items()))
        stream = packed if stream is None else stream.unionByName(packed)
    left = [most_batches]

    def each(batch: DataFrame, batch_id: int) -> None:
        store = SnapshotStore(spark, store_root)
        if batch_id <= store.last_batch():
            return
        if left[0] == 0:
            raise StopLoad
        rows = written(batch, f"{new_run_dir(spark, 'graph_load')}/batch")
        graph = build({n: rows.where(F.col(n).isNotNull()).select(f"{n}.*") for n in tables})
        store.publish({n: (kind, df, keys.get(n, [])) for n, kind, df in graph.sets()}, batch_id=batch_id)
        left[0] = None if left[0] is None else left[0] - 1

    query = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if left[0] != 0:
            raise
    return SnapshotStore(spark, store_root)


class StopLoad(Exception):
    """Ends a load after the number of batches asked for; the next run takes up the batch that it refused."""


def append_csv_drops(spark: SparkSession, folder: str, schema, repair: Callable[[DataFrame], DataFrame], target: str,
                     checkpoint: str, files_per_batch: int | None = None) -> None:
    """Append every CSV drop in ``folder`` (header, double quotes, declared text schema) to ``target``, repaired.

    Uses the file sink: its checkpoint and commit log take each file exactly once
    across stops and restarts.
    """
    reader = (spark.readStream.schema(schema).option("header", "true").option("quote", '"').option("escape", '"')
              .option("enforceSchema", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = repair(reader.csv(folder))
    q = (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start(target))
    q.awaitTermination()
