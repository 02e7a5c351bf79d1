"""A stored graph that loads merge into, or replace, rewriting only the buckets they touch.

Every set is dealt into buckets by its rows' ids. Layout under a store root::

    <root>/load=<v>-<id>/<set>/bucket=<b>/   the buckets that a load rewrote, never changed again
    <root>/_manifest/load=<v>/               one row per set: kind, schema, and each bucket's path

A load first writes its buckets to a fresh folder; the manifest version naming them is published last.
A reader of the current manifest so never sees part of a load, all sets of a load appear together, and
nothing being read is overwritten. Merging is set union per property, so re-applying a load changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.operators.graph import merge_edges, merge_entities, short_ids, text_ids, write_all

EDGE_FIXED = ("src_set", "src_id", "dst_set", "dst_id")
MANIFEST_SCHEMA = "set_name string, kind string, schema string, buckets map<string, string>, version long, batch_id long"
BUCKETS = 16


def with_bucket(rows: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """``rows`` with ``bucket``, from the entity or edge id if they have one, else from their keys."""
    ids = [c for c in ("entity_id", "edge_id") if c in rows.columns][:1] or list(keys)
    return rows.withColumn("bucket", F.pmod(F.xxhash64(*ids), F.lit(buckets)))


def in_buckets(rows: DataFrame) -> DataFrame:
    """``rows`` of ``with_bucket`` with each bucket in one task."""
    return text_ids(short_ids(rows).repartition("bucket"))


def merger(kind: str, keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: merge_entities(rows, keys) if kind == "entity" else merge_edges(rows, keys)


class SnapshotStore:
    """A store of entity and edge sets with a versioned manifest; assumes one writer.

    ``buckets`` is fixed for the life of a store. One task rewrites a bucket, so choose it to keep the
    largest set's buckets at a few hundred megabytes.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self._rows = self._read_manifest()

    def _read_manifest(self) -> list[dict]:
        """Rows of the newest published manifest version (one small row per set)."""
        try:
            m = self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.root}/_manifest")
            top = m.agg(F.max("version")).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return [r.asDict() for r in m.filter(F.col("version") == top).collect()]

    def manifest(self) -> list[dict]:
        return list(self._rows)

    def version(self) -> int:
        return max((r["version"] for r in self._rows), default=0)

    def last_batch(self) -> int:
        return max((r["batch_id"] for r in self._rows if r["batch_id"] is not None), default=-1)

    def current(self, set_name: str) -> DataFrame | None:
        """The set's rows as last published; None if it never was."""
        row = next((r for r in self._rows if r["set_name"] == set_name), None)
        return row and self._read(row, row["buckets"])

    def _read(self, row: dict, buckets: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(row["schema"]))
        paths = [f"{self.root}/{path}" for bucket, path in row["buckets"].items() if bucket in buckets]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def publish(
        self,
        sets: Mapping[str, tuple[str, DataFrame, Sequence[str]]],
        mode: Mapping[str, str] | None = None,
        batch_id: int | None = None,
        merge: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
    ) -> int:
        """Write the buckets that a load touches, then a new manifest version naming them.

        ``sets`` maps a set name to (kind, merged rows, key or edge-key names). In ``merge`` mode (the
        default) a touched bucket becomes the union of its rows and the load's, put together by the
        set's function in ``merge`` if it has one; in ``replace`` mode the set becomes the load alone.
        Sets not given keep their buckets.
        """
        mode, merge = mode or {}, merge or {}
        known = {r["set_name"]: r for r in self._rows}
        v = self.version() + 1
        folder = f"load={v}-{uuid.uuid4().hex}"  # a load that stopped before its manifest leaves a folder behind
        loads = {name: with_bucket(load, keys, self.buckets) for name, (_, load, keys) in sets.items()}
        merging = [name for name in sets if name in known and mode.get(name, "merge") == "merge"]
        # Loads that become a set as they are go to its buckets at once; others wait until it is known which buckets they touch.
        write_all([(in_buckets(loads[n]), f"{self.root}/{folder}/{n}") for n in sets if n not in merging], by=("bucket",))
        write_all([(loads[n], f"{self.root}/{folder}/_loads/{n}") for n in merging])

        targets, rows = [], dict(known)
        for name, (kind, _, keys) in sets.items():
            load = self.spark.read.schema(loads[name].schema).parquet(f"{self.root}/{folder}/{'_loads/' * (name in merging)}{name}")
            touched = [str(r.bucket) for r in load.select("bucket").distinct().collect()]
            new, paths = load, {}
            if name in merging:
                paths = known[name]["buckets"]
                both = self._read(known[name], touched).unionByName(load.drop("bucket"), allowMissingColumns=True)
                new = with_bucket(merge.get(name, merger(kind, keys))(both), keys, self.buckets)
                if touched:
                    targets.append((in_buckets(new), f"{self.root}/{folder}/{name}"))
            paths = paths | {b: f"{folder}/{name}/bucket={b}" for b in touched}
            rows[name] = {"set_name": name, "kind": kind, "schema": new.drop("bucket").schema.json(), "buckets": paths, "batch_id": known.get(name, {}).get("batch_id")}
        write_all(targets, by=("bucket",))

        made = [row | {"version": v} | ({} if batch_id is None else {"batch_id": batch_id}) for row in rows.values()]
        columns = StructType.fromDDL(MANIFEST_SCHEMA).names
        manifest = self.spark.createDataFrame([tuple(r[c] for c in columns) for r in made], MANIFEST_SCHEMA)
        manifest.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_manifest/load={v}")
        self._rows = made
        return v
