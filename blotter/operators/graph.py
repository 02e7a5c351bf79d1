"""Table-to-graph mapping: entity and edge projection, ids, merging and writing.

A mapping is plain data: each ``EntitySet`` and ``EdgeSet`` holds ``Column``
expressions over one source row. Projection is a ``select`` (several aliases of
one row feeding one set are fanned out with ``inline`` from a single scan),
merging is one ``groupBy`` per set with partial aggregation, so repeats and
versions of an entity collapse map-side before the shuffle.

Entity tables: (entity_id, <key parts>, <property arrays>).
Edge tables: (edge_id, src_set, src_id, dst_set, dst_id, <edge key parts>, <property arrays>).
Merging is set union per property: idempotent and independent of row order.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.identifiers import entity_id


@dataclass(frozen=True)
class EntitySet:
    """One entity set: ordered natural key and properties, each a Column over a source row."""

    name: str
    key: Mapping[str, Column]
    props: Mapping[str, Column] = field(default_factory=dict)
    where: Column | None = None


@dataclass(frozen=True)
class EdgeSet:
    """One edge set between two entity projections of the same row.

    ``src`` and ``dst`` are EntitySet objects; the edge id covers the set name,
    both endpoint ids and the optional edge key parts.
    """

    name: str
    src: EntitySet
    dst: EntitySet
    key: Mapping[str, Column] = field(default_factory=dict)
    props: Mapping[str, Column] = field(default_factory=dict)
    where: Column | None = None


def _entity_id_expr(e: EntitySet) -> Column:
    return entity_id(e.name, *e.key.values())


def project_entities(df: DataFrame, entity: EntitySet) -> DataFrame:
    """One candidate entity row per source row: (entity_id, key parts, properties).

    Rows whose key is wholly null get no id and are dropped.
    """
    src = df if entity.where is None else df.filter(entity.where)
    cols = [_entity_id_expr(entity).alias("entity_id")]
    cols += [c.alias(n) for n, c in entity.key.items()]
    cols += [c.alias(n) for n, c in entity.props.items()]
    return src.select(*cols).filter(F.col("entity_id").isNotNull())


def fan_out(df: DataFrame, entities: Sequence[EntitySet]) -> DataFrame:
    """Project several aliases feeding one set from a single scan of ``df``.

    All aliases must share key and property names and types; each source row
    becomes up to ``len(entities)`` candidate rows via ``inline``.
    """
    structs = []
    for e in entities:
        fields = [_entity_id_expr(e).alias("entity_id")]
        fields += [c.alias(n) for n, c in e.key.items()]
        fields += [c.alias(n) for n, c in e.props.items()]
        s = F.struct(*fields)
        if e.where is not None:
            s = F.when(e.where, s)
        structs.append(s)
    arr = F.filter(F.array(*structs), lambda s: s.isNotNull() & s["entity_id"].isNotNull())
    return df.select(F.inline(arr))


def project_edges(df: DataFrame, edge: EdgeSet) -> DataFrame:
    """One candidate edge row per source row where both endpoint keys exist."""
    src = df
    conds = [c for c in (edge.where, edge.src.where, edge.dst.where) if c is not None]
    for c in conds:
        src = src.filter(c)
    sid = _entity_id_expr(edge.src)
    did = _entity_id_expr(edge.dst)
    cols = [
        F.lit(edge.src.name).alias("src_set"),
        sid.alias("src_id"),
        F.lit(edge.dst.name).alias("dst_set"),
        did.alias("dst_id"),
    ]
    cols += [c.alias(n) for n, c in edge.key.items()]
    cols += [c.alias(n) for n, c in edge.props.items()]
    out = src.select(*cols).filter(F.col("src_id").isNotNull() & F.col("dst_id").isNotNull())
    eid = entity_id(edge.name, F.col("src_id"), F.col("dst_id"), *[F.col(n) for n in edge.key])
    return out.select(eid.alias("edge_id"), *out.columns)


def fan_out_edges(df: DataFrame, edges: Sequence[EdgeSet]) -> DataFrame:
    """Edge rows of several aliases feeding one edge set, from a single scan."""
    name = edges[0].name
    structs = []
    for e in edges:
        fields = [
            F.lit(e.src.name).alias("src_set"),
            _entity_id_expr(e.src).alias("src_id"),
            F.lit(e.dst.name).alias("dst_set"),
            _entity_id_expr(e.dst).alias("dst_id"),
        ]
        fields += [c.alias(n) for n, c in e.key.items()]
        fields += [c.alias(n) for n, c in e.props.items()]
        s = F.struct(*fields)
        conds = [c for c in (e.where, e.src.where, e.dst.where) if c is not None]
        for c in conds:
            s = F.when(c, s)
        structs.append(s)
    arr = F.filter(F.array(*structs), lambda s: s.isNotNull() & s["src_id"].isNotNull() & s["dst_id"].isNotNull())
    out = df.select(F.inline(arr))
    keys = [F.col(n) for n in edges[0].key]
    return out.select(entity_id(name, F.col("src_id"), F.col("dst_id"), *keys).alias("edge_id"), *out.columns)


ID_COLUMNS = ("entity_id", "edge_id", "src_id", "dst_id")


def short_ids(rows: DataFrame) -> DataFrame:
    """``rows`` with their ids in binary form, in which hashed ids take half the space, to be shuffled.

    A hashed id becomes its 32 bytes; any other text follows 33 zero bytes, so that no two ids meet.
    """
    changed = {}
    for c in (c for c in ID_COLUMNS if c in rows.columns):
        digest = F.unhex(c)
        hashed = (F.length(c) == 64) & (F.lower(F.hex(digest)) == F.col(c))
        changed[c] = F.when(hashed, digest).otherwise(F.concat(F.lit(bytes(33)), F.encode(c, "UTF-8")))
    return rows.withColumns(changed) if changed else rows


def text_ids(rows: DataFrame) -> DataFrame:
    """``rows`` of ``short_ids`` with their ids as text again."""
    changed = {}
    for c in (c for c in ID_COLUMNS if c in rows.columns):
        changed[c] = F.when(F.octet_length(c) == 32, F.lower(F.hex(c))).otherwise(F.decode(F.substring(c, 34, 2**31 - 1), "UTF-8"))
    return rows.withColumns(changed) if changed else rows


def _merge(df: DataFrame, id_col: str, fixed: Sequence[str]) -> DataFrame:
    df = short_ids(df)
    props = [c for c in df.columns if c != id_col and c not in fixed]
    aggs = [F.any_value(F.col(c)).alias(c) for c in fixed]
    for c in props:
        dtype = df.schema[c].dataType.typeName()
        values = F.col(c)
        if dtype == "array":
            # Collections merge element-wise: union of all their values.
            aggs.append(F.array_sort(F.array_distinct(F.flatten(F.collect_set(values)))).alias(c))
        else:
            aggs.append(F.sort_array(F.collect_set(values)).alias(c))
    return text_ids(df.groupBy(id_col).agg(*aggs))


def merge_entities(df: DataFrame, key_names: Iterable[str]) -> DataFrame:
    """Collapse equal entity ids into one row with the sorted union of each property's values.

    Nulls are not values: a key-only stub adds nothing but its key. Idempotent and
    order-independent, so replays and retries are safe.
    """
    return _merge(df, "entity_id", list(key_names))


def merge_edges(df: DataFrame, key_names: Iterable[str] = ()) -> DataFrame:
    """Deduplicate edges by identity (set, endpoints, edge key) and union their properties."""
    fixed = ["src_set", "src_id", "dst_set", "dst_id", *key_names]
    return _merge(df, "edge_id", fixed)


@dataclass
class Graph:
    """Entity and edge sets by name, each a merged DataFrame."""

    entities: dict[str, DataFrame] = field(default_factory=dict)
    edges: dict[str, DataFrame] = field(default_factory=dict)

    def sets(self):
        for n, d in self.entities.items():
            yield n, "entity", d
        for n, d in self.edges.items():
            yield n, "edge", d


def build_entity_set(sources: Sequence[tuple[DataFrame, Sequence[EntitySet]]]) -> DataFrame:
    """Union every (table, aliases) projection feeding one set, then merge by id."""
    parts = []
    key_names = None
    for df, ents in sources:
        parts.append(fan_out(df, ents) if len(ents) > 1 else project_entities(df, ents[0]))
        key_names = list(ents[0].key)
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    return merge_entities(union, key_names)


def build_edge_set(sources: Sequence[tuple[DataFrame, Sequence[EdgeSet]]]) -> DataFrame:
    parts = []
    key_names = None
    for df, edges in sources:
        parts.append(fan_out_edges(df, edges) if len(edges) > 1 else project_edges(df, edges[0]))
        key_names = list(edges[0].key)
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    return merge_edges(union, key_names)


def write_graph(spark: SparkSession, graph: Graph, root: str, extra: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Write every set as a Parquet table under ``root``, then publish a manifest.

    The manifest (``root/_manifest``) names every set and its row count and is
    written only after all sets are complete, so readers never see a partial graph.
    Returns (set_name, kind, rows) read back from the written tables.
    """
    from blotter.sources.files import write_manifest

    written = [(name, kind, f"{root}/{kind}/{name}") for name, kind, _ in graph.sets()]
    targets = [(df, f"{root}/{kind}/{name}") for name, kind, df in graph.sets()]
    targets += [(df, f"{root}/side/{name}") for name, df in (extra or {}).items()]
    write_all(targets)
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("set_name"), F.lit(kind).alias("kind"), "rows", F.lit(f"{kind}/{name}").alias("path")
        )
        for name, kind, path in written
    ]
    summary = counts[0]
    for c in counts[1:]:
        summary = summary.unionByName(c)
    # One small row per set: gathered once, then published as the manifest.
    rows = [tuple(r) for r in summary.collect()]
    write_manifest(spark.createDataFrame(rows, GRAPH_MANIFEST_SCHEMA), root)
    return spark.read.schema(GRAPH_MANIFEST_SCHEMA).json(f"{root}/_manifest").select("set_name", "kind", "rows")


GRAPH_MANIFEST_SCHEMA = "set_name string, kind string, rows long, path string"


def write_all(targets: Sequence[tuple[DataFrame, str]], parallel: int = 4, by: Sequence[str] = ()) -> None:
    """Write independent DataFrames as Parquet, in folders by the columns ``by``, with up to ``parallel`` Spark jobs at once.

    The sets share no output, so their jobs can overlap; on a busy cluster they
    simply queue for executors.
    """
    from concurrent.futures import ThreadPoolExecutor

    def one(t):
        t[0].write.mode("errorifexists").parquet(t[1], partitionBy=list(by) or None, compression="zstd")  # hashed ids shrink by half

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for f in [pool.submit(one, t) for t in targets]:
            f.result()


def missing_endpoints(edges: DataFrame, entities: DataFrame, side: str = "dst_id") -> DataFrame:
    """Edges whose ``side`` endpoint is absent from ``entities`` (a left anti join on the id)."""
    return edges.join(entities.select(F.col("entity_id").alias(side)), side, "left_anti")
