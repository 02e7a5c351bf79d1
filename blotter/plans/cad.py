"""Sheriff CAD export: a positional text export with related-subject lists and bracketed address notes.

The clean-up that used to run as a separate script (explode the related list,
move bracket notes, strip cells) is a lazy repair chain here, feeding the graph
directly with no intermediate file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.addresses import street_parts
from blotter.functions.codes import CALL_CHANNELS, recode
from blotter.functions.text import clean, strip
from blotter.operators.components import connected_components
from blotter.operators.graph import EdgeSet, EntitySet, Graph, build_edge_set, build_entity_set
from blotter.operators.repair import explode_list, move_bracket_note, normalize_whitespace, numbered_copies
from blotter.operators.sync import SnapshotStore
from blotter.session import new_run_dir
from blotter.sources.files import read_csv, read_table, write_csv

EVENTS = "cad_events"
COLUMNS = ("XREF", "EventNumber", "RelatedXREFs", "LocationAddress", "LocationAptNo", "PlaceName", "HowReceived", "FinalCallType")


def explode_related_ids(spark: SparkSession, base: str) -> DataFrame:
    """One row per item of each event's comma-separated related-subject list, with its position."""
    df = read_table(spark, base, EVENTS).select("EventNumber", "XREF", "RelatedXREFs")
    return explode_list(df, "RelatedXREFs", ",", out="related_xref", pos="item_pos").select(
        "EventNumber", "XREF", "item_pos", "related_xref")


def move_bracket_notes(spark: SparkSession, base: str) -> DataFrame:
    """Addresses cut at their first '[' with the tail moved to the front of the place note."""
    df = read_table(spark, base, EVENTS).select("EventNumber", "LocationAddress", "PlaceName")
    moved = move_bracket_note(df, "LocationAddress", "PlaceName")
    return moved.select("EventNumber", F.col("LocationAddress").alias("address"), F.col("PlaceName").alias("place"))


def repaired_events(df: DataFrame) -> DataFrame:
    """The repair chain: explode related ids, move bracket notes, strip every cell."""
    exploded = explode_list(df.select(*COLUMNS), "RelatedXREFs", ",", out="related_xref")
    return normalize_whitespace(move_bracket_note(exploded, "LocationAddress", "PlaceName"))


def cad_repair_export(spark: SparkSession, base: str) -> DataFrame:
    """Run the repair chain, write a header CSV folder, and return the rows read back from it."""
    out = f"{new_run_dir(spark, 'cad_repair_export')}/csv"
    write_csv(repaired_events(read_table(spark, base, EVENTS)), out)
    return read_csv(spark, out)


def split_street_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Distinct CAD addresses split into street number, name and suffix."""
    df = read_table(spark, base, EVENTS).select(clean("LocationAddress").alias("address")).filter("address is not null").distinct()
    return df.withColumn("p", street_parts("address")).select("address", "p.number", "p.name", "p.suffix")


def recode_channels(spark: SparkSession, base: str, table=CALL_CHANNELS) -> DataFrame:
    """How-received codes turned into channel labels, with row counts."""
    df = read_table(spark, base, EVENTS)
    counts = df.groupBy(clean("HowReceived").alias("code")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("code", recode("code", table).alias("label"), "rows")


def surrogate_row_ids(spark: SparkSession, base: str, chunk: int = 4096) -> DataFrame:
    """A distinct, repeatable id for each event row, which has no natural key.

    Identical rows are counted with one aggregation (combined map-side, so a huge
    group of copies never meets in one place), then re-expanded with ids
    sha256(row content | occurrence number). A group of n copies expands in
    chunks of at most ``chunk`` ids spread over tasks, never as one n-element
    array. Reruns under any partitioning give the same multiset of rows and ids.
    """
    df = read_table(spark, base, EVENTS).select(*COLUMNS)
    content = F.to_json(F.struct(*[F.col(c) for c in COLUMNS]))
    row_id = F.sha2(F.concat_ws("#", content, F.col("copy").cast("string")), 256)
    return numbered_copies(df, chunk).select("EventNumber", "XREF", row_id.alias("row_id"))


def connected_person_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of CAD subjects linked directly or through others by appearing in the same event row."""
    df = read_table(spark, base, EVENTS).select("XREF", "RelatedXREFs")
    items = df.select(clean("XREF").alias("src"), F.explode_outer(F.split("RelatedXREFs", ",")).alias("r"))
    pairs = items.select("src", clean("r").alias("dst"))
    nodes = pairs.select(F.col("src").alias("node")).unionByName(pairs.select(F.col("dst").alias("node"))).filter("node is not null")
    edges = pairs.filter("src is not null and dst is not null")
    return connected_components(nodes, edges).select(F.col("node").alias("xref"), "group_id", "size")


def _location_key():
    return F.upper(clean(F.concat_ws(" ", strip("LocationAddress"), clean("LocationAptNo"))))


def main_person_set():
    return EntitySet("person", key={"xref": clean("XREF")})
def related_person_set():
    return EntitySet("person", key={"xref": clean("related_xref")})
def call_set():
    return EntitySet("call", key={"event_number": clean("EventNumber")},
                     props={"call_type": clean("FinalCallType"), "channel": recode(clean("HowReceived"), CALL_CHANNELS)})
def location_set():
    return EntitySet("location", key={"location": _location_key()}, props={"place": clean("PlaceName")})
KEYS = {"person": ["xref"], "call": ["event_number"], "location": ["location"]}


def cad_graph(events: DataFrame) -> Graph:
    """Main and related person stubs, calls and locations with appears-in, related-to and occurred-at edges."""
    rows = repaired_events(events)
    return Graph(
        entities={
            "person": build_entity_set([(rows, [main_person_set(), related_person_set()])]),
            "call": build_entity_set([(rows, [call_set()])]),
            "location": build_entity_set([(rows, [location_set()])]),
        },
        edges={
            "appears_in": build_edge_set([(rows, [EdgeSet("appears_in", main_person_set(), call_set())])]),
            "related_to": build_edge_set([(rows, [EdgeSet("related_to", related_person_set(), call_set())])]),
            "occurred_at": build_edge_set([(rows, [EdgeSet("occurred_at", call_set(), location_set())])]),
        },
    )


def load_into_store(store: SnapshotStore, graph: Graph, keys: dict[str, list[str]]) -> DataFrame:
    """Merge every set of ``graph`` into the store's current snapshot; one row per set with its stored rows."""
    store.publish({n: (k, d, keys.get(n, [])) for n, k, d in graph.sets()}, mode={n: "merge" for n, _, _ in graph.sets()})
    return stored_counts(store, [name for name, _, _ in graph.sets()])


def stored_counts(store: SnapshotStore, names: list[str] | None = None) -> DataFrame:
    """(set_name, kind, rows) of the store's sets, or of those named."""
    out = None
    for row in store.manifest():
        if names is None or row["set_name"] in names:
            one = store.current(row["set_name"]).agg(F.count(F.lit(1)).alias("rows"))
            one = one.select(F.lit(row["set_name"]).alias("set_name"), F.lit(row["kind"]).alias("kind"), "rows")
            out = one if out is None else out.unionByName(one)
    return out


def call_subject_graph(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Repair the CAD export and merge its persons, calls, locations and edges into a stored graph.

    Person stubs merge with persons already in the store (``store_root``; a fresh
    store when not given).
    """
    store = SnapshotStore(spark, store_root or new_run_dir(spark, "call_subject_graph"))
    return load_into_store(store, cad_graph(read_table(spark, base, EVENTS)), KEYS)


# DuckDB statements over the same Parquet tables that state these jobs' results independently.
MOVE_BRACKET_NOTES_SQL = r"""
SELECT EventNumber,
       CASE WHEN contains(LocationAddress, '[') THEN regexp_replace(split_part(LocationAddress, '[', 1), '\s+$', '')
            ELSE LocationAddress END AS address,
       CASE WHEN contains(LocationAddress, '[') THEN
              CASE WHEN PlaceName IS NULL OR PlaceName = ''
                   THEN substr(LocationAddress, strpos(LocationAddress, '[') + 1)
                   ELSE substr(LocationAddress, strpos(LocationAddress, '[') + 1) || ', ' || PlaceName END
            ELSE PlaceName END AS place
FROM cad_events
"""

RECODE_CHANNELS_SQL = r"""
SELECT code,
       CASE code WHEN '9' THEN 'E911 SYSTEM' WHEN 'A' THEN 'ALARM COMPANY' WHEN 'D' THEN 'OFFICER REQUEST'
                 WHEN 'O' THEN 'OUTSIDE AGENCY' WHEN 'Q' THEN 'RECURRING CALL' WHEN 'S' THEN 'SERVICE CENTER / STATION HOUSE'
                 WHEN 'T' THEN 'TELEPHONE' WHEN 'V' THEN 'VEHICLE' END AS label,
       count(*) AS rows
FROM (SELECT nullif(regexp_replace(HowReceived, '^\s+|\s+$', '', 'g'), '') AS code FROM cad_events) GROUP BY code
"""
