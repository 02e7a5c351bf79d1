"""The trie of all conversation beginnings, with totals for each node's subtree.

A node stands for a distinct sequence of first turns. Its key is built from digests of the turns and
their places, so a conversation's nodes follow from a running total and no text is shuffled.

Totals are rolled up in bands of fixed height. A node is exploded only to its ancestors within its
band; the totals of the bands' top nodes then form a trie of their own that is lower by the height,
and is rolled up in the same way. Depth d so takes log(d) rounds, and no row is copied more often
than a band is high.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.joins import salted_join
from blotter.operators.order import numbered
from blotter.session import new_run_dir, written

HEIGHT = 16
# Turns of one conversation whose digests one task totals in a run.
STRETCH = 4096
ROOT = "struct(0L as a, 0L as b)"


def turn_nodes(turns: DataFrame, folder: str) -> DataFrame:
    """(conv_id, depth, node, size) for each turn: the node that it leads to and its text's bytes."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digests = [F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in ((1, "a"), (2, "b"))]
    short = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), *digests, F.octet_length(text).cast("long").alias("size"))
    placed = numbered(short, "conv_id", [F.col("turn").asc_nulls_first(), "role", "a", "b"], f"{folder}/turns", "depth")
    placed = placed.select("conv_id", "depth", "size", F.expr(f"depth div {STRETCH}").alias("stretch"), *(F.xxhash64("depth", c).alias(c) for c in "ab"))
    placed = written(placed, f"{folder}/placed")
    # Long conversations go on from the totals of their earlier stretches.
    ended = placed.groupBy("conv_id", "stretch").agg(*(F.bit_xor(c).alias(c) for c in "ab"))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = ended.select("conv_id", "stretch", *(F.bit_xor(c).over(earlier).alias(f"{c}0") for c in "ab")).where("stretch > 0")
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    totals = [F.bit_xor(c).over(so_far).bitwiseXOR(F.coalesce(f"{c}0", F.lit(0))).alias(c) for c in "ab"]
    return placed.join(before, ["conv_id", "stretch"], "left").select("conv_id", "depth", F.struct(*totals).alias("node"), "size")


def with_above(paths: DataFrame, height: int) -> DataFrame:
    """``paths`` with ``above``: the nodes over each one up to the top of its band, highest first.

    A band's top node also ends the band over it, and gets that band's nodes.
    """
    bands = F.array_distinct(F.array(F.expr(f"depth div {height}"), F.expr(f"greatest(depth - 1, 0) div {height}")))
    before = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    return paths.withColumn("band", F.explode(bands)).withColumn("above", F.collect_list("node").over(before)).drop("band").where("depth = 0 or size(above) > 0")


def subtree_totals(nodes: DataFrame, paths: DataFrame, sums: list[str], height: int, folder: str) -> DataFrame:
    """(node, *sums): the ``sums`` of ``nodes`` (node, depth, above, *sums), each added up over its subtree."""

    def added(rows: DataFrame, targets: Column) -> DataFrame:
        return rows.select(F.explode(targets).alias("node"), *sums).groupBy("node").agg(*(F.sum(c).alias(c) for c in sums))

    own = F.array("node")
    if nodes.agg(F.max("depth")).first()[0] <= height:
        return added(nodes, F.concat("above", own))
    top = F.col("depth") % height == 0
    band_sums = added(nodes, F.when(top, own).otherwise(F.slice("above", 1, 1)))
    tops = paths.where(top).withColumn("depth", F.expr(f"depth div {height}"))
    links = with_above(tops, height).groupBy("node").agg(F.any_value("depth").alias("depth"), F.any_value("above").alias("above"))
    higher = written(links.join(band_sums, "node"), f"{folder}/tops")
    complete = written(subtree_totals(higher, tops, sums, height, f"{folder}/higher"), f"{folder}/complete")
    # Band tops are complete; they and all others add to the nodes below the top of the band over them.
    inner = nodes.where(~top)
    below_top = F.slice("above", 2, height)
    entering = nodes.where(top).select("node", "above").join(complete, "node")
    rest = inner.select(F.concat(below_top, own).alias("to"), *sums).union(entering.select(below_top.alias("to"), *sums))
    return added(rest, F.col("to")).union(complete)


def joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each node over its texts, which follow one another and are joined by commas."""
    node, digest = None, None
    for batch in batches:
        found = []
        for one, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if one != node:
                if digest:
                    found.append((node, digest.hexdigest()))
                node, digest = one, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        yield _digest_rows(found, batch.schema.field(0).type)
    if digest:
        yield _digest_rows([(node, digest.hexdigest())], batch.schema.field(0).type)


def _digest_rows(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], kind), pa.array([d for _, d in found], pa.string())], names=["node", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, n_ends, ends_sha256) of ``ends`` (conv_id, node): how many conversations end there, and a digest of their ids.

    Ids are joined in stretches of at most 2,000 before a task reads those of one node in turn.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    joined = ends.groupBy("node", F.expr("conv_id div 1000").alias("stretch")).agg(ids.alias("ids"), F.count(F.lit(1)).alias("n"))
    dealt = joined.repartition("node").sortWithinPartitions("node", "stretch").select("node", "ids")
    digests = dealt.mapInArrow(joined_digests, "node struct<a: long, b: long>, ends_sha256 string")
    return joined.groupBy("node").agg(F.sum("n").alias("n_ends")).join(digests, "node")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = HEIGHT) -> DataFrame:
    """One row for each node of the trie of ``turns`` (conv_id, turn, role, text).

    conv_id is the node's smallest conversation and depth its number of turns; both name the node, and
    parent_conv_id and depth - 1 its parent. n_convs conversations begin this way, and ends_sha256 is
    the digest of the ids of those that end here, in order. n_leaves counts the childless nodes of the
    subtree; saved_tokens adds up the bytes of text that its conversations share with earlier ones.

    Turns are ordered by ``turn``, null first, equal ones by role and a digest of their text; repeated
    rows are turns of their own. Null roles and texts count as empty, rows without a conv_id don't
    count. ``conversations`` (conv_id) may name some without turns; these end at the root. Without any
    conversation the result is empty.
    """
    folder = new_run_dir(turns.sparkSession, "prefix_trie")
    paths = turn_nodes(turns, folder)
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    roots = known.where("conv_id is not null").distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), F.expr(ROOT).alias("node"), F.lit(0).cast("long").alias("size"))
    paths = written(paths.union(roots), f"{folder}/paths")

    merged = with_above(paths, height).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *(F.any_value(c).alias(c) for c in ("depth", "size", "above"))
    )
    ends = end_digests(paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")))
    no_ends = F.sha2(F.lit("").cast("binary"), 256)
    nodes = merged.join(ends, "node", "left").select(
        "node",
        "depth",
        "above",
        F.get("above", F.size("above") - 1).alias("parent"),
        "conv_id",
        "n_convs",
        F.coalesce("ends_sha256", no_ends).alias("ends_sha256"),
        F.when(F.col("n_ends") == F.col("n_convs"), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
    )
    nodes = written(nodes, f"{folder}/nodes")
    if nodes.isEmpty():
        totals = nodes.select("node", "n_leaves", "saved_tokens")
    else:
        totals = subtree_totals(nodes, paths, ["n_leaves", "saved_tokens"], height, folder)
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    whole = nodes.drop("above", "n_leaves", "saved_tokens").join(totals, "node").join(children, "node", "left").drop("node").na.fill(0, ["n_children"])
    parents = nodes.join(children.select("node"), "node").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return salted_join(written(whole, f"{folder}/whole"), parents, "parent").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
