"""Connected components of an undirected graph held as an edge table.

Large graphs are contracted round by round: each node moves to whichever of itself and its neighbours
has the smallest random priority, then follows that node's own move once, and edges are renamed to the
new nodes. A constant share of the nodes disappears each round, so even one long chain ends after a few.
Priorities come from a hash of node and round, so results don't depend on the order of rows. Once the
edges left are few enough for a single task, that task joins them.

Every round is written and read back. Neighbours' minima combine before they are shuffled. Lookups are
salted: a hub with many edges, or a large group's shared node, is spread over several tasks. Their copied
rows are merged after a shuffle, never broadcast: the planner judges them by their size before copying.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import new_run_dir, written

SALTS = 8
# Edges that one task joins in memory; more are contracted first.
ONE_TASK = 500_000


def renamed(rows: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """``rows`` with ``column`` replaced by its ``new`` name where ``names`` (old, new) has one."""
    salted = rows.withColumn("__salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)))
    names = names.select(F.col("old").alias("__old"), F.col("new").alias("__new"))
    spread = names.withColumn("__salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    joined = salted.withColumnRenamed(column, "__old").join(spread.hint("merge"), ["__old", "__salt"], "left")
    return joined.select(*(F.coalesce("__new", "__old").alias(column) if c == column else F.col(c) for c in rows.columns))


def smallest_of_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(old, new) for every node of a task's edges; ``new`` is the smallest node that edges lead to."""
    above: dict = {}

    def top(node):
        while (higher := above.setdefault(node, node)) != node:
            above[node] = node = above[higher]
        return node

    for batch in batches:
        for a, b in zip(batch["src"], batch["dst"]):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
    nodes = list(above)
    for start in range(0, len(nodes), 100_000):
        part = nodes[start : start + 100_000]
        yield pd.DataFrame({"old": part, "new": [top(n) for n in part]})


def contraction(edges: DataFrame, turn: int) -> DataFrame:
    """(old, new) for every node that moves in a round."""

    def ranked(column: str):
        return F.struct(F.xxhash64(column, F.lit(turn)).alias("at"), F.col(column).alias("node"))

    both = edges.select("src", "dst").union(edges.select("dst", "src"))
    moves = both.groupBy(F.col("src").alias("old")).agg(F.min(ranked("dst")).alias("best"))
    return moves.select("old", F.least("best", ranked("old"))["node"].alias("new")).where("old != new")


def component_labels(edges: DataFrame, one_task: int = ONE_TASK) -> DataFrame:
    """(node, label) for every node of ``edges`` (src, dst) with another neighbour; label is its component's smallest node."""
    folder = new_run_dir(edges.sparkSession, "components")
    edges = written(edges.select("src", "dst").where("src != dst").distinct(), f"{folder}/edges_0")
    labels, turn = None, 0
    while edges.count() > one_task:
        turn += 1
        moves = written(contraction(edges, turn), f"{folder}/first_moves_{turn}")
        moves = written(renamed(moves, "new", moves).where("old != new"), f"{folder}/moves_{turn}")
        if labels is None:
            labels = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct().withColumn("label", F.col("node"))
        labels = written(renamed(labels, "label", moves), f"{folder}/labels_{turn}")
        edges = written(renamed(renamed(edges, "src", moves), "dst", moves).where("src != dst").distinct(), f"{folder}/edges_{turn}")
    kind = edges.schema["src"].dataType.simpleString()
    last = written(edges.coalesce(1).mapInPandas(smallest_of_each, f"old {kind}, new {kind}"), f"{folder}/last_moves")
    if labels is None:
        return last.toDF("node", "label")
    labels = written(renamed(labels, "label", last), f"{folder}/labels")
    smallest = labels.groupBy(F.col("label").alias("old")).agg(F.min("node").alias("new"))
    return written(renamed(labels, "label", smallest), f"{folder}/smallest")


def connected_components(nodes: DataFrame, edges: DataFrame, one_task: int = ONE_TASK) -> DataFrame:
    """(node, group_id, size) for every node and edge end; group_id is the smallest node (ordinal order) of its component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst`` columns.
    Self loops and repeated edges are harmless; isolated nodes form groups of one.
    """
    labels = component_labels(edges, one_task)
    alone = nodes.select("node").distinct().join(labels.hint("merge"), "node", "left_anti").select("node", F.col("node").alias("group_id"), F.lit(1).cast("long").alias("size"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    salt = F.pmod(F.xxhash64("node"), F.lit(SALTS))
    spread = sizes.withColumn("__salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    linked = labels.withColumn("__salt", salt).join(spread.hint("merge"), ["label", "__salt"]).select("node", F.col("label").alias("group_id"), "size")
    return linked.union(alone)
