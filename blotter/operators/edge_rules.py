"""Rules for which entity types an edge set may join, checked before a graph is published."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class EdgeRule:
    """An edge set and the types its edges may start from and lead to; every pair of these is allowed."""

    edge_set: str
    sources: Sequence[str]
    targets: Sequence[str]


def with_fault(edges: DataFrame, rules: Sequence[EdgeRule], edge_set: str = "edge_set", src: str = "src_set", dst: str = "dst_set") -> DataFrame:
    """``edges`` with ``fault``: source, target or both for the ends whose type no rule of the set allows, else null.

    Where an edge set has several rules, an edge must keep one of them as a whole; if it doesn't though
    each end alone would be allowed, both are at fault. Sets without a rule allow nothing.
    """
    own = [(F.col(edge_set) == r.edge_set, F.col(src).isin(*r.sources), F.col(dst).isin(*r.targets)) for r in rules]

    def some(checks) -> Column:
        found = F.lit(False)
        for check in checks:
            found = found | F.coalesce(check, F.lit(False))
        return found

    source, target = some(s & a for s, a, _ in own), some(s & b for s, _, b in own)
    whole = some(s & a & b for s, a, b in own)
    return edges.withColumn("fault", F.when(whole, None).when(source & ~target, "target").when(target & ~source, "source").otherwise("both"))


def split_by_rules(edges: DataFrame, rules: Sequence[EdgeRule], **columns: str) -> tuple[DataFrame, DataFrame]:
    """(edges that keep the rules, edges that break one with their ``fault``)."""
    checked = with_fault(edges, rules, **columns)
    return checked.where("fault is null").drop("fault"), checked.where("fault is not null")
