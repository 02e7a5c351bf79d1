"""Whether an event is followed by another of the same key within a span of time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_followed(events: DataFrame, later: DataFrame, keys: Sequence[str], span: int, name: str) -> DataFrame:
    """``events`` with a boolean: does ``later`` have a row of the same keys 1 to ``span`` units after ``at``?

    Both have a whole number ``at``. Rows meet by key and stretch of ``span`` units, so a key with very
    many events is spread over tasks, and no pairs are made.
    """
    stretch = F.floor(F.col("at") / span)
    # A later row can follow events of its own stretch and of the one before.
    after = later.select(*keys, "at").distinct().withColumns({"__stretch": F.explode(F.array(stretch, stretch - 1)), "__later": F.lit(True)})
    both = events.withColumns({"__stretch": stretch, "__later": F.lit(False)}).unionByName(after, allowMissingColumns=True)
    window = Window.partitionBy(*keys, "__stretch").orderBy("at").rangeBetween(1, span)
    return both.withColumn(name, F.coalesce(F.max("__later").over(window), F.lit(False))).where("not __later").drop("__stretch", "__later")
