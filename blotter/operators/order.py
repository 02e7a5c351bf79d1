"""Places of rows in their key's order, however many rows a key has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import written


def numbered(rows: DataFrame, key: str, order: Sequence[Column | str], path: str, name: str = "number") -> DataFrame:
    """``rows`` with ``name``, which counts each key's rows from 1 in the given order.

    Rows are dealt out by ranges and written to ``path``, so a large key stands in several parts, each
    counted by itself. At most one key goes on from one part to the next, so the table of where parts
    go on is no longer than there are parts, and is broadcast. Rows without a key are left out.
    """
    dealt = rows.where(F.col(key).isNotNull()).repartitionByRange(key, *order).withColumn("__part", F.spark_partition_id())
    dealt = written(dealt, path)
    counts = dealt.groupBy(key, "__part").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(key, "__part", F.sum("__n").over(earlier).alias("__before")).where("__before is not null")
    place = F.row_number().over(Window.partitionBy(key, "__part").orderBy(*order))
    joined = dealt.join(F.broadcast(before), [key, "__part"], "left")
    return joined.select(*rows.columns, (place + F.coalesce("__before", F.lit(0))).alias(name))
