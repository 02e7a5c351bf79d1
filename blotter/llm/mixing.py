"""Mixing sources to target weights by entropy balancing.

Of all ways to keep, drop and repeat a source's documents until its words meet a target, the one
that changes the documents' distribution least tilts their rates exponentially by size: a shrinking
source gives up long documents first and so keeps the most documents, a growing one repeats the
fewest. Each source's tilt solves a convex dual by Newton iterations over a histogram of its sizes
that Spark gathers; rates are then rounded into whole copies along the size order, so that the
rounding errors of neighbours cancel. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.session import new_run_dir, written
from blotter.sources.files import read_table

# Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
# No document is taken more often than this, and no source grows by more.
MAX_COPIES = 3
STEPS = 60
# Rows of a source that are rounded together.
ROUNDED_ROWS = 20_000


def word_count(text: str = "text") -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated a single time, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def source_targets(sized: DataFrame) -> DataFrame:
    """(source, source_size, n, target) for rows of (source, size).

    All sizes together are shared out by weight. A share over ``MAX_COPIES`` times its source's size
    is cut there and the excess goes to the others by weight. With limits in the order of
    size per weight, the common level per weight follows from running sums over the sources.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # over one row for each source
    weights = F.array(*map(F.lit, WEIGHTS))
    totals = totals.withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(WEIGHTS)))
    limit = MAX_COPIES * F.col("source_size")
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    lower, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(lower), F.lit(0))) / F.sum("weight").over(rest)
    leveled = totals.withColumn("level", level)
    leveled = leveled.withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(everything))
    return leveled.select("source", "source_size", "n", F.least(limit.cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("target"))


def source_tilts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``tilt``: a document's rate is exp(tilt * size / mean size), at most ``MAX_COPIES``.

    Sizes are gathered in bins one per cent wide, at most some 2,000 a source, whatever its rows.
    Newton steps that leave the bracket of the root found so far are replaced by halving it.
    """
    bins = sized.where("size > 0").groupBy("source", F.floor(F.ln("size") * 100).alias("bin"))
    bins = bins.agg(F.sum("size").cast("double").alias("size"), F.count(F.lit(1)).alias("n"))
    bins = bins.groupBy("source").agg(F.sort_array(F.collect_list(F.struct((F.col("size") / F.col("n")).alias("each"), "size"))).alias("bins"))
    joined = targets.alias("t").join(bins.alias("b"), F.expr("t.source <=> b.source"), "left").select("t.*", "b.bins")
    mean, top = F.col("source_size") / F.col("n"), F.log(F.lit(float(MAX_COPIES)))

    def step(state: Column, _: Column) -> Column:
        def add(sums: Column, b: Column) -> Column:
            x = b["each"] / mean
            words = b["size"] * F.exp(F.least(state["at"] * x, top))
            slope = F.when(state["at"] * x < top, words * x).otherwise(0.0)
            return F.struct((sums["words"] + words).alias("words"), (sums["slope"] + slope).alias("slope"))

        def move(sums: Column) -> Column:
            low = F.when(sums["words"] <= F.col("target"), state["at"]).otherwise(state["low"])
            high = F.when(sums["words"] > F.col("target"), state["at"]).otherwise(state["high"])
            newton = state["at"] + (F.col("target") - sums["words"]) / F.greatest(sums["slope"], F.lit(1e-12))
            return F.struct(F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("at"), low.alias("low"), high.alias("high"))

        return once(F.aggregate("bins", F.struct(F.lit(0.0).alias("words"), F.lit(0.0).alias("slope")), add), move)

    start = F.struct(F.lit(0.0).alias("at"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"))
    tilt = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step, lambda s: s["at"])
    return joined.withColumn("tilt", F.coalesce(tilt, F.lit(0.0))).drop("bins")


def with_copies(documents: DataFrame, tilts: DataFrame) -> DataFrame:
    """``documents`` with ``copies`` (0 to ``MAX_COPIES``), ``source_size`` and ``target``.

    ``documents`` has ``doc_id``, ``source`` and ``size``. Documents without words are kept once.
    Columns of the added names are replaced; equal inputs always give equal copies.
    """
    documents = documents.drop("copies", "source_size", "target").alias("d")
    tilts = tilts.withColumnsRenamed({"n": "__n", "tilt": "__tilt"}).alias("t")
    rated = documents.join(tilts, F.expr("d.source <=> t.source")).select("d.*", "t.source_size", "t.target", "__n", "__tilt")
    mean = F.col("source_size") / F.col("__n")
    full = F.col("target") >= MAX_COPIES * F.col("source_size") * (1 - 1e-9)
    rate = F.when(full, float(MAX_COPIES)).otherwise(F.exp(F.least(F.col("__tilt") * F.col("size") / mean, F.log(F.lit(float(MAX_COPIES))))))
    rated = rated.withColumn("__rate", F.when(F.col("size") > 0, rate).otherwise(1.0))
    rated = rated.withColumn("__part", F.expr(f"pmod(xxhash64(doc_id, size), cast(ceil(__n / {ROUNDED_ROWS}) as long))"))
    order = Window.partitionBy("source", "__part").orderBy(F.desc("size"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.sum("__rate").over(order)
    copies = F.floor(upto + 0.5) - F.floor(upto - F.col("__rate") + 0.5)
    copies = F.when(F.col("__rate") == MAX_COPIES, MAX_COPIES).otherwise(F.least(copies, F.lit(MAX_COPIES)))
    return rated.withColumn("copies", copies.cast("int")).drop("__rate", "__part", "__n", "__tilt")


def balance(documents: DataFrame) -> DataFrame:
    """``with_copies`` for documents' own sizes and sources; an empty table stays empty.

    The tilts, one row for each source, are written first: their size then lets the planner send them
    to all tasks, and no source's documents meet in one.
    """
    sized = documents.select("source", "size")
    tilts = source_tilts(sized, source_targets(sized))
    return with_copies(documents, written(tilts, f"{new_run_dir(documents.sparkSession, 'source_tilts')}/tilts"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken from each document when all sources are mixed to their weights."""
    folder = new_run_dir(spark, "source_mix")
    read_table(spark, sf_dir, "documents").select("doc_id", "source", word_count().alias("size")).write.parquet(folder)
    mixed = balance(spark.read.parquet(folder))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
