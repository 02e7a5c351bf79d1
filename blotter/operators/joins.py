"""Joins: semi joins to recent parents, first-match lookups, lookup audits, file attachment, geocoding.

Lookups deduplicate the index side by key before joining, so the join never
multiplies rows and the index side shrinks to one row per key. The planner
picks broadcast or shuffle joins from table statistics; nothing here forces a
broadcast of a side whose size is not bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import clean


def children_of_recent(child: DataFrame, parent: DataFrame, on: str, parent_time: Column, cutoff: Column) -> DataFrame:
    """Child rows whose parent has a time strictly after ``cutoff`` (an IN / left semi join).

    A child row appears at most once however many parent rows match.
    """
    recent = parent.filter(parent_time > cutoff).select(on)
    return child.join(recent, on, "left_semi")


def first_per_key(index: DataFrame, key: Column, order: Sequence[Column], values: dict[str, Column]) -> DataFrame:
    """One row per key: the values of the row that sorts first by ``order`` (nulls last), with the candidate count.

    A ``min_by`` aggregate over a struct of the ordering columns, so it combines
    map-side and never sorts a whole group.
    """
    order_struct = F.struct(*[F.struct(o.isNull().alias("n"), o.alias("v")) for o in order])
    vals = F.struct(*[c.alias(n) for n, c in values.items()])
    return (
        index.select(key.alias("_key"), order_struct.alias("_order"), vals.alias("_vals"))
        .groupBy("_key")
        .agg(F.min_by("_vals", "_order").alias("_win"), F.count(F.lit(1)).alias("candidates"))
        .select("_key", "_win.*", "candidates")
    )


def lookup_first(df: DataFrame, index: DataFrame, on: str, index_key: Column, order: Sequence[Column],
                 values: dict[str, Column]) -> DataFrame:
    """Left join of ``df`` to the first index row per key; unmatched rows keep null values."""
    winners = first_per_key(index, index_key, order, values).withColumnRenamed("_key", on)
    return df.join(winners, on, "left")


def lookup_audit(index: DataFrame, key: Column, value: Column, known: DataFrame, known_key: Column) -> DataFrame:
    """Index problems as (kind, key, n): blank values, duplicated keys and values unknown to ``known``.

    blank_value: rows whose value is null or blank (n rows per key);
    duplicate_key: keys with more than one row (n = all its rows);
    unmatched: rows whose non-blank value matches no ``known_key`` (n rows per key).
    """
    rows = index.select(key.alias("k"), clean(value).alias("v"))
    blank = rows.filter("v is null").groupBy("k").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("blank_value").alias("kind"), "k", "n")
    dup = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(
        F.lit("duplicate_key").alias("kind"), "k", "n")
    keys = known.select(known_key.alias("v")).filter("v is not null").distinct()
    unmatched = (rows.filter("v is not null").join(keys, "v", "left_anti")
                 .groupBy("k").agg(F.count(F.lit(1)).alias("n"))
                 .select(F.lit("unmatched").alias("kind"), "k", "n"))
    return blank.unionByName(dup).unionByName(unmatched)


def attach_files(df: DataFrame, path_col: Column, files: DataFrame, file_path_col: str = "rel_path") -> DataFrame:
    """Add ``content`` (file bytes) to each row naming a file; rows whose file is missing keep null content.

    ``files`` is a ``binaryFile`` scan with a relative-path column. The join is
    a shuffle join on the path: image bytes are never broadcast.
    """
    keyed = df.withColumn("_path", path_col)
    return keyed.join(files.select(F.col(file_path_col).alias("_path"), "content"), "_path", "left").drop("_path")


def salted_join(rows: DataFrame, table: DataFrame, on: str, how: str = "left", shares: int = 256) -> DataFrame:
    """``rows`` joined to ``table`` on one column, whatever share of ``rows`` a single key holds.

    A key with more than one in ``shares`` of the rows is spread over several tasks, and so are rows
    without a key; only such a key's table rows are copied. There are fewer than ``shares`` of these
    keys, so their list is safe to broadcast. ``rows`` is read twice: pass a stored table.
    """
    total = rows.count()
    often = rows.groupBy(on).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") * shares > total)
    often = F.broadcast(often.select(on, F.ceil(F.col("__n") * shares / total).alias("__ways")))
    ways = F.when(F.col(on).isNull(), shares).otherwise(F.coalesce("__ways", F.lit(1)))
    salted = rows.join(often, on, "left").withColumn("__salt", F.pmod(F.xxhash64(*(f"`{c}`" for c in rows.columns)), ways))
    last = F.coalesce("__ways", F.lit(1)) - 1
    copied = table.join(often, on, "left").withColumn("__salt", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return salted.drop("__ways").join(copied.drop("__ways"), [on, "__salt"], how).drop("__salt")


def geocode_join(df: DataFrame, address: Column, gazetteer: DataFrame, gaz_key: str, rank: str,
                 values: Sequence[str]) -> DataFrame:
    """Add gazetteer values of the best-ranked match for each row's normalised address.

    Distinct addresses are matched once (an address appearing in many rows is
    looked up once), then joined back to the rows; frequent addresses are spread
    over several tasks.
    """
    keyed = df.withColumn("_addr", address)
    best = first_per_key(gazetteer, F.col(gaz_key), [F.col(rank)], {v: F.col(v) for v in values}).withColumnRenamed(
        "_key", "_addr").drop("candidates")
    wanted = keyed.select("_addr").filter("_addr is not null").distinct()
    matched = wanted.join(best, "_addr", "inner")
    return salted_join(keyed, matched, "_addr").drop("_addr")
