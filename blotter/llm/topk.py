"""Exact top-k search by inner product.

Rows are packed into blocks, each one matrix. Data blocks and query blocks are dealt into groups, and
every pair of groups meets in one place, so neither side is ever held whole. There each query block
meets each data block in a matrix product, and only the best ``k`` of each query leave the task.
Spark then merges these short lists for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.session import new_run_dir
from blotter.sources.files import read_table

BLOCK_ROWS = 4096
# Blocks of either side that meet in one place, on average; more make more groups.
GROUP_BLOCKS = 16
# Scores below this size take part in exact integer keys together with a row's place in its block.
SCORE_BOUND = 2**50
# Vectors with a component of this size or more go to blocks of their own, so that others keep to the fast way.
LARGE = 2**20
MOST = 2**63 - 1


def blocks(vectors: DataFrame, scale: float) -> DataFrame:
    """(ids, matrix, width): up to ``BLOCK_ROWS`` vectors each, as floor(scale * x), sorted by id.

    ``vectors`` has ``id`` and ``vector``. Vectors that are null, empty or hold a null or non-finite
    component are left out.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, list] = {}

        def block(rows: list, large: bool) -> pa.RecordBatch:
            rows.sort(key=lambda r: r[0])
            ids, matrix = np.array([r[0] for r in rows], "<i8"), np.array([r[1] for r in rows], "<f8" if large else "<f4")
            return pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "matrix": [matrix.tobytes()], "width": [matrix.shape[1]]})

        for batch in batches:
            for i, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = vector.values
                if i is None or values is None or not len(values) or values.null_count:
                    continue
                x = np.floor(scale * values.to_numpy().astype("f8"))
                if np.isfinite(x).all():
                    kind = len(x), bool(np.abs(x).max() >= LARGE)
                    rows = held.setdefault(kind, [])
                    rows.append((i, x))
                    if len(rows) == BLOCK_ROWS:
                        yield block(held.pop(kind), kind[1])
        for kind, rows in held.items():
            yield block(rows, kind[1])

    return vectors.select("id", "vector").mapInArrow(pack, "ids binary, matrix binary, width long")


def unpacked(packed: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, matrix) of each block; those without large components are stored in half the space."""
    for ids, matrix in zip(packed["ids"], packed["matrix"]):
        ids, matrix = np.frombuffer(ids.as_buffer(), "<i8"), matrix.as_buffer()
        width = packed["width"][0].as_py()
        yield ids, np.frombuffer(matrix, f"<f{matrix.size // (len(ids) * width)}").reshape(-1, width).astype("f8")


def tile_best(ids: np.ndarray, matrix: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple:
    """(query, id, score) of each query's ``k`` best rows of a block; ties go to the smaller id."""
    if np.abs(matrix).max() * np.abs(queries).max() * matrix.shape[1] >= SCORE_BOUND:
        return large_best(ids, matrix, query_ids, queries, k)
    n = len(ids)
    found = []
    for start in range(0, len(queries), 256):
        scores = (queries[start : start + 256] @ matrix.T).astype("i8")
        keys = scores * n + np.arange(n - 1, -1, -1)  # rows are sorted by id: equal scores prefer the earlier
        keys[query_ids[start : start + 256, None] == ids] = np.iinfo("i8").min
        best = np.argpartition(keys, n - min(k, n), axis=1)[:, n - min(k, n) :]
        rows = np.repeat(np.arange(len(scores)), best.shape[1])
        best = best.ravel()
        real = keys[rows, best] != np.iinfo("i8").min
        found.append((query_ids[start + rows[real]], ids[best[real]], scores[rows[real], best[real]]))
    return tuple(map(np.concatenate, zip(*found)))


def large_best(ids: np.ndarray, matrix: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple:
    """``tile_best`` with integers of any size; scores that a long can't hold become the nearest that it can."""
    columns = np.array([[int(x) for x in row] for row in matrix], object).T
    found = []
    for query, wanted in zip(query_ids.tolist(), queries):
        scores = [min(max(s, -MOST), MOST) for s in np.array([int(x) for x in wanted], object) @ columns]
        ranked = sorted((-s, i) for s, i in zip(scores, ids.tolist()) if i != query)[:k]
        found += [(query, i, -s) for s, i in ranked]
    return tuple(np.array([f[c] for f in found], "i8") for c in range(3))


def best_of_each(found: list[tuple], k: int) -> tuple:
    """The ``k`` best (query, id, score) of each query in several results; an id counts once, with its highest score."""
    query, ids, score = map(np.concatenate, zip(*found))
    order = np.lexsort((-score, ids, query))
    query, ids, score = query[order], ids[order], score[order]
    once = np.ones(len(query), bool)
    once[1:] = (query[1:] != query[:-1]) | (ids[1:] != ids[:-1])
    query, ids, score = query[once], ids[once], score[once]
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], ids[kept], score[kept]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, scale: float) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows of highest inner product for each query, ties to the smaller id.

    Both inputs have ``id`` and ``vector``; components count as floor(scale * x), so scores are exact
    integers. A query's own id is no candidate. Rows that repeat an id count once, with the highest
    score. Queries without any candidate, and empty inputs, give no rows; vectors are only compared
    with those of equal length.
    """
    folder = new_run_dir(vectors.sparkSession, "top_k")
    for name, df in (("rows", vectors), ("queries", queries)):
        blocks(df, scale).write.parquet(f"{folder}/{name}")
    rows, asked = (vectors.sparkSession.read.parquet(f"{folder}/{name}") for name in ("rows", "queries"))
    # As many pairs of groups as there are shuffle partitions. Queries are fewer than rows as a rule, so they are copied more often.
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    query_groups = max(round(math.sqrt(partitions / 12)), math.ceil(asked.count() / GROUP_BLOCKS), 1)
    row_groups = max(partitions // query_groups, math.ceil(rows.count() / GROUP_BLOCKS), 1)

    def dealt(packed: DataFrame, own: str, groups: int, other: str, copies: int) -> DataFrame:
        packed = packed.withColumn(own, F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int"))
        return packed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).groupBy("width", "row_group", "query_group")

    def compare(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(np.zeros(0, "i8"),) * 3]
        if len(rows):
            for query_ids, wanted in unpacked(asked):
                found.append(best_of_each([tile_best(ids, matrix, query_ids, wanted, k) for ids, matrix in unpacked(rows)], k))
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*found)))))

    rows = dealt(rows, "row_group", row_groups, "query_group", query_groups)
    found = rows.cogroup(dealt(asked, "query_group", query_groups, "row_group", row_groups)).applyInArrow(compare, "query_id long, id long, score long")
    found = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    vectors = read_table(spark, sf_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = top_k(vectors, vectors.where("id % 20 = 0"), 20, 64.0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
