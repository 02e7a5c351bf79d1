"""Benchmark items inside documents, by a prefix-filtered join of word windows.

A benchmark item is cut into windows of consecutive words, and a window into shingles. A document can
hold a window only if it holds all its shingles, so one is enough to look for: the one that is rarest
in the documents. Its place in the window then says where the window has to start and end, and the
words found there decide.

Documents are scanned once. A filter of all benchmark shingles lets hardly any other text through, and
only the passages around its hits are kept for the steps that follow.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.arrow import with_computed
from blotter.llm.key_filter import key_filter, possible
from blotter.llm.repeats import merged
from blotter.operators.joins import salted_join
from blotter.session import new_run_dir, written
from blotter.sources.files import read_table

# Words are runs of a-z, 0-9 and all characters beyond ASCII; A-Z count as a-z.
LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
SHINGLE = 5
SPANS = "array<struct<start: bigint, end: bigint>>"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def item_words(text: str | None) -> list[bytes]:
    return text.encode().translate(LETTERS).split() if text else []


def shingles(words: list[bytes], size: int) -> np.ndarray:
    """Digests of all runs of ``size`` words."""
    digests = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return runs(digests, size)


def runs(digests: np.ndarray, size: int) -> np.ndarray:
    n = max(len(digests) - size + 1, 0)
    mixed = np.full(n, size, np.uint64)
    for j in range(size if n else 0):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX + digests[j : j + n]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
    return (mixed ^ (mixed >> np.uint64(29))).view(np.int64)


def spots(words: list[bytes], sizes: list[int], bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, digests) of the shingles that the filter lets through."""
    digests = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    found = []
    for size in sizes:
        own = runs(digests, size)
        at = np.flatnonzero(possible(bits, own))
        found.append((at, own[at]))
    return np.concatenate([a for a, _ in found]), np.concatenate([s for _, s in found])


def scan(sizes: list[int], reach: int, sent) -> Callable:
    """For each text: its number of words, its benchmark shingles, and the passages around them."""

    def compute(texts: list[str | None]) -> list[list]:
        counts, known, passages = [], [], []
        for text in texts:
            words = item_words(text)
            at, own = spots(words, sizes, sent.value)
            around = merged([{"start": max(a - reach, 0), "end": a + reach} for a in at.tolist()])
            counts.append(len(words))
            known.append(own)
            passages.append([{"first": a, "words": b" ".join(words[a:b]).decode()} for a, b in around])
        return [counts, known, passages]

    return compute


def near(sizes: list[int], reach: int, sent) -> Callable:
    """For each passage, the shingles to look for, with the words that a window around them can have."""

    def compute(passages: list[str]) -> list[list]:
        found = []
        for passage in passages:
            words = passage.encode().split()
            at, own = spots(words, sizes, sent.value)
            firsts = np.maximum(at - reach + 1, 0).tolist()
            found.append(
                [{"at": a, "shingle": s, "first_near": f, "near": b" ".join(words[f : a + reach]).decode()} for a, s, f in zip(at.tolist(), own.tolist(), firsts)]
            )
        return [found]

    return compute


def item_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """(item_id, window, size): each run of ``length`` words of an item, joined by spaces, or all words if there are fewer."""

    def cut(texts: list[str | None]) -> list[list]:
        words = [item_words(t) for t in texts]
        return [[[b" ".join(w[i : i + length]).decode() for i in range(max(len(w) - length, 0) + 1)] if w else [] for w in words]]

    rows = with_computed(benchmark.where("item_id is not null").select("item_id", "text"), "text", "windows array<string>", lambda: cut)
    return rows.select("item_id", F.explode("windows").alias("window")).distinct()


def rarest_shingles(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """(shingle, place, window) of the shingle of each window that is rarest in ``counts`` (shingle, n)."""
    pieces = windows.select("window", F.posexplode("shingles").alias("place", "shingle")).join(counts, "shingle", "left")
    chosen = F.min_by(F.struct("shingle", "place"), F.struct(F.coalesce("n", F.lit(0)), "place"))
    return pieces.groupBy("window").agg(chosen.alias("c")).select("c.*", "window")


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """(doc_id, n_words, spans, items) for every row of ``documents`` (doc_id, text).

    ``spans`` are the (start, end) word ranges that windows of ``length`` words of ``benchmark``
    (item_id, text) cover, and ``items`` the sorted ids, as text, of the items whose windows occur. An
    item of fewer words is one window. Texts that are null or without a word hold nothing and cover
    nothing; items without an id don't count. Repeated rows stay and are treated alike.
    """
    spark = documents.sparkSession
    sc, folder = spark.sparkContext, new_run_dir(spark, "benchmark_overlap")

    of_items = written(item_windows(benchmark, length), f"{folder}/item_windows")

    def cut(windows: list[str]) -> list[list]:
        words = [w.encode().split() for w in windows]
        return [[shingles(w, min(SHINGLE, len(w))) for w in words], [len(w) for w in words]]

    windows = with_computed(of_items.select("window").distinct(), "window", "shingles array<long>, size int", lambda: cut)
    windows = written(windows, f"{folder}/windows")
    sizes = [r[0] for r in windows.select(F.least("size", F.lit(SHINGLE)).alias("size")).distinct().collect()]  # at most SHINGLE of them
    if not sizes:
        counted = with_computed(documents.select("doc_id", "text"), "text", "n_words long", lambda: lambda texts: [[len(item_words(t)) for t in texts]])
        return counted.select("doc_id", "n_words", F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))

    bits = sc.broadcast(key_filter(windows.select(F.explode("shingles").alias("key"))))
    added = "n_words long, shingles array<long>, passages array<struct<first: long, words: string>>"
    scanned = with_computed(documents.select("doc_id", "text"), "text", added, lambda: scan(sizes, length, bits)).drop("text")
    scanned = written(scanned.withColumn("row", F.monotonically_increasing_id()), f"{folder}/scanned")

    counts = scanned.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    wanted = written(rarest_shingles(windows, counts), f"{folder}/wanted")
    few = sc.broadcast(key_filter(wanted.select(F.col("shingle").alias("key"))))
    passages = scanned.select("row", F.inline("passages"))
    around = with_computed(passages, "words", "spots array<struct<at: long, shingle: long, first_near: long, near: string>>", lambda: near(sizes, length, few))
    around = written(around.select("row", "first", F.inline("spots")), f"{folder}/spots")

    held = salted_join(around, wanted.join(windows.select("window", "size"), "window"), "shingle", "inner")
    held = held.withColumn("start", F.col("at") - F.col("place")).where("start >= first_near")
    there = F.array_join(F.slice(F.split("near", " "), (F.col("start") - F.col("first_near") + 1).cast("int"), F.col("size")), " ")
    held = held.where(there == F.col("window"))
    start = F.col("first") + F.col("start")
    covered = held.groupBy("row").agg(
        F.collect_set(F.struct(start.alias("start"), (start + F.col("size")).alias("end"))).alias("ranges"), F.sort_array(F.collect_set(F.md5("window"))).alias("held")
    )
    covered = with_computed(covered, "ranges", "spans array<struct<start: long, end: long>>", lambda: lambda r: [[[{"start": a, "end": b} for a, b in merged(x)] for x in r]])
    covered = written(covered.withColumn("set", F.md5(F.array_join("held", ""))), f"{folder}/covered")

    # Copies of a passage hold the same windows; items are listed once for each set of windows.
    sets = covered.groupBy("set").agg(F.any_value("held").alias("held")).select("set", F.explode("held").alias("digest"))
    names = of_items.select(F.md5("window").alias("digest"), F.col("item_id").cast("string").alias("item"))
    items = sets.join(names, "digest").groupBy("set").agg(F.sort_array(F.collect_set("item")).alias("items"))
    whole = salted_join(covered.select("row", "set", "spans"), items, "set")
    return scanned.select("row", "doc_id", "n_words").join(whole, "row", "left").select("doc_id", "n_words", or_none("spans", SPANS), or_none("items", "array<string>"))


def or_none(column: str, kind: str) -> Column:
    return F.coalesce(column, F.array().cast(kind)).alias(column)


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = benchmark_overlap(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
