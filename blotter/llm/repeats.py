"""Removal of long byte strings that occur earlier in the corpus, by sparse distributed suffix ranking.

A suffix array brings equal strings together by ranking positions on ever longer prefixes. Ranking
every byte of a corpus costs many times its size, so only synchronising positions are ranked: each
string of ``length`` bytes is represented by the position of its smallest gram digest, which equal
strings share. Spark groups these positions in rounds and goes on only where a string is not unique:

1. by the gram at the position (56 bytes); a gram that occurs once ends there;
2. by the whole stretch of strings that the position represents: all but a stretch's first
   occurrence repeat it in full;
3. where one gram stands in several different stretches, by each string of ``length`` bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.arrow import slices, with_computed
from blotter.llm.key_filter import key_filter, possible
from blotter.session import discard, new_run_dir, written
from blotter.sources.files import read_table

LENGTH, GRAM = 100, 56
# Bytes of a text whose strings are handled at a time.
CHUNK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 20) - 1)


def _powers(base: int) -> np.ndarray:
    found = np.full(CHUNK + 2 * LENGTH + 1, base, np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Digests:
    """Digests of any stretch of some bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _DOWN[start])


def chunks(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Overlapping parts of a text; each string of ``length`` bytes lies in exactly one by its start."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, max(len(data) - length + 1, 0), CHUNK):
        yield at, data[at : at + CHUNK + length - 1]


def stretches(text: bytes, length: int = LENGTH) -> np.ndarray:
    """Rows (first start, last start, gram digest, stretch digest), one for each synchronising position."""
    found = []
    for at, data in chunks(text, length):
        digests, n = Digests(data), len(data) - length + 1
        places = np.arange(len(data) - GRAM + 1)
        grams = digests.of(places, places + GRAM)
        least = (grams & ~_PLACE) | places.astype(np.uint64)  # the leftmost among equals
        width, wanted = 1, length - GRAM + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        place = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        last = np.append(first[1:], n) - 1
        place = place[first]
        whole = digests.of(first, last + length) ^ mix((place - first).astype(np.uint64))
        found.append(np.stack([first + at, last + at, grams[place].view(np.int64), whole.view(np.int64)]))
    return np.concatenate(found, 1) if found else np.zeros((4, 0), np.int64)


def spread(texts: DataFrame, columns: str, rows: Callable) -> DataFrame:
    """One row for each column of the arrays that ``rows(text, *other values)`` gives, with the text's id and part.

    ``texts`` has ``id``, ``part``, ``text`` and the columns that ``rows`` takes besides.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, parts = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            made = [rows(*values) for values in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            counts = [m.shape[1] for m in made]
            flat = np.concatenate(made, 1) if made else np.zeros((0, 0))
            arrays = [np.repeat(ids, counts), np.repeat(parts, counts), *flat]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["id", "part", *columns.split()])

    schema = "id long, part long, " + ", ".join(f"{c} long" for c in columns.split())
    return texts.mapInArrow(run, schema)


def not_first(rows: DataFrame, by: list[str], staged: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``rows`` with ``again``, whether an earlier row (id, part, start) has the same ``by``.

    Only groups of several rows are looked up; a group's first row is combined before the shuffle.
    Groups with more than a thousandth of all rows, which can't be more than a thousand, go to every
    task, so none of them is gathered in one.
    """
    place = F.struct("id", "part", "start")
    firsts = rows.groupBy(*by).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts = staged(firsts, f"firsts_by_{by[-1]}")
    large = F.broadcast(firsts.where(F.col("n") > rows.count() / 1000).select(*by, F.col("first").alias("known")))
    # Rows of large groups are settled; a key of their own spreads them over the tasks of the other rows' lookup.
    own = F.when(F.col("known").isNotNull(), F.xxhash64("id", "part", "start")).otherwise(F.col(by[0]))
    found = rows.join(large, by, "left").withColumn("own", own)
    found = found.join(firsts.select(F.col(by[0]).alias("own"), *by[1:], "first"), ["own", *by[1:]], "left")
    return found.withColumn("again", F.coalesce(place > F.coalesce("known", "first"), F.lit(False))).drop("own", "known", "first")


def strings_at(text: str, ranges: list, length: int) -> np.ndarray:
    """Rows (start, digest) for every string that starts within one of the ranges."""
    starts = np.concatenate([np.arange(r["start"], r["last"] + 1) for r in ranges])
    found = []
    for at, data in chunks(text.encode(), length):
        own = starts[(starts >= at) & (starts < at + CHUNK)] - at
        if len(own):
            found.append(np.stack([own + at, Digests(data).of(own, own + length).view(np.int64)]))
    return np.concatenate(found, 1)


def merged(ranges: list | None) -> list[tuple[int, int]]:
    """Overlapping and touching (start, end) ranges joined, in order."""
    found: list[list[int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in ranges or ()):
        if found and start <= found[-1][1]:
            found[-1][1] = max(found[-1][1], end)
        else:
            found.append([start, end])
    return [tuple(f) for f in found]


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``documents`` with ``kept``, the bytes of ``text`` that stay, and ``spans``, the removed (start, end) ranges.

    A byte goes if a string of ``length`` bytes around it also starts earlier: in a document of a
    smaller ``doc_id``, or further left in the same one. Strings never span documents. Null texts are
    empty; rows without an id come last; of rows that share an id, equal texts are treated alike and
    others ordered by a digest. Columns named ``kept`` or ``spans`` are replaced.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "repeats")

    def staged(df: DataFrame, name: str) -> DataFrame:
        return written(df, f"{folder}/{name}", compression="zstd")

    # Only rows that share an id need a digest to tell their texts apart; it would weigh on every row that is shuffled.
    repeated = documents.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("__id"), F.lit(True).alias("__repeated"))
    if repeated.isEmpty():
        part = F.lit(0).cast("long")
    else:
        documents = documents.join(repeated, F.col("doc_id").eqNullSafe(F.col("__id")), "left").drop("__id")
        part = F.when(F.col("__repeated"), F.xxhash64("text")).otherwise(0)
    key = [F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"), part.alias("part")]
    texts = documents.where(F.octet_length("text") >= length).select(*key, "text")

    # A filter of the repeated grams keeps most other positions from being shuffled; those it lets through end in the next round.
    grams = spread(texts, "key", lambda text: stretches(text.encode(), length)[2:3])
    common = spark.sparkContext.broadcast(key_filter(grams.groupBy("key").count().where("count > 1").select("key")))

    def repeated_stretches(text: str) -> np.ndarray:
        found = stretches(text.encode(), length)
        return found[:, possible(common.value, found[2])]

    shared = staged(spread(texts, "start last gram stretch", repeated_stretches), "shared")
    ranked = staged(not_first(shared, ["gram", "stretch"], staged), "ranked")
    for done in ("shared", "firsts_by_stretch"):
        discard(spark, f"{folder}/{done}")

    several = ranked.where("not again").groupBy("gram").agg(F.count_distinct("stretch").alias("n")).where("n > 1").select("gram")
    open_ = ranked.where("not again").join(several, "gram").groupBy("id", "part").agg(F.collect_list(F.struct("start", "last")).alias("ranges"))
    strings = spread(texts.join(open_, ["id", "part"]), "start string", lambda text, ranges: strings_at(text, ranges, length))
    strings = not_first(staged(strings, "strings"), ["string"], staged)

    end = (F.col("last") + length).alias("end")
    removed = ranked.where("again").select("id", "part", "start", end)
    removed = removed.union(strings.where("again").select("id", "part", "start", (F.col("start") + length).alias("end")))
    removed = staged(removed.groupBy("id", "part").agg(F.collect_set(F.struct("start", "end")).alias("ranges")), "removed")
    # The texts are shuffled next, which takes most room.
    for done in ("ranked", "strings", "firsts_by_string"):
        discard(spark, f"{folder}/{done}")

    kept = [c for c in documents.columns if c not in ("kept", "spans", "__repeated")]
    own = [key[0].alias("__id"), key[1].alias("__part")]
    joined = documents.select(*(f"`{c}`" for c in kept), *own).join(removed.withColumnsRenamed({"id": "__id", "part": "__part"}), ["__id", "__part"], "left")
    joined = joined.select(*(f"`{c}`" for c in kept), F.struct("text", "ranges").alias("__cut"))

    def cut(values: list[dict]) -> list[list]:
        texts, spans = [], []
        for v in values:
            data, own = (v["text"] or "").encode(), merged(v["ranges"])
            edges = [0, *(x for s in own for x in s), len(data)]
            texts.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"start": a, "end": b} for a, b in own])
        return [texts, spans]

    return with_computed(joined, "__cut", "kept binary, spans array<struct<start: long, end: long>>", lambda: cut).drop("__cut")


def remaining_text(kept: str = "kept") -> Column:
    """What stays as text; characters of which a cut has left only some bytes go too."""
    return F.replace(F.make_valid_utf8(F.col(kept).cast("string")), F.lit("\uFFFD"), F.lit(""))


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document when strings of 100 bytes that occurred before are removed."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return without_repeats(documents).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
