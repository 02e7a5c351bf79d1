"""SimHash fingerprints of documents, and search for near ones.

Each term of a text, a word with the one before it, votes with its digest on the bits of the
fingerprint as often as it occurs; the majority sets a bit. Near fingerprints are found by block
tables: cut into two blocks more than bits may differ, two fingerprints agree on at least two
blocks, and each table is keyed by one choice of two. Only DataFrame functions are used.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.mixing import once
from blotter.session import new_run_dir
from blotter.sources.files import read_table

BITS = 128
# Neighbours in the order of ids are found within groups of about so many documents.
GROUP_ROWS = 1024


def terms(text: Column) -> Column:
    """Digests of the words between ASCII white space, each together with the word before."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    return once(words, lambda all_words: F.transform(all_words, lambda w, i: F.xxhash64(w, F.get(all_words, i - 1))))


def with_fingerprints(texts: DataFrame) -> DataFrame:
    """(all other columns, high, low): the 128 bits of each row's ``text`` as two longs.

    The other columns must tell the rows apart; equal ones are fingerprinted together. Null, empty
    and blank texts have no bit set.
    """
    keys = [c for c in texts.columns if c != "text"]
    voted = texts.select(*keys, F.explode_outer(terms(F.col("text"))).alias("__term"))
    voted = voted.withColumn("__more", F.when(F.col("__term").isNotNull(), F.xxhash64("__term", F.lit(1))))
    pair = F.lit((1 << 32) + 1)  # two bits are counted in the halves of one sum
    sums = [F.sum(F.shiftright(h, j).bitwiseAND(pair)).alias(f"__{h}{j}") for h in ("__term", "__more") for j in range(32)]
    counted = voted.groupBy(*keys).agg(F.count("__term").alias("__n"), *sums)

    def half(h: str) -> Column:
        ones = [F.col(f"__{h}{j}").bitwiseAND(F.lit((1 << 32) - 1)) for j in range(32)] + [F.shiftrightunsigned(f"__{h}{j}", 32) for j in range(32)]
        digits = [F.when(2 * n > F.col("__n"), "1").otherwise("0") for n in reversed(ones)]
        return F.conv(F.concat(*digits), 2, -10).cast("long")

    return counted.select(*keys, half("__term").alias("high"), half("__more").alias("low"))


def likeness(a: str, b: str) -> Column:
    """Share of equal bits of two (high, low) structs; one without any counts as all zero."""
    differ = sum(F.bit_count(F.coalesce(f"{a}.{h}", F.lit(0)).bitwiseXOR(F.coalesce(f"{b}.{h}", F.lit(0)))) for h in ("high", "low"))
    return 1 - differ / BITS


def as_text(bits: str) -> Column:
    return F.concat(*(F.lpad(F.lower(F.hex(F.coalesce(f"{bits}.{h}", F.lit(0)))), 16, "0") for h in ("high", "low")))


def near_pairs(prints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs (a, b) of distinct (high, low) structs of ``prints`` that differ in 1 to ``radius`` bits."""
    known = prints.select(F.struct("high", "low").alias("bits")).distinct()
    cuts = [BITS * i // (radius + 2) for i in range(radius + 3)]

    def block(i: int) -> list[Column]:
        found = []
        for h, start in (("low", 0), ("high", 64)):
            a, b = max(cuts[i], start) - start, min(cuts[i + 1], start + 64) - start
            if a < b:
                mask = (1 << b) - (1 << a)
                found.append(F.col(f"bits.{h}").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)))
        return found

    keys = [F.struct(F.lit(t).alias("table"), F.xxhash64(*block(i), *block(j)).alias("key")) for t, (i, j) in enumerate(combinations(range(radius + 2), 2))]
    tables = known.select("bits", F.explode(F.array(*keys)).alias("at"))
    met = tables.select("at", F.col("bits").alias("a")).join(tables.select("at", F.col("bits").alias("b")), "at")
    differ = (1 - likeness("a", "b")) * BITS
    return met.where("a < b").where(differ <= radius + 0.5).select("a", "b").distinct()


def with_next(documents: DataFrame) -> DataFrame:
    """(row, doc_id, text, next_row, next_text): each document with the next one in descending order of ids.

    The last is followed by the first, a single one by itself. Rows without an id come last, rows of
    equal ids in the order of their texts' digests. ``row`` numbers the rows.
    """
    known = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.monotonically_increasing_id())
    span = documents.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("doc_id").alias("n")).first()
    width = max(1, ((span.high or 0) - (span.low or 0) + 1) * GROUP_ROWS // max(span.n, 1))
    known = known.withColumn("group", F.coalesce(F.expr(f"(doc_id - {span.low or 0}) div {width}"), F.lit(-1)))
    order = Window.orderBy("group")  # over one row for each group
    first = F.min("group").over(Window.partitionBy(F.lit(0)))
    tops = documents.select(F.coalesce(F.expr(f"(doc_id - {span.low or 0}) div {width}"), F.lit(-1)).alias("group"), "doc_id")
    tops = tops.groupBy("group").agg(F.max("doc_id").alias("top")).select("group", "top", F.coalesce(F.lead("group").over(order), first).alias("above"))
    folder = new_run_dir(documents.sparkSession, "groups")
    tops.write.parquet(folder)  # read again, its size is known, and the texts need no shuffle for a small table
    tops = documents.sparkSession.read.parquet(folder)
    # The top of each group also stands at the end of the group above it.
    seats = F.when(F.col("doc_id").eqNullSafe(F.col("top")), F.array(F.struct(F.col("group").alias("at"), F.lit(False).alias("guest")), F.struct(F.col("above").alias("at"), F.lit(True).alias("guest"))))
    seated = known.join(tops, "group").withColumn("seat", F.explode(F.coalesce(seats, F.array(F.struct(F.col("group").alias("at"), F.lit(False).alias("guest"))))))
    down = Window.partitionBy("seat.at").orderBy("seat.guest", F.desc_nulls_last("doc_id"), F.xxhash64("text"), "row")
    seated = seated.select("row", "doc_id", "text", "seat", F.lead("row").over(down).alias("next_row"), F.lead("text").over(down).alias("next_text"))
    return seated.where("not seat.guest").drop("seat")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of its text with the second half taken from the next document.

    The likeness to both the edited text and the next document shows how well fingerprints part
    revisions from unrelated texts.
    """
    pairs = with_next(read_table(spark, sf_dir, "documents"))
    half = F.expr("char_length(text) div 2").cast("int")
    edited = F.concat(F.expr("substring(text, 1, char_length(text) - int(char_length(text) div 2))"), F.substring("next_text", F.lit(1), half))
    pairs = pairs.select("row", "doc_id", "next_row", F.char_length("text").cast("long").alias("n_chars"), "text", edited.alias("edited"))
    pairs = pairs.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
    both = F.array(F.struct(F.lit(False).alias("changed"), "text"), F.struct(F.lit(True).alias("changed"), F.col("edited").alias("text")))
    texts = pairs.select("row", "doc_id", "next_row", "n_chars", "edited_sha256", F.explode(both).alias("v")).select("row", "doc_id", "next_row", "n_chars", "edited_sha256", "v.*")
    by_row = with_fingerprints(texts).groupBy("row", "doc_id", "next_row", "n_chars", "edited_sha256")
    prints = by_row.agg(*(F.max(F.when(which, F.col(h))).alias(f"{name}_{h}") for name, which in (("own", ~F.col("changed")), ("edited", F.col("changed"))) for h in ("high", "low")))
    folder = new_run_dir(spark, "fingerprints")
    prints.write.parquet(folder)
    prints = spark.read.parquet(folder)
    own, edited = (F.struct(F.col(f"{name}_high").alias("high"), F.col(f"{name}_low").alias("low")).alias(name) for name in ("own", "edited"))
    followers = prints.select(F.col("row").alias("next_row"), own.alias("next"))
    return (
        prints.select("doc_id", "n_chars", "edited_sha256", "next_row", own, edited)
        .join(followers, "next_row")
        .select("doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"), as_text("edited").alias("edited_fingerprint"),
                likeness("own", "edited").alias("near_edited"), likeness("own", "next").alias("near_next"))
    )
