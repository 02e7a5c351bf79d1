"""Prepares documents for training a language model.

Toxic documents go, of near duplicates one stays, passages that occurred before are cut out, sources
are mixed to their weights, and what remains is encoded. Each stage is written as Parquet and read
again, so a stage that fails is repeated from the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import mixing, near_duplicates, pieces, repeats, toxicity
from blotter.session import new_run_dir, written
from blotter.sources.files import read_table

def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, does not find toxic."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.with_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one of the smallest id; of repeated ids one row."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id").distinct()
    known = docs.where("doc_id is not null").join(kept, "doc_id").dropDuplicates(["doc_id"]).select(docs.columns)
    return known.union(docs.where("doc_id is null").select(docs.columns))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand in an earlier one; those that consist of nothing else go.

    Characters of which a cut leaves only some bytes go too.
    """
    cut = repeats.without_repeats(docs)
    text = F.when(F.size("spans") == 0, F.col("text")).otherwise(repeats.remaining_text())
    cut = cut.withColumn("text", text).where("size(spans) = 0 or trim(text) != ''")
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it; some not at all."""
    sized = docs.select("doc_id", "source", mixing.word_count().alias("size"), F.struct("*").alias("row"))
    return mixing.balance(sized).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, source, ids, n_tokens): the training sequences."""
    encoded = pieces.encode_pieces(docs.select("doc_id", "source", "text"), pieces.default_model())
    return encoded.select("doc_id", "source", "ids", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("mixing", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
