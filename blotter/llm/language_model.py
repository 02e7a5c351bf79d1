"""Language-model scores by a probabilistic suffix tree over words.

A state of the tree is a context of up to two words (a text's start counts as one). A context is
kept if the words that follow it diverge from what the context one word shorter predicts. Its
distribution is smoothed with the shorter context's, and each word is scored in the state of the
longest kept suffix before it.

The tree grows with the corpus and stays distributed: it is a table of grams (a context and a word),
each with the amount that it adds to a text's score, so a score is a sum of looked-up amounts. Words
and grams are keyed by 63-bit digests, so every word takes part. The most frequent words and grams go
to every task with a filter of fixed size that tells which other grams can be in the table; what is
left is looked up in buckets of keys, whose number grows with the texts, so neither a hot gram nor a
large tree strains one task. Texts are scored in a few parts, so that the disk holds the keys of one
part only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.arrow import dealt, gathered, slices, with_computed, words
from blotter.llm.key_filter import key_filter, possible
from blotter.session import discard, new_run_dir, written
from blotter.sources.files import read_table

# Least gain of a state over its shorter context, in bits over all of its occurrences.
LEAST_GAIN = 10.0
# What each follower's count gives to words that did not follow.
DISCOUNT = 0.5
# Log10 of what a word never seen counts as.
UNSEEN = float(np.log10(0.5))
# Words in the longest contexts.
LONGEST = 2
# Words and grams that every task holds, and entries that a task counts at a time.
FREQUENT, HOT, HELD = 250_000, 300_000, 4_000_000
# Words of text for each bucket of keys, and parts in which texts are scored.
BUCKET, PARTS = 250_000, 4
_MIX = np.random.default_rng(13).integers(1, 2**63, 2, dtype=np.uint64) | np.uint64(1)


def word_key(word: bytes) -> int:
    """A word's negative key; grams have positive ones."""
    return -1 - (xxhash.xxh3_64_intdigest(word) >> 1)


# A text's start and end: bytes that UTF-8 never has.
START, END = b"\xfe", b"\xff"
START_KEY = word_key(START)


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n): occurrences of every word of ``text``, summed in each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(held.values(), pa.int64())], names=["word", "n"])
            held.clear()
            return batch

        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                held.update(words(text))
            if len(held) > HELD // 10:
                yield flush()
        yield flush()

    return documents.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_keys(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all texts' words behind each other, with starts and ends, and the text that each belongs to."""
    found: list[bytes] = []
    ends = [0]
    for text in texts:
        found.append(START)
        found.extend(words(text))
        found.append(END)
        ends.append(len(found))
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    return ~(digests >> np.uint64(1)).view(np.int64), np.repeat(np.arange(len(texts)), np.diff(ends))


def gram_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Keys of grams, from the keys of all but their last word and of all but their first."""
    mixed = contexts.view(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX[0] + suffixes.view(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX[1]
    return ((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(1)).view(np.int64)


def grams(found: np.ndarray, length: int, repeated: np.ndarray | None) -> np.ndarray:
    """Rows of keys, contexts and suffixes of the grams with contexts of ``length`` words.

    A gram can only occur twice if its context and its suffix, the gram without its first word, do.
    Those that the filter ``repeated`` of shorter grams rules out are left out.
    """
    at = np.flatnonzero(found != START_KEY)
    keys = found
    for longer in range(length):
        if longer:
            at = at[possible(repeated, keys[at])]
            live = np.zeros(len(found), bool)
            live[at] = True
            at = at[live[at - 1]]
        contexts, suffixes = keys[at - 1], keys[at]
        keys = np.zeros(len(found), np.int64)
        keys[at] = gram_keys(contexts, suffixes)
    return np.stack([keys[at], contexts, suffixes])


def most_frequent(rows: DataFrame, most: int) -> DataFrame:
    """Rows from the least count on (in steps of about 4 %) that at most ``most`` rows reach."""
    step = F.floor(F.log2("n") * 16)
    least, held = None, 0
    for row in rows.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # at most 1,024
        held += row["count"]
        if held > most:
            break
        least = row.step
    return rows.where(F.lit(False) if least is None else step >= least)


def buckets_for(n_words: int) -> int:
    return min(1 + n_words // BUCKET, 1 << 16)


def gram_counts(documents: DataFrame, length: int, repeated, buckets: int) -> DataFrame:
    """(key, context, suffix, n) of grams that occur more than once, summed in each task first; ``repeated`` is a broadcast filter.

    Context and suffix make the key, so it is left out of the shuffle, in which most grams occur once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0

        def flush() -> pa.RecordBatch:
            keys, contexts, suffixes = np.concatenate([np.zeros((3, 0), np.int64), *held], axis=1)
            held.clear()
            keys, first, n = np.unique(keys, return_index=True, return_counts=True)
            return dealt(keys, {"context": contexts[first], "suffix": suffixes[first], "n": n}, buckets)

        for batch in slices(batches):
            held.append(grams(word_keys(batch.column(0).to_pylist())[0], length, repeated.value))
            size += held[-1].shape[1]
            if size > HELD:
                yield flush()
                size = 0
        yield flush()

    def total(bucket: pa.Table) -> pa.Table:
        contexts, suffixes, n = (gathered(bucket, c) for c in ("context", "suffix", "n"))
        keys = gram_keys(contexts, suffixes)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        n = np.add.reduceat(n[order], first)
        twice = n > 1
        first = first[twice]
        return pa.table({"key": keys[first], "context": contexts[order[first]], "suffix": suffixes[order[first]], "n": n[twice]})

    counted = documents.select("text").mapInArrow(count, "bucket long, context binary, suffix binary, n binary")
    return counted.groupBy("bucket").applyInArrow(total, "key long, context long, suffix long, n long")


def states(rows: DataFrame, shorter: DataFrame) -> DataFrame:
    """Grams (key, context, suffix, n) with their word's log10 probability ``p``, and what decides it.

    ``shorter`` has key, n and p of grams one word shorter. ``back`` is the log10 share that the context
    leaves to the shorter one (0 if it is no state), ``step`` what the gram adds to the score beyond
    that share. A context has at most as many rows as there are words that occur twice.
    """
    suffixes = shorter.select(F.col("key").alias("suffix"), F.col("p").alias("before"))
    totals = shorter.select(F.col("key").alias("context"), F.col("n").alias("total"))
    rows = rows.join(suffixes, "suffix").join(totals, "context")
    own = Window.partitionBy("context")
    left = F.col("total") - F.sum("n").over(own)
    rows = rows.withColumn("left", left).withColumn("share", (F.col("left") + DISCOUNT * F.count("n").over(own)) / F.col("total"))
    inner = F.log10((F.col("n") - DISCOUNT) / F.col("total") + F.col("share") * F.pow(F.lit(10.0), "before"))
    rows = rows.withColumn("inner", inner)
    gain = F.sum(F.col("n") * (F.col("inner") - F.col("before"))).over(own) + F.col("left") * F.log10("share")
    rows = rows.withColumn("state", gain >= LEAST_GAIN * float(np.log10(2)))
    return rows.select(
        "key",
        "n",
        "context",
        F.when(F.col("state"), F.col("inner")).otherwise(F.col("before")).alias("p"),
        F.when(F.col("state"), F.log10("share")).otherwise(0.0).alias("back"),
        F.when(F.col("state"), F.col("inner") - F.col("before") - F.log10("share")).otherwise(0.0).alias("step"),
    )


def shares(rows: DataFrame) -> DataFrame:
    """(key, back) of every context that is a state."""
    return rows.where("back != 0").groupBy(F.col("context").alias("key")).agg(F.any_value("back").alias("back"))


class Scorer:
    """Scores texts as far as the tables that every task holds reach.

    ``frequent`` are columns of words (key, n, amount), ``hot`` of grams (key, amount), ``start`` is
    the amount of a text's start, and ``bits`` the filter of all grams.
    """

    def __init__(self, frequent: list[np.ndarray], hot: list[np.ndarray], start: float, bits: np.ndarray):
        self.start, self.bits = start, bits
        self.words, n, self.backs = self.ordered(frequent)
        self.logs = np.log10(n + 0.5)
        self.keys, self.amounts = self.ordered(hot)

    @staticmethod
    def ordered(columns: list[np.ndarray]) -> list[np.ndarray]:
        """The columns in the order of their keys, with one more row that no key meets."""
        order = np.argsort(columns[0])
        return [np.append(columns[0][order], np.iinfo(np.int64).max), *(np.append(c[order], 0) for c in columns[1:])]

    def of(self, texts: list[str | None]) -> list[list]:
        """For each text: tokens, score by frequent words, how many these are, gain by contexts, keys to look up."""
        found, text = word_keys(texts)

        def total(at: np.ndarray, amounts: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(text[at], amounts, len(texts))

        place = np.searchsorted(self.words, found)
        known = self.words[place] == found
        inner = np.append(found != START_KEY, False)
        rare, known = np.flatnonzero(~known & inner[:-1]), np.flatnonzero(known)
        place = place[known]
        gain = total(known, self.backs[place]) + self.start
        keys, owner = [found[rare]], [text[rare]]
        at = np.flatnonzero(inner)
        level = found  # at each word, the key of the gram that ends there
        for _ in range(LONGEST):
            level = np.append(level[:1], gram_keys(level[:-1], level[1:]))
            at = at[possible(self.bits, level[at])]
            made = level[at]
            place_of = np.searchsorted(self.keys, made)
            hit = self.keys[place_of] == made
            gain += total(at[hit], self.amounts[place_of[hit]])
            keys.append(made[~hit])
            owner.append(text[at[~hit]])
            at = at[inner[at + 1]] + 1  # a gram that is no context of others has no longer ones in the table
        keys, owner = np.concatenate(keys), np.concatenate(owner)
        ends = np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1]
        split = np.split(keys[np.argsort(owner, kind="stable")], ends)
        return [np.bincount(text, minlength=len(texts)) - 1, total(known, self.logs[place]), total(known), gain, split]


def in_buckets(table: DataFrame, buckets: int) -> DataFrame:
    """Rows (key, n, amount) dealt into buckets by key."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0

        def flush() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held)
            held.clear()
            columns = {c: rows[c].to_numpy() for c in ("key", "n", "amount")}
            return dealt(columns["key"], columns, buckets)

        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size > HELD:
                yield flush()
                size = 0
        if held:
            yield flush()

    return table.mapInArrow(deal, "bucket long, key binary, n binary, amount binary")


def looked_up(asked: DataFrame, table: DataFrame, buckets: int) -> DataFrame:
    """(__row, more, seen, gain): what the ``__keys`` of each ``__row`` add up to in a table dealt ``in_buckets``.

    ``seen`` counts the words among them (those with an ``n``), and ``more`` is what these add to the
    base score of words never seen.
    """
    sums = ("more", "seen", "gain")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0

        def flush() -> pa.RecordBatch:
            keys, rows = np.concatenate([np.zeros((2, 0), np.int64), *held], axis=1)
            held.clear()
            return dealt(keys, {"key": keys, "row": rows}, buckets)

        for batch in slices(batches):
            keys = batch.column("__keys")
            rows = np.repeat(batch.column("__row").to_numpy(), keys.value_lengths().to_numpy())
            held.append(np.stack([keys.flatten().to_numpy(), rows]))
            size += len(rows)
            if size > HELD:
                yield flush()
                size = 0
        yield flush()

    def find(asked: pa.Table, known: pa.Table) -> pa.Table:
        keys, n, amounts = Scorer.ordered([gathered(known, "key"), gathered(known, "n"), gathered(known, "amount", np.float64)])
        wanted, rows = gathered(asked, "key"), gathered(asked, "row")
        place = np.searchsorted(keys, wanted)
        hit = keys[place] == wanted
        place = place[hit]
        return pa.table({"row": [rows[hit].tobytes()], "n": [n[place].tobytes()], "amount": [amounts[place].tobytes()]})

    def summed(rows: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        rows, at = np.unique(rows, return_inverse=True)
        return rows, {c: np.bincount(at, values, len(rows)) for c, values in zip(sums, columns)}

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over many buckets of keys at a time, so that the rows sent on don't grow with the square of the buckets."""
        held: list[pa.RecordBatch] = []
        size = 0

        def flush() -> pa.RecordBatch:
            found = pa.Table.from_batches(held)
            held.clear()
            n = gathered(found, "n")
            more = np.where(n > 0, np.log10(n + 0.5) - UNSEEN, 0.0)
            rows, columns = summed(gathered(found, "row"), more, n > 0, gathered(found, "amount", np.float64))
            return dealt(rows, {"row": rows} | columns, buckets)

        for batch in batches:
            for i in range(batch.num_rows):
                held.append(batch.slice(i, 1))
                size += len(batch.column("row")[i].as_buffer()) // 8
                if size > HELD:
                    yield flush()
                    size = 0
        if held:
            yield flush()

    def total(bucket: pa.Table) -> pa.Table:
        rows, columns = summed(gathered(bucket, "row"), *(gathered(bucket, c, np.float64) for c in sums))
        return pa.table({"__row": rows} | columns | {"seen": columns["seen"].astype(np.int64)})

    asked = asked.select("__row", "__keys").mapInArrow(ask, "bucket long, key binary, row binary")
    found = asked.groupBy("bucket").cogroup(table.groupBy("bucket")).applyInArrow(find, "row binary, n binary, amount binary")
    found = found.mapInArrow(answer, "bucket long, row binary, more binary, seen binary, gain binary")
    return found.groupBy("bucket").applyInArrow(total, "__row long, more double, seen long, gain double")


def with_scores(documents: DataFrame, training: DataFrame) -> DataFrame:
    """``documents`` with scores of ``text`` learnt from the texts of ``training``.

    Added are ``n_tokens`` (words and one end), ``n_known`` (of these seen in training),
    ``train_tokens``, ``base_score`` (word frequencies alone) and ``score`` (the tree), both log10
    probabilities; words never seen in training count as one unknown word. Null and empty texts have
    the end alone. Without training texts both scores are 0. Every row stays; columns of the same
    names are replaced.
    """
    spark = documents.sparkSession
    sc = spark.sparkContext
    folder = new_run_dir(spark, "language_model")

    def staged(df: DataFrame, name: str) -> DataFrame:
        return written(df, f"{folder}/{name}")

    n_texts = training.count()
    ends = spark.createDataFrame([(END, n_texts)] if n_texts else [], "word binary, n long")
    vocabulary = staged(word_counts(training).union(ends), "vocabulary")
    size = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    whole = size.tokens + 0.5 * (size.words + 1)

    keyed = with_computed(vocabulary, "word", "key long", lambda: lambda found: [[word_key(w) for w in found]])
    alphabet = keyed.select("key", "n").union(spark.createDataFrame([(START_KEY, n_texts)] if n_texts else [], "key long, n long"))
    levels = [staged(alphabet.withColumn("p", F.log10((F.col("n") + 0.5) / whole)), "alphabet")]
    discard(spark, f"{folder}/vocabulary")
    repeated = np.zeros(1, np.uint8)
    for length in range(1, LONGEST + 1):
        counted = staged(gram_counts(training, length, sc.broadcast(repeated), buckets_for(size.tokens)), f"grams_{length}")
        levels.append(staged(states(counted, levels[-1]), f"states_{length}"))
        repeated = key_filter(counted.select("key")) | repeated
        discard(spark, f"{folder}/grams_{length}")

    def with_later(rows: DataFrame, longer: DataFrame) -> DataFrame:
        return rows.join(shares(longer).withColumnRenamed("back", "later"), "key", "left")

    steps = levels[-1].where("step != 0").select("key", "n", F.col("step").alias("amount"))
    for rows, longer in zip(levels[1:], levels[2:]):
        rows = with_later(rows, longer).where("step != 0 or later is not null")
        steps = steps.union(rows.select("key", "n", (F.col("step") + F.coalesce("later", F.lit(0.0))).alias("amount")))
    steps = staged(steps, "steps")
    single = staged(with_later(levels[0], levels[1]).select("key", "n", F.coalesce("later", F.lit(0.0)).alias("amount")), "words")
    for done in ("alphabet", *(f"states_{length}" for length in range(1, LONGEST + 1))):
        discard(spark, f"{folder}/{done}")
    start = single.where(F.col("key") == START_KEY).first()
    single = single.where(F.col("key") != START_KEY)

    frequent, hot = most_frequent(single, FREQUENT).toArrow(), most_frequent(steps, HOT).toArrow()
    frequent, hot = [frequent[c].to_numpy() for c in ("key", "n", "amount")], [hot[c].to_numpy() for c in ("key", "amount")]
    sent = sc.broadcast((frequent, hot, start.amount if start else 0.0, key_filter(steps.select("key"))))

    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [f"`{c}`" for c in documents.columns if c not in (*added, "text")]
    # Texts have about one word in six bytes.
    n_bytes = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = buckets_for(max(size.tokens, n_bytes // 6))
    table = steps.select("key", F.lit(0).cast("long").alias("n"), "amount").union(single)
    table = staged(in_buckets(table, buckets), "table")
    for done in ("steps", "words"):
        discard(spark, f"{folder}/{done}")

    def scores(part: int) -> DataFrame:
        rows = documents.where(F.pmod(F.xxhash64("text"), F.lit(PARTS)) == part).select(*kept, "text", F.monotonically_increasing_id().alias("__row"))
        rows = with_computed(rows, "text", "n_tokens long, __base double, __known long, __gain double, __keys array<long>", lambda: Scorer(*sent.value).of)
        rows = staged(rows.drop("text"), f"scored_{part}")
        others = staged(looked_up(rows, table, buckets), f"found_{part}")
        # Words outside the frequent ones count as never seen, until the table tells more.
        base = F.col("__base") + (F.col("n_tokens") - F.col("__known")) * UNSEEN + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(whole))
        rows = rows.join(others, "__row", "left").select(
            *kept,
            "n_tokens",
            (F.col("__known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
            F.lit(size.tokens).cast("long").alias("train_tokens"),
            base.alias("base_score"),
            (base + F.col("__gain") + F.coalesce("gain", F.lit(0.0))).alias("score"),
        )
        rows = staged(rows, f"scores_{part}")
        discard(spark, f"{folder}/scored_{part}")
        return rows

    return reduce(DataFrame.union, map(scores, range(PARTS)))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents, learnt from four fifths of them; ``held_out`` marks the rest."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return with_scores(documents, documents.where("not held_out")).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
