"""Toxicity by a convolutional text classifier.

A word's embedding is the sum of two hashed ones, of the word and of its first four bytes, so that
compounds of a known stem are recognised. Filters of several widths slide over the words, the
largest response of each filter is kept, and a logistic layer turns these into a score. Embeddings,
filters and layer are trained in numpy on a bounded sample of labelled texts; Spark hashes the
sample's words and scores all documents. Thresholds are calibrated for each language, which is
told from a text's own function words, and shift the score so that 0.5 is the threshold everywhere.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.arrow import with_computed, words
from blotter.sources.files import read_table

BUCKETS = 1 << 16
DIMS, FILTERS, WIDTHS = 8, 4, (1, 2, 3)
PAD = 2 * BUCKETS
# The labelled texts that the classifier is fitted on: at most so many, and no more once they have so many words in all.
SAMPLE_ROWS, SAMPLE_WORDS = 12_000, 20_000_000
# Frequent function words of the languages with a threshold of their own.
FUNCTION_WORDS = {
    "de": "der die und den das von zu mit sich auf für ist im nicht ein",
    "en": "the of and to in is that it for was with be by on this",
    "es": "el los del por una las con para se no su al lo como más",
    "fr": "le les et des une du est dans qui au pour pas sur avec par",
}


def word_ids(text: str | None) -> np.ndarray:
    """Two embedding rows for each word: of the word without outer punctuation, and of its stem."""
    found = [w.strip(b".,;:!?*#$%&|\"'()[]") or w for w in words(text)]
    digest = xxhash.xxh32_intdigest
    whole = np.fromiter(map(digest, found), np.uint32, len(found)) % BUCKETS
    stem = np.fromiter((digest(w[:4]) for w in found), np.uint32, len(found)) % BUCKETS
    return np.stack([whole, stem + BUCKETS], 1).astype("i4")


def joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The words of several texts, each followed by padding that no filter sees past, and each one's start."""
    gap = np.full((max(WIDTHS), 2), PAD, "i4")
    starts = np.concatenate([[0], np.cumsum([len(t) + len(gap) for t in texts])[:-1]]).astype(int)
    return np.concatenate([x for t in texts for x in (t, gap)]), starts


class TextClassifier:
    def __init__(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 4, rate: float = 0.05):
        """Fit on hashed texts. With labels of one kind only, every text scores their smoothed share."""
        rng = np.random.default_rng(0)
        self.table = rng.normal(0, 0.02, (PAD + 1, DIMS)).astype("f4")
        self.table[PAD] = 0
        self.filters = [rng.normal(0, 0.1, (w, DIMS, FILTERS)).astype("f4") for w in WIDTHS]
        self.bias = np.full(len(WIDTHS) * FILTERS, -0.5, "f4")
        self.out = rng.normal(0, 0.1, len(self.bias)).astype("f4")
        self.base = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))) if len(labels) else 0.0
        self.shift = np.zeros(len(FUNCTION_WORDS) + 1)
        self.trained = 0 < labels.sum() < len(labels)
        self.languages = np.zeros(PAD + 1, "i1")
        for k, known in enumerate(FUNCTION_WORDS.values(), 1):
            self.languages[word_ids(known)[:, 0]] = k
        if not self.trained:
            return
        # Near copies count once in all: texts that share their smallest word digests share a weight.
        kinds = [tuple(np.sort(np.unique((t[:, 0].astype("u4") * np.uint32(2654435761)) % np.uint32(1 << 31)))[:3]) for t in texts]
        sizes: dict[tuple, int] = {}
        for kind in kinds:
            sizes[kind] = sizes.get(kind, 0) + 1
        weights = np.array([1 / sizes[k] for k in kinds])
        held = np.arange(len(texts)) % 4 == 3  # for the thresholds
        taught = [t for t, h in zip(texts, held) if not h]
        if not 0 < labels[~held].sum() < len(taught) or not 0 < labels[held].sum() < held.sum():
            held, taught = np.ones(len(texts), bool), texts
            self.start_from_odds(texts, labels, weights)
            self.train(texts, labels, weights, epochs, rate, rng)
        else:
            self.start_from_odds(taught, labels[~held], weights[~held])
            self.train(taught, labels[~held], weights[~held], epochs, rate, rng)
        self.calibrate([t for t, h in zip(texts, held) if h], labels[held], weights[held])

    def start_from_odds(self, texts: list[np.ndarray], labels: np.ndarray, weights: np.ndarray) -> None:
        """The first dimension starts as the log odds of the label among texts with the word; the first filters read it."""
        seen = np.zeros((2, PAD + 1))
        for text, label, weight in zip(texts, labels, weights):
            seen[int(label), np.unique(text)] += weight
        share = weights[labels == 1].sum() / weights[labels == 0].sum()
        self.table[:, 0] = np.log((seen[1] + 0.7) / (seen[0] * share + 0.7)) / 2
        self.table[PAD] = 0
        for f in self.filters:
            f[:, 0, 0] = 1
        self.out[::FILTERS] = 1

    def responses(self, ids: np.ndarray) -> np.ndarray:
        """Each filter's response at each word."""
        vectors = self.table[ids[:, 0]] + self.table[ids[:, 1]]
        found = []
        for f in self.filters:
            y = vectors @ f[0]
            for j in range(1, len(f)):
                y[:-j] += vectors[j:] @ f[j]
            found.append(y)
        return np.concatenate(found, 1) + self.bias

    def train(self, texts: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, epochs: int, rate: float, rng) -> None:
        """Adaptive gradient steps; only the words of the largest responses learn."""
        balance = np.where(labels == 1, 0.5 / max(weights[labels == 1].sum(), 1e-9), 0.5 / max(weights[labels == 0].sum(), 1e-9)) * weights * len(labels)
        bias = 0.0
        squares = {"table": np.full((PAD + 1, 1), 0.1, "f4"), "out": np.full(len(self.out), 0.1), "bias": np.full(len(self.bias), 0.1)}
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 64)):
                ids, starts = joined([texts[i] for i in batch])
                y = self.responses(ids)
                ends = np.append(starts[1:], len(ids))
                at = np.stack([a + y[a:b].argmax(0) for a, b in zip(starts, ends)])  # text, filter
                top = np.take_along_axis(y, at, 0)
                active = np.maximum(top, 0)
                wrong = (1 / (1 + np.exp(-(active @ self.out + bias))) - labels[batch]) * balance[batch] / len(batch)
                back = wrong[:, None] * self.out * (top > 0)
                for name, slope in (("out", wrong @ active), ("bias", back.sum(0))):
                    squares[name] += slope**2
                    setattr(self, name, (getattr(self, name) - rate * slope / np.sqrt(squares[name])).astype("f4"))
                bias -= rate * wrong.sum()
                for k, f in enumerate(self.filters):
                    part = back[:, k * FILTERS : (k + 1) * FILTERS]
                    for j in range(len(f)):
                        seen = ids[np.minimum(at[:, k * FILTERS : (k + 1) * FILTERS] + j, len(ids) - 1)]  # text, filter, 2
                        vectors = self.table[seen].sum(2)
                        slope = part[:, :, None] * f[j].T
                        f[j] -= rate * np.einsum("tf,tfd->df", part, vectors)
                        for h in (0, 1):
                            rows, step = seen[..., h].ravel(), slope.reshape(-1, DIMS)
                            np.add.at(squares["table"], rows, (step**2).mean(1, keepdims=True))
                            np.add.at(self.table, rows, -rate * step / np.sqrt(squares["table"][rows]))
                self.table[PAD] = 0
        self.base = float(bias)

    def logits(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Uncalibrated logits, and the language that most function words point to (0: none)."""
        ids, starts = joined(texts)
        pooled = np.maximum(np.maximum.reduceat(self.responses(ids), starts), 0)
        hits = np.stack([np.add.reduceat(self.languages[ids[:, 0]] == k, starts, dtype=int) for k in range(1, len(self.shift))], 1)
        return pooled @ self.out + self.base, np.where(hits.max(1) > 0, hits.argmax(1) + 1, 0)

    def calibrate(self, texts: list[np.ndarray], labels: np.ndarray, weights: np.ndarray) -> None:
        """For each language the threshold with the fewest errors, false alarms counting double; the middle of the best stretch."""
        parts = [self.logits(texts[i : i + 256]) for i in range(0, len(texts), 256)]
        z, language = (np.concatenate(x) for x in zip(*parts))
        for k in range(len(self.shift)):
            own = language == k if k and min(labels[language == k].sum(), (language == k).sum() - labels[language == k].sum()) >= 20 else np.ones(len(z), bool)
            order = np.argsort(z[own])
            ranked, label, weight = z[own][order], labels[own][order], weights[own][order]
            missed = np.concatenate([[0], np.cumsum(weight * label)])
            alarms = np.concatenate([np.cumsum((weight * (1 - label))[::-1])[::-1], [0]])
            cost = missed + 2 * alarms
            cuts = np.concatenate([[ranked[0] - 1], (ranked[1:] + ranked[:-1]) / 2, [ranked[-1] + 1]])
            best = np.flatnonzero(cost <= cost.min() + 1e-9)
            low, high = max(best[0] - 1, 0), min(best[-1], len(ranked) - 1)
            self.shift[k] = (ranked[low] + ranked[high]) / 2 if low < high else cuts[best[0]]

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        if not self.trained:
            return np.full(len(texts), 1 / (1 + np.exp(-self.base)))
        z, language = self.logits(texts)
        return 1 / (1 + np.exp(-np.clip(z - self.shift[language], -30, 30)))


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, sample_words: int = SAMPLE_WORDS) -> TextClassifier:
    """A classifier from at most ``sample_rows`` labelled documents, taken in the order of a hash of their ids.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0, 1). Rows
    without an id or a label teach nothing, of repeated labels the highest counts, and null texts are
    empty. Texts of any length take part whole; the sample ends early where it reaches ``sample_words``.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    known = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most sample_rows short rows
    hashed = with_computed(known, "text", "ids binary", lambda: lambda texts: [[word_ids(t).tobytes() for t in texts]])
    rows, held = [], 0
    for row in hashed.select("doc_id", "ids", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "ids").toLocalIterator():
        rows.append((row.doc_id, row.ids, row.toxic))
        held += len(row.ids) // 8
        if held >= sample_words:
            break
    rows.sort()
    texts = [np.frombuffer(ids, "i4").reshape(-1, 2) for _, ids, _ in rows]
    return TextClassifier(texts, np.array([int(t > 0) for *_, t in rows]))


def with_toxicity(documents: DataFrame, model: TextClassifier) -> DataFrame:
    """``documents`` with ``toxicity``, a score from 0 to 1 of the whole ``text``; 0.5 and more is toxic.

    Null and empty texts score as a text without any known word. Every row stays; a column of the
    same name is replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def make():
        model = sent.value
        return lambda texts: [model.score([word_ids(t) for t in texts]).tolist()]

    return with_computed(documents, "text", "toxicity double", make)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them; ``held_out`` marks the rest."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit(documents, read_table(spark, sf_dir, "labels").where(~held_out))
    scored = with_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), F.expr("int(toxicity >= 0.5)").alias("predicted"))
