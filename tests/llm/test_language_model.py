import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm.arrow import dealt, gathered
from blotter.llm.language_model import DISCOUNT, LEAST_GAIN, document_scores, in_buckets, looked_up, with_scores


def split(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()) + [None]


def plain_scores(training, texts):
    """Scores by a tree held in dictionaries."""
    counts = [Counter(), Counter(), Counter()]
    for text in training:
        tokens = ["start"] + split(text)
        for k in range(3):
            counts[k].update(tuple(tokens[i : i + k + 1]) for i in range(len(tokens) - k))
    known = {g[0]: n for g, n in counts[0].items() if g[0] != "start"}
    whole = sum(known.values()) + 0.5 * (len(known) + 1)
    kept: dict = {}

    def chance(context, word):
        if not context:
            return (known.get(word, 0) + 0.5) / whole
        shorter = chance(context[1:], word)
        if context not in kept:
            return shorter
        own, total, share = kept[context]
        return (own[word] - DISCOUNT) / total + share * shorter if word in own else share * shorter

    for k in (1, 2):
        following: dict = {}
        for g, n in counts[k].items():
            if n > 1:
                following.setdefault(g[:-1], {})[g[-1]] = n
        level = {}
        for context, own in following.items():
            total = counts[k - 1][context]
            left = total - sum(own.values())
            share = (left + DISCOUNT * len(own)) / total
            gain = left * math.log2(share)
            for word, n in own.items():
                before = chance(context[1:], word)
                gain += n * math.log2(((n - DISCOUNT) / total + share * before) / before)
            if gain >= LEAST_GAIN:
                level[context] = (own, total, share)
        kept |= level
    found = []
    for text in texts:
        tokens = ["start"] + split(text)
        found.append(sum(math.log10(chance(tuple(tokens[max(i - 2, 0) : i]), tokens[i])) for i in range(1, len(tokens))))
    assert any(len(c) == 2 for c in kept)
    return found


def test_contexts_of_rare_words(spark, monkeypatch):
    """Words that are not at hand in every task have their contexts all the same."""
    monkeypatch.setattr("blotter.llm.language_model.FREQUENT", 20)
    # Made-up texts: 20 frequent words, and pairs of rarer ones that always stand together.
    texts = [" ".join(f"f{j}" for j in range(20)) + f" a{i % 40} b{i % 40} c{i % 40 // 2}" for i in range(400)]
    rows = with_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [r.score for r in sorted(rows)] == pytest.approx(plain_scores(texts, texts))


def test_keys_are_looked_up_in_buckets(spark):
    """Keys pass the shuffles as few rows, and sums are right when every row has keys in many buckets."""
    table = spark.range(2000).selectExpr("id key", "if(id % 2 = 0, id, 0) n", "id / 4 amount")
    asked = spark.range(300).selectExpr("id __row", "transform(sequence(0, 99), i -> (id * 7 + i * 31) % 4000) __keys")
    rows = {r["__row"]: r for r in looked_up(asked.coalesce(1), in_buckets(table, 500), 500).collect()}
    for row, keys in asked.collect():
        known = [k for k in keys if k < 2000]
        worded = [k for k in known if k % 2 == 0 and k]
        assert (rows[row].seen, rows[row].gain) == (len(worded), pytest.approx(sum(known) / 4))
        assert rows[row].more == pytest.approx(sum(math.log10(k + 0.5) - math.log10(0.5) for k in worded))
    keys = np.arange(-50_000, 50_000)
    cut = dealt(keys, {"key": keys}, 500)
    assert cut.num_rows == 500
    assert sorted(gathered(pa.Table.from_batches([cut]), "key")) == keys.tolist()


@pytest.mark.parametrize("hot", [300_000, 50])
def test_documents(spark, sf01, monkeypatch, hot):
    """With few frequent grams at hand, the join gives the same."""
    monkeypatch.setattr("blotter.llm.language_model.HOT", hot)
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf01, "documents.parquet")).collect()}
    training = [t for i, t in texts.items() if zlib.crc32(str(i).encode()) % 5 != 1]
    counts = Counter(w for t in training for w in split(t))
    total = sum(counts.values())
    rows = document_scores(spark, sf01).collect()
    assert len(rows) == len(texts)
    for r, expected in zip(rows, plain_scores(training, [texts[r.doc_id] for r in rows])):
        own = split(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own))
        assert r.score == pytest.approx(expected)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held)


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, 3), (1, None, 3), (None, "A a", 3), (4, "a " * 9000, 3)], "doc_id long, text string, score int")
    rows = with_scores(df, df).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 1, 3, 9001]
    assert all(np.isfinite(r.score) and r.score < 0 for r in rows)
    rows = with_scores(df, df.limit(0)).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 1, 3, 9001]
    assert all(abs(r.score) < 1e-6 and r.score == r.base_score for r in rows)
