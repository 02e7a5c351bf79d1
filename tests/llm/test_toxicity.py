import os

import numpy as np

from blotter.llm.toxicity import TextClassifier, document_toxicity, fit, with_toxicity, word_ids


def test_learns_words_and_stems():
    # Made-up texts: a bad word, or compounds of one bad stem, among random words.
    rng = np.random.default_rng(0)
    made = []
    for i in range(1200):
        text = [f"w{rng.zipf(1.5) % 500}" for _ in range(40)]
        label = i % 6 == 0
        if label:
            text[i % 40] = "vile" if i % 12 else f"grob{rng.integers(1e6)}"
        made.append((word_ids(" ".join(text)), int(label)))
    labels = np.array([y for _, y in made])
    model = TextClassifier([x for x, _ in made[:900]], labels[:900])
    wrong = (model.score([x for x, _ in made[900:]]) >= 0.5) != labels[900:]
    assert wrong.mean() < 0.03


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (1, "", 0.5), (2, "a b", 0.5), (None, "x " * 5000, 0.5)], "doc_id long, text string, toxicity double")
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 0), (7, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        rows = with_toxicity(docs, fit(docs, known)).collect()
        assert len(rows) == 4 and all(0 <= r.toxicity <= 1 for r in rows)


def test_very_long_labelled_texts_teach(spark):
    docs = spark.createDataFrame([(1, "vile " + "word " * 25_000), *((i, f"kind {i}") for i in range(2, 40))], "doc_id long, text string")
    labels = spark.range(1, 40).selectExpr("id as doc_id", "int(id = 1) as toxic")
    assert fit(docs, labels).trained
    assert not fit(docs, labels, sample_words=1).trained  # full after a single text


def test_held_out_documents(spark, sf001):
    sf01 = os.path.join(os.path.dirname(sf001), "sf0.1")
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    rows = document_toxicity(spark, sf01).where("held_out").join(labels, "doc_id").collect()
    caught = sum(r.predicted for r in rows if r.toxic) / sum(r.toxic for r in rows)
    alarms = sum(r.predicted for r in rows if not r.toxic) / sum(1 - r.toxic for r in rows)
    assert caught > 0.6 and alarms < 0.02
