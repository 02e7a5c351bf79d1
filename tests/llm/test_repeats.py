import os

import numpy as np

from blotter.llm import repeats
from blotter.llm.repeats import without_repeats


def brute_force(rows, length):
    """Kept bytes and spans by remembering every string in order."""
    seen, found = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, bool)
        for s in range(len(data) - length + 1):
            string = data[s : s + length]
            if string in seen:
                gone[s + 1 : s + length + 1] = True
            seen.add(string)
        found[i] = (bytes(b for b, g in zip(data, gone[1:]) if not g), int((gone[1:] & ~gone[:-1]).sum()))
    return found


def same(spark, rows, length=100):
    df = spark.createDataFrame([(i, t, "old", "x", 5) for i, t in rows], "doc_id long, text string, kept string, id string, part long").repartition(5)
    got = without_repeats(df, length).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (bytes(r.kept), len(r.spans)) for r in got} == brute_force(rows, length)


def test_made_texts(spark):
    # Made-up texts: shared passages with different surroundings, periodic text, copies, odd texts.
    rng = np.random.default_rng(5)
    word = lambda n: " ".join(f"w{x}é" for x in rng.integers(0, 4000, n))
    passages = [word(n) for n in (13, 14, 15, 20, 60)]
    texts = [word(rng.integers(1, 60)) + passages[i % 5][i % 7 :] + word(rng.integers(1, 60)) for i in range(60)]
    texts += [None, "", "short", "a" * 99, "a" * 100, "a" * 350, "ab" * 300, texts[0], texts[0] + "x", "é" * 80, word(3) + texts[3]]
    order = rng.permutation(len(texts))
    same(spark, [(int(i), t) for i, t in zip(order, texts)])


def test_long_text(spark):
    text = " ".join(map(str, range(60000)))  # several chunks
    same(spark, [(1, text), (2, text[200000:] + "!"), (3, None)])


def test_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()]
    same(spark, rows)


def test_shared_and_missing_ids(spark):
    # Made-up rows: equal ids with equal and other texts, and rows without an id.
    a, b = " ".join(map(str, range(100))), " ".join(map(str, range(50, 200)))
    df = spark.createDataFrame([(1, a), (1, a), (1, b), (None, a), (2, "x"), (None, None)], "doc_id long, text string")
    rows = [(r.doc_id, r.text, len(r.kept), len(r.spans)) for r in without_repeats(df).collect()]
    assert len(rows) == 6 and rows.count((2, "x", 1, 0)) == 1 and rows.count((None, None, 0, 0)) == 1 and rows.count((None, a, 0, 1)) == 1
    own = {r for r in rows if r[0] == 1}
    assert len(own) == 2 and sum(r[3] for r in own) == 1  # only the later of the two texts loses the passage


def test_only_the_removed_ranges_stay_on_disk(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(repeats, "new_run_dir", lambda *_: str(tmp_path / "run"))
    passage = " ".join(map(str, range(100)))
    found = without_repeats(spark.createDataFrame([(1, passage), (2, "a " + passage), (3, passage + " b")], "doc_id long, text string"))
    assert os.listdir(tmp_path / "run") == ["removed"]
    assert {r.doc_id: len(r.spans) for r in found.collect()} == {1: 0, 2: 1, 3: 1}


def test_empty(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
