import numpy as np
from pyspark.sql import functions as F

from blotter.llm.mixing import balance, source_mix, source_targets, word_count


def shared(sizes):
    """Targets by sharing out the excess again and again; ``sizes`` is in order of the sources."""
    weights, targets, left, open_ = [(5, 2, 1)[i % 3] for i in range(len(sizes))], [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while left > 1e-9 and open_:
        total = sum(weights[i] for i in open_)
        share, left = left, 0.0
        for i in list(open_):
            targets[i] += share * weights[i] / total
            if targets[i] > 3 * sizes[i]:
                left += targets[i] - 3 * sizes[i]
                targets[i] = 3.0 * sizes[i]
                open_.discard(i)
    return targets


def test_targets_and_copies(spark):
    rng = np.random.default_rng(0)
    counts = {"a": 40, "b": 3000, "ß": 900, "z": 500, None: 60}
    rows = [(i, s, int(rng.lognormal(4, 1))) for s, n in counts.items() for i in range(n)] + [(1, "a", 0), (1, "a", 0), (None, "b", 7)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumns({c: F.lit("old") for c in ("copies", "n", "tilt")})
    names = ["a", "b", "z", "ß", None]
    sizes = [sum(r[2] for r in rows if r[1] == s) for s in names]
    targets = {r.source: r.target for r in source_targets(df).collect()}
    assert np.allclose([targets[s] for s in names], shared(sizes))
    got = balance(df).collect()
    assert len(got) == len(rows) and all(0 <= r.copies <= 3 for r in got)
    for s, size in zip(names, sizes):
        taken = sum(r.copies * r["size"] for r in got if r.source == s)
        assert abs(taken - targets[s]) <= 0.02 * targets[s] + 20, s
    assert sorted(map(str, got)) == sorted(map(str, balance(df.repartition(7)).collect()))
    assert balance(df.limit(0)).count() == 0


def test_word_count(spark):
    # Made-up odd texts; only ASCII white space parts words.
    df = spark.createDataFrame([(None,), ("",), (" \x0b a b\tc\n",)], "text string")
    assert [r[0] for r in df.select(word_count()).collect()] == [0, 0, 2]


def test_documents_meet_targets(spark, sf01):
    rows = source_mix(spark, sf01).groupBy("target", "source_size").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(r.taken - r.target) <= 0.05 * r.target for r in rows)
