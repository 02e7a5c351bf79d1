import numpy as np

from blotter.llm import topk
from blotter.llm.topk import top_k


def test_all_pairs_give_the_same(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 8)).round(1)
    x[50:90] = x[3]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, []), (None, [1.0] * 8)]
    df = spark.createDataFrame(rows + odd + rows[:5], "id long, vector array<double>").repartition(5)
    got = {}
    for r in top_k(df, df.where("id % 20 = 0"), 7, 64.0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.id, r.score)
    q = np.floor(64 * x).astype(int)
    for i in range(0, 300, 20):
        want = sorted(((int(-(q[i] @ q[j])), j) for j in range(300) if j != i))[:7]
        assert [got[i][k + 1] for k in range(7)] == [(j, -s) for s, j in want]
    assert len(got) == 15
    assert top_k(df.limit(0), df.limit(0), 3, 1.0).count() == 0


def test_components_of_any_size(spark):
    rows = [(1, [1e9, 1.0]), (2, [1e9, 2.0]), (3, [0.5, -1.0]), (4, [1e12, 1e12]), (5, [1e300, 0.0]), (6, [-3.0, 7.0])]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    got = {}
    for r in top_k(df, df, 3, 64.0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    exact = {i: [int(np.floor(64 * x)) for x in v] for i, v in rows}
    held = lambda s: max(min(s, 2**63 - 1), -(2**63) + 1)
    for i in exact:
        want = sorted((-held(sum(a * b for a, b in zip(exact[i], exact[j]))), j) for j in exact if j != i)[:3]
        assert sorted(got[i]) == [(k, j, -s) for k, (s, j) in enumerate(want, 1)]


def test_groups_of_blocks_meet_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(topk, "GROUP_BLOCKS", 2)
    x = np.random.default_rng(2).integers(-9, 9, (400, 4))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x.astype(float))], "id long, vector array<double>").repartition(20)
    found = top_k(df, df.where("id % 20 = 0"), 5, 1.0)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    want = {(i, j, int(x[i] @ x[j])) for i in range(0, 400, 20) for j in sorted((j for j in range(400) if j != i), key=lambda j: (-(x[i] @ x[j]), j))[:5]}
    assert {(r.query_id, r.id, r.score) for r in found.collect()} == want
