import os
import re

import numpy as np

from blotter.llm.near_duplicates import crowd_edges, near_duplicates


def brute_force(rows, size, percent=80):
    """Component ids by comparing every two sets that share a shingle."""
    sets, parent = [], list(range(len(rows)))
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    at = {}
    for i, s in enumerate(sets):
        near = {j for x in s for j in at.get(x, ())}
        for j in near:
            both = len(s & sets[j])
            if 100 * both >= percent * (len(s) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)), key=lambda k: rows[k][0])
                parent[b] = a
        for x in s:
            at.setdefault(x, []).append(i)
    groups = {}
    for i in range(len(rows)):
        groups.setdefault(root(i), []).append(rows[i][0])
    return {rows[i][0]: (len(sets[i]), min(groups[root(i)])) for i in range(len(rows))}


def same(spark, rows, size):
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, node int").repartition(5)
    got = near_duplicates(df, size).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, size)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_made_groups(spark):
    # Made-up texts: one large group of near copies, chains of drifting copies, a shared passage, odd texts.
    rng = np.random.default_rng(3)
    word = lambda n: [f"w{x}" for x in rng.integers(0, 5000, n)]
    texts = []
    hot = word(100)
    for _ in range(150):
        t = list(hot)
        t[rng.integers(100)] = "x%d" % rng.integers(1e6)
        texts.append(t)
    drift = word(120)
    for _ in range(30):
        drift = list(drift)
        drift[rng.integers(120)] = "y%d" % rng.integers(1e6)
        texts.append(drift)
    passage = word(40)
    texts += [word(30) + passage + word(30) for _ in range(150)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(900, None), (901, ""), (902, " \t\n"), (903, "A b"), (904, "a  B"), (905, "a b c d e"), (906, " ".join(word(30000))), (907, rows[0][1])]
    same(spark, rows, 5)


def test_pairs_in_a_crowd(spark):
    # Made-up texts: every word stands in about half of them, and each text has one near copy.
    rng = np.random.default_rng(5)
    texts = []
    for _ in range(400):
        words = rng.permutation(120)
        texts += [words[:60], words[6:66]]
    same(spark, [(i, " ".join(f"w{x}" for x in t)) for i, t in enumerate(texts)], 1)


def test_sets_are_looked_up_once(spark):
    # Ten branches hold the same four sets, of which two are alike.
    shingles = [[1, 2, 3, 4, 5], [1, 2, 3, 4, 5, 6], [7, 8], [9]]
    sets = spark.createDataFrame([(bytes([i]), s) for i, s in enumerate(shingles)], "node binary, shingles array<long>")
    crowds = spark.createDataFrame([(branch, bytes([i])) for branch in range(10) for i in range(4)], "branch long, node binary")
    edges = crowd_edges(crowds, sets, 80)
    assert {(bytes(r.src), bytes(r.dst)) for r in edges.collect()} == {(b"\0", b"\1")}

    def joined(plan):
        """Rows that each join of a finished plan gave."""
        name, children = plan.nodeName(), plan.children()
        inner = [plan.executedPlan()] if name.startswith("Adaptive") else [plan.plan()] if "QueryStage" in name else []
        found = [n for p in [*inner, *(children.apply(i) for i in range(children.size()))] for n in joined(p)]
        return found + ([plan.metrics().apply("numOutputRows").value()] if "Join" in name else [])

    assert joined(edges._jdf.queryExecution().executedPlan()) == [4]


def test_documents(spark, sf01):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf01, "documents.parquet")).collect()]
    same(spark, rows, 4)


def test_empty(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
