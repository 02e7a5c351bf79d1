import hashlib
import os

import numpy as np

from blotter.llm.fingerprints import document_fingerprints, near_pairs, with_fingerprints


def test_votes(spark):
    df = spark.createDataFrame([(1, "a b a b a"), (2, None), (3, " "), (4, "A b a b a"), (5, "x " * 70000)], "id long, text string")
    rows = {r.id: (r.high, r.low) for r in with_fingerprints(df).collect()}
    hashes = [spark.sql(f"select xxhash64('{w}', {p}) h").first().h for w, p in (("a", "cast(null as string)"), ("b", "'a'"), ("a", "'b'"), ("b", "'a'"), ("a", "'b'"))]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert rows[1][0] % 2**64 == want
    assert rows[1] == rows[4] and rows[2] == rows[3] == (0, 0) and len(rows) == 5


def test_edited_texts(spark, sf01, odd_dir):
    for folder in (sf01, odd_dir):
        docs = sorted(((r.doc_id, r.text or "") for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()), reverse=True)
        rows = document_fingerprints(spark, folder).collect()
        assert len(rows) == len(docs)
        if len({i for i, _ in docs}) == len(docs):
            got = {r.doc_id: r for r in rows}
            for (i, text), (_, after) in zip(docs, docs[1:] + docs[:1]):
                half = len(text) // 2
                edited = text[: len(text) - half] + after[:half]
                assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert np.mean([r.near_edited > r.near_next for r in rows]) > 0.97


def test_near_pairs(spark):
    rng = np.random.default_rng(2)
    prints = [[int(x) for x in rng.integers(-(2**63), 2**63 - 1, 2)] for _ in range(60)]
    for i in range(60):  # copies with one to five changed bits
        p = list(prints[i])
        for b in rng.choice(128, 1 + i % 5, replace=False):
            v = (p[b // 64] % 2**64) ^ (1 << int(b % 64))
            p[b // 64] = v - 2**64 if v >> 63 else v
        prints.append(p)
    df = spark.createDataFrame([tuple(p) for p in prints + prints[:3]], "high long, low long")
    got = {frozenset((tuple(r.a), tuple(r.b))) for r in near_pairs(df, 3).collect()}
    differ = lambda p, q: sum((x ^ y).bit_count() if x ^ y >= 0 else ((x ^ y) % 2**64).bit_count() for x, y in zip(p, q))
    assert got == {frozenset((tuple(p), tuple(q))) for p in prints for q in prints if 0 < differ(p, q) <= 3}


def test_empty(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_fingerprints(spark, str(tmp_path)).count() == 0
