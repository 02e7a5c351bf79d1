import os
import re

import pytest

from blotter.llm.decontamination import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain(documents, items, length=10):
    """Every window of every item looked up in every document."""
    windows = {}
    for item, text in items:
        own = words(text)
        if own and item is not None:
            for i in range(max(len(own) - length, 0) + 1):
                windows.setdefault(tuple(own[i : i + length]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    found = []
    for doc, text in documents:
        own, hit, held = words(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if names := windows.get(tuple(own[i : i + size])):
                    held |= names
                    hit |= set(range(i, i + size))
        found.append((doc, len(own), len(hit), sorted(held)))
    return sorted(found, key=str)


def overlaps(spark, documents, items):
    docs = spark.createDataFrame([(*d, "x", 1) for d in documents], "doc_id long, text string, row string, at int")
    rows = benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert all(a.end < b.start for r in rows for a, b in zip(r.spans, r.spans[1:]))
    return sorted(((r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) for r in rows), key=str)


LONG = "What did the Quick-brown fox, aged 7, do to the lazy dog on Monday? It jumped over him twice Émile says"


# Made-up texts: items cut short, repeated, overlapping, very short and without words.
def test_equals_looking_up_every_window(spark):
    items = [(1, LONG), (2, LONG + " and left"), (10, "yes"), (11, "Same words same words same words"), (12, "..."), (13, None), (None, "lost item"), (14, "a b"), (15, "漢字 x")]
    documents = [
        (1, "before " + LONG.upper() + " after"),
        (2, " ".join(LONG.split()[3:13])),
        (3, " ".join(LONG.split()[3:11])),
        (4, "same words " * 9),
        (5, None),
        (6, ""),
        (7, "Yes! yes\nYES, a-b"),
        (7, "Yes! yes\nYES, a-b"),
        (None, "lost item 漢字 X"),
        (8, "filler " * 30_000 + LONG + " filler" * 10),
        (9, "émile " + " a b"),
    ]
    assert overlaps(spark, documents, items) == plain(documents, items)
    assert overlaps(spark, documents, []) == plain(documents, [])
    assert overlaps(spark, [], items) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_looking_up_every_window_of_the_tables(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    documents = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text").collect()]
    got = overlaps(spark, documents, items)
    assert got == plain(documents, items)
    assert any(hit for _, _, hit, _ in got)
