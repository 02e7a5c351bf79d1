import os
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from blotter.llm.alignment import byte_letters, linked_documents

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def plain(rows):
    """Whole texts through both libraries, lined up by their sets of token ends."""
    first, second = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    letters = byte_letters()
    second_bytes = [bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(second.id_to_piece, range(second.get_piece_size())))]

    def ends(tokens):
        found, at = [], 0
        for token in tokens:
            at += len(token)
            found.append(at)
        return found

    made = []
    for doc, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        x, y = [bytes(letters[c] for c in first.id_to_token(i)) for i in a], [second_bytes[i] for i in b]
        if not text or not b"".join(x) == b"".join(y) == (" " + text).encode():
            made.append((doc, [], [], [], ""))
            continue
        ends_a, ends_b = ends(x), ends(y)
        shared = sorted(set(ends_a) & set(ends_b))
        links = [(a[ends_a.index(e)], b[ends_b.index(e)]) for e in shared]
        groups, start = [], 0
        for end in shared:
            own = [[str(i) for i, e in zip(ids, at) if start < e <= end] for ids, at in ((a, ends_a), (b, ends_b))]
            groups.append(",".join(own[0]) + "|" + ",".join(own[1]))
            start = end
        made.append((doc, a, b, links, sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for *_, links, _ in made for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return sorted(
        ((doc, len(a), len(b), len(links), len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links), digest) for doc, a, b, links, digest in made),
        key=str,
    )


# Made-up texts: odd spaces and line ends, rare characters, the mark that stands for a space, special tokens as text.
ODD = [None, "", " ", "  ", "\n", "a", "   a  b ", "a\n\n b\t", "x\t  y \t z\r\n q;\r\n", "Zoë 漢字 🎉 é", "▁x ▁", "<|endoftext|> </s> <0x0A>", "x" * 3000, "don't  we'll go\x1c!\x1cb"]
ODD += ["\x00\x01 ok", "def f(x):\n        return x\n", "co-operative 12345 3.14 !!!\n\n\n", "　wide   line", "tail \n", "\n lead", "a   b", "{\r\n}\r"]


@pytest.mark.parametrize("kept_pairs", [1 << 20, 30, 0])
def test_equals_whole_texts_through_the_libraries(spark, kept_pairs):
    rows = [*enumerate(ODD), (3, "a"), (3, "a"), (None, "no id")]
    documents = spark.createDataFrame([(*r, 5, "x") for r in rows], "doc_id long, text string, row int, same string")
    got = linked_documents(documents, *PATHS, kept_pairs=kept_pairs)
    assert sorted(map(tuple, got.collect()), key=str) == plain(rows)


def test_equals_the_libraries_over_a_table(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect() if len(r.text or "") < 20_000]
    got = linked_documents(spark.createDataFrame(rows, "doc_id long, text string"), *PATHS)
    assert sorted(map(tuple, got.collect()), key=str) == plain(rows)


def test_no_documents(spark):
    assert linked_documents(spark.createDataFrame([], "doc_id long, text string"), *PATHS).count() == 0
