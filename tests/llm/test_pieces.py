import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.pieces import PieceModel, default_model, encode_pieces

# Made-up texts: odd spaces, rare characters, the mark that stands for a space, and control characters.
ODD = ["", " ", "   a  b", "a\n\n b\t", "Zoë 漢字 🎉 é", "▁x ▁", "<s> </s> <0x0A>", "x" * 3000, "aaaa " * 40, "\x00\x01 ok", " lead", "def f(x):\n        return x"]


@pytest.fixture(scope="module")
def both():
    return PieceModel(default_model()), sentencepiece.SentencePieceProcessor(model_file=default_model())


def same(both, text):
    own, library = both
    ids = own.encode(text)
    expected = library.encode(text, add_bos=True, add_eos=True)
    assert np.frombuffer(ids, "<u4").tolist() == expected
    assert own.decode(ids) == library.decode(expected)


@pytest.mark.parametrize("text", ODD)
def test_odd_texts_match_the_library(both, text):
    same(both, text)


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.sampled_from(list("aeinrstTh .,-\n'1éß▁漢")), max_size=60))
def test_random_texts_match_the_library(both, text):
    same(both, text)


def test_documents_match_the_library(spark, sf001, both):
    for (text,) in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("text").collect():
        same(both, text)


def test_rows_and_extra_columns_stay(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (2, "a b", None)], "doc_id long, text string, ids string")
    rows = encode_pieces(df, default_model(), decoded=True).collect()
    assert sorted((r.doc_id, len(r.ids) // 4, r.decoded) for r in rows) == [(1, 2, ""), (1, 2, ""), (2, 4, "a b")]
    assert encode_pieces(df.limit(0), default_model()).count() == 0
