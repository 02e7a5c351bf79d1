"""SentencePiece encoding and decoding by backtracking.

A merge-type (BPE) encoding is the one token sequence in which every two neighbours are what
merging their joined text gives again. So a text is encoded from the left: take the longest token
that an Aho-Corasick automaton finds at a position, keep it if it is compatible with the token
before it, else try the next shorter one, and step back where none is left. A bitfield remembers
the positions from which no encoding leads on, so none is tried twice.

No token continues past a word's end into the next space, so words are encoded one by one, and
each worker keeps the words that it has met.
"""

from __future__ import annotations

import os
import re

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.arrow import with_computed
from blotter.sources.files import read_table

SPACE = "▁"
# Encoded words that a worker keeps. Frequent words come early, so the rest is rarely met again.
KEPT_WORDS = 300_000
# Runs of letters and runs of other characters.
PARTS = re.compile(rf"{SPACE}*[^\W{SPACE}]+|{SPACE}*[\W{SPACE}]+?(?=[^\W{SPACE}]|$)|.", re.S)


class PieceModel:
    """Encodes and decodes with the pieces and scores of a merge-type SentencePiece model file."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.bos, self.eos = model.bos_id(), model.eos_id()
        self.byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(size) if model.is_byte(i)}
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.output = [b""] * size
        for piece, i in self.ids.items():
            self.output[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.byte_ids.items():
            self.output[i] = bytes([byte])
        self.compatible: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merged(piece) == [piece]:  # others never come out of merging
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.shorter: dict[str, str | None] = {}
        for piece in self.ids:
            self.shorter[piece] = next((piece[:k] for k in range(len(piece) - 1, 0, -1) if piece[:k] in self.automaton), None)
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError("a piece of this model spans a word's end; such models are not supported")
        self.packed = {piece: np.uint32(i).tobytes() for piece, i in self.ids.items()}
        self.packed_bytes = {byte: np.uint32(i).tobytes() for byte, i in self.byte_ids.items()}
        alone = "" if any("\n" in piece and len(piece) > 1 for piece in self.ids) else "\n"  # a line's end that merges with nothing
        self.word = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+|\n")
        self.known: dict[str, bytes] = {}
        self.known_parts: dict[str, tuple[str, ...]] = {}

    def merged(self, text: str) -> list[str]:
        """The parts of a short text after all merges: highest score first, leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two tokens gives the two again."""
        key = (left, right)
        if (found := self.compatible.get(key)) is None:
            found = self.compatible[key] = self.merged(left + right) == [left, right]
        return found

    def longest(self, word: str, at: int) -> str:
        """The longest token at a position; a character without a piece stands for itself."""
        end, piece = next(self.automaton.iter_long(word, at), (at, ""))
        return piece if piece and end + 1 - len(piece) == at else word[at]

    def tokens(self, word: str) -> list[str]:
        """The tokens of a word by backtracking."""
        n, at, found = len(word), 0, []
        dead = bytearray(n + 1)
        token: str | None = self.longest(word, 0)
        while True:
            while token and (dead[at + len(token)] or (found and not self.fits(found[-1], token))):
                token = self.shorter.get(token)
            if token:
                found.append(token)
                at += len(token)
                if at == n:
                    return found
                token = self.longest(word, at)
            else:
                dead[at] = 1
                token = found.pop()
                at -= len(token)

    def ids_of(self, tokens: list[str]) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; a character without a piece gives its bytes' ids."""
        return b"".join(self.packed.get(t) or b"".join(self.packed_bytes[b] for b in t.encode()) for t in tokens)

    def word_ids(self, word: str) -> bytes:
        """The ids of one word, joined from those of its letter runs and the rest where these are compatible."""
        parts = PARTS.findall(word)
        found: list[str] = []
        for part in parts:
            if (tokens := self.known_parts.get(part)) is None:
                tokens = tuple(self.tokens(part))
                if len(self.known_parts) < KEPT_WORDS and len(part) < 64:
                    self.known_parts[part] = tokens
            if found and not self.fits(found[-1], tokens[0]):
                return self.ids_of(self.tokens(word))
            found += tokens
        return self.ids_of(found)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text with begin and end ids; null counts as empty."""
        known = self.known
        found = []
        for word in self.word.findall(SPACE + text.replace(" ", SPACE)) if text else ():
            ids = known.get(word)
            if ids is None:
                ids = self.word_ids(word)
                if len(known) < KEPT_WORDS and len(word) < 64:
                    known[word] = ids
            found.append(ids)
        return b"".join([np.uint32(self.bos).tobytes(), *found, np.uint32(self.eos).tobytes()])

    def decode(self, ids: bytes) -> str:
        """The text of ids; the space that encoding puts before a text is taken off again."""
        joined = b"".join(map(self.output.__getitem__, memoryview(ids).cast("I")))
        return joined.removeprefix(b" ").decode(errors="replace")


def encode_pieces(df: DataFrame, model_path: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """``df`` with ``ids``, the encoded ``text`` as little-endian unsigned 32-bit integers.

    With ``decoded`` the text that the ids give again follows. Every row stays, repeated ones too;
    null and empty texts have the begin and end ids alone. Columns named ``ids`` or ``decoded`` are
    replaced. ``model_path`` is read by each worker.
    """

    def make():
        model = PieceModel(model_path)

        def compute(texts: list[str | None]) -> list[list]:
            ids = [model.encode(t) for t in texts]
            return [ids, [model.decode(i) for i in ids]] if decoded else [ids]

        return compute

    return with_computed(df, text, "ids binary, decoded string" if decoded else "ids binary", make)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of ids of every document, and digests of its ids and of the text they give again."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return encode_pieces(documents, default_model(), decoded=True).select(
        "doc_id",
        F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
