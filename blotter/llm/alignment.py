"""How the tokens of two tokenizers line up over a corpus.

Both cut the same bytes, and where both end a token a group ends. Most groups are one token on either
side with the same bytes. An array that maps each id of the first tokenizer to the id of the same bytes
in the second recognises them, and they are counted in a vector as long as the vocabulary. Only the
other pairs of tokens that end together are shuffled to be counted.

No token of either tokenizer goes on from a word into the white space after it, so words are encoded
one by one, and each worker keeps what it has met.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.arrow import with_computed
from blotter.session import new_run_dir, written
from blotter.sources.files import read_table

# White space of the byte-level tokenizer's word rule; parts begin before runs that start with a space or a line's end.
OTHER_WHITE = "\t\x0b\f\r\x85\xa0  -     　"
WHITE = " \n" + OTHER_WHITE
PART = re.compile(f"[{WHITE}]+[^{WHITE}]*(?:[{OTHER_WHITE}][{WHITE}]*[^{WHITE}]*)*")
WORD_RULE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Aligned parts that a worker keeps, and characters of text that it handles at a time.
KEPT_PARTS, AT_ONCE = 400_000, 1 << 21
# Pairs whose counts go to every task; those of rarer ones are joined.
KEPT_PAIRS = 1 << 20


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones as they are, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """Encodes parts of a text with both tokenizers and lines the tokens up."""

    def __init__(self, byte_path: str, piece_path: str):
        import sentencepiece
        import tiktoken

        with open(byte_path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"] for t in content["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.first = tiktoken.Encoding("first", pat_str=WORD_RULE, mergeable_ranks=ranks, special_tokens={})
        self.second = model = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if any(re.search("[^▁]▁|.\n|\n.", p, re.S) for p in pieces):
            raise ValueError("a piece of this model spans a word's end; such models are not supported")
        self.space = pieces.index("▁")
        self.second_bytes = [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        usable = {i for i in range(len(pieces)) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        # Where a character also has a byte's id, the piece is the one that encoding gives.
        by_bytes = {self.second_bytes[i]: i for i in sorted(usable, key=lambda i: not model.is_byte(i))}
        self.size = len(pieces)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        self.same = np.full(len(self.first_bytes), -1, np.int32)
        for token, i in ranks.items():
            self.first_bytes[i] = token
            self.same[i] = by_bytes.get(token, -1)
        self.same_list = self.same.tolist()
        self.known: dict[str, tuple] = {}

    def encode_second(self, parts: list[str]) -> list[list[int]]:
        """The second tokenizer puts a space before a text that is not empty; parts that begin with one leave it to it, others lose it again."""
        found = self.second.encode([p.removeprefix(" ") for p in parts], num_threads=1)
        return [[self.space] if part == " " else ids if part[0] == " " else ids[1:] for part, ids in zip(parts, found)]

    def align(self, part: str, a: list[int], b: list[int]) -> tuple | None:
        """(tokens of each, groups as text, ids of same-bytes pairs, codes of the other linked pairs); None if the bytes differ."""
        if [self.same_list[i] for i in a] == b:
            return len(a), len(b), ";".join([f"{x}|{y}" for x, y in zip(a, b)]), np.array(a, np.int32).tobytes(), b""
        x, y = [self.first_bytes[i] for i in a], [self.second_bytes[i] for i in b]
        if not b"".join(x) == b"".join(y) == part.encode():
            return None
        same, other, groups = [], [], []
        i = j = from_i = from_j = at = end = 0
        while i < len(a):
            at += len(x[i])
            i += 1
            while end < at:
                end += len(y[j])
                j += 1
            if end == at:
                if i - from_i == j - from_j == 1 and self.same_list[a[from_i]] == b[from_j]:
                    same.append(a[from_i])
                else:
                    other.append(a[i - 1] * self.size + b[j - 1])
                groups.append(",".join(map(str, a[from_i:i])) + "|" + ",".join(map(str, b[from_j:j])))
                from_i, from_j = i, j
        return len(a), len(b), ";".join(groups), np.array(same, np.int32).tobytes(), np.array(other, np.int64).tobytes()

    def aligned(self, parts: set[str]) -> dict[str, tuple | None]:
        """The alignment of every part, from those known or made anew."""
        new = [p for p in parts if p not in self.known]
        made = dict(zip(new, map(self.align, new, map(self.first.encode_ordinary, new), self.encode_second(new))))
        found = made | {p: self.known[p] for p in parts if p in self.known}
        if len(self.known) < KEPT_PARTS:
            self.known.update((p, v) for p, v in made.items() if len(p) < 64)
        return found

    def columns(self, texts: list[str | None]) -> list[list]:
        """n_a, n_b, groups, same and other for each text."""
        rows, start = [], 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and size < AT_ONCE:
                size += len(texts[end] or "")
                end += 1
            parts = [PART.findall(" " + t) if t else [] for t in texts[start:end]]
            known = self.aligned(set().union(*parts))
            for own in parts:
                found = [known[p] for p in own]
                if not found or None in found:
                    rows.append((0, 0, None, b"", b""))
                    continue
                n_a, n_b, groups, same, other = zip(*found)
                rows.append((sum(n_a), sum(n_b), ";".join(groups), b"".join(same), b"".join(other)))
            start = end
        n_a, n_b, groups, same, other = zip(*rows) if rows else ((),) * 5
        return [list(n_a), list(n_b), list(groups), [np.frombuffer(s, np.int32) for s in same], [np.frombuffer(o, np.int64) for o in other]]


@functools.cache
def tokenizer_pair(byte_path: str, piece_path: str) -> TokenizerPair:
    """One pair for all tasks of a worker, so that these share the parts it knows."""
    return TokenizerPair(byte_path, piece_path)


def align_tokenizers(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """``documents`` with the tokens of a byte-level and of a piece tokenizer lined up over a space and ``text``.

    n_a and n_b count the tokens. ``groups`` lists them as ``a1,a2|b1;a3|b2``. ``same`` has the first
    tokenizer's ids of the groups that are one token of the same bytes on either side, and ``other``
    a code for each other pair of tokens that end together: the first id times the second vocabulary's
    size, plus the second id. Null and empty texts, and those that the second tokenizer does not give
    back as they were, have no tokens and no groups. Columns of these names are replaced.
    """
    added = "n_a long, n_b long, groups string, same array<int>, other array<long>"
    return with_computed(documents, "text", added, lambda: tokenizer_pair(byte_path, piece_path).columns)


def pair_counts(links: DataFrame, same: np.ndarray, size: int) -> DataFrame:
    """(code, plain, n): how often each pair is linked; ``plain`` pairs have the same bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(same), np.int64)
        for batch in batches:
            totals += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(same))
            codes, n = np.unique(batch.column(1).flatten().to_numpy(), return_counts=True)
            yield rows(codes, False, n)
        ids = np.flatnonzero(totals)
        yield rows(ids * size + same[ids], True, totals[ids])

    def rows(codes: np.ndarray, plain: bool, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(codes), pa.array(np.full(len(codes), plain)), pa.array(n)], names=["code", "plain", "n"])

    found = links.select("same", "other").mapInArrow(count, "code long, plain boolean, n long")
    return found.groupBy("code", "plain").agg(F.sum("n").alias("n"))


def frequent(counts: DataFrame, most: int) -> int:
    """The least count, a power of two, that at most ``most`` pairs reach."""
    by_power = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()  # at most 63 rows
    total, least = 0, 62
    for row in by_power:
        total += row["count"]
        if total > most:
            break
        least = row.power
    return 1 << least


def link_totals(links: DataFrame, counts: DataFrame, same: np.ndarray, size: int, kept_pairs: int) -> DataFrame:
    """(row, n_best, count_sum): for each row's links, how many have their second id's highest count, and the sum of their counts."""
    others = counts.where("not plain")
    least = frequent(others, kept_pairs)
    second = F.col("code") % size
    best = np.zeros(size, np.int64)
    highest = counts.groupBy(second.alias("id")).agg(F.max("n").alias("best"))
    for row in highest.collect():  # no longer than the second vocabulary
        best[row.id] = row.best
    plain = np.zeros(len(same), np.int64)
    for row in counts.where("plain").select((F.col("code") / size).cast("long").alias("id"), "n").collect():  # no longer than the first
        plain[row.id] = row.n
    table = others.where(F.col("n") >= least).select("code", "n").orderBy("code").toArrow()  # at most ``kept_pairs``
    sent = links.sparkSession.sparkContext.broadcast((table["code"].to_numpy(), table["n"].to_numpy(), plain, best))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts, plain, best = sent.value
        plain_best = plain == best[same]

        def summed(values: np.ndarray, column: pa.ListArray) -> np.ndarray:
            edges = column.offsets.to_numpy() - column.offsets[0].as_py()
            return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[edges])

        for batch in batches:
            ids, pairs = batch.column(1).flatten().to_numpy(), batch.column(2).flatten().to_numpy()
            at = np.searchsorted(codes, pairs)
            known = np.append(codes, -1)[at] == pairs
            n = np.where(known, np.append(counts, 0)[at], 0)
            top = known & (n == best[pairs % size])
            n_best = summed(plain_best[ids], batch.column(1)) + summed(top, batch.column(2))
            sums = summed(plain[ids], batch.column(1)) + summed(n, batch.column(2))
            rare = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(summed(~known, batch.column(2)))), pa.int32()), pa.array(pairs[~known]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_best), pa.array(sums), rare], names=["row", "n_best", "count_sum", "rare"])

    found = links.select("row", "same", "other").mapInArrow(total, "row long, n_best long, count_sum long, rare array<long>")
    if others.where(F.col("n") < least).isEmpty():
        return found.drop("rare")
    found = written(found, f"{new_run_dir(links.sparkSession, 'link_totals')}/found")
    rare = found.select("row", F.explode("rare").alias("code")).join(others.where(F.col("n") < least), "code")
    rare = rare.join(F.broadcast(highest), second == F.col("id"))
    rare = rare.groupBy("row").agg(F.count_if(F.col("n") == F.col("best")).alias("more_best"), F.sum("n").alias("more"))
    added = [(F.col(c) + F.coalesce(more, F.lit(0))).alias(c) for c, more in (("n_best", "more_best"), ("count_sum", "more"))]
    return found.join(rare, "row", "left").select("row", *added)


def linked_documents(documents: DataFrame, byte_path: str, piece_path: str, kept_pairs: int = KEPT_PAIRS) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row of ``documents`` (doc_id, text).

    A pair of ids counts as often as its tokens end together in all documents. n_best counts a row's
    links whose pair has the highest count of its second id, and count_sum adds up the counts of all.
    Rows without tokens have zeros and an empty digest; repeated rows stay, and count.
    """
    folder = new_run_dir(documents.sparkSession, "alignment")
    aligned = align_tokenizers(documents.select("doc_id", "text"), byte_path, piece_path)
    digest = F.coalesce(F.sha2(F.col("groups").cast("binary"), 256), F.lit("")).alias("groups_sha256")
    n = (F.size("same") + F.size("other")).cast("long")
    links = aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", n.alias("n_groups"), n.alias("n_links"), digest, "same", "other")
    links = written(links, f"{folder}/links")
    pair = tokenizer_pair(byte_path, piece_path)
    counts = written(pair_counts(links, pair.same, pair.size), f"{folder}/counts")
    totals = link_totals(links, counts, pair.same, pair.size, kept_pairs)
    return links.join(totals, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of the byte-level and the piece vocabulary line up in every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    documents = read_table(spark, sf_dir, "documents")
    return linked_documents(documents, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
