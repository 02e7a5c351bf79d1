"""Near-duplicate documents by a chosen-path set similarity join over minwise tokens.

A document's set are the digests of its word shingles. Several independent trees branch the distinct
sets by their minwise tokens: sets that share a chosen token go to the same branch, which happens
with a chance equal to their similarity. Branches are handled in two passes:

1. Every set of a branch is compared with one pivot. That already joins most copies of a group,
   with a number of comparisons that grows with the branch and not with its square.
2. Only branches that still hold several components need more. Where few sets lie outside the
   largest component, these are compared with all others of the branch. A crowd of more is compared
   exhaustively within one task, which gives no more edges than it has sets; only branches too large
   for that are split by further tokens. Each path down a tree has tokens of its own, and every third split is made by two
   tokens side by side, which makes up for the near pairs that a token parts. Sets that never part are compared all the same, so nothing is capped.

Comparisons first count the agreeing one-bit minwise digests, then the full sets decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.arrow import with_computed, words
from blotter.operators.components import component_labels
from blotter.session import new_run_dir, written
from blotter.sources.files import read_table

# A pair at a similarity of 0.8 is parted by the first token of all trees with a chance of 4e-9. As the first
# and every third split after it take two tokens, it is missed with a chance of 1e-5 after three splits, 3e-3 after twelve.
TREES = 12
SPLITS = 12
TOKENS = 48
BITS = 64
# Of 64 bits, 58 agree on average at a similarity of 0.8; at most one such pair in 200,000 has more than 18 that differ.
MOST_DIFFERENT = 18
# Sets outside a branch's largest component that are compared with the whole branch.
FEW = 32
# Sets of a branch that one task compares with one another.
CROWD = 2048
_MIX = np.random.default_rng(7).integers(1, 2**63, (3, BITS), dtype=np.uint64) | np.uint64(1)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct digests of all runs of ``size`` words; of all words as one run if there are fewer."""
    found = words(text)
    digests = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    if not len(digests):
        return digests
    n = max(len(digests) - size + 1, 1)
    mixed = np.zeros(n, np.uint64)
    for j in range(min(size, len(digests))):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX[2, 0] + digests[j : j + n]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX[2, 1]
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def set_prints(texts: list[str | None], size: int) -> list[list]:
    """For each text: size and digest of its set, its first minwise tokens, and one bit of each of them."""
    sets = [shingle_set(t, size) for t in texts]
    full = [s for s in sets if len(s)]
    tokens = np.zeros((BITS, len(full)), np.uint32)
    if full:
        joined, starts = np.concatenate(full), np.concatenate([[0], np.cumsum([len(s) for s in full])[:-1]])
        for k in range(BITS):
            tokens[k] = np.minimum.reduceat(((joined * _MIX[0, k] + _MIX[1, k]) >> np.uint64(32)).astype(np.uint32), starts)
    mixed = tokens * np.uint32(2654435761)
    bits = iter(np.packbits(((mixed >> np.uint32(31)) & 1).astype(bool), 0).T.copy().view("<i8").ravel().tolist())
    first = iter(tokens[:TOKENS].T.copy().view(np.int32))
    return [
        [len(s) for s in sets],
        [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
        [next(first) if len(s) else None for s in sets],
        [next(bits) if len(s) else None for s in sets],
    ]


def ways_of(split: int) -> int:
    """Tokens that a split takes side by side. More would let the rows of sets that hardly part outgrow the table."""
    return 1 if split % 3 else 2


def split_paths() -> list[list[tuple[int, ...]]]:
    """For each split, the numbers of the tokens on every path; path i goes on as i, or as 2i and 2i + 1."""
    rng = np.random.default_rng(11)
    levels = [[(tree,) for tree in range(TREES)]]
    for split in range(SPLITS):
        ways = ways_of(split)
        unused = ((path, np.setdiff1d(np.arange(TOKENS), path)) for path in levels[-1])
        levels.append([(*path, int(token)) for path, left in unused for token in rng.choice(left, ways, replace=False)])
    return levels[1:]


def alike(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MOST_DIFFERENT


def looked_up(rows: DataFrame, table: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``table`` for their ``node``, looked up once for all of a node's rows."""
    others = [c for c in rows.columns if c != "node"]
    held = rows.groupBy("node").agg(F.collect_list(F.struct(*others)).alias("rows"))
    return held.join(table, "node").select(*table.columns, F.inline("rows"))


def full_sets(wanted: DataFrame, nodes: DataFrame, documents: DataFrame, size: int) -> DataFrame:
    """(node, shingles) for the nodes in ``wanted``."""
    wanted = wanted.distinct().join(nodes.select("node", "doc_id"), "node")
    texts = documents.select("doc_id", "text").join(wanted, "doc_id")
    sets = with_computed(texts, "text", "digest binary, shingles array<long>", lambda: lambda texts: _digests_and_sets(texts, size))
    return sets.where("digest = node").dropDuplicates(["node"]).select("node", "shingles")  # an id may have other texts too


def confirmed(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (src, dst) whose full sets reach the similarity, as edges."""
    sets = full_sets(pairs.select(F.col("src").alias("node")).union(pairs.select("dst")), nodes, documents, size)
    held = pairs.join(sets.select(F.col("node").alias("src"), F.col("shingles").alias("a")), "src")
    held = held.join(sets.select(F.col("node").alias("dst"), F.col("shingles").alias("b")), "dst")
    both = F.size(F.array_intersect("a", "b"))
    return held.where(100 * both >= percent * (F.size("a") + F.size("b") - both)).select("src", "dst")


def linked(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links lead to."""
    first = np.arange(len(near))
    while True:
        lower = np.minimum(first, np.where(near, first, len(near)).min(1))
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def crowd_edges(crowds: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges (src, dst) that join all sets of each crowd (branch, node) that links within it lead to."""

    def compare(crowd: pa.Table) -> pa.Table:
        nodes, shingles = crowd["node"].to_pylist(), crowd["shingles"].combine_chunks()
        owners = np.repeat(np.arange(len(nodes)), shingles.value_lengths().to_numpy())
        sizes = np.bincount(owners, minlength=len(nodes))
        _, place, times = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
        often = times[place] > 1  # others are in no intersection
        owners, place = owners[often], np.unique(place[often], return_inverse=True)[1]
        both = np.zeros((len(nodes), len(nodes)), "f4")
        for start in range(0, place.max(initial=-1) + 1, CROWD):
            own = (place >= start) & (place < start + CROWD)
            part = np.zeros((len(nodes), CROWD), "f4")
            part[owners[own], place[own] - start] = 1
            both += part @ part.T
        first = linked(100 * both >= percent * (sizes[:, None] + sizes - both))
        moved = np.flatnonzero(first != np.arange(len(nodes)))
        return pa.table({"src": pa.array([nodes[first[i]] for i in moved], pa.binary()), "dst": pa.array([nodes[i] for i in moved], pa.binary())})

    return looked_up(crowds, sets).select("branch", "node", "shingles").groupBy("branch").applyInArrow(compare, "src binary, dst binary")


def _digests_and_sets(texts: list[str | None], size: int) -> list[list]:
    sets = [shingle_set(t, size) for t in texts]
    return [[xxhash.xxh3_128_digest(s.tobytes()) for s in sets], [s.view(np.int64) for s in sets]]


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents`` (doc_id, text).

    Documents are linked if their sets' similarity reaches ``percent``; ``component_id`` is the
    smallest id that links lead to, and ``kept`` marks that document. Null and empty texts, and
    those of white space only, have no shingle and no link. Rows that repeat an id and a text are all
    marked alike; rows without an id get a component only from others.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "near_duplicates")

    def staged(df: DataFrame, name: str) -> DataFrame:
        return written(df, f"{folder}/{name}")

    added = "n_shingles long, node binary, tokens array<int>, bits long"
    prints = with_computed(documents.select("doc_id", "text"), "text", added, lambda: lambda texts: set_prints(texts, shingle_words)).drop("text")
    prints = staged(prints, "prints")
    nodes = prints.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.any_value("tokens").alias("tokens"), F.any_value("bits").alias("bits"))
    nodes = staged(nodes, "nodes")

    def crowded(rows: DataFrame) -> DataFrame:
        return rows.join(rows.groupBy("branch").count().where("count > 1").select("branch"), "branch")

    branches = nodes.select("node", "bits", F.posexplode(F.slice("tokens", 1, TREES)).alias("path", "token"))
    branches = staged(crowded(branches.select(F.xxhash64("path", "token").alias("branch"), "path", "node", "bits")), "branches_0")

    pivots = branches.groupBy("branch").agg(F.min(F.struct("node", "bits")).alias("pivot"))
    stars = branches.join(pivots, "branch").select(F.col("pivot.node").alias("src"), F.col("pivot.bits").alias("a"), F.col("node").alias("dst"), F.col("bits").alias("b"))
    edges = staged(confirmed(staged(stars.where("src != dst").where(alike("a", "b")).select("src", "dst").distinct(), "stars"), nodes, documents, shingle_words, percent), "edges")
    labels = staged(component_labels(edges), "labels")

    rows = branches.join(labels, "node", "left").select("branch", "path", "node", "bits", F.coalesce("label", "node").alias("label"))
    rest = crowds = None
    for depth, paths in enumerate([*split_paths(), None]):
        counts = rows.groupBy("branch", "label").count().groupBy("branch")
        counts = counts.agg(F.sum("count").alias("size"), (F.sum("count") - F.max("count")).alias("outside"), F.max_by("label", F.struct("count", "label")).alias("largest"))
        mixed = staged(rows.join(counts.where("outside > 0"), "branch"), f"mixed_{depth}")
        last = paths is None
        few = mixed.where((F.col("outside") <= FEW) | (F.lit(last) & (F.col("size") > CROWD)))
        pairs = few.where("label != largest").alias("x").join(few.alias("y"), "branch")
        pairs = pairs.where("x.label != y.label and (y.label = y.largest or x.node < y.node)").where(alike("x.bits", "y.bits"))
        pairs = pairs.select(F.least("x.node", "y.node").alias("src"), F.greatest("x.node", "y.node").alias("dst"))
        rest = pairs if rest is None else rest.union(pairs)
        crowd = mixed.where((F.col("outside") > FEW) & (F.col("size") <= CROWD)).select("branch", "node")
        crowds = crowd if crowds is None else crowds.union(crowd)
        many = mixed.where((F.col("outside") > FEW) & (F.col("size") > CROWD))
        if last or many.isEmpty():
            break
        ways = ways_of(depth)
        deeper = looked_up(many.select("node", "branch", "path", "bits", "label"), nodes.select("node", "tokens"))
        deeper = deeper.withColumn("path", F.explode(F.array(*(F.col("path") * ways + way for way in range(ways))))).withColumn("token", F.get("tokens", F.get(F.lit([p[-1] for p in paths]), "path")))
        rows = staged(crowded(deeper.select(F.xxhash64("branch", "path", "token").alias("branch"), "path", "node", "bits", "label")), f"branches_{depth + 1}")
    more = confirmed(staged(rest.distinct(), "rest"), nodes, documents, shingle_words, percent)
    crowds = staged(crowds, "crowds")
    if not crowds.isEmpty():
        more = more.union(crowd_edges(crowds, full_sets(crowds.select("node"), nodes, documents, shingle_words), percent))
    more = staged(more, "more_edges")
    if not more.isEmpty():
        labels = staged(component_labels(edges.union(more)), "all_labels")

    # The smallest id of each component, then of each distinct set.
    known = nodes.join(labels, "node", "left").select("node", "doc_id", F.coalesce("label", "node").alias("label"))
    smallest = known.groupBy(F.col("label").alias("old")).agg(F.min("doc_id").alias("new"))
    firsts = known.join(smallest, F.col("label") == F.col("old")).select(F.col("node").alias("old"), F.col("new").alias("component_id"))
    found = prints.select("doc_id", "n_shingles", "node").join(firsts, F.col("node") == F.col("old"), "left")
    found = found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of all documents by shingles of four words."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=4)
