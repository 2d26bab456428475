"""Hard negatives: rows of another label that score almost as high with an anchor as its positives.

Anchors are compared with all rows in blocks.  The anchors of a block form a
minimum spanning tree.  A row's score with an anchor lies within the tree
edge's length times the row's norm of its score with the parent anchor, so going
down the tree bounds every score, and only rows whose bounds
overlap the scores still wanted are scored exactly.  What is wanted narrows as better rows
are found; the anchors themselves are looked at first, so each task starts with good limits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crawlrank.sources.storage import materialize

#: Positives of an anchor, and negatives for each of them.
POSITIVES, NEGATIVES = 5, 10

#: A negative scores at least and at most this percentage of the positive's score.
LOWEST, HIGHEST = 30, 90

#: Anchors in one tree, rows scored at once, and bytes of anchor vectors that one pass over the rows takes along.
TREE_ANCHORS, ROWS_AT_ONCE, PASS_BYTES = 512, 2048, 32 << 20


@dataclass
class AnchorTree:
    """Anchors in an order in which parents come first; the first one is its own parent."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parent: np.ndarray
    edge: np.ndarray


def spanning_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> AnchorTree:
    n = len(ids)
    squares = (vectors ** 2).sum(axis=1)
    order, parent, edge = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n)
    near, away = np.zeros(n, np.int64), np.full(n, np.inf)
    away[0] = 0.0
    for k in range(n):
        j = order[k] = int(away.argmin())
        parent[k], edge[k] = near[j], np.linalg.norm(vectors[j] - vectors[order[near[j]]])
        away[j] = np.inf
        distance = squares + squares[j] - 2 * vectors @ vectors[j]
        closer = distance < away
        closer[order[:k + 1]] = False
        near[closer], away[closer] = k, distance[closer]
    return AnchorTree(ids[order], labels[order], vectors[order], parent, edge)


def bounded_scores(tree: AnchorTree, rows: np.ndarray, wanted, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per anchor the places and exact scores of rows that may score between ``low`` and ``high``.

    ``wanted(anchor)`` says which rows count at all.
    """
    norms = np.linalg.norm(rows, axis=1)
    middle, spread = np.zeros((len(tree.ids), len(rows))), np.zeros((len(tree.ids), len(rows)))
    for a, (up, edge) in enumerate(zip(tree.parent, tree.edge)):
        if a:
            middle[a] = middle[up]
            # Widened a little, so that rounding can't rule out a row at the very edge.
            spread[a] = (spread[up] + edge * norms) * (1 + 1e-9) + 1e-9
            at = np.flatnonzero(wanted(a) & (middle[a] + spread[a] >= low[a]) & (middle[a] - spread[a] <= high[a]))
            middle[a, at] = rows[at] @ tree.vectors[a]
            spread[a, at] = 0.0
        else:
            middle[a] = rows @ tree.vectors[a]
            at = np.flatnonzero(wanted(a))
        yield a, at, middle[a, at]


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; components beyond ``width`` meet none of the anchors', missing ones are 0."""
    lengths, flat = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(lengths) and (lengths == width).all():
        return flat.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width))
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row[place < width], place[place < width]] = flat[place < width]
    return out


class Wanted:
    """Score windows of the anchors of a tree, and the best scores seen in each."""

    def __init__(self, low: np.ndarray, high: np.ndarray, count: int, same_label: bool):
        self.low, self.high, self.count, self.same_label = low, high, count, same_label
        self.limit = np.full(low.shape, -np.inf)
        self.best = np.full((*low.shape, count), -np.inf)

    def look_at_anchors(self, tree: AnchorTree) -> None:
        """The anchors are rows too: the last of the first ``count`` among them is a limit for all rows."""
        for _ in self.pick(tree, tree.ids, tree.labels, tree.vectors):
            pass
        # They come again with the other rows and must not count twice.
        self.limit = self.best[:, :, 0].copy()
        self.best[:] = -np.inf

    def _least(self) -> np.ndarray:
        return np.maximum(self.low, np.maximum(self.limit, self.best[:, :, 0]))

    def pick(self, tree: AnchorTree, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per anchor the rows that are among the first ``count`` of a window here and may be so among all rows."""
        least = self._least()
        for a, at, scores in bounded_scores(tree, rows, lambda a: ((labels == tree.labels[a]) == self.same_label) & (ids != tree.ids[a]),
                                            least.min(axis=1), self.high.max(axis=1)):
            found = []
            for w in range(self.low.shape[1]):
                fits = np.flatnonzero((scores >= least[a, w]) & (scores <= self.high[a, w]))
                if len(fits):
                    first = fits[np.lexsort((ids[at[fits]], -scores[fits]))[:self.count]]
                    self.best[a, w] = np.sort(np.concatenate([self.best[a, w], scores[first]]))[-self.count:]
                    found.append(first)
            if found:
                first = np.unique(np.concatenate(found))
                yield a, at[first], scores[first]


def _search(rows: DataFrame, trees: list[AnchorTree], low: list[np.ndarray], high: list[np.ndarray], count: int, same_label: bool) -> DataFrame:
    """``anchor_id, id, score``: every row that is among the first ``count`` in a window of an anchor, and some that are not."""
    shared = rows.sparkSession.sparkContext.broadcast((trees, low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, low, high = shared.value
        wanted = [Wanted(a, b, count, same_label) for a, b in zip(low, high)]
        for tree, w in zip(trees, wanted):
            w.look_at_anchors(tree)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids, labels = part.column(0).to_numpy(), part.column(1).to_numpy()
                vectors = _vectors(part.column(2), trees[0].vectors.shape[1])
                for tree, w in zip(trees, wanted):
                    found = [(np.full(len(at), tree.ids[a]), ids[at], scores) for a, at, scores in w.pick(tree, ids, labels, vectors)]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["anchor_id", "id", "score"])

    return rows.mapInArrow(search, "anchor_id long, id long, score double")


def _first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _usable(rows: DataFrame, anchors: Column) -> DataFrame:
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"))


def mine(rows: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         lowest: float = LOWEST, highest: float = HIGHEST) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that ``anchors`` selects.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; scores are inner
    products.  Higher scores come first, of equal ones the smaller id.  An anchor's positives are the first
    other rows of its label; the negatives of each are the first rows of other
    labels that score between ``lowest`` and ``highest`` percent of it.  Rows with a null
    or non-finite value take no part.  Repeated rows count one by one, except
    that one vector stands for all anchors of an id.  Missing components count as 0.
    """
    usable = materialize(_usable(rows, anchors), "embeddings")
    spark = rows.sparkSession
    chosen = usable.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("id", "row.*")
    count, width = chosen.agg(F.count("*"), F.max(F.size("embedding"))).first()
    passes = max(1, -(-count * max(width or 0, 1) * 8 // PASS_BYTES))
    results = []
    for k in range(passes if count else 0):
        # Anchors of one label lie close together, so they are put side by side.
        part = chosen.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == k).orderBy("label", "id").toArrow().combine_chunks()
        ids, labels = part["id"].to_numpy(), part["label"].to_numpy()
        vectors = _vectors(part["embedding"].combine_chunks() if part.num_rows else pa.array([], pa.list_(pa.float64())), width)
        trees = [spanning_tree(ids[i:i + TREE_ANCHORS], labels[i:i + TREE_ANCHORS], vectors[i:i + TREE_ANCHORS])
                 for i in range(0, len(ids), TREE_ANCHORS)]
        if not trees:
            continue
        slim = usable.select("id", "label", "embedding")
        everything = [np.full((len(t.ids), 1), np.inf) for t in trees]
        near = materialize(_first(_search(slim, trees, [-e for e in everything], everything, positives, True), ["anchor_id"], positives)
                           .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), "rank"), "positives")
        low, high = [], []
        found = near.toArrow()
        at = {a: i for i, a in enumerate(np.concatenate([t.ids for t in trees]).tolist())}
        windows = np.full((2, len(at), positives), np.inf)
        windows[1] = -np.inf
        place = np.array([at[a] for a in found["anchor_id"].to_pylist()], np.int64), found["rank"].to_numpy() - 1
        for side, percent in ((0, lowest), (1, highest)):
            # Rounding outwards: the exact comparison follows.
            limit = found["positive_score"].to_numpy() * (percent / 100)
            windows[side][place] = limit + (1 if side else -1) * (np.abs(limit) * 1e-9 + 1e-9)
        for t, end in zip(trees, np.cumsum([len(t.ids) for t in trees])):
            low.append(windows[0, end - len(t.ids):end])
            high.append(windows[1, end - len(t.ids):end])
        others = _search(slim, trees, low, high, negatives, False)
        in_window = (100 * F.col("score") >= lowest * F.col("positive_score")) & (100 * F.col("score") <= highest * F.col("positive_score"))
        pairs = others.join(near.drop("rank"), "anchor_id").where(in_window)
        results.append(materialize(_first(pairs, ["anchor_id", "positive_id", "positive_score"], negatives), "hard-negatives"))
    columns = ["anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")]
    if not results:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double")
    whole = results[0]
    for other in results[1:]:
        whole = whole.unionByName(other)
    return whole.select(*columns)
