"""Hard negatives: rows of other labels that score almost as high against an anchor as its positives.

Scores are inner products. One more component gives all vectors the same norm, so that a range of
scores becomes a ring of distances around the anchor, and a tree for metric spaces can search it:

1. A sample yields a multiway tree. Each node has some split points; a row goes to the nearest, down
   to a leaf. Over all rows, every split point notes the least and largest distance to each sibling's
   subtree.
2. An anchor's ring rules out every subtree whose distances from some split point can't meet it. The
   sample shows how high the wanted scores are at least, which narrows the ring.
3. Rows are dealt by leaf, large leaves in several parts, and the anchors that may find something in a
   part follow its rows. There all scores are computed exactly.

The search runs twice: for the best rows of the anchor's label, then below each of these for others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.shared import stored

SAMPLE = 8192  # rows the tree is built on
BRANCHES = 16  # split points of a node
PART = 4096  # rows of a leaf that are compared in one piece
ANCHOR = "id long, label long, v array<double>, high array<double>, low array<double>"


def _matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of lists of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class SplitTree:
    """A node of the tree: split points, and below each a further node or the number of a leaf."""

    def __init__(self, points: np.ndarray, rows: float, leaves: list[int], rng: np.random.Generator):
        """``points`` stand for ``rows`` rows; new leaves are appended to ``leaves``."""
        # Far apart: each split point is the candidate furthest from those chosen so far.
        candidates = points[rng.permutation(len(points))[:4 * BRANCHES]]
        chosen, away = [0], np.linalg.norm(candidates - candidates[0], axis=1)
        while len(chosen) < BRANCHES and away.max() > 0:
            chosen.append(int(away.argmax()))
            away = np.minimum(away, np.linalg.norm(candidates - candidates[chosen[-1]], axis=1))
        self.splits = candidates[chosen]
        self.near, self.far = np.full((2, len(chosen), len(chosen)), np.inf)
        self.far = -self.far
        own = self.distances(points).argmin(1)
        self.below: list[SplitTree | int] = []
        for child in range(len(chosen)):
            inside = points[own == child]
            share = rows * len(inside) / len(points)
            if share > PART and len(inside) >= 4 * BRANCHES and len(inside) < len(points) and len(np.unique(inside, axis=0)) > 1:
                self.below.append(SplitTree(inside, share, leaves, rng))
            else:
                self.below.append(len(leaves))
                leaves.append(0)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Of each point to each split point."""
        square = np.square(points).sum(1)[:, None] + np.square(self.splits).sum(1) - 2 * points @ self.splits.T
        return np.sqrt(np.maximum(square, 0))

    def nodes(self) -> list[SplitTree]:
        return [self, *[node for child in self.below if isinstance(child, SplitTree) for node in child.nodes()]]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point."""
        out, own = np.zeros(len(points), np.int64), self.distances(points).argmin(1)
        for child, below in enumerate(self.below):
            at = np.flatnonzero(own == child)
            if len(at):
                out[at] = below.leaf_of(points[at]) if isinstance(below, SplitTree) else below
        return out

    def measure(self, points: np.ndarray, slack: float, sizes: np.ndarray) -> None:
        """Widens the distance ranges to hold ``points``, and counts them in ``sizes`` by leaf.

        A point between two subtrees counts in both: ``leaf_of`` may round it into either.
        """
        away = self.distances(points)
        least = away.min(1) + slack
        for child, below in enumerate(self.below):
            at = np.flatnonzero(away[:, child] <= least)
            if not len(at):
                continue
            self.near[:, child] = np.minimum(self.near[:, child], away[at].min(0) - slack)
            self.far[:, child] = np.maximum(self.far[:, child], away[at].max(0) + slack)
            if isinstance(below, SplitTree):
                below.measure(points[at], slack, sizes)
            else:
                sizes[below] += len(at)

    def in_reach(self, points: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves that may hold rows between ``inner`` and ``outer`` of a point, and the points concerned."""
        away = self.distances(points)[:, :, None]
        least = np.maximum(away - self.far, self.near - away).max(1)
        most = (away + self.far).min(1)
        for child, below in enumerate(self.below):
            at = np.flatnonzero((least[:, child] <= outer) & (most[:, child] >= inner))
            if len(at) and isinstance(below, SplitTree):
                yield from ((leaf, at[inside]) for leaf, inside in below.in_reach(points[at], inner[at], outer[at]))
            elif len(at):
                yield below, at


class Index:
    """The tree with the sample it was built on, the largest norm, and how many parts each leaf has."""

    def __init__(self, rows: DataFrame, n_rows: int, norm2: float):
        """``rows`` (id, label, v) are all rows, each with a vector of the same length."""
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow().combine_chunks()
        self.norm2 = norm2
        self.ids, self.labels = sample["id"].to_numpy(), sample["label"].to_numpy()
        self.vectors = _matrix(pa.concat_arrays(sample["v"].chunks))
        leaves: list[int] = []
        self.tree = SplitTree(self.lifted(self.vectors), n_rows, leaves, np.random.default_rng(SAMPLE))
        self.parts = np.ones(len(leaves), np.int64)
        self._measure(rows)

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """``vectors`` with the component that gives them the largest norm."""
        return np.column_stack([vectors, np.sqrt(np.maximum(self.norm2 - np.square(vectors).sum(1), 0))])

    def _measure(self, rows: DataFrame) -> None:
        """Distance ranges of all subtrees and sizes of all leaves, over all rows."""
        tree, lifted, size = self.tree, self.lifted, len(self.parts)
        slack = 1e-6 * (1 + np.sqrt(self.norm2))  # more than the rounding errors of a distance

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count = np.zeros(size, np.int64)
            for batch in batches:
                if len(batch):
                    tree.measure(lifted(_matrix(batch["v"])), slack, count)
            near, far = (np.concatenate([getattr(node, side).ravel() for node in tree.nodes()]) for side in ("near", "far"))
            what = np.concatenate([np.arange(len(near)), -1 - np.arange(size)])
            none = np.zeros(size)
            yield pa.RecordBatch.from_arrays([pa.array(what), pa.array(np.append(near, none)), pa.array(np.append(far, none)),
                                              pa.array(np.append(np.zeros(len(near), np.int64), count))], ["what", "near", "far", "n"])

        found = rows.select("v").mapInArrow(run, "what long, near double, far double, n long").groupBy("what") \
            .agg(F.min("near").alias("near"), F.max("far").alias("far"), F.sum("n").alias("n")).toPandas().sort_values("what")
        counts = found[found["what"] < 0]["n"].to_numpy()[::-1]
        self.parts = np.maximum(-(-counts // PART), 1)
        ranges, at = found[found["what"] >= 0], 0
        for node in tree.nodes():
            shape, upto = node.near.shape, at + node.near.size
            node.near = ranges["near"].to_numpy()[at:upto].reshape(shape)
            node.far = ranges["far"].to_numpy()[at:upto].reshape(shape)
            at = upto

    def known(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, high: np.ndarray, same: bool, n: int) -> np.ndarray:
        """The n-th best score of the sample up to ``high``, for each anchor; -inf if there are fewer."""
        scores = vectors @ self.vectors.T
        fits = (self.labels == labels[:, None]) == same
        scores[~fits | (self.ids == ids[:, None]) | (scores > high[:, None])] = -np.inf
        return np.partition(scores, -n, axis=1)[:, -n] if scores.shape[1] >= n else np.full(len(ids), -np.inf)


def _dealt(index):
    """Each row with its leaf and part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            leaf = index.value.tree.leaf_of(index.value.lifted(_matrix(batch["v"])))
            part = batch["h"].to_numpy() % index.value.parts[leaf]
            none = pa.array([None] * len(batch), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(part), pa.array(np.zeros(len(batch), bool)),
                                              batch["id"], batch["label"], batch["v"], none, none],
                                             ["leaf", "part", "asks", "id", "label", "v", "high", "low"])
    return run


def _visits(index, same: bool, n: int):
    """Each anchor at every part of the leaves in its reach."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 256):
                batch = whole.slice(start, 256)
                yield from visit(batch, index.value)

    def visit(batch: pa.RecordBatch, known: Index) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = batch["id"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["v"])
        lengths = np.diff(batch["high"].offsets.to_numpy())
        owner = np.repeat(np.arange(len(batch)), lengths)
        high, low = (batch[side].flatten().to_numpy(zero_copy_only=False) for side in ("high", "low"))
        low = np.maximum(low, 100 * known.known(ids[owner], labels[owner], vectors[owner], high, same, n))
        most, least = np.full(len(batch), -np.inf), np.full(len(batch), np.inf)
        np.maximum.at(most, owner, high)
        np.minimum.at(least, owner, low / 100)
        base = np.square(vectors).sum(1) + known.norm2
        inner, outer = (np.sqrt(np.maximum(base - 2 * score, 0)) for score in (most, least))
        lows = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), pa.array(low))
        points = np.column_stack([vectors, np.zeros(len(vectors))])
        for leaf, at in known.tree.in_reach(points, inner, outer):
            parts, rows = int(known.parts[leaf]), pa.array(at)
            for part in range(parts):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), leaf)), pa.array(np.full(len(at), part)), pa.array(np.ones(len(at), bool)),
                     *[batch[c].take(rows) for c in ("id", "label", "v", "high")], lows.take(rows)],
                    ["leaf", "part", "asks", "id", "label", "v", "high", "low"])
    return run


def _best(same: bool, n: int):
    """The best ``n`` rows of each part for every goal of its anchors, from rows sorted by part, rows first."""
    def compare(anchors: pa.RecordBatch, ids, labels, vectors) -> Iterator[pa.RecordBatch]:
        scores = _matrix(anchors["v"]) @ vectors.T
        own, name = anchors["label"].to_numpy()[:, None], anchors["id"].to_numpy()
        fits = ((labels == own) == same) & (ids != name[:, None])
        high, low = (anchors[side].to_pylist() for side in ("high", "low"))
        for goal in range(max(map(len, high))):
            most, least = (np.array([x[goal] if goal < len(x) else none for x in side])[:, None]
                           for side, none in ((high, -np.inf), (low, np.inf)))
            who, which = np.nonzero(fits & (scores <= most) & (100 * scores >= least))
            order = np.lexsort((ids[which], -scores[who, which], who))
            who, which = who[order], which[order]
            rank = np.arange(len(who)) - np.searchsorted(who, who)
            who, which = who[rank < n], which[rank < n]
            yield pa.RecordBatch.from_arrays([pa.array(name[who]), pa.array(np.full(len(who), goal, np.int32)), pa.array(ids[which]),
                                              pa.array(scores[who, which])], ["anchor", "goal", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = None, []
        for batch in batches:
            leaf, part, asks = (batch[c].to_numpy(zero_copy_only=False) for c in ("leaf", "part", "asks"))
            cuts = np.flatnonzero((np.diff(leaf) != 0) | (np.diff(part) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(leaf)]):
                if low == high:
                    continue
                if held != (leaf[low], part[low]):
                    held, rows = (leaf[low], part[low]), []
                piece = batch.slice(low, high - low)
                if not asks[low]:
                    rows.append((piece["id"].to_numpy(), piece["label"].to_numpy(), _matrix(piece["v"])))
                elif rows:
                    rows = [tuple(np.concatenate(column) for column in zip(*rows))]
                    for start in range(0, len(piece), 256):
                        yield from compare(piece.slice(start, 256), *rows[0])
    return run


def _search(rows: DataFrame, anchors: DataFrame, index, same: bool, n: int) -> DataFrame:
    """For each anchor and goal, the best ``n`` of ``rows`` between its ``low`` (in hundredths) and ``high``."""
    schema = f"leaf long, part long, asks boolean, {ANCHOR}"
    dealt = rows.withColumn("h", F.shiftrightunsigned(F.xxhash64("id"), 1)).mapInArrow(_dealt(index), schema)
    visits = anchors.select("id", "label", "v", "high", "low").mapInArrow(_visits(index, same, n), schema)
    found = dealt.union(visits).repartition("leaf", "part").sortWithinPartitions("leaf", "part", "asks") \
        .mapInArrow(_best(same, n), "anchor long, goal int, id long, score double")
    place = F.row_number().over(Window.partitionBy("anchor", "goal").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= n)


def hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Hard negatives among ``table`` (vec_id, label, embedding; other columns are only for ``is_anchor``).

    The score of a row is its inner product with the anchor; equal scores are ordered by vec_id. An
    anchor's positives are its best other rows of the same label. Its negatives for each positive are
    the best rows of other labels that score at least ``percent`` % of the positive and no more than it.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score; a
    positive without negatives gives no row. Results are exact: the tree only leaves out rows that
    can't be among them.

    Rows take no part if vec_id, label or embedding is NULL, or a component is NULL or not finite.
    Shorter vectors count as if they ended in zeros. Of rows with one vec_id only the least (by
    label, then vector) counts, and is an anchor if any of them is. An empty table gives an empty result.
    """
    values = F.col("embedding").cast("array<double>")
    good = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), values.alias("v"),
                        F.coalesce(is_anchor, F.lit(False)).alias("anchor"), good.alias("good")) \
        .where("id is not null and label is not null and good").groupBy("id") \
        .agg(F.min(F.struct("label", "v")).alias("row"), F.max("anchor").alias("anchor")).select("id", "row.*", "anchor")
    rows = stored(rows, "labelled-vectors")
    norm2 = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    n_rows, length, largest = rows.agg(F.count(F.lit(1)), F.max(F.size("v")), F.max(norm2)).first()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"
    if not n_rows:
        return table.sparkSession.createDataFrame([], result)
    rows = rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(length) - F.size("v"))))
    anchors, rows = rows.where("anchor").select("id", "label", "v"), rows.select("id", "label", "v")
    index = table.sparkSession.sparkContext.broadcast(Index(rows, n_rows, largest))

    everything = anchors.withColumns({"high": F.array(F.lit(float("inf"))), "low": F.array(F.lit(float("-inf")))})
    best = stored(_search(rows, everything, index, True, positives).select("anchor", "rank", "id", "score"), "positives")
    goals = best.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("goals"))
    below = anchors.join(goals, "id").select("id", "label", "v", F.col("goals.score").alias("high"),
                                             F.transform("goals.score", lambda score: percent * score).alias("low"))
    found = _search(rows, below, index, False, negatives).select(
        F.col("anchor").alias("anchor_id"), (F.col("goal") + 1).alias("goal"), "rank", F.col("id").alias("negative_id"),
        F.col("score").alias("negative_score"))
    reached = best.select(F.col("anchor").alias("anchor_id"), F.col("rank").alias("goal"), F.col("id").alias("positive_id"),
                          F.col("score").alias("positive_score"))
    return found.join(reached, ["anchor_id", "goal"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
