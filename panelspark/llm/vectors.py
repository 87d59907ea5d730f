"""Near-duplicate vectors: an exact join by cosine through low-dimensional blocks.

Unit vectors with cosine c are at squared distance 2 - 2c. After a random rotation the dimensions
are cut into blocks of four; if the whole distance is within the limit, some block's distance is
within its share of it. So each block is joined by range: a vector is stored in its cell of a grid
and looks into the neighbouring cells that its share of the distance reaches. Whatever meets in a
cell is compared in full, and a pair counts once, by the first block that qualifies. A cell gives the number
of links of its vectors and just enough links to connect them, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.shared import connected_components, stored
from panelspark.llm.words import mix

BLOCK = 4
CELL = 3.0  # width of a cell, in search radii
PAIRS = 1 << 20  # pairs compared at once
CROWDED = 5000  # vectors of a cell that one task compares with others at a time


@lru_cache
def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _unit(binary: pa.Array, size: int) -> np.ndarray:
    vectors = np.frombuffer(b"".join(binary.to_pylist()), np.float64).reshape(-1, size)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cells(cosine: float):
    """For each vector and block: its own cell (stored), and others in reach (asking)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                for low in range(0, len(rows), 1000):
                    yield from _cells_of(rows.slice(low, 1000), int(size), cosine)
    return run


def _cells_of(rows: pa.RecordBatch, size: int, cosine: float) -> Iterator[pa.RecordBatch]:
    turned = _unit(rows["vector"], size) @ rotation(size)
    label = mix(rows["label"].to_numpy().astype(np.int64).view(np.uint64) ^ np.uint64(size << 40))
    for block, start in enumerate(range(0, size, BLOCK)):
        part = turned[:, start:start + BLOCK]
        reach = np.sqrt((2 - 2 * cosine) * part.shape[1] / size + 1e-9)
        at = part / (CELL * reach)
        home, inside = np.floor(at).astype(np.int64), at - np.floor(at)
        for step in product((0, -1, 1), repeat=part.shape[1]):
            if step < (0,) * len(step):  # the other vector looks this way
                continue
            gap = np.where(np.array(step) < 0, inside, np.where(np.array(step) > 0, 1 - inside, 0))
            near = np.flatnonzero(np.square(gap).sum(1) <= CELL ** -2)
            cell = mix(label + np.uint64(block + 1))
            for axis in (home + np.array(step)).T:
                cell = mix(cell ^ axis.view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell.view(np.int64)[near]), pa.array(np.full(len(near), any(step))), pa.array(np.full(len(near), block, np.int32)),
                 rows["id"].take(pa.array(near)), rows["n"].take(pa.array(near)), rows["size"].take(pa.array(near)), rows["vector"].take(pa.array(near))],
                ["cell", "asks", "block", "id", "n", "size", "vector"])


def _close(x: np.ndarray, y: np.ndarray, cosine: float, block: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of x and y that reach the cosine and qualify by this block first, in order of x."""
    size = x.shape[1]
    starts = np.arange(0, size, BLOCK)
    share = (2 - 2 * cosine) * np.diff(np.append(starts, size)) / size + 1e-9
    step = max(1, PAIRS // len(y))
    for low in range(0, len(x), step):
        rows, others = np.nonzero(x[low:low + step] @ y.T >= cosine)
        for at in range(0, len(rows), PAIRS >> 4):
            a, b = rows[at:at + (PAIRS >> 4)] + low, others[at:at + (PAIRS >> 4)]
            away = np.square((x[a] - y[b]) @ rotation(size))
            first = np.argmax(np.add.reduceat(away, starts, axis=1) <= share, axis=1) == block
            yield a[first], b[first]


class _Cell:
    """Vectors stored in one part of a cell, and which of them are known to be connected."""

    def __init__(self, size: int):
        self.ids, self.times, self.group = (np.empty(0, np.int64) for _ in range(3))
        self.vectors = np.empty((0, size))

    def meet(self, ids: np.ndarray, times: np.ndarray, x: np.ndarray, block: int, cosine: float, stay: bool) -> np.ndarray:
        """Compares vectors with those stored, which they join if they ``stay``.

        Gives rows (a, b, n): a has n more links; if b is another id, both are in one component.
        """
        base = len(self.ids)
        if stay:
            self.ids, self.times = np.append(self.ids, ids), np.append(self.times, times)
            self.vectors = np.concatenate([self.vectors, x])
            self.group = np.append(self.group, np.arange(base, len(self.ids)))
        if not len(self.ids):
            return np.empty((3, 0), np.int64)
        mine, theirs = np.zeros(len(ids), np.int64), np.zeros(len(self.ids), np.int64)
        joined = [np.empty((2, 0), np.int64)]
        for a, b in _close(x, self.vectors, cosine, block):
            keep = ids[a] != self.ids[b]
            if stay:  # each pair once
                keep &= b < base + a
            a, b = a[keep], b[keep]
            np.add.at(mine, a, self.times[b])
            np.add.at(theirs, b, times[a])
            for same in np.split(np.arange(len(a)), np.flatnonzero(np.diff(a)) + 1) if len(a) else []:
                one = a[same[0]]
                groups = np.unique(self.group[b[same]])
                joined.append(np.stack([np.full(len(groups), ids[one]), self.ids[groups]]))
                if stay:
                    groups = np.append(groups, self.group[base + one])
                if len(groups) > 1:
                    self.group[np.isin(self.group, groups)] = groups[0]
        edges = np.concatenate(joined, axis=1)
        edges = edges[:, edges[0] != edges[1]]
        counts = np.concatenate([np.stack([ids, ids, mine]), np.stack([self.ids, self.ids, theirs])], axis=1)
        return np.concatenate([counts[:, counts[2] > 0], np.vstack([edges, np.zeros(edges.shape[1], np.int64)])], axis=1)


def _compare(cosine: float):
    """Link counts and joining links of each cell, from rows sorted by cell and part, stored first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, stored_here = None, None
        for batch in batches:
            cell, part, asks, size = (batch[c].to_numpy(zero_copy_only=False) for c in ("cell", "part", "asks", "size"))
            cuts = np.flatnonzero((np.diff(cell) != 0) | (np.diff(part) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            found = [np.empty((3, 0), np.int64)]
            for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(cell)]):
                if low == high:
                    continue
                if (cell[low], part[low]) != held:
                    held, stored_here = (cell[low], part[low]), _Cell(int(size[low]))
                if asks[low] and not len(stored_here.ids):
                    continue
                rows = batch.slice(low, high - low)
                found.append(stored_here.meet(rows["id"].to_numpy(), rows["n"].to_numpy(), _unit(rows["vector"], int(size[low])),
                                              rows["block"][0].as_py(), cosine, not asks[low]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], ["a", "b", "n"])
    return run


def near_duplicate_vectors(table: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Links of every row of ``table`` (vec_id, embedding, label; other columns are ignored).

    Vectors of equal, non-NULL label are linked when their cosine is at least ``cosine``. Those that
    are NULL, empty, zero, or hold NULL or non-finite components link with nothing, as do vectors of
    other lengths and rows without vec_id. Equal vectors are joined as one and counted each. Returns
    vec_id, n_links, component_id (the smallest vec_id reachable) and kept (it is that one).
    """
    values = F.col("embedding").cast("array<double>")
    good = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall(
        values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(values, lambda v: v != 0)
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), values.alias("v"),
                        F.coalesce(good, F.lit(False)).alias("good"))
    distinct = stored(rows.where("good").groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n")), "vectors")

    def pack(column: pa.Array) -> pa.Array:
        return pa.array([x.values.to_numpy().tobytes() for x in column], pa.binary())

    packed = distinct.select("id", "n", "label", F.size("v").alias("size"), F.arrow_udf(pack, "binary")("v").alias("vector"))
    cells = packed.repartition("id").mapInArrow(_cells(cosine), "cell long, asks boolean, block int, id long, n long, size int, vector binary")
    # A crowded cell is divided: each part stores some of its vectors, and all that ask visit every part.
    crowded = stored(packed.repartition("id").mapInArrow(_cells(cosine), cells.schema).where("not asks").groupBy("cell").count()
                     .where(F.col("count") > CROWDED).select("cell", F.ceil(F.col("count") / CROWDED).cast("int").alias("parts")), "crowded-cells")
    cells = cells.join(crowded, "cell", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    # Stored vectors of one part must also meet those of the others: they ask there.
    cells = cells.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .withColumn("asks", F.col("asks") | (F.col("part") > own)).where(F.col("asks") | (F.col("part") == own))
    links = stored(cells.select("cell", "part", "asks", "block", "id", "n", "size", "vector").repartition("cell", "part")
                   .sortWithinPartitions("cell", "part", "asks").mapInArrow(_compare(cosine), "a long, b long, n long"), "vector-links")

    counts = links.where("n > 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    groups = distinct.join(counts, "id", "left").join(connected_components(links.select("a", "b")), "id", "left").select(
        F.col("label").alias("_label"), F.col("v").alias("_v"), (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    joined = rows.join(groups, F.col("good") & (F.col("label") == F.col("_label")) & (F.col("v") == F.col("_v")), "left")
    least = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), least.alias("component_id"),
                         F.coalesce(F.col("vec_id") == least, F.lit(True)).alias("kept"))
