"""Helpers of several operators: tables on shared storage and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.words import Words, texts
from panelspark.session import work_root

CHUNKS = 32
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # folders of stored() in this process


def shared_folder(spark, what: str) -> str:
    """A new folder name under the session's shared work folder."""
    return f"{work_root(spark)}/panelspark-llm/{what}-{uuid.uuid4().hex}"


def stored(df: DataFrame, what: str) -> DataFrame:
    """``df`` written to shared storage and read back.

    Later steps start from the files: nothing is computed twice, the plan stays short, and a lost
    executor costs only the tasks it was running.
    """
    spark = df.sparkSession
    path = shared_folder(spark, what)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes the files of tables from ``stored``, once all that was made of them is stored too."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def slot_counts(docs: DataFrame, slots_of: Callable[[Words], np.ndarray], slots: int) -> np.ndarray:
    """How often ``slots_of`` gives each of ``slots`` numbers, over the ``text`` of all documents.

    Each task sends its counts as packed chunks, and one table of fixed size reaches the driver,
    however many documents there are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(slots, np.uint32)
        for batch in batches:
            for _, _, words in texts(batch["text"]):
                np.add.at(seen, slots_of(words), np.uint32(1))
        yield pack(dict(enumerate(seen.astype(np.min_scalar_type(seen.max())).reshape(CHUNKS, -1))))

    def pack(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(chunks, pa.int32()), pa.array([c.tobytes() for c in chunks.values()], pa.binary())], ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, packed in zip(batch["chunk"].to_pylist(), batch["counts"]):
                size = len(packed.as_buffer()) * CHUNKS // slots  # a task's counts have 1 to 4 bytes, sums 8
                counts = np.frombuffer(packed.as_buffer(), f"u{size}").astype(np.uint64)
                total[chunk] = total[chunk] + counts if chunk in total else counts
        yield pack(total)

    schema = "chunk int, counts binary"
    summed = docs.select("text").mapInArrow(count, schema).repartition(CHUNKS, "chunk").mapInArrow(add, schema)
    out = np.zeros((CHUNKS, slots // CHUNKS), np.uint64)
    for row in summed.toLocalIterator():
        out[row["chunk"]] = np.frombuffer(row["counts"], np.uint64)
    return out.reshape(-1).astype(np.int64)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id in ``links`` (columns ``a`` and ``b``, same type).

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest neighbour, then its smaller ones. Both keep components intact and end in stars around
    each smallest id, after a number of passes that grows with the logarithm of the longest path.
    Returns ``id`` and ``component_id`` for the ids that have a link to another id.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        last, edges = edges, stored(_star(_star(edges, large=True), large=False), "links")
        discard(last)
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                edges.select("b", "b").distinct())
        before = state


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step on edges with a > b: the result has the same components and a > b again."""
    if large:
        near = edges.union(edges.select("b", "a")).toDF("node", "near")
        least = near.groupBy("node").agg(F.min("near").alias("m")).select(
            "node", F.least("node", "m").alias("m"))
        moved = near.where("near > node").join(least, "node").select(F.col("near").alias("a"), F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "node")
        moved = edges.join(least, edges["a"] == least["node"]).select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()
