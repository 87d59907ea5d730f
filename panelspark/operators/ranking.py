"""Top-k selections with a stable rank column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k (TakeOrderedAndProject), so no full
    sort or shuffle of the input happens; the numbering window then runs over at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_name),
                       *df.columns)


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                max_rank: int, rank_name: str = "rank", buckets: int = 64) -> DataFrame:
    """Rows whose competition rank (1 + rows strictly ahead) within each partition is <= max_rank.

    Two phases, so no single task ever ranks a whole partition: rows are hashed into
    ``buckets`` per partition and ranked within each bucket, keeping those ranked <= max_rank
    (ties included); the survivors, at most about ``buckets * max_rank`` per partition, are
    ranked again. A row's rank within its bucket never exceeds its overall rank, and every row
    ahead of a kept row is itself kept, so the second rank equals the overall rank.
    """
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(buckets))
    local = Window.partitionBy(*partition, "_bucket").orderBy(*order)
    candidates = df.withColumn("_bucket", salt) \
        .withColumn("_local", F.rank().over(local)).where(F.col("_local") <= max_rank) \
        .drop("_bucket", "_local")
    w = Window.partitionBy(*partition).orderBy(*order)
    return candidates.withColumn(rank_name, F.rank().over(w).cast("int")) \
        .where(F.col(rank_name) <= max_rank)
