"""Grain-safe joins onto a spine, and grain checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spine_join(spine: DataFrame, inputs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Left-join each input onto the spine by ``keys``; every input must be unique on ``keys``.

    Rows never multiply because each input is already at the key grain (aggregated by ``keys``).
    The inputs come out of an aggregation hash-partitioned on the keys, so the joins reuse that
    partitioning; AQE turns a join into a broadcast only when runtime sizes are small.
    """
    out = spine
    for frame in inputs:
        out = out.join(frame, list(keys), "left")
    return out


def grain_violations(df: DataFrame, keys: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Keys holding more than one row, with their row count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))
