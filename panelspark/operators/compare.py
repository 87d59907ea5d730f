"""Group comparisons with the sample-size imbalance rule used in written answers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def flag_imbalance(groups: DataFrame, counts: Sequence[str], ratio: float = 3.0,
                   name: str = "imbalanced") -> DataFrame:
    """Add one flag, equal on every row: true when for any of ``counts`` the largest group value
    is at least ``ratio`` times the smallest.

    ``groups`` is already aggregated to one row per group (a handful of rows), so the
    unpartitioned window here holds only those rows.
    """
    whole = Window.partitionBy()
    cond = F.lit(False)
    for c in counts:
        cond = cond | (F.max(c).over(whole) >= F.lit(ratio) * F.min(c).over(whole))
    return groups.withColumn(name, cond)
