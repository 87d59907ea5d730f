"""Pivots and rollups expressed as conditional aggregates.

``DataFrame.pivot`` plans two aggregations when given values; one ``groupBy().agg()`` with an
aggregate per listed value needs one, with map-side partial aggregation before the shuffle.
Values are a required argument, so no discovery job ever runs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AGGREGATES = {"sum": F.sum, "max": F.max, "min": F.min}


def pivot_columns(category: str, mapping: Mapping[str, str], measure: str, agg: str) -> list[Column]:
    """One aggregate per listed category value, named by ``mapping[value]``.

    Category values are compared exactly (case-sensitive); a cell with no input is NULL.
    """
    fn = AGGREGATES[agg]
    return [fn(F.when(F.col(category) == F.lit(value), F.col(measure))).alias(name)
            for value, name in mapping.items()]


def widen(df: DataFrame, keys: Sequence[str], category: str, mapping: Mapping[str, str],
          measure: str, agg: str = "sum", extra: Sequence[Column] = ()) -> DataFrame:
    """Long to wide: one row per key group with a column per listed category value.

    Groups holding only unlisted categories still give a row (all pivot cells NULL); filter
    before calling to drop them. ``extra`` aggregates are computed in the same pass.
    """
    return df.groupBy(*keys).agg(*pivot_columns(category, mapping, measure, agg), *extra)


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Mapping[str, str],
                    name_col: str, value_col: str) -> DataFrame:
    """Wide to long: one row per input row and listed column, labelled by ``columns[col]``."""
    return df.unpivot(list(ids), list(columns), name_col, value_col) \
        .withColumn(name_col, F.coalesce(*[F.when(F.col(name_col) == c, F.lit(label))
                                           for c, label in columns.items()]))
