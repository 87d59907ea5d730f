"""Idempotent micro-batch sinks: keyed upserts into month-partitioned Parquet tables.

A micro-batch may run twice after a failure (Structured Streaming replays the last batch from
its checkpoint), so every sink here is idempotent for a given batch: an upsert writes the same
rows again, and an append writes into a folder named by the batch id, replacing it on replay.

An upsert touches only the month partitions of the batch's keys: the affected partitions are
read with partition pruning, merged with the batch's rows in a staging folder of the batch, and
swapped in by dynamic partition overwrite. Unaffected months are never read or rewritten. If a run
stops while months are being swapped, the replayed batch publishes its finished staging again, as
the table itself may then lack rows. Staging folders must therefore belong to one checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` with ``schema``'s columns, or no rows if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def match_keys(df: DataFrame, keys: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
    """Semi or anti join on ``columns`` where NULL keys match each other (an area may be NULL)."""
    k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in columns]).distinct()
    cond = [df[c].eqNullSafe(k[f"_k_{c}"]) for c in columns]
    return df.join(k, cond, how)


def of_months(df: DataFrame, keys: DataFrame, months: Sequence[str] = ("year", "month")) -> DataFrame:
    """The rows of ``df`` in the months of ``keys``.

    Months are few however many rows there are, so they go to every task and ``df`` stays where it is.
    """
    return df.join(F.broadcast(keys.select(*months).distinct()), list(months), "left_semi")


def staged(df: DataFrame, path: str, session: SparkSession | None = None) -> DataFrame:
    """``df`` written to ``path`` and read back; a finished earlier write to ``path`` is kept.

    ``session`` reads it instead of ``df``'s own.
    """
    spark = session or df.sparkSession
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    files = marker.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(marker):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_months(df: DataFrame, path: str, partitions: Sequence[str]) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows of.

    Rows are gathered by partition, so small months get one file; large ones are divided among tasks.
    """
    df.hint("rebalance", *[F.col(c) for c in partitions]).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def upsert_partitions(spark: SparkSession, path: str, fresh: DataFrame, keys: Sequence[str],
                      partitions: Sequence[str], staging: str) -> None:
    """Replace the rows of ``fresh``'s keys in the month-partitioned table at ``path``."""
    current = of_months(read_or_empty(spark, path, fresh.schema), fresh, partitions)
    kept = match_keys(current, fresh, keys, "left_anti")
    write_months(staged(kept.unionByName(fresh), staging), path, partitions)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one batch's rows under ``batch_id=<id>``, replacing that folder on replay."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def months_of(df: DataFrame) -> DataFrame:
    """The distinct (state, year, month) keys of a DataFrame carrying those columns."""
    return df.select("state", "year", "month").where(F.col("year").isNotNull()).distinct()
