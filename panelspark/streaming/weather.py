"""Streaming daily weather: keep the state-day table current as observations arrive.

The per-element maxima of each state-day are a streaming aggregation, so Spark's state store
keeps the running maxima and a replayed or late row simply updates them; nothing is recomputed
from the raw table. Update mode emits each changed state-day with its full aggregate, and the
sink upserts those rows into the month-partitioned daily table.

By default no row is ever dropped as late, so the state holds one small entry per state-day
(use the RocksDB state store provider at scale). Passing ``lateness`` adds a watermark on the
day, which bounds the state but drops rows arriving more than ``lateness`` behind the newest day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelspark.plans import energy
from panelspark.streaming.sinks import staged, upsert_partitions

DAILY_KEYS = ["date", "state"]
DAILY_PARTITIONS = ["year", "month"]
DAILY_COLUMNS = ["date", "state", "temperature_max_f", "temperature_min_f",
                 "precipitation_inches", "wind_speed_avg_mph", "snowfall_inches",
                 "temperature_avg_f_reported", "ingested_at", "year", "month",
                 "temperature_avg_f", "transformed_at"]


def daily_updates(observations: DataFrame, lateness: str | None = None) -> DataFrame:
    """Streaming per-state-day maxima of the six elements and the latest load time."""
    valid = energy.valid_weather_rows(observations) \
        .withColumn("day_ts", F.col("date").cast("timestamp"))
    if lateness:
        valid = valid.withWatermark("day_ts", lateness)
    return valid.groupBy("day_ts", "date", "state").agg(*energy.daily_maxima()).drop("day_ts")


def start_weather_daily(spark: SparkSession, observations: DataFrame, table: str,
                        rejects: str, checkpoint: str, lateness: str | None = None,
                        as_of: dt.datetime | None = None) -> list[StreamingQuery]:
    """Start the daily weather stream: upserts into ``table``, rejected rows to ``rejects``.

    Both queries keep their progress under ``checkpoint``, so a restart resumes where the
    stopped run left off; a replayed batch rewrites the same rows.
    """
    spark = observations.sparkSession

    def upsert(batch: DataFrame, batch_id: int) -> None:
        moment = as_of or dt.datetime.now(dt.timezone.utc)
        fresh = energy.type_daily(batch, moment).select(*DAILY_COLUMNS)
        # Each use of the batch would aggregate it and load the state again. The stream's own session
        # has a fixed number of shuffle partitions; the caller's can divide the upsert by its size.
        fresh = staged(fresh, f"{checkpoint}/staging/updates-{batch_id}", spark)
        upsert_partitions(spark, table, fresh, DAILY_KEYS, DAILY_PARTITIONS,
                          f"{checkpoint}/staging/daily-{batch_id}")

    daily = daily_updates(observations, lateness).writeStream.outputMode("update") \
        .foreachBatch(upsert).option("checkpointLocation", f"{checkpoint}/daily") \
        .start()
    bad = energy.weather_rejects(observations).writeStream.format("parquet") \
        .option("checkpointLocation", f"{checkpoint}/rejects").start(rejects)
    return [daily, bad]


def read_daily(spark: SparkSession, table: str) -> DataFrame:
    """The stream's daily table, columns in the batch table's order."""
    return spark.read.parquet(table).select(*DAILY_COLUMNS)
