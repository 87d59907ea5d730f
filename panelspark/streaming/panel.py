"""Streaming serving panel: price, generation and weather rows keep the panel current.

The three feeds are read as streams and merged into one stream of tagged rows, so a single
query owns every stored table and updates never race. Each micro-batch:

1. appends the batch's typed price and generation rows (partitioned by month and batch, so a
   replayed batch replaces its own rows);
2. merges the batch's per-state-day weather maxima into the stored maxima (max is associative,
   so late rows and revisions just raise a maximum), and upserts the typed daily rows;
3. recomputes the monthly weather of the touched state-months from the daily table;
4. recomputes the panel rows of every state-month the batch touched, from the stored tables
   restricted to those months, and upserts them, logging any grain break.

Only the months a batch touches are read or rewritten.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelspark.operators.panel import grain_violations
from panelspark.plans import energy
from panelspark.sources.feeds import GENERATION_FEED, PRICE_FEED, WEATHER_OBS
from panelspark.streaming.sinks import (append_batch, match_keys, months_of, of_months,
                                        read_or_empty, staged, upsert_partitions, write_months)
from panelspark.streaming.weather import DAILY_COLUMNS

log = logging.getLogger("panelspark.streaming.panel")
MONTH = ["year", "month"]
SCHEMAS = {"prices": PRICE_FEED, "generation": GENERATION_FEED, "weather": WEATHER_OBS}
MAXIMA = list(energy.WEATHER_ELEMENTS)


def tagged(stream: DataFrame, feed: str) -> DataFrame:
    """One feed's stream with a ``feed`` tag; the feeds' columns agree wherever names meet, so
    the three streams union by name into one wide stream with no serialization."""
    return stream.withColumn("feed", F.lit(feed))


def _rows(batch: DataFrame, feed: str) -> DataFrame:
    """One feed's rows of a micro-batch, with exactly that feed's columns."""
    return batch.where(F.col("feed") == feed).select(*SCHEMAS[feed].fieldNames())


class PanelTables:
    """Folder layout of the stream's stored tables under one root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> str:
        return f"{self.root}/{name}"


def _merge_maxima(spark: SparkSession, stored: str, fresh: DataFrame) -> DataFrame:
    """Stored per-state-day maxima merged with the batch's; NULLs never win over values."""
    current = match_keys(of_months(read_or_empty(spark, stored, fresh.schema), fresh), fresh,
                         ["date", "state"], "left_semi")
    both = current.unionByName(fresh)
    return both.groupBy("date", "state", *MONTH).agg(
        *[F.max(c).alias(c) for c in MAXIMA], F.max("ingested_at").alias("ingested_at"))


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables: PanelTables,
                  staging: str, as_of: dt.datetime | None = None) -> None:
    """Apply one micro-batch of tagged feed rows to the stored tables and the panel.

    ``staging`` is this batch's own folder; a replay goes on from what is finished there.
    """
    moment = as_of or dt.datetime.now(dt.timezone.utc)
    batch = batch.persist()
    try:
        prices = energy.clean_prices(_rows(batch, "prices"), moment)
        generation = energy.clean_generation(_rows(batch, "generation"), moment)
        for rows, name in ((prices.rows, "silver_prices"), (generation.rows, "silver_generation")):
            write_months(rows.withColumn("batch_id", F.lit(batch_id)), getattr(tables, name),
                         [*MONTH, "batch_id"])
        weather = _rows(batch, "weather")
        append_batch(prices.rejects.unionByName(generation.rejects)
                     .unionByName(energy.weather_rejects(weather)), tables.rejects, batch_id)

        maxima = energy.valid_weather_rows(weather).groupBy("date", "state") \
            .agg(*energy.daily_maxima()) \
            .withColumns({"year": F.year("date"), "month": F.month("date")})
        # Materialize the merge before its source partitions are replaced below.
        merged = staged(_merge_maxima(spark, tables.daily_maxima, maxima), f"{staging}/merged")
        upsert_partitions(spark, tables.daily_maxima, merged, ["date", "state"], MONTH,
                          f"{staging}/maxima")
        daily = energy.type_daily(merged.drop(*MONTH), moment).select(*DAILY_COLUMNS)
        upsert_partitions(spark, tables.weather_daily, daily, ["date", "state"], MONTH,
                          f"{staging}/daily")

        touched_weather = months_of(daily)
        month_days = match_keys(of_months(read_or_empty(spark, tables.weather_daily, daily.schema), touched_weather),
                                touched_weather, energy.KEYS, "left_semi")
        monthly = energy.weather_monthly(month_days.select(*DAILY_COLUMNS), moment)
        upsert_partitions(spark, tables.weather_monthly, monthly, energy.KEYS, MONTH,
                          f"{staging}/monthly")

        touched = months_of(prices.rows).unionByName(months_of(generation.rows)) \
            .unionByName(touched_weather).distinct()
        touched = staged(touched, f"{staging}/keys")

        def restricted(path: str, schema) -> DataFrame:
            return match_keys(of_months(read_or_empty(spark, path, schema), touched), touched, energy.KEYS, "left_semi")

        typed_schema = prices.rows.schema
        gen_schema = generation.rows.schema
        panel = energy.monthly_state_summary(
            restricted(tables.silver_prices, typed_schema).select(*typed_schema.fieldNames()),
            restricted(tables.weather_monthly, monthly.schema).select(*monthly.columns),
            restricted(tables.silver_generation, gen_schema).select(*gen_schema.fieldNames()),
            moment)
        # Materialize the fresh panel rows once: the upsert and the grain check both read them.
        panel = staged(panel, f"{staging}/panel_rows")
        upsert_partitions(spark, tables.monthly_state_summary, panel, energy.KEYS, MONTH,
                          f"{staging}/panel")
        broken = grain_violations(panel, energy.KEYS)
        append_batch(broken, tables.grain_violations, batch_id)
        n = spark.read.parquet(f"{tables.grain_violations}/batch_id={batch_id}").count()
        if n:
            log.warning("batch %d: %d state-months hold more than one panel row", batch_id, n)
    finally:
        batch.unpersist()


def start_panel_stream(spark: SparkSession, prices: DataFrame, generation: DataFrame,
                       weather: DataFrame, root: str, checkpoint: str,
                       as_of: dt.datetime | None = None) -> StreamingQuery:
    """Start the panel stream over three feed streams; tables live under ``root``."""
    tables = PanelTables(root)
    merged = tagged(prices, "prices") \
        .unionByName(tagged(generation, "generation"), allowMissingColumns=True) \
        .unionByName(tagged(weather, "weather"), allowMissingColumns=True)
    return merged.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda b, i: process_batch(spark, b, i, tables, f"{checkpoint}/staging/batch-{i}", as_of)) \
        .start()


def read_panel(spark: SparkSession, root: str) -> DataFrame:
    """The stream's panel, columns in the serving panel's order."""
    return spark.read.parquet(PanelTables(root).monthly_state_summary) \
        .select(*energy.PANEL_COLUMNS)
