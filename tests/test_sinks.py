"""Keyed upserts lose no row when a run stops while months are being replaced. Rows are made up."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from panelspark.sources.feeds import WEATHER_OBS
from panelspark.streaming import weather
from panelspark.streaming.sinks import upsert_partitions

SCHEMA = "area string, year int, month int, value int"


def test_replay_restores_a_month_that_was_half_replaced(spark, tmp_path):
    table = str(tmp_path / "table")

    def upsert(batch, rows):
        upsert_partitions(spark, table, spark.createDataFrame(rows, SCHEMA), ["area", "year", "month"],
                          ["year", "month"], str(tmp_path / f"staging-{batch}"))

    upsert(0, [("a", 2024, 1, 1), (None, 2024, 1, 2), ("a", 2024, 2, 3)])
    upsert(1, [(None, 2024, 1, 5)])
    shutil.rmtree(f"{table}/year=2024/month=1")  # as if stopped between removing and moving in
    upsert(1, [(None, 2024, 1, 5)])
    rows = {tuple(r) for r in spark.read.parquet(table).select("area", "year", "month", "value").collect()}
    assert rows == {("a", 2024, 1, 1), (None, 2024, 1, 5), ("a", 2024, 2, 3)}


def test_each_batch_of_daily_updates_is_computed_once(spark, tmp_path, monkeypatch):
    computed = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda state: computed.add(1) or state)
    monkeypatch.setattr(weather.energy, "type_daily", lambda *args, run=weather.energy.type_daily: run(*args).withColumn("state", counted("state")))
    rows = [(f"2024-0{1 + i % 3}-01", "TMAX", "s1", None, float(i), "TX", None, "made up for the test") for i in range(30)]
    spark.createDataFrame(rows, WEATHER_OBS).coalesce(1).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(WEATHER_OBS).parquet(str(tmp_path / "in"))
    queries = weather.start_weather_daily(spark, stream, str(tmp_path / "daily"), str(tmp_path / "rejects"), str(tmp_path / "checkpoint"))
    for query in queries:
        query.processAllAvailable()
        query.stop()
    assert computed.value == 3
    daily = weather.read_daily(spark, str(tmp_path / "daily")).orderBy("date").collect()
    assert [float(r["temperature_max_f"]) for r in daily] == [27.0, 28.0, 29.0]
