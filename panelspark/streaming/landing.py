"""Streaming landing of weather pages: observations land as their pages are fetched.

Pages are deduplicated by ``page_id`` (the state holds one id per page ever seen, a few bytes
each), exploded into observations, tagged with the asked station's state through a
stream-static join with the station lookup, and appended by the exactly-once file sink. Failed
requests are reported as their first failing page arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelspark.sources import pages as P

LANDED_COLUMNS = ["request_id", "date", "datatype", "station", "attributes", "value", "state",
                  "source", "ingested_at"]


def landed_observations(page_stream: DataFrame, stations: DataFrame) -> DataFrame:
    """Observations of each newly seen successful weather page, stamped with the batch time."""
    # Failed attempts go first: a page that fails and then arrives under the same id still lands.
    ok = page_stream.where((F.col("feed") == P.NOAA_WEATHER) & (F.col("http_status") == 200)) \
        .dropDuplicates(["page_id"])
    records = ok.select("request_id", F.col("station").alias("asked_station"),
                        F.explode(F.from_json("body", P.WEATHER_ENVELOPE)["results"]).alias("r"))
    lookup = stations.select(F.col("station").alias("asked_station"), "state") \
        .dropDuplicates(["asked_station"])
    return records.join(lookup, "asked_station", "left").select(
        "request_id", *[F.col("r")[f].alias(f) for f in P.WEATHER_FIELDS], "state",
        F.lit(P.WEATHER_SOURCE).alias("source"), F.current_timestamp().alias("ingested_at"))


def failed_requests(page_stream: DataFrame) -> DataFrame:
    """One row per failed weather request, from its first failing page to arrive."""
    failing = page_stream.where((F.col("feed") == P.NOAA_WEATHER)
                                & (F.col("http_status") != 200))
    return failing.dropDuplicates(["request_id"]).select(
        "request_id", "station", "window_start", "window_end", "http_status", "error")


def start_weather_landing(spark: SparkSession, page_stream: DataFrame, stations: DataFrame,
                          table: str, failures: str, checkpoint: str) -> list[StreamingQuery]:
    """Start the landing and failure-report streams; both append with exactly-once file sinks."""
    landed = landed_observations(page_stream, stations).writeStream.format("parquet") \
        .option("checkpointLocation", f"{checkpoint}/landed").start(table)
    report = failed_requests(page_stream).writeStream.format("parquet") \
        .option("checkpointLocation", f"{checkpoint}/failures").start(failures)
    return [landed, report]


def read_landed(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*LANDED_COLUMNS)
