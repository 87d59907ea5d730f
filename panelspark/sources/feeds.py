"""Declared schemas of the raw feed tables, and readers that bind columns by name.

Raw tables are read with a declared schema rather than inferred, so a missing or reordered column
can never shift values into the wrong field, and empty inputs still have a schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, TS, D, DBL = T.StringType(), T.TimestampType(), T.DateType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRICE_FEED = _schema(("period", S), ("stateid", S), ("state_description", S), ("sectorid", S),
                     ("sector_name", S), ("price", S), ("price_units", S), ("ingested_at", TS),
                     ("source", S))
GENERATION_FEED = _schema(("period", S), ("location", S), ("state_description", S),
                          ("sectorid", S), ("sector_description", S), ("fueltypeid", S),
                          ("fuel_type_description", S), ("generation", S),
                          ("generation_units", S), ("ingested_at", TS), ("source", S))
WEATHER_OBS = _schema(("date", S), ("datatype", S), ("station", S), ("attributes", S),
                      ("value", DBL), ("state", S), ("ingested_at", TS), ("source", S))
STATIONS = _schema(("station", S), ("state", S), ("name", S), ("latitude", DBL),
                   ("longitude", DBL), ("elevation", DBL), ("mindate", D), ("maxdate", D),
                   ("datacoverage", DBL))
FEED_PAGES = _schema(("page_id", T.LongType()), ("feed", S), ("request_id", T.LongType()),
                     ("station", S), ("window_start", D), ("window_end", D),
                     ("page_offset", T.LongType()), ("page_size", T.IntegerType()),
                     ("http_status", T.IntegerType()), ("fetched_at", TS), ("body", S),
                     ("error", S))
QUESTION_LOG = _schema(("question_id", T.LongType()), ("asked_at", TS), ("session_id", S),
                       ("question", S), ("sql_text", S), ("chart_spec", S))
QUESTION_TEMPLATES = _schema(("template_id", T.LongType()), ("pattern", S), ("sql_template", S))
MEASURE_TERMS = _schema(("term_id", T.LongType()), ("term", S), ("column_name", S))

SCHEMAS = {
    "price_feed": PRICE_FEED,
    "generation_feed": GENERATION_FEED,
    "weather_obs": WEATHER_OBS,
    "stations": STATIONS,
    "feed_pages": FEED_PAGES,
    "question_log": QUESTION_LOG,
    "question_templates": QUESTION_TEMPLATES,
    "measure_terms": MEASURE_TERMS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class Feeds:
    """The three monthly/daily feeds as landed; the inputs of the typed tables and panel."""

    price_feed: DataFrame
    generation_feed: DataFrame
    weather_obs: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Feeds":
        return cls(read_table(spark, folder, "price_feed"),
                   read_table(spark, folder, "generation_feed"),
                   read_table(spark, folder, "weather_obs"))
