"""The energy panel: typed feeds, daily and monthly weather, wide pivots and the serving panel.

Every function here is a pure DataFrame-to-DataFrame transform; publishing, fingerprints and
run times live in ``plans.refresh``. The output grain of each step is documented on it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.parsing import (day_prefix, double_to_decimal, measure_problem,
                                          midpoint, strict_month, text_to_decimal)
from panelspark.operators.panel import grain_violations, spine_join
from panelspark.operators.reshape import pivot_columns, widen

KEYS = ["state", "year", "month"]

# Price sectors of the retail price feed and their panel columns; ALL is the all-sector total.
PRICE_SECTORS = {
    "RES": "price_residential",
    "COM": "price_commercial",
    "IND": "price_industrial",
    "TRA": "price_transportation",
    "OTH": "price_other",
}
ALL_SECTORS_PRICE = "ALL"

# Fuels of the generation feed kept in the panel, and the all-sector code they are taken from.
FUELS = {
    "NG": "generation_natural_gas",
    "COL": "generation_coal",
    "NUC": "generation_nuclear",
    "SUN": "generation_solar",
    "WND": "generation_wind",
    "HYC": "generation_hydro",
}
ALL_SECTORS_GENERATION = "99"
# Short fuel names used for generation profiles and mix shares, in tie-break order.
FUEL_NAMES = {
    "generation_natural_gas": "natural_gas",
    "generation_coal": "coal",
    "generation_nuclear": "nuclear",
    "generation_solar": "solar",
    "generation_wind": "wind",
    "generation_hydro": "hydro",
}

# Weather elements pivoted per state-day, and their daily column names.
WEATHER_ELEMENTS = {
    "TMAX": "temperature_max_f",
    "TMIN": "temperature_min_f",
    "PRCP": "precipitation_inches",
    "AWND": "wind_speed_avg_mph",
    "SNOW": "snowfall_inches",
    "TAVG": "temperature_avg_f_reported",
}
# Elements whose missing daily value means "none observed" and becomes 0.
ZERO_FILLED = ("PRCP", "AWND", "SNOW")

WEATHER_MONTHLY_MEASURES = [
    "avg_temp_max_f", "avg_temp_min_f", "avg_temp_f", "highest_temp_f", "lowest_temp_f",
    "total_precipitation_inches", "total_snowfall_inches", "avg_wind_speed_mph",
    "days_with_precipitation", "days_with_snow",
]
PANEL_COLUMNS = (KEYS + ["price", "price_units"] + list(PRICE_SECTORS.values())
                 + WEATHER_MONTHLY_MEASURES + ["ingested_at", "transformed_at"]
                 + list(FUELS.values()))
# Measure columns of the panel: price through generation_hydro, minus text and lineage columns.
PANEL_MEASURES = [c for c in PANEL_COLUMNS
                  if c not in ("state", "year", "month", "price_units", "ingested_at",
                               "transformed_at")]

REJECT_COLUMNS = ["feed", "reason", "area", "period_text", "measure_text"]


@dataclass(frozen=True)
class Typed:
    """Rows that could be typed, and raw rows set aside with a reason."""

    rows: DataFrame
    rejects: DataFrame


@dataclass(frozen=True)
class MonthlyFeedSpec:
    """How to type one monthly feed: its area column, measure, decimal type and reject label."""

    feed: str
    area: str
    measure: str
    precision: int
    scale: int


PRICES = MonthlyFeedSpec("prices", "stateid", "price", 10, 2)
GENERATION = MonthlyFeedSpec("generation", "location", "generation", 15, 3)


def run_time(as_of: dt.datetime | None = None):
    """The single timestamp stamped on every table of one run, as a literal column."""
    moment = as_of or dt.datetime.now(dt.timezone.utc)
    return F.lit(moment).cast("timestamp")


def type_monthly_feed(raw: DataFrame, spec: MonthlyFeedSpec, as_of: dt.datetime) -> Typed:
    """Type a monthly feed: decimal measure, strict ``yyyy-MM`` period and calendar keys.

    Keeps rows with a typed measure and a valid period, raw columns in order with the area
    column renamed ``state``; nothing is deduplicated. A NULL measure is dropped silently; a
    malformed period (``bad_period``) or measure text that cannot be typed (``bad_measure``)
    goes to the rejects. Narrow transforms only: no shuffle.
    """
    measure = text_to_decimal(F.col(spec.measure), spec.precision, spec.scale)
    period_date = strict_month(F.col("period"))
    projected = [measure.alias(c) if c == spec.measure
                 else F.col(c).alias("state") if c == spec.area else F.col(c)
                 for c in raw.columns]
    rows = (raw.where(measure.isNotNull() & period_date.isNotNull())
            .select(*projected, period_date.alias("period_date"))
            .withColumns({"year": F.year("period_date"), "month": F.month("period_date"),
                          "transformed_at": run_time(as_of)}))
    reason = (F.when(period_date.isNull(), F.lit("bad_period"))
              .when(measure_problem(F.col(spec.measure), measure), F.lit("bad_measure")))
    rejects = (raw.select(F.lit(spec.feed).alias("feed"), reason.alias("reason"),
                          F.col(spec.area).alias("area"), F.col("period").alias("period_text"),
                          F.col(spec.measure).alias("measure_text"))
               .where(F.col("reason").isNotNull()))
    return Typed(rows, rejects)


def clean_prices(price_feed: DataFrame, as_of: dt.datetime) -> Typed:
    """Typed retail prices at decimal(10,2)."""
    return type_monthly_feed(price_feed, PRICES, as_of)


def clean_generation(generation_feed: DataFrame, as_of: dt.datetime) -> Typed:
    """Typed generation in thousand MWh at decimal(15,3)."""
    return type_monthly_feed(generation_feed, GENERATION, as_of)


def weather_rejects(weather_obs: DataFrame) -> DataFrame:
    """Raw observations without a valid day (NULL date included)."""
    return (weather_obs.where(day_prefix(F.col("date")).isNull())
            .select(F.lit("weather").alias("feed"), F.lit("bad_date").alias("reason"),
                    F.col("state").alias("area"), F.col("date").alias("period_text"),
                    F.lit(None).cast("string").alias("measure_text")))


def valid_weather_rows(weather_obs: DataFrame) -> DataFrame:
    """Observations with a valid day, projected to what the daily pivot needs."""
    day = day_prefix(F.col("date"))
    return weather_obs.select(day.alias("date"), "state", "datatype", "value", "ingested_at") \
        .where(F.col("date").isNotNull())


def daily_maxima() -> list:
    """Aggregates of one state-day: the largest value of each element, and the latest load."""
    return [*pivot_columns("datatype", {k: k for k in WEATHER_ELEMENTS}, "value", "max"),
            F.max("ingested_at").alias("ingested_at")]


def type_daily(maxima: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Daily weather columns from per-element maxima: zero fills, decimals and mean temperature."""
    typed = {}
    for element, name in WEATHER_ELEMENTS.items():
        value = F.col(element)
        if element in ZERO_FILLED:
            value = F.coalesce(value, F.lit(0.0))
        typed[name] = double_to_decimal(value, 10, 2)
    daily = maxima.select(
        "date", "state", *[typed[n].alias(n) for n in WEATHER_ELEMENTS.values()], "ingested_at",
        F.year("date").alias("year"), F.month("date").alias("month"))
    return daily.withColumns({
        "temperature_avg_f": F.coalesce(F.col("temperature_avg_f_reported"),
                                        midpoint(F.col("temperature_max_f"),
                                                 F.col("temperature_min_f"))),
        "transformed_at": run_time(as_of),
    })


def weather_daily(weather_obs: DataFrame, as_of: dt.datetime) -> Typed:
    """One row per (day, state) with six typed elements, zero fills and a mean temperature.

    Per element the largest value over all of the state's stations and repeats is kept; a day
    holding only unlisted elements still gives a row. One aggregation computes the pivot and the
    latest load time together, with partial aggregation before the shuffle on (day, state), so a
    hot state with many stations sends one partial row per day and task.
    """
    maxima = valid_weather_rows(weather_obs).groupBy("date", "state").agg(*daily_maxima())
    return Typed(type_daily(maxima, as_of), weather_rejects(weather_obs))


def _dec2(c):
    return c.try_cast("decimal(10,2)")


def weather_monthly(daily: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per (state, year, month) with at least one daily row.

    Means skip NULL days and need no minimum; zero-filled wind days count. Averages of the
    2-place daily decimals are exact to 6 places before the final half-up rounding, which for
    at most 31 days per month equals rounding the exact mean. Wet and snowy days count values
    above zero after the daily rounding.
    """
    return daily.groupBy(*KEYS).agg(
        _dec2(F.avg("temperature_max_f")).alias("avg_temp_max_f"),
        _dec2(F.avg("temperature_min_f")).alias("avg_temp_min_f"),
        _dec2(F.avg("temperature_avg_f")).alias("avg_temp_f"),
        F.max("temperature_max_f").alias("highest_temp_f"),
        F.min("temperature_min_f").alias("lowest_temp_f"),
        _dec2(F.sum("precipitation_inches")).alias("total_precipitation_inches"),
        _dec2(F.sum("snowfall_inches")).alias("total_snowfall_inches"),
        _dec2(F.avg("wind_speed_avg_mph")).alias("avg_wind_speed_mph"),
        F.count_if(F.col("precipitation_inches") > 0).alias("days_with_precipitation"),
        F.count_if(F.col("snowfall_inches") > 0).alias("days_with_snow"),
        F.max("ingested_at").alias("ingested_at"),
    ).withColumn("transformed_at", run_time(as_of))


def sector_prices_wide(silver_prices: DataFrame) -> DataFrame:
    """Each all-sector price row beside the summed sector prices of its state-month.

    The spine is every ``ALL`` row, repeats included, so a repeated ALL row repeats its output.
    Sector sums are one aggregation (partially aggregated, so a hot state costs no skew) joined
    to the spine by key; it is unique per key, so rows never multiply.
    """
    spine = silver_prices.where(F.col("sectorid") == ALL_SECTORS_PRICE) \
        .select(*KEYS, "price", "price_units")
    sectors = silver_prices.where(F.col("sectorid").isin(list(PRICE_SECTORS))) \
        .groupBy(*KEYS).agg(*pivot_columns("sectorid", PRICE_SECTORS, "price", "sum"))
    return spine_join(spine, [sectors], KEYS) \
        .select(*KEYS, "price", "price_units", *PRICE_SECTORS.values())


def generation_wide(silver_generation: DataFrame) -> DataFrame:
    """All-sector generation of the six listed fuels, one row per state-month with such rows.

    Sector and fuel filters run before grouping (and reach the scan), so a month with only
    other fuels gives no row.
    """
    relevant = silver_generation.where(
        (F.col("sectorid") == ALL_SECTORS_GENERATION) & F.col("fueltypeid").isin(list(FUELS)))
    return widen(relevant, KEYS, "fueltypeid", FUELS, "generation", "sum")


def monthly_state_summary(silver_prices: DataFrame, monthly_weather: DataFrame,
                          silver_generation: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The 28-column serving panel: one row per all-sector price row, with weather and fuels.

    Any area code in the price feed reaches the panel; unmatched measures stay NULL.
    ``ingested_at`` is the weather's latest load time.
    """
    weather = monthly_weather.select(*KEYS, *WEATHER_MONTHLY_MEASURES, "ingested_at")
    joined = spine_join(sector_prices_wide(silver_prices),
                        [weather, generation_wide(silver_generation)], KEYS)
    return joined.withColumn("transformed_at", run_time(as_of)).select(*PANEL_COLUMNS)


def panel_grain_violations(silver_prices: DataFrame) -> DataFrame:
    """State-months that break the panel grain: exactly those with more than one ALL row."""
    return grain_violations(
        silver_prices.where(F.col("sectorid") == ALL_SECTORS_PRICE).select(*KEYS), KEYS)


def generation_profile(panel: DataFrame) -> DataFrame:
    """Add ``profile``: the largest of the six fuels, earlier fuel on ties; NULL when all NULL."""
    fuels = list(FUEL_NAMES)
    top = F.greatest(*[F.col(c) for c in fuels])
    label = F.lit(None).cast("string")
    for c in reversed(fuels):
        label = F.when(F.col(c) == top, F.lit(FUEL_NAMES[c])).otherwise(label)
    return panel.withColumn("profile", label)
