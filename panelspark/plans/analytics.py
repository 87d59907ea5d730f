"""Analyses of the serving panel: the questions the answer layer asks, as DataFrames.

Each function takes the panel (one row per all-sector price row, so repeated rows count each
time) and returns a small aggregate. All of them are single aggregations or windows over
already-aggregated rows; none moves raw rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.stats import (direction_label, exact_mean, ols_intercept, ols_slope,
                                        pair_count, pearson, strength_label)
from panelspark.operators.compare import flag_imbalance
from panelspark.operators.ranking import rank_within, top_k
from panelspark.operators.reshape import unpivot_columns
from panelspark.plans.energy import FUEL_NAMES, FUELS, PANEL_MEASURES, generation_profile


def filtered_average(panel: DataFrame, measure: str = "price_residential", state: str = "TX",
                     year: int = 2023) -> DataFrame:
    """Mean of one measure over one state's rows in one year, with the count of values used."""
    rows = panel.where((F.col("state") == F.lit(state)) & (F.col("year") == F.lit(year)))
    return rows.agg(exact_mean(measure).alias("avg_value"),
                    F.count(measure).alias("n_values"))


def correlation(panel: DataFrame, x: str = "avg_temp_f", y: str = "price_residential",
                year: int | None = 2023) -> DataFrame:
    """Pearson's r of two measures over one year's rows (all rows when ``year`` is None)."""
    rows = panel if year is None else panel.where(F.col("year") == F.lit(year))
    return rows.agg(pearson(x, y).alias("correlation_coefficient"),
                    pair_count(x, y).alias("n_pairs"))


def correlation_by_group(panel: DataFrame, x: str = "avg_temp_f", y: str = "price_residential",
                         group: str = "state") -> DataFrame:
    """Pearson's r per group over all of its rows; groups without pairs get NULL and 0."""
    return panel.groupBy(group).agg(pearson(x, y).alias("correlation_coefficient"),
                                    pair_count(x, y).alias("n_pairs"))


def correlation_with_points(panel: DataFrame, x: str = "avg_temp_f",
                            y: str = "price_residential", year: int = 2023) -> DataFrame:
    """The pairs of one year beside their overall coefficient: the data of a scatter plot.

    The coefficient is one global aggregate (exactly one row), attached to the points by an
    equi-join on the year; its size is fixed at one row, so it is broadcast.
    """
    rows = panel.where(F.col("year") == F.lit(year))
    points = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull()) \
        .select("state", "year", "month", x, y)
    coefficient = rows.agg(pearson(x, y).alias("correlation_coefficient")) \
        .withColumn("year", F.lit(year).cast("int"))
    return points.join(F.broadcast(coefficient), "year") \
        .select("state", "year", "month", x, y, "correlation_coefficient")


def correlation_strength(by_group: DataFrame, key: str = "state") -> DataFrame:
    """Label each coefficient weak, moderate or strong, and positive, negative or none."""
    r = F.col("correlation_coefficient")
    return by_group.select(key, "correlation_coefficient", strength_label(r).alias("strength"),
                           direction_label(r).alias("direction"))


def group_imbalance(panel: DataFrame, measure: str = "price") -> DataFrame:
    """Price by generation profile, flagged when group sizes differ threefold or more."""
    profiled = generation_profile(panel).where(F.col("profile").isNotNull())
    groups = profiled.groupBy("profile").agg(exact_mean(measure).alias("avg_price"),
                                             F.count(F.lit(1)).alias("n_rows"),
                                             F.count_distinct("state").alias("n_states"))
    return flag_imbalance(groups, ["n_rows", "n_states"])


def trend_series(panel: DataFrame, measure: str = "price") -> DataFrame:
    """Mean price and state count per month across states, in time order: a line chart."""
    return panel.groupBy("year", "month").agg(
        exact_mean(measure).alias("avg_price"),
        F.count_distinct("state").alias("n_states")).orderBy("year", "month")


def category_comparison(panel: DataFrame, year: int = 2023, measure: str = "price") -> DataFrame:
    """One row per state in one year with its mean price: a bar chart."""
    return panel.where(F.col("year") == F.lit(year)).groupBy("state").agg(
        exact_mean(measure).alias("avg_price"), F.count(F.lit(1)).alias("n_rows"))


def grouped_comparison(panel: DataFrame, measure: str = "price") -> DataFrame:
    """Mean price per year and generation profile, with the year as text: a grouped bar chart."""
    profiled = generation_profile(panel).where(F.col("profile").isNotNull())
    return profiled.groupBy(F.col("year").cast("string").alias("year"), "profile").agg(
        exact_mean(measure).alias("avg_price"), F.count_distinct("state").alias("n_states"))


def price_year_over_year(panel: DataFrame) -> DataFrame:
    """Each state's yearly mean price beside the previous calendar year's, and the change."""
    yearly = panel.groupBy("state", "year").agg(exact_mean("price").alias("avg_price"))
    w = Window.partitionBy("state").orderBy("year").rangeBetween(-1, -1)
    prev = F.max("avg_price").over(w)
    return yearly.select(
        "state", "year", "avg_price", prev.alias("prev_avg_price"),
    ).withColumn("pct_change", F.when(
        F.col("prev_avg_price") != 0,
        F.lit(100.0) * (F.col("avg_price") - F.col("prev_avg_price")) / F.col("prev_avg_price")))


def month_prices(panel: DataFrame) -> DataFrame:
    return panel.groupBy("state", "year", "month").agg(exact_mean("price").alias("month_price"))


def rolling_12m_price(panel: DataFrame) -> DataFrame:
    """Trailing twelve-calendar-month mean of the monthly price; gaps do not stretch the window."""
    monthly = month_prices(panel).withColumn("_m", F.col("year") * 12 + F.col("month") - 1)
    w = Window.partitionBy("state").orderBy("_m").rangeBetween(-11, 0)
    return monthly.select("state", "year", "month", "month_price",
                          F.avg("month_price").over(w).alias("rolling_avg"),
                          F.count("month_price").over(w).cast("int").alias("months_used"))


def seasonal_profile(panel: DataFrame) -> DataFrame:
    """Mean price and temperature per state and calendar month across years."""
    return panel.groupBy("state", "month").agg(
        exact_mean("price").alias("avg_price"), exact_mean("avg_temp_f").alias("avg_temp_f"),
        F.count_distinct("year").alias("n_years"))


def top_states_by_price(panel: DataFrame, k: int = 5) -> DataFrame:
    """States ranked by mean price within each year, ranks up to ``k`` (ties share a rank)."""
    yearly = panel.groupBy("year", "state").agg(exact_mean("price").alias("avg_price")) \
        .where(F.col("avg_price").isNotNull())
    return rank_within(yearly, ["year"], [F.col("avg_price").desc()], k) \
        .select("year", "rank", "state", "avg_price")


def price_volatility(panel: DataFrame) -> DataFrame:
    """Month-to-month spread of each state's price: mean, sample deviation and their ratio."""
    monthly = month_prices(panel)
    stats = monthly.groupBy("state").agg(
        F.count("month_price").alias("n_months"), F.avg("month_price").alias("mean_price"),
        F.stddev_samp("month_price").alias("stddev_price"))
    return stats.withColumn("cv", F.when(F.col("mean_price") != 0,
                                         F.col("stddev_price") / F.col("mean_price")))


def panel_profile(panel: DataFrame) -> DataFrame:
    """Fill rate and range of every measure column, in one pass over the panel."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in PANEL_MEASURES:
        aggs += [F.count(c).alias(f"{c}__n"), F.min(c).cast("double").alias(f"{c}__min"),
                 F.max(c).cast("double").alias(f"{c}__max")]
    wide = panel.agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}__n`, `{c}__min`, `{c}__max`" for c in PANEL_MEASURES)
    return wide.selectExpr(
        "rows", f"stack({len(PANEL_MEASURES)}, {stacked}) as (column_name, non_null, min_value,"
                " max_value)"
    ).select("column_name", "rows", "non_null", "min_value", "max_value")


def panel_preview(panel: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` panel rows by state, year, month and price."""
    order = [F.col("state").asc_nulls_last(), F.col("year").asc_nulls_last(),
             F.col("month").asc_nulls_last(), F.col("price").asc_nulls_last()]
    return top_k(panel.select("state", "year", "month", "price"), order, k)


def panel_match_summary(panel: DataFrame) -> DataFrame:
    """Per year, panel rows that found no weather, no generation or no sector prices.

    Key presence is read from the joined columns: a weather_monthly row always carries a load
    time, a generation_wide row at least one fuel, and a sector price row a non-NULL price, so
    all-NULL columns mean exactly that no row matched.
    """
    sectors = ["price_residential", "price_commercial", "price_industrial",
               "price_transportation", "price_other"]
    no_weather = F.col("ingested_at").isNull()
    no_generation = F.coalesce(*[F.col(c) for c in FUELS.values()]).isNull()
    no_sectors = F.coalesce(*[F.col(c) for c in sectors]).isNull()
    return panel.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(no_weather).alias("without_weather"),
        F.count_if(no_generation).alias("without_generation"),
        F.count_if(no_sectors).alias("without_sector_prices"))


def renewable_share(panel: DataFrame) -> DataFrame:
    """Add ``renewable_share``: solar, wind and hydro over the six fuels' total, when positive."""
    total = sum(F.coalesce(F.col(c), F.lit(0)) for c in FUELS.values())
    renew = sum(F.coalesce(F.col(c), F.lit(0))
                for c in ("generation_solar", "generation_wind", "generation_hydro"))
    any_fuel = F.coalesce(*[F.col(c) for c in FUELS.values()]).isNotNull()
    return panel.withColumn("renewable_share", F.when(
        any_fuel & (total > 0), renew.cast("double") / total.cast("double")))


def renewable_share_price_correlation(panel: DataFrame) -> DataFrame:
    """Per year, Pearson's r between the renewable share of generation and the price."""
    return renewable_share(panel).groupBy("year").agg(
        pearson("renewable_share", "price").alias("correlation_coefficient"),
        pair_count("renewable_share", "price").alias("n_pairs"))


def price_temp_regression(panel: DataFrame) -> DataFrame:
    """Per state, the least-squares line of price on mean temperature and its r squared."""
    r = pearson("avg_temp_f", "price")
    return panel.groupBy("state").agg(
        ols_slope("avg_temp_f", "price").alias("slope"),
        ols_intercept("avg_temp_f", "price").alias("intercept"),
        (r * r).alias("r_squared"), pair_count("avg_temp_f", "price").alias("n_pairs"))


def snow_month_price_gap(panel: DataFrame) -> DataFrame:
    """Residential price in months with and without snow days, with the imbalance flag."""
    rows = panel.where(F.col("days_with_snow").isNotNull()).withColumn(
        "snow_group", F.when(F.col("days_with_snow") > 0, "snow").otherwise("no_snow"))
    groups = rows.groupBy("snow_group").agg(
        exact_mean("price_residential").alias("avg_price_residential"),
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("state").alias("n_states"))
    return flag_imbalance(groups, ["n_rows", "n_states"])


def generation_mix_share(gen_wide: DataFrame) -> DataFrame:
    """Each state-month's six fuels as shares of their (non-NULL) total."""
    fuels = list(FUELS.values())
    total = sum(F.coalesce(F.col(c), F.lit(0)) for c in fuels).cast("double")
    out = gen_wide.select("state", "year", "month", total.alias("total_generation"), *fuels)
    return out.select("state", "year", "month", "total_generation", *[
        F.when(F.col(c).isNotNull() & (F.col("total_generation") > 0),
               F.col(c).cast("double") / F.col("total_generation")).alias(f"share_{FUEL_NAMES[c]}")
        for c in fuels])


def generation_trend(gen_wide: DataFrame) -> DataFrame:
    """Total generation per month and fuel across areas, with the number of areas reporting."""
    long = unpivot_columns(gen_wide, ["state", "year", "month"], FUEL_NAMES, "fuel", "value") \
        .where(F.col("value").isNotNull())
    return long.groupBy("year", "month", "fuel").agg(
        F.sum("value").cast("decimal(38,3)").alias("total"), F.count(F.lit(1)).alias("n_states"))


# The weather-to-generation pairs: label, weather measure, generation measure.
WEATHER_GENERATION_PAIRS = [
    ("wind", "avg_wind_speed_mph", "generation_wind"),
    ("hydro", "total_precipitation_inches", "generation_hydro"),
    ("solar", "avg_temp_max_f", "generation_solar"),
]


def weather_generation_correlation(monthly_weather: DataFrame, gen_wide: DataFrame) -> DataFrame:
    """Per state and pair, Pearson's r between a weather measure and its generation measure."""
    keys = ["state", "year", "month"]
    joined = monthly_weather.join(gen_wide, keys, "inner")
    stacked = ", ".join(f"'{label}', cast(`{x}` as double), cast(`{y}` as double)"
                        for label, x, y in WEATHER_GENERATION_PAIRS)
    long = joined.selectExpr("state", f"stack({len(WEATHER_GENERATION_PAIRS)}, {stacked}) "
                                      "as (pair, x, y)")
    return long.groupBy("state", "pair").agg(pearson("x", "y").alias("correlation_coefficient"),
                                            pair_count("x", "y").alias("n_pairs"))


def sector_price_spread(panel: DataFrame) -> DataFrame:
    """Residential minus industrial price per panel row, and their ratio: how much more homes
    pay than industry in each state-month. Rows missing either price are left out."""
    rows = panel.where(F.col("price_residential").isNotNull()
                       & F.col("price_industrial").isNotNull())
    return rows.select(
        "state", "year", "month",
        (F.col("price_residential") - F.col("price_industrial")).alias("spread"),
        F.when(F.col("price_industrial") != 0,
               F.col("price_residential").cast("double") / F.col("price_industrial").cast("double"))
        .alias("ratio"))


def fuel_mix_concentration(gen_wide: DataFrame) -> DataFrame:
    """Herfindahl index of each state-month's fuel mix: the sum of squared fuel shares, from
    1/6 (even mix of the six fuels) to 1 (one fuel). Only months with positive output and no
    negative fuel value are scored, since shares are undefined otherwise. One projection over
    the wide rows; no join."""
    values = [F.coalesce(F.col(c), F.lit(0)).cast("double") for c in FUELS.values()]
    total = sum(values)
    hhi = sum((v / total) * (v / total) for v in values)
    n_fuels = sum(F.when(v > 0, 1).otherwise(0) for v in values)
    scored = gen_wide.where((total > 0) & (F.least(*values) >= 0))
    return scored.select("state", "year", "month", hhi.alias("hhi"),
                         n_fuels.cast("int").alias("fuels_used"))
