"""Feed quality and weather analyses: revisions, conflicts, coverage, arrival lag and extremes.

All are aggregations over raw or typed rows. Distinct values of a key are counted by grouping by key
and value first, so rows shrink before the shuffle and a hot area or station never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.parsing import day_prefix, utc_date
from panelspark.operators.ranking import top_k

# Observations that one task compares with each other.
ROWS_PER_TASK = 500_000


def valid_observations(weather_obs: DataFrame) -> DataFrame:
    """Raw weather rows with a valid day, the day added as ``day``."""
    return weather_obs.withColumn("day", day_prefix(F.col("date"))).where(F.col("day").isNotNull())


def conflicting_observations(weather_obs: DataFrame) -> DataFrame:
    """(station, day, element) keys reported with more than one distinct non-NULL value.

    Almost every row has a key of its own, so grouping shrinks nothing. The rows are dealt by key to as
    many tasks as their number asks for, and what a task holds does not grow with the table.
    """
    keys = ["station", "date", "datatype"]
    tasks = max(weather_obs.sparkSession.sparkContext.defaultParallelism, weather_obs.count() // ROWS_PER_TASK + 1)
    obs = valid_observations(weather_obs).where(F.col("value").isNotNull()) \
        .withColumn("date", F.col("day")).select(*keys, "value").repartition(tasks, *keys)
    values = obs.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    grouped = values.groupBy(*keys).agg(
        F.sum("n").alias("n_rows"), F.count("value").alias("n_values"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    return grouped.where(F.col("n_values") > 1)


def weather_coverage(daily: DataFrame, weather_obs: DataFrame) -> DataFrame:
    """Per state-month of daily weather: days observed, days missing and stations reporting.

    Stations are deduplicated per (state, month, station) with partial aggregation first, so the
    count after the shuffle sees one row per station and month.
    """
    days = daily.groupBy("state", "year", "month").agg(F.count(F.lit(1)).alias("days_observed"))
    obs = valid_observations(weather_obs).select(
        "state", F.year("day").alias("year"), F.month("day").alias("month"), "station")
    stations = obs.groupBy("state", "year", "month").agg(
        F.count_distinct("station").alias("stations"))
    length = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    return days.join(stations, ["state", "year", "month"], "left").select(
        "state", "year", "month", "days_observed", length.alias("days_in_month"),
        (length - F.col("days_observed")).alias("missing_days"),
        F.coalesce(F.col("stations"), F.lit(0)).cast("long").alias("stations"))


def station_influence(weather_obs: DataFrame) -> DataFrame:
    """Per state and station, how its daily highs compare with those of the state's other stations.

    A state-day is summed up once, with its highest station found from both ends of the alphabet: if
    they differ, two stations tie and nobody leads. What the others measured is then the sum without
    the station's own high, so stations are never paired with each other.
    """
    day = ["state", "day"]
    highs = valid_observations(weather_obs).where(
        (F.col("datatype") == "TMAX") & F.col("value").isNotNull() & F.col("station").isNotNull()) \
        .groupBy(*day, "station").agg(F.max("value").alias("high"))
    totals = highs.groupBy(*day).agg(
        F.count(F.lit(1)).alias("stations"), F.sum("high").alias("total"),
        F.max(F.struct("high", "station"))["station"].alias("last_leader"),
        F.min(F.struct(-F.col("high"), "station"))["station"].alias("first_leader"))
    shared = F.col("stations") > 1
    leads = shared & (F.col("station") == F.col("first_leader")) & (F.col("station") == F.col("last_leader"))
    others = (F.col("total") - F.col("high")) / F.nullif(F.col("stations") - 1, F.lit(0))
    return highs.join(totals, day).groupBy("state", "station").agg(
        F.count(F.lit(1)).alias("days"), F.count_if(shared).alias("shared_days"), F.count_if(leads).alias("leading_days"),
        F.avg(F.col("high") - others).alias("mean_gap"))


def station_activity(weather_obs: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per station sending rows: volume, days covered, span, elements and listing."""
    obs = weather_obs.withColumn("day", day_prefix(F.col("date")))
    activity = obs.groupBy("station").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("day").alias("days"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count_distinct("datatype").alias("elements"))
    listed = stations.select("station", F.lit(True).alias("listed")).dropDuplicates(["station"])
    return activity.join(listed, "station", "left").select(
        "station", "rows", "days", "first_day", "last_day", "elements",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"))


def weather_arrival_lag(weather_obs: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per state, how many days after their day observations were loaded."""
    obs = valid_observations(weather_obs).withColumn(
        "lag", F.datediff(utc_date(F.col("ingested_at")), F.col("day")))
    return obs.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"), F.max("lag").cast("int").alias("max_lag_days"),
        F.count_if(F.col("lag") > late_after_days).alias("late_rows"),
    ).withColumn("late_share", F.col("late_rows") / F.col("rows"))


def approx_distinct_station_days(weather_obs: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per state, an HLL estimate of distinct (station, day) pairs.

    DataSketches HLL sketches are built per partition and merged, so the shuffle carries one
    small sketch per state and task instead of the pairs. At ``lg_config_k`` 14 the relative
    standard error is about 0.8%; small counts are held exactly in the sketch's list mode.
    """
    obs = valid_observations(weather_obs)
    pair = F.concat_ws("\u0001", F.col("station"), F.col("day").cast("string"))
    return obs.groupBy("state").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(pair, lg_config_k)).cast("double")
        .alias("station_days"))


def hottest_days(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hottest state-days by daily high, earliest day then state on ties."""
    rows = daily.where(F.col("temperature_max_f").isNotNull()) \
        .select("date", "state", "temperature_max_f")
    return top_k(rows, [F.col("temperature_max_f").desc(), F.col("date").asc(),
                        F.col("state").asc_nulls_last()], k)


def hottest_month_per_state(monthly: DataFrame) -> DataFrame:
    """Each state's month with the highest mean daily high, the earliest on ties.

    A max over (value, -month index) structs: a hash aggregate with partial aggregation, no sort.
    """
    rows = monthly.where(F.col("avg_temp_max_f").isNotNull())
    best = rows.groupBy("state").agg(F.max(F.struct(
        F.col("avg_temp_max_f").alias("v"),
        (-(F.col("year") * 12 + F.col("month"))).alias("neg_month"),
        F.col("year").alias("year"), F.col("month").alias("month"))).alias("b"))
    return best.select("state", "b.year", "b.month", F.col("b.v").alias("avg_temp_max_f"))


def weather_anomaly(monthly: DataFrame) -> DataFrame:
    """Each state-month's mean temperature against that state's normal for the calendar month."""
    rows = monthly.where(F.col("avg_temp_f").isNotNull())
    w = Window.partitionBy("state", "month")
    normal = F.sum("avg_temp_f").over(w).cast("double") / F.count("avg_temp_f").over(w)
    return rows.select("state", "year", "month", "avg_temp_f", normal.alias("normal_temp_f"),
                       F.count("avg_temp_f").over(w).alias("n_years")) \
        .withColumn("anomaly_f", F.col("avg_temp_f").cast("double") - F.col("normal_temp_f")) \
        .select("state", "year", "month", "avg_temp_f", "normal_temp_f", "anomaly_f", "n_years")


def revisions(typed: DataFrame, keys: list[str], value: str, counted: str, first: str,
              latest: str) -> DataFrame:
    """Keys published with more than one distinct value, with the first and latest values.

    First and latest are taken by load time, the larger value winning equal times. Repeats of a value
    are merged before its key's values are compared.
    """
    values = typed.groupBy(*keys, value).agg(
        F.min("ingested_at").alias("from"), F.max("ingested_at").alias("to"),
        F.count_if(F.col("ingested_at").isNull()).alias("undated"))
    since = F.when(F.col("undated") == 0, F.col("from"))  # an unknown load time comes first
    grouped = values.groupBy(*keys).agg(
        F.count(value).alias(counted),
        F.min(F.struct(since.alias("t"), (-F.col(value)).alias("nv"), F.col(value).alias("v"))).alias("_first"),
        F.max(F.struct(F.col("to").alias("t"), F.col(value).alias("v"))).alias("_last"),
        F.min("from").alias("first_loaded"), F.max("to").alias("last_loaded"))
    return grouped.where(F.col(counted) > 1).select(
        *keys, counted, F.col("_first.v").alias(first), F.col("_last.v").alias(latest),
        "first_loaded", "last_loaded")


def price_revisions(silver_prices: DataFrame) -> DataFrame:
    """Price records the feed revised: same month, area and sector with different prices."""
    return revisions(silver_prices.where(F.col("sectorid").isNotNull()),
                     ["state", "year", "month", "sectorid"], "price", "n_prices",
                     "first_price", "latest_price")


def generation_revisions(silver_generation: DataFrame) -> DataFrame:
    """Generation records the feed revised: same month, area, sector and fuel, new values."""
    return revisions(silver_generation, ["state", "year", "month", "sectorid", "fueltypeid"],
                     "generation", "n_values", "first_value", "latest_value")


def raw_duplicate_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct rows (all columns, NULLs equal) and repeated rows.

    Rows are grouped by 128 bits of hash, so tasks neither hold nor send whole rows.
    """
    parts = []
    for name, df in tables.items():
        # A hash passes over NULLs, so where they stand is hashed too.
        cells = [part for c in df.columns for part in (F.col(c).isNull(), F.col(c))]
        groups = df.select(*[F.xxhash64(F.lit(i), *cells).alias(f"hash{i}") for i in range(2)]) \
            .groupBy("hash0", "hash1").agg(F.count(F.lit(1)).alias("n"))
        parts.append(groups.agg(F.lit(name).alias("table_name"),
                                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                                F.count(F.lit(1)).alias("distinct_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def period_bounds(silver_prices: DataFrame, silver_generation: DataFrame,
                  daily: DataFrame) -> DataFrame:
    """Earliest and latest period and row count of the typed prices, generation and weather."""
    def bounds(df: DataFrame, feed: str, col: str) -> DataFrame:
        return df.agg(F.lit(feed).alias("feed"), F.min(col).alias("first_period"),
                      F.max(col).alias("last_period"), F.count(F.lit(1)).alias("rows"))
    return bounds(silver_prices, "prices", "period_date") \
        .unionByName(bounds(silver_generation, "generation", "period_date")) \
        .unionByName(bounds(daily, "weather", "date"))


def latest_prices(silver_prices: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest typed price records."""
    rows = silver_prices.select("period_date", "state", "sectorid", "price")
    return top_k(rows, [F.col("period_date").desc_nulls_last(), F.col("state").asc_nulls_last(),
                        F.col("sectorid").asc_nulls_last(), F.col("price").desc_nulls_last()], k)


def approx_price_quantiles(silver_prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per sector and year, the exact row count and approximate median and 90th percentile.

    ``percentile_approx`` keeps a bounded summary per group (rank error about n / accuracy), so
    the estimate costs one partially aggregated pass.
    """
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return silver_prices.groupBy("sectorid", "year").agg(
        F.count(F.lit(1)).alias("n_rows"), q.alias("q")).select(
        "sectorid", "year", "n_rows", F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"))


def degree_days(daily: DataFrame, base_f: float = 65.0) -> DataFrame:
    """Heating and cooling degree days per state-month from the daily mean temperature.

    A day contributes ``base - mean`` heating degrees when colder than the base and
    ``mean - base`` cooling degrees when warmer; days without a mean are skipped and counted
    apart, so thin months are visible.
    """
    t = F.col("temperature_avg_f")
    base = F.lit(base_f).cast("decimal(10,2)")
    return daily.groupBy("state", "year", "month").agg(
        F.sum(F.greatest(base - t, F.lit(0))).cast("decimal(12,2)").alias("heating_degree_days"),
        F.sum(F.greatest(t - base, F.lit(0))).cast("decimal(12,2)").alias("cooling_degree_days"),
        F.count(t).alias("days_used"))


def panel_freshness(silver_prices: DataFrame, silver_generation: DataFrame, daily: DataFrame,
                    panel: DataFrame) -> DataFrame:
    """Per area: the latest month in each typed feed and in the panel, and the latest weather day.

    Each input is reduced to one row per area before the joins, so the joins are at the area
    grain whatever the feed sizes.
    """
    prices = silver_prices.groupBy("state").agg(F.max("period_date").alias("last_price_month"))
    gen = silver_generation.groupBy("state").agg(
        F.max("period_date").alias("last_generation_month"))
    weather = daily.groupBy("state").agg(F.max("date").alias("last_weather_day"))
    served = panel.groupBy("state").agg(
        F.max(F.make_date("year", "month", F.lit(1))).alias("last_panel_month"))
    out = prices.join(gen, "state", "full").join(weather, "state", "full") \
        .join(served, "state", "full")
    return out.select(
        "state", "last_price_month", "last_generation_month", "last_weather_day",
        "last_panel_month",
        F.months_between(F.col("last_price_month"), F.trunc("last_weather_day", "month"))
        .cast("int").alias("weather_months_behind"))
