"""Published queries: one function per query, each taking a session and a source folder.

The folder holds the raw tables as Parquet (``price_feed.parquet`` and so on). Queries over the
serving panel first bring the published tables up to date (skipping work whose inputs are
unchanged) and then read the panel back from the store, as the question layer does.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.plans import (analytics, answers, energy, forecast, history, ingest, quality, questions,
                              templates)
from panelspark.plans.refresh import panel_tables, raw_fingerprints, refresh_panel
from panelspark.sources import pages
from panelspark.sources.feeds import read_table


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return panel_tables(spark, folder, name).read(name)


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "monthly_state_summary")


# Typed tables, weather rollups and the panel.

def clean_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Typed price table (published), read back."""
    return _table(spark, folder, "silver_prices")


def clean_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Typed generation table (published), read back."""
    return _table(spark, folder, "silver_generation")


def weather_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily state weather table (published), read back."""
    return _table(spark, folder, "weather_daily")


def weather_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly state weather table (published), read back."""
    return _table(spark, folder, "weather_monthly")


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row that could not be typed, with its feed and reason."""
    t = panel_tables(spark, folder, "price_rejects", "generation_rejects", "weather_rejects")
    return t.read("price_rejects").unionByName(t.read("generation_rejects")) \
        .unionByName(t.read("weather_rejects")).select(*energy.REJECT_COLUMNS)


def sector_prices_wide(spark: SparkSession, folder: str) -> DataFrame:
    """All-sector price rows beside their summed sector prices."""
    return energy.sector_prices_wide(_table(spark, folder, "silver_prices"))


def generation_wide(spark: SparkSession, folder: str) -> DataFrame:
    """All-sector generation of the six listed fuels per state-month."""
    return energy.generation_wide(_table(spark, folder, "silver_generation"))


def monthly_state_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every panel table from the raw feeds and return the published serving panel."""
    return refresh_panel(spark, folder, force=True).read("monthly_state_summary")


def grain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """State-months with more than one panel row."""
    return energy.panel_grain_violations(_table(spark, folder, "silver_prices"))


# Analyses of the panel.

def filtered_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean residential price over TX rows of 2023, with the count of values used."""
    return analytics.filtered_average(_panel(spark, folder))


def correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson's r of mean temperature and residential price over the 2023 panel rows."""
    return analytics.correlation(_panel(spark, folder))


def correlation_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson's r of mean temperature and residential price within each state."""
    return analytics.correlation_by_group(_panel(spark, folder))


def correlation_with_points(spark: SparkSession, folder: str) -> DataFrame:
    """The 2023 temperature and residential-price pairs beside their overall coefficient."""
    return analytics.correlation_with_points(_panel(spark, folder))


def correlation_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Label each coefficient weak, moderate or strong, and positive, negative or none."""
    return analytics.correlation_strength(analytics.correlation_by_group(_panel(spark, folder)))


def group_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Price by generation profile, flagged when group sizes differ threefold or more."""
    return analytics.group_imbalance(_panel(spark, folder))


def trend_series(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price and state count per month across states, in time order: a line chart."""
    return analytics.trend_series(_panel(spark, folder))


def category_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """One row per state in 2023 with its mean all-sector price: a bar chart."""
    return analytics.category_comparison(_panel(spark, folder))


def grouped_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per year and generation profile, with the year as text: a grouped bar chart."""
    return analytics.grouped_comparison(_panel(spark, folder))


def price_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's yearly mean price beside the previous calendar year's, and the change."""
    return analytics.price_year_over_year(_panel(spark, folder))


def rolling_12m_price(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing twelve-calendar-month mean of each state's monthly all-sector price."""
    return analytics.rolling_12m_price(_panel(spark, folder))


def seasonal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price and temperature per state and calendar month across years."""
    return analytics.seasonal_profile(_panel(spark, folder))


def top_states_by_price(spark: SparkSession, folder: str) -> DataFrame:
    """States ranked by mean price within each year, ranks up to ``k`` (ties share a rank)."""
    return analytics.top_states_by_price(_panel(spark, folder))


def price_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Month-to-month spread of each state's price: mean, sample deviation and their ratio."""
    return analytics.price_volatility(_panel(spark, folder))


def price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's all-sector price in the year after June 2025, forecast and as it was."""
    return forecast.price_forecast(_panel(spark, folder))


def panel_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fill rate and range of every measure column, in one pass over the panel."""
    return analytics.panel_profile(_panel(spark, folder))


def panel_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first ``k`` panel rows by state, year, month and price."""
    return analytics.panel_preview(_panel(spark, folder))


def panel_match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, panel rows that found no weather, no generation or no sector prices."""
    return analytics.panel_match_summary(_panel(spark, folder))


def renewable_share_price_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, Pearson's r between the renewable share of generation and the price."""
    return analytics.renewable_share_price_correlation(_panel(spark, folder))


def price_temp_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, the least-squares line of price on mean temperature and its r squared."""
    return analytics.price_temp_regression(_panel(spark, folder))


def snow_month_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Residential price in months with and without snow days, with the imbalance flag."""
    return analytics.snow_month_price_gap(_panel(spark, folder))


def generation_mix_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each state-month's six fuels as shares of their (non-NULL) total."""
    return analytics.generation_mix_share(generation_wide(spark, folder))


def generation_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Total generation per month and fuel across areas, with the number of areas reporting."""
    return analytics.generation_trend(generation_wide(spark, folder))


def weather_generation_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and pair, Pearson's r between a weather measure and its generation measure."""
    t = panel_tables(spark, folder, "weather_monthly", "silver_generation")
    return analytics.weather_generation_correlation(
        t.read("weather_monthly"), energy.generation_wide(t.read("silver_generation")))


# Feed quality and weather analyses.

def conflicting_observations(spark: SparkSession, folder: str) -> DataFrame:
    """(station, day, element) keys reported with more than one distinct non-NULL value."""
    return quality.conflicting_observations(read_table(spark, folder, "weather_obs"))


def weather_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per state-month of daily weather: days observed, days missing and stations reporting."""
    return quality.weather_coverage(_table(spark, folder, "weather_daily"),
                                    read_table(spark, folder, "weather_obs"))


def station_activity(spark: SparkSession, folder: str) -> DataFrame:
    """One row per station sending rows: volume, days covered, span, elements and listing."""
    return quality.station_activity(read_table(spark, folder, "weather_obs"),
                                    read_table(spark, folder, "stations"))


def weather_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, how many days after their day observations were loaded."""
    return quality.weather_arrival_lag(read_table(spark, folder, "weather_obs"))


def approx_distinct_station_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, an HLL estimate of distinct (station, day) pairs."""
    return quality.approx_distinct_station_days(read_table(spark, folder, "weather_obs"))


def hottest_days(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` hottest state-days by daily high, earliest day then state on ties."""
    return quality.hottest_days(_table(spark, folder, "weather_daily"))


def hottest_month_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's month with the highest mean daily high, the earliest on ties."""
    return quality.hottest_month_per_state(_table(spark, folder, "weather_monthly"))


def weather_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Each state-month's mean temperature against that state's normal for the calendar month."""
    return quality.weather_anomaly(_table(spark, folder, "weather_monthly"))


def price_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Price records the feed revised: same month, area and sector with different prices."""
    return quality.price_revisions(_table(spark, folder, "silver_prices"))


def generation_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Generation records the feed revised: same month, area, sector and fuel, new values."""
    return quality.generation_revisions(_table(spark, folder, "silver_generation"))


def energy_record_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every published version of each price and generation record with its validity period."""
    t = panel_tables(spark, folder, "silver_prices", "silver_generation")
    return history.energy_record_history(t.read("silver_prices"), t.read("silver_generation"))


def panel_changes(spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Value by value, what the loads after ``cutoff`` changed in the serving panel."""
    prices, generation, weather = (read_table(spark, folder, name).where(F.col("ingested_at") <= F.lit(cutoff))
                                   for name in ("price_feed", "generation_feed", "weather_obs"))
    monthly = energy.weather_monthly(energy.weather_daily(weather, cutoff).rows, cutoff)
    old = energy.monthly_state_summary(energy.clean_prices(prices, cutoff).rows, monthly, energy.clean_generation(generation, cutoff).rows, cutoff)
    return history.panel_changes(old, _panel(spark, folder))


def panel_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Panel values distorted by repeated and revised records; publishes the corrected panel.

    The table ``monthly_state_summary_corrected`` has the panel's columns and one row per state-month.
    """
    t = panel_tables(spark, folder, "monthly_state_summary")
    prices = history.newest_rows(t.read("silver_prices"), [*energy.KEYS, "sectorid"], "price")
    generation = history.newest_rows(t.read("silver_generation"), [*energy.KEYS, "sectorid", "fueltypeid"], "generation")
    corrected = energy.monthly_state_summary(prices, t.read("weather_monthly"), generation, t.as_of)
    published = t.store.read_manifest(t.store.write("monthly_state_summary_corrected", corrected))
    return history.panel_corrections(t.read("monthly_state_summary"), published)


def station_influence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each station drives its state's daily highs."""
    return quality.station_influence(read_table(spark, folder, "weather_obs"))


def raw_duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table: rows, distinct rows (all columns, NULLs equal) and repeated rows."""
    return quality.raw_duplicate_counts(
        {n: read_table(spark, folder, n) for n in ("price_feed", "generation_feed", "weather_obs")})


def period_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest period and row count of the typed prices, generation and weather."""
    t = panel_tables(spark, folder, "silver_prices", "silver_generation", "weather_daily")
    return quality.period_bounds(t.read("silver_prices"), t.read("silver_generation"),
                                 t.read("weather_daily"))


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` newest typed price records."""
    return quality.latest_prices(_table(spark, folder, "silver_prices"))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and year, the exact row count and approximate median and 90th percentile."""
    return quality.approx_price_quantiles(_table(spark, folder, "silver_prices"))


# Archived pages, landing and the daily job.

def unwrap_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: whether the body is a JSON object, its record count and its reported total."""
    return pages.unwrap_envelope(read_table(spark, folder, "feed_pages"))


def page_stop_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """The generation stop rules applied to every paged EIA request, one row per examined page."""
    return pages.page_stop_reconcile(read_table(spark, folder, "feed_pages"))


def incomplete_page_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Price and generation requests that ended early, with the reason and the offset to resume from."""
    return pages.incomplete_page_requests(read_table(spark, folder, "feed_pages"))


def feed_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields that the records of each feed carry, beside those that landing takes."""
    return pages.feed_field_drift(read_table(spark, folder, "feed_pages"))


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per weather request: ok or failed, pages and records returned, and the first failure."""
    return pages.fetch_outcomes(read_table(spark, folder, "feed_pages")).drop("failed_at")


def request_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed station paired with each half-year window from ``first_year`` to ``end_date``."""
    return pages.request_grid(read_table(spark, folder, "stations"))


def missing_weather_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Planned windows without a successful request, with attempts and the latest failure status."""
    return pages.missing_weather_windows(
        pages.request_grid(read_table(spark, folder, "stations")),
        pages.fetch_outcomes(read_table(spark, folder, "feed_pages")))


def land_price_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Land one feed from the folder's pages into its raw table and return the landed rows."""
    return ingest.landing(spark, folder, "bronze_prices")


def land_generation_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Land one feed from the folder's pages into its raw table and return the landed rows."""
    return ingest.landing(spark, folder, "bronze_generation")


def land_weather_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Land one feed from the folder's pages into its raw table and return the landed rows."""
    return ingest.landing(spark, folder, "bronze_weather")


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all eight tables from the archived pages; rows written per table."""
    return ingest.rows_written(spark, ingest.run_daily(spark, folder, force=True))


def resume_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Finish whatever the last daily run left undone; rows of each table afterwards."""
    return ingest.rows_written(spark, ingest.run_daily(spark, folder, force=False))


# The question layer.

def sql_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Per question: the cleaned SQL and whether it is a single read-only query."""
    return questions.sql_guard(read_table(spark, folder, "question_log"))


def nl_to_sql_templates(spark: SparkSession, folder: str) -> DataFrame:
    """SQL over the panel for each question that one of the stored templates covers."""
    return templates.nl_to_sql_templates(*[read_table(spark, folder, name) for name in
                                           ("question_log", "question_templates", "measure_terms")])


def chart_spec_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Per question: whether its stored chart spec draws, and the chart type and columns."""
    return questions.chart_spec_parse(read_table(spark, folder, "question_log"))


def question_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: questions, sessions, statements refused by the guard, and charts drawn."""
    return questions.question_volume(read_table(spark, folder, "question_log"))


def _panel_loader(manifest):
    """Opens the published panel in another session."""
    return lambda session: session.read.parquet(manifest.path)


def sql_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every admitted stored statement run against the serving panel, rows as JSON."""
    _, guarded, results = _run_stored_statements(spark, folder)
    return guarded.select("question_id", "statement_id").join(results, "statement_id") \
        .select("question_id", "statement_id", "row", "row_json", "error")


def chart_choice(spark: SparkSession, folder: str) -> DataFrame:
    """The chart that suits each admitted question's own result."""
    _, guarded, results = _run_stored_statements(spark, folder)
    return questions.chart_choice(guarded, results)


def result_shape(spark: SparkSession, folder: str) -> DataFrame:
    """The display shape of each panel analysis and of every stored statement's result."""
    panel = _panel(spark, folder)
    results = {
        "filtered_average": analytics.filtered_average(panel),
        "trend_series": analytics.trend_series(panel),
        "category_comparison": analytics.category_comparison(panel),
        "grouped_comparison": analytics.grouped_comparison(panel),
        "correlation_with_points": analytics.correlation_with_points(panel),
        "seasonal_profile": analytics.seasonal_profile(panel),
    }
    shapes = [questions.result_shape(df, name) for name, df in results.items()]
    out = shapes[0]
    for s in shapes[1:]:
        out = out.unionByName(s)
    _, _, stored = _run_stored_statements(spark, folder)
    return out.unionByName(questions.statement_shapes(stored))


# Statement results already written in this session, by panel version and question log.
_STATEMENT_RUNS: dict[tuple, str] = {}


def _run_stored_statements(spark: SparkSession, folder: str):
    """Run the admitted stored statements once per panel version and question log.

    Results are written to the store, so later questions about the same panel and log (the
    answers, end-to-end answering) read them instead of running every statement again.
    """
    tables = panel_tables(spark, folder, "monthly_state_summary")
    manifest = tables.result.manifests["monthly_state_summary"]
    log = read_table(spark, folder, "question_log")
    log_fp = raw_fingerprints(spark, folder, ["question_log"])["question_log"]
    key = (id(spark), manifest.version, log_fp)
    guarded = questions.sql_guard(log).where(F.col("is_query")) \
        .withColumn("statement_id", F.sha2("clean_sql", 256))
    if key in _STATEMENT_RUNS:
        results = spark.read.schema(questions.RESULT_SCHEMA) \
            .option("recursiveFileLookup", "true").parquet(_STATEMENT_RUNS[key])
        return log, guarded, results
    run_dir = f"{tables.store.root}/sql_results/run-{uuid.uuid4().hex}"
    guarded, results = questions.run_statements(
        spark, log, _panel_loader(manifest), run_dir,
        parallelism=spark.sparkContext.defaultParallelism)
    _STATEMENT_RUNS[key] = run_dir
    return log, guarded, results


def answer_interpretation(spark: SparkSession, folder: str) -> DataFrame:
    """A rule-based written answer for every admitted stored question, from its result rows."""
    _, guarded, results = _run_stored_statements(spark, folder)
    return answers.answer_interpretation(guarded, results)


def answer_question(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored question end to end: guard, execution, chart and answer."""
    log, _, results = _run_stored_statements(spark, folder)
    guarded = questions.sql_guard(log).withColumn("statement_id", F.sha2("clean_sql", 256))
    return answers.answer_question(log, guarded, questions.chart_spec_parse(log), results)


def degree_days(spark: SparkSession, folder: str) -> DataFrame:
    """Heating and cooling degree days (base 65°F) per state-month."""
    return quality.degree_days(_table(spark, folder, "weather_daily"))


def panel_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Latest month per area in each typed feed, the weather and the panel."""
    t = panel_tables(spark, folder, "silver_prices", "silver_generation", "weather_daily", "monthly_state_summary")
    return quality.panel_freshness(t.read("silver_prices"), t.read("silver_generation"),
                                   t.read("weather_daily"), t.read("monthly_state_summary"))


def sector_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Residential minus industrial price, and their ratio, per state-month."""
    return analytics.sector_price_spread(_panel(spark, folder))


def fuel_mix_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Herfindahl index of each state-month's mix of the six fuels."""
    return analytics.fuel_mix_concentration(generation_wide(spark, folder))
