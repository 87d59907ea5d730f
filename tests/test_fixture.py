"""A hand-built fixture of a few feed rows whose panel values were worked out by hand.

All rows are made up for the test. They cover rounding, dropped NULL measures, sums of repeated
sector and fuel rows, unlisted fuels, the weather zero fills and midpoints, unmatched panel rows
and area codes that are not states.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from panelspark.functions.stats import pearson, pair_count
from panelspark.operators.compare import flag_imbalance
from panelspark.plans import energy, jobs
from panelspark.sources.feeds import GENERATION_FEED, PRICE_FEED, WEATHER_OBS

T0 = dt.datetime(2023, 3, 1, 6, 0, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def fixture_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("fixture"))
    prices = [("2023-01", "TX", "ALL", "10.005"), ("2023-01", "TX", "RES", "14.20"),
              ("2023-01", "TX", "COM", "9.10"), ("2023-01", "TX", "OTH", None),
              ("2023-02", "TX", "ALL", "11.00"), ("2023-01", "US", "ALL", "12.50"),
              ("2023-01", "CA", "ALL", None), ("2023-01", "CA", "RES", "26.00"),
              ("2023-13", "TX", "IND", "5.00"), ("2023-01", "TX", "TRA", "n/a")]
    spark.createDataFrame([(p, s, f"name {s}", sec, f"sector {sec}", v, "c/kWh", T0, "EIA")
                           for p, s, sec, v in prices], PRICE_FEED) \
        .write.parquet(f"{folder}/price_feed.parquet")
    gen = [("2023-01", "99", "NG", "100.0005"), ("2023-01", "99", "NG", "50"),
           ("2023-01", "99", "HYC", "-1.25"), ("2023-01", "99", "WND", None),
           ("2023-01", "1", "COL", "70"), ("2023-02", "99", "GEO", "5")]
    spark.createDataFrame([(p, "TX", "Texas", sec, "s", fuel, "f", v, "thousand MWh", T0,
                            "EIA_GENERATION") for p, sec, fuel, v in gen], GENERATION_FEED) \
        .write.parquet(f"{folder}/generation_feed.parquet")
    obs = [("2023-01-01", "TMAX", 60.0), ("2023-01-01", "TMAX", 62.0), ("2023-01-01", "TMIN", 41.0),
           ("2023-01-01", "PRCP", 0.25), ("2023-01-01", "AWND", 9.0),
           ("2023-01-02", "TMAX", 50.0), ("2023-01-02", "TMIN", 30.0), ("2023-01-02", "TAVG", 42.0),
           ("2023-01-02", "PRCP", 0.004), ("2023-01-02", "SNOW", 1.5),
           ("2023-01-03", "TMAX", 55.0), ("2023-01-04", "WT01", 1.0)]
    rows = [(f"{d}T00:00:00", e, "GHCND:TEST1", ",,W,", v, "TX", T0, "NOAA") for d, e, v in obs]
    rows.append(("2023/01/05", "TMAX", "GHCND:TEST1", "", 70.0, "TX", T0, "NOAA"))
    spark.createDataFrame(rows, WEATHER_OBS).write.parquet(f"{folder}/weather_obs.parquet")
    return folder


def test_panel_rows(spark, fixture_folder):
    panel = {(r["state"], r["year"], r["month"]): r
             for r in jobs.monthly_state_summary(spark, fixture_folder).collect()}
    assert set(panel) == {("TX", 2023, 1), ("TX", 2023, 2), ("US", 2023, 1)}
    jan = panel[("TX", 2023, 1)]
    assert (jan["price"], jan["price_residential"], jan["price_commercial"]) == \
        (D("10.01"), D("14.20"), D("9.10"))
    assert jan["price_other"] is None and jan["price_industrial"] is None
    assert jan["price_transportation"] is None
    assert (jan["avg_temp_max_f"], jan["avg_temp_min_f"], jan["avg_temp_f"]) == \
        (D("55.67"), D("35.50"), D("46.75"))
    assert (jan["highest_temp_f"], jan["lowest_temp_f"]) == (D("62.00"), D("30.00"))
    assert (jan["total_precipitation_inches"], jan["total_snowfall_inches"],
            jan["avg_wind_speed_mph"]) == (D("0.25"), D("1.50"), D("2.25"))
    assert (jan["days_with_precipitation"], jan["days_with_snow"]) == (1, 1)
    assert (jan["generation_natural_gas"], jan["generation_hydro"]) == (D("150.001"), D("-1.250"))
    assert jan["generation_wind"] is None and jan["generation_coal"] is None
    for key in [("TX", 2023, 2), ("US", 2023, 1)]:
        row = panel[key]
        others = [c for c in energy.PANEL_COLUMNS
                  if c not in ("state", "year", "month", "price", "price_units", "transformed_at")]
        assert all(row[c] is None for c in others), key
    assert panel[("TX", 2023, 2)]["price"] == D("11.00")
    assert panel[("US", 2023, 1)]["price"] == D("12.50")


def test_daily_values(spark, fixture_folder):
    daily = {r["date"].day: r for r in jobs.weather_daily(spark, fixture_folder).collect()}
    assert set(daily) == {1, 2, 3, 4}
    assert daily[1]["temperature_avg_f"] == D("51.50")
    assert daily[2]["precipitation_inches"] == D("0.00") and daily[2]["temperature_avg_f"] == D("42.00")
    assert daily[3]["temperature_avg_f"] is None and daily[3]["wind_speed_avg_mph"] == D("0.00")
    assert daily[4]["temperature_max_f"] is None and daily[4]["snowfall_inches"] == D("0.00")


def test_rejects(spark, fixture_folder):
    got = sorted((r["feed"], r["reason"], r["period_text"], r["measure_text"])
                 for r in jobs.feed_rejects(spark, fixture_folder).collect())
    assert got == [("prices", "bad_measure", "2023-01", "n/a"),
                   ("prices", "bad_period", "2023-13", "5.00"),
                   ("weather", "bad_date", "2023/01/05", None)]


def test_pearson_and_imbalance(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (None, 9.0), (3.0, 4.0)], "x double, y double")
    r = df.agg(pearson("x", "y").alias("r"), pair_count("x", "y").alias("n")).first()
    assert round(r["r"], 6) == 0.981981 and r["n"] == 3
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 3.0)], "x double, y double")
    assert const.agg(pearson("x", "y")).first()[0] is None
    single = spark.createDataFrame([(1.0, 1.0)], "x double, y double")
    assert single.agg(pearson("x", "y")).first()[0] is None
    for sizes, flagged in (((2, 6), True), ((2, 5), False)):
        groups = spark.createDataFrame([("a", sizes[0]), ("b", sizes[1])], "g string, n long")
        assert {r["imbalanced"] for r in flag_imbalance(groups, ["n"]).collect()} == {flagged}


def test_second_all_row_is_one_grain_violation(spark, tmp_path):
    rows = [("2023-01", "TX", "ALL", "10.00"), ("2023-01", "TX", "ALL", "10.50"),
            ("2023-02", "TX", "ALL", "11.00")]
    df = spark.createDataFrame([(p, s, "n", sec, "x", v, "c", T0, "EIA") for p, s, sec, v in rows],
                               PRICE_FEED)
    typed = energy.clean_prices(df, T0).rows
    got = [tuple(r) for r in energy.panel_grain_violations(typed).collect()]
    assert got == [("TX", 2023, 1, 2)]
    assert typed.where(F.col("sectorid") == "ALL").count() == 3


def test_utc_day_ignores_session_time_zone(spark):
    from panelspark.functions.parsing import utc_date
    ts = [dt.datetime(2024, 1, 1, 3, 0, tzinfo=dt.timezone.utc),
          dt.datetime(1969, 12, 31, 23, 30, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [r[0] for r in df.select(utc_date(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2024, 1, 1), dt.date(1969, 12, 31)]
