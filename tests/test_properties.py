"""Properties over generated feed rows: partitioning never changes results, coefficients stay
bounded, and the panel's keys are exactly the all-sector price keys. Generated rows are made up."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelspark.functions.stats import pearson
from panelspark.plans import energy
from panelspark.sources.feeds import GENERATION_FEED, PRICE_FEED, WEATHER_OBS
from tests.conftest import rows_of_spark

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
AREAS = st.sampled_from(["TX", "CA", "US", None])
PERIODS = st.sampled_from(["2023-01", "2023-02", "2023-13", "2023-1", None])
SECTORS = st.sampled_from(["ALL", "RES", "COM", "IND", "TRA", "OTH", None])
PRICES = st.one_of(st.none(), st.sampled_from(["", "NM", "1e5", "--"]),
                   st.decimals(min_value=-50, max_value=500, places=3).map(str))
DAYS = st.sampled_from(["2023-01-01T00:00:00", "2023-01-02", "2023-02-31T00:00:00",
                        "2023/01/03", None, "2023-02-01 00:00"])
ELEMENTS = st.sampled_from(["TMAX", "TMIN", "PRCP", "AWND", "SNOW", "TAVG", "WT01"])
VALUES = st.one_of(st.none(), st.floats(min_value=-40, max_value=120, allow_nan=False))

SETTINGS = dict(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


@settings(**SETTINGS)
@given(prices=st.lists(st.tuples(PERIODS, AREAS, SECTORS, PRICES), min_size=1, max_size=25),
       obs=st.lists(st.tuples(DAYS, ELEMENTS, VALUES, st.sampled_from(["TX", "CA"])),
                    max_size=25),
       gen=st.lists(st.tuples(PERIODS, st.sampled_from(["NG", "SUN", "GEO"]), PRICES),
                    max_size=15))
def test_panel_is_partitioning_independent_and_keyed_by_spine(spark, prices, obs, gen):
    p = spark.createDataFrame([(a, b, "n", c, "s", d, "u", T0, "EIA") for a, b, c, d in prices],
                              PRICE_FEED)
    w = spark.createDataFrame([(a, b, "S1", "", c, d, T0, "NOAA") for a, b, c, d in obs],
                              WEATHER_OBS)
    g = spark.createDataFrame([(a, "TX", "n", "99", "s", b, "f", c, "u", T0, "EIA_GENERATION")
                               for a, b, c in gen], GENERATION_FEED)

    def panel(pp, ww, gg):
        tp = energy.clean_prices(pp, T0).rows
        tg = energy.clean_generation(gg, T0).rows
        monthly = energy.weather_monthly(energy.weather_daily(ww, T0).rows, T0)
        return energy.monthly_state_summary(tp, monthly, tg, T0), tp

    one, typed = panel(p.coalesce(1), w.coalesce(1), g.coalesce(1))
    many, _ = panel(p.repartition(7), w.repartition(5), g.repartition(3))
    assert rows_of_spark(one, energy.PANEL_COLUMNS) == rows_of_spark(many, energy.PANEL_COLUMNS)
    spine = typed.where(F.col("sectorid") == "ALL").select(*energy.KEYS)
    assert rows_of_spark(one.select(*energy.KEYS), energy.KEYS) == \
        rows_of_spark(spine, energy.KEYS)


@settings(**SETTINGS)
@given(st.lists(st.tuples(VALUES, VALUES), max_size=30))
def test_coefficient_is_null_or_bounded(spark, pairs):
    df = spark.createDataFrame(pairs, "x double, y double")
    r = df.agg(pearson("x", "y")).first()[0]
    assert r is None or -1.0 <= r <= 1.0


@settings(**SETTINGS)
@given(st.lists(st.tuples(st.integers(2020, 2022), st.integers(0, 60), st.integers(0, 9)),
                min_size=1, max_size=80))
def test_salted_rank_equals_plain_rank(spark, rows):
    from pyspark.sql import Window

    from panelspark.operators.ranking import rank_within
    df = spark.createDataFrame([(y, f"s{i}", float(v)) for y, i, v in rows],
                               "year int, state string, v double").dropDuplicates(["year", "state"])
    got = rank_within(df, ["year"], [F.col("v").desc()], 3, buckets=4)
    plain = df.withColumn("rank", F.rank().over(Window.partitionBy("year")
                                                .orderBy(F.col("v").desc())).cast("int")) \
        .where("rank <= 3")
    cols = ["year", "state", "v", "rank"]
    assert rows_of_spark(got.select(cols), cols) == rows_of_spark(plain.select(cols), cols)


def _brute_force_stops(pages, page_size):
    """The generation stop rules applied page by page, as a plain loop (test reference)."""
    out, seen, running = [], set(), 0
    for offset, recs, total in pages:
        fetched = len(recs)
        key = None if not recs else tuple(sorted(recs[0].items()))
        if fetched == 0:
            out.append((offset, fetched, running, "empty"))
            return out
        if key in seen:
            out.append((offset, fetched, running, "repeat"))
            return out
        seen.add(key)
        running += fetched
        if total is not None and running >= total:
            out.append((offset, fetched, running, "total"))
            return out
        if fetched < page_size:
            out.append((offset, fetched, running, "short"))
            return out
        out.append((offset, fetched, running, None))
    if out:
        out[-1] = out[-1][:3] + ("exhausted",)
    return out
