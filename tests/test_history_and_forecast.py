"""Record versions, price forecasts and question templates on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from panelspark.plans import forecast, history, jobs, templates
from panelspark.plans.energy import PANEL_MEASURES
from panelspark.plans.sql import reference_sql
from panelspark.sources.feeds import MEASURE_TERMS, QUESTION_LOG, QUESTION_TEMPLATES
from tests.conftest import data_dir, duck_for


def _day(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)


def test_a_returning_value_starts_a_new_version(spark):
    rows = [("TX", 1.0, 1), ("TX", 1.0, 2), ("TX", 1.0, 2), ("TX", 0.5, 2), ("TX", 2.0, 3), ("TX", 1.0, 4), (None, 7.0, 1), (None, 7.0, 5)]
    prices = spark.createDataFrame([(s, 2024, 1, "ALL", p, _day(d)) for s, p, d in rows],
                                   "state string, year int, month int, sectorid string, price double, ingested_at timestamp")
    generation = prices.limit(0).withColumnRenamed("price", "generation").withColumn("fueltypeid", F.lit("NG"))
    table = history.energy_record_history(prices, generation)
    got = [(r["state"], r["version"], float(r["value"]), r["loads"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
           for r in table.orderBy("state", "version").collect()]
    assert got == [(None, 1, 7.0, 2, 1, None), ("TX", 1, 1.0, 2, 1, 3), ("TX", 2, 2.0, 1, 3, 4), ("TX", 3, 1.0, 1, 4, None)]
    known = {(r["state"], float(r["value"])) for r in history.as_known_at(table, F.lit(_day(3))).collect()}
    assert known == {(None, 7.0), ("TX", 2.0)}


def _prices(spark, price_of, states=("A", "B"), months=range(60)):
    """A made-up panel from January 2021 on."""
    rows = [(s, 2021 + m // 12, m % 12 + 1, price_of(i, m)) for i, s in enumerate(states) for m in months]
    return spark.createDataFrame(rows, "state string, year int, month int, price double")


def test_forecast_follows_season_and_growth(spark):
    panel = _prices(spark, lambda i, m: (10 + 5 * i) * math.exp(0.003 * m + 0.1 * math.sin(m * math.pi / 6)))
    rows = forecast.price_forecast(panel).collect()
    assert len(rows) == 24 and {(r["year"], r["month"]) for r in rows} == {(2025 + m // 12, m % 12 + 1) for m in range(6, 18)}
    known = [r for r in rows if r["price"] is not None]
    assert len(known) == 12 and all(abs(r["forecast_price"] / r["price"] - 1) < 0.01 for r in known)


def test_forecast_ignores_later_months(spark):
    price = lambda i, m: 10.0 + (m * 7 + i) % 5 + (100 if m >= 54 else 0)  # the cutoff is month 53
    both = [forecast.price_forecast(_prices(spark, price, months=range(n))).orderBy("state", "year", "month").collect() for n in (54, 60)]
    for a, b in zip(*both, strict=True):
        assert a["price"] is None and math.isclose(a["forecast_price"], b["forecast_price"], rel_tol=1e-9)


def test_last_price_is_kept_where_the_model_was_worse(spark):
    # A made-up step that no season explains: the last price is right from then on.
    panel = _prices(spark, lambda i, m: 10.0 if m < 41 else 30.0)
    assert {round(r["forecast_price"], 6) for r in forecast.price_forecast(panel).collect()} == {30.0}


def test_short_and_odd_price_records(spark):
    odd = [("new", 2025, 6, 8.0), ("gone", 2021, 3, 5.0), ("zero", 2025, 5, 0.0), (None, 2025, 5, 1.0), ("late", 2025, 9, 3.0), ("none", 2025, 1, None)]
    panel = spark.createDataFrame(odd, "state string, year int, month int, price double")
    rows = forecast.price_forecast(panel).collect()
    assert {r["state"] for r in rows} == {"new", "gone", "zero"} and len(rows) == 36
    assert all(r["forecast_price"] is not None for r in rows)
    assert forecast.price_forecast(panel.limit(0)).count() == 0


def test_questions_take_the_first_template_that_fits(spark):
    patterns = [(5, "Average {measure} in {state}?", "SELECT avg({measure}) FROM t WHERE s = '{state}' -- {measure}"),
                (2, "compare {measure2} with {measure}", "SELECT {measure}, {measure2}"), (9, "AVERAGE  {measure} in {state}?", "late"),
                (7, "{year} or {year}: a.b {state}", "SELECT {year}, '{state}'"), (8, "show \\E (all)", "SELECT '{measure}'")]
    words = [(1, "Prix élevé", "p1"), (2, "price", "p"), (3, "price of gas", "g"), (4, "PRICE", "late")]
    asked = {
        "  average   PRICE in tx? And why?": (5, "SELECT avg(p) FROM t WHERE s = 'TX' -- p"),
        "Average price of gas in TX?": (5, "SELECT avg(g) FROM t WHERE s = 'TX' -- g"),
        "average prix eleve in r17042?": (5, "SELECT avg(p1) FROM t WHERE s = 'R17042' -- p1"),
        "average price in New York?": (None, None),
        "average price in tx?!": (None, None),
        "Compare price of gas with price": (2, "SELECT p, g"),
        "compare price with snow": (None, None),
        "2020 or 2020: A.B tx": (7, "SELECT 2020, 'TX'"),
        "2020 or 2021: a.b tx": (None, None),
        "2020 or 2020: aXb tx": (None, None),
        "Show \\E (all) rows": (8, "SELECT '{measure}'"),
        "": (None, None),
    }
    log = spark.createDataFrame([(i, None, "s", q, None, None) for i, q in enumerate(asked)], QUESTION_LOG)
    tables = spark.createDataFrame([(i, p, s) for i, p, s in patterns], QUESTION_TEMPLATES), spark.createDataFrame(words, MEASURE_TERMS)
    got = {r["question_id"]: (r["template_id"], r["generated_sql"]) for r in templates.nl_to_sql_templates(log, *tables).collect()}
    assert got == dict(enumerate(asked.values()))
    none = templates.nl_to_sql_templates(log, *[t.limit(0) for t in tables]).collect()
    assert len(none) == len(asked) and {r["template_id"] for r in none} == {None}


def test_changes_equal_two_panels_built_by_reference_sql(spark):
    folder = data_dir("odd")
    new, old = duck_for(folder), duck_for(folder)
    for feed in ("price_feed", "generation_feed", "weather_obs"):
        old.execute(f"CREATE OR REPLACE VIEW {feed} AS SELECT * FROM read_parquet('{folder}/{feed}.parquet') WHERE ingested_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'")
    panels = []
    for con in (old, new):
        largest = {}
        rows = con.sql(reference_sql("monthly_state_summary"))
        names = rows.columns
        for row in map(lambda r: dict(zip(names, r)), rows.fetchall()):
            if row["state"] is not None:
                at = largest.setdefault((row["state"], row["year"], row["month"]), {})
                for m in PANEL_MEASURES:
                    at[m] = max((v for v in (at.get(m), row[m]) if v is not None), default=None)
        panels.append(largest)
    want = {}
    for key, values in panels[1].items():
        before = panels[0].get(key)
        for m, value in values.items():
            was = before and before[m]
            if was != value:
                want[(*key, m)] = ("added" if before is None else "filled" if was is None else "revised", was, value)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.panel_changes(spark, folder).collect()}
    assert want and got == want
