"""Approximate queries stay within their stated error bounds against exact DuckDB answers."""

from __future__ import annotations

import math

import pytest

from panelspark.plans import jobs
from panelspark.plans.sql import reference_sql
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_station_days_within_five_percent(spark, name):
    folder = data_dir(name)
    con = duck_for(folder)
    exact = dict(con.sql("""
        SELECT state, count(DISTINCT (station, day)) FROM (
          SELECT state, station, CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day FROM weather_obs)
        WHERE day IS NOT NULL GROUP BY state""").fetchall())
    got = {r["state"]: r["station_days"] for r in jobs.approx_distinct_station_days(spark, folder).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        if n < 100:
            assert got[state] == n, (state, got[state], n)
        else:
            assert abs(got[state] - n) <= 0.05 * n, (state, got[state], n)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_price_quantiles_rank_bounds(spark, name):
    folder = data_dir(name)
    con = duck_for(folder)
    typed = reference_sql("clean_prices")
    groups = {}
    for sector, year, price in con.sql(f"SELECT sectorid, year, price FROM ({typed})").fetchall():
        groups.setdefault((sector, year), []).append(float(price))
    got = jobs.approx_price_quantiles(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["sectorid"], r["year"])])
        n = len(values)
        assert r["n_rows"] == n
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = max(1, math.floor((q - 0.01) * n))
            hi = min(n, math.ceil((q + 0.01) * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and any(lo <= k <= hi for k in ranks), (r, q, lo, hi)
