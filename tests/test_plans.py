"""Physical plan checks: filters reach the scan, pivots take one shuffle, no Python in transforms."""

from __future__ import annotations

import datetime as dt
import re

from panelspark.plans import energy, quality
from panelspark.sources.feeds import read_table
from tests.conftest import data_dir

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_generation_filters_reach_the_scan(spark):
    typed = energy.clean_generation(read_table(spark, data_dir("sf0.01"), "generation_feed"), AS_OF)
    plan = plan_of(energy.generation_wide(typed.rows))
    pushed = plan.split("PushedFilters: [")[1].split("], ReadSchema")[0]
    assert "EqualTo(sectorid,99)" in pushed
    assert "In(fueltypeid, [COL,HYC,NG,NUC,SUN,WND])" in pushed
    assert "ReadSchema: struct<period:string,location:string,sectorid:string,fueltypeid:string," \
           "generation:string>" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_daily_pivot_has_one_shuffle_and_no_python(spark):
    daily = energy.weather_daily(read_table(spark, data_dir("sf0.01"), "weather_obs"), AS_OF).rows
    plan = plan_of(daily)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<date:string,datatype:string,value:double,state:string,ingested_at" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_panel_has_no_python(spark):
    folder = data_dir("sf0.01")
    typed_p = energy.clean_prices(read_table(spark, folder, "price_feed"), AS_OF).rows
    typed_g = energy.clean_generation(read_table(spark, folder, "generation_feed"), AS_OF).rows
    monthly = energy.weather_monthly(
        energy.weather_daily(read_table(spark, folder, "weather_obs"), AS_OF).rows, AS_OF)
    plan = plan_of(energy.monthly_state_summary(typed_p, monthly, typed_g, AS_OF))
    assert "Python" not in plan


def test_duplicate_counts_send_hashes_in_place_of_rows(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), (None, "a")], "x string, y string")
    counts = quality.raw_duplicate_counts({"t": rows})
    assert "hashpartitioning(x#" not in plan_of(counts)
    assert [tuple(r) for r in counts.collect()] == [("t", 3, 2, 1)]


def test_more_observations_are_compared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 10)
    rows = spark.createDataFrame([("2024-01-02", "TMAX", f"s{i % 399}", float(i)) for i in range(400)],
                                 "date string, datatype string, station string, value double")
    conflicts = quality.conflicting_observations(rows)
    plan = plan_of(conflicts)
    assert re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", plan) == ["41"], plan
    assert [(r["station"], r["n_rows"], r["min_value"], r["max_value"]) for r in conflicts.collect()] == [("s0", 2, 0.0, 399.0)]
