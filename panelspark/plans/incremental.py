"""Incremental upkeep of the stored tables: replace only the state-months that new rows touch.

A state-month is affected when any raw row for it (a price or generation row for that area and
period, or a weather row for that area with a valid day in that month) was loaded after the
cutoff. Only the raw rows of affected state-months are re-typed and re-aggregated; every stored
table then gets a new version made of its unaffected rows plus the recomputed ones. Because each
panel row depends only on inputs of its own state-month, the result equals a full rebuild.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.parsing import day_prefix, strict_month
from panelspark.plans import energy
from panelspark.sources.feeds import Feeds
from panelspark.sources.store import TableStore

KEYS = energy.KEYS


def _month_keys(df: DataFrame, area: str, when: F.Column) -> DataFrame:
    return df.select(F.col(area).alias("state"), F.year(when).alias("year"),
                     F.month(when).alias("month"), "ingested_at")


def raw_keys(feeds: Feeds) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The (state, year, month) of every raw row that maps to a month, with its load time."""
    return (_month_keys(feeds.price_feed, "stateid", strict_month(F.col("period"))),
            _month_keys(feeds.generation_feed, "location", strict_month(F.col("period"))),
            _month_keys(feeds.weather_obs, "state", day_prefix(F.col("date"))))


def affected_keys(feeds: Feeds, cutoff: dt.datetime) -> DataFrame:
    """Distinct state-months with a raw row loaded after ``cutoff``."""
    parts = [k.where((F.col("ingested_at") > F.lit(cutoff)) & F.col("year").isNotNull())
             .select(*KEYS) for k in raw_keys(feeds)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def _restrict(df: DataFrame, area: str, when: F.Column, keys: DataFrame) -> DataFrame:
    """Raw rows whose state-month is among ``keys`` (a semi join; no raw column is added)."""
    tagged = df.withColumns({"_s": F.col(area), "_y": F.year(when), "_m": F.month(when)})
    k = keys.select(F.col("state").alias("_s"), F.col("year").alias("_y"),
                    F.col("month").alias("_m"))
    return _matching(tagged, k, ["_s", "_y", "_m"], "left_semi").drop("_s", "_y", "_m")


def _matching(df: DataFrame, keys: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Semi or anti join in which a NULL area matches a NULL area."""
    other = keys.select(*[F.col(c).alias(f"_key_{c}") for c in columns])
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_key_{c}"))
    return df.join(other, same, how)


def _replace(store: TableStore, name: str, fresh: DataFrame, keys: DataFrame,
             key_cols: list[str] | None = None) -> DataFrame:
    """Publish ``name`` as its stored rows outside ``keys`` plus ``fresh``; return the new table."""
    key_cols = key_cols or KEYS
    kept = _matching(store.read(name), keys, key_cols, "left_anti")
    merged = kept.unionByName(fresh.select(*kept.columns))
    return store.read_manifest(store.write(name, merged))


def upsert(store: TableStore, feeds: Feeds, cutoff: dt.datetime,
           as_of: dt.datetime | None = None) -> DataFrame:
    """Bring the stored typed, daily, monthly and panel tables up to date for rows after ``cutoff``.

    Returns the recomputed panel rows of the affected state-months. The affected keys are
    written once and read back, so every step below joins against a materialized key set.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    keys = store.read_manifest(store.write("affected_keys", affected_keys(feeds, cutoff)))
    prices = _restrict(feeds.price_feed, "stateid", strict_month(F.col("period")), keys)
    generation = _restrict(feeds.generation_feed, "location", strict_month(F.col("period")), keys)
    weather = _restrict(feeds.weather_obs, "state", day_prefix(F.col("date")), keys)

    typed_prices = energy.clean_prices(prices, as_of).rows
    typed_generation = energy.clean_generation(generation, as_of).rows
    daily = energy.weather_daily(weather, as_of).rows
    all_prices = _replace(store, "silver_prices", typed_prices, keys)
    _replace(store, "silver_generation", typed_generation, keys)
    fresh_daily = _replace(store, "weather_daily", daily, keys)
    fresh_daily = _matching(fresh_daily, keys, KEYS, "left_semi")
    fresh_monthly = _replace(store, "weather_monthly", energy.weather_monthly(fresh_daily, as_of),
                             keys)
    fresh_monthly = _matching(fresh_monthly, keys, KEYS, "left_semi")
    store.write("panel_repeated_keys", energy.panel_grain_violations(all_prices))
    panel = energy.monthly_state_summary(typed_prices, fresh_monthly, typed_generation, as_of)
    return _matching(_replace(store, "monthly_state_summary", panel, keys), keys, KEYS, "left_semi")
