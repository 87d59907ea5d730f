"""Price forecasts: each state's recent level, moved along the season and growth that all states share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.plans.analytics import month_prices


def _month_number(year: Column | str, month: Column | str) -> Column:
    return F.col(year) * 12 + F.col(month) - 1


def _decomposed(known: DataFrame, cutoff: int, months: int) -> DataFrame:
    """Per state, the level of its last year of prices at ``cutoff`` and the next ``months`` forecasts.

    Logarithms of prices are taken apart into growth, the mean change from a month to the same one a
    year later, and season, what a month adds to the mean of its twelve months (where at least nine have
    a price); both over all states. A state's level is the mean of its twelve latest prices without them.
    """
    rows = known.where("price > 0").select("state", "t", F.log("price").alias("p"), F.pmod("t", F.lit(12)).alias("m"),
                                           F.floor((cutoff - F.col("t")) / 12).alias("back"))
    same_month = Window.partitionBy("state", "m").orderBy("t")
    yearly = (F.col("p") - F.lag("p").over(same_month)) / (F.col("t") - F.lag("t").over(same_month))
    growth = F.coalesce(rows.select(yearly.alias("g")).agg(F.avg("g")).scalar(), F.lit(0.0))
    steady = F.col("p") - growth * (F.col("t") - cutoff)
    year = Window.partitionBy("state", "back")
    season = rows.withColumns({"p": steady, "mean": F.avg(steady).over(year), "n": F.count("p").over(year)}) \
        .where("n >= 9").groupBy("m").agg(F.avg(F.col("p") - F.col("mean")).alias("season"))
    latest = F.row_number().over(Window.partitionBy("state").orderBy(F.desc("t")))
    level = rows.withColumns({"p": steady, "latest": latest}).where("latest <= 12").join(season, "m", "left") \
        .groupBy("state").agg(F.avg(F.col("p") - F.coalesce("season", F.lit(0.0))).alias("level"))
    ahead = level.select("state", "level", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("ahead")) \
        .withColumn("m", F.pmod(F.lit(cutoff) + F.col("ahead"), F.lit(12)))
    return ahead.join(season, "m", "left").select(
        "state", (F.lit(cutoff) + F.col("ahead")).alias("t"),
        F.exp(F.col("level") + F.coalesce("season", F.lit(0.0)) + growth * F.col("ahead")).alias("modelled"))


def _forecasts(known: DataFrame, cutoff: int, months: int) -> DataFrame:
    """Both forecasts of every state and month: ``modelled``, and ``last_price`` carried forward."""
    last = known.groupBy("state").agg(F.max_by("price", "t").alias("last_price"))
    ahead = last.select("state", "last_price", F.explode(F.sequence(F.lit(cutoff + 1), F.lit(cutoff + months))).alias("t"))
    return ahead.join(_decomposed(known, cutoff, months), ["state", "t"], "left")


def price_forecast(panel: DataFrame, year: int = 2025, month: int = 6, months: int = 12) -> DataFrame:
    """Each state's all-sector price for the ``months`` after a cutoff, beside what it then was.

    Only prices up to the cutoff are learned from. The model is first tried on the last ``months`` of
    these, as if they had not happened yet; if the last known price would have been the better forecast
    there, it is the forecast now.
    """
    cutoff = year * 12 + month - 1
    prices = month_prices(panel).where("state is not null and month_price is not null") \
        .select("state", _month_number("year", "month").alias("t"), F.col("month_price").cast("double").alias("price"))
    known = prices.where(F.col("t") <= cutoff)
    tried = _forecasts(known.where(F.col("t") <= cutoff - months), cutoff - months, months).join(known, ["state", "t"])
    errors = [F.avg(F.abs(F.col(forecast) - F.col("price"))) for forecast in ("modelled", "last_price")]
    model_is_better = F.coalesce(tried.where("modelled is not null").agg((errors[0] <= errors[1]).alias("better")).scalar(), F.lit(True))
    return _forecasts(known, cutoff, months).join(prices, ["state", "t"], "left").select(
        "state", F.floor(F.col("t") / 12).cast("int").alias("year"), (F.pmod("t", F.lit(12)) + 1).cast("int").alias("month"),
        "price", "last_price", F.when(model_is_better, F.coalesce("modelled", "last_price")).otherwise(F.col("last_price")).alias("forecast_price"))
