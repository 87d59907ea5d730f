"""What changed: versions of feed records over time, differences between panels, and corrected panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.plans.energy import FUELS, KEYS, PANEL_MEASURES, PRICE_SECTORS

RECORD = ["feed", "state", "year", "month", "sectorid", "fueltypeid"]


def versions(loads: DataFrame, keys: list[str], value: str = "value", at: str = "ingested_at") -> DataFrame:
    """Runs of successive loads of a record with the same value, numbered from 1, with their validity.

    ``loads`` has one row per record (``keys``) and load time. NULL keys equal each other. The rows are
    shuffled once, by record: a record has few loads, however many records an area has.
    """
    in_order = Window.partitionBy(*keys).orderBy(at)
    changed = F.row_number().over(in_order).eqNullSafe(1) | ~F.col(value).eqNullSafe(F.lag(value).over(in_order))
    numbered = loads.withColumn("_new", changed).withColumn("version", F.sum(F.col("_new").cast("long")).over(
        in_order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy(*keys, "version").agg(
        F.first(value).alias(value), F.count(F.lit(1)).alias("loads"), F.min(at).alias("valid_from"))
    return runs.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("version")))


def _loads(typed: DataFrame, feed: str, measure: str, fuel: Column) -> DataFrame:
    """The largest value of each record in each load: a repeated row changes nothing."""
    rows = typed.select(F.lit(feed).alias("feed"), "state", "year", "month", "sectorid", fuel.alias("fueltypeid"),
                        "ingested_at", F.col(measure).cast("decimal(15,3)").alias("value"))
    return rows.groupBy(*RECORD, "ingested_at").agg(F.max("value").alias("value"))


def energy_record_history(prices: DataFrame, generation: DataFrame) -> DataFrame:
    """Every published version of each typed price and generation record with its validity period.

    From a record's first load on, exactly one version is valid at any time: ``valid_from`` inclusive
    to ``valid_to`` exclusive, which is NULL for the current one.
    """
    loads = _loads(prices, "prices", "price", F.lit(None).cast("string")) \
        .unionByName(_loads(generation, "generation", "generation", F.col("fueltypeid")))
    return versions(loads, RECORD).select(*RECORD, "version", "value", "loads", "valid_from", "valid_to")


def as_known_at(history: DataFrame, moment: Column) -> DataFrame:
    """The records of ``energy_record_history`` with the values that were valid at a time."""
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def _compared(old: DataFrame, new: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Both panels' largest value of each measure, one row per non-NULL state, month and measure.

    Each panel shrinks to a row per state-month before the two meet. ``old_rows`` and ``new_rows`` count
    a panel's rows of the state-month, NULL if it has none.
    """
    def largest(panel: DataFrame, side: str) -> DataFrame:
        return panel.where("state is not null").groupBy(*KEYS).agg(
            F.count(F.lit(1)).alias(f"{side}_rows"), F.struct(*[F.max(m).cast("decimal(25,3)").alias(m) for m in measures]).alias(side))

    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col("old")[m].alias("old_value"), F.col("new")[m].alias("new_value")) for m in measures])
    return largest(old, "old").join(largest(new, "new"), KEYS, "full") \
        .select(*KEYS, "old_rows", "new_rows", F.explode(pairs).alias("m")).select(*KEYS, "old_rows", "new_rows", "m.*")


def panel_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every panel value that differs between two versions of the panel, and how it came about.

    ``change`` is ``added`` if the old panel lacks the state-month, ``filled`` if it had no value there,
    else ``revised``.
    """
    change = F.when(F.col("old_rows").isNull(), "added").when(F.col("old_value").isNull(), "filled").otherwise("revised")
    return _compared(old, new, PANEL_MEASURES).where(~F.col("old_value").eqNullSafe(F.col("new_value"))) \
        .select(*KEYS, "measure", change.alias("change"), "old_value", "new_value")


def newest_rows(typed: DataFrame, record: list[str], measure: str) -> DataFrame:
    """One row for each record: of its latest load, and of that the row with the largest value."""
    return typed.groupBy(*record).agg(F.max_by(F.struct("*"), F.struct("ingested_at", measure)).alias("_row")).select("_row.*")


def panel_corrections(panel: DataFrame, corrected: DataFrame) -> DataFrame:
    """Panel values that repeated or revised feed records distort, beside the right ones.

    A state-month with several panel rows is listed for ``price`` even if its values agree.
    """
    wrong = ~F.col("old_value").eqNullSafe(F.col("new_value")) | ((F.col("measure") == "price") & (F.col("old_rows") > 1))
    return _compared(panel, corrected, ["price", *PRICE_SECTORS.values(), *FUELS.values()]).where(wrong).select(
        *KEYS, "measure", F.col("old_rows").alias("panel_rows"), F.col("old_value").alias("panel_value"), F.col("new_value").alias("right_value"))
