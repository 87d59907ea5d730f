"""Building and publishing the panel tables, with skip-if-unchanged restarts.

A refresh is a list of steps; each step names its inputs (raw tables or earlier steps), builds a
DataFrame from them and publishes it through the versioned ``TableStore``. Each step reads its
inputs back from the store, which cuts lineage between steps, so a lost executor recomputes at
most one step's stage, never the whole chain. A step's fingerprint covers its version and its
inputs' fingerprints; a step whose stored fingerprint matches is skipped,
which makes an interrupted refresh resumable and a repeated one cheap.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.plans import energy
from panelspark.sources.feeds import SCHEMAS, read_table, table_path
from panelspark.sources.store import (CheckFailedError, Manifest, TableStore, fingerprint_of)

log = logging.getLogger("panelspark.refresh")


def namespace_for(folder: str) -> str:
    """The store namespace of one source folder: tables of different datasets never mix."""
    return hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]


def raw_fingerprints(spark: SparkSession, folder: str, names: Sequence[str]) -> dict[str, str]:
    """Fingerprint raw tables by file path, length and modification time, in one listing job."""
    paths = [table_path(folder, n) for n in names]
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
               .select("path", "length", "modificationTime"))
    table = F.lit(None).cast("string")
    for name, path in zip(names, paths):
        table = F.when(F.col("path").contains(path.split("/")[-1]), F.lit(name)).otherwise(table)
    rows = (listing.groupBy(table.alias("t"))
            .agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
                 .alias("h"), F.count(F.lit(1)).alias("n"))
            .collect())
    found = {r["t"]: (r["h"], r["n"]) for r in rows}
    return {n: fingerprint_of(folder, n, *found.get(n, (None, 0))) for n in names}


def clustered(df: DataFrame) -> DataFrame:
    """Sort each output file by (year, month, state), without a shuffle, so Parquet min/max
    statistics let readers filtering on a year or month skip most row groups."""
    return df.sortWithinPartitions("year", "month", "state")


@dataclass
class Step:
    """One published table: its inputs (raw table names or earlier steps) and how to build it.

    Raise ``version`` whenever ``build`` gives other rows than before; stored tables of an earlier
    version are then rebuilt.
    """

    name: str
    inputs: Sequence[str]
    build: Callable[[dict[str, DataFrame]], DataFrame]
    replace_schema: bool = True
    check: Callable[[DataFrame], None] | None = None
    version: int = 1


@dataclass
class RefreshResult:
    manifests: dict[str, Manifest] = field(default_factory=dict)
    rebuilt: list[str] = field(default_factory=list)
    failures: dict[str, str] = field(default_factory=dict)


class Refresher:
    """Runs steps against one source folder and one store, skipping steps that are current."""

    def __init__(self, spark: SparkSession, folder: str, store: TableStore | None = None,
                 as_of: dt.datetime | None = None, raw: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self.store = store or TableStore.for_namespace(spark, namespace_for(folder))
        self.as_of = as_of or dt.datetime.now(dt.timezone.utc)
        self.raw = raw or {}
        self.result = RefreshResult()
        self._known = self.store.snapshot()
        self._raw_fp: dict[str, str] = {}

    def raw_input(self, name: str) -> DataFrame:
        if name not in self.raw:
            self.raw[name] = read_table(self.spark, self.folder, name)
        return self.raw[name]

    def fingerprint(self, step: Step) -> str:
        self.prime_raw_fingerprints([n for n in step.inputs if n in SCHEMAS])
        parts = [self._raw_fp[n] if n in SCHEMAS else self.result.manifests[n].fingerprint
                 for n in step.inputs]
        return fingerprint_of(step.version, step.name, *parts)

    def prime_raw_fingerprints(self, names: Sequence[str]) -> None:
        missing = [n for n in names if n not in self._raw_fp]
        if missing:
            self._raw_fp.update(raw_fingerprints(self.spark, self.folder, missing))

    def run(self, step: Step, force: bool = False) -> Manifest:
        fp = self.fingerprint(step)
        known = self._known.get(step.name)
        if not force and known is not None and known.fingerprint == fp:
            self.result.manifests[step.name] = known
            return known
        inputs = {n: (self.raw_input(n) if n in SCHEMAS
                      else self.store.read_manifest(self.result.manifests[n]))
                  for n in step.inputs}
        manifest = self.store.write(step.name, step.build(inputs), fp,
                                    replace_schema=step.replace_schema, check=step.check)
        log.info("wrote %s: %d rows (%s)", step.name, manifest.rows, manifest.version)
        self._known[step.name] = manifest
        self.result.manifests[step.name] = manifest
        self.result.rebuilt.append(step.name)
        return manifest

    def run_all(self, chains: Sequence[Sequence[Step]], final: Sequence[Step] = (),
                force: bool = False, parallel: bool = True) -> RefreshResult:
        """Run independent chains side by side (one Spark job stream each), then ``final``.

        A failed chain is recorded and its downstream steps are not run; tables it did not
        reach keep their previous version.
        """
        self.prime_raw_fingerprints(sorted({i for ch in chains for s in ch for i in s.inputs
                                            if i in SCHEMAS}))

        def run_chain(chain: Sequence[Step]) -> None:
            for step in chain:
                try:
                    self.run(step, force=force)
                except Exception as exc:  # recorded and re-raised below for the caller
                    self.result.failures[step.name] = f"{type(exc).__name__}: {exc}"
                    return

        if parallel and len(chains) > 1:
            with ThreadPoolExecutor(max_workers=len(chains)) as pool:
                list(pool.map(run_chain, chains))
        else:
            for chain in chains:
                run_chain(chain)
        if not self.result.failures:
            run_chain(final)
        return self.result

    def read(self, name: str) -> DataFrame:
        return self.store.read_manifest(self.result.manifests[name])


def _check_panel_keys(staged: DataFrame) -> None:
    """Refuse to publish a panel without its key columns."""
    if not set(energy.KEYS) <= set(staged.columns):
        raise CheckFailedError("panel lacks its key columns")


def panel_final_steps(as_of: dt.datetime) -> list[Step]:
    """The panel, and before it the report of state-months that it will hold more than once.

    Repeated all-sector prices are part of the panel's definition, so they are reported, not refused.
    """
    inputs = ["silver_prices", "weather_monthly", "silver_generation"]
    return [
        Step("panel_repeated_keys", ["silver_prices"], lambda i: energy.panel_grain_violations(i["silver_prices"])),
        Step("monthly_state_summary", [*inputs, "panel_repeated_keys"],
             lambda i: clustered(energy.monthly_state_summary(*[i[name] for name in inputs], as_of)), check=_check_panel_keys),
    ]


def panel_steps(as_of: dt.datetime, price_input: str = "price_feed",
                generation_input: str = "generation_feed",
                weather_input: str = "weather_obs") -> tuple[list[list[Step]], list[Step]]:
    """The typed, weather and panel steps; inputs default to the raw feed tables."""
    prices = [Step("silver_prices", [price_input],
                   lambda i: energy.clean_prices(i[price_input], as_of).rows)]
    generation = [Step("silver_generation", [generation_input],
                       lambda i: energy.clean_generation(i[generation_input], as_of).rows)]
    weather = [
        Step("weather_daily", [weather_input],
             lambda i: clustered(energy.weather_daily(i[weather_input], as_of).rows)),
        Step("weather_monthly", ["weather_daily"],
             lambda i: clustered(energy.weather_monthly(i["weather_daily"], as_of))),
    ]
    # Rejects read only the raw columns they report, so they run as their own chain.
    rejects = [
        Step("price_rejects", [price_input],
             lambda i: energy.clean_prices(i[price_input], as_of).rejects),
        Step("generation_rejects", [generation_input],
             lambda i: energy.clean_generation(i[generation_input], as_of).rejects),
        Step("weather_rejects", [weather_input],
             lambda i: energy.weather_rejects(i[weather_input])),
    ]
    return [prices, generation, weather, rejects], panel_final_steps(as_of)


def needed(steps: Sequence[Step], tables: Collection[str]) -> set[str]:
    """Names of the steps that build ``tables``, with all the steps they read from."""
    inputs, found, todo = {s.name: s.inputs for s in steps}, set(), list(tables)
    while todo:
        name = todo.pop()
        if name in inputs and name not in found:
            found.add(name)
            todo += inputs[name]
    return found


def refresh_panel(spark: SparkSession, folder: str, force: bool = False,
                  as_of: dt.datetime | None = None, tables: Collection[str] = ()) -> Refresher:
    """Bring the typed tables, weather rollups and serving panel of ``folder`` up to date.

    With ``tables``, only these and what they are built from. Steps whose inputs and version are
    unchanged since they were last published are skipped. Returns the refresher, whose
    ``read(name)`` opens any table it brought up to date.
    """
    refresher = Refresher(spark, folder, as_of=as_of)
    chains, final = panel_steps(refresher.as_of)
    if tables:
        names = needed([s for chain in [*chains, final] for s in chain], tables)
        chains = [kept for chain in chains if (kept := [s for s in chain if s.name in names])]
        final = [s for s in final if s.name in names]
    result = refresher.run_all(chains, final, force=force)
    if result.failures:
        raise RuntimeError(f"refresh failed: {result.failures}")
    _LAST[(id(spark), folder)] = refresher
    return refresher


# The last refresh of each folder in this session; reused while the raw inputs are unchanged.
_LAST: dict[tuple[int, str], Refresher] = {}


def panel_tables(spark: SparkSession, folder: str, *tables: str) -> Refresher:
    """Published ``tables`` of ``folder``, refreshed first if their raw inputs changed.

    Within one session the last refresh is reused after a single listing job confirms that no
    raw input file changed; otherwise the store decides which steps to rebuild.
    """
    last = _LAST.get((id(spark), folder))
    if last is not None and set(tables) <= set(last.result.manifests):
        names = sorted(last._raw_fp)
        if raw_fingerprints(spark, folder, names) == {n: last._raw_fp[n] for n in names}:
            return last
    return refresh_panel(spark, folder, tables=tables)
