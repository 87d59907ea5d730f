"""A versioned table store on any Hadoop-compatible filesystem, using only Spark's readers and writers.

Each table is a folder. Every write goes to a fresh version folder; only after the data is fully
written (and any checks pass) is a small manifest appended under ``_manifests``. Readers open the
version named by the newest manifest, so a reader never sees a half-written table and a failed
write leaves the previous version readable. Manifests also record an input fingerprint, which
lets a restarted refresh skip tables whose inputs have not changed.

Old versions are kept for readers still holding them; retention is an operations concern.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.session import work_root

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("committed_ms", T.LongType()),
])


class SchemaChangedError(RuntimeError):
    """Raised when a keep-schema overwrite would change the stored table's columns or types."""


class CheckFailedError(RuntimeError):
    """Raised when a pre-publish check rejects a staged version; the old version stays current."""


@dataclass(frozen=True)
class Manifest:
    table: str
    version: str
    path: str
    fingerprint: str
    rows: int
    schema_json: str
    committed_ms: int


def fingerprint_of(*parts: object) -> str:
    """A stable short hash of the given values (code version, parameters, input fingerprints)."""
    text = json.dumps([str(p) for p in parts])
    return hashlib.sha256(text.encode()).hexdigest()[:24]


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint a file or folder by the path, length and modification time of each file.

    Uses the binaryFile source without reading contents, and folds the listing in Spark, so the
    driver sees one number however many files there are.
    """
    listing = (spark.read.format("binaryFile").load(path)
               .select(F.xxhash64("path", "length", "modificationTime").alias("h")))
    row = listing.agg(F.sum(F.col("h").cast("decimal(38,0)")).alias("s"),
                      F.count(F.lit(1)).alias("n")).first()
    return fingerprint_of(path, row["s"], row["n"])


class TableStore:
    """Versioned tables under ``root``; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_namespace(cls, spark: SparkSession, namespace: str) -> "TableStore":
        """A store under the session's shared work folder, one namespace per dataset."""
        return cls(spark, f"{work_root(spark)}/panelspark/{namespace}")

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current(self, name: str) -> Manifest | None:
        """The newest committed manifest of ``name``, or None if it was never written."""
        try:
            manifests = self.spark.read.schema(MANIFEST_SCHEMA).json(
                f"{self._table_dir(name)}/_manifests/*").coalesce(1)
            row = manifests.orderBy(F.col("committed_ms").desc(), F.col("version").desc()).first()
        except AnalysisException:
            return None
        return Manifest(**row.asDict()) if row else None

    def snapshot(self) -> dict[str, Manifest]:
        """The newest manifest of every table in the store, read in one Spark job."""
        try:
            # Manifests are tiny files, one per published version: read them in a single task
            # rather than one task per file.
            manifests = self.spark.read.schema(MANIFEST_SCHEMA) \
                .json(f"{self.root}/*/_manifests/*").coalesce(1)
            latest = manifests.groupBy("table").agg(
                F.max_by(F.struct(*MANIFEST_SCHEMA.fieldNames()),
                         F.struct("committed_ms", "version")).alias("m")).select("m.*")
            rows = latest.collect()
        except AnalysisException:
            return {}
        return {r["table"]: Manifest(**r.asDict()) for r in rows}

    def read_manifest(self, manifest: Manifest) -> DataFrame:
        """Open the version a manifest names."""
        return self.spark.read.schema(T.StructType.fromJson(json.loads(manifest.schema_json))) \
            .parquet(manifest.path)

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str) -> DataFrame:
        manifest = self.current(name)
        if manifest is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.schema(T.StructType.fromJson(json.loads(manifest.schema_json))) \
            .parquet(manifest.path)

    def is_current(self, name: str, fingerprint: str) -> bool:
        manifest = self.current(name)
        return manifest is not None and manifest.fingerprint == fingerprint

    def stage(self, name: str, df: DataFrame, fingerprint: str = "",
              replace_schema: bool = True, partition_by: list[str] | None = None) -> Manifest:
        """Write ``df`` as a new, not yet published version and return its manifest.

        ``replace_schema=False`` refuses a schema different from the stored one. The row count
        comes from an observation on the write itself: one pass, no extra count.
        """
        if not replace_schema:
            stored = self.current(name)
            if stored is not None:
                old = T.StructType.fromJson(json.loads(stored.schema_json))
                if [(f.name, f.dataType) for f in old] != [(f.name, f.dataType) for f in df.schema]:
                    raise SchemaChangedError(
                        f"{name}: stored schema {old.simpleString()} differs from "
                        f"{df.schema.simpleString()}")
        version = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"
        path = f"{self._table_dir(name)}/v-{version}"
        observation = Observation(f"rows_{name}_{version}".replace("-", "_"))
        writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        rows = int(observation.get.get("rows", 0))
        return Manifest(name, version, path, fingerprint, rows, df.schema.json(), 0)

    def commit(self, manifest: Manifest) -> Manifest:
        """Publish a staged version: append its manifest, which readers then pick up."""
        committed = Manifest(**{**manifest.__dict__, "committed_ms": int(time.time() * 1000)})
        self.spark.createDataFrame([tuple(committed.__dict__.values())], MANIFEST_SCHEMA) \
            .coalesce(1).write.mode("errorifexists") \
            .json(f"{self._table_dir(manifest.table)}/_manifests/{manifest.version}.json")
        return committed

    def write(self, name: str, df: DataFrame, fingerprint: str = "", replace_schema: bool = True,
              check=None, partition_by: list[str] | None = None) -> Manifest:
        """Stage ``df``, run ``check`` on the staged data, then publish it.

        ``check`` gets the staged DataFrame and may raise ``CheckFailedError`` to keep the old
        version current.
        """
        staged = self.stage(name, df, fingerprint, replace_schema, partition_by)
        if check is not None:
            check(self.read_manifest(staged))
        return self.commit(staged)
