"""Published tables are atomic and versioned, and an interrupted daily job resumes."""

from __future__ import annotations

import json
import os
import shutil
import uuid

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from panelspark.plans import jobs
from panelspark.plans.refresh import panel_tables
from panelspark.session import work_root
from panelspark.sources.feeds import FEED_PAGES
from panelspark.sources.store import CheckFailedError, SchemaChangedError, TableStore
from tests.conftest import data_dir


@pytest.fixture
def store(spark):
    return TableStore(spark, f"{work_root(spark)}/test-store-{uuid.uuid4().hex}")


def test_failed_check_keeps_previous_version(spark, store):
    store.write("t", spark.range(3))
    def refuse(_df):
        raise CheckFailedError("no")
    with pytest.raises(CheckFailedError):
        store.write("t", spark.range(10), check=refuse)
    assert store.read("t").count() == 3


def test_keep_schema_refuses_change(spark, store):
    store.write("t", spark.range(3), replace_schema=False)
    with pytest.raises(SchemaChangedError):
        store.write("t", spark.range(3).withColumn("x", F.lit(1)), replace_schema=False)
    store.write("t", spark.range(5), replace_schema=False)
    assert store.read("t").count() == 5
    store.write("t", spark.range(2).withColumn("x", F.lit(1)))
    assert store.read("t").columns == ["id", "x"]


def test_rows_written_come_from_the_write(spark, store):
    manifest = store.write("t", spark.range(7))
    assert manifest.rows == 7
    assert store.snapshot()["t"].version == manifest.version


def _generation_pages(folder, statuses):
    """Made-up archived pages of one generation request, with these HTTP statuses."""
    record = {"period": "2024-01", "location": "TX", "sectorid": "99", "fueltypeid": "NG"}
    body = [json.dumps({"response": {"total": "4", "data": [record | {"generation": str(i)}] * 2}}) for i in range(len(statuses))]
    rows = [(i, "eia_generation", 1, None, None, None, 2 * i, 2, status, None, body[i] if status == 200 else None, None)
            for i, status in enumerate(statuses)]
    spark = SparkSession.getActiveSession()
    spark.createDataFrame(rows, FEED_PAGES).write.mode("overwrite").parquet(f"{folder}/feed_pages.parquet")


def test_repeated_panel_keys_are_listed_before_the_panel_is_published(spark):
    tables = panel_tables(spark, data_dir("odd"), "monthly_state_summary")
    listed, panel = (tables.result.manifests[name] for name in ("panel_repeated_keys", "monthly_state_summary"))
    assert listed.committed_ms <= panel.committed_ms
    keys = ["state", "year", "month"]
    want = tables.read("monthly_state_summary").groupBy(*keys).count().where("count > 1").collect()
    got = tables.store.read_manifest(listed).select(*keys, "rows").collect()
    assert want and sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def test_prices_are_read_without_the_weather(spark, tmp_path):
    source, alone = f"{data_dir('sf0.001')}/price_feed.parquet", tmp_path / "price_feed.parquet"
    (shutil.copytree if os.path.isdir(source) else shutil.copy)(source, alone)
    assert jobs.latest_prices(spark, str(tmp_path)).count() > 0
