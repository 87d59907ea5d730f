"""Each query with reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from panelspark.plans import jobs
from panelspark.plans.sql import available, reference_sql
from tests.conftest import assert_same, data_dir, duck_for

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def dataset(request):
    folder = data_dir(request.param)
    return folder, duck_for(folder)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    df = getattr(jobs, name)(spark, folder)
    ignore = {"transformed_at", "ingested_at"} if name.startswith("land_") else {"transformed_at"}
    assert_same(df, con, reference_sql(name), ignore=ignore)
