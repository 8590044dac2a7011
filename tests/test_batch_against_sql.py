"""Every batch job equals its plain-SQL restatement, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck
from parcelflow.plans import batch, batch_sql
from conftest import data_root

CASES = sorted(n[: -len("_SQL")].lower() for n in dir(batch_sql) if n.endswith("_SQL"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, name, scale):
    folder = os.path.join(data_root(), scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} data set")
    job = getattr(batch, name)
    assert_same(job(spark, folder), duck(folder), getattr(batch_sql, name.upper() + "_SQL"))
