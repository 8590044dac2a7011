"""Rate-card jobs, controls and closed-form forecasts equal their plain-SQL restatements in DuckDB."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck
from conftest import data_root
from parcelflow.plans import controls, controls_sql, forecasting, forecasting_sql, stages, stages_sql

JOBS = [(stages, stages_sql), (forecasting, forecasting_sql), (controls, controls_sql)]
CASES = [(jobs, sqls, n) for jobs, sqls in JOBS for n in dir(sqls) if n.endswith("_SQL")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("jobs,sqls,const", CASES, ids=[c[2].lower()[:-4] for c in CASES])
def test_job_matches_sql(spark, jobs, sqls, const, scale):
    folder = os.path.join(data_root(), scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} data set")
    job = getattr(jobs, const[: -len("_SQL")].lower())
    assert_same(job(spark, folder), duck(folder), getattr(sqls, const))
