"""Test that every job with a reference SQL query matches its result on dirty data."""

import importlib
import importlib.util
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.cli import discover_jobs
from shelfcast.plans.forecasts import custom_series_forecaster, dated_series_forecaster
from tests.support import assert_matches_sql, physical_plan

USER_CODE_JOBS = (custom_series_forecaster, dated_series_forecaster)


def stated_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


@pytest.fixture(scope="module", params=["dirty_dir", "hostile_dir"])
def comparisons(request, spark):
    """Yield a comparison future per selected job, run concurrently as each barely uses one core."""
    data_dir = request.getfixturevalue(request.param)

    def compare(job):
        result_df = job(spark, data_dir)
        assert_matches_sql(result_df, stated_sql(job), data_dir)
        expensive_operators = re.findall(
            r"Cartesian|NestedLoop|\w*Python", physical_plan(result_df)
        )
        assert expensive_operators == (
            ["ArrowEvalPython"] if job in USER_CODE_JOBS else []
        )

    items = [item for item in request.session.items if item.module is request.module]
    selected_jobs = [item.callspec.params["job"] for item in items]
    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(compare, job) for job in selected_jobs}


@pytest.mark.parametrize("job", list(filter(stated_sql, discover_jobs().values())))
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
