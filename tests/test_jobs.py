"""Tests comparing each named job with its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import inspect
import re
from concurrent.futures import Future, ThreadPoolExecutor, wait
from importlib import import_module
from importlib.util import find_spec

import pytest

from daybrief.cli import Job, discover_jobs
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    get_physical_plan,
    capture_plans,
    sample_data,
    session_with,
)

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if "data_dir" in inspect.signature(job).parameters
}
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow"
)

# Jobs without reference SQL return no rows on empty input, except these, which emit every date or hour in a range.
CALENDAR_ROWS = {
    "approx_rolling_active_users": 3 * 60,
    "hourly_users_forecast": 2 * 168,
    "late_data_nowcast": 5 * 31,
}


def get_reference_sql(job: Job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def check(job: Job, spark, data_dir: str) -> int:
    result_df = job(spark, data_dir)
    reference_sql = get_reference_sql(job)
    assert not UNSCALABLE_OPERATORS.search(get_physical_plan(result_df))
    return (
        assert_matches_sql(result_df, reference_sql, data_dir)
        if reference_sql
        else len(result_df.collect())
    )


@pytest.fixture(scope="module")
def executed_plans(spark):
    return capture_plans(spark)


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_data, empty_data, executed_plans):
    """Run the checks for all selected tests concurrently, since query planning dominates their runtime."""
    args_by_test = {
        "test_on_sample_tables": (spark, sample_data("sf0.01")),
        "test_on_awkward_tables": (
            session_with(spark, LARGE_DATA_SETTINGS),
            awkward_data,
        ),
        "test_on_empty_tables": (session_with(spark, {}), empty_data),
    }
    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(6) as pool:
        for test in request.session.items:
            if test.module is request.module and test.originalname in args_by_test:
                futures[test.name] = pool.submit(
                    check,
                    JOBS[test.callspec.params["name"]],
                    *args_by_test[test.originalname],
                )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
def test_on_sample_tables(request, outcomes, name):
    assert outcomes[request.node.name].result() > 0


@pytest.mark.parametrize("name", JOBS)
def test_on_awkward_tables(request, outcomes, name):
    assert outcomes[request.node.name].result() > 0


@pytest.mark.parametrize("name", JOBS)
def test_on_empty_tables(request, outcomes, name):
    row_count = outcomes[request.node.name].result()
    assert get_reference_sql(JOBS[name]) or row_count == CALENDAR_ROWS.get(name, 0)


def test_executed_plans_contain_no_unscalable_operators(
    spark, empty_data, outcomes, executed_plans
):
    JOBS["daily_report"](spark, empty_data)
    wait(outcomes.values())
    plans = executed_plans()
    assert any("WriteFiles" in plan and "HashAggregate" in plan for plan in plans)
    assert [plan for plan in plans if UNSCALABLE_OPERATORS.search(plan)] == []
