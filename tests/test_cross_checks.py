"""Check that every plan expressible in plain SQL returns the same rows as its reference query.

The edge-case dataset runs with a very low hot-key split threshold and a time zone far from UTC.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress

import pyarrow as pa
import pytest

from harborspark.plans.cross_checks import load_cross_check_sql, has_cross_check
from harborspark.plans.index import discover_plans
from harborspark.scaling.hot_keys import MIN_SLICE_ROWS_SETTING
from harborspark.session import configured
from tests.support import assert_same_rows, run_duckdb

PLANS = discover_plans()
SETTINGS_BY_DATASET = {
    "sample_data": {},
    "awkward_data": {
        MIN_SLICE_ROWS_SETTING: "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    },
}


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[str, Future]]:
    """Yield a future for each selected test's plan. Small jobs mostly idle, so they run concurrently."""

    def run_plan(plan: str, data_dir: str, settings: dict[str, str]) -> pa.Table:
        session = spark.newSession()
        with configured(session, settings):
            return PLANS[plan](session, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        futures = {}
        for test in request.session.items:
            if test.module is request.module:
                plan, dataset = (
                    test.callspec.params["plan"],
                    test.callspec.params["dataset"],
                )
                with suppress(pytest.skip.Exception):
                    data_dir = request.getfixturevalue(dataset)
                    futures[test.nodeid] = pool.submit(
                        run_plan, plan, data_dir, SETTINGS_BY_DATASET[dataset]
                    )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", [name for name in PLANS if has_cross_check(name)])
@pytest.mark.parametrize("dataset", SETTINGS_BY_DATASET)
def test_plan_matches_reference_sql(request, results, dataset, plan):
    expected = run_duckdb(request.getfixturevalue(dataset), load_cross_check_sql(plan))
    assert expected.num_rows, "the data should give the plan something to find"
    assert_same_rows(results[request.node.nodeid].result(), expected)
