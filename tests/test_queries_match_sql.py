"""Check that each catalog query with a reference SQL statement returns exactly the same rows as that statement."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from pawledger import plain_sql
from pawledger.catalog import QUERIES
from tests.support.compare import assert_matches_sql
from tests.support.plans import assert_plan_scales, intercept_writes

QUERIES_WITH_SQL = sorted(
    path.stem
    for path in plain_sql.PACKAGE_FOLDER.glob("*/sql/*.sql")
    if path.stem in QUERIES
)


@pytest.fixture(scope="module")
def comparisons(request, spark, spark_at_scale, sample_dir, awkward_dir):
    """Run the selected comparisons concurrently, since a single small query uses only a few cores."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}
    sessions = {"sample": spark, "awkward": spark_at_scale}

    def compare_with_sql(name: str, data: str) -> int:
        result_df = QUERIES[name](sessions[data], data_dirs[data])
        assert_plan_scales(result_df)
        return assert_matches_sql(result_df, plain_sql.statement(name), data_dirs[data])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    with intercept_writes(assert_plan_scales):
        yield {
            (case["name"], case["data"]): pool.submit(compare_with_sql, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, data):
    assert comparisons[name, data].result() > 0
