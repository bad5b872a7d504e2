"""Tests that compare queries with their reference SQL on sample data, edge-case rows with hot keys, and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from reeltally.queries import all_queries, equivalent_sql, has_sql
from reeltally.sources.scratch import checkpoint
from tests.builders import make_low_threshold_session
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
EXACT_QUERY_NAMES = [name for name in QUERIES if has_sql(name)]

# Floating-point rounding can put a correlation of exactly 0.5 on either side of the threshold.
THRESHOLD_MARGIN_FILTERS = {"similar_movies_by_rating": "correlation > 0.500000001"}


@pytest.fixture(scope="module")
def results(request, spark, warehouses) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a result future per selected test. Small queries mostly wait on Spark's scheduler, so they run concurrently."""

    def run_query(name: str, warehouse: str) -> DataFrame:
        session = (
            make_low_threshold_session(spark)
            if warehouse == "odd"
            else spark.newSession()
        )
        return checkpoint(QUERIES[name](session, warehouses[warehouse]))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["warehouse"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("warehouse", ["small", "odd", "empty"])
@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_query_matches_reference_sql(results, warehouses, name, warehouse):
    condition = THRESHOLD_MARGIN_FILTERS.get(name, "true")
    assert_matches_sql(
        results[name, warehouse].result().filter(condition),
        warehouses[warehouse],
        f"SELECT * FROM ({equivalent_sql(name)}) WHERE {condition}",
    )


@pytest.mark.parametrize("warehouse", ["empty"])
@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(EXACT_QUERY_NAMES)))
def test_estimates_and_models_return_no_rows_for_empty_input(results, name, warehouse):
    assert results[name, warehouse].result().isEmpty()
