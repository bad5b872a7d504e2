"""Test bootstrap estimates of mean ratings against a reference that resamples individual users."""

from __future__ import annotations

import numpy as np
import pytest

from reeltally.analytics import confidence
from reeltally.sources.warehouse import Warehouse
from tests.comparison import assert_rows, run_reference_sql, collect_rows
from tests.volume import generate_random_reviews

USER_TOTALS_SQL = """
    SELECT movie_id, list(total), list(ratings) FROM (
        SELECT movie_id, sum(rating) AS total, count(*) AS ratings
        FROM (SELECT *, row_number() OVER () AS row_no FROM reviews) WHERE isfinite(rating)
        GROUP BY movie_id, user_id, CASE WHEN user_id IS NULL THEN row_no END
    ) GROUP BY movie_id HAVING sum(ratings) > 10
"""


@pytest.mark.parametrize(
    ("warehouse", "kinds_per_part"), [("small", 2000), ("small", 3), ("odd", 2000)]
)
def test_estimates_are_close_to_reference_bootstrap(
    spark, warehouses, monkeypatch, warehouse, kinds_per_part
):
    monkeypatch.setattr(confidence, "KINDS_PER_PART", kinds_per_part)
    user_totals = {
        movie_id: np.array(stats, float)
        for movie_id, *stats in run_reference_sql(
            warehouses[warehouse], USER_TOTALS_SQL
        )
    }
    actual = collect_rows(
        confidence.rating_confidence(Warehouse(spark, warehouses[warehouse]).reviews)
    )
    expected_stats = [
        (movie_id, int(n.sum()), len(n), totals.sum() / n.sum())
        for movie_id, (totals, n) in user_totals.items()
    ]
    assert_rows([row[:4] for row in actual], expected_stats)

    rng = np.random.default_rng(1)
    errors = []
    in_range = []
    for movie_id, _, n_users, _, probability, ci_lower, ci_upper in actual:
        sums, counts = user_totals[movie_id][
            :, rng.integers(n_users, size=(8000, n_users))
        ].sum(axis=2)
        bounds = np.percentile(sums / counts, (2, 8, 92, 98), method="inverted_cdf") + (
            -1e-9,
            1e-9,
            -1e-9,
            1e-9,
        )
        errors.append(abs(probability - np.mean(sums / counts > 4)))
        in_range.append(
            bounds[0] <= ci_lower <= bounds[1]
            and bounds[2] <= ci_upper <= bounds[3]
            and ci_lower <= ci_upper
        )
    assert max(errors) <= 0.15
    assert min(np.mean(np.array(errors) <= 0.05), np.mean(in_range)) >= 0.95


def test_bootstrap_uses_default_parallelism_for_small_input(spark, monkeypatch):
    original_estimates = confidence._estimates
    partition_counts = []

    def estimates_spy(parts_df, *args):
        partition_counts.append(parts_df.rdd.getNumPartitions())
        return original_estimates(parts_df, *args)

    monkeypatch.setattr(confidence, "_estimates", estimates_spy)
    assert (
        confidence.rating_confidence(
            generate_random_reviews(spark, 500, 10, 100)
        ).count()
        == 100
    )
    assert partition_counts == [spark.sparkContext.defaultParallelism]
