"""Test approximate query results against exact results."""

from __future__ import annotations

import pytest

from reeltally.analytics import estimates
from reeltally.queries import estimates as queries
from tests.comparison import GENRES_SQL, run_reference_sql, collect_rows


@pytest.fixture(params=["medium", "odd"])
def folder(request, warehouses) -> str:
    return warehouses[request.param]


def assert_counts_close(estimated: dict, exact: dict) -> None:
    """Assert that at least 99% of estimates are within 5% or 2 users, and all are within 25% or 5 users."""
    assert estimated.keys() == exact.keys()
    errors = [(abs(estimated[key] - count), count) for key, count in exact.items()]
    assert sum(error <= max(2, 0.05 * count) for error, count in errors) >= 0.99 * len(
        errors
    )
    assert all(error <= max(5, 0.25 * count) for error, count in errors)


def to_value_by_key(rows: list[tuple]) -> dict:
    return {row[:-1]: row[-1] for row in rows}


def test_movie_audience(spark, folder):
    exact = run_reference_sql(
        folder,
        "SELECT movie_id, count(*), count(DISTINCT user_id) FROM reviews GROUP BY 1",
    )
    assert_counts_close(
        to_value_by_key(collect_rows(queries.approx_movie_audience(spark, folder))),
        to_value_by_key(exact),
    )


def test_genre_reach(spark, folder):
    exact = run_reference_sql(
        folder,
        f"""
        WITH seen AS (
            SELECT genre, CAST(date_trunc('month', loaded_on) AS DATE) AS month, user_id
            FROM reviews JOIN {GENRES_SQL} USING (movie_id) WHERE user_id IS NOT NULL
        )
        SELECT genre, m.month, reviews, count(DISTINCT user_id)
        FROM (SELECT genre, month, count(*) AS reviews FROM seen GROUP BY ALL) m JOIN seen USING (genre)
        WHERE date_diff('month', seen.month, m.month) BETWEEN 0 AND 11 GROUP BY ALL
        """,
    )
    assert_counts_close(
        to_value_by_key(collect_rows(queries.approx_genre_reach(spark, folder))),
        to_value_by_key(exact),
    )


def assert_frequent_movies(actual: list[tuple], exact: dict) -> None:
    total = sum(exact.values())
    estimated = {movie_id: count for movie_id, _, count in actual}
    assert len(estimated) == len(actual)
    assert {
        movie_id for movie_id, count in exact.items() if count > total / 1000
    } <= estimated.keys()
    assert all(
        abs(count - exact[movie_id]) <= total / 2000 <= exact[movie_id]
        for movie_id, count in estimated.items()
    )


def test_most_reviewed(spark, folder):
    exact = dict(
        run_reference_sql(folder, "SELECT movie_id, count(*) FROM reviews GROUP BY 1")
    )
    assert_frequent_movies(
        collect_rows(queries.approx_most_reviewed(spark, folder)), exact
    )


def test_most_reviewed_when_long_tail_exceeds_sketch_capacity(spark):
    reviews_df = spark.range(400_000, numPartitions=3).selectExpr(
        "if(id < 90000, bigint(sqrt(id)), id) AS movie_id"
    )
    movies_df = spark.range(0).selectExpr("id AS movie_id", "'' AS title")
    exact = dict(collect_rows(reviews_df.groupBy("movie_id").count()))
    assert_frequent_movies(
        collect_rows(estimates.approx_most_reviewed(movies_df, reviews_df)), exact
    )


def test_threshold_quantiles(spark, folder):
    sql_by_metric = {
        "movie_reviews": "SELECT count(*) FROM reviews GROUP BY movie_id",
        "movie_mean": "SELECT avg(rating) FROM reviews WHERE isfinite(rating) GROUP BY movie_id",
        "delay_days": "SELECT loaded_on - CAST(rated_at AS DATE) FROM reviews WHERE rated_at IS NOT NULL",
    }
    values = {
        metric: [round(value, 9) for (value,) in run_reference_sql(folder, sql)]
        for metric, sql in sql_by_metric.items()
    }
    actual = collect_rows(queries.approx_threshold_quantiles(spark, folder))
    assert sorted(row[:2] for row in actual) == [
        (metric, pct) for metric in sorted(sql_by_metric) for pct in estimates.PERCENTS
    ]
    for metric, pct, count, estimate in actual:
        estimate = round(estimate, 9)
        assert count == len(values[metric]) and estimate in values[metric]
        assert (
            sum(value < estimate for value in values[metric])
            <= (pct / 100 + 0.001) * count
        )
        assert (
            sum(value <= estimate for value in values[metric])
            >= (pct / 100 - 0.001) * count
        )


def assert_overlaps_close(actual: list[tuple], exact: dict) -> None:
    estimated = to_value_by_key(actual)
    similar_pairs = {pair for pair, jaccard in exact.items() if jaccard >= 0.4}
    assert len(estimated) == len(actual)
    assert similar_pairs and len(similar_pairs & estimated.keys()) >= 0.9 * len(
        similar_pairs
    )
    assert all(exact[pair] >= 0.2 for pair in estimated)
    assert sum(
        abs(jaccard - exact[pair]) <= 0.1 for pair, jaccard in estimated.items()
    ) >= 0.95 * len(actual)


def test_audience_overlap(spark, folder):
    exact = run_reference_sql(
        folder,
        """
        WITH sized AS (
            SELECT *, count(*) OVER (PARTITION BY movie_id) AS size
            FROM (SELECT DISTINCT user_id, movie_id FROM reviews WHERE user_id IS NOT NULL) QUALIFY size > 10
        )
        SELECT a.movie_id, b.movie_id, count(*) / (a.size + b.size - count(*))
        FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
        GROUP BY a.movie_id, b.movie_id, a.size, b.size
        """,
    )
    assert_overlaps_close(
        collect_rows(queries.approx_audience_overlap(spark, folder)),
        to_value_by_key(exact),
    )


def test_audience_overlap_when_audiences_far_exceed_sketch_size(spark):
    """Movie m is reviewed by 3,000 consecutive user IDs starting at 250 * m."""
    reviews_df = spark.range(60_000).selectExpr(
        "id DIV 3000 AS movie_id", "id DIV 3000 * 250 + id % 3000 AS user_id"
    )
    exact = {
        (a, b): max(12 - b + a, 0) / (12 + b - a) for b in range(20) for a in range(b)
    }
    assert_overlaps_close(
        collect_rows(estimates.approx_audience_overlap(reviews_df)), exact
    )
