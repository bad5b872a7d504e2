"""Test that scoring iterations shuffle only per-movie values, regardless of the number of users."""

from __future__ import annotations

from reeltally.analytics import scoring
from reeltally.operators.skew import HOT_KEY_ROWS_SETTING
from tests.comparison import assert_rows, collect_rows
from tests.volume import generate_random_reviews, measure_shuffle_bytes

NUM_USERS = 40_000


def measure_shuffle_bytes_per_user(spark, score_fn) -> float:
    reviews_df = generate_random_reviews(spark, NUM_USERS, 2, 100)
    return (
        measure_shuffle_bytes(spark, lambda: score_fn(reviews_df, iterations=5))
        / NUM_USERS
    )


def test_trust_weights_are_not_shuffled(spark):
    assert measure_shuffle_bytes_per_user(spark, scoring.trust_weighted_ratings) < 80


def test_user_biases_are_not_shuffled(spark):
    assert measure_shuffle_bytes_per_user(spark, scoring.bias_adjusted_ratings) < 80


def test_random_walk_user_probabilities_are_not_shuffled(spark):
    assert measure_shuffle_bytes_per_user(spark, scoring.related_movies_by_walk) < 100


def test_hot_user_does_not_trigger_edge_shuffle_per_iteration(spark):
    reviews_df = generate_random_reviews(spark, NUM_USERS, 2, 100)
    reviews_df = reviews_df.union(
        reviews_df.filter("user_id < 500").withColumn("user_id", reviews_df.user_id * 0)
    )
    expected = collect_rows(scoring.bias_adjusted_ratings(reviews_df, iterations=6))
    results = []
    reviews_df.sparkSession.conf.set(HOT_KEY_ROWS_SETTING, "50")
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: results.append(scoring.bias_adjusted_ratings(reviews_df, iterations=6)),
    )
    assert_rows(results[0], expected)
    assert shuffle_bytes / NUM_USERS < 80
