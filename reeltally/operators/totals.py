"""Per-movie counts, sums and means.

*Totals* are ``(movie_id, review_count, rated_count, rating_sum)``: the number of reviews, the number with a
rating, and the sum of those ratings. Unlike means, they are additive across batches. Spark partially
aggregates them before the shuffle, so even a movie with a third of all reviews causes no skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.ratings import (
    AVG_RATING_THRESHOLD,
    COUNT_THRESHOLD,
    finite_rating,
    is_top_rated,
)
from reeltally.operators.skew import estimate_partitions

METRIC_COLUMNS = ("review_count", "rated_count", "rating_sum")
TOTALS_SCHEMA = (
    "movie_id bigint, review_count bigint, rated_count bigint, rating_sum double"
)

_PAIR_KEYS = ("user_id", "movie_id")


def review_counts(reviews: DataFrame) -> DataFrame:
    """Return ``(movie_id, review_count)``, counting reviews with or without a rating."""
    return reviews.groupBy("movie_id").agg(F.count("*").alias("review_count"))


def rating_totals(reviews: DataFrame, *also_by: Column | str) -> DataFrame:
    """Aggregate totals by movie and any ``also_by`` columns. A NaN rating makes the sum NaN."""
    return reviews.groupBy(*also_by, "movie_id").agg(
        F.count("*").alias("review_count"),
        F.count("rating").alias("rated_count"),
        F.coalesce(F.sum("rating"), F.lit(0.0)).alias("rating_sum"),
    )


def finite_totals(reviews: DataFrame, *also_by: Column | str) -> DataFrame:
    """Compute ``rating_totals``, treating NaN and infinite ratings as null."""
    return rating_totals(reviews.withColumn("rating", finite_rating()), *also_by)


def archive_as_totals(archived: DataFrame) -> DataFrame:
    """Convert archived subtotals to totals. Rows without a sum count as unrated so they do not dilute means."""
    return archived.select(
        "movie_id",
        "review_count",
        F.when(F.col("rating_sum").isNotNull(), F.col("review_count"))
        .otherwise(0)
        .alias("rated_count"),
        F.coalesce("rating_sum", F.lit(0.0)).alias("rating_sum"),
    )


def merge_totals(*batches: DataFrame) -> DataFrame:
    """Sum the counts or totals of separate batches into one row per movie."""
    combined_df = reduce(DataFrame.unionByName, batches)
    sums = [
        F.sum(name).alias(name)
        for name in METRIC_COLUMNS
        if name in combined_df.columns
    ]
    return combined_df.groupBy("movie_id").agg(*sums)


def with_average(totals: DataFrame) -> DataFrame:
    """Add ``avg_rating`` as ``rating_sum / rated_count``, or null if there are no ratings."""
    return totals.withColumn("avg_rating", F.try_divide("rating_sum", "rated_count"))


def average_ratings(totals: DataFrame) -> DataFrame:
    """Return ``(movie_id, avg_rating, review_count)``, counting only rated reviews."""
    return with_average(totals).select(
        "movie_id", "avg_rating", F.col("rated_count").alias("review_count")
    )


def filter_reviewed(stats: DataFrame) -> DataFrame:
    """Keep movies with at least one review."""
    return stats.filter(F.col("review_count") > 0)


def filter_top_rated(
    stats: DataFrame,
    count_above: int = COUNT_THRESHOLD,
    avg_above: float = AVG_RATING_THRESHOLD,
) -> DataFrame:
    """Keep movies whose ``review_count`` and unrounded ``avg_rating`` are strictly above the thresholds."""
    return stats.filter(
        is_top_rated(F.col("review_count"), F.col("avg_rating"), count_above, avg_above)
    )


def audiences(reviews: DataFrame) -> DataFrame:
    """Return distinct ``(user_id, movie_id)`` pairs regardless of rating, excluding null user ids."""
    pairs = (
        _repartition_by_user_and_movie(reviews).select("user_id", "movie_id").distinct()
    )
    return pairs.sortWithinPartitions("movie_id", "user_id")


def votes(reviews: DataFrame, partition_cols: Sequence[str] = _PAIR_KEYS) -> DataFrame:
    """Return ``(user_id, movie_id, vote, ratings)``: the mean and count of finite ratings per user and movie.

    ``partition_cols`` must be determined by user and movie. They are kept, so joining on them avoids a reshuffle.
    """
    return (
        _repartition_by_user_and_movie(
            reviews.filter(finite_rating().isNotNull()), partition_cols
        )
        .groupBy(
            *_PAIR_KEYS, *(name for name in partition_cols if name not in _PAIR_KEYS)
        )
        .agg(F.avg("rating").alias("vote"), F.count("*").alias("ratings"))
        .sortWithinPartitions("movie_id", "user_id")
    )


def _repartition_by_user_and_movie(
    reviews: DataFrame, keys: Sequence[str] = _PAIR_KEYS
) -> DataFrame:
    """Drop null user ids, then count and repartition batch input into bounded partitions that co-locate each pair.

    Few pairs repeat, so map-side aggregation would save nothing and hold a task's whole input in memory.
    The partitions are also small enough to sort, which greatly improves compression on disk and in later shuffles.
    """
    identified_df = reviews.filter(F.col("user_id").isNotNull())
    return (
        identified_df
        if identified_df.isStreaming
        else identified_df.repartition(estimate_partitions(identified_df), *keys)
    )
