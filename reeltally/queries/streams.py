"""Streaming jobs backfilled from the warehouse. Each job is stopped and resumed between deliveries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reeltally.sources.replay import replay_files, replay_reviews
from reeltally.sources.scratch import create_scratch_folder
from reeltally.sources.text import stream_lines
from reeltally.sources.warehouse import Warehouse, stream_reviews
from reeltally.streaming.job import StreamJob
from reeltally.streaming.movies import (
    ReviewCounts,
    TopRated,
    TopRatedAlerts,
    TrendingWindows,
)
from reeltally.streaming.reviews import DistinctReviews, LatestRatings, RatingSessions


def _backfill(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[[DataFrame, str], StreamJob],
) -> DataFrame:
    landing_dir = create_scratch_folder(spark, "landing")
    job_dir = create_scratch_folder(spark, "stream")
    for _ in replay_reviews(Warehouse(spark, data_dir).reviews, landing_dir):
        job = job_factory(stream_reviews(spark, landing_dir), job_dir)
        job.catch_up()
    return job.read()


def stream_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain review counts with titles as catalog and review files arrive in any order."""
    warehouse = Warehouse(spark, data_dir)
    landing_dir = create_scratch_folder(spark, "landing")
    job_dir = create_scratch_folder(spark, "stream")
    movies_dir = f"{landing_dir}/movies"
    reviews_dir = f"{landing_dir}/reviews"
    for _ in zip(
        replay_files(warehouse.movie_lines, movies_dir),
        replay_files(warehouse.review_lines, reviews_dir),
    ):
        job = ReviewCounts(
            stream_lines(spark, movies_dir), stream_lines(spark, reviews_dir), job_dir
        )
        job.catch_up()
    return job.read()


def stream_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the published top-rated list through upserts and deletes."""
    movies = Warehouse(spark, data_dir).movies
    return _backfill(
        spark, data_dir, lambda reviews, job_dir: TopRated(reviews, movies, job_dir)
    )


def stream_top_rated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a daily load moves a movie onto or off the top-rated list."""
    return _backfill(spark, data_dir, TopRatedAlerts)


def stream_trending_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trending movies by on-time review count in each four-week sliding window."""
    return _backfill(spark, data_dir, TrendingWindows)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the review stream, regardless of how far apart duplicates arrive."""
    return _backfill(spark, data_dir, DistinctReviews)


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest rating per user and movie. Older reviews that arrive late never overwrite it."""
    return _backfill(spark, data_dir, LatestRatings)


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's reviews to distinguish bulk rating from rating after watching."""
    return _backfill(spark, data_dir, RatingSessions)
