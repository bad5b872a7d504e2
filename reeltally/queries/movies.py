"""Movie rankings, statistics and rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import history, rankings, scoring, statistics
from reeltally.sources.warehouse import Warehouse


def popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all reviewed movies by ascending review count."""
    warehouse = Warehouse(spark, data_dir)
    return rankings.popularity_ranking(warehouse.movies, warehouse.reviews)


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies with more than 10 ratings and a mean above 4.0, sorted by ascending mean."""
    warehouse = Warehouse(spark, data_dir)
    return rankings.top_rated_movies(warehouse.movies, warehouse.reviews)


def all_time_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-rated list from archived subtotals combined with current reviews."""
    warehouse = Warehouse(spark, data_dir)
    return rankings.all_time_top_rated(
        warehouse.movies, warehouse.reviews, warehouse.archived_totals
    )


def weighted_rating_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rated movies by descending weighted rating, shrinking small samples toward the global mean."""
    warehouse = Warehouse(spark, data_dir)
    return rankings.weighted_rating_ranking(warehouse.movies, warehouse.reviews)


def top_rated_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best top-rated movies in each genre."""
    warehouse = Warehouse(spark, data_dir)
    return rankings.top_rated_per_genre(warehouse.movies, warehouse.reviews)


def top_rated_one_vote_each(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top-rated list before and after deduplicating ratings by user and movie."""
    warehouse = Warehouse(spark, data_dir)
    return rankings.top_rated_one_vote_each(warehouse.movies, warehouse.reviews)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies that would qualify as top-rated under alternative thresholds."""
    return rankings.threshold_sweep(Warehouse(spark, data_dir).reviews)


def monthly_popularity_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten most reviewed movies with their rank in the previous month."""
    warehouse = Warehouse(spark, data_dir)
    return rankings.monthly_popularity_chart(warehouse.movies, warehouse.reviews)


def movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, totals and mean rating for every movie ID, including unreviewed and unknown movies."""
    warehouse = Warehouse(spark, data_dir)
    return statistics.movie_stats(warehouse.movies, warehouse.reviews)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, spread and histogram of each movie's ratings."""
    return statistics.rating_distribution(Warehouse(spark, data_dir).reviews)


def popularity_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's popularity rank and the cumulative share of reviews at that rank."""
    return statistics.popularity_long_tail(Warehouse(spark, data_dir).reviews)


def genre_decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movie count, review count and mean rating by genre and decade, with subtotals."""
    warehouse = Warehouse(spark, data_dir)
    return statistics.genre_decade_summary(warehouse.movies, warehouse.reviews)


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each movie's daily review count relative to the preceding four weeks."""
    return history.review_bursts(Warehouse(spark, data_dir).reviews)


def rating_before_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with the movie's running count and mean immediately before it."""
    return history.rating_before_review(Warehouse(spark, data_dir).reviews)


def top_rated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each movie qualified as top-rated."""
    return history.top_rated_history(Warehouse(spark, data_dir).reviews)


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's mean rating adjusted for reviewer bias."""
    return scoring.bias_adjusted_ratings(Warehouse(spark, data_dir).reviews)


def trust_weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's mean rating, downweighting users who consistently deviate from the consensus."""
    return scoring.trust_weighted_ratings(Warehouse(spark, data_dir).reviews)


def related_movies_by_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each movie's proximity to the top-rated movies in the user-movie graph."""
    return scoring.related_movies_by_walk(Warehouse(spark, data_dir).reviews)
