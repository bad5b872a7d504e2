"""Approximate queries based on sketches and resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import confidence, estimates
from reeltally.sources.scratch import create_scratch_folder
from reeltally.sources.stored import StoredTable
from reeltally.sources.warehouse import Warehouse


def approx_movie_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's approximate distinct user count alongside its review count."""
    return estimates.approx_movie_audience(Warehouse(spark, data_dir).reviews)


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per genre over the trailing twelve months from stored monthly sketches."""
    warehouse = Warehouse(spark, data_dir)
    summaries = StoredTable(
        spark,
        create_scratch_folder(spark, "genre-months"),
        estimates.GENRE_MONTHS_SCHEMA,
    )
    summaries.replace(
        estimates.genre_month_summaries(warehouse.movies, warehouse.reviews)
    )
    return estimates.approx_genre_reach(summaries.read())


def approx_most_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate review counts for heavy hitters: movies with more than 0.1% of all reviews."""
    warehouse = Warehouse(spark, data_dir)
    return estimates.approx_most_reviewed(warehouse.movies, warehouse.reviews)


def approx_threshold_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of reviews per movie, mean movie rating and load delay."""
    return estimates.approx_threshold_quantiles(Warehouse(spark, data_dir).reviews)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie pairs with highly similar audiences and estimate their overlap."""
    return estimates.approx_audience_overlap(Warehouse(spark, data_dir).reviews)


def rating_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the confidence that each movie's mean rating is above or below 4.0, given sampling error."""
    return confidence.rating_confidence(Warehouse(spark, data_dir).reviews)
