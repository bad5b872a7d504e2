"""Queries on reviewer behavior, audience overlap and coordinated accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import audiences, coordination, engagement, reviewers
from reeltally.sources.warehouse import Warehouse


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity and rating bias relative to other reviewers of the same movies."""
    return reviewers.reviewer_profiles(Warehouse(spark, data_dir).reviews)


def reviewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly user retention by first-review cohort."""
    return reviewers.reviewer_cohorts(Warehouse(spark, data_dir).reviews)


def coordinated_rating_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect groups of accounts that inflate or deflate the same movies' ratings on the same days."""
    return coordination.coordinated_rating_groups(Warehouse(spark, data_dir).reviews)


def also_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently co-reviewed movies for each movie."""
    return audiences.also_reviewed(Warehouse(spark, data_dir).reviews)


def similar_movies_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of movies rated similarly by the same users."""
    return audiences.similar_movies_by_rating(Warehouse(spark, data_dir).reviews)


def audience_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster movies by audience overlap."""
    return audiences.audience_clusters(Warehouse(spark, data_dir).reviews)


def engaged_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core of the user-movie graph in which every node has more than ten neighbors."""
    return engagement.engaged_core(Warehouse(spark, data_dir).reviews)
