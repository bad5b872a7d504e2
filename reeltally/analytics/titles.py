"""Matching of titles to catalog ids, since reports identify movies only by title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.analytics.rankings import top_rated
from reeltally.functions.titles import normalized_title_key, sanitize_title
from reeltally.operators.catalog import unique_titles
from reeltally.operators.skew import salted_join
from reeltally.operators.totals import rating_totals, review_counts
from reeltally.sources.scratch import stage


def shared_titles(movies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find ids with duplicate titles, ignoring case and spacing, with per-id and combined review counts."""
    keyed_movies = stage(
        unique_titles(movies)
        .select("movie_id", normalized_title_key(F.col("title")).alias("title_key"))
        .filter(F.col("title_key") != "")
        .join(review_counts(reviews), "movie_id", "left")
        .fillna({"review_count": 0})
    )
    duplicate_groups = (
        keyed_movies.groupBy("title_key")
        .agg(
            F.count("*").alias("group_size"),
            F.sum("review_count").alias("pooled_count"),
        )
        .filter(F.col("group_size") > 1)
    )
    return salted_join(keyed_movies, duplicate_groups, ["title_key"]).select(
        "movie_id", "title_key", "group_size", "review_count", "pooled_count"
    )


def resolve_report_titles(
    saved_counts: DataFrame, movies: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Match the rows of a saved count report to movie ids by exact current or historical title.

    ``review_count`` is renamed to ``saved_count``, and ``candidates`` is the number of matching ids.
    ``movie_id`` and its ``current_count`` of reviews are set only when the match is unique.
    """
    id_title_pairs = (
        movies.filter(F.col("title") != "").select("movie_id", "title").distinct()
    )
    is_unique_match = F.count("*") == 1
    matches = (
        id_title_pairs.join(review_counts(reviews), "movie_id", "left")
        .groupBy("title")
        .agg(
            F.count("*").alias("candidates"),
            F.when(is_unique_match, F.min("movie_id")).alias("movie_id"),
            F.when(is_unique_match, F.coalesce(F.min("review_count"), F.lit(0))).alias(
                "current_count"
            ),
        )
    )
    saved_report = saved_counts.withColumnRenamed("review_count", "saved_count")
    return salted_join(saved_report, matches, ["title"], "left").fillna(
        {"candidates": 0}
    )


def top_rated_changes(
    saved_ratings: DataFrame, movies: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compare the top-rated list with a saved rating report, marking titles ``entered``, ``left`` or ``stayed``.

    Titles are compared in the sanitized form used in reports. Rows without a title are excluded.
    """
    previous = saved_ratings.select("title", F.col("avg_rating").alias("old"))
    current = top_rated(rating_totals(reviews), movies).select(
        sanitize_title(F.col("title")).alias("title"), F.col("avg_rating").alias("new")
    )
    status = (
        F.when(F.count("old") == 0, "entered")
        .when(F.count("new") == 0, "left")
        .otherwise("stayed")
    )
    return (
        previous.unionByName(current, allowMissingColumns=True)
        .filter(F.col("title") != "")
        .groupBy("title")
        .agg(
            status.alias("status"),
            F.count("old").alias("old_entries"),
            F.count("new").alias("new_entries"),
            F.max("old").alias("old_avg"),
            F.max("new").alias("new_avg"),
        )
    )
