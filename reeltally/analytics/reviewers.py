"""User activity, rating bias and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.dates import month_start, rated_on
from reeltally.functions.ratings import finite_rating
from reeltally.operators.skew import with_group_aggregates
from reeltally.sources.scratch import stage


def reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """Summarize each user's activity and mean finite rating, with other users' mean for the same movies.

    ``peer_rating`` averages each movie's leave-one-out mean over the user's movies. That mean is computed by
    subtracting the user's ratings from the movie's totals, which avoids a pairwise self-join of reviews.
    """
    user_movie_totals = stage(
        reviews.groupBy("user_id", "movie_id").agg(
            F.count("*").alias("reviews"),
            F.count(finite_rating()).alias("ratings"),
            F.coalesce(F.sum(finite_rating()), F.lit(0.0)).alias("stars"),
            F.min(rated_on()).alias("first_day"),
            F.max(rated_on()).alias("last_day"),
        )
    )
    with_movie_totals = with_group_aggregates(
        user_movie_totals,
        ["movie_id"],
        F.sum("ratings").alias("all_ratings"),
        F.sum("stars").alias("all_stars"),
    )
    peer_mean = F.try_divide(
        F.col("all_stars") - F.col("stars"), F.col("all_ratings") - F.col("ratings")
    )
    return (
        with_movie_totals.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum("reviews").alias("review_count"),
            F.count("*").alias("movie_count"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.try_divide(F.sum("stars"), F.sum("ratings")).alias("avg_rating"),
            F.avg(peer_mean).alias("peer_rating"),
        )
    )


def reviewer_cohorts(reviews: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of users grouped by the month of their first review."""
    active_months = (
        reviews.dropna(subset=["user_id", "rated_at"])
        .groupBy("user_id", month_start(rated_on()).alias("month"))
        .agg(F.count("*").alias("reviews"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    months_later = (
        F.months_between("month", "cohort_month").cast("int").alias("months_later")
    )
    cohort_activity = active_months.groupBy("cohort_month", months_later).agg(
        F.sum("reviews").alias("review_count"), F.count("*").alias("active_users")
    )
    # Every member is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumns(
        {"cohort_size": cohort_size, "retention": F.col("active_users") / cohort_size}
    )
