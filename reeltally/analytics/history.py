"""Time-series analysis of review counts and ratings per movie.

Reviews are aggregated to one row per day before any window partitioned by movie, so partition size is
bounded by the number of days rather than by the movie's popularity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.dates import rated_on
from reeltally.functions.ratings import finite_rating, is_top_rated
from reeltally.operators.running import with_prior_sums
from reeltally.operators.skew import HotKeys
from reeltally.operators.totals import finite_totals, rating_totals


def review_bursts(
    reviews: DataFrame,
    prior_days: int = 28,
    count_above: int = 10,
    factor_above: int = 5,
) -> DataFrame:
    """Find days when a movie's review count exceeded ``count_above`` and ``factor_above`` times its baseline.

    The baseline is the mean daily count over the preceding ``prior_days``. The mean finite ratings for the
    day and for the baseline period show whether the burst also shifted the rating.
    """
    daily_totals = finite_totals(
        reviews.filter(F.col("rated_at").isNotNull()), rated_on().alias("rated_on")
    )
    lookback = (
        Window.partitionBy("movie_id")
        .orderBy(F.unix_date("rated_on"))
        .rangeBetween(-prior_days, -1)
    )
    with_baseline = daily_totals.select(
        "movie_id",
        "rated_on",
        "review_count",
        F.coalesce(F.sum("review_count").over(lookback), F.lit(0)).alias("prior_count"),
        F.try_divide("rating_sum", "rated_count").alias("avg_rating"),
        F.try_divide(
            F.sum("rating_sum").over(lookback), F.sum("rated_count").over(lookback)
        ).alias("prior_avg"),
    )
    count = F.col("review_count")
    return with_baseline.filter(
        (count > count_above)
        & (prior_days * count > factor_above * F.col("prior_count"))
    )


def rating_before_review(reviews: DataFrame) -> DataFrame:
    """Return each timestamped, finite rating with the count and mean of its movie's strictly earlier ratings."""
    columns = ["user_id", "movie_id", "rating", "rated_at"]
    ratings = reviews.filter(
        F.col("rated_at").isNotNull() & finite_rating().isNotNull()
    ).select(*columns)
    sum_exprs = {"prior_count": F.lit(1), "prior_sum": F.col("rating")}
    return with_prior_sums(
        ratings, HotKeys(ratings, ["movie_id"]), "rated_at", sum_exprs
    ).select(
        *columns,
        "prior_count",
        F.try_divide("prior_sum", "prior_count").alias("prior_avg"),
    )


def find_top_rated_transitions(daily_totals: DataFrame, date_col: str) -> DataFrame:
    """Find the days when a movie entered or left the top-rated list, based on its cumulative totals.

    Returns ``(movie_id, <date_col>, listed, review_count, avg_rating)`` as of the end of each such day. A row
    of ``daily_totals`` with a null ``date_col`` sorts first and can seed the totals with earlier history.
    """
    cumulative_window = Window.partitionBy("movie_id").orderBy(date_col)
    cumulative_count = F.sum("rated_count").over(cumulative_window)
    cumulative_stats = daily_totals.select(
        "movie_id",
        date_col,
        cumulative_count.alias("review_count"),
        F.try_divide(
            F.sum("rating_sum").over(cumulative_window), cumulative_count
        ).alias("avg_rating"),
    )
    return (
        cumulative_stats.withColumn(
            "listed", is_top_rated(F.col("review_count"), F.col("avg_rating"))
        )
        .withColumn(
            "was_listed", F.lag("listed", default=False).over(cumulative_window)
        )
        .filter((F.col("listed") != F.col("was_listed")) & F.col(date_col).isNotNull())
        .select("movie_id", date_col, "listed", "review_count", "avg_rating")
    )


def top_rated_history(reviews: DataFrame) -> DataFrame:
    """Return each contiguous period in which a movie was top rated, based on event time.

    ``listed_until`` is the exclusive end date, or null if the movie is still top rated.
    """
    daily_totals = rating_totals(
        reviews.dropna(subset=["rated_at"]), rated_on().alias("listed_from")
    )
    next_transition_date = F.lead("listed_from").over(
        Window.partitionBy("movie_id").orderBy("listed_from")
    )
    return (
        find_top_rated_transitions(daily_totals, "listed_from")
        .withColumn("listed_until", next_transition_date)
        .filter("listed")
        .select(
            "movie_id",
            "listed_from",
            "listed_until",
            F.col("review_count").alias("entry_count"),
            F.col("avg_rating").alias("entry_avg"),
        )
    )
