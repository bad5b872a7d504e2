"""Movies ranked by popularity or by rating.

Reviews are always aggregated to one row per movie before a catalog join or a sort, so only the scan
and its partial aggregation process every review.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.dates import month_start, rated_on
from reeltally.functions.ratings import (
    AVG_RATING_THRESHOLD,
    COUNT_THRESHOLD,
    is_top_rated,
    latest_vote,
)
from reeltally.operators.catalog import attach_titles, movie_genres, with_titles
from reeltally.operators.ordering import (
    sort_by_count,
    sort_by_rating,
    top_per_group,
    with_row_numbers,
)
from reeltally.operators.totals import (
    archive_as_totals,
    average_ratings,
    filter_reviewed,
    filter_top_rated,
    finite_totals,
    rating_totals,
    review_counts,
    with_average,
)
from reeltally.sources.scratch import checkpoint, stage

SWEEP_COUNT_THRESHOLDS = (0, 5, 10, 25, 50, 100)
SWEEP_MEAN_THRESHOLDS = (3.0, 3.5, 4.0, 4.5)


def reviewed_movies(counts: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``(movie_id, review_count, title)`` for every reviewed movie, unsorted."""
    return filter_reviewed(attach_titles(counts, movies)).select(
        "movie_id", "review_count", "title"
    )


def top_rated(
    totals: DataFrame,
    movies: DataFrame,
    count_above: int = COUNT_THRESHOLD,
    avg_above: float = AVG_RATING_THRESHOLD,
) -> DataFrame:
    """Return ``(movie_id, title, avg_rating, review_count)`` for every top-rated movie, unsorted."""
    top_movies = filter_top_rated(
        attach_titles(average_ratings(totals), movies), count_above, avg_above
    )
    return top_movies.select("movie_id", "title", "avg_rating", "review_count")


def popularity_ranking(movies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rank reviewed movies by ascending review count, with the rank in ``place``."""
    ranked = with_row_numbers(
        sort_by_count(reviewed_movies(review_counts(reviews), movies))
    )
    return ranked.select("movie_id", "place", "review_count", "title")


def top_rated_movies(
    movies: DataFrame,
    reviews: DataFrame,
    count_above: int = COUNT_THRESHOLD,
    avg_above: float = AVG_RATING_THRESHOLD,
) -> DataFrame:
    """Rank movies above the count and rating thresholds by ascending mean rating, with the rank in ``place``."""
    ranked = with_row_numbers(
        sort_by_rating(
            top_rated(rating_totals(reviews), movies, count_above, avg_above)
        )
    )
    return ranked.select("movie_id", "place", "title", "avg_rating", "review_count")


def all_time_top_rated(
    movies: DataFrame, reviews: DataFrame, archived: DataFrame
) -> DataFrame:
    """Rank top-rated movies across archived subtotals and current reviews.

    The thresholds apply to the combined totals. ``archived_count`` is the number of ratings from the archive.
    """
    archived_totals = archive_as_totals(archived).withColumn(
        "archived_count", F.col("rated_count")
    )
    current_totals = rating_totals(reviews).withColumn("archived_count", F.lit(0))
    combined = (
        archived_totals.unionByName(current_totals)
        .groupBy("movie_id")
        .agg(
            F.try_divide(F.sum("rating_sum"), F.sum("rated_count")).alias("avg_rating"),
            F.sum("rated_count").alias("review_count"),
            F.sum("archived_count").alias("archived_count"),
        )
    )
    ranked = with_row_numbers(
        sort_by_rating(with_titles(filter_top_rated(combined), movies))
    )
    return ranked.select(
        "movie_id", "place", "title", "avg_rating", "review_count", "archived_count"
    )


def weighted_rating_ranking(
    movies: DataFrame, reviews: DataFrame, prior_ratings: int = 10
) -> DataFrame:
    """Rank rated movies by descending Bayesian average, adding ``prior_ratings`` ratings at the global mean.

    This shrinks movies with few ratings towards the global mean, so no count threshold is needed.
    """
    totals = checkpoint(finite_totals(reviews).filter(F.col("rated_count") > 0))
    global_mean = totals.agg(
        F.try_divide(F.sum("rating_sum"), F.sum("rated_count"))
    ).scalar()
    bayesian_avg = (F.col("rating_sum") + prior_ratings * global_mean) / (
        F.col("rated_count") + prior_ratings
    )
    scored = with_average(totals).select(
        "movie_id",
        F.col("rated_count").alias("rating_count"),
        "avg_rating",
        bayesian_avg.alias("weighted_rating"),
    )
    ranked = with_row_numbers(
        with_titles(scored, movies).orderBy(F.desc("weighted_rating"), "movie_id")
    )
    return ranked.select(
        "movie_id", "place", "title", "rating_count", "avg_rating", "weighted_rating"
    )


def top_rated_per_genre(
    movies: DataFrame, reviews: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the best ``limit`` top-rated movies per genre. A movie is ranked in each of its genres."""
    candidates = top_rated(rating_totals(reviews), movies).join(
        movie_genres(movies), "movie_id"
    )
    ranked = top_per_group(
        candidates, ["genre"], [F.desc("avg_rating"), "movie_id"], limit
    )
    return ranked.select(
        "genre", "place", "movie_id", "title", "avg_rating", "review_count"
    )


def top_rated_one_vote_each(movies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return movies that are top rated by all ratings (``by_rows``) or by each user's latest (``by_votes``).

    When the two flags differ, the movie's status depends on repeated or anonymous ratings.
    """
    user_movie_totals = (
        reviews.filter(F.col("rating").isNotNull())
        .groupBy("movie_id", "user_id")
        .agg(
            latest_vote().alias("latest"),
            F.count("*").alias("rows"),
            F.sum("rating").alias("rating_sum"),
        )
    )
    vote = F.when(F.col("user_id").isNotNull(), F.col("latest.rating"))
    movie_flags = user_movie_totals.groupBy("movie_id").agg(
        F.count(vote).alias("vote_count"),
        F.avg(vote).alias("vote_avg"),
        is_top_rated(F.count(vote), F.avg(vote)).alias("by_votes"),
        is_top_rated(F.sum("rows"), F.sum("rating_sum") / F.sum("rows")).alias(
            "by_rows"
        ),
    )
    top_movies = with_titles(
        movie_flags.filter(F.col("by_votes") | F.col("by_rows")), movies
    )
    return top_movies.select(
        "movie_id", "title", "vote_count", "vote_avg", "by_votes", "by_rows"
    )


def threshold_sweep(
    reviews: DataFrame,
    counts: Sequence[int] = SWEEP_COUNT_THRESHOLDS,
    means: Sequence[float] = SWEEP_MEAN_THRESHOLDS,
) -> DataFrame:
    """Count the top-rated movies and their ratings for each combination of thresholds."""
    threshold_aggs = []
    for count_above, avg_above in product(counts, means):
        qualifies = is_top_rated(
            F.col("review_count"), F.col("avg_rating"), count_above, avg_above
        )
        threshold_aggs.append(
            F.struct(
                F.lit(count_above).alias("count_above"),
                F.lit(float(avg_above)).alias("avg_above"),
                F.count_if(qualifies).alias("movie_count"),
                F.coalesce(
                    F.sum(F.when(qualifies, F.col("review_count"))), F.lit(0)
                ).alias("review_count"),
            )
        )
    grid = average_ratings(rating_totals(reviews)).agg(
        F.array(*threshold_aggs).alias("cells")
    )
    return grid.select(F.inline("cells"))


def monthly_popularity_chart(
    movies: DataFrame, reviews: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each month's ``limit`` most reviewed movies, with their previous month's count and rank.

    To avoid ranking a whole month, the previous rank is the number of movies sorting at or before the movie.
    """
    monthly_counts = stage(
        reviews.filter(F.col("rated_at").isNotNull())
        .groupBy(month_start(rated_on()).alias("month_start"), "movie_id")
        .agg(F.count("*").alias("review_count"))
    )
    chart = checkpoint(
        top_per_group(
            monthly_counts, ["month_start"], [F.desc("review_count"), "movie_id"], limit
        )
    )
    lagged_counts = monthly_counts.withColumn(
        "month_start", F.add_months("month_start", 1)
    )

    # Both broadcasts have at most ``limit`` rows per calendar month.
    join_keys = ["month_start", "movie_id"]
    previous_counts = lagged_counts.join(
        F.broadcast(chart), join_keys, "left_semi"
    ).toDF(*join_keys, "previous_count")
    peer_counts = lagged_counts.toDF("month_start", "rival_id", "rival_count")
    ranks_at_or_above = (F.col("rival_count") > F.col("previous_count")) | (
        (F.col("rival_count") == F.col("previous_count"))
        & (F.col("rival_id") <= F.col("movie_id"))
    )
    previous_ranks = (
        peer_counts.join(F.broadcast(previous_counts), "month_start")
        .filter(ranks_at_or_above)
        .groupBy(*join_keys, "previous_count")
        .agg(F.count("*").alias("previous_place"))
    )
    chart_with_previous = chart.join(previous_ranks, join_keys, "left").fillna(
        {"previous_count": 0}
    )
    return with_titles(chart_with_previous, movies).select(
        "month_start",
        "place",
        "movie_id",
        "title",
        "review_count",
        "previous_place",
        "previous_count",
    )
