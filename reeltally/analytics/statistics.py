"""Descriptive statistics per movie and per genre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.ratings import finite_rating
from reeltally.functions.titles import release_decade
from reeltally.operators.catalog import attach_titles, movie_genres, with_titles
from reeltally.operators.running import with_prior_sums
from reeltally.operators.skew import HotKeys
from reeltally.operators.totals import (
    METRIC_COLUMNS,
    finite_totals,
    rating_totals,
    review_counts,
    with_average,
)
from reeltally.sources.scratch import checkpoint, stage

STARS = (1, 2, 3, 4, 5)


def movie_stats(movies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the title, totals and mean rating for every movie id, including unreviewed and uncataloged ones."""
    stats = with_average(attach_titles(rating_totals(reviews), movies))
    return stats.select(
        "movie_id", "title", "in_catalog", *METRIC_COLUMNS, "avg_rating"
    )


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Compute the exact median, population standard deviation and star histogram of each movie's finite ratings.

    ``stars_k`` counts ratings in (k - 1, k], and ``off_scale`` counts the rest. All statistics are derived
    from the frequency of each distinct rating.
    """
    histogram = stage(
        reviews.filter(finite_rating().isNotNull())
        .groupBy("movie_id", "rating")
        .agg(F.count("*").alias("times"))
    )
    rating = F.col("rating")
    frequency = F.col("times")
    count = F.col("rating_count")
    movie_summary = histogram.groupBy("movie_id").agg(
        F.sum(frequency).alias("rating_count"),
        (F.sum(frequency * rating) / F.sum(frequency)).alias("mean"),
    )
    hot_keys = HotKeys(histogram, ["movie_id"])
    cumulative = hot_keys.attach(
        with_prior_sums(histogram, hot_keys, "rating", {"lower": frequency}),
        movie_summary,
    )

    def count_ratings_if(condition: Column) -> Column:
        return F.sum(F.when(condition, frequency).otherwise(0))

    lower_median = F.max(F.when(2 * F.col("lower") < count, rating))
    upper_median = F.max(F.when(2 * F.col("lower") <= count, rating))
    return cumulative.groupBy("movie_id", "rating_count").agg(
        (lower_median / 2 + upper_median / 2).alias("median_rating"),
        F.sqrt(F.sum(frequency * (rating - F.col("mean")) ** 2) / count).alias(
            "stddev_rating"
        ),
        *(
            count_ratings_if((rating > star - 1) & (rating <= star)).alias(
                f"stars_{star}"
            )
            for star in STARS
        ),
        count_ratings_if((rating <= 0) | (rating > STARS[-1])).alias("off_scale"),
    )


def popularity_long_tail(reviews: DataFrame) -> DataFrame:
    """Compute each movie's popularity rank, share of all reviews and cumulative share in rank order.

    Tied movies have the same metrics, so these are computed once per distinct review count. Only those counts
    go through the single-partition window, and n reviews yield at most sqrt(2n) of them.
    """
    counts = checkpoint(review_counts(reviews))
    histogram = counts.groupBy("review_count").agg(
        F.count("*").alias("movies"), F.sum("review_count").alias("reviews")
    )
    cumulative_window = Window.orderBy(F.desc("review_count"))
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_reviews = F.sum("reviews").over(unbounded_window)
    shares = histogram.select(
        "review_count",
        (F.sum("movies").over(cumulative_window) - F.col("movies") + 1).alias(
            "popularity_rank"
        ),
        (F.col("review_count") / total_reviews).alias("review_share"),
        (F.sum("reviews").over(cumulative_window) / total_reviews).alias(
            "cumulative_share"
        ),
    )
    return (
        HotKeys(counts, ["review_count"])
        .attach(counts, shares)
        .select("movie_id", *shares.columns)
    )


def genre_decade_summary(movies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate reviewed movie count, review count and mean finite rating by genre and release decade.

    ``NONE`` marks an unknown genre or decade and ``ALL`` marks a subtotal. A cube would count a movie with
    three genres three times in ``ALL``, so each movie is added to the ``ALL`` genre separately, once.
    """
    totals_with_decade = stage(
        with_titles(finite_totals(reviews), movies).select(
            "movie_id",
            *METRIC_COLUMNS,
            F.coalesce(release_decade(F.col("title")), F.lit("NONE")).alias("decade"),
        )
    )
    by_genre = totals_with_decade.join(movie_genres(movies), "movie_id", "left").fillna(
        {"genre": "NONE"}
    )
    return (
        by_genre.unionByName(totals_with_decade.withColumn("genre", F.lit("ALL")))
        .withColumn("decade", F.explode(F.array("decade", F.lit("ALL"))))
        .groupBy("genre", "decade")
        .agg(
            F.count("*").alias("movie_count"),
            F.sum("review_count").alias("review_count"),
            F.try_divide(F.sum("rating_sum"), F.sum("rated_count")).alias("avg_rating"),
        )
    )
