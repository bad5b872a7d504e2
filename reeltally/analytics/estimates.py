"""Approximate analytics using sketches whose size does not grow with the number of reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.dates import delay_days, month_start
from reeltally.operators.catalog import movie_genres, with_titles
from reeltally.operators.ordering import top_per_group
from reeltally.operators.overlap import Threshold, overlapping_sets
from reeltally.operators.skew import filter_by_keys, salted_join
from reeltally.operators.totals import audiences, finite_totals, with_average
from reeltally.sources.scratch import frees_its_stages, stage, stage_compact

# HyperLogLog sketches with 2**13 registers: at most 8 KB, about 1.2% standard error, exact at low cardinality.
HLL_BITS = 13
GENRE_MONTHS_SCHEMA = (
    "genre string, month_start date, review_count bigint, users binary"
)

# Per-task frequent-item sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256

PERCENTS = (10, 25, 50, 75, 90, 99)

# Users sampled per movie to compare audiences. Overlap estimates have a standard error of at most 0.03.
AUDIENCE_SKETCH_SIZE = 256


def approx_movie_audience(reviews: DataFrame) -> DataFrame:
    """Return each movie's exact ``review_count`` and approximate distinct user count, ``audience``."""
    return reviews.groupBy("movie_id").agg(
        F.count("*").alias("review_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_BITS)).alias("audience"),
    )


def genre_month_summaries(movies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the non-anonymous review count and a mergeable HLL sketch of users per genre and load month."""
    user_reviews = reviews.filter(F.col("user_id").isNotNull()).select(
        "movie_id", "user_id", "loaded_on"
    )
    return (
        salted_join(user_reviews, movie_genres(movies), ["movie_id"])
        .groupBy("genre", month_start(F.col("loaded_on")).alias("month_start"))
        .agg(
            F.count("*").alias("review_count"),
            F.hll_sketch_agg("user_id", HLL_BITS).alias("users"),
        )
    )


def approx_genre_reach(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Estimate each genre's distinct users over the trailing ``months``, using only the monthly summaries."""
    return (
        summaries.withColumn(
            "later", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
        )
        .groupBy("genre", F.add_months("month_start", "later").alias("month_start"))
        .agg(
            F.sum(F.when(F.col("later") == 0, F.col("review_count"))).alias(
                "review_count"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("reach"),
        )
        .dropna(subset=["review_count"])
    )


def approx_most_reviewed(
    movies: DataFrame, reviews: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find movies with more than ``1 / inverse_support`` of all reviews, without shuffling per-movie counts.

    The sketch never undercounts, so there are no false negatives. It overcounts by less than half the threshold.
    """
    max_tracked = 10 * inverse_support
    partial_sketches = reviews.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))
    ).agg(
        F.expr(f"approx_top_k_accumulate(movie_id, {max_tracked})").alias("sketch"),
        F.count("*").alias("reviews"),
    )
    # Group by a constant so that empty input yields no rows; a global merge would fail on empty input.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {2 * inverse_support})"
        ).alias("top"),
        F.sum("reviews").alias("reviews"),
    )
    heavy_hitters = merged.select(
        "reviews", F.inline("top").alias("movie_id", "estimated_count")
    ).filter(F.col("estimated_count") * inverse_support > F.col("reviews"))
    return with_titles(heavy_hitters, movies).select(
        "movie_id", "title", "estimated_count"
    )


def approx_threshold_quantiles(
    reviews: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles of reviews per movie, mean movie rating and load delay in days, for tuning thresholds.

    Each ``estimate`` is an observed value with a relative rank error of at most about 0.0001.
    """
    movie_stats = with_average(finite_totals(reviews)).select(
        F.col("review_count").cast("double").alias("movie_reviews"),
        F.col("avg_rating").alias("movie_mean"),
    )
    fractions = [percent / 100 for percent in percents]
    pcts = F.lit(list(percents))
    movie_quantiles = (
        movie_stats.unpivot([], movie_stats.columns, "measure", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("measure")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", fractions).alias("estimates"),
        )
        .select(
            "measure",
            "value_count",
            F.inline(F.arrays_zip(pcts, "estimates")).alias("pct", "estimate"),
        )
    )

    # Delays are whole days, so an exact histogram is smaller and cheaper than a sketch over all reviews.
    delay_histogram = (
        reviews.dropna(subset=["rated_at"])
        .groupBy(
            F.lit("delay_days").alias("measure"),
            delay_days().cast("double").alias("value"),
        )
        .count()
        .withColumn("pct", F.explode(pcts))
    )
    pct_window = Window.partitionBy("pct")
    delay_quantiles = (
        delay_histogram.withColumn(
            "reached", F.sum("count").over(pct_window.orderBy("value"))
        )
        .withColumn("value_count", F.sum("count").over(pct_window))
        .filter(100 * F.col("reached") >= F.col("pct") * F.col("value_count"))
        .groupBy("measure", "pct", "value_count")
        .agg(F.min("value").alias("estimate"))
    )
    return delay_quantiles.unionByName(movie_quantiles)


@frees_its_stages
def approx_audience_overlap(
    reviews: DataFrame, min_percent: int = 32, audience_above: int = 10
) -> DataFrame:
    """Find movie pairs whose audiences have an estimated Jaccard similarity of at least ``min_percent`` percent.

    Each audience is represented by a bottom-k MinHash sketch. Small audiences fit entirely in the sketch, so their
    overlaps are exact. The default threshold finds nearly all overlaps of 40% and none under 20%.
    """
    # Hashes do not compress, so store user ids in the sketches and rehash them only for candidate movies.
    sketches = stage_compact(
        top_per_group(
            audiences(reviews),
            ["movie_id"],
            [F.xxhash64("user_id")],
            AUDIENCE_SKETCH_SIZE,
        )
        .groupBy(F.col("movie_id").alias("item"))
        .agg(F.sort_array(F.collect_list("user_id")).alias("sketch"))
        .filter(F.size("sketch") > audience_above)
    )
    min_shared = max(1, 2 * (audience_above + 1) * min_percent // (100 + min_percent))
    memberships = sketches.select("item", F.explode("sketch").alias("member"))
    threshold = Threshold.jaccard(min_shared, min_percent, AUDIENCE_SKETCH_SIZE)
    candidates = stage(
        overlapping_sets(memberships, threshold).select("item", "other_item")
    )
    candidate_ids = candidates.select(
        F.explode(F.array("item", "other_item")).alias("item")
    ).distinct()
    hashed = stage(
        filter_by_keys(sketches, candidate_ids).withColumn(
            "sketch", F.expr("transform(sketch, id -> xxhash64(id))")
        )
    )

    # The smallest hashes in the union of two sketches are a random sample of the union of both audiences.
    sample = F.slice(
        F.sort_array(F.array_union("sketch", "other_sketch")), 1, AUDIENCE_SKETCH_SIZE
    )
    intersection = F.array_intersect(
        sample, F.array_intersect("sketch", "other_sketch")
    )
    return (
        candidates.join(hashed, "item")
        .join(hashed.toDF("other_item", "other_sketch"), "other_item")
        .select(
            F.least("item", "other_item").alias("movie_id"),
            F.greatest("item", "other_item").alias("other_movie_id"),
            (F.size(intersection) / F.size(sample)).alias("overlap"),
        )
        .filter(100 * F.col("overlap") >= min_percent)
    )
