"""Movie similarity based on shared reviewers.

A movie's *audience* is the set of users who reviewed it. All users are included, however active; see
``reeltally.operators.overlap`` for how this scales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.components import connected_components, with_component_sizes
from reeltally.operators.ordering import sort_by_count, top_per_group, with_row_numbers
from reeltally.operators.overlap import Threshold, overlapping_sets, shared_members
from reeltally.operators.skew import HotKeys
from reeltally.operators.totals import audiences, review_counts, votes
from reeltally.sources.scratch import frees_its_stages, stage

# Two movies are compared only if more than this many users reviewed both.
HOT_MOVIE_THRESHOLD = 10
# To balance tasks, votes are partitioned by movie into salt buckets this many times smaller than a hot key's.
PARTITION_MULTIPLIER = 20


def find_audience_overlaps(user_movies: DataFrame, threshold: Threshold) -> DataFrame:
    """Return ``(movie_id, other_movie_id, audience, other_audience, shared_users)``, with each pair in both orders.

    ``user_movies`` holds distinct ``(user_id, movie_id)`` rows. A pair's audience overlap must meet ``threshold``.
    """
    memberships = user_movies.select(
        F.col("movie_id").alias("item"), F.col("user_id").alias("member")
    )
    output_cols = ("movie_id", "other_movie_id", "audience", "other_audience")
    directions = [
        F.struct(
            *(
                F.col(source).alias(name)
                for source, name in zip(source_cols, output_cols)
            )
        )
        for source_cols in (
            ("item", "other_item", "size", "other_size"),
            ("other_item", "item", "other_size", "size"),
        )
    ]
    pairs = overlapping_sets(memberships, threshold)
    return pairs.select(
        F.inline(F.array(*directions)), F.col("shared").alias("shared_users")
    )


@frees_its_stages
def also_reviewed(
    reviews: DataFrame, limit: int = 10, shared_above: int = HOT_MOVIE_THRESHOLD
) -> DataFrame:
    """Return each movie's top ``limit`` related movies, ranked by number of shared reviewers."""
    overlaps = find_audience_overlaps(audiences(reviews), Threshold(shared_above + 1))
    return top_per_group(
        overlaps, ["movie_id"], [F.desc("shared_users"), "other_movie_id"], limit
    ).select(
        "movie_id",
        "place",
        "other_movie_id",
        "shared_users",
        (F.col("shared_users") / F.col("audience")).alias("audience_share"),
    )


@frees_its_stages
def similar_movies_by_rating(
    reviews: DataFrame,
    correlation_above: float = 0.5,
    shared_above: int = HOT_MOVIE_THRESHOLD,
) -> DataFrame:
    """Return movie pairs whose shared users' votes have a Pearson correlation above ``correlation_above``.

    A vote is the mean of a user's finite ratings of a movie. Correlation is undefined for constant votes.
    """
    ranked_votes, ranks = _rank_votes_by_popularity(reviews, shared_above)
    memberships = ranked_votes.select(
        F.col("place").alias("item"),
        F.col("user_id").alias("member"),
        F.col("vote").alias("value"),
    )
    # Avoid corr(): it divides by zero when either side has zero variance, which fails in ANSI mode.
    both_vary = (F.min("value") < F.max("value")) & (
        F.min("other_value") < F.max("other_value")
    )
    stddev_product = F.when(
        both_vary, F.stddev_pop("value") * F.stddev_pop("other_value")
    )
    pairs = (
        shared_members(memberships, shared_above + 1)
        .groupBy("item", "other_item")
        .agg(
            F.count("*").alias("shared_users"),
            F.try_divide(F.covar_pop("value", "other_value"), stddev_product).alias(
                "forth"
            ),
            F.try_divide(F.covar_pop("other_value", "value"), stddev_product).alias(
                "back"
            ),
        )
        .filter(
            (F.col("shared_users") > shared_above)
            & (F.greatest("forth", "back") > correlation_above)
        )
    )
    id_pairs = pairs.join(ranks.toDF("id", "item"), "item").join(
        ranks.toDF("other_id", "other_item"), "other_item"
    )
    # Rounding depends on argument order. Put the lower id first so the result is independent of popularity.
    correlation = F.when(F.col("id") < F.col("other_id"), F.col("forth")).otherwise(
        F.col("back")
    )
    return id_pairs.filter(
        (correlation > correlation_above) & ~F.isnan(correlation)
    ).select(
        F.least("id", "other_id").alias("movie_id"),
        F.greatest("id", "other_id").alias("other_movie_id"),
        "shared_users",
        correlation.alias("correlation"),
    )


def _rank_votes_by_popularity(
    reviews: DataFrame, count_above: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(votes, movies)`` for movies with over ``count_above`` reviews, each with the movie's rank as ``place``.

    Rank increases with review count, so frequently co-occurring movies get nearby ranks regardless of their ids,
    and lists of them compress better. Ranks are joined in the same task that aggregates the votes.
    """
    counts = stage(review_counts(reviews).filter(F.col("review_count") > count_above))
    ranks = with_row_numbers(sort_by_count(counts)).drop("review_count")
    hot_keys = HotKeys(
        counts.withColumn("weight", F.col("review_count") * PARTITION_MULTIPLIER),
        ["movie_id"],
        "weight",
    )
    salted_votes = votes(hot_keys.deal_by(reviews, "user_id"), hot_keys.part_keys)
    return (
        salted_votes.join(
            hot_keys.copy(ranks).hint("shuffle_hash"), hot_keys.part_keys
        ),
        ranks,
    )


@frees_its_stages
def audience_clusters(
    reviews: DataFrame, min_percent: int = 20, shared_above: int = HOT_MOVIE_THRESHOLD
) -> DataFrame:
    """Cluster movies into connected components by audience overlap, such as a series or a niche.

    Two movies share an edge if the Jaccard similarity of their audiences is at least ``min_percent`` percent.
    ``cluster_id`` is the lowest movie id in the cluster and ``link_count`` is the movie's degree.
    """
    threshold = Threshold.jaccard(shared_above + 1, min_percent)
    edges = stage(
        find_audience_overlaps(audiences(reviews), threshold).select(
            "movie_id", "other_movie_id"
        )
    )
    clusters = with_component_sizes(connected_components(edges)).select(
        F.col("node").alias("movie_id"),
        F.col("component").alias("cluster_id"),
        F.col("component_size").alias("cluster_size"),
    )
    return clusters.join(
        edges.groupBy("movie_id").agg(F.count("*").alias("link_count")), "movie_id"
    )
