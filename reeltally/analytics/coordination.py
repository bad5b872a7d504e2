"""Detect groups of accounts that upvote or downvote the same movies on the same days."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.dates import rated_on
from reeltally.functions.ratings import finite_rating
from reeltally.operators.components import connected_components, with_component_sizes
from reeltally.operators.ordering import top_per_group
from reeltally.operators.overlap import shared_members
from reeltally.operators.skew import HotKeys, with_group_aggregates
from reeltally.sources.scratch import frees_its_stages, stage

HIGH_RATING_THRESHOLD = 4.5
LOW_RATING_THRESHOLD = 1.0
MOVIES_PER_LINK = 3

# The fast path checks this many of each account's most widely shared votes. The exact pass checks all of them.
FAST_PATH_VOTES = 6


@frees_its_stages
def coordinated_rating_groups(reviews: DataFrame) -> DataFrame:
    """Return ``(user_id, group_id, group_size)`` for connected components of linked accounts.

    An *extreme vote* (the ``push`` column) is an extreme rating keyed by movie, day and direction. Two accounts are
    linked if they share extreme votes on three different movies. ``group_id`` is the lowest user id in the group.

    A voting ring of n accounts has O(n^2) edges, but n are enough to connect it. A fast path therefore finds the
    obvious rings without generating pairs, and the exact pass only searches for edges between them.
    """
    extreme_votes = stage(_get_extreme_votes(reviews))
    hot_keys = HotKeys(extreme_votes, ["push"])
    vote_counts = (
        extreme_votes.groupBy("push")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    shared_votes = stage(hot_keys.attach(extreme_votes, vote_counts))
    rings = connected_components(_find_fast_path_links(shared_votes))

    votes_with_rings = HotKeys(shared_votes, ["user_id"]).attach(
        shared_votes, rings.toDF("user_id", "ring"), "left"
    )
    dominant_rings = (
        votes_with_rings.dropna(subset=["ring"])
        .groupBy("push", "ring")
        .count()
        .groupBy("push")
        .agg(F.max(F.struct("count", "ring"))["ring"].alias("main_ring"))
    )
    memberships = hot_keys.attach(votes_with_rings, dominant_rings, "left").select(
        F.col("user_id").alias("item"),
        F.col("push").alias("member"),
        F.coalesce(F.col("ring") == F.col("main_ring"), F.lit(False)).alias("settled"),
    )
    remaining_edges = (
        shared_members(memberships, MOVIES_PER_LINK)
        .groupBy("item", "other_item")
        .agg(F.count_distinct("member.movie_id").alias("movies"))
        .filter(F.col("movies") >= MOVIES_PER_LINK)
        .select("item", "other_item")
    )
    return with_component_sizes(
        connected_components(rings.union(remaining_edges))
    ).select(
        F.col("node").alias("user_id"),
        F.col("component").alias("group_id"),
        F.col("component_size").alias("group_size"),
    )


def _get_extreme_votes(reviews: DataFrame) -> DataFrame:
    """Return distinct ``(user_id, push)`` rows for extreme ratings."""
    is_high = finite_rating() >= HIGH_RATING_THRESHOLD
    is_low = finite_rating() <= LOW_RATING_THRESHOLD
    vote_key = F.struct("movie_id", rated_on().alias("day"), is_high.alias("up"))
    extreme_reviews = reviews.dropna(subset=["user_id", "rated_at"]).filter(
        is_high | is_low
    )
    return extreme_reviews.select("user_id", vote_key.alias("push")).distinct()


def _find_fast_path_links(shared_votes: DataFrame) -> DataFrame:
    """Link each account to the lowest user id with the same three votes among its most widely shared ones."""
    top_votes = (
        top_per_group(
            shared_votes, ["user_id"], [F.desc("crowd"), "push"], FAST_PATH_VOTES
        )
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("push")).alias("pushes"))
        .filter(F.size("pushes") >= MOVIES_PER_LINK)
    )
    index_combinations = F.lit(
        [
            list(indices)
            for indices in combinations(range(FAST_PATH_VOTES), MOVIES_PER_LINK)
        ]
    )
    patterns = stage(
        top_votes.withColumn("choice", F.explode(index_combinations))
        .filter(F.array_max("choice") < F.size("pushes"))
        .select(
            "user_id",
            F.transform("choice", lambda index: F.get("pushes", index)).alias(
                "pattern"
            ),
        )
        .filter(F.size(F.array_distinct("pattern.movie_id")) == MOVIES_PER_LINK)
    )
    patterns_with_leader = with_group_aggregates(
        patterns, ["pattern"], F.min("user_id").alias("leader")
    )
    return patterns_with_leader.select("user_id", "leader")
