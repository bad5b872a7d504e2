"""Recommend unseen movies, scored by their share of recent demand plus their similarity to the user's movies.

Only neighbors get a similarity boost, so the best remaining candidates are the most popular unseen movies. Finding
the top scores therefore scales with the number of reviews rather than with users times movies.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.analytics.audiences import find_audience_overlaps
from reeltally.functions.dates import days_loaded_before
from reeltally.operators.ordering import top_per_group, with_row_numbers
from reeltally.operators.overlap import Threshold
from reeltally.operators.skew import HotKeys, salted_join, estimate_partitions
from reeltally.sources.scratch import frees_its_stages, stage

CUTOFF = date(2024, 7, 1)

# Review weights decay exponentially with this half-life. Weights are integers so that sums are deterministic.
HALF_LIFE_DAYS = 180
FRESH_WEIGHT = 10_000

# Two movies are neighbors if their shared reviewers exceed this count and reach this percentage of the larger audience.
NEIGHBOR_SHARED_ABOVE = 6
NEIGHBOR_PERCENT = 10
# Longer neighbor lists are split across multiple rows.
NEIGHBORS_PER_LIST = 1000

# Maximum similarity boost per review, as a share of total demand. It is reached by a new review of a movie
# whose entire audience has just reviewed the neighbor.
SIMILARITY_SATURATION = 0.2

SEEN, UNSEEN = "seen", "unseen"


@frees_its_stages
def recommend_movies(
    reviews: DataFrame, cutoff: date = CUTOFF, limit: int = 10
) -> DataFrame:
    """Return ``(user_id, place, movie_id)``: the top ``limit`` unseen movies per user, from loads before ``cutoff``.

    A user gets fewer recommendations only if they have reviewed all other movies.
    """
    age = days_loaded_before(cutoff)
    seen = stage(
        reviews.filter(F.col("user_id").isNotNull() & (age > 0))
        .groupBy("user_id", "movie_id")
        .agg(
            F.ceil(FRESH_WEIGHT * F.pow(0.5, F.min(age) / HALF_LIFE_DAYS)).alias(
                "weight"
            )
        )
    )
    hot_movies = HotKeys(seen, ["movie_id"])
    demand = seen.groupBy("movie_id").agg(F.sum("weight").alias("demand"))
    ranked = with_row_numbers(
        demand.orderBy(F.desc("demand"), "movie_id")
    ).withColumnRenamed("place", "rank")
    popularity = stage(
        ranked.withColumn("page", F.floor((F.col("rank") - 1) / (2 * limit)))
    )
    first_page = (
        popularity.filter(F.col("page") == 0)
        .agg(_collect_scored_movies(F.lit(True), F.col("demand")))
        .scalar()
    )

    # Each user has at most a few dozen rows at this point, so it is safe to collect them into arrays.
    kind = F.col("kind")
    user_lists = (
        _top_unseen_neighbors(seen, hot_movies, popularity, limit)
        .union(_user_chart_adjustments(seen, hot_movies, popularity, limit))
        .groupBy("user_id")
        .agg(
            *(
                _collect_scored_movies(kind == name, F.col("score")).alias(name)
                for name in (UNSEEN, SEEN)
            )
        )
        .withColumn("first_page", first_page)
    )
    candidates = F.array_except(
        F.sort_array(F.concat(UNSEEN, "first_page"))["movie_id"],
        F.col(SEEN)["movie_id"],
    )
    recommendations = user_lists.select(
        "user_id",
        F.posexplode(F.slice(candidates, 1, limit)).alias("index", "movie_id"),
    )
    return recommendations.select(
        "user_id", (F.col("index") + 1).alias("place"), "movie_id"
    )


def _collect_scored_movies(condition: Column, score: Column) -> Column:
    """Collect the movies matching ``condition`` into an array of structs that sort by descending score."""
    return F.collect_list(
        F.when(condition, F.struct((-score).cast("double").alias("order"), "movie_id"))
    )


def _top_unseen_movies(unseen: DataFrame, score: Column, limit: int) -> DataFrame:
    top_movies = top_per_group(
        unseen.withColumn("score", score),
        ["user_id"],
        [F.desc("score"), "movie_id"],
        limit,
    )
    return top_movies.select(
        "user_id", F.lit(UNSEEN).alias("kind"), "score", "movie_id"
    )


def _top_unseen_neighbors(
    seen: DataFrame, hot_movies: HotKeys, popularity: DataFrame, limit: int
) -> DataFrame:
    """Return the highest-scoring unseen neighbors of each user's movies.

    A neighbor's boost depends on its share of the source movie's audience and the recency of its own reviews.
    Neighbors are joined to users as arrays and exploded only after the shuffle, in the task that ranks them.
    """
    overlaps = find_audience_overlaps(
        seen, Threshold(NEIGHBOR_SHARED_ABOVE + 1, NEIGHBOR_PERCENT)
    ).join(
        popularity.select(F.col("movie_id").alias("other_movie_id"), "demand"),
        "other_movie_id",
    )
    boost = (
        F.col("shared_users")
        / F.col("audience")
        * F.col("demand")
        / F.col("other_audience")
    )
    neighbor = F.struct(
        F.col("other_movie_id").alias("movie_id"), "demand", F.ceil(boost).alias("pull")
    )
    position = F.row_number().over(
        Window.partitionBy("movie_id").orderBy("other_movie_id")
    )
    neighbor_lists = stage(
        overlaps.withColumn("list", F.ceil(position / NEIGHBORS_PER_LIST))
        .groupBy("movie_id", "list")
        .agg(F.collect_list(neighbor).alias("neighbors"))
    )
    hot_users = HotKeys(seen, ["user_id"])
    # Add each movie to its own neighbor list with a null ``pull`` to mark it as seen.
    self_entry = F.array(
        F.struct(
            "movie_id",
            *(F.lit(None).cast("bigint").alias(name) for name in ("demand", "pull")),
        )
    )
    candidates = (
        hot_users.deal(hot_movies.join(seen, neighbor_lists.drop("list"), "left"))
        .repartition(estimate_partitions(seen), *hot_users.part_keys)
        .select(
            "user_id",
            "weight",
            F.inline(F.coalesce(F.concat(self_entry, "neighbors"), self_entry)),
        )
        .groupBy("user_id", "movie_id")
        .agg(
            F.max("demand").alias("demand"),
            F.sum(F.col("weight") * F.col("pull")).alias("pull"),
            F.bool_or(F.col("pull").isNull()).alias(SEEN),
        )
    )
    total_demand = popularity.agg(F.sum("demand")).first()[0] or 0
    score = F.col("demand") + F.col("pull") * (
        SIMILARITY_SATURATION * total_demand / FRESH_WEIGHT**2
    )
    return _top_unseen_movies(candidates.filter(~F.col(SEEN)), score, limit)


def _user_chart_adjustments(
    seen: DataFrame, hot_movies: HotKeys, popularity: DataFrame, limit: int
) -> DataFrame:
    """Return per-user adjustments to the first page of the popularity ranking, with at least one row per user.

    These are seen movies to exclude and unseen movies to backfill from later pages. A page holds ``2 * limit``
    movies, so the next page is needed only when a user has seen more than half of the previous one.
    """
    seen_with_page = hot_movies.attach(seen, popularity.select("movie_id", "page"))
    first_page_movie_id = F.when(F.col("page") == 0, F.col("movie_id"))
    exclusions = seen_with_page.select(
        "user_id", F.lit(SEEN), F.lit(0), first_page_movie_id
    ).distinct()
    next_pages = (
        seen_with_page.groupBy("user_id", (F.col("page") + 1).alias("page"))
        .count()
        .filter(F.col("count") > limit)
    )
    backfill = salted_join(stage(next_pages), popularity, ["page"]).join(
        seen, ["user_id", "movie_id"], "left_anti"
    )
    return exclusions.union(_top_unseen_movies(backfill, F.col("demand"), limit))
