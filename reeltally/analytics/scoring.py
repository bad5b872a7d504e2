"""Movie scores computed iteratively over the user-movie review graph."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.graph import ReviewGraph
from reeltally.operators.totals import (
    average_ratings,
    filter_top_rated,
    merge_totals,
    rating_totals,
    votes,
)
from reeltally.sources.scratch import frees_its_stages, stage


@dataclass(frozen=True)
class BiasModel:
    """Additive model of ratings as a global mean plus a ``movie_offset`` and a ``user_offset``."""

    mean: float
    movies: DataFrame
    users: DataFrame


def fit_bias_model(
    graph: ReviewGraph, iterations: int, damping: float, default_mean: float = 0.0
) -> BiasModel:
    """Fit movie and user offsets alternately, movies first, to edges with a ``vote`` weighted by ``ratings``.

    Each offset is regularized towards zero by adding ``damping`` pseudo-ratings with zero residual.
    """
    weight = F.col("ratings")
    mean = graph.edges.agg(F.sum(weight * F.col("vote")) / F.sum(weight)).first()[0]
    mean = default_mean if mean is None else mean

    def estimate_offset(fixed_offset: Column) -> Column:
        return F.sum(weight * (F.col("vote") - mean - fixed_offset)) / (
            F.sum(weight) + damping
        )

    user_step = estimate_offset(F.col("movie_offset")).alias("user_offset")
    movie_step = estimate_offset(F.col("user_offset")).alias("movie_offset")
    initial_offsets = graph.edges.groupBy("movie_id").agg(
        estimate_offset(F.lit(0.0)).alias("movie_offset")
    )
    movie_offsets = graph.iterate(
        initial_offsets, [user_step], [movie_step], iterations - 1
    )
    return BiasModel(mean, movie_offsets, graph.to_users(movie_offsets, user_step))


@frees_its_stages
def bias_adjusted_ratings(
    reviews: DataFrame, iterations: int = 10, damping: float = 10
) -> DataFrame:
    """Return each movie's mean rating before and after adjusting for user bias."""
    graph = ReviewGraph(votes(reviews))
    model = fit_bias_model(graph, iterations, damping)
    unadjusted = graph.edges.groupBy("movie_id").agg(
        F.sum("ratings").alias("rating_count"),
        (F.sum(F.col("ratings") * F.col("vote")) / F.sum("ratings")).alias(
            "avg_rating"
        ),
    )
    adjusted = model.movies.select(
        "movie_id", (model.mean + F.col("movie_offset")).alias("adjusted_rating")
    )
    return unadjusted.join(adjusted, "movie_id")


@frees_its_stages
def trust_weighted_ratings(
    reviews: DataFrame, iterations: int = 10, tolerance: float = 0.25
) -> DataFrame:
    """Return each movie's mean vote and a ``score`` that down-weights users who deviate from the consensus.

    A user's weight is 1 / (``tolerance`` + their mean squared deviation from the current scores).
    """
    graph = ReviewGraph(votes(reviews).drop("ratings"))
    vote, weight = F.col("vote"), F.col("weight")
    unweighted = graph.edges.groupBy("movie_id").agg(
        F.count("*").alias("vote_count"), F.avg(vote).alias("vote_avg")
    )
    scores = graph.iterate(
        unweighted.select("movie_id", F.col("vote_avg").alias("score")),
        user_step=[
            (1 / (tolerance + F.avg((vote - F.col("score")) ** 2))).alias("weight")
        ],
        movie_step=[F.try_divide(F.sum(weight * vote), F.sum(weight)).alias("score")],
        times=iterations - 1,
    )
    return unweighted.join(scores, "movie_id")


@frees_its_stages
def related_movies_by_walk(
    reviews: DataFrame, iterations: int = 10, restart: float = 0.15
) -> DataFrame:
    """Score each movie's proximity to the top-rated list using personalized PageRank on the user-movie graph.

    ``score`` is the probability of being at the movie in a random walk from a movie to one of its users to
    one of their movies, which teleports to a top-rated movie instead with probability ``restart``.
    """
    totals = stage(rating_totals(reviews, "user_id"))
    seeds = filter_top_rated(average_ratings(merge_totals(totals))).select(
        "movie_id", F.lit(True).alias("listed")
    )
    graph = ReviewGraph(totals.dropna(subset=["user_id"]).select("user_id", "movie_id"))
    movie_degrees = (
        graph.edges.groupBy("movie_id")
        .agg(F.count("*").alias("users"))
        .join(seeds, "movie_id", "left")
    )
    movies = stage(
        movie_degrees.select(
            "movie_id", "users", F.col("listed").isNotNull().alias("top_rated")
        )
    )
    initial_score = F.when(
        F.col("top_rated"), 1 / max(movies.filter("top_rated").count(), 1)
    ).otherwise(0.0)
    score = (1 - restart) * F.col("received") + restart * initial_score
    scores = graph.iterate(
        movies.withColumn("score", initial_score),
        user_step=[F.avg(F.col("score") / F.col("users")).alias("share")],
        movie_step=[F.sum("share").alias("received")],
        times=iterations,
        finish=lambda sums: sums.join(movies, "movie_id").select(
            *movies.columns, score.alias("score")
        ),
    )
    return scores.select("movie_id", "top_rated", "score")
