"""Predict a user's rating of a movie from the global mean, movie bias and user bias."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.analytics.scoring import BiasModel, fit_bias_model
from reeltally.functions.dates import days_loaded_before
from reeltally.functions.ratings import MAX_STARS, MIN_STARS, clamp_rating
from reeltally.operators.graph import ReviewGraph
from reeltally.operators.skew import HotKeys
from reeltally.operators.totals import votes
from reeltally.sources.scratch import stage

CUTOFF = date(2024, 7, 1)


def fit_rating_model(
    reviews: DataFrame, cutoff: date = CUTOFF, iterations: int = 3, damping: float = 2
) -> BiasModel:
    """Fit movie and user biases on reviews loaded before ``cutoff``.

    Each user gets one vote per movie, clamped to the rating scale, so automated duplicates add no weight.
    """
    edges = votes(reviews.filter(days_loaded_before(cutoff) > 0)).withColumns(
        {"vote": clamp_rating(F.col("vote")), "ratings": F.lit(1)}
    )
    return fit_bias_model(
        ReviewGraph(edges), iterations, damping, (MIN_STARS + MAX_STARS) / 2
    )


def save_rating_model(model: BiasModel, path: str) -> None:
    """Save a model; fails if one exists at ``path``. The mean is written last so a partial save cannot be loaded."""
    model.movies.write.parquet(f"{path}/movies")
    model.users.write.parquet(f"{path}/users")
    one_row = model.movies.sparkSession.range(1, numPartitions=1)
    one_row.select(F.lit(model.mean).alias("mean")).write.parquet(f"{path}/mean")


def load_rating_model(spark: SparkSession, path: str) -> BiasModel:
    """Load a model written by ``save_rating_model``."""
    return BiasModel(
        spark.read.schema("mean double").parquet(f"{path}/mean").first()[0],
        spark.read.schema("movie_id bigint, movie_offset double").parquet(
            f"{path}/movies"
        ),
        spark.read.schema("user_id bigint, user_offset double").parquet(
            f"{path}/users"
        ),
    )


def score_pairs(pairs: DataFrame, model: BiasModel) -> DataFrame:
    """Add a ``predicted`` rating to each ``(user_id, movie_id)`` row. Unknown users and movies get zero bias."""
    with_movie_bias = HotKeys(pairs, ["movie_id"]).join(pairs, model.movies, "left")
    with_biases = HotKeys(pairs, ["user_id"]).join(with_movie_bias, model.users, "left")
    prediction = model.mean + F.zeroifnull("movie_offset") + F.zeroifnull("user_offset")
    return with_biases.select(
        *pairs.columns, clamp_rating(prediction).alias("predicted")
    )


def predict_ratings(
    reviews: DataFrame, model: BiasModel, cutoff: date = CUTOFF
) -> DataFrame:
    """Return ``(user_id, movie_id, actual, predicted)`` for each pair with a rating loaded on or after ``cutoff``."""
    holdout = votes(reviews.filter(days_loaded_before(cutoff) <= 0))
    return score_pairs(
        stage(holdout.select("user_id", "movie_id", F.col("vote").alias("actual"))),
        model,
    )
