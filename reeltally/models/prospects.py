"""Predict which movies that do not yet have enough ratings will become top-rated."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.dates import days_loaded_before
from reeltally.functions.ratings import (
    AVG_RATING_THRESHOLD,
    COUNT_THRESHOLD,
    finite_rating,
    is_top_rated,
    clamp_rating,
)
from reeltally.models.linear import LinearModel

CUTOFF = date(2024, 1, 1)

# Training uses feature snapshots taken this many days before the cutoff.
LOOKBACK_DAYS = (275, 365, 550)

FEATURES = ("log_count", "lead", "log_pace", "log_recent")
RECENT_DAYS = 180

# Small samples are noisy, so smooth them with a prior of two ratings half a star below the threshold.
PRIOR_RATINGS = 2
PRIOR_LEAD = -0.5


def fit_prospects(reviews: DataFrame, cutoff: date = CUTOFF) -> LinearModel:
    """Fit a model on past snapshots of movies with too few ratings, labeled by top-rated status at ``cutoff``."""
    history = reviews.filter(days_loaded_before(cutoff) > 0)
    training_data = _build_prospect_features(
        history, [cutoff - timedelta(days=days) for days in LOOKBACK_DAYS]
    )
    return LinearModel.fit(
        training_data.withColumnRenamed("became_top_rated", "label"),
        FEATURES,
        logistic=True,
    )


def predict_top_rated(
    reviews: DataFrame, model: LinearModel, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the ``probability`` of becoming top-rated for movies with some, but too few, ratings before ``cutoff``.

    ``became_top_rated`` is the actual outcome over all ``reviews``. A NaN rating before ``cutoff`` sets the
    probability to 0.
    """
    probability = F.when(F.col("spoiled"), 0.0).otherwise(
        1 / (1 + F.exp(-model.score()))
    )
    return _build_prospect_features(reviews, [cutoff]).select(
        "movie_id", "early_count", "became_top_rated", probability.alias("probability")
    )


def _build_prospect_features(reviews: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build point-in-time features for movies with too few ratings at each cutoff, with outcomes over all reviews."""
    age = F.datediff("cutoff", "loaded_on")
    before_cutoff = age > 0
    margin = F.when(
        before_cutoff & finite_rating().isNotNull(),
        clamp_rating(F.col("rating")) - AVG_RATING_THRESHOLD,
    ).otherwise(0.0)
    rating_count = F.col("early_count")
    return (
        reviews.filter(F.col("rating").isNotNull())
        .withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .groupBy("movie_id", "cutoff")
        .agg(
            F.count_if(before_cutoff).alias("early_count"),
            F.count_if(age.between(1, RECENT_DAYS)).alias("recent_count"),
            F.sum(margin).alias("lead_sum"),
            F.max(age).alias("age_days"),
            F.bool_or(before_cutoff & F.isnan("rating")).alias("spoiled"),
            is_top_rated(F.count("*"), F.avg("rating")).alias("became_top_rated"),
        )
        .filter(rating_count.between(1, COUNT_THRESHOLD))
        .withColumns(
            {
                "log_count": F.log(rating_count),
                "lead": (F.col("lead_sum") + PRIOR_RATINGS * PRIOR_LEAD)
                / (rating_count + PRIOR_RATINGS),
                "log_pace": F.log(rating_count / (F.col("age_days") + 30)),
                "log_recent": F.log1p("recent_count"),
            }
        )
    )
