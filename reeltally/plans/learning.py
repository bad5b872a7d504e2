"""Train and save a model in one run, then use it for batch scoring in a later one."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reeltally.models import forecast, prospects, ratings
from reeltally.models.linear import LinearModel
from reeltally.models.segments import reviewer_taste_segments


@dataclass(frozen=True)
class _ModelSpec:
    """The default as-of date and the fit, save, load and predict functions of a model type."""

    as_of: date
    fit: Callable[[DataFrame, date], Any]
    save: Callable[[Any, SparkSession, str], None]
    load: Callable[[SparkSession, str], Any]
    predict: Callable[[DataFrame, Any, date], DataFrame]


MODELS = {
    "ratings": _ModelSpec(
        ratings.CUTOFF,
        ratings.fit_rating_model,
        lambda model, _, path: ratings.save_rating_model(model, path),
        ratings.load_rating_model,
        ratings.predict_ratings,
    ),
    "prospects": _ModelSpec(
        prospects.CUTOFF,
        prospects.fit_prospects,
        LinearModel.save,
        LinearModel.load,
        prospects.predict_top_rated,
    ),
    "forecast": _ModelSpec(
        forecast.QUARTER_START,
        forecast.fit_forecast,
        LinearModel.save,
        LinearModel.load,
        forecast.forecast_review_counts,
    ),
}


def train(
    model_name: str, reviews: DataFrame, path: str, as_of: date | None = None
) -> None:
    """Fit one of ``MODELS`` on reviews loaded before ``as_of`` and save it. Fails if a model exists at ``path``."""
    spec = MODELS[model_name]
    spec.save(spec.fit(reviews, as_of or spec.as_of), reviews.sparkSession, path)


def score(
    model_name: str, reviews: DataFrame, path: str, as_of: date | None = None
) -> DataFrame:
    """Load the model saved at ``path`` and return its predictions from ``as_of`` onward."""
    spec = MODELS[model_name]
    return spec.predict(
        reviews, spec.load(reviews.sparkSession, path), as_of or spec.as_of
    )


def save_segments(movies: DataFrame, reviews: DataFrame, out: str) -> DataFrame:
    """Write the taste segments to ``OUT/members`` and ``OUT/centers``, and return the members."""
    segments = reviewer_taste_segments(movies, reviews)
    segments.members.write.parquet(f"{out}/members")
    segments.centers.write.parquet(f"{out}/centers")
    return segments.members
