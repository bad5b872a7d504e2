"""Forecast each movie's review count for the next quarter from its historical review activity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.dates import days_loaded_before
from reeltally.models.linear import LinearModel

QUARTER_START = date(2024, 10, 1)
MAX_QUARTER_LENGTH = timedelta(days=92)

# All features are log1p-transformed. ``active_days`` (last nine weeks) separates steady interest from a single spike.
FEATURES = (
    "last_fortnight",
    "last_month",
    "last_quarter",
    "last_year",
    "ever",
    "active_days",
    "age_days",
)


def fit_forecast(
    reviews: DataFrame, quarter_start: date = QUARTER_START
) -> LinearModel:
    """Fit a model with labels from the quarter before ``quarter_start`` and features from earlier history."""
    history = reviews.filter(days_loaded_before(quarter_start) > 0)
    training_data = _activity(history, quarter_start - MAX_QUARTER_LENGTH).withColumn(
        "label", F.log1p("actual")
    )
    return LinearModel.fit(training_data, [f"log_{name}" for name in FEATURES])


def forecast_review_counts(
    reviews: DataFrame, model: LinearModel, quarter_start: date = QUARTER_START
) -> DataFrame:
    """Return the ``forecast`` for the three months from ``quarter_start`` for each movie reviewed before that date.

    ``last_quarter`` is the review count for the previous three months, and ``actual`` is the count loaded so far
    for the forecast period.
    """
    forecast = F.expm1(F.greatest(model.score(), F.lit(0.0)))
    return _activity(reviews, quarter_start).select(
        "movie_id", "last_quarter", "actual", forecast.alias("forecast")
    )


def _activity(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Compute each movie's features as of ``cutoff`` and its ``actual`` review count for the next three months."""
    age = days_loaded_before(cutoff)

    def in_month_range(start: int, stop: int) -> Column:
        start_date, end_date = (
            F.add_months(F.lit(cutoff), months) for months in (start, stop)
        )
        return (F.col("loaded_on") >= start_date) & (F.col("loaded_on") < end_date)

    # Count distinct days with a bitmask (one bit per day) to avoid an extra shuffle.
    day_bit = F.when(
        age.between(1, 63), F.call_function("shiftleft", F.lit(1).cast("bigint"), age)
    ).otherwise(0)
    movie_stats = reviews.groupBy("movie_id").agg(
        F.count_if(age.between(1, 14)).alias("last_fortnight"),
        F.count_if(in_month_range(-1, 0)).alias("last_month"),
        F.count_if(in_month_range(-3, 0)).alias("last_quarter"),
        F.count_if(in_month_range(-12, 0)).alias("last_year"),
        F.count_if(age > 0).alias("ever"),
        F.bit_count(F.bit_or(day_bit)).alias("active_days"),
        F.max(age).alias("age_days"),
        F.count_if(in_month_range(0, 3)).alias("actual"),
    )
    return movie_stats.filter(F.col("ever") > 0).withColumns(
        {f"log_{name}": F.log1p(name) for name in FEATURES}
    )
