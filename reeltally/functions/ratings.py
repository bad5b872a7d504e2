"""Column expressions for ratings and average ratings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A movie is top rated when its rating count and average rating both exceed these thresholds.
COUNT_THRESHOLD = 10
AVG_RATING_THRESHOLD = 4.0

# Bounds of the star scale. Out-of-range ratings do occur and are still counted.
MIN_STARS = 0.5
MAX_STARS = 5.0

# Format string for means in reports.
MEAN_FORMAT = "%.16f"
# At or above this magnitude, all significant digits of a double precede the decimal point.
_LARGE_MEAN_THRESHOLD = 1e16


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates ignore them."""
    return F.when(F.abs(value) < math.inf, value)


def finite_rating() -> Column:
    """Return the ``rating`` column with NaN and infinite values replaced by null."""
    return finite_or_null(F.col("rating"))


def is_top_rated(
    count: Column,
    mean: Column,
    count_threshold: int = COUNT_THRESHOLD,
    avg_threshold: float = AVG_RATING_THRESHOLD,
) -> Column:
    """Return whether ``count`` and ``mean`` both strictly exceed their thresholds. The result is never null.

    Spark treats NaN as greater than any number, so a NaN mean must be excluded explicitly.
    """
    return (
        mean.isNotNull()
        & (count > count_threshold)
        & (mean > avg_threshold)
        & ~F.isnan(mean)
    )


def clamp_rating(rating: Column) -> Column:
    """Clamp a non-null rating to the range ``[MIN_STARS, MAX_STARS]``."""
    return F.least(F.greatest(rating, F.lit(MIN_STARS)), F.lit(MAX_STARS))


def format_mean(mean: Column) -> Column:
    """Format a mean to 16 decimal places by zero-padding its shortest representation. Nulls are preserved."""
    is_large = finite_or_null(F.abs(mean)) >= _LARGE_MEAN_THRESHOLD
    return F.when(is_large, _format_large_mean(mean)).when(
        mean.isNotNull(), F.format_string(MEAN_FORMAT, mean)
    )


def _format_large_mean(mean: Column) -> Column:
    """Zero-pad the shortest round-trip representation of ``mean``. Java 17 emits too many digits for 2e23."""
    formats = F.split(
        F.lit(" ".join(f"%.{precision}e" for precision in range(17))), " "
    )
    candidates = F.transform(formats, lambda fmt: F.printf(fmt, F.abs(mean)))
    shortest = F.get(
        F.filter(candidates, lambda candidate: candidate.cast("double") == F.abs(mean)),
        0,
    )
    digits = F.regexp_replace(shortest, r"\.|e.*", "")
    exponent = F.substring_index(shortest, "e", -1).cast("int")
    sign = F.when(mean < 0, "-").otherwise("")
    return F.concat(
        sign, F.rpad(digits, exponent + 1, "0"), F.lit((MEAN_FORMAT % 0)[1:])
    )


def latest_vote() -> Column:
    """Return an aggregate expression that selects the latest ``(rated_at, rating)``.

    Null timestamps sort first. Ties are broken by the highest rating, with NaN sorting highest.
    """
    return F.max(F.struct("rated_at", "rating"))
