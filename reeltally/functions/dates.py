"""Date expressions for reviews. All are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# A review is late if it is loaded more than this many days after its event date.
LATE_AFTER_DAYS = 7


def rated_on() -> Column:
    """Return the review's event date, derived from ``rated_at``."""
    return F.col("rated_at").cast("date")


def month_start(date_col: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def delay_days() -> Column:
    """Return the days from a review's event date to its load date; negative if the sender's clock ran ahead."""
    return F.datediff("loaded_on", rated_on())


def days_loaded_before(cutoff: date) -> Column:
    """Return the days from a review's load date to ``cutoff``; positive if and only if loaded before it."""
    return F.datediff(F.lit(cutoff), "loaded_on")
