"""Streaming jobs that maintain per-movie metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.analytics.history import find_top_rated_transitions
from reeltally.functions.dates import LATE_AFTER_DAYS, delay_days, rated_on
from reeltally.functions.ratings import COUNT_THRESHOLD
from reeltally.operators.catalog import with_titles
from reeltally.operators.parsing import (
    filter_valid_rows,
    parse_movie_lines,
    parse_review_keys,
)
from reeltally.operators.totals import (
    METRIC_COLUMNS,
    TOTALS_SCHEMA,
    average_ratings,
    filter_top_rated,
    finite_totals,
    merge_totals,
    rating_totals,
    with_average,
)
from reeltally.plans.quarantine import bad_lines
from reeltally.sources.scratch import cached
from reeltally.sources.stored import KeyedTable, collect_periods
from reeltally.streaming.job import StreamJob

WEEKS_PER_WINDOW = 4


class ReviewCounts(StreamJob):
    """Maintain ``(movie_id, review_count, title)`` for every reviewed movie from catalog and review line streams.

    The streams are unioned and aggregated rather than joined, so a title may arrive before or after its reviews
    and reviews are never buffered. Invalid lines go to the ``quarantine`` side output.
    """

    SCHEMA = "movie_id bigint, review_count bigint, title string"
    KEYS = ("movie_id",)

    def __init__(self, movie_lines: DataFrame, review_lines: DataFrame, folder: str):
        super().__init__(review_lines.sparkSession, folder)
        self._catalog = parse_movie_lines(movie_lines)
        self._reviews = parse_review_keys(review_lines)

    def _changes(self) -> DataFrame:
        titles_df = filter_valid_rows(self._catalog).select(
            "movie_id", F.lit(0).alias("reviews"), "title"
        )
        reviews_df = filter_valid_rows(self._reviews).select(
            "movie_id", F.lit(1), F.lit("")
        )
        return (
            titles_df.union(reviews_df)
            .groupBy("movie_id")
            .agg(F.sum("reviews").alias("review_count"), F.max("title").alias("title"))
        )

    def _side_outputs(self) -> Mapping[str, DataFrame]:
        return {
            "quarantine": bad_lines(self._catalog, "movies").union(
                bad_lines(self._reviews, "reviews")
            )
        }

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        self.table.upsert(batch_df.filter(F.col("review_count") > 0), version=version)


class TopRated(StreamJob):
    """Maintain the top-rated list, deleting movies that no longer qualify. ``movies`` is a static table."""

    SCHEMA = "movie_id bigint, title string, avg_rating double, review_count bigint"
    KEYS = ("movie_id",)

    def __init__(self, reviews: DataFrame, movies: DataFrame, folder: str):
        super().__init__(reviews.sparkSession, folder)
        self._reviews, self._movies = reviews, movies

    def _changes(self) -> DataFrame:
        return average_ratings(rating_totals(self._reviews))

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        with cached(batch_df) as updates_df:
            top_rated_df = filter_top_rated(updates_df)
            ineligible_df = updates_df.join(top_rated_df, "movie_id", "left_anti")
            deletes_df = ineligible_df.join(self.table.read(), "movie_id", "left_semi")
            catalog_df = self._movies.join(top_rated_df, "movie_id", "left_semi")
            self.table.upsert(
                with_titles(top_rated_df, catalog_df),
                delete=deletes_df,
                version=version,
            )


class TopRatedAlerts(StreamJob):
    """Log an alert for each daily load after which a movie ``entered`` or ``left`` the top-rated list.

    Loads must arrive complete and in order; a micro-batch may contain several. Running totals are stored in a table
    rather than per-key streaming state, which would require shuffling all of a movie's new reviews to one task.
    """

    SCHEMA = "movie_id bigint, loaded_on date, alert string, review_count bigint, avg_rating double"

    def __init__(self, reviews: DataFrame, folder: str):
        super().__init__(reviews.sparkSession, folder)
        self._reviews = reviews
        self._totals = KeyedTable(
            self.spark, f"{folder}/totals", TOTALS_SCHEMA, ["movie_id"]
        )

    def _changes(self) -> DataFrame:
        return self._reviews.filter(F.col("rating").isNotNull()).select(
            "movie_id", "rating", "loaded_on"
        )

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        with cached(rating_totals(batch_df, "loaded_on")) as load_totals_df:
            previous_df = self._totals.read(before=version).join(
                load_totals_df, "movie_id", "left_semi"
            )
            history_df = load_totals_df.unionByName(
                previous_df, allowMissingColumns=True
            )
            if self._totals.last_version() < version:
                self._totals.upsert(merge_totals(history_df), version=version)
            alert = F.when(F.col("listed"), "entered").otherwise("left")
            self.table.append(
                find_top_rated_transitions(history_df, "loaded_on").withColumn(
                    "alert", alert
                ),
                version,
            )


class TrendingWindows(StreamJob):
    """Maintain each movie's review count and mean finite rating over four-week sliding windows starting on Mondays.

    Reviews that are late, dated after their load or missing a timestamp go to the ``not_on_time`` side output.
    A movie's window is written to the table once it has more than ``count_above`` reviews.

    Loads may arrive out of order. A watermark would silently drop older loads, so totals are stored in a table
    partitioned by window instead, and each micro-batch reads only the partitions it updates.
    """

    SCHEMA = (
        "window_start date, movie_id bigint, review_count bigint, avg_rating double"
    )
    KEYS = ("window_start", "movie_id")

    def __init__(
        self, reviews: DataFrame, folder: str, count_above: int = COUNT_THRESHOLD
    ):
        super().__init__(reviews.sparkSession, folder)
        self._reviews = reviews
        self._count_above = count_above
        schema = f"window_start date, {TOTALS_SCHEMA}"
        period = F.unix_date("window_start")
        self._totals = KeyedTable(
            self.spark, f"{folder}/totals", schema, self.KEYS, period
        )

    @staticmethod
    def _on_time() -> Column:
        return F.coalesce(delay_days().between(0, LATE_AFTER_DAYS), F.lit(False))

    def _changes(self) -> DataFrame:
        next_monday = F.next_day(rated_on(), "Monday")
        window_starts = F.array(
            *(
                F.date_sub(next_monday, 7 * weeks)
                for weeks in range(1, WEEKS_PER_WINDOW + 1)
            )
        )
        on_time_df = self._reviews.filter(self._on_time())
        return on_time_df.select(
            F.explode(window_starts).alias("window_start"), "movie_id", "rating"
        )

    def _side_outputs(self) -> Mapping[str, DataFrame]:
        columns = ["user_id", "movie_id", "rating", "rated_at", "loaded_on"]
        return {"not_on_time": self._reviews.filter(~self._on_time()).select(*columns)}

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        with cached(finite_totals(batch_df, "window_start")) as delta_df:
            keys = list(self.KEYS)
            periods = collect_periods(delta_df, self._totals.period)
            previous_df = self._totals.read(before=version, periods=periods).join(
                delta_df, keys, "left_semi"
            )
            totals_df = (
                delta_df.unionByName(previous_df)
                .groupBy(*keys)
                .agg(*(F.sum(c).alias(c) for c in METRIC_COLUMNS))
            )
            if self._totals.last_version() < version:
                self._totals.upsert(totals_df, version=version)
            self.table.upsert(
                with_average(totals_df).filter(
                    F.col("review_count") > self._count_above
                ),
                version=version,
            )
