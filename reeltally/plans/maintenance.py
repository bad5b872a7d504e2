"""Keep stored summary tables up to date as deliveries and corrections arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.dates import month_start, rated_on
from reeltally.functions.ratings import finite_rating
from reeltally.operators.catalog import unique_titles
from reeltally.operators.parsing import (
    filter_valid_rows,
    parse_movie_lines,
    parse_review_ratings,
)
from reeltally.operators.totals import (
    TOTALS_SCHEMA,
    archive_as_totals,
    merge_totals,
    rating_totals,
)
from reeltally.plans.ingest import FILES_PER_COMMIT, iter_new_file_batches
from reeltally.plans.quarantine import (
    bad_lines,
    require_no_bad_lines,
    aggregate_reviews,
)
from reeltally.sources.scratch import stage
from reeltally.sources.stored import KeyedTable, MonthlyTable
from reeltally.sources.text import scan_lines


class Catalog(KeyedTable):
    """Movie catalog table with one title per movie id."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "movie_id bigint, title string", ["movie_id"])

    def seed(self, movies: DataFrame) -> None:
        """Initialize the table from a loaded catalog. No-op if the table has already been written to."""
        if self.is_new():
            self.replace(unique_titles(movies))

    def merge_delivery(self, folder: str, strict: bool = False) -> DataFrame:
        """Upsert new movies and changed titles from the catalog files in ``folder``.

        Returns ``(movie_id, old_title, title, outcome)`` for every movie. The outcome is ``inserted``,
        ``updated``, ``unchanged``, or ``kept`` for a movie that is absent from the delivery.
        """
        parsed_df = parse_movie_lines(scan_lines(self.spark, folder))
        rejected_df = bad_lines(parsed_df, "movies")
        if strict:
            require_no_bad_lines(rejected_df)
        old_title = F.col("old_title")
        new_title = F.col("title")
        outcome = (
            F.when(old_title.isNull(), "inserted")
            .when(new_title.isNull(), "kept")
            .when(old_title == new_title, "unchanged")
            .otherwise("updated")
        )
        merged_df = stage(
            self.read()
            .withColumnRenamed("title", "old_title")
            .join(unique_titles(filter_valid_rows(parsed_df)), "movie_id", "full")
            .select(
                "movie_id",
                "old_title",
                F.coalesce(new_title, old_title).alias("title"),
                outcome.alias("outcome"),
            )
        )
        self.upsert(
            merged_df.filter(F.col("outcome").isin("inserted", "updated")),
            attach={"quarantine": rejected_df},
        )
        return merged_df


class RunningTotals(KeyedTable):
    """Per-movie totals over the archive and all review files ingested since."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, TOTALS_SCHEMA, ["movie_id"])

    def seed(self, archived: DataFrame) -> None:
        """Initialize the table from archived subtotals. No-op if the table has already been written to."""
        if self.is_new():
            self.replace(merge_totals(archive_as_totals(archived)))

    def add_files(
        self,
        folder: str,
        strict: bool = False,
        files_per_commit: int = FILES_PER_COMMIT,
    ) -> None:
        """Merge the review files in ``folder`` into the totals, skipping file names already ingested."""
        for files, lines in iter_new_file_batches(self, folder, files_per_commit):
            batch_totals, rejected_df = aggregate_reviews(
                parse_review_ratings(lines, require_rating=False)
            )
            if strict:
                require_no_bad_lines(rejected_df)
            existing_totals = self.read().join(batch_totals, "movie_id", "left_semi")
            self.upsert(
                merge_totals(existing_totals, batch_totals),
                attach={"files": files, "quarantine": rejected_df},
            )


class TotalsByLoadMonth(MonthlyTable):
    """Per-movie totals pre-aggregated by calendar month of ``loaded_on``, so reports need not scan reviews."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, f"load_month date, {TOTALS_SCHEMA}", "load_month")

    def refresh(self, reviews: DataFrame, month: date | None = None) -> None:
        """Recompute the month containing the date ``month``, or every month in ``reviews`` if it is omitted."""
        load_month = month_start(F.col("loaded_on")).alias("load_month")
        if month is None:
            self.replace_months(rating_totals(reviews, load_month))
            return
        first_day = month.replace(day=1)
        # A range predicate on the stored column lets the scan prune the other months' files.
        month_reviews = reviews.filter(
            F.col("loaded_on").between(first_day, F.last_day(F.lit(first_day)))
        )
        self.replace_month(first_day, rating_totals(month_reviews, load_month))


class MonthlyMetrics(KeyedTable):
    """Review count and mean rating per movie and month of ``rated_at``, as first published and as restated.

    A month closes with the load dated the first of the next month. Its reviews in later loads are late-arriving.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "month_start date, movie_id bigint, closed_count bigint, final_count bigint, "
            "closed_avg double, final_avg double"
        )
        super().__init__(spark, path, schema, ["month_start", "movie_id"])

    def close(self, reviews: DataFrame) -> None:
        """Overwrite the table with each month's metrics as of its close."""
        self.replace(self._figures(reviews.filter(self._in_time())))

    def restate(self, reviews: DataFrame) -> None:
        """Upsert the rows that have late-arriving reviews. Idempotent: metrics are overwritten, not incremented."""
        self.upsert(self._figures(reviews).filter(self._has_late_reviews()))

    def restated(self) -> DataFrame:
        """Return the rows changed by late-arriving reviews."""
        return self.read().filter(self._has_late_reviews())

    @staticmethod
    def _in_time() -> Column:
        return F.col("loaded_on") <= F.add_months(month_start(rated_on()), 1)

    @staticmethod
    def _has_late_reviews() -> Column:
        return F.col("final_count") > F.col("closed_count")

    def _figures(self, reviews: DataFrame) -> DataFrame:
        return (
            reviews.filter(F.col("rated_at").isNotNull())
            .groupBy(month_start(rated_on()).alias("month_start"), "movie_id")
            .agg(
                F.count_if(self._in_time()).alias("closed_count"),
                F.count("*").alias("final_count"),
                F.avg(F.when(self._in_time(), finite_rating())).alias("closed_avg"),
                F.avg(finite_rating()).alias("final_avg"),
            )
        )
