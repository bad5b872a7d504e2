"""Readers for the Parquet tables in a warehouse directory, each stored as ``NAME.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reeltally.sources.text import NO_FILE_AGE_LIMIT

MOVIES_SCHEMA = "movie_id bigint, title string, genres string"
REVIEWS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, loaded_on date"
ARCHIVE_SCHEMA = (
    "movie_id bigint, closed_on date, rating_sum double, review_count bigint"
)
LINES_SCHEMA = "file_name string, line_no bigint, line string"


def stream_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Stream review Parquet files from ``folder``. Each micro-batch processes all new files."""
    return (
        spark.readStream.schema(REVIEWS_SCHEMA)
        .options(**NO_FILE_AGE_LIMIT)
        .parquet(folder)
    )


@dataclass(frozen=True)
class Warehouse:
    """Lazy access to the tables in ``folder``. Only the tables that a job reads need to exist."""

    spark: SparkSession
    folder: str

    def _scan(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    @property
    def movies(self) -> DataFrame:
        """The movie catalog. IDs may be duplicated, and every column except ``movie_id`` is nullable."""
        return self._scan("movies", MOVIES_SCHEMA)

    @property
    def reviews(self) -> DataFrame:
        """The raw review log, including duplicates. ``movie_id`` and ``loaded_on`` are never null."""
        return self._scan("reviews", REVIEWS_SCHEMA)

    @property
    def archived_totals(self) -> DataFrame:
        """Subtotals of purged reviews. ``rating_sum`` is null where only a count was recorded."""
        return self._scan("archived_totals", ARCHIVE_SCHEMA)

    @property
    def movie_lines(self) -> DataFrame:
        """The catalog files of a delivery, one row per line."""
        return self._scan("movie_lines", LINES_SCHEMA)

    @property
    def review_lines(self) -> DataFrame:
        """The review files of a delivery, one row per line."""
        return self._scan("review_lines", LINES_SCHEMA)

    @property
    def count_report_lines(self) -> DataFrame:
        """The files of a saved, unranked count report, one row per line."""
        return self._scan("count_report_lines", LINES_SCHEMA)

    @property
    def rating_report_lines(self) -> DataFrame:
        """The files of a saved, unranked rating report, one row per line."""
        return self._scan("rating_report_lines", LINES_SCHEMA)
