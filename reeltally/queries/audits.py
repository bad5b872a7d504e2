"""Data quality checks for deliveries, loads, the catalog and saved reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import duplicates, quality, titles
from reeltally.operators.parsing import (
    filter_valid_rows,
    data_lines,
    parse_count_report,
    parse_rating_report,
)
from reeltally.sources.warehouse import Warehouse


def input_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per input file, the lines a job would read, skip or wrongly drop as a header."""
    warehouse = Warehouse(spark, data_dir)
    return quality.input_file_audit(warehouse.movie_lines, warehouse.review_lines)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find review files that were redelivered under a different name and would be double-counted."""
    return quality.redelivered_files(Warehouse(spark, data_dir).review_lines)


def review_quality_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, invalid ratings, unknown movies, bad timestamps and duplicates per daily load."""
    warehouse = Warehouse(spark, data_dir)
    return quality.review_quality_by_load(warehouse.movies, warehouse.reviews)


def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie IDs that share a title in reports, and show how reviews are split among them."""
    warehouse = Warehouse(spark, data_dir)
    return titles.shared_titles(warehouse.movies, warehouse.reviews)


def match_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match duplicate movies across title spelling variants, ranked by combined review count."""
    warehouse = Warehouse(spark, data_dir)
    return duplicates.match_duplicate_movies(warehouse.movies, warehouse.reviews)


def resolve_report_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the saved count report's titles to movie IDs and their current review counts."""
    warehouse = Warehouse(spark, data_dir)
    saved_report = filter_valid_rows(
        parse_count_report(data_lines(warehouse.count_report_lines, header=False))
    )
    return titles.resolve_report_titles(
        saved_report, warehouse.movies, warehouse.reviews
    ).select(
        "file_name",
        "line_no",
        "title",
        "saved_count",
        "candidates",
        "movie_id",
        "current_count",
    )


def top_rated_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles that entered, left or stayed on the top-rated list since the saved rating report."""
    warehouse = Warehouse(spark, data_dir)
    saved_report = filter_valid_rows(
        parse_rating_report(data_lines(warehouse.rating_report_lines, header=False))
    )
    return titles.top_rated_changes(saved_report, warehouse.movies, warehouse.reviews)
