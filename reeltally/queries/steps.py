"""Individual steps of the two report jobs, exposed as queries for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import rankings
from reeltally.functions.fields import is_blank
from reeltally.operators import catalog, ordering, parsing, totals
from reeltally.plans import reports as report_jobs
from reeltally.sources import reports, text
from reeltally.sources.replay import restore_dataset, restore_folder
from reeltally.sources.scratch import create_scratch_folder
from reeltally.sources.warehouse import Warehouse


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines from the raw review files, skipping hidden files, headers and blank lines."""
    lines = text.scan_lines(
        spark, restore_folder(Warehouse(spark, data_dir).review_lines)
    )
    return lines.filter(~is_blank(lines.line))


def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union a delivery's movies and reviews as typed rows, with ``folder`` identifying the source."""
    movies, reviews = report_jobs.load_dataset(
        spark, restore_dataset(Warehouse(spark, data_dir))
    )
    return movies.selectExpr("'movies' AS folder", "movie_id", "title").unionByName(
        reviews.selectExpr("'reviews' AS folder", "movie_id", "rating"),
        allowMissingColumns=True,
    )


def recover_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title between the first and last fields of each raw catalog line."""
    return parsing.recover_titles(
        parsing.data_lines(Warehouse(spark, data_dir).movie_lines)
    )


def unquote_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw catalog line with its title stripped of enclosing quotes."""
    return parsing.unquote_titles(recover_titles(spark, data_dir))


def review_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the movie ID from each raw review line that has one, regardless of its rating."""
    return parsing.review_keys(
        parsing.data_lines(Warehouse(spark, data_dir).review_lines)
    )


def review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per movie."""
    return totals.review_counts(Warehouse(spark, data_dir).reviews)


def rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review count, rating count and rating sum per movie."""
    return totals.rating_totals(Warehouse(spark, data_dir).reviews)


def merge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archived subtotals into one total and weighted mean per movie."""
    archived_totals = totals.archive_as_totals(
        Warehouse(spark, data_dir).archived_totals
    )
    return totals.with_average(totals.merge_totals(archived_totals))


def average_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and rating count per movie."""
    return totals.average_ratings(rating_totals(spark, data_dir))


def unique_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one title per movie ID, with the ID's row count and distinct title count."""
    return catalog.title_conflicts(Warehouse(spark, data_dir).movies)


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the review counts with the catalog."""
    return catalog.attach_titles(
        review_counts(spark, data_dir), Warehouse(spark, data_dir).movies
    )


def filter_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review counts with titles, excluding movies with no reviews."""
    return totals.filter_reviewed(attach_titles(spark, data_dir))


def filter_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean ratings for movies with more than 10 ratings and a mean above 4.0."""
    return totals.filter_top_rated(average_ratings(spark, data_dir))


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort review counts in ascending order, with the row number in ``place``."""
    return ordering.with_row_numbers(
        ordering.sort_by_count(review_counts(spark, data_dir))
    )


def sort_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort mean ratings in ascending order (nulls first, NaN last), with the row number in ``place``."""
    return ordering.with_row_numbers(
        ordering.sort_by_rating(average_ratings(spark, data_dir))
    )


def format_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean rating as both a number and a string with 16 decimal places."""
    return reports.format_ratings(average_ratings(spark, data_dir))


def write_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the count report from the warehouse tables and return the output lines."""
    warehouse = Warehouse(spark, data_dir)
    path = f"{create_scratch_folder(spark, 'report')}/count"
    reports.write_count_report(
        rankings.reviewed_movies(review_counts(spark, data_dir), warehouse.movies), path
    )
    return text.scan_lines(spark, path, header=False).select("line")


def write_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rating report from the warehouse tables and return the output lines."""
    warehouse = Warehouse(spark, data_dir)
    path = f"{create_scratch_folder(spark, 'report')}/rating"
    reports.write_rating_report(
        rankings.top_rated(rating_totals(spark, data_dir), warehouse.movies), path
    )
    return text.scan_lines(spark, path, header=False).select("line")


def read_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved count report files as typed rows."""
    lines = Warehouse(spark, data_dir).count_report_lines
    return reports.read_count_report(spark, restore_folder(lines, header=False))


def read_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved rating report files as typed rows."""
    lines = Warehouse(spark, data_dir).rating_report_lines
    return reports.read_rating_report(spark, restore_folder(lines, header=False))
