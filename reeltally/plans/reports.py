"""Build the popularity and top-rated reports from text files or tables and write them as ranked text files.

A dataset is a folder BASE with the subfolders ``movies`` and ``reviews``. A job writes to a folder OUT:

- ``OUT/stage1``: the unsorted report lines. An interrupted job can resume from these alone.
- ``OUT/stage2``: the same lines, ranked.
- ``OUT/quarantine``: the rejected input lines.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.analytics.rankings import reviewed_movies, top_rated
from reeltally.functions.ratings import AVG_RATING_THRESHOLD, COUNT_THRESHOLD
from reeltally.operators import parsing
from reeltally.operators.ordering import sort_by_count, sort_by_rating, with_row_numbers
from reeltally.operators.totals import (
    filter_reviewed,
    filter_top_rated,
    rating_totals,
    with_average,
)
from reeltally.plans.quarantine import bad_lines, quarantine, aggregate_dataset
from reeltally.sources import reports
from reeltally.sources.scratch import stage
from reeltally.sources.text import number_lines, scan_lines, scan_positioned_lines


@dataclass(frozen=True)
class _ReportSpec:
    """The name, columns, and sort, format, write and parse functions of a report type."""

    name: str
    columns: tuple[str, ...]
    sort: Callable[[DataFrame], DataFrame]
    line: Callable[[], Column]
    write: Callable[[DataFrame, str], None]
    parse: Callable[[DataFrame], DataFrame]


_COUNTS = _ReportSpec(
    "count",
    ("review_count", "title"),
    sort_by_count,
    reports.count_line,
    reports.write_count_report,
    parsing.parse_count_report,
)
_RATINGS = _ReportSpec(
    "rating",
    ("title", "avg_rating", "review_count"),
    sort_by_rating,
    reports.rating_line,
    reports.write_rating_report,
    parsing.parse_rating_report,
)


def load_dataset(
    spark: SparkSession, base: str, with_ratings: bool = True, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return lazy ``(movies, reviews)`` DataFrames over a dataset's text files.

    If ``with_ratings`` is false, reviews hold only movie ids and lines with an unparseable rating are kept.
    """
    read_reviews = parsing.review_ratings if with_ratings else parsing.review_keys
    return (
        parsing.ingest_movies(scan_lines(spark, f"{base}/movies"), strict),
        read_reviews(scan_lines(spark, f"{base}/reviews"), strict),
    )


def run_popularity_ranking(
    spark: SparkSession,
    base: str,
    out: str,
    strict: bool = False,
    *,
    numbered: bool = False,
) -> DataFrame:
    """Write a report of every reviewed movie and its review count, sorted by ascending count.

    Returns the written rows, ``(movie_id, review_count, title, line)``, plus ``place`` if ``numbered``.
    """
    movies = _read_dataset(spark, base, out, parsing.parse_review_keys, strict)
    return _write_stages(_COUNTS, filter_reviewed(movies), out, numbered)


def run_top_rated_movies(
    spark: SparkSession,
    base: str,
    out: str,
    strict: bool = False,
    count_above: int = COUNT_THRESHOLD,
    avg_above: float = AVG_RATING_THRESHOLD,
    *,
    numbered: bool = False,
) -> DataFrame:
    """Write a report of movies whose rating count and mean exceed the thresholds, sorted by ascending mean.

    Returns the written rows, ``(movie_id, title, avg_rating, review_count, line)``, plus ``place`` if ``numbered``.
    """
    movies = _read_dataset(spark, base, out, parsing.parse_review_ratings, strict)
    return _write_stages(
        _RATINGS,
        filter_top_rated(with_average(movies), count_above, avg_above),
        out,
        numbered,
    )


def rank_saved_count_report(
    spark: SparkSession, out: str, strict: bool = False, *, numbered: bool = False
) -> DataFrame:
    """Resume an interrupted popularity job by ranking ``OUT/stage1``. Returns the written rows."""
    return _rank_saved_report(_COUNTS, spark, out, strict, numbered)


def rank_saved_rating_report(
    spark: SparkSession, out: str, strict: bool = False, *, numbered: bool = False
) -> DataFrame:
    """Resume an interrupted top-rated job by ranking ``OUT/stage1``. Returns the written rows."""
    return _rank_saved_report(_RATINGS, spark, out, strict, numbered)


def publish_both_reports(movies: DataFrame, reviews: DataFrame, out: str) -> list[str]:
    """Write the ranked reports ``OUT/count`` and ``OUT/rating`` in a single scan of the loaded reviews.

    Completed reports are skipped, so an interrupted run can be retried. Returns the names of the reports written.
    """
    spark = reviews.sparkSession
    queries = {_COUNTS: reviewed_movies, _RATINGS: top_rated}
    pending = [
        spec for spec in queries if not reports.is_finished(spark, f"{out}/{spec.name}")
    ]
    if pending:
        totals = stage(rating_totals(reviews))
        for spec in pending:
            reports.prepare_report_path(spark, f"{out}/{spec.name}")
            spec.write(spec.sort(queries[spec](totals, movies)), f"{out}/{spec.name}")
    return [spec.name for spec in pending]


def read_published_reports(spark: SparkSession, out: str) -> DataFrame:
    """Read both reports as ``(report, place, title, avg_rating, review_count)``. ``place`` is the line number."""
    combined_df = _read_published_lines(_COUNTS, spark, out).union(
        _read_published_lines(_RATINGS, spark, out)
    )
    lines = number_lines(combined_df, "report").select(
        "report", F.col("line_no").alias("place"), "line"
    )
    counts = parsing.parse_count_report(lines.filter(F.col("report") == _COUNTS.name))
    ratings = parsing.parse_rating_report(
        lines.filter(F.col("report") == _RATINGS.name), allow_infinity=True
    )
    return parsing.filter_valid_rows(
        ratings.unionByName(counts, allowMissingColumns=True), strict=True
    )


def _read_dataset(
    spark: SparkSession,
    base: str,
    out: str,
    parse_reviews: Callable[[DataFrame], DataFrame],
    strict: bool,
) -> DataFrame:
    """Check that no stage output exists in ``out``, handle invalid lines, and return per-movie totals and titles."""
    reports.require_absent(spark, f"{out}/stage1", f"{out}/stage2")
    catalog = parsing.parse_movie_lines(scan_lines(spark, f"{base}/movies"))
    movies, rejected_df = aggregate_dataset(
        catalog, parse_reviews(scan_lines(spark, f"{base}/reviews"))
    )
    quarantine(rejected_df, ["movies", "reviews"], out, strict)
    return movies


def _write_stages(
    spec: _ReportSpec, movies: DataFrame, out: str, numbered: bool
) -> DataFrame:
    spec.write(movies, f"{out}/stage1")
    return _write_ranked(spec, movies.select("movie_id", *spec.columns), out, numbered)


def _write_ranked(
    spec: _ReportSpec, df: DataFrame, out: str, numbered: bool
) -> DataFrame:
    ranked_df = spec.sort(df)
    if numbered:
        ranked_df = with_row_numbers(ranked_df)
    spec.write(ranked_df, f"{out}/stage2")
    return ranked_df.select(
        *ranked_df.drop(*spec.columns).columns, *spec.columns, spec.line().alias("line")
    )


def _rank_saved_report(
    spec: _ReportSpec, spark: SparkSession, out: str, strict: bool, numbered: bool
) -> DataFrame:
    parsed_df = spec.parse(scan_lines(spark, f"{out}/stage1", header=False))
    reports.prepare_report_path(spark, f"{out}/stage2")
    quarantine(bad_lines(parsed_df, "stage1"), ["stage1"], out, strict)
    return _write_ranked(
        spec, parsing.filter_valid_rows(parsed_df).select(*spec.columns), out, numbered
    )


def _read_published_lines(
    spec: _ReportSpec, spark: SparkSession, out: str
) -> DataFrame:
    path = f"{out}/{spec.name}"
    if not reports.is_finished(spark, path):
        raise FileNotFoundError(f"{path} holds no finished report")
    return scan_positioned_lines(spark, path).withColumn("report", F.lit(spec.name))
