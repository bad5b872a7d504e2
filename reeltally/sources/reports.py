"""Readers and writers for the two tab-separated report formats, which have no header, quoting or movie IDs.

- Count report: ``count<TAB>title``
- Rating report: ``title<TAB>mean<TAB>count``

A report is a directory of part files. Reading them in part-number order preserves the row order of the
input DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.ratings import format_mean
from reeltally.functions.titles import sanitize_title
from reeltally.operators.parsing import (
    filter_valid_rows,
    parse_count_report,
    parse_rating_report,
)
from reeltally.sources import filesystem
from reeltally.sources.text import scan_lines

SUCCESS_MARKER = "_SUCCESS"


def format_ratings(rows: DataFrame) -> DataFrame:
    """Add an ``avg_text`` column containing ``avg_rating`` formatted for reports."""
    return rows.withColumn("avg_text", format_mean(F.col("avg_rating")))


def count_line() -> Column:
    """Return an expression that formats a row as a count report line."""
    return F.concat_ws(
        "\t", "review_count", sanitize_title(F.coalesce("title", F.lit("")))
    )


def rating_line() -> Column:
    """Return an expression that formats a row as a rating report line."""
    title = sanitize_title(F.coalesce("title", F.lit("")))
    return F.concat_ws(
        "\t",
        title,
        F.coalesce(format_mean(F.col("avg_rating")), F.lit("")),
        "review_count",
    )


def is_finished(spark: SparkSession, path: str) -> bool:
    """Return whether the report at ``path`` has a success marker."""
    return filesystem.exists(spark, f"{path}/{SUCCESS_MARKER}")


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any of ``paths`` exists. Reports are never overwritten."""
    for path in paths:
        if filesystem.exists(spark, path):
            raise FileExistsError(f"{path} already exists")


def prepare_report_path(spark: SparkSession, path: str) -> None:
    """Move partial output at ``path`` to a hidden directory, or fail if the report is already complete."""
    if is_finished(spark, path):
        raise FileExistsError(f"{path} already holds a finished report")
    if filesystem.exists(spark, path):
        parent, name = filesystem.split(spark, path)
        filesystem.rename(
            spark, path, f"{parent}/{filesystem.unique_name(f'_{name}-unfinished')}"
        )


def _write_report(rows: DataFrame, line_expr: Column, path: str) -> None:
    """Write to a sibling staging directory, rename it to ``path``, then create the success marker.

    The marker is written last because directory renames are not atomic on object stores.
    """
    spark = rows.sparkSession
    require_absent(spark, path)
    parent, name = filesystem.split(spark, path)
    with filesystem.draft_folder(spark, parent, f"_{name}-draft") as staging_dir:
        writer = rows.select(line_expr).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.mode("append").text(staging_dir)
        filesystem.rename(spark, staging_dir, path)
    filesystem.make_marker(spark, f"{path}/{SUCCESS_MARKER}")


def write_count_report(rows: DataFrame, path: str) -> None:
    """Write ``review_count`` and ``title`` as a count report; fails if ``path`` exists."""
    _write_report(rows, count_line(), path)


def write_rating_report(rows: DataFrame, path: str) -> None:
    """Write ``title``, ``avg_rating`` and ``review_count`` as a rating report; fails if ``path`` exists."""
    _write_report(rows, rating_line(), path)


def read_count_report(
    spark: SparkSession, path: str, strict: bool = False
) -> DataFrame:
    """Read the valid lines of a saved count report as ``(review_count, title)`` rows."""
    return filter_valid_rows(
        parse_count_report(scan_lines(spark, path, header=False).select("line")), strict
    )


def read_rating_report(
    spark: SparkSession, path: str, strict: bool = False
) -> DataFrame:
    """Read the valid lines of a saved rating report as ``(title, avg_rating, review_count)`` rows."""
    return filter_valid_rows(
        parse_rating_report(scan_lines(spark, path, header=False).select("line")),
        strict,
    )
