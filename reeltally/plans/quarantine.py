"""Handle invalid input lines: quarantine them for inspection, or fail the job in strict mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.parsing import rejected
from reeltally.operators.totals import METRIC_COLUMNS, rating_totals
from reeltally.sources.scratch import stage
from reeltally.sources.stored import StoredTable

# ``folder`` identifies the input a line came from, and ``copies`` is the number of identical lines the row represents.
QUARANTINE_SCHEMA = (
    "folder string, file_name string, line string, reason string, copies bigint"
)
MAX_ERROR_EXAMPLES = 3

_ERROR_COLUMNS = ("folder", "file_name", "line", "reason")


class BadLinesError(ValueError):
    """Raised when a job encounters invalid lines in strict mode."""


def bad_lines(parsed_df: DataFrame, folder: str) -> DataFrame:
    """Return the rejected lines as quarantine rows, tagged with the input name ``folder``."""
    line_count = (
        F.col("copies") if "copies" in parsed_df.columns else F.lit(1).cast("bigint")
    )
    return rejected(parsed_df).select(
        F.lit(folder).alias("folder"),
        "file_name",
        "line",
        "reason",
        line_count.alias("copies"),
    )


def aggregate_reviews(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-movie totals and quarantine rows for parsed review lines, in a single scan of the input."""
    return _split_totals_and_errors(
        _aggregate_review_lines(parsed_df).withColumn("copies", F.col("review_count"))
    )


def aggregate_dataset(
    catalog: DataFrame, reviews: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Aggregate parsed catalog and review lines like ``aggregate_reviews``, adding each movie's max title or ``''``."""
    grouped_catalog = _with_error_keys(catalog, "movies").groupBy(
        *_ERROR_COLUMNS, "movie_id"
    )
    titles = grouped_catalog.agg(
        F.max("title").alias("title"), F.count("*").alias("copies")
    )
    agg_df = _aggregate_review_lines(reviews).join(
        titles, [*_ERROR_COLUMNS, "movie_id"], "full"
    )
    filled_cols = {
        "title": F.coalesce("title", F.lit("")),
        "copies": F.coalesce("copies", "review_count"),
    }
    return _split_totals_and_errors(
        agg_df.withColumns(
            filled_cols | {name: F.zeroifnull(name) for name in METRIC_COLUMNS}
        )
    )


def _with_error_keys(parsed_df: DataFrame, folder: str) -> DataFrame:
    """Give invalid lines their own grouping keys so they can share an aggregation with valid lines."""
    error_keys = {
        name: F.expr(f"if(reason IS NULL, '', {name})") for name in _ERROR_COLUMNS
    }
    return parsed_df.withColumn("folder", F.lit(folder)).withColumns(error_keys)


def _aggregate_review_lines(parsed_df: DataFrame) -> DataFrame:
    if "rating" not in parsed_df.columns:
        parsed_df = parsed_df.withColumn("rating", F.lit(None).cast("double"))
    return rating_totals(_with_error_keys(parsed_df, "reviews"), *_ERROR_COLUMNS)


def _split_totals_and_errors(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    df, is_valid = stage(df), F.col("reason") == ""
    return df.filter(is_valid).drop(*_ERROR_COLUMNS, "copies"), df.filter(
        ~is_valid
    ).select(*_ERROR_COLUMNS, "copies")


def require_no_bad_lines(rejected_df: DataFrame) -> None:
    """Raise ``BadLinesError`` with a few example lines if ``rejected_df`` is not empty."""
    examples = rejected_df.take(MAX_ERROR_EXAMPLES)
    if examples:
        details = "; ".join(
            f"{row.file_name}: {row.line!r} ({row.reason})" for row in examples
        )
        raise BadLinesError(f"the input has bad lines, such as {details}")


def quarantine_table(spark: SparkSession, out: str) -> StoredTable:
    """Return the table of lines rejected from the report in ``out``."""
    return StoredTable(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)


def quarantine(
    rejected_df: DataFrame, folders: Sequence[str], out: str, strict: bool
) -> None:
    """Replace the quarantine rows for ``folders`` in ``out``. If ``strict``, fail on any rejected line instead."""
    if strict:
        require_no_bad_lines(rejected_df)
    else:
        table = quarantine_table(rejected_df.sparkSession, out)
        table.replace(
            table.read()
            .filter(~F.col("folder").isin(*folders))
            .unionByName(rejected_df)
        )


def read_quarantine(table: StoredTable) -> DataFrame:
    """Return the lines quarantined by loads into ``table``."""
    return table.attachments("quarantine", QUARANTINE_SCHEMA)
