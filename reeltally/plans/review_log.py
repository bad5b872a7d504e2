"""Maintain the stored review log: append deliveries, purge accounts, and keep its totals in sync."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.operators.ordering import top_per_group
from reeltally.operators.parsing import BAD_RATING, BLANK, parse_review_lines
from reeltally.operators.skew import salted_join
from reeltally.operators.totals import rating_totals
from reeltally.plans.quarantine import bad_lines, read_quarantine, require_no_bad_lines
from reeltally.sources.scratch import frees_its_stages, release, stage, stage_compact
from reeltally.sources.stored import KeyedTable, LogTable
from reeltally.sources.text import list_files, scan_lines
from reeltally.sources.warehouse import REVIEWS_SCHEMA

# An account is purged if its reviews of any one movie have more than this many distinct timestamps.
REPEAT_VOTE_THRESHOLD = 10

_REMOVED_SCHEMA = "movie_id bigint, removed_count bigint"

# Nullable review columns and the placeholders that replace their nulls during deduplication.
_NULL_PLACEHOLDERS = {
    "user_id": "0L",
    "rated_at": "TIMESTAMP_NTZ '1970-01-01 00:00:00'",
    "rating": "0D",
}
_DEDUP_KEYS = ["movie_id", *_NULL_PLACEHOLDERS, "missing"]


class ReviewLog(LogTable):
    """Log table of typed reviews and their load dates."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, REVIEWS_SCHEMA)

    def seed(self, reviews: DataFrame) -> None:
        """Initialize the table from loaded reviews. No-op if the table has already been written to."""
        if self.is_new():
            self.replace(reviews)

    @frees_its_stages
    def append_delivery(
        self, folder: str, strict: bool = False, loaded_on: date | None = None
    ) -> DataFrame:
        """Append new reviews from the text files in ``folder`` as one load dated ``loaded_on`` (default: today).

        Returns per-file counts of lines that were ``blank``, ``rejected`` (quarantined), ``known`` (already logged),
        ``repeated`` (duplicated within the delivery) and ``appended``. Deduplicates on user, movie, rating and time.
        With ``strict``, a rejected line or an unparseable rating fails the run before anything is written.
        """
        agg_df = _aggregate_lines(scan_lines(self.spark, folder), strict)
        is_rejected = F.col("reason") != BLANK
        if strict:
            agg_df = stage(agg_df)
            require_no_bad_lines(agg_df.filter(is_rejected))
        agg_df = stage_compact(_with_dedup_flags(agg_df, self.read()))

        rejected_df = bad_lines(agg_df.filter(is_rejected), "reviews")
        new_reviews = agg_df.filter("appended").withColumn(
            "loaded_on", F.lit(loaded_on or date.today())
        )
        self.append(
            new_reviews,
            attach={"quarantine": rejected_df.subtract(read_quarantine(self))},
        )

        def count_lines(condition: Column) -> Column:
            return F.sum(F.when(condition, F.col("copies")))

        file_stats = agg_df.groupBy("file_name").agg(
            count_lines(F.col("reason") == BLANK).alias("blank"),
            count_lines(is_rejected).alias("rejected"),
            count_lines(F.col("known")).alias("known"),
            (
                count_lines(F.col("reason").isNull() & ~F.col("known"))
                - F.count_if("appended")
            ).alias("repeated"),
            F.count_if("appended").alias("appended"),
        )
        return (
            list_files(self.spark, folder)
            .join(file_stats, "file_name", "left")
            .fillna(0)
        )

    def purge(self, users: DataFrame) -> None:
        """Delete all reviews by ``users`` and record the per-movie deletion counts in the same commit."""
        users = stage(users.select("user_id").distinct())
        reviews = self.read()
        if not users.isEmpty():
            flagged_df = salted_join(
                reviews, users.withColumn("purged", F.lit(True)), ["user_id"], "left"
            )
            removed_counts = (
                flagged_df.filter("purged")
                .groupBy("movie_id")
                .agg(F.count("*").alias("removed_count"))
            )
            self.replace(
                flagged_df.filter(F.col("purged").isNull()),
                attach={"removed": removed_counts},
            )
        release(users)

    def removed(self) -> DataFrame:
        """Return ``(movie_id, removed_count)`` summed over all purges."""
        purges = self.attachments("removed", _REMOVED_SCHEMA)
        return purges.groupBy("movie_id").agg(
            F.sum("removed_count").alias("removed_count")
        )


class LogTotals(KeyedTable):
    """Totals for every movie currently or previously in a review log. Version numbers match those of the log."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{_REMOVED_SCHEMA}, review_count bigint, rated_count bigint, rating_sum double"
        super().__init__(spark, path, schema, ["movie_id"])

    def follow(self, log: ReviewLog) -> None:
        """Upsert the movies whose totals differ from the log's. No-op if the table is already in sync.

        Sums are fully recomputed because adding a NaN or infinity cannot be undone by subtraction.
        """
        version = log.last_version()
        if self.last_version() < version:
            totals = rating_totals(log.read()).join(log.removed(), "movie_id", "full")
            current_totals = totals.select(
                "movie_id",
                *(F.zeroifnull(name).alias(name) for name in self.columns[1:]),
            )
            self.upsert(current_totals.subtract(self.read()), version=version)


def repeat_voters(
    reviews: DataFrame, threshold: int = REPEAT_VOTE_THRESHOLD
) -> DataFrame:
    """Return ``(user_id)`` for users who reviewed any one movie at more than ``threshold`` distinct timestamps."""
    votes = reviews.select("user_id", "movie_id", "rated_at").dropna().distinct()
    return (
        votes.groupBy("user_id", "movie_id")
        .count()
        .filter(F.col("count") > threshold)
        .select("user_id")
        .distinct()
    )


def purge_repeat_voters(
    log: ReviewLog, totals: LogTotals, threshold: int = REPEAT_VOTE_THRESHOLD
) -> None:
    """Delete repeat voters from ``log`` and sync ``totals``. Safe to rerun if interrupted at any point."""
    log.purge(repeat_voters(log.read(), threshold))
    totals.follow(log)


def _aggregate_lines(lines: DataFrame, strict: bool) -> DataFrame:
    """Parse lines and count ``copies`` by ``file_name``, the four review fields, ``reason`` and ``line``.

    Only invalid lines keep their raw text. An unparseable rating is invalid only with ``strict``, so an
    appendable review has one row per file.
    """
    parsed_df = parse_review_lines(lines, keep_blank=True)
    if strict:
        parsed_df = parsed_df.withColumn(
            "reason", F.coalesce("reason", F.when(F.col("rating").isNull(), BAD_RATING))
        )
    invalid_line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    keys = (
        "file_name",
        "user_id",
        "movie_id",
        "rating",
        "rated_at",
        "reason",
        invalid_line,
    )
    return parsed_df.groupBy(*keys).agg(F.count("*").alias("copies"))


def _with_dedup_flags(agg_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Flag whether each review is already in ``log_df`` (``known``) or is to be ``appended`` from this row's file.

    Both windows and the join use the same key, so each side is shuffled only once for all three. The log is
    deduplicated map-side before that shuffle.
    """
    # The fields of an invalid line are never used, so replace its user id with a hash of the text to avoid skew.
    is_valid = F.col("reason").isNull()
    salted_df = agg_df.withColumn(
        "user_id", F.when(is_valid, F.col("user_id")).otherwise(F.xxhash64("line"))
    )
    is_first = (
        F.row_number().over(Window.partitionBy(*_DEDUP_KEYS).orderBy("file_name")) == 1
    )
    existing_keys = top_per_group(
        _fill_null_keys(log_df).select(*_DEDUP_KEYS), _DEDUP_KEYS, [F.lit(0)], 1
    )
    joined_df = (
        _fill_null_keys(salted_df)
        .withColumn("is_first", is_first)
        .join(existing_keys, _DEDUP_KEYS, "left")
    )
    is_known = F.col("place").isNotNull()
    flags = is_known.alias("known"), (is_valid & F.col("is_first") & ~is_known).alias(
        "appended"
    )
    return _restore_null_keys(joined_df).select(*agg_df.columns, *flags)


def _fill_null_keys(reviews: DataFrame) -> DataFrame:
    """Fill null keys and record them in the ``missing`` bitmask, so that duplicates match on ``_DEDUP_KEYS``.

    A null-safe join would match the same rows, but it derives its own join keys and would reshuffle both sides.
    """
    null_mask = sum(
        F.col(name).isNull().cast("int") * 2**bit
        for bit, name in enumerate(_NULL_PLACEHOLDERS)
    )
    filled_cols = {
        name: F.coalesce(name, F.expr(placeholder))
        for name, placeholder in _NULL_PLACEHOLDERS.items()
    }
    return reviews.withColumns({"missing": null_mask, **filled_cols})


def _restore_null_keys(filled_df: DataFrame) -> DataFrame:
    """Restore the nulls that ``_fill_null_keys`` replaced with placeholders."""
    restored_cols = {
        name: F.when(F.bit_get("missing", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(_NULL_PLACEHOLDERS)
    }
    return filled_df.withColumns(restored_cols)
