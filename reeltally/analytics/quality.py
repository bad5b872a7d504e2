"""Data quality checks for deliveries and loads. Deliveries are ``(file_name, line_no, line)`` DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.dates import LATE_AFTER_DAYS, delay_days
from reeltally.functions.fields import parse_integer, is_blank, is_hidden
from reeltally.functions.ratings import MAX_STARS, MIN_STARS
from reeltally.operators.parsing import (
    BAD_RATING,
    data_lines,
    parse_movie_lines,
    parse_review_ratings,
    rejected,
)
from reeltally.operators.skew import salted_join
from reeltally.sources.scratch import checkpoint


def input_file_audit(movie_lines: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Count the lines a job would parse or skip in each file, and flag headers that look like data."""
    return _audit_files(movie_lines, "movies", id_field=1).unionByName(
        _audit_files(review_lines, "reviews", id_field=2)
    )


def _audit_files(lines: DataFrame, folder: str, id_field: int) -> DataFrame:
    header = F.col("line_no") == 1
    blank = is_blank(F.col("line"))
    hidden = is_hidden(F.col("file_name"))
    header_id = F.when(
        header, parse_integer(F.try_element_at(F.split("line", ","), F.lit(id_field)))
    )
    file_stats = lines.groupBy("file_name").agg(
        hidden.alias("hidden"),
        F.count("*").alias("line_count"),
        F.count_if(~header & blank).alias("blank_lines"),
        F.count_if(~header & ~blank & ~hidden).alias("data_lines"),
        (F.count(header_id) > 0).alias("header_is_data"),
    )
    return file_stats.select(F.lit(folder).alias("folder"), "*")


def rejected_lines(movie_lines: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Return every line that would fail a rating report in strict mode, with its location and reason.

    All reasons except a bad rating would also fail a count report in strict mode.
    """
    rejected_movies = rejected(parse_movie_lines(data_lines(movie_lines))).withColumn(
        "folder", F.lit("movies")
    )
    rejected_reviews = rejected(
        parse_review_ratings(data_lines(review_lines))
    ).withColumn("folder", F.lit("reviews"))
    columns = ["folder", "file_name", "line_no", "line", "reason"]
    all_rejected = rejected_movies.select(*columns).union(
        rejected_reviews.select(*columns)
    )
    return all_rejected.withColumn("stops_count_report", F.col("reason") != BAD_RATING)


def redelivered_files(review_lines: DataFrame) -> DataFrame:
    """For each file, return the count and first name of the files with the same data lines in any order.

    Files are fingerprinted by line count and two sums of 64-bit line hashes. Sums are order-independent, reflect
    duplicate lines and allow partial aggregation, so no file is sorted or collected into one partition.
    """
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), "line").cast("decimal(38, 0)")) for seed in (1, 2)
    ]
    files = checkpoint(
        data_lines(review_lines)
        .groupBy("file_name")
        .agg(F.count("*").alias("line_count"), F.array(*hash_sums).alias("digest"))
    )
    join_keys = ["line_count", "digest"]
    file_groups = files.groupBy(*join_keys).agg(
        F.min("file_name").alias("first_file"), F.count("*").alias("copies")
    )
    return salted_join(files, file_groups, join_keys).select(
        "file_name", "line_count", "first_file", "copies"
    )


def review_quality_by_load(movies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count the rows with each data quality issue per daily load. A row can have several issues.

    All copies of a review count as ``repeated_rows``, except one in the earliest load that contains it.
    """
    issues = {
        "no_user": F.col("user_id").isNull(),
        "no_rating": F.col("rating").isNull(),
        "no_time": F.col("rated_at").isNull(),
        "odd_rating": ~F.col("rating").between(MIN_STARS, MAX_STARS),
        "late_rows": delay_days() > LATE_AFTER_DAYS,
        "future_rows": delay_days() < 0,
    }
    counts_by_movie = reviews.groupBy("loaded_on", "movie_id").agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in issues.items()),
    )
    catalog_ids = movies.select("movie_id", F.lit(True).alias("known")).distinct()
    counts_by_load = (
        counts_by_movie.join(catalog_ids, "movie_id", "left")
        .withColumn(
            "unknown_movie", F.when(F.col("known"), 0).otherwise(F.col("row_count"))
        )
        .groupBy("loaded_on")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "unknown_movie", *issues)
            )
        )
    )
    deduplicated_counts = (
        reviews.groupBy("user_id", "movie_id", "rating", "rated_at")
        .agg(F.min("loaded_on").alias("loaded_on"))
        .groupBy("loaded_on")
        .agg(F.count("*").alias("originals"))
    )
    return counts_by_load.join(deduplicated_counts, "loaded_on", "left").select(
        "loaded_on",
        "row_count",
        "no_user",
        "no_rating",
        "no_time",
        "odd_rating",
        "unknown_movie",
        "late_rows",
        "future_rows",
        (F.col("row_count") - F.coalesce("originals", F.lit(0))).alias("repeated_rows"),
    )
