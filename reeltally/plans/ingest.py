"""Ingest delivered text files into typed tables, each file exactly once.

Valid rows, quarantined lines and source file names are committed atomically. A job can therefore be
interrupted at any point, or rerun on the same files, without losing or duplicating data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.analytics.quality import rejected_lines
from reeltally.operators.parsing import parse_movie_lines, parse_review_lines
from reeltally.plans.quarantine import QUARANTINE_SCHEMA, require_no_bad_lines
from reeltally.sources import filesystem
from reeltally.sources.scratch import checkpoint
from reeltally.sources.stored import StoredTable, part
from reeltally.sources.text import list_files, scan_lines

FILES_PER_COMMIT = 10_000


def movies_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the target table of ``load_movies``."""
    return StoredTable(
        spark, path, "file_name string, movie_id bigint, title string, genres string"
    )


def reviews_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the target table of ``load_reviews``."""
    schema = "file_name string, user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz"
    return StoredTable(spark, path, schema)


def faults_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of validation errors written by ``validate_delivery``."""
    schema = (
        "folder string, file_name string, line_no bigint, line string, reason string, "
        "stops_count_report boolean"
    )
    return StoredTable(spark, path, schema)


def load_movies(
    spark: SparkSession, folder: str, path: str, strict: bool = False
) -> StoredTable:
    """Incrementally load new catalog files from ``folder`` into the table at ``path``."""
    return _load(movies_table(spark, path), folder, "movies", parse_movie_lines, strict)


def load_reviews(
    spark: SparkSession, folder: str, path: str, strict: bool = False
) -> StoredTable:
    """Incrementally load new review files from ``folder`` into the table at ``path``."""
    return _load(
        reviews_table(spark, path), folder, "reviews", parse_review_lines, strict
    )


def validate_delivery(
    movie_lines: DataFrame, review_lines: DataFrame, path: str
) -> StoredTable:
    """Overwrite the table at ``path`` with the movie and review lines that would fail a strict report job."""
    table = faults_table(review_lines.sparkSession, path)
    table.replace(rejected_lines(movie_lines, review_lines))
    return table


def get_ingested_files(table: StoredTable) -> DataFrame:
    """Return ``(file_name)`` for each file already ingested into ``table``."""
    return table.attachments("files", "file_name string")


def iter_new_file_batches(
    table: StoredTable, folder: str, files_per_commit: int = FILES_PER_COMMIT
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the names and lines of new files in batches. Commit the names as ``files`` before the next batch."""
    source_files = list_files(table.spark, folder)
    while True:
        pending = source_files.join(get_ingested_files(table), "file_name", "left_anti")
        batch = checkpoint(pending.orderBy("file_name").limit(files_per_commit))
        file_names = [row.file_name for row in batch.collect()]
        if file_names:
            yield batch, scan_lines(table.spark, folder, only=file_names)
        if len(file_names) < files_per_commit:
            return


def _load(
    table: StoredTable,
    folder: str,
    source_name: str,
    parse: Callable[[DataFrame], DataFrame],
    strict: bool,
) -> StoredTable:
    is_rejected = F.col("reason").isNotNull()
    for files, lines in iter_new_file_batches(table, folder):
        routed_df = parse(lines).withColumns(
            {
                "part": F.when(is_rejected, "quarantine").otherwise("rows"),
                "folder": F.when(is_rejected, source_name),
                "line": F.when(is_rejected, F.col("line")),
                "copies": F.when(is_rejected, 1).cast("bigint"),
            }
        )
        with table.writing() as commit:
            routed_df.write.mode("append").partitionBy("part").parquet(commit)
            for name in ("rows", "quarantine"):
                filesystem.make_folder(table.spark, part(commit, name))
            if strict:
                require_no_bad_lines(
                    table.spark.read.schema(QUARANTINE_SCHEMA).parquet(
                        part(commit, "quarantine")
                    )
                )
            files.write.parquet(part(commit, "files"))
    return table
