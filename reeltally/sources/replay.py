"""Recreate the original input files from warehouse tables to rerun or backfill jobs.

The ``restore_`` functions write all files to scratch space at once. The ``replay_`` functions are generators:
each iteration publishes one delivery to a landing directory, after which the caller runs its job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.sources import filesystem
from reeltally.sources.scratch import create_scratch_folder
from reeltally.sources.text import mark_as_chunked, write_folder
from reeltally.sources.warehouse import Warehouse

NUM_DELIVERIES = 3


def restore_folder(lines: DataFrame, header: bool = True) -> str:
    """Write a ``(file_name, line_no, line)`` table as text files in a scratch directory and return its path."""
    return write_folder(
        lines, f"{create_scratch_folder(lines.sparkSession, 'delivery')}/files", header
    )


def restore_dataset(warehouse: Warehouse) -> str:
    """Restore the raw text files to ``movies`` and ``reviews`` under a scratch directory and return its path."""
    base_dir = create_scratch_folder(warehouse.spark, "delivery")
    with ThreadPoolExecutor(1) as pool:
        write_fn = inheritable_thread_target(warehouse.spark)(write_folder)
        movies_future = pool.submit(
            write_fn, warehouse.movie_lines, f"{base_dir}/movies"
        )
        write_folder(warehouse.review_lines, f"{base_dir}/reviews")
        movies_future.result()
    return base_dir


def replay_reviews(
    reviews: DataFrame, landing_dir: str, deliveries: int = NUM_DELIVERIES
) -> Iterator[int]:
    """Replay ``reviews`` as Parquet files in ``loaded_on`` order. A daily load never spans deliveries."""
    load_day = F.unix_date("loaded_on")
    min_day, max_day = (
        bound or 0 for bound in reviews.agg(F.min(load_day), F.max(load_day)).first()
    )
    batched = reviews.withColumn(
        "delivery", F.floor((load_day - min_day) * deliveries / (max_day - min_day + 1))
    )
    yield from _publish_deliveries(
        reviews.sparkSession,
        batched.write.partitionBy("delivery").parquet,
        landing_dir,
        deliveries,
    )


def replay_files(
    lines: DataFrame, landing_dir: str, deliveries: int = NUM_DELIVERIES
) -> Iterator[int]:
    """Replay a ``(file_name, line_no, line)`` table as text files. A file never spans deliveries."""
    batched = lines.withColumn(
        "delivery", F.pmod(F.xxhash64("file_name"), F.lit(deliveries))
    )

    def write_deliveries(path: str) -> None:
        write_folder(batched, path, subfolders=["delivery"])

    mark_as_chunked(lines.sparkSession, landing_dir)
    yield from _publish_deliveries(
        lines.sparkSession, write_deliveries, landing_dir, deliveries
    )


def _publish_deliveries(
    spark: SparkSession,
    write_fn: Callable[[str], None],
    landing_dir: str,
    deliveries: int,
) -> Iterator[int]:
    """Write all data to a hidden staging directory, then move one delivery at a time into ``landing_dir``."""
    staging_dir = f"{landing_dir}/{filesystem.unique_name('_waiting')}"
    write_fn(staging_dir)
    for delivery in range(deliveries):
        partition = f"delivery={delivery}"
        if filesystem.exists(spark, f"{staging_dir}/{partition}"):
            filesystem.rename(
                spark, f"{staging_dir}/{partition}", f"{landing_dir}/{partition}"
            )
        yield delivery
