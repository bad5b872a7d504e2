"""Helpers for generating synthetic review logs and measuring a job's input rows and shuffle size."""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from reeltally.operators.skew import BROADCAST_KEYS_SETTING
from reeltally.sources import scratch


def make_low_broadcast_limit_session(spark: SparkSession) -> SparkSession:
    """Create a session that limits broadcasts to 99 keys and disables automatic broadcast joins."""
    session = spark.newSession()
    session.conf.set(BROADCAST_KEYS_SETTING, "99")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def generate_random_reviews(
    spark: SparkSession, num_users: int, reviews_per_user: int, num_movies: int
) -> DataFrame:
    """Generate ``reviews_per_user`` reviews for each user, with hash-derived movie IDs and ratings."""
    return (
        make_low_broadcast_limit_session(spark)
        .range(num_users * reviews_per_user, numPartitions=3)
        .selectExpr(
            f"id DIV {reviews_per_user} AS user_id",
            f"pmod(xxhash64(id), {num_movies}) AS movie_id",
            "double(pmod(xxhash64(id, 1), 5) + 1) AS rating",
            "timestampadd(SECOND, pmod(xxhash64(id, 2), 3000000), TIMESTAMP_NTZ '2024-01-01 00:00:00') AS rated_at",
            "DATE '2024-03-01' AS loaded_on",
        )
    )


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total size in bytes of the shuffle files it writes. Requires a local session."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        try:
            return {
                file: file.stat().st_size
                for root in local_dirs
                for file in Path(root).glob("*/shuffle_*.data")
            }
        except FileNotFoundError:
            return get_shuffle_file_sizes()

    initial_sizes, observed_sizes, finished = get_shuffle_file_sizes(), {}, False
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(1) as pool:
        # Point the cleanup setting at an already enabled config, so staging keeps its shuffle files until GC.
        patch.setattr(scratch, "_SHUFFLE_CLEANUP_SETTING", "spark.sql.adaptive.enabled")
        future = pool.submit(job)
        while not finished:
            finished = bool(wait([future], timeout=0.3).done)
            observed_sizes |= get_shuffle_file_sizes()
        future.result()
    return sum(
        size for file, size in observed_sizes.items() if file not in initial_sizes
    )


def count_rows_read(
    spark: SparkSession, job: Callable[[], object], event_log_dir: Path
) -> int:
    """Run ``job`` and sum its tasks' input rows from the Spark event log. ``event_log_dir`` must not exist yet."""
    context, jvm = spark._jsc.sc(), spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    event_log_dir.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "job", jvm.scala.Option.empty(), jvm.java.net.URI(event_log_dir.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        job()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (event_log_dir / "job").read_text().splitlines())
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )
