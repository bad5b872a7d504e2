"""Base class for streaming jobs: query startup, backlog processing and exactly-once micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reeltally.session import is_local
from reeltally.sources.stored import KeyedTable, LogTable

STREAM_DEFAULTS = {
    # State can grow to one row per review, so store it on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No output depends on a watermark, so an empty micro-batch would have nothing to write.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StreamJob(ABC):
    """A streaming job that maintains ``table``. All data and checkpoints needed to resume are stored in ``folder``.

    Spark replays a micro-batch with the same rows and batch ID until it succeeds. The batch ID is used as
    the table version, so replays are detected and writes are idempotent.
    """

    # The output table's schema and primary key. Leave KEYS empty for an append-only log.
    SCHEMA: str
    KEYS: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = self.open_table(spark, folder)

    @classmethod
    def open_table(cls, spark: SparkSession, folder: str) -> KeyedTable | LogTable:
        """Open the job's output table in ``folder``. It is safe to read while the job is running."""
        path = f"{folder}/table"
        return (
            KeyedTable(spark, path, cls.SCHEMA, cls.KEYS)
            if cls.KEYS
            else LogTable(spark, path, cls.SCHEMA)
        )

    @abstractmethod
    def _changes(self) -> DataFrame:
        """Return the stream whose micro-batches are passed to ``_apply``. Aggregations emit only updated rows."""

    @abstractmethod
    def _apply(self, batch_df: DataFrame, version: int) -> None:
        """Write one micro-batch. Committing ``version`` to the output table must be the last step."""

    def _side_outputs(self) -> Mapping[str, DataFrame]:
        """Return the side output streams, keyed by Parquet output directory name."""
        return {}

    def read(self) -> DataFrame:
        """Read the output table as of the last committed micro-batch."""
        return self.table.read()

    def read_side_output(self, name: str) -> DataFrame:
        """Read all rows written to the side output ``name`` so far."""
        return self.spark.read.schema(self._side_outputs()[name].schema).parquet(
            f"{self.folder}/{name}"
        )

    def start(self, interval: str | None = "1 minute") -> list[StreamingQuery]:
        """Start or resume the queries, triggering every ``interval``. If None, process available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writers = {
            "table": self._changes()
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_once)
        }
        for name, output_df in self._side_outputs().items():
            writers[name] = output_df.writeStream.format("parquet").option(
                "path", f"{self.folder}/{name}"
            )
        with _stream_defaults(self.spark):
            return [
                writer.option("checkpointLocation", f"{self.folder}/progress/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in writers.items()
            ]

    def catch_up(self) -> None:
        """Process all input that has arrived since the last run, then stop."""
        queries = self.start(interval=None)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _apply_once(self, batch_df: DataFrame, version: int) -> None:
        committed_version = self.table.last_version()
        if version > committed_version:
            self._apply(batch_df, version)
        elif version == committed_version:
            # Spark commits its state store only when the batch is consumed, so write the replay to a no-op sink.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{self.table.path} is ahead of the progress kept in {self.folder}/progress"
            )


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. Queries copy the configuration at startup."""
    defaults = dict(STREAM_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, so Spark's default would open 200 RocksDB instances on one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
