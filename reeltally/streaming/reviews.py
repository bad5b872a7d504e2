"""Streaming jobs for review deduplication, latest ratings and sessionization."""

from __future__ import annotations

from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.operators.ordering import top_per_group
from reeltally.operators.skew import broadcast_if_small, estimate_partitions
from reeltally.sources.scratch import cached
from reeltally.sources.stored import KeyedTable, LogTable, collect_periods
from reeltally.sources.warehouse import REVIEWS_SCHEMA
from reeltally.streaming.job import StreamJob

# The session and activity tables are partitioned into periods of this many days.
PERIOD_DAYS = 7
# Sentinel partition for sessions that span more than two periods. No date maps to this value.
LONG_SESSION_PERIOD = 2**31 - 1


def _period(timestamp: Column) -> Column:
    return F.floor(F.unix_date(timestamp.cast("date")) / PERIOD_DAYS)


class DistinctReviews(StreamJob):
    """Maintain a deduplicated review log with each review's earliest load date. Loads must arrive in order.

    Duplicates can arrive arbitrarily late, so state is never evicted. An aggregation is used because
    ``dropDuplicates`` keeps an arbitrary row within a micro-batch and shuffles all duplicates to one task.
    """

    SCHEMA = REVIEWS_SCHEMA

    def __init__(self, reviews: DataFrame, folder: str):
        super().__init__(reviews.sparkSession, folder)
        self._reviews = reviews

    def _changes(self) -> DataFrame:
        # In a streaming query, current_timestamp() is the micro-batch timestamp and is stable across replays.
        return (
            self._reviews.withColumn("batch_time", F.current_timestamp())
            .groupBy("user_id", "movie_id", "rating", "rated_at")
            .agg(
                F.min("loaded_on").alias("loaded_on"),
                (F.min("batch_time") == F.max("batch_time")).alias("first_seen"),
            )
        )

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        self.table.append(batch_df.filter("first_seen"), version)


class LatestRatings(StreamJob):
    """Maintain the latest rating per user and movie by event time, regardless of arrival order.

    The table's precedence columns prevent older ratings from overwriting newer ones, so the query is stateless.
    """

    SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz"
    KEYS = ("user_id", "movie_id")
    # Null timestamps sort earliest. Ties are broken by the highest rating, with NaN sorting highest.
    PRECEDENCE = ("rated_at", "rating")

    def __init__(self, reviews: DataFrame, folder: str):
        super().__init__(reviews.sparkSession, folder)
        self._reviews = reviews

    @classmethod
    def open_table(cls, spark: SparkSession, folder: str) -> KeyedTable:
        """Open the ratings table, which keeps the latest rating per key."""
        return KeyedTable(
            spark, f"{folder}/table", cls.SCHEMA, cls.KEYS, precedence=cls.PRECEDENCE
        )

    def _changes(self) -> DataFrame:
        ratings_df = self._reviews.filter(
            F.col("user_id").isNotNull() & F.col("rating").isNotNull()
        )
        return ratings_df.select(*self.table.columns)

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        latest_df = top_per_group(
            batch_df, self.KEYS, [F.desc(name) for name in self.PRECEDENCE], 1
        )
        self.table.upsert(latest_df, version=version)


class RatingSessions(StreamJob):
    """Sessionize each user's reviews with a maximum gap of ``gap_minutes``. Late data is never dropped.

    Spark's session windows either require a watermark or rewrite every session in each micro-batch, so this job
    merges sessions itself. Time is bucketed into slots the length of the gap. A user's reviews in one slot always
    share a session, so the merge processes one row per user and slot regardless of review volume. A micro-batch
    reads only the partitions around its own reviews and those of the sessions it extends.
    """

    _SPAN = "user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, review_count bigint"
    SCHEMA = f"{_SPAN}, movie_count bigint"
    KEYS = ("user_id", "started_at")

    def __init__(self, reviews: DataFrame, folder: str, gap_minutes: int = 30):
        super().__init__(reviews.sparkSession, folder)
        self._reviews = reviews
        self._gap_minutes = gap_minutes
        schema = f"{self._SPAN}, slot bigint, movie_id bigint"
        self._activity = LogTable(
            self.spark, f"{folder}/activity", schema, _period(F.col("started_at"))
        )

    @classmethod
    def open_table(cls, spark: SparkSession, folder: str) -> KeyedTable:
        """Open the sessions table, partitioned by start period."""
        start_period = _period(F.col("started_at"))
        end_period = _period(F.col("ended_at"))
        period = F.when(end_period - start_period > 1, LONG_SESSION_PERIOD).otherwise(
            start_period
        )
        return KeyedTable(spark, f"{folder}/table", cls.SCHEMA, cls.KEYS, period)

    def _changes(self) -> DataFrame:
        return self._reviews.select("user_id", "movie_id", "rated_at").dropna()

    def _slot(self, timestamp_col: str) -> Column:
        epoch_hours = F.unix_date(F.col(timestamp_col).cast("date")).cast(
            "bigint"
        ) * 24 + F.hour(timestamp_col)
        return F.floor((epoch_hours * 60 + F.minute(timestamp_col)) / self._gap_minutes)

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        if self._activity.last_version() < version:
            self._record(batch_df, version)
        with (
            cached(self._new_slots(version), StorageLevel.DISK_ONLY) as new_slots_df,
            cached(self._touched_spans(new_slots_df)) as spans_df,
        ):
            superseded_df = spans_df.filter(
                F.col("stored") & (F.col("started_at") != F.col("session"))
            )
            self.table.upsert(
                self._recount(spans_df, version), delete=superseded_df, version=version
            )

    def _record(self, batch_df: DataFrame, version: int) -> None:
        """Append the micro-batch to the activity log, aggregated by slot, user and movie.

        The batch is cached so that counting, range sampling and shuffling share a single source read. The cache is
        disk-only because the batch size is unbounded.
        """
        keys = ["slot", "user_id", "movie_id"]
        min_rated_at = F.min("rated_at")
        max_rated_at = F.max("rated_at")
        with cached(
            batch_df.withColumn("slot", self._slot("rated_at")), StorageLevel.DISK_ONLY
        ) as reviews_df:
            partitioned_df = reviews_df.repartitionByRange(
                estimate_partitions(reviews_df), *keys
            )
            # Most groups contain a single review, so leave ended_at null instead of storing the timestamp twice.
            activity_df = partitioned_df.groupBy(*keys).agg(
                min_rated_at.alias("started_at"),
                F.when(max_rated_at > min_rated_at, max_rated_at).alias("ended_at"),
                F.count("*").alias("review_count"),
            )
            self._activity.append(activity_df, version, in_order=True)

    def _new_slots(self, version: int) -> DataFrame:
        """Aggregate a micro-batch's activity into one time span per user and slot."""
        grouped = self._activity.appended(version).groupBy("user_id", "slot")
        return grouped.agg(
            F.min("started_at").alias("started_at"),
            F.max(F.coalesce("ended_at", "started_at")).alias("ended_at"),
            F.sum("review_count").alias("review_count"),
            F.count("*").alias("movie_count"),
        ).drop("slot")

    def _touched_spans(self, new_slots_df: DataFrame) -> DataFrame:
        """Return new slots and the ``stored`` sessions they merge with. ``session`` holds the merged start time."""
        gap = F.lit(timedelta(minutes=self._gap_minutes))
        nearby_periods = F.explode(
            F.sequence(
                _period(F.col("started_at") - gap) - 1, _period(F.col("ended_at") + gap)
            )
        )
        candidates_df = self.table.read(
            periods=collect_periods(new_slots_df, nearby_periods)
            | {LONG_SESSION_PERIOD}
        )
        stored_df = candidates_df.join(
            new_slots_df.select("user_id").distinct(), "user_id", "left_semi"
        )
        cols = self.table.columns
        spans_df = new_slots_df.select(*cols, F.lit(False).alias("stored")).union(
            stored_df.select(*cols, F.lit(True))
        )

        user_window = Window.partitionBy("user_id").orderBy("started_at")
        previous_end = F.max("ended_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = F.col("started_at") - previous_end <= gap
        session_window = Window.partitionBy("user_id", "session")
        return (
            spans_df.withColumn(
                "opens_at", F.when(is_within_gap, None).otherwise(F.col("started_at"))
            )
            .withColumn("session", F.max("opens_at").over(user_window))
            .withColumns(
                {
                    "untouched": F.bool_and("stored").over(session_window),
                    "alone": F.count("*").over(session_window) == 1,
                }
            )
            .filter(~F.col("untouched"))
            .select(*cols, "stored", "session", "alone")
        )

    def _recount(self, spans_df: DataFrame, version: int) -> DataFrame:
        """Merge spans into sessions, recomputing the non-additive distinct movie count from slot activity.

        Usually few stored sessions are reopened, so their slots are broadcast and past activity is not shuffled.
        """
        to_merge_df = spans_df.filter("NOT alone")
        span_slots = F.explode(
            F.sequence(self._slot("started_at"), self._slot("ended_at"))
        )
        slots_df = to_merge_df.select(
            "user_id", span_slots.alias("slot"), "session", "stored"
        )
        slot_key = ["user_id", "slot"]
        session_key = ["user_id", "session"]
        periods = F.explode(
            F.sequence(_period(F.col("started_at")), _period(F.col("ended_at")))
        )
        previous_df = self._activity.read(
            before=version, periods=collect_periods(spans_df.filter("stored"), periods)
        )
        reopened_df = previous_df.join(
            broadcast_if_small(slots_df.filter("stored")), slot_key
        )
        new_activity_df = self._activity.appended(version).join(
            slots_df.filter("NOT stored").hint("merge"), slot_key
        )
        counts_df = (
            reopened_df.union(new_activity_df)
            .groupBy(*session_key)
            .agg(F.count_distinct("movie_id"))
        )
        merged_df = (
            to_merge_df.groupBy(*session_key)
            .agg(F.max("ended_at"), F.sum("review_count"))
            .join(counts_df, session_key)
        )
        return spans_df.filter("alone").select(*self.table.columns).union(merged_df)
