"""Tests for streaming jobs across micro-batches and crash recovery."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reeltally.queries import equivalent_sql
from reeltally.sources.replay import replay_reviews
from reeltally.sources.text import stream_lines
from reeltally.sources.warehouse import (
    MOVIES_SCHEMA,
    REVIEWS_SCHEMA,
    Warehouse,
    stream_reviews,
)
from reeltally.streaming.movies import (
    ReviewCounts,
    TopRated,
    TopRatedAlerts,
    TrendingWindows,
)
from reeltally.streaming.reviews import DistinctReviews, LatestRatings, RatingSessions
from tests.builders import (
    MOVIE_HEADER,
    REVIEW_HEADER,
    make_arrow_table,
    failing_commit,
    make_df,
    make_review,
    write_files,
)
from tests.comparison import assert_matches_sql, assert_rows
from tests.volume import generate_random_reviews, count_rows_read, measure_shuffle_bytes


class StreamFixture:
    """A landing directory for reviews and an output directory for the streaming job that consumes them."""

    def __init__(self, spark, root: Path):
        self.landing = root / "landing"
        self.out = str(root / "out")
        self.landing.mkdir()
        self.reviews = stream_reviews(spark, str(self.landing))

    def land(self, rows) -> None:
        pq.write_table(
            make_arrow_table(REVIEWS_SCHEMA, rows), self.landing / "_incoming"
        )
        (self.landing / "_incoming").rename(self.landing / f"{uuid4()}.parquet")

    def deliver(self, job, rows):
        self.land(rows)
        job.catch_up()
        return job.read()


@pytest.fixture
def feed(spark, tmp_path) -> StreamFixture:
    return StreamFixture(spark, tmp_path)


@pytest.mark.parametrize(
    ("name", "make_job"),
    [
        (
            "stream_top_rated",
            lambda reviews, movies, output_dir: TopRated(reviews, movies, output_dir),
        ),
        (
            "stream_top_rated_alerts",
            lambda reviews, _, output_dir: TopRatedAlerts(reviews, output_dir),
        ),
        (
            "stream_trending_windows",
            lambda reviews, _, output_dir: TrendingWindows(reviews, output_dir),
        ),
        (
            "stream_drop_redeliveries",
            lambda reviews, _, output_dir: DistinctReviews(reviews, output_dir),
        ),
        (
            "stream_latest_ratings",
            lambda reviews, _, output_dir: LatestRatings(reviews, output_dir),
        ),
        (
            "stream_rating_sessions",
            lambda reviews, _, output_dir: RatingSessions(reviews, output_dir),
        ),
    ],
)
def test_output_is_exactly_once_with_crashes_before_and_after_commit(
    spark, warehouses, feed, name, make_job
):
    warehouse = Warehouse(spark, warehouses["odd"])
    deliveries = replay_reviews(warehouse.reviews, str(feed.landing))

    def recreate_job():
        return make_job(
            stream_reviews(spark, str(feed.landing)), warehouse.movies, feed.out
        )

    next(deliveries)
    recreate_job().catch_up()

    next(deliveries)
    job = recreate_job()
    with failing_commit(job.table.path):
        job.catch_up()
    with failing_commit(job.table.path, committed=True):
        recreate_job().catch_up()

    next(deliveries)
    recreate_job().catch_up()
    assert_matches_sql(job.read(), warehouse.folder, equivalent_sql(name))


def test_review_counts_pick_up_late_arriving_titles(spark, tmp_path):
    # The malformed lines are synthetic test data.
    movies_dir = write_files(
        tmp_path / "movies", {"a": [MOVIE_HEADER, "2,Early", "3,Unseen"]}
    )
    reviews_dir = write_files(
        tmp_path / "reviews", {"a": [REVIEW_HEADER, "1,1,4", "oops"]}
    )
    job = ReviewCounts(
        stream_lines(spark, movies_dir),
        stream_lines(spark, reviews_dir, 1),
        str(tmp_path / "out"),
    )
    job.catch_up()
    assert_rows(job.read(), [(1, 1, "")])

    write_files(tmp_path / "movies", {"b": [MOVIE_HEADER, "1,Late", "x,Bad"]})
    write_files(
        tmp_path / "reviews",
        {"b": [REVIEW_HEADER, "1,2,n/a"], "old": [REVIEW_HEADER, "1,2"]},
    )
    os.utime(tmp_path / "reviews/old", (1e9, 1e9))
    with failing_commit(job.table.path):
        job.catch_up()
    job.catch_up()
    assert_rows(job.read(), [(1, 1, "Late"), (2, 2, "Early")])
    assert_rows(
        job.read_side_output("quarantine"),
        [("reviews", "a", "oops", "short", 1), ("movies", "b", "x,Bad", "bad_id", 1)],
    )


def test_movie_enters_leaves_and_reenters_top_rated_list(spark, feed):
    job = TopRated(
        feed.reviews, make_df(spark, MOVIES_SCHEMA, [(1, "Alpha", None)]), feed.out
    )
    assert_rows(
        feed.deliver(job, [make_review(1, 1, 4.25)] * 11), [(1, "Alpha", 4.25, 11)]
    )
    assert_rows(feed.deliver(job, [make_review(1, 1, 1.25)]), [])
    assert_rows(
        feed.deliver(job, [make_review(1, 1, 5.0)] * 4), [(1, "Alpha", 4.25, 16)]
    )


def test_alerts_are_evaluated_per_load_date_within_batch(feed):
    job = TopRatedAlerts(feed.reviews, feed.out)
    feed.deliver(job, [make_review(1, 1, 4.25, loaded="2024-03-01")] * 11)
    rows = [
        make_review(1, 1, 1.25, loaded="2024-03-02"),
        *[make_review(1, 1, 5.0, loaded="2024-03-03")] * 4,
    ]
    alerts_df = feed.deliver(job, rows).select("loaded_on", "alert")
    assert_rows(
        alerts_df,
        [
            (date(2024, 3, 1), "entered"),
            (date(2024, 3, 2), "left"),
            (date(2024, 3, 3), "entered"),
        ],
    )


def test_window_accepts_review_at_allowed_lateness_boundary(feed):
    """The window spans 5 February to 3 March. Reviews from 3 March are on time through the 10 March load."""
    job = TrendingWindows(feed.reviews, feed.out, count_above=1)
    feed.deliver(job, [make_review(1, 1, at="2024-02-05", loaded="2024-02-05")])
    for _ in range(2):
        feed.deliver(
            job, [make_review(1, 2, at="2024-03-10 23:59", loaded="2024-03-10")]
        )
    rejected_rows = [
        make_review(1, 1, at=rated_at, loaded="2024-03-10")
        for rated_at in ("2024-03-02 23:59", "2030-01-01", None)
    ]
    windows_df = feed.deliver(
        job, [make_review(1, 1, 5.0, "2024-03-03", "2024-03-10"), *rejected_rows]
    )
    assert_rows(windows_df.filter("movie_id = 1"), [(date(2024, 2, 5), 1, 2, 4.5)])
    assert_rows(job.read_side_output("not_on_time"), rejected_rows)


def test_out_of_order_load_is_counted(feed):
    job = TrendingWindows(feed.reviews, feed.out)
    old_rows = [make_review(1, 1, at="2024-01-01", loaded="2024-01-02")]
    feed.deliver(
        job, old_rows * 5 + [make_review(1, 2, at="2024-06-01", loaded="2024-06-02")]
    )
    feed.deliver(job, [make_review(1, 2, at="2024-07-01", loaded="2024-07-02")])
    window_starts = [
        date(2023, 12, 11),
        date(2023, 12, 18),
        date(2023, 12, 25),
        date(2024, 1, 1),
    ]
    assert_rows(
        feed.deliver(job, old_rows * 6),
        [(start, 1, 11, 4.0) for start in window_starts],
    )


@pytest.mark.parametrize("job_type", [RatingSessions, TrendingWindows])
def test_batch_prunes_unrelated_period_partitions(feed, job_type):
    job = job_type(feed.reviews, feed.out)
    feed.deliver(job, [make_review(1, 1, at="2023-01-01", loaded="2023-01-02")])
    old_files = list(Path(feed.out).glob("**/period=*/*.parquet"))
    feed.deliver(job, [make_review(1, 1, at="2024-03-01 10:00")])
    assert old_files
    for file in old_files:
        file.write_text("made-up damage that fails whoever opens the file")
    feed.deliver(job, [make_review(1, 2, at="2024-03-01 10:20")])
    assert job.table.last_version() == 2


def test_session_is_extended_regardless_of_start_time(feed):
    job = RatingSessions(feed.reviews, feed.out, gap_minutes=24 * 60)
    start = datetime(2024, 1, 1)
    for days in (range(3), range(3, 40), [40, -1]):
        sessions_df = feed.deliver(
            job,
            [make_review(1, day % 9, at=str(start + timedelta(day))) for day in days],
        )
    assert_rows(sessions_df, [(1, start - timedelta(1), start + timedelta(40), 42, 9)])


def test_replayed_reviews_are_deduplicated(feed):
    job = DistinctReviews(feed.reviews, feed.out)
    first_review = make_review(None, 1, float("nan"), None)
    rows = [
        make_review(None, 1, float("nan"), None, "2024-03-09"),
        first_review,
        first_review,
    ]
    for _ in range(2):
        assert_rows(feed.deliver(job, rows), [first_review])


def test_running_query_does_not_overwrite_newer_rating_with_older(feed):
    job = LatestRatings(feed.reviews, feed.out)
    (query,) = job.start("100 milliseconds")
    try:
        for rating, rated_at in [(2.0, "2024-03-01"), (5.0, "2024-02-01"), (5.0, None)]:
            feed.land([make_review(1, 1, rating, rated_at)])
            query.processAllAvailable()
            assert_rows(job.read(), [(1, 1, 2.0, datetime(2024, 3, 1))])
    finally:
        query.stop()


def test_late_review_merges_two_sessions(feed):
    job = RatingSessions(feed.reviews, feed.out)
    parse_ts = datetime.fromisoformat
    assert (
        feed.deliver(
            job,
            [
                make_review(1, 1, at="2024-03-01 10:00"),
                make_review(1, 1, at="2024-03-01 11:00"),
            ],
        ).count()
        == 2
    )
    merged_df = feed.deliver(
        job,
        [
            make_review(1, 2, at="2024-03-01 10:30"),
            make_review(1, 1, at="2024-03-01 09:45"),
        ],
    )
    assert_rows(
        merged_df,
        [(1, parse_ts("2024-03-01 09:45"), parse_ts("2024-03-01 11:00"), 4, 2)],
    )


def test_sessions_count_duplicates_and_skip_batches_without_valid_reviews(feed):
    job = RatingSessions(feed.reviews, feed.out)
    parse_ts = datetime.fromisoformat
    invalid_rows = [
        make_review(None, 1),
        make_review(1, None),
        make_review(1, 1, at=None),
    ]
    assert_rows(feed.deliver(job, invalid_rows), [])
    # These two timestamps fall on either side of a period partition boundary.
    before = make_review(1, 1, None, "2024-03-06 23:45")
    after = make_review(1, 2, at="2024-03-07 00:15")
    for rows in ([after, after, *invalid_rows], [], [before, after]):
        sessions_df = feed.deliver(job, rows)
    assert_rows(
        sessions_df,
        [(1, parse_ts("2024-03-06 23:45"), parse_ts("2024-03-07 00:15"), 4, 2)],
    )


def test_query_fails_when_table_version_is_ahead_of_stream(spark, feed):
    job = DistinctReviews(feed.reviews, feed.out)
    job.table.append(make_df(spark, REVIEWS_SCHEMA, []), version=5)
    with pytest.raises(StreamingQueryException, match="ahead"):
        feed.deliver(job, [make_review(1, 1)])


def test_latest_ratings_are_preserved_after_compaction_without_state_store(
    feed, monkeypatch
):
    monkeypatch.setattr("reeltally.sources.stored.MERGE_COMMITS", 2)
    job = LatestRatings(feed.reviews, feed.out)
    nan = float("nan")
    feed.deliver(
        job,
        [
            make_review(1, 1, 2.0, "2024-03-01"),
            make_review(1, 2, 1.0, None),
            make_review(1, 3, nan, None),
        ],
    )
    feed.deliver(
        job,
        [
            make_review(1, 1, 3.0, "2024-03-01"),
            make_review(1, 2, 4.0, None),
            make_review(1, 3, 5.0, None),
        ],
    )
    latest_df = feed.deliver(
        job,
        [make_review(1, 1, 5.0, "2024-02-01"), make_review(1, 2, 0.5, "2024-01-01")],
    )
    assert_rows(
        latest_df,
        [
            (1, 1, 3.0, datetime(2024, 3, 1)),
            (1, 2, 0.5, datetime(2024, 1, 1)),
            (1, 3, nan, None),
        ],
    )
    assert job.table.superseded()
    assert not Path(feed.out, "progress/table/state").exists()


def test_sessions_within_one_time_bucket_are_not_reaggregated(spark, feed):
    reviews_df = generate_random_reviews(spark, 10_000, 3, 1000)
    reviews_df.write.mode("append").parquet(str(feed.landing))
    job = RatingSessions(
        stream_reviews(reviews_df.sparkSession, str(feed.landing)), feed.out
    )
    assert measure_shuffle_bytes(spark, job.catch_up) < 175 * 30_000
    assert job.read().groupBy().sum("review_count").first()[0] == 30_000


def test_sessionization_scans_batch_once_and_activity_twice(spark, feed, tmp_path):
    generate_random_reviews(spark, 1000, 30, 1000).write.mode("append").parquet(
        str(feed.landing)
    )
    job = RatingSessions(feed.reviews, feed.out)
    cached_rdd_ids = set(spark._jsc.getPersistentRDDs())
    assert count_rows_read(spark, job.catch_up, tmp_path / "events") < 3.1 * 30_000
    assert job.read().groupBy().sum("review_count").first()[0] == 30_000
    assert set(spark._jsc.getPersistentRDDs()) <= cached_rdd_ids
