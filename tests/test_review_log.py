"""Tests for appending deliveries to the review log and purging users from it. Malformed lines are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from math import inf, nan

import pytest

from reeltally.plans.quarantine import BadLinesError, read_quarantine
from reeltally.plans.review_log import LogTotals, ReviewLog, purge_repeat_voters
from reeltally.sources.warehouse import REVIEWS_SCHEMA
from tests.builders import (
    REVIEW_HEADER,
    failing_commit,
    make_df,
    make_review,
    write_files,
)
from tests.comparison import assert_rows
from tests.volume import generate_random_reviews, count_rows_read, measure_shuffle_bytes

LOAD_DATE = date(2025, 7, 1)
EXISTING_ROWS = [make_review(None, 1, nan, None)] * 2
INCOMING_FILES = {
    "a": ["", "guest,1,-NaN", "2,2,4.5,60", " +2 ,2,4.50e0,60,more", " ", "\t"],
    "b": [REVIEW_HEADER, "2,2,4.5,60", "3,2,n/a"],
    "only header": [REVIEW_HEADER],
    "_hidden": [REVIEW_HEADER, "9,9,1,1"],
}
EXPECTED_APPENDED_ROWS = [
    (2, 2, 4.5, datetime(1970, 1, 1, 0, 1), LOAD_DATE),
    (3, 2, None, None, LOAD_DATE),
]


def make_seeded_log(spark, tmp_path, rows) -> ReviewLog:
    log = ReviewLog(spark, str(tmp_path / "log"))
    log.seed(make_df(spark, REVIEWS_SCHEMA, rows))
    return log


def test_append_delivery_is_atomic_and_idempotent(spark, tmp_path):
    log = make_seeded_log(spark, tmp_path, EXISTING_ROWS)
    input_dir = write_files(tmp_path / "in", INCOMING_FILES, "\r\n")
    with failing_commit(log.path):
        log.append_delivery(input_dir, loaded_on=LOAD_DATE)
    assert_rows(log.read(), EXISTING_ROWS)

    header_only = ("only header", 0, 0, 0, 0, 0)
    assert_rows(
        log.append_delivery(input_dir, loaded_on=LOAD_DATE),
        [("a", 1, 1, 1, 1, 1), ("b", 0, 0, 0, 1, 1), header_only],
    )
    assert_rows(
        log.append_delivery(input_dir),
        [("a", 1, 1, 3, 0, 0), ("b", 0, 0, 2, 0, 0), header_only],
    )
    assert_rows(log.read(), EXISTING_ROWS + EXPECTED_APPENDED_ROWS)
    assert_rows(read_quarantine(log), [("reviews", "a", "\t", "short", 1)])


def test_deduplication_is_null_safe_and_distinguishes_null_from_zero(cramped, tmp_path):
    epoch = datetime(1970, 1, 1)
    existing_rows = [
        make_review(None, 1, None, None),
        make_review(0, 2, -0.0, str(epoch)),
        make_review(None, None, None, None),
    ] * 2
    files = {
        "a": [
            REVIEW_HEADER,
            ",1",
            "guest,1,n/a",
            "0,1",
            ",1,0",
            ",1,,0",
            "0,2,0,0",
            ",2,0,0",
            "",
            ",",
            ",",
        ],
        "b": [
            REVIEW_HEADER,
            ",1",
            "0,1,n/a",
            "0,1,none",
            ",1,-0.0",
            "0,2,,0",
            "0,2,n/a,0",
            "0,2,0",
        ],
    }
    log = make_seeded_log(cramped, tmp_path, existing_rows)
    summary_df = log.append_delivery(
        write_files(tmp_path / "in", files), loaded_on=LOAD_DATE
    )
    assert_rows(summary_df, [("a", 1, 2, 3, 0, 4), ("b", 0, 0, 1, 4, 2)])
    new_rows = [(0, 1, None, None), (None, 1, 0.0, None), (None, 1, None, epoch)]
    new_rows += [(None, 2, 0.0, epoch), (0, 2, None, epoch), (0, 2, 0.0, None)]
    assert_rows(
        log.read(), existing_rows + [(*values, LOAD_DATE) for values in new_rows]
    )
    assert_rows(read_quarantine(log), [("reviews", "a", ",", "short", 2)])


def test_strict_mode_appends_valid_delivery_to_new_log(spark, tmp_path):
    log = ReviewLog(spark, str(tmp_path / "log"))
    input_dir = write_files(
        tmp_path / "in", {"a": [REVIEW_HEADER, "1,1,4.0", "", "1,1,4"]}
    )
    assert_rows(
        log.append_delivery(input_dir, strict=True, loaded_on=LOAD_DATE),
        [("a", 1, 0, 0, 1, 1)],
    )
    assert_rows(log.read(), [(1, 1, 4.0, None, LOAD_DATE)])


def test_delivery_is_deduplicated_against_log_in_one_pass(spark, tmp_path):
    num_rows = 50_000
    reviews_df = generate_random_reviews(spark, num_rows, 1, 1000)
    reviews_df.sparkSession.conf.set("spark.sql.shuffle.partitions", "1")
    log = ReviewLog(reviews_df.sparkSession, str(tmp_path / "log"))
    log.seed(reviews_df)
    input_dir = write_files(
        tmp_path / "in",
        {
            "a": [
                REVIEW_HEADER,
                "oops",
                *(f"{n},{n % 99},4,{n}" for n in range(num_rows)),
            ]
        },
    )
    assert (
        count_rows_read(
            spark, lambda: log.append_delivery(input_dir), tmp_path / "events"
        )
        < 5 * num_rows
    )
    assert (
        measure_shuffle_bytes(spark, lambda: log.append_delivery(input_dir))
        < 80 * num_rows
    )
    assert log.read().count() == 2 * num_rows


@pytest.mark.parametrize("line", ["1,x,4.0", "1,1", "1,1,n/a"])
def test_strict_mode_appends_nothing_if_any_line_or_rating_is_invalid(
    spark, tmp_path, line
):
    log = make_seeded_log(spark, tmp_path, EXISTING_ROWS)
    with pytest.raises(BadLinesError):
        log.append_delivery(
            write_files(tmp_path / "in", {"a": [REVIEW_HEADER, "1,1,4.0", "", line]}),
            strict=True,
        )
    assert_rows(log.read(), EXISTING_ROWS)


def test_purge_is_idempotent_across_failures_and_retries(spark, tmp_path):
    repeat_voter_rows = [
        make_review(1, 1, 5.0, f"2024-03-01 12:{minute:02}") for minute in range(11)
    ]
    repeat_voter_rows += [make_review(1, 2, nan), make_review(1, 2, inf, None)]
    other_rows = [make_review(2, 2, 3.0)] * 12 + [
        make_review(None, 2, None, f"2024-03-{day:02}") for day in range(1, 13)
    ]
    log = make_seeded_log(spark, tmp_path, repeat_voter_rows + other_rows)
    totals = LogTotals(spark, str(tmp_path / "totals"))
    totals.follow(log)
    for table in (log, totals):
        with failing_commit(table.path):
            purge_repeat_voters(log, totals)
    for _ in range(2):
        purge_repeat_voters(log, totals)
        assert_rows(log.read(), other_rows)
        assert_rows(totals.read(), [(1, 11, 0, 0, 0.0), (2, 2, 24, 12, 36.0)])
    assert (len(log.commits()), len(totals.commits())) == (2, 2)
