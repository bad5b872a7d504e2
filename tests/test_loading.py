"""Test jobs that ingest input batches into persisted tables. The malformed lines are synthetic test data."""

from __future__ import annotations

from datetime import date

import pytest

from reeltally.plans.ingest import (
    get_ingested_files,
    load_movies,
    load_reviews,
    reviews_table,
)
from reeltally.plans.maintenance import (
    Catalog,
    MonthlyMetrics,
    RunningTotals,
    TotalsByLoadMonth,
)
from reeltally.plans.quarantine import BadLinesError, read_quarantine
from reeltally.sources.warehouse import ARCHIVE_SCHEMA, MOVIES_SCHEMA, REVIEWS_SCHEMA
from tests.builders import (
    MOVIE_HEADER,
    REVIEW_HEADER,
    failing_commit,
    make_df,
    make_review,
    write_files,
)
from tests.comparison import assert_rows, collect_rows


def test_incremental_load_ingests_only_new_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"a.csv": [MOVIE_HEADER, "1,One,Drama", "1,One,Drama", "oops", ""]},
    )
    table_path = str(tmp_path / "table")
    initial_rows = [("a.csv", 1, "One", "Drama")] * 2
    for _ in range(2):
        assert_rows(load_movies(spark, input_dir, table_path).read(), initial_rows)

    write_files(
        tmp_path / "in",
        {"b.csv": [MOVIE_HEADER, "2,Two"], "c.csv": [MOVIE_HEADER]},
        ending="\r\n",
    )
    table = load_movies(spark, input_dir, table_path, strict=True)
    assert_rows(table.read(), [*initial_rows, ("b.csv", 2, "Two", None)])
    assert_rows(read_quarantine(table), [("movies", "a.csv", "oops", "short", 1)])
    assert_rows(get_ingested_files(table), [("a.csv",), ("b.csv",), ("c.csv",)])


def test_rejected_batch_can_be_corrected_and_reloaded(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a": [REVIEW_HEADER, "1,7,4", "1,x"]})
    table_path = str(tmp_path / "table")
    with pytest.raises(BadLinesError, match="1,x"):
        load_reviews(spark, input_dir, table_path, strict=True)
    assert_rows(reviews_table(spark, table_path).read(), [])

    write_files(tmp_path / "in", {"a": [REVIEW_HEADER, "1,7,4", "1,8,n/a"]})
    loaded_df = load_reviews(spark, input_dir, table_path, strict=True).read()
    assert_rows(loaded_df, [("a", 1, 7, 4.0, None), ("a", 1, 8, None, None)])


def test_catalog_upsert_is_atomic_and_idempotent(spark, tmp_path):
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    movies_df = make_df(
        spark, MOVIES_SCHEMA, [(1, "Old", None), (2, "Same", None), (3, None, None)]
    )
    catalog.seed(movies_df)
    initial_rows = collect_rows(catalog.read())
    input_dir = write_files(
        tmp_path / "in", {"a": [MOVIE_HEADER, "1,,Drama", "2,Same", "4,New", "oops"]}
    )
    with pytest.raises(BadLinesError):
        catalog.merge_delivery(input_dir, strict=True)
    with failing_commit(catalog.path):
        catalog.merge_delivery(input_dir)
    assert_rows(catalog.read(), initial_rows)

    outcomes_df = catalog.merge_delivery(input_dir).select("movie_id", "outcome")
    assert_rows(
        outcomes_df, [(1, "updated"), (2, "unchanged"), (3, "kept"), (4, "inserted")]
    )
    assert_rows(read_quarantine(catalog), [("movies", "a", "oops", "short", 1)])
    catalog.seed(movies_df)
    assert {row.outcome for row in catalog.merge_delivery(input_dir).collect()} == {
        "unchanged",
        "kept",
    }
    assert_rows(catalog.read(), [(1, ""), (2, "Same"), (3, ""), (4, "New")])


def test_running_totals_process_each_file_exactly_once_after_commit_failure(
    spark, tmp_path
):
    totals = RunningTotals(spark, str(tmp_path / "totals"))
    totals.seed(
        make_df(
            spark,
            ARCHIVE_SCHEMA,
            [(7, date(2020, 3, 31), 8.0, 2), (7, date(2020, 3, 31), None, 5)],
        )
    )
    files = {
        "a": [REVIEW_HEADER, "1,7,4", "oops"],
        "b": [REVIEW_HEADER, "1,7,n/a"],
        "c": [REVIEW_HEADER, "1,8,1"],
    }
    input_dir = write_files(tmp_path / "in", files)
    with failing_commit(totals.path, after=1):
        totals.add_files(input_dir, files_per_commit=2)
    assert_rows(totals.read(), [(7, 9, 3, 12.0)])

    totals.add_files(input_dir)
    totals.add_files(
        write_files(tmp_path / "elsewhere", {"a": [REVIEW_HEADER, "1,9,5"]})
    )
    assert_rows(totals.read(), [(7, 9, 3, 12.0), (8, 1, 1, 1.0)])
    assert_rows(read_quarantine(totals), [("reviews", "a", "oops", "short", 1)])


def test_refreshing_load_month_overwrites_only_that_month(spark, tmp_path):
    totals = TotalsByLoadMonth(spark, str(tmp_path))
    load_dates = ("2024-01-31", "2024-02-01", "2024-02-29")
    totals.refresh(
        make_df(
            spark,
            REVIEWS_SCHEMA,
            [make_review(1, 7, 4.0, loaded=load_date) for load_date in load_dates],
        )
    )
    corrected_df = make_df(
        spark,
        REVIEWS_SCHEMA,
        [make_review(1, 8, 2.0, loaded=load_date) for load_date in load_dates],
    )
    totals.refresh(corrected_df, month=date(2024, 2, 15))
    assert_rows(
        totals.read(),
        [(date(2024, 1, 1), 7, 1, 1, 4.0), (date(2024, 2, 1), 8, 2, 2, 4.0)],
    )


def test_restatement_is_idempotent(spark, tmp_path):
    rows = [
        make_review(1, 7, 4.0, loaded="2024-04-01"),
        make_review(2, 7, 2.0, loaded="2024-04-02"),
        make_review(1, 8, 5.0),
    ]
    reviews_df = make_df(spark, REVIEWS_SCHEMA, rows)
    march = date(2024, 3, 1)
    metrics = MonthlyMetrics(spark, str(tmp_path))
    metrics.close(reviews_df)
    assert_rows(
        metrics.read(), [(march, 7, 1, 1, 4.0, 4.0), (march, 8, 1, 1, 5.0, 5.0)]
    )
    for _ in range(2):
        metrics.restate(reviews_df)
        assert_rows(
            metrics.read(), [(march, 7, 1, 2, 4.0, 3.0), (march, 8, 1, 1, 5.0, 5.0)]
        )
