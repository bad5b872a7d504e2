"""End-to-end tests for the report jobs, from input files to output files."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reeltally.cli import main
from reeltally.plans import reports as jobs
from reeltally.plans.quarantine import BadLinesError, quarantine_table
from reeltally.sources import reports
from reeltally.sources.warehouse import Warehouse
from tests.builders import (
    COUNT_REPORT,
    RATING_REPORT,
    failing_commit,
    make_df,
    read_report_text,
    write_dataset,
    write_files,
)
from tests.comparison import assert_rows


def run_count_and_rating_reports(
    spark, tmp_path: Path, **dataset_kwargs
) -> tuple[str, str]:
    input_dir = write_dataset(tmp_path / "base", **dataset_kwargs)
    jobs.run_popularity_ranking(spark, input_dir, str(tmp_path / "count"), strict=True)
    jobs.run_top_rated_movies(spark, input_dir, str(tmp_path / "rating"), strict=True)
    return read_report_text(tmp_path / "count/stage2"), read_report_text(
        tmp_path / "rating/stage2"
    )


def snapshot(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.iterdir()}


def test_reports_match_expected_output_across_multiple_part_files(cramped, tmp_path):
    assert run_count_and_rating_reports(cramped, tmp_path) == (
        COUNT_REPORT,
        RATING_REPORT,
    )
    assert len(list(tmp_path.glob("count/stage2/part-*"))) > 1
    assert sorted(read_report_text(tmp_path / "count/stage1").splitlines()) == sorted(
        COUNT_REPORT.splitlines()
    )


def test_movie_missing_from_catalog_has_empty_title(spark, tmp_path):
    count_report, rating_report = run_count_and_rating_reports(
        spark, tmp_path, more_reviews=["1,99,5.0,0"] * 11
    )
    assert count_report == COUNT_REPORT.replace("12\t", "11\t\n12\t")
    assert rating_report == RATING_REPORT + "\t5.0000000000000000\t11\n"


def test_duplicate_movie_uses_max_title_with_tabs_replaced_by_spaces(spark, tmp_path):
    actual = run_count_and_rating_reports(
        spark, tmp_path, more_movies=["", "1,Ze\tta,Drama"]
    )
    assert actual == (
        COUNT_REPORT.replace("Alpha", "Ze ta"),
        RATING_REPORT.replace("Alpha", "Ze ta"),
    )


def test_nan_rating_is_counted_but_excludes_movie_from_rating_report(spark, tmp_path):
    count_report, rating_report = run_count_and_rating_reports(
        spark, tmp_path, more_reviews=["1,1,NaN,0"]
    )
    assert "12\tAlpha\n" in count_report
    assert rating_report == RATING_REPORT.replace("Alpha\t4.5000000000000000\t11\n", "")


def test_nan_average_is_excluded_even_with_negative_threshold(spark, tmp_path):
    input_dir = write_dataset(tmp_path / "base", more_reviews=["1,1,-NaN,0"])
    top_rated_df = jobs.run_top_rated_movies(
        spark, input_dir, str(tmp_path / "out"), strict=True, avg_above=-1.0
    )
    assert_rows(top_rated_df.select("movie_id"), [(3,), (4,), (8,)])


def test_no_reviews_produce_completed_empty_report(spark, tmp_path):
    write_files(tmp_path / "movies", {"a": ["header", "1,Alpha"]})
    write_files(tmp_path / "reviews", {"a": ["header"]})
    jobs.run_popularity_ranking(spark, str(tmp_path), str(tmp_path / "out"))
    assert reports.is_finished(spark, str(tmp_path / "out/stage2"))
    assert read_report_text(tmp_path / "out/stage2") == ""


@pytest.mark.parametrize("stage", ["stage1", "stage2"])
def test_existing_output_is_never_overwritten(spark, tmp_path, stage):
    write_files(tmp_path / "out" / stage, {"part-0": ["keep"]})
    with pytest.raises(FileExistsError):
        jobs.run_popularity_ranking(
            spark, write_dataset(tmp_path / "base"), str(tmp_path / "out")
        )
    assert [path.name for path in (tmp_path / "out").rglob("*")] == [stage, "part-0"]


def test_malformed_lines_fail_in_strict_mode_and_are_quarantined_otherwise(
    spark, tmp_path
):
    # The malformed lines are synthetic test data.
    input_dir = write_dataset(
        tmp_path / "base", ["x,Name"], ["1,1,oops", "1,1,oops", "7"]
    )
    output_dir = tmp_path / "out"
    with pytest.raises(BadLinesError, match="x,Name"):
        jobs.run_top_rated_movies(spark, input_dir, str(output_dir), strict=True)
    assert not output_dir.exists()

    jobs.run_top_rated_movies(spark, input_dir, str(output_dir))
    assert read_report_text(output_dir / "stage2") == RATING_REPORT
    assert_rows(
        quarantine_table(spark, str(output_dir)).read(),
        [
            ("movies", "all.csv", "x,Name", "bad_id", 1),
            ("reviews", "second.csv", "1,1,oops", "bad_rating", 2),
            ("reviews", "second.csv", "7", "short", 1),
        ],
    )


@pytest.mark.parametrize(
    ("line", "bad"),
    [("\t\t", True), ("\x00\x00", True), ("  ", False), ("1,1,4,\r2,x", False)],
)
def test_strict_mode_and_validate_command_agree(spark, tmp_path, line, bad):
    # The malformed lines are synthetic test data.
    input_dir = write_dataset(tmp_path / "base", more_reviews=[line])
    assert main(["validate", input_dir, str(tmp_path / "faults")]) == bad
    assert main(["top-rated", input_dir, str(tmp_path / "out"), "--strict"]) == bad


def test_large_averages_are_formatted_with_shortest_round_trip_digits(spark):
    averages = [
        2e23,
        -2e23,
        1e23,
        8.41e21,
        1e16,
        2.0**63,
        1.7976931348623157e308,
        123456789012345.67,
    ]
    formatted_df = reports.format_ratings(
        make_df(spark, "avg_rating double", list(zip(averages)))
    )
    assert_rows(formatted_df, [(avg, f"{Decimal(repr(avg)):.16f}") for avg in averages])


def test_failed_write_leaves_no_partial_report(spark, tmp_path):
    title = F.when(F.col("id") < 90, "Fine").otherwise(F.raise_error("made-up failure"))
    df = spark.range(100, numPartitions=4).select(
        F.col("id").alias("review_count"), title.alias("title")
    )
    with pytest.raises(PySparkException):
        reports.write_count_report(df, str(tmp_path / "report"))
    assert not (tmp_path / "report").exists()


def test_reports_round_trip(spark, tmp_path):
    rows = [
        ("", 45 / 11, 11),
        (' "Quoted", padded ', 4.5, 2**40),
        ("Été", 1 / 3 + 4, 3),
    ]
    df = make_df(spark, "title string, avg_rating double, review_count bigint", rows)
    reports.write_count_report(df, str(tmp_path / "count"))
    reports.write_rating_report(df, str(tmp_path / "rating"))
    assert_rows(
        reports.read_rating_report(spark, str(tmp_path / "rating"), strict=True), rows
    )
    counts_df = reports.read_count_report(spark, str(tmp_path / "count"), strict=True)
    assert_rows(counts_df, [(count, title) for title, _, count in rows])


@pytest.mark.parametrize(
    ("rank", "unranked", "ranked"),
    [
        (
            jobs.rank_saved_count_report,
            ["10\tB", "+9\tC\tcut", "10\tA", "oops"],
            "9\tC\n10\tA\n10\tB\n",
        ),
        (
            jobs.rank_saved_rating_report,
            ["B\t10\t1", "A\t4.5\t12", "A\t4.5\t3", "oops"],
            "A\t4.5000000000000000\t3\nA\t4.5000000000000000\t12\nB\t10.0000000000000000\t1\n",
        ),
    ],
)
def test_interrupted_run_resumes_from_stage1_output(
    spark, tmp_path, rank, unranked, ranked
):
    output_dir = tmp_path / "out"
    write_files(output_dir / "stage1", {"part-0": unranked})
    write_files(output_dir / "stage2", {"part-0": ["half a li"]})
    stage1_before = snapshot(output_dir / "stage1")
    with pytest.raises(BadLinesError):
        rank(spark, str(output_dir), strict=True)

    rank(spark, str(output_dir))
    assert read_report_text(output_dir / "stage2") == ranked
    assert snapshot(output_dir / "stage1") == stage1_before
    assert [
        read_report_text(backup_dir)
        for backup_dir in output_dir.glob("_stage2-unfinished-*")
    ] == ["half a li\n"]
    assert_rows(
        quarantine_table(spark, str(output_dir)).read(),
        [("stage1", "part-0", "oops", "short", 1)],
    )
    with pytest.raises(FileExistsError):
        rank(spark, str(output_dir))

    write_files(tmp_path / "again/stage1", {"part-0": ranked.splitlines()})
    rank(spark, str(tmp_path / "again"), strict=True)
    assert read_report_text(tmp_path / "again/stage2") == ranked


def test_resume_after_crash_between_stages_preserves_quarantine(spark, tmp_path):
    input_dir = write_dataset(tmp_path / "base", more_reviews=["a made-up bad line"])
    output_dir = tmp_path / "out"
    with failing_commit(str(output_dir / "stage1"), committed=True):
        jobs.run_top_rated_movies(spark, input_dir, str(output_dir))
    assert not (output_dir / "stage2").exists()

    jobs.rank_saved_rating_report(spark, str(output_dir))
    assert read_report_text(output_dir / "stage2") == RATING_REPORT
    assert_rows(
        quarantine_table(spark, str(output_dir)).read().select("line"),
        [("a made-up bad line",)],
    )


def test_publish_retry_writes_only_incomplete_report(spark, warehouses, tmp_path):
    warehouse = Warehouse(spark, warehouses["odd"])
    output_dir = str(tmp_path)
    write_files(
        tmp_path / "count", {"part-0": ["1\tPublished earlier"], "_SUCCESS": []}
    )
    write_files(tmp_path / "rating", {"part-0": ["half a li"]})
    count_report_before = snapshot(tmp_path / "count")
    with pytest.raises(FileNotFoundError):
        jobs.read_published_reports(spark, output_dir)

    assert jobs.publish_both_reports(
        warehouse.movies, warehouse.reviews, output_dir
    ) == ["rating"]
    assert snapshot(tmp_path / "count") == count_report_before
    assert "half a li" not in read_report_text(tmp_path / "rating")
    assert (
        jobs.publish_both_reports(warehouse.movies, warehouse.reviews, output_dir) == []
    )


def test_published_lines_are_numbered_in_numeric_part_file_order(spark, tmp_path):
    part_files = {
        "part-100000": ["3\tLast"],
        "part-99999": ["1\tFirst", "2\t"],
        "_SUCCESS": [],
    }
    write_files(tmp_path / "count", part_files)
    write_files(tmp_path / "rating", {"part-00000": ["Only\t4.5\t11"], "_SUCCESS": []})
    assert_rows(
        jobs.read_published_reports(spark, str(tmp_path)).select(
            "report", "place", "title"
        ),
        [
            ("count", 1, "First"),
            ("count", 2, ""),
            ("count", 3, "Last"),
            ("rating", 1, "Only"),
        ],
    )
