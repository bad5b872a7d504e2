"""Test the command-line interface."""

from __future__ import annotations

from dataclasses import replace

import pytest

from reeltally.cli import COMMANDS, main
from reeltally.plans import learning
from reeltally.plans.ingest import faults_table
from reeltally.plans.review_log import LogTotals
from reeltally.queries import all_queries
from tests.builders import COUNT_REPORT, read_report_text, write_dataset
from tests.comparison import assert_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_report_job_writes_output_and_fails_if_it_already_exists(tmp_path, capsys):
    args = ["popularity", write_dataset(tmp_path / "base"), str(tmp_path / "out")]
    assert main(args) == 0
    assert read_report_text(tmp_path / "out/stage2") == COUNT_REPORT
    assert main(args) == 1
    assert "already exists" in capsys.readouterr().err


def test_thresholds_are_configurable(tmp_path):
    input_dir = write_dataset(tmp_path / "base")
    output_dir = tmp_path / "out"
    assert (
        main(
            [
                "top-rated",
                input_dir,
                str(output_dir),
                "--count-above",
                "9",
                "--avg-above",
                "4.5",
            ]
        )
        == 0
    )
    assert read_report_text(output_dir / "stage2") == "Beta\t5.0000000000000000\t10\n"


def test_missing_input_fails(tmp_path):
    assert main(["top-rated", str(tmp_path / "nowhere"), str(tmp_path / "out")]) == 1


def test_validation_fails_on_malformed_line_and_reports_location(spark, tmp_path):
    # The malformed line is synthetic test data.
    input_dir = write_dataset(tmp_path / "base", more_reviews=["", "1,1,oops"])
    errors_path = str(tmp_path / "faults")
    assert main(["validate", input_dir, errors_path]) == 1
    assert_rows(
        faults_table(spark, errors_path).read(),
        [("reviews", "second.csv", 4, "1,1,oops", "bad_rating", False)],
    )
    assert main(["top-rated", input_dir, str(tmp_path / "rating"), "--strict"]) == 1
    assert main(["popularity", input_dir, str(tmp_path / "count"), "--strict"]) == 0


def test_batch_and_streaming_commands_produce_same_counts(spark, tmp_path):
    input_dir = write_dataset(tmp_path / "base")
    totals_path = str(tmp_path / "totals")
    stream_path = str(tmp_path / "stream")
    assert main(["add-totals", f"{input_dir}/reviews", totals_path]) == 0
    assert main(["stream-counts", input_dir, stream_path]) == 0
    expected = [(1, 11), (2, 10), (3, 11), (4, 11), (6, 6), (7, 6), (8, 12)]
    for kind, path in (("totals", totals_path), ("stream-counts", stream_path)):
        assert main(["export", kind, path, "--output", f"{path}-copy"]) == 0
        assert_rows(
            spark.read.parquet(f"{path}-copy").select("movie_id", "review_count"),
            expected,
        )


def test_export_shows_quarantined_lines(tmp_path, capsys):
    input_dir = write_dataset(tmp_path / "base", more_movies=["a made-up bad line"])
    table_path = str(tmp_path / "movies")
    assert main(["export", "movies", table_path]) == 1
    assert main(["load-movies", f"{input_dir}/movies", table_path]) == 0
    assert main(["export", "movies", table_path, "--left-out"]) == 0
    assert "a made-up bad line" in capsys.readouterr().out


def test_query_writes_all_result_rows(spark, warehouses, tmp_path):
    assert (
        main(
            [
                "query",
                "threshold_sweep",
                warehouses["odd"],
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 24


@pytest.mark.parametrize("model", learning.MODELS)
def test_score_uses_saved_model_without_retraining(
    spark, warehouses, tmp_path, monkeypatch, model
):
    args = [model, warehouses["small"], str(tmp_path / "model")]
    assert main(["train", *args]) == 0
    monkeypatch.setitem(
        learning.MODELS, model, replace(learning.MODELS[model], fit=None)
    )
    assert (
        main(
            [
                "score",
                *args,
                "--as-of",
                "2024-11-01",
                "--output",
                str(tmp_path / "scores"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "scores")).count() > 0


@pytest.mark.parametrize(
    ("command", "kind"),
    [("monthly-totals",) * 2, ("restate-months", "monthly-figures")],
)
def test_monthly_tables_are_written_to_specified_path(
    warehouses, tmp_path, command, kind
):
    assert main([command, warehouses["odd"], str(tmp_path)]) == 0
    assert main(["export", kind, str(tmp_path)]) == 0


def test_review_log_append_and_purge(spark, tmp_path):
    input_dir = write_dataset(
        tmp_path / "base", more_reviews=[f"2,1,1.0,{second}" for second in range(11)]
    )
    log_path = str(tmp_path / "log")
    totals_path = str(tmp_path / "totals")
    assert (
        main(
            [
                "append-delivery",
                f"{input_dir}/reviews",
                log_path,
                "--loaded-on",
                "2025-07-01",
            ]
        )
        == 0
    )
    assert main(["purge-voters", log_path, totals_path]) == 0
    assert_rows(
        LogTotals(spark, totals_path).read().filter("movie_id = 1"),
        [(1, 11, 1, 1, 4.5)],
    )


def test_all_queries_are_listed(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        all_queries()
    )


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(COMMANDS) <= set(capsys.readouterr().out.split())
