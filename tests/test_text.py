"""Tests for reading and writing directories of text files."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import functions as F

from reeltally.sources.text import (
    LONE_CR_NOTICE,
    list_files,
    read_line_table,
    scan_lines,
    stream_lines,
    write_folder,
)
from reeltally.sources.warehouse import LINES_SCHEMA
from tests.builders import make_df, make_line_rows, write_files
from tests.comparison import assert_rows

LONG_FILES = {
    name: ["header", *(f"{name} line {i}" for i in range(300))] for name in ("a", "b")
}


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_skips_hidden_files_and_first_line_of_each_file(spark, tmp_path, ending):
    files = {
        "a.csv": ["id,title", "1,A", "id,title"],
        "b c+%.csv": ["2,Taken for a header", "3,C"],
        **{
            name: ["id,title", "4,Hidden"]
            for name in ("_a.csv", ".a.csv.tmp", "_a=b", "_metadata")
        },
    }
    input_dir = write_files(tmp_path, files, ending)
    assert_rows(
        scan_lines(spark, input_dir),
        [("a.csv", "1,A"), ("a.csv", "id,title"), ("b c+%.csv", "3,C")],
    )
    assert_rows(list_files(spark, input_dir), [("a.csv",), ("b c+%.csv",)])


@pytest.fixture(params=["batch", "stream"])
def read_lines(request, spark, tmp_path):
    def read_via_stream(input_dir: str):
        writer = stream_lines(spark, input_dir).writeStream.option(
            "checkpointLocation", str(tmp_path / "progress")
        )
        writer.trigger(availableNow=True).start(
            str(tmp_path / "lines")
        ).awaitTermination()
        return spark.read.parquet(str(tmp_path / "lines"))

    return (
        read_via_stream
        if request.param == "stream"
        else lambda input_dir: scan_lines(spark, input_dir)
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_preserves_malformed_lines_and_ignores_subdirectories(
    read_lines, tmp_path, ending
):
    # Synthetic files: one starts with a blank line, the other ends in NUL bytes to simulate a failed upload.
    files = {
        "blank.csv": ["", "7,1,5,1", "8,1,5,1"],
        "broken.csv": ["header", "\t\t", "", "1,Left\rRight,Drama", "\x00\x00"],
    }
    input_dir = write_files(tmp_path / "my reviews", files, ending)
    for subdir in ("year=2024", "piece=a_00000000", "old"):
        write_files(
            tmp_path / "my reviews" / subdir, {"old.csv": ["header", "9,9,1,1"]}
        )
    assert_rows(
        read_lines(input_dir),
        [(name, line) for name, line_no, line in make_line_rows(files) if line_no > 1],
    )


def test_cr_delimited_file_is_flagged_instead_of_skipped_as_header(
    spark, read_lines, tmp_path
):
    input_dir = write_files(tmp_path / "in", {"a": ["header", "1,A", "2,B"]}, "\r")
    write_files(tmp_path / "in", {"b": ["head\rer"]})
    assert_rows(
        read_line_table(spark, input_dir).filter("line_no > 1"),
        [("a", 2, LONE_CR_NOTICE)],
    )
    (tmp_path / "in/c.gz").write_bytes(gzip.compress(b"header\n" + b"\rlong" * 99))
    assert_rows(read_lines(input_dir), [("a", LONE_CR_NOTICE), ("c.gz", "\rlong" * 99)])


def test_downstream_filter_does_not_affect_header_detection_in_multi_file_partition(
    cramped, tmp_path
):
    cramped.conf.set("spark.sql.files.minPartitionNum", "1")
    cramped.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    lines_df = scan_lines(cramped, write_files(tmp_path, LONG_FILES)).filter(
        "line <> 'header'"
    )
    assert_rows(lines_df.groupBy(F.spark_partition_id()).count(), [(0, 600)])


def test_write_preserves_blank_first_line(spark, tmp_path):
    write_folder(
        make_df(spark, LINES_SCHEMA, make_line_rows({"a": ["", "1,A"]})),
        str(tmp_path / "out"),
    )
    assert [path.read_bytes() for path in tmp_path.glob("out/*/part-*")] == [b"\n1,A\n"]


def test_lines_are_read_verbatim(spark, tmp_path):
    # Synthetic lines covering the cases that a CSV parser would treat specially.
    special_lines = [
        '"open',
        '""',
        "# no comment",
        " padded\t",
        "a\\",
        "\x00a\x01b",
        "null",
        "x" * 70_000,
    ]
    input_dir = write_files(tmp_path, {"a": ["header", *special_lines]})
    assert_rows(
        scan_lines(spark, input_dir).select("line"), [(line,) for line in special_lines]
    )


def test_compressed_files_are_read(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"header\n1,A\n"))
    assert_rows(scan_lines(spark, str(tmp_path)), [("a.csv.gz", "1,A")])


def test_files_excluded_by_filter_are_not_opened(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a b": ["header", "1,A"], "broken.gz": ["made up, and not gzip"]}
    )
    assert_rows(scan_lines(spark, input_dir, only=["a b"]), [("a b", "1,A")])


def test_header_is_skipped_once_when_file_spans_partitions(cramped, tmp_path):
    cramped.conf.set("spark.sql.files.maxPartitionBytes", "700")
    lines_df = scan_lines(cramped, write_files(tmp_path, LONG_FILES))
    assert lines_df.select(F.spark_partition_id()).distinct().count() > 4
    assert_rows(
        lines_df,
        [
            (name, line)
            for name, line_no, line in make_line_rows(LONG_FILES)
            if line_no > 1
        ],
    )


@pytest.mark.parametrize("block_size", ["700", "128m"])
def test_line_numbers_are_independent_of_input_partitioning(
    cramped, tmp_path, block_size
):
    cramped.conf.set("spark.sql.files.maxPartitionBytes", block_size)
    cramped.conf.set("spark.sql.files.minPartitionNum", "1")
    files = {**LONG_FILES, "blanks": ["", "x", "", " "]}
    assert_rows(
        read_line_table(cramped, write_files(tmp_path, files)), make_line_rows(files)
    )


@pytest.mark.parametrize("header", [True, False])
def test_files_written_in_chunks_round_trip(spark, tmp_path, header):
    rows = make_line_rows(
        {**LONG_FILES, "_hidden": ["header", "x"], "2024:01": ["", "lone\rreturns\r"]}
    )
    output_dir = write_folder(
        make_df(spark, LINES_SCHEMA, rows),
        str(tmp_path / "out"),
        header,
        lines_per_piece=100,
    )
    assert len(list((tmp_path / "out").glob("piece=a_*"))) == 4
    expected = [
        row for row in rows if row[0] != "_hidden" and (row[1] > 1 or not header)
    ]
    assert_rows(
        scan_lines(spark, output_dir, header),
        [(name, line) for name, _, line in expected],
    )
    if not header:
        assert_rows(read_line_table(spark, output_dir), expected)
