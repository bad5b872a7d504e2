"""Read and write directories of UTF-8 text files as DataFrames with one row per line.

Lines end with LF or CRLF; any other CR is treated as data. The header is a file's first line, regardless of content.
Subdirectories are ignored unless the directory is marked as ``write_folder`` output. In that case, files are split
into chunks, ``piece=<file name>_<number>/part-....txt``, and readers report the original file name.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reeltally.functions.fields import is_hidden
from reeltally.sources import filesystem
from reeltally.sources.scratch import stage

LINES_PER_CHUNK = 500_000
CHUNK_DIGITS = 8
CHUNK_HEADER = "(header)"
CHUNKED_MARKER = "_PIECES"

# A file with CR-only line endings would be silently dropped as one long header. Emit this sentinel as its second
# line: every parser rejects it, so it is quarantined or fails a strict run.
LONE_CR_NOTICE = "(the lines of this file end with a lone CR and were not read)"

# By default, a file stream skips files over a week older than the latest one, which is common for moved files.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


def scan_lines(
    spark: SparkSession,
    folder: str,
    header: bool = True,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Read ``folder`` as ``(file_name, line)`` rows, skipping hidden files and, by default, headers.

    If ``only`` is given, only files with those names are opened.
    """
    raw_df = _scan_files(spark, _text_reader(spark.read), folder)
    if only is not None:
        raw_df = raw_df.filter(F.col("file_name").isin(list(only)))
    return _drop_headers(raw_df) if header else raw_df.select("file_name", _line())


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream new files in ``folder`` in the ``scan_lines`` format. Move files in only once fully written."""
    reader = _text_reader(spark.readStream).options(**NO_FILE_AGE_LIMIT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _drop_headers(_scan_files(spark, reader, folder))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of each non-empty file that ``scan_lines`` would read, without opening it."""
    return (
        _scan_files(spark, spark.read.format("binaryFile"), folder)
        .select("file_name")
        .distinct()
    )


def scan_positioned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines of non-hidden files, with a ``(path, block, serial)`` sort key that restores line order."""
    lines = F.when(
        _has_cr_line_endings(), F.array(_line(), F.lit(LONE_CR_NOTICE))
    ).otherwise(F.array(_line()))
    position = F.col("_metadata.file_path").alias("path"), F.col(
        "_metadata.file_block_start"
    ).alias("block")
    df = _scan_files(spark, _text_reader(spark.read), folder).select(
        "file_name", F.explode(lines).alias("line"), *position
    )
    return df.withColumn("serial", F.monotonically_increasing_id())


def mark_as_chunked(spark: SparkSession, folder: str) -> None:
    """Mark ``folder`` as containing chunked ``write_folder`` output, at any depth."""
    filesystem.make_marker(spark, f"{folder}/{CHUNKED_MARKER}")


def _text_reader(
    reader: DataFrameReader | DataStreamReader,
) -> DataFrameReader | DataStreamReader:
    return reader.format("text").option("lineSep", "\n")


def _scan_files(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Scan the non-hidden files in ``folder`` and add a ``file_name`` column."""
    # Spark skips most hidden files by default, but not names like ``_a=b`` or ``_metadata``.
    reader = reader.option("pathGlobFilter", "[!_.]*")
    if filesystem.exists(spark, f"{folder}/{CHUNKED_MARKER}"):
        df = reader.load(folder)
        chunk_name = F.col("piece") if "piece" in df.columns else F.lit("")
        file_name = F.left(chunk_name, F.length(chunk_name) - CHUNK_DIGITS - 1)
        return df.filter(~is_hidden(file_name)).withColumn("file_name", file_name)
    # Recursive lookup disables partition discovery, which would read only ``key=value`` subdirectories if any exist.
    df = reader.option("recursiveFileLookup", "true").load(folder)
    path = F.col("_metadata.file_path")
    encoded = F.col("_metadata.file_name")
    is_top_level = (
        F.substring_index(
            path, "/", filesystem.qualified_uri(spark, f"{folder}/file").count("/") + 1
        )
        == path
    )
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return df.filter(is_top_level).withColumn(
        "file_name", F.when(encoded.contains("%"), decoded).otherwise(encoded)
    )


def _line() -> Column:
    return F.expr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
    )


def _has_cr_line_endings() -> Column:
    """Check whether a line has an embedded CR and spans its entire file, allowing for a BOM or compression."""
    extra_bytes = F.col("_metadata.file_size") - F.octet_length("value")
    return F.when(
        F.col("value").contains("\r"),
        _line().contains("\r") & ((extra_bytes <= 0) | (extra_bytes == 3)),
    )


def _drop_headers(raw_df: DataFrame) -> DataFrame:
    """Drop the first row of each file's first block.

    No built-in function can access the previous row without a shuffle or a second scan. Instead, an Arrow UDF
    receives a hash of each row's file path and flags the rows where it changes. The line text stays in the JVM.
    """

    # Nested so that it is serialized by value and executors do not need this package installed.
    def is_first_line(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_hash = pa.nulls(1, pa.int64())
        for file_hashes in batches:
            lagged_hashes = pa.concat_arrays([last_hash, file_hashes])
            last_hash = lagged_hashes[-1:]
            yield pc.and_(
                file_hashes.is_valid(),
                pc.not_equal(file_hashes, lagged_hashes[:-1]).fill_null(True),
            )

    file_hash = F.expr(
        "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path), NULL)"
    )
    lines_df = raw_df.select(
        "file_name",
        _line(),
        file_hash.alias("file"),
        _has_cr_line_endings().alias("unread"),
    )
    # Marked nondeterministic to prevent filter pushdown, which could change which row comes first.
    is_header = F.arrow_udf(is_first_line, "boolean").asNondeterministic()("file")
    data_df = lines_df.withColumn("is_header", is_header).filter(
        "NOT is_header OR unread"
    )
    return data_df.select(
        "file_name",
        F.when(F.col("is_header"), LONE_CR_NOTICE)
        .otherwise(F.col("line"))
        .alias("line"),
    )


def number_lines(positioned_df: DataFrame, group_col: str) -> DataFrame:
    """Replace the position columns with a ``line_no`` that starts at 1 for each value of ``group_col``.

    To avoid sorting lines, each number is the line's position in its block plus the line count of earlier blocks.
    """
    lines_df = stage(positioned_df)
    blocks_df = lines_df.groupBy(group_col, "path", "block").agg(
        F.count("*").alias("lines"),
        F.max("serial").alias("last_serial"),
        F.max(F.length("file_name")).alias("width"),
    )
    # Sort by name length first, because part numbers can exceed their zero-padded width.
    last_line_no = F.sum("lines").over(
        Window.partitionBy(group_col).orderBy("width", "path", "block")
    )
    offsets_df = blocks_df.select(
        "path", "block", (last_line_no - F.col("last_serial")).alias("shift")
    )
    numbered_df = lines_df.join(offsets_df, ["path", "block"]).withColumn(
        "line_no", F.col("serial") + F.col("shift")
    )
    return numbered_df.drop("path", "block", "serial", "shift")


def read_line_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read non-hidden files as ``(file_name, line_no, line)`` rows, including headers and blank lines."""
    return number_lines(scan_positioned_lines(spark, folder), "file_name").select(
        "file_name", "line_no", "line"
    )


def write_folder(
    lines: DataFrame,
    folder: str,
    header: bool = True,
    subfolders: Sequence[str] = (),
    lines_per_piece: int = LINES_PER_CHUNK,
) -> str:
    """Write ``(file_name, line_no, line)`` rows as text files and return ``folder``.

    Large files are split into chunks so they can be written in parallel. With ``header``, a chunk that does not
    start with its file's header gets a placeholder header. ``subfolders`` lists the columns to partition by.
    """
    chunk_index = F.floor((F.col("line_no") - 1) / lines_per_piece).cast("string")
    chunk_name = F.concat_ws("_", "file_name", F.lpad(chunk_index, CHUNK_DIGITS, "0"))
    keys, text = [*subfolders, "piece"], F.col("line")
    # Use CRLF for lines whose data ends with a CR, so readers strip only the line terminator.
    text = F.when(text.endswith("\r"), F.concat(text, F.lit("\r"))).otherwise(text)
    if header:
        is_chunk_start = (
            F.row_number().over(Window.partitionBy(*keys).orderBy("line_no")) == 1
        )
        text = F.when(
            is_chunk_start & (F.col("line_no") != 1),
            F.concat(F.lit(f"{CHUNK_HEADER}\n"), text),
        ).otherwise(text)
    # File creation is the bottleneck, so set the partition count to stop AQE from coalescing small partitions.
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = (
        lines.withColumn("piece", chunk_name)
        .repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys, "line_no")
    )
    df.select(*keys, text.alias("line")).write.partitionBy(*keys).text(folder)
    mark_as_chunked(lines.sparkSession, folder)
    return folder
