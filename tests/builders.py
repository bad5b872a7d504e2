"""Test data builders. All titles, users and corrupted lines in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from reeltally.operators.skew import BROADCAST_KEYS_SETTING, HOT_KEY_ROWS_SETTING
from reeltally.sources import filesystem
from reeltally.sources.warehouse import (
    ARCHIVE_SCHEMA,
    LINES_SCHEMA,
    MOVIES_SCHEMA,
    REVIEWS_SCHEMA,
)

MOVIE_HEADER = "movie_id,title,genres"
REVIEW_HEADER = "user_id,movie_id,rating,rated_at"

# Expected output of the two report jobs for the data from ``write_dataset``.
COUNT_REPORT = (
    "6\tTwin\n6\tTwin\n10\tBeta\n11\tAlpha\n11\tGamma\n11\tDelta\n12\tHarbor, The\n"
)
RATING_REPORT = "Delta\t4.0909090909090910\t11\nAlpha\t4.5000000000000000\t11\nHarbor, The\t4.5000000000000000\t12\n"

SCHEMAS = {
    "movies": MOVIES_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "archived_totals": ARCHIVE_SCHEMA,
    "movie_lines": LINES_SCHEMA,
    "review_lines": LINES_SCHEMA,
    "count_report_lines": LINES_SCHEMA,
    "rating_report_lines": LINES_SCHEMA,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_low_threshold_session(spark: SparkSession) -> SparkSession:
    """Create a session where tiny inputs trigger the large-data code paths, in a time zone with DST."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "12")
    session.conf.set(BROADCAST_KEYS_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@contextmanager
def failing_commit(
    table_path: str, after: int = 0, committed: bool = False
) -> Iterator[None]:
    """Inject a failure after ``after`` successful commits and assert that the block raises it.

    The failure occurs just before the next commit, or just after it if ``committed`` is true.
    """
    original_make_marker = filesystem.make_marker
    commit_counter = count()

    def failing_make_marker(spark: SparkSession, path: str) -> None:
        if path.startswith(f"{table_path}/") and next(commit_counter) >= after:
            if committed:
                original_make_marker(spark, path)
            raise OSError("made-up outage")
        original_make_marker(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(filesystem, "make_marker", failing_make_marker)
        yield


def make_arrow_table(schema: str, rows: Sequence[Sequence]) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def make_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_review(
    user_id: int | None,
    movie_id: int,
    rating: float | None = 4.0,
    at: str | None = "2024-03-01 12:00",
    loaded: str = "2024-03-02",
) -> tuple:
    return (
        user_id,
        movie_id,
        rating,
        at and datetime.fromisoformat(at),
        date.fromisoformat(loaded),
    )


def make_line_rows(files: Mapping[str, Sequence[str]]) -> list[tuple]:
    return [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


def write_files(
    directory: Path, files: Mapping[str, Sequence[str]], ending: str = "\n"
) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_bytes(
            "".join(line + ending for line in lines).encode()
        )
    return str(directory)


def read_report_text(report_dir: Path) -> str:
    return "".join(
        path.read_bytes().decode() for path in sorted(report_dir.glob("part-*"))
    )


def write_warehouse(
    warehouse_dir: Path, tables: Mapping[str, Sequence[Sequence]]
) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            warehouse_dir / f"{name}.parquet",
        )
    return str(warehouse_dir)


def write_dataset(
    base: Path, more_movies: Sequence[str] = (), more_reviews: Sequence[str] = ()
) -> str:
    """Write movie and review CSV files under ``base``.

    Covers movies exactly at and just above both thresholds, a duplicate title,
    and a movie whose average rating spans two files.
    """
    movies = {
        1: ("Alpha", [4.5] * 11),
        2: ("Beta", [5.0] * 10),
        3: ("Gamma", [4.0] * 11),
        4: ("Delta", [4.0] * 10),
        5: ("Unseen", []),
        6: ("Twin", [5.0] * 6),
        7: ("Twin", [5.0] * 6),
        8: ('"Harbor, The"', [4.5] * 12),
    }
    movie_lines = [
        f"{movie_id},{title},Drama" for movie_id, (title, _) in movies.items()
    ]
    review_lines = [
        f"1,{movie_id},{rating},0"
        for movie_id, (_, ratings) in movies.items()
        for rating in ratings
    ]
    write_files(
        base / "movies", {"all.csv": [MOVIE_HEADER, *movie_lines, *more_movies]}
    )
    write_files(
        base / "reviews",
        {
            "first.csv": [REVIEW_HEADER, *review_lines],
            "second.csv": [REVIEW_HEADER, "1,4,5.0,0", *more_reviews],
        },
    )
    return str(base)
