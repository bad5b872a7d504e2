"""Parquet tables with atomic writes, backed by a commit log.

Each write goes to a new directory and is committed by creating a marker under the next number in ``_commits``.
An interrupted write leaves no marker and is never read. Files are never renamed, overwritten or deleted, so commits
are atomic on object stores too and concurrent readers are unaffected. Only one writer at a time is supported.

Reads do not scan the full log: the latest commit is found by binary search, and each commit references its base.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltally.sources import filesystem

CHANGES = "changes"
SNAPSHOT = "snapshot"

# Compact a commit with all later ones once they reach this fraction of its size and the group has this many commits.
COMPACTION_RATIO = 0.5
MERGE_COMMITS = 8


def part(folder: str, name: str = "rows") -> str:
    """Return the path of a commit's rows or attachment. A single ``partitionBy("part")`` can write several parts."""
    return f"{folder}/part={name}"


def collect_periods(rows: DataFrame, period: Column) -> set[int]:
    """Collect the distinct periods in ``rows``. Periods are date ranges, so the result size is bounded."""
    return {period_id for (period_id,) in rows.select(period).distinct().collect()}


@dataclass(frozen=True)
class Commit:
    """A committed write: either a full ``SNAPSHOT`` of the table or ``CHANGES`` relative to commit ``base``."""

    number: int
    base: int
    size: int
    version: int
    kind: str
    folder: str


class StoredTable:
    """A versioned table that supports atomic overwrites. ``schema`` is a DDL string.

    ``period`` is an optional integer column expression used to partition writes and prune reads.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, period: Column | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.period = period
        self.columns = StructType.fromDDL(schema).names
        self._known_commits = 0

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return list(self._backwards())[::-1]

    def last_version(self) -> int:
        """Return the version of the latest commit, or -1 if there are no commits."""
        return next((commit.version for commit in self._backwards()), -1)

    def is_new(self) -> bool:
        """Return whether the table has no commits."""
        return not self._commit_count()

    @contextmanager
    def writing(
        self, kind: str = CHANGES, version: int | None = None, base: int | None = None
    ) -> Iterator[str]:
        """Yield a directory to write each ``part`` into, then commit all parts atomically on exit."""
        last_commit_number = self._commit_count()
        prefix = (
            f"{self.last_version() + 1 if version is None else version:012d}-{kind}"
        )
        with filesystem.draft_folder(self.spark, self.path, prefix) as folder:
            yield folder
            if self._commit_count() != last_commit_number:
                raise RuntimeError(f"another job wrote to {self.path} at the same time")
        if base is None:
            base = 0 if kind == SNAPSHOT else last_commit_number
        marker_name = (
            f"{base}-{filesystem.size(self.spark, folder)}-{folder.rpartition('/')[2]}"
        )
        filesystem.make_marker(
            self.spark, f"{self.path}/_commits/{last_commit_number + 1}/{marker_name}"
        )

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        attach: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Atomically overwrite the table with ``rows`` and write the attachments in ``attach``."""
        self._commit_rows(rows.select(*self.columns), SNAPSHOT, version, attach)

    def read(
        self, before: int | None = None, periods: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current table, or its state before version ``before``. Pass ``periods`` to prune partitions."""
        return self._combine(self._current(before), periods)

    def attachments(self, name: str, schema: str) -> DataFrame:
        """Read the attachment ``name`` across all commits."""
        folders = (part(commit.folder, name) for commit in self._backwards())
        return self._scan(
            [folder for folder in folders if filesystem.exists(self.spark, folder)],
            schema,
        )

    def superseded(self) -> list[str]:
        """List directories the current version no longer needs. Cleanup is left to the owner's retention policy."""
        active_commits = self._current(None)
        return [
            part(commit.folder)
            for commit in self.commits()
            if commit not in active_commits
        ]

    def _combine(
        self, commits: Sequence[Commit], periods: Collection[int] | None = None
    ) -> DataFrame:
        """Reconstruct the table state from ``commits``."""
        return self._scan(self._folders(commits, periods), self.schema)

    def _as_changes(self, commits: Sequence[Commit]) -> DataFrame:
        """Merge ``commits``, which must all be ``CHANGES``, into one equivalent change set."""
        return self._combine(commits)

    def _commit_rows(
        self,
        rows: DataFrame,
        kind: str,
        version: int | None,
        attach: Mapping[str, DataFrame] | None = None,
        base: int | None = None,
        in_order: bool = False,
    ) -> None:
        writer = rows.write
        if self.period is not None:
            output_df = rows.withColumn("period", self.period)
            writer = (
                output_df if in_order else output_df.hint("rebalance", "period")
            ).write.partitionBy("period")
        with self.writing(kind, version, base) as folder:
            writer.parquet(part(folder))
            for name, attachment_df in (attach or {}).items():
                attachment_df.write.parquet(part(folder, name))

    def _merge_small_commits(self) -> None:
        """Compact small commits to keep both read and write amplification logarithmic."""
        candidates = self._current(None)
        while (
            candidates
            and sum(commit.size for commit in candidates[1:])
            < COMPACTION_RATIO * candidates[0].size
        ):
            del candidates[0]
        if len(candidates) < MERGE_COMMITS:
            return
        if candidates[0].base:
            self._commit_rows(
                self._as_changes(candidates),
                CHANGES,
                candidates[-1].version,
                base=candidates[0].base,
            )
        else:
            self.replace(self._combine(candidates), candidates[-1].version)

    def _commit(self, number: int) -> Commit | None:
        markers = filesystem.list_names(self.spark, f"{self.path}/_commits/{number}")
        if not markers:
            return None
        base, size, folder = markers[0].split("-", 2)
        version, kind, _ = folder.split("-")
        return Commit(
            number, int(base), int(size), int(version), kind, f"{self.path}/{folder}"
        )

    def _commit_count(self) -> int:
        step = 1
        while self._commit(self._known_commits + step):
            self._known_commits, step = self._known_commits + step, 2 * step
        while step := step // 2:
            if self._commit(self._known_commits + step):
                self._known_commits += step
        return self._known_commits

    def _backwards(self) -> Iterator[Commit]:
        return map(self._commit, range(self._commit_count(), 0, -1))

    def _current(self, before: int | None) -> list[Commit]:
        """Return the commits needed to reconstruct the table, oldest first."""
        latest = next(
            (
                commit
                for commit in self._backwards()
                if before is None or commit.version < before
            ),
            None,
        )
        commits = [latest] if latest else []
        while commits and commits[0].base:
            commits.insert(0, self._commit(commits[0].base))
        return commits

    def _folders(
        self, commits: Iterable[Commit], periods: Collection[int] | None
    ) -> list[str]:
        paths = [part(commit.folder) for commit in commits]
        if periods is None:
            return paths
        partitions = {f"period={period}" for period in periods}
        return [
            f"{p}/{name}"
            for p in paths
            for name in filesystem.list_names(self.spark, p)
            if name in partitions
        ]

    def _scan(self, folders: Sequence[str], schema: str) -> DataFrame:
        if folders:
            return self.spark.read.schema(schema).parquet(
                *folders, recursiveFileLookup=True
            )
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(schema)
        ]
        return self.spark.range(0).select(*null_cols).limit(0)


class LogTable(StoredTable):
    """A table that supports atomic appends."""

    def append(
        self,
        rows: DataFrame,
        version: int | None = None,
        attach: Mapping[str, DataFrame] | None = None,
        in_order: bool = False,
    ) -> None:
        """Atomically append ``rows`` and write the attachments in ``attach``.

        Set ``in_order`` if ``rows`` is already range-partitioned by time, to skip the shuffle by period.
        """
        self._commit_rows(
            rows.select(*self.columns), CHANGES, version, attach, in_order=in_order
        )
        self._merge_small_commits()

    def appended(self, version: int) -> DataFrame:
        """Return the rows appended in ``version``."""
        recent_commits = list(
            takewhile(lambda commit: commit.version >= version, self._backwards())
        )
        return self._combine(
            [commit for commit in recent_commits[-1:] if commit.version == version]
        )


class KeyedTable(StoredTable):
    """A merge-on-read table with ``keys`` as its non-null primary key.

    An upsert writes only the changed rows, which are merged with the last snapshot at read time. Reads filtered
    by period must include every partition that a key may have moved to.

    With ``precedence``, a row replaces another only if it compares greater or equal on those columns, with nulls
    lowest. This lets writers upsert without reading the table first, but deletes are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        period: Column | None = None,
        precedence: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, period)
        self.keys = list(keys)
        self.precedence = list(precedence)

    def upsert(
        self,
        rows: DataFrame,
        delete: DataFrame | None = None,
        version: int | None = None,
        attach: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Atomically upsert ``rows``, remove the keys in ``delete`` and write the attachments in ``attach``.

        Keys must be unique across ``rows`` and ``delete``. ``delete`` must also include the period's source columns.
        """
        if self.precedence and delete is not None:
            raise ValueError("keys cannot be deleted from a table with a precedence")
        version = self.last_version() + 1 if version is None else version
        changes_df = rows.select(*self.columns, F.lit(False).alias("_deleted"))
        if delete is not None:
            tombstone_cols = [name for name in self.columns if name in delete.columns]
            changes_df = changes_df.unionByName(
                delete.select(*tombstone_cols, F.lit(True).alias("_deleted")), True
            )
        self._commit_rows(
            changes_df.withColumn("_version", F.lit(version).cast("bigint")),
            CHANGES,
            version,
            attach,
        )
        self._merge_small_commits()

    def _combine(
        self, commits: Sequence[Commit], periods: Collection[int] | None = None
    ) -> DataFrame:
        snapshot_df = super()._combine(
            [commit for commit in commits if commit.kind == SNAPSHOT], periods
        )
        if all(commit.kind == SNAPSHOT for commit in commits):
            return snapshot_df
        changes_df = self._changes(commits, periods)
        if self.precedence:
            return self._latest(changes_df.unionByName(snapshot_df, True)).select(
                *self.columns
            )
        unchanged_df = snapshot_df.join(changes_df, self.keys, "left_anti")
        return (
            self._latest(changes_df)
            .filter(~F.col("_deleted"))
            .select(*self.columns)
            .unionByName(unchanged_df)
        )

    def _as_changes(self, commits: Sequence[Commit]) -> DataFrame:
        return self._latest(self._changes(commits, None))

    def _changes(
        self, commits: Sequence[Commit], periods: Collection[int] | None
    ) -> DataFrame:
        folders = self._folders(
            (commit for commit in commits if commit.kind == CHANGES), periods
        )
        return self._scan(folders, f"{self.schema}, _deleted boolean, _version bigint")

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        sort_cols = [F.desc(name) for name in (*self.precedence, "_version")]
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*sort_cols)
        )
        return (
            changes_df.withColumn("_age", row_number)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )


class MonthlyTable(StoredTable):
    """A table partitioned by the date column ``month_column``, with support for partition overwrites."""

    def __init__(self, spark: SparkSession, path: str, schema: str, month_column: str):
        super().__init__(spark, path, schema)
        self.month_column = month_column

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        attach: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Overwrite the table with ``rows``. Attachments are not supported."""
        if attach:
            raise ValueError("a monthly table takes no attachments")
        self._write_months(rows, SNAPSHOT, version)

    def replace_months(self, rows: DataFrame) -> None:
        """Overwrite only the month partitions present in ``rows``."""
        self._write_months(rows, CHANGES, None)

    def replace_month(self, month: date, rows: DataFrame) -> None:
        """Overwrite the ``month`` partition with the matching ``rows``, clearing it if none match."""
        self._write_months(
            rows.filter(F.col(self.month_column) == month), CHANGES, None, [month]
        )

    def read_month(self, month: date) -> DataFrame:
        """Read one month without scanning any other partition."""
        folder = self._month_folders(self._current(None)).get(f"month={month}")
        return self._scan([folder] if folder else [], self.schema)

    def _write_months(
        self,
        rows: DataFrame,
        kind: str,
        version: int | None,
        required_months: Iterable[date] = (),
    ) -> None:
        with self.writing(kind, version) as folder:
            output_df = rows.select(
                *self.columns, F.col(self.month_column).alias("month")
            )
            output_df.hint("rebalance", "month").write.partitionBy("month").parquet(
                part(folder)
            )
            for month in required_months:
                filesystem.make_folder(self.spark, f"{part(folder)}/month={month}")

    def _combine(
        self, commits: Sequence[Commit], periods: Collection[int] | None = None
    ) -> DataFrame:
        return self._scan(list(self._month_folders(commits).values()), self.schema)

    def _month_folders(self, commits: Sequence[Commit]) -> dict[str, str]:
        return {
            name: f"{part(commit.folder)}/{name}"
            for commit in commits
            for name in filesystem.list_names(self.spark, part(commit.folder))
            if name.startswith("month=")
        }
