"""Scratch storage under ``spark.checkpoint.dir`` for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reeltally.session import is_local
from reeltally.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each DataFrame returned by ``stage`` to its backing directory.
_STAGED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# DataFrames staged so far in the innermost ``frees_its_stages`` scope.
_SCOPED_TABLES: ContextVar[list[DataFrame]] = ContextVar("staged tables")

_Arguments = ParamSpec("_Arguments")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = filesystem.create_session_folder(
            spark, tempfile.gettempdir(), "reeltally"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    return filesystem.create_session_folder(
        spark, get_shared_folder(spark), f"reeltally-{purpose}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, preserving partitioning and order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame, read_schema: StructType | None = None, **options: str
) -> DataFrame:
    """Materialize ``rows`` as Parquet and return a DataFrame backed by those files.

    Prefer this to a checkpoint for large results that are read repeatedly: it enables column pruning, and
    joins are planned from the size on disk instead of an estimate. Upstream shuffle files are cleaned up
    immediately. ``read_schema`` overrides the schema on read and must have the same Parquet layout.
    ``options`` are passed to the writer.
    """
    spark = rows.sparkSession
    staging_dir = create_scratch_folder(spark, "stage")
    with session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        # Dictionary encoding is slow for IDs and can make a large table look small enough to broadcast.
        rows.write.option("parquet.enable.dictionary", "false").options(
            **options
        ).parquet(f"{staging_dir}/rows")
    staged_df = spark.read.schema(read_schema or rows.schema).parquet(
        f"{staging_dir}/rows"
    )
    _STAGED[staged_df] = staging_dir
    _SCOPED_TABLES.get([]).append(staged_df)
    return staged_df


def stage_compact(rows: DataFrame) -> DataFrame:
    """Stage a large table of IDs using delta encoding, which shrinks sorted data to a third of its size."""
    return stage(rows, **{"parquet.writer.version": "v2", "compression": "zstd"})


def release(*dfs: DataFrame) -> None:
    """Delete the files backing staged DataFrames, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if staging_dir := _STAGED.pop(df, None):
            filesystem.remove_session_folder(df.sparkSession, staging_dir)


def frees_its_stages(
    compute: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate ``compute`` to stage its result and then release its intermediate staged DataFrames."""

    @wraps(compute)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        intermediates: list[DataFrame] = []
        token = _SCOPED_TABLES.set(intermediates)
        try:
            rows = compute(*args, **kwargs)
        finally:
            _SCOPED_TABLES.reset(token)
        result = stage(rows)
        release(*intermediates)
        return result

    return wrapper


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of the ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` within the ``with`` block. Lineage is retained, so lost partitions are recomputed.

    Intended for streaming jobs, where files written for every micro-batch would accumulate.
    """
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()
