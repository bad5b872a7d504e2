"""File and directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_SESSION_FOLDERS: set[str] = set()


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def split(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split ``path`` into its fully qualified parent directory and base name."""
    fs, hadoop_path = _resolve(spark, path)
    qualified_path = fs.makeQualified(hadoop_path)
    return qualified_path.getParent().toString(), qualified_path.getName()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, in the format Spark reports for input files."""
    fs, hadoop_path = _resolve(spark, path)
    return (
        _resolve(spark, fs.makeQualified(hadoop_path).toString())[1].toUri().toString()
    )


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, which must not exist."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def unique_name(prefix: str) -> str:
    """Append a random UUID to ``prefix`` to avoid name collisions across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


@contextmanager
def draft_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a staging directory under ``parent`` and delete it if the ``with`` block raises."""
    folder = f"{parent}/{unique_name(prefix)}"
    make_folder(spark, folder)
    try:
        yield folder
    except Exception:
        fs, hadoop_path = _resolve(spark, folder)
        fs.delete(hadoop_path, True)
        raise


def create_session_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary directory under ``parent`` that is deleted when the application exits."""
    folder = f"{parent}/{unique_name(prefix)}"
    make_folder(spark, folder)
    fs, hadoop_path = _resolve(spark, folder)
    fs.deleteOnExit(hadoop_path)
    _SESSION_FOLDERS.add(folder)
    return folder


def remove_session_folder(spark: SparkSession, folder: str) -> None:
    """Delete a directory created by ``create_session_folder`` in this run. Other paths raise ``KeyError``."""
    _SESSION_FOLDERS.remove(folder)
    fs, hadoop_path = _resolve(spark, folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
