"""Tests for stored tables and scratch space."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from reeltally.sources import filesystem, stored
from reeltally.sources.scratch import (
    SHARED_FOLDER_SETTING,
    frees_its_stages,
    release,
    get_shared_folder,
    stage,
)
from reeltally.sources.stored import SNAPSHOT, KeyedTable, LogTable, MonthlyTable, part
from tests.builders import make_df
from tests.comparison import assert_rows

SCHEMA = "id bigint, name string"


def test_appends_accumulate_until_table_is_replaced(spark, tmp_path):
    table = LogTable(spark, str(tmp_path), SCHEMA)
    assert_rows(table.read(), [])
    for _ in range(2):
        table.append(make_df(spark, SCHEMA, [(1, "a")]))
    before_replace_df = table.read()
    table.replace(make_df(spark, SCHEMA, [(2, "b")]))
    assert_rows(table.read(), [(2, "b")])
    assert_rows(before_replace_df, [(1, "a")] * 2)
    assert_rows(table.read(before=1), [(1, "a")])


def test_failed_or_interrupted_write_is_not_visible_to_readers(spark, tmp_path):
    table = LogTable(spark, str(tmp_path), SCHEMA)
    for exc_type in (RuntimeError, KeyboardInterrupt):
        with pytest.raises(exc_type), table.writing() as data_dir:
            make_df(spark, SCHEMA, [(1, "lost")]).write.parquet(part(data_dir))
            raise exc_type
    table.append(make_df(spark, SCHEMA, [(2, "kept")]))
    assert_rows(table.read(), [(2, "kept")])


def test_concurrent_write_is_detected(spark, tmp_path):
    table = LogTable(spark, str(tmp_path), SCHEMA)
    with pytest.raises(RuntimeError, match="same time"), table.writing():
        table.append(make_df(spark, SCHEMA, [(1, "first")]))
    assert_rows(table.read(), [(1, "first")])


def test_snapshots_preserve_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MERGE_COMMITS", 3)
    table, expected = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"]), {}
    batches = [
        ({1: "a", 2: "b"}, []),
        ({2: None}, [1]),
        ({3: "c"}, [9]),
        ({1: "again"}, [3]),
        ({}, [2]),
    ]
    for upserts, deleted_keys in batches:
        table.upsert(
            make_df(spark, SCHEMA, list(upserts.items())),
            make_df(spark, "id bigint", list(zip(deleted_keys))),
        )
        expected = {
            key: name
            for key, name in (expected | upserts).items()
            if key not in deleted_keys
        }
        assert_rows(table.read(), expected.items())
    assert [
        commit.version for commit in table.commits() if commit.kind == SNAPSHOT
    ] == [2, 4]
    assert len(table.superseded()) == 6
    assert not any(
        data_dir in file
        for data_dir in table.superseded()
        for file in table.read().inputFiles()
    )
    assert all(Path(data_dir).exists() for data_dir in table.superseded())


def test_small_upserts_are_compacted_without_rewriting_large_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MERGE_COMMITS", 3)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.replace(spark.range(20_000).selectExpr("id", "md5(string(id)) AS name"))
    for key in range(7):
        table.upsert(
            make_df(spark, SCHEMA, [(key, "new")]),
            make_df(spark, "id bigint", [(key + 1,)]),
        )
    assert [commit.kind for commit in table.commits()].count(SNAPSHOT) == 1
    assert len(table.commits()) - len(table.superseded()) <= 3
    assert_rows(table.read().filter("id <= 7"), [(key, "new") for key in range(7)])
    assert table.read().count() == 19_999


def test_last_version_does_not_list_full_commit_history(spark, tmp_path, monkeypatch):
    for version in range(1, 5001):
        (tmp_path / f"_commits/{version}").mkdir(parents=True)
        (tmp_path / f"_commits/{version}/0-0-{version:012d}-snapshot-x").touch()
    list_names_spy = Mock(wraps=filesystem.list_names)
    monkeypatch.setattr(filesystem, "list_names", list_names_spy)
    assert LogTable(spark, str(tmp_path), SCHEMA).last_version() == 5000
    assert list_names_spy.call_count < 30


def test_period_partitions_are_pruned_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MERGE_COMMITS", 2)
    table = LogTable(spark, str(tmp_path), SCHEMA, F.col("id") % 3)
    for name in "ab":
        table.append(make_df(spark, SCHEMA, [(key, name) for key in range(3)]))
    assert_rows(table.read(periods={1, 9}), [(1, "a"), (1, "b")])
    assert all("period=1" in file for file in table.read(periods={1}).inputFiles())
    assert_rows(table.appended(1), [(key, "b") for key in range(3)])


def test_month_partitions_are_overwritten_and_read_independently(spark, tmp_path):
    schema, (may, june) = "day date, id bigint", (date(2024, 5, 1), date(2024, 6, 1))
    table = MonthlyTable(spark, str(tmp_path), schema, "day")
    table.replace_months(make_df(spark, schema, [(may, 1), (may, 2), (june, 3)]))
    table.replace_month(may, make_df(spark, schema, [(may, 4), (june, 5)]))
    assert_rows(table.read(), [(may, 4), (june, 3)])
    assert all("2024-06-01" in file for file in table.read_month(june).inputFiles())
    table.replace_month(june, make_df(spark, schema, []))
    assert_rows(table.read(), [(may, 4)])


def test_staged_data_is_written_to_shared_folder(spark):
    assert all(
        urlparse(get_shared_folder(spark)).path in file
        for file in stage(spark.range(3)).inputFiles()
    )


def test_cleanup_deletes_staged_files_but_preserves_result_and_inputs(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    staged_files = []

    @frees_its_stages
    def duplicate_rows():
        staged_df = stage(input_df)
        staged_files.extend(staged_df.inputFiles())
        return staged_df.union(staged_df)

    assert duplicate_rows().count() == 6
    release(input_df)
    assert input_df.count() == 3
    assert staged_files and not any(
        Path(urlparse(file).path).exists() for file in staged_files
    )


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=Mock()
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_checkpoint_dir_is_set_from_session_config():
    session = make_stub_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///scratch"})
    assert get_shared_folder(session) == "hdfs:///scratch"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_shared_folder_setting_is_optional_in_local_mode(spark):
    session = make_stub_session("local[8]", {})
    session._jvm, session._jsparkSession = spark._jvm, spark._jsparkSession
    assert Path(get_shared_folder(session)).is_dir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_setting_is_required_on_cluster(master):
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_stub_session(master, {}))
