"""Regression tests for the physical plan properties that queries need to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from reeltally.analytics import history, rankings, reviewers
from reeltally.operators.parsing import review_ratings
from reeltally.operators.skew import BROADCAST_KEYS_SETTING, with_group_aggregates
from reeltally.operators.totals import rating_totals, review_counts
from reeltally.sources.text import scan_lines
from reeltally.sources.warehouse import Warehouse
from tests.builders import write_dataset


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def tables(cramped, warehouses) -> Warehouse:
    return Warehouse(cramped, warehouses["odd"])


def test_review_counts_prune_columns_and_join_without_extra_shuffle(tables, plan_of):
    plan = plan_of(
        rankings.reviewed_movies(review_counts(tables.reviews), tables.movies)
    )
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<movie_id:bigint>",
        "struct<movie_id:bigint,title:string>",
    ]
    assert re.search(r"Join.*LeftOuter.*partial_count.*FileScan", plan, re.DOTALL)
    assert plan.count("Exchange") == 2


def test_threshold_filters_run_before_catalog_join(tables, plan_of):
    plan = plan_of(rankings.top_rated(rating_totals(tables.reviews), tables.movies))
    assert plan.index("Join") < plan.index("> 4.0") < plan.index("partial_sum")


def test_lines_are_split_once_and_parsed_in_the_jvm(spark, tmp_path, plan_of):
    plan = plan_of(
        rating_totals(
            review_ratings(scan_lines(spark, f"{write_dataset(tmp_path)}/reviews"))
        )
    )
    assert plan.count("split(") == 1
    assert re.search(r"ArrowEvalPython \[opens_file\(.*xxhash64\(.*file_path", plan)
    assert plan.count("Python") == plan.count("FileScan") == plan.count("Exchange") == 1
    assert "UrlCodec" not in plan


def test_top_n_limit_is_applied_before_shuffle(tables, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(rankings.top_rated_per_genre(tables.movies, tables.reviews)),
    )


@pytest.mark.parametrize(
    "analysis",
    [
        history.review_bursts,
        history.top_rated_history,
        history.rating_before_review,
        reviewers.reviewer_cohorts,
    ],
)
def test_windows_do_not_run_in_a_single_partition(tables, plan_of, analysis):
    assert "SinglePartition" not in plan_of(analysis(tables.reviews))


@pytest.mark.parametrize(("keys", "broadcast"), [(100, True), (101, False)])
def test_group_aggregates_are_broadcast_only_within_key_limit(
    cramped, plan_of, keys, broadcast
):
    cramped.conf.set(BROADCAST_KEYS_SETTING, "100")
    plan = plan_of(with_group_aggregates(cramped.range(keys), ["id"], F.count("*")))
    assert ("Broadcast" in plan) == broadcast
