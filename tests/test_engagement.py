"""Test the k-core of the user-movie graph against a reference that iteratively prunes low-degree nodes."""

from __future__ import annotations

from collections import Counter

import pytest

from reeltally.analytics import engagement
from reeltally.sources.warehouse import REVIEWS_SCHEMA, Warehouse
from tests.builders import make_df, make_review
from tests.comparison import assert_rows, run_reference_sql
from tests.volume import generate_random_reviews, measure_shuffle_bytes


def expected_k_core(edges: set[tuple[int, int]], count_above: int) -> list[tuple]:
    def compute_degrees(pairs) -> Counter:
        return Counter(
            node
            for user_id, movie_id in pairs
            for node in (("user", user_id), ("movie", movie_id))
        )

    initial_degrees = degrees = compute_degrees(edges)
    while min(degrees.values(), default=count_above + 1) <= count_above:
        edges = {
            (user_id, movie_id)
            for user_id, movie_id in edges
            if min(degrees["user", user_id], degrees["movie", movie_id]) > count_above
        }
        degrees = compute_degrees(edges)
    return [(*node, initial_degrees[node], degree) for node, degree in degrees.items()]


@pytest.mark.parametrize(("warehouse", "count_above"), [("medium", 10), ("odd", 2)])
def test_k_core_matches_reference(spark, warehouses, warehouse, count_above):
    edges = set(
        run_reference_sql(
            warehouses[warehouse],
            "SELECT user_id, movie_id FROM reviews WHERE user_id IS NOT NULL",
        )
    )
    expected = expected_k_core(edges, count_above)
    assert expected
    assert_rows(
        engagement.engaged_core(
            Warehouse(spark, warehouses[warehouse]).reviews, count_above
        ),
        expected,
    )


@pytest.mark.parametrize(("length", "links_per_block"), [(2000, 500_000), (3, 10)])
def test_pruning_cascades_through_entire_chain(
    cramped, monkeypatch, length, links_per_block
):
    monkeypatch.setattr(engagement, "LINKS_PER_BLOCK", links_per_block)
    edges = {(user_id, movie_id) for user_id in (0, 1) for movie_id in (0, 1)}
    edges |= {(i, i - offset) for i in range(2, length + 2) for offset in (0, 1)}
    rows = [make_review(user_id, movie_id) for user_id, movie_id in edges] * 2 + [
        make_review(None, length + 1)
    ]
    assert_rows(
        engagement.engaged_core(make_df(cramped, REVIEWS_SCHEMA, rows), 1),
        expected_k_core(edges, 1),
    )


def test_pruning_iteration_does_not_shuffle_retained_edges(spark, monkeypatch):
    monkeypatch.setattr(engagement, "LINKS_PER_BLOCK", 1)
    core_df = generate_random_reviews(spark, 300, 100, 300).select(
        "user_id", "movie_id"
    )
    chain_df = make_df(
        core_df.sparkSession,
        "user_id bigint, movie_id bigint",
        [(-1, 0), (-1, -1), (-2, -1), (-2, -2)],
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: engagement.engaged_core(core_df.union(chain_df), 1)
        )
        < 25 * 30_000
    )
