"""Tests that the set overlap search is exact on every code path and keeps shuffle size low."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from math import inf, nan
from statistics import correlation

import pytest
from pyspark.sql import functions as F

from reeltally.analytics import audiences
from reeltally.analytics.estimates import approx_audience_overlap
from reeltally.models.recommend import recommend_movies
from reeltally.operators import meetings, overlap
from tests.builders import make_df
from tests.comparison import assert_rows, collect_rows
from tests.test_operators import MEMBERSHIPS_SCHEMA, generate_skewed_sets
from tests.volume import generate_random_reviews, measure_shuffle_bytes

USERS, EACH = 500, 80
NUM_COOCCURRENCES = USERS * EACH * (EACH - 1) // 2


@pytest.fixture
def by_chance(spark):
    """Return reviews with about 1.5 million purely random movie co-occurrences."""
    return generate_random_reviews(spark, USERS, EACH, 1000)


@pytest.mark.parametrize(
    "most_sets", [100, 44, 25], ids=["ordinary", "prolific", "crowded"]
)
def test_pairs_are_exact_across_blocks_large_sets_and_high_degree_members(
    spark, monkeypatch, most_sets
):
    monkeypatch.setattr(overlap, "TILE_SIZE", most_sets)
    monkeypatch.setattr(overlap, "ORDINARY_TILES", 1)
    monkeypatch.setattr(meetings, "MEETINGS_PER_BLOCK", 1000)
    monkeypatch.setattr(meetings, "LARGE_SET", 15)
    ids = [-(2**63), 2**63 - 1, *range(-20, 23)]
    sets = {ids[item]: members for item, members in generate_skewed_sets(4).items()}
    rows = [
        (item, member, item % 1000 + member / 7)
        for item in sets
        for member in sets[item]
    ]
    memberships = make_df(spark, f"{MEMBERSHIPS_SCHEMA}, value double", rows)
    expected = {
        (a, b): sorted(shared)
        for a, b in combinations(sorted(sets), 2)
        if len(shared := sets[a] & sets[b]) >= 5
    }

    pair_counts = collect_rows(
        overlap.overlapping_sets(memberships, overlap.Threshold(5))
    )
    assert_rows(
        [(*sorted(row[:2]), row[-1]) for row in pair_counts],
        [(*pair, len(shared)) for pair, shared in expected.items()],
    )
    members_by_pair = defaultdict(list)
    for a, b, member, *values in collect_rows(overlap.shared_members(memberships, 5)):
        assert values == [a % 1000 + member / 7, b % 1000 + member / 7]
        members_by_pair[a, b].append(member)
    assert {
        tuple(sorted(pair)): sorted(shared)
        for pair, shared in members_by_pair.items()
        if len(shared) >= 5
    } == expected


def test_each_member_shard_runs_in_a_separate_task(spark, monkeypatch, capsys):
    monkeypatch.setattr(meetings, "MEMBERSHIPS_PER_SHARD", 10)
    memberships = make_df(
        spark,
        MEMBERSHIPS_SCHEMA,
        [(item, member) for item in (1, 2) for member in range(20)],
    )
    result = meetings.find_frequent_cooccurrences(
        memberships,
        make_df(spark, "item bigint, size bigint", [(1, 20), (2, 20)]),
        20,
        11,
        0,
        0,
    )
    result.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2
    assert "hashpartitioning(shard" not in plan
    assert_rows(result, [(1, 2, 20)])


def test_similar_movies_avoids_shuffling_random_cooccurrences(spark, by_chance):
    assert (
        measure_shuffle_bytes(
            spark, lambda: audiences.similar_movies_by_rating(by_chance)
        )
        < 2 * NUM_COOCCURRENCES
    )


def test_similar_movies_shuffle_size_does_not_grow_with_sparse_ids(spark, monkeypatch):
    monkeypatch.setattr(meetings, "MEETINGS_PER_BLOCK", 100_000)
    monkeypatch.setattr(meetings, "BLOCKS_PER_SHARD", 100)
    sparse_id_reviews = generate_random_reviews(spark, 60, 600, 3000).withColumn(
        "movie_id", F.xxhash64("movie_id")
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: audiences.similar_movies_by_rating(sparse_id_reviews)
        )
        < 200 * 60 * 600
    )


def test_similar_movies_preserves_ids_and_ratings_on_edge_case_rows(cramped):
    """Every movie is split into parts here. Movie 5 has enough reviews but too few distinct raters; 6 has too few of both."""
    min_id = -(2**63)
    max_id = 2**63 - 1
    ratings = [user % 5 + 1.0 for user in range(11)]
    rows = [
        (user, movie, rating)
        for movie in (min_id, 0, max_id, None)
        for user, rating in enumerate(ratings)
    ]
    rows += [(user, min_id, 1.0 + user % 2) for user in range(11)]
    rows += [(user, movie, ratings[user]) for movie in (5, 5, 6) for user in range(10)]
    rows += [
        (None, 0, 1.0),
        (None, min_id, 5.0),
        (1, 0, nan),
        (2, 0, inf),
        (10, 5, None),
    ]
    reviews = make_df(cramped, "user_id bigint, movie_id bigint, rating double", rows)
    expected_corr = correlation(
        ratings, [(rating + 1.0 + user % 2) / 2 for user, rating in enumerate(ratings)]
    )
    result = audiences.similar_movies_by_rating(reviews)
    assert_rows(
        result,
        [
            (min_id, 0, 11, expected_corr),
            (min_id, max_id, 11, expected_corr),
            (0, max_id, 11, 1.0),
        ],
    )


def test_also_reviewed_avoids_shuffling_random_cooccurrences(spark, by_chance):
    assert (
        measure_shuffle_bytes(spark, lambda: audiences.also_reviewed(by_chance))
        < NUM_COOCCURRENCES
    )


def test_recommend_movies_avoids_shuffling_random_cooccurrences(spark):
    reviews = generate_random_reviews(spark, USERS, EACH, 2000)
    assert (
        measure_shuffle_bytes(spark, lambda: recommend_movies(reviews))
        < 3 * NUM_COOCCURRENCES
    )


def test_audience_clusters_avoids_shuffling_random_cooccurrences(spark, by_chance):
    assert (
        measure_shuffle_bytes(spark, lambda: audiences.audience_clusters(by_chance))
        < NUM_COOCCURRENCES
    )


def test_approx_overlap_avoids_shuffling_random_cooccurrences(spark, by_chance):
    assert (
        measure_shuffle_bytes(spark, lambda: approx_audience_overlap(by_chance))
        < 2 * NUM_COOCCURRENCES
    )


def test_also_reviewed_shuffle_size_does_not_grow_with_sparse_ids(spark):
    reviews = generate_random_reviews(spark, 60, 600, 3000)
    sparse_id_reviews = reviews.withColumn("movie_id", F.xxhash64("movie_id"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(meetings, "MEETINGS_PER_BLOCK", 100_000)
        patch.setattr(meetings, "BLOCKS_PER_SHARD", 100)
        assert (
            measure_shuffle_bytes(
                spark, lambda: audiences.also_reviewed(sparse_id_reviews)
            )
            < 100 * 60 * 600
        )


def test_audience_pairs_are_pruned_by_size_ratio(spark):
    """Each set is a subset of the next, and the first is exactly one fifth the size of the second."""
    sizes = {1: 11, 2: 55, 3: 56, 4: 281}
    memberships = make_df(
        spark,
        MEMBERSHIPS_SCHEMA,
        [(item, member) for item, size in sizes.items() for member in range(size)],
    )
    result = meetings.find_frequent_cooccurrences(
        memberships,
        make_df(spark, "item bigint, size bigint", [*sizes.items()]),
        199,
        11,
        20,
        0,
    )
    assert_rows(result, [(1, 2, 11), (2, 3, 55)])
    reviews = memberships.select(
        (-F.col("item")).alias("movie_id"), F.col("member").alias("user_id")
    )
    assert_rows(
        audiences.audience_clusters(reviews),
        [(-1, -3, 3, 1), (-2, -3, 3, 2), (-3, -3, 3, 1)],
    )


def test_sketches_of_movies_without_candidates_are_not_reshuffled(spark):
    reviews = generate_random_reviews(spark, 100_000, 1, 500)
    assert (
        measure_shuffle_bytes(spark, lambda: approx_audience_overlap(reviews))
        < 65 * 100_000
    )
