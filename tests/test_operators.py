"""Tests that compare DataFrame operators with plain Python equivalents on multi-partition inputs."""

from __future__ import annotations

import random
from itertools import combinations
from math import nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltally.operators import components, overlap, totals
from reeltally.operators.ordering import sort_by_count, sort_by_rating, with_row_numbers
from reeltally.operators.overlap import Threshold
from reeltally.operators.running import with_prior_sums
from reeltally.operators.skew import HotKeys
from reeltally.sources.warehouse import Warehouse
from tests.builders import make_df
from tests.comparison import assert_rows, collect_rows

MEMBERSHIPS_SCHEMA = "item bigint, member bigint"


@pytest.mark.parametrize("summarize", [totals.review_counts, totals.rating_totals])
def test_merged_batch_totals_match_full_aggregation(spark, warehouses, summarize):
    reviews = Warehouse(spark, warehouses["odd"]).reviews
    batches = [
        summarize(reviews.filter(F.quarter("loaded_on") == quarter))
        for quarter in (1, 2, 3, 4)
    ]
    merged = totals.merge_totals(totals.merge_totals(*batches[:3]), batches[3])
    assert_rows(merged, collect_rows(summarize(reviews)))


def test_thresholds_are_exclusive_and_reject_null_and_nan_means(spark):
    rows = [(1, 4.0, 11), (2, 5.0, 10), (3, 4.000001, 11), (4, nan, 11), (5, None, 11)]
    stats = make_df(
        spark, "movie_id bigint, avg_rating double, review_count bigint", rows
    )
    assert_rows(totals.filter_top_rated(stats), [rows[2]])
    assert_rows(totals.filter_top_rated(stats, count_above=9, avg_above=3.5), rows[:3])


def test_row_numbers_are_consecutive_across_partitions(cramped):
    cramped.conf.set("spark.sql.shuffle.partitions", "7")
    rows = [(movie, 1 if movie % 3 else movie % 50) for movie in range(-200, 300)]
    ranked = with_row_numbers(
        sort_by_count(make_df(cramped, "movie_id bigint, review_count bigint", rows))
    )
    assert ranked.select(F.spark_partition_id()).distinct().count() == 7
    assert collect_rows(ranked) == [
        (*row, rank) for rank, row in enumerate(sorted(rows, key=lambda r: r[::-1]), 1)
    ]


def test_sort_by_rating_does_not_break_ties_by_review_count(spark):
    rows = [(4.5, 99, 1), (4.5, 11, 2), (10.0, 1, 0)]
    stats = make_df(
        spark, "avg_rating double, review_count bigint, movie_id bigint", rows[::-1]
    )
    assert collect_rows(sort_by_rating(stats)) == rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cramped, how):
    rows = (
        [(1, 0)] * 100
        + [(2, value) for value in range(40)]
        + [(None, 0)] * 30
        + [(3, 0), (4, 0)]
    )
    facts = make_df(cramped, "key bigint, value bigint", rows)
    lookup = make_df(
        cramped,
        "key bigint, name string",
        [(1, "a"), (1, "b"), (3, "c"), (5, "d"), (None, "e")],
    )
    assert_rows(
        HotKeys(facts, ["key"]).join(facts, lookup, how),
        collect_rows(facts.join(lookup, "key", how)),
    )


def test_salting_distributes_hot_key_evenly(cramped):
    df = cramped.range(3000).select(
        "id", F.when(F.col("id") < 1000, 0).otherwise(F.col("id")).alias("key")
    )
    hot_keys = HotKeys(df, ["key"])
    assert (
        hot_keys.deal(df)
        .groupBy(*hot_keys.part_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 36
    )


def test_prior_sums_exclude_ties_for_hot_and_regular_keys(cramped):
    rng = random.Random(1)
    sizes = {0: 9, 1: 200, 2: 60}
    rows = [
        (key, rng.randrange(size // 3), rng.random())
        for key, size in sizes.items()
        for _ in range(size)
    ]
    rows.append((0, 99, 1e30))
    df = make_df(cramped, "key bigint, step bigint, value double", rows)
    result = with_prior_sums(
        df, HotKeys(df, ["key"]), "step", {"before": F.col("value")}
    )
    expected = [
        (*row, sum(v for key, step, v in rows if key == row[0] and step < row[1]) + 0.0)
        for row in rows
    ]
    assert_rows(result, expected)


def test_connected_components_of_long_chains_stars_and_cliques(cramped, monkeypatch):
    monkeypatch.setattr(components, "BATCHES_PER_CHUNK", 1)
    cramped.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    rng = random.Random(2)
    ids = rng.sample(range(-(2**40), 2**40), 400)
    chain = ids[:300]
    star = ids[300:380]
    clique = ids[380:399]
    isolated = ids[399]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *combinations(clique, 2),
        (isolated, isolated),
    ]
    rng.shuffle(edges)
    result = components.connected_components(
        make_df(cramped, "a bigint, b bigint", edges * 2)
    )
    assert_rows(
        result,
        [
            (node, min(component))
            for component in (chain, star, clique)
            for node in component
        ],
    )


def generate_skewed_sets(seed: int) -> dict[int, set[int]]:
    """Generate sets of widely varying size, skewed toward low member ids. Every set contains member 0."""
    rng = random.Random(seed)
    return {
        item: {0}
        | {int(rng.expovariate(1 / 15)) for _ in range(rng.choice([2, 8, 20, 90]))}
        for item in range(45)
    }


@pytest.mark.parametrize(
    ("threshold", "tile_size", "busy_degree"),
    [
        (Threshold(1), 1024, 256),
        (Threshold(6), 8, 256),
        (Threshold(6), 8, 1),
        (Threshold(3, 35), 20, 20),
        (Threshold.jaccard(2, 30), 20, 12),
    ],
)
def test_overlapping_sets_are_exact(
    cramped, monkeypatch, threshold, tile_size, busy_degree
):
    monkeypatch.setattr(overlap, "TILE_SIZE", tile_size)
    monkeypatch.setattr(overlap, "BUSY_DEGREE", busy_degree)
    sets = generate_skewed_sets(threshold.min_shared) | dict.fromkeys(
        (50, 51), set(range(100, 170))
    )
    memberships = make_df(
        cramped,
        MEMBERSHIPS_SCHEMA,
        [(item, member) for item in sets for member in sets[item]],
    )
    result = collect_rows(overlap.overlapping_sets(memberships, threshold))
    assert all(
        (size, other_size) == (len(sets[a]), len(sets[b]))
        for a, b, size, other_size, _ in result
    )

    def get_denominator(a: int, b: int) -> int:
        return (
            len(sets[a] | sets[b])
            if threshold.by_sizes
            else max(len(sets[a]), len(sets[b]))
        )

    expected = [
        (a, b, shared)
        for a, b in combinations(sets, 2)
        if (shared := len(sets[a] & sets[b])) >= threshold.min_shared
        and 100 * shared >= threshold.min_percent * get_denominator(a, b)
    ]
    assert_rows(
        [(min(a, b), max(a, b), shared) for a, b, _, _, shared in result], expected
    )


@pytest.mark.parametrize("busy_degree", [256, 15])
def test_shared_members_are_complete_unless_both_sets_are_settled(
    cramped, monkeypatch, busy_degree
):
    monkeypatch.setattr(overlap, "TILE_SIZE", 8)
    monkeypatch.setattr(overlap, "BUSY_DEGREE", busy_degree)
    sets = generate_skewed_sets(4)
    settled = range(0, 45, 2)
    rows = [
        (item, member, item * 1000 + member, item in settled)
        for item in sets
        for member in sets[item]
    ]
    memberships = make_df(
        cramped, f"{MEMBERSHIPS_SCHEMA}, value bigint, settled boolean", rows
    )
    members_by_pair = {}
    for a, b, member, value, other_value in collect_rows(
        overlap.shared_members(memberships, 5)
    ):
        assert (value, other_value) == (a * 1000 + member, b * 1000 + member)
        members_by_pair.setdefault((a, b), []).append(member)
    for a, b in combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 5 and not (a in settled and b in settled):
            assert sorted(
                members_by_pair.get((a, b)) or members_by_pair[b, a]
            ) == sorted(sets[a] & sets[b])


def test_members_common_to_all_sets_do_not_make_search_quadratic(spark):
    """A naive self-join on these ten members would produce two billion rows."""
    common_members = spark.range(200_000).selectExpr(
        "id DIV 10 AS item", "id % 10 AS member"
    )
    pair_members = spark.range(20_000).selectExpr(
        "id AS item", "100 + id DIV 2 AS member"
    )
    result = overlap.overlapping_sets(common_members.union(pair_members), Threshold(11))
    assert_rows(result.groupBy("shared").count(), [(11, 10_000)])


@pytest.mark.parametrize(
    ("common", "own", "threshold"),
    [(4, 8, Threshold.jaccard(3, 32, 256)), (11, 30, Threshold.jaccard(11, 20))],
)
def test_candidate_count_scales_linearly_when_all_sets_share_a_few_members(
    spark, common, own, threshold
):
    def count_candidates(num_sets: int) -> int:
        size = common + own
        positions = spark.range(num_sets * size).selectExpr(
            f"id DIV {size} AS item", f"id % {size} AS place", "id"
        )
        member_expr = f"if(place < {common}, -place - 1, if(place = {common}, item DIV 2, {num_sets} + id))"
        return overlap.count_candidate_rows(
            positions.selectExpr("item", f"{member_expr} AS member"), threshold
        )

    assert (count_candidates(1000), count_candidates(2000)) == (500, 1000)


def test_random_cooccurrences_from_high_degree_members_are_not_shuffled(spark):
    """Each of 100 members belongs to a random 15% of the sets, producing over four million co-occurrences."""
    incidence = np.random.default_rng(3).random((2000, 100)) < 0.15
    memberships = make_df(spark, MEMBERSHIPS_SCHEMA, np.argwhere(incidence).tolist())
    shared = np.triu(1.0 * incidence @ incidence.T, 1)
    result = overlap.overlapping_sets(memberships, Threshold(11)).selectExpr(
        "least(item, other_item)", "shared"
    )
    assert_rows(
        result, [(a, int(shared[a, b])) for a, b in np.argwhere(shared >= 11).tolist()]
    )
    assert overlap.count_candidate_rows(memberships, Threshold(11)) < 1000
