"""Test SimHash fingerprints and clusters against a brute-force pairwise reference."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from reeltally.llm import queries
from reeltally.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from tests.builders import make_df
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    split_lowercase_words,
    generate_text,
    rank,
    get_sample_dir,
    read_sample_rows,
)

BASE_TEXT = generate_text("base", 1500)
ROWS = [
    *EDGE_CASE_DOCS,
    *((doc_id, f"{BASE_TEXT} {generate_text(doc_id, doc_id)}") for doc_id in range(30)),
    (None, BASE_TEXT),
    (40, "TWO\twords"),
]


def fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return components


def cluster_by_hamming_distance(simhashes, max_distance: int) -> dict:
    return find_connected_components(
        simhashes,
        [
            (a, b)
            for a, b in combinations(simhashes, 2)
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ],
    )


def expected_groups(rows, shingle_size: int = 3, max_distance: int = 2) -> list[tuple]:
    hashed_docs = [(doc_id, fingerprint(text, shingle_size)) for doc_id, text in rows]
    clusters = cluster_by_hamming_distance(
        {simhash for _, simhash in hashed_docs}, max_distance
    )
    min_doc_ids = {
        clusters[simhash]: doc_id
        for doc_id, simhash in sorted(hashed_docs, key=lambda row: -rank(row[0]))
    }
    return [
        (doc_id, simhash, min_doc_ids[clusters[simhash]])
        for doc_id, simhash in hashed_docs
    ]


@pytest.mark.parametrize(
    ("rows", "width", "distance"), [(ROWS, 3, 2), (ROWS, 1, 0), ([], 3, 2)]
)
def test_groups_match_reference_for_edge_cases_and_near_duplicates(
    spark, rows, width, distance
):
    expected = [
        (doc_id, to_signed_int64(simhash), min_doc_id)
        for doc_id, simhash, min_doc_id in expected_groups(rows, width, distance)
    ]
    assert_rows(
        near_duplicate_groups(documents(spark, rows), width, distance), expected
    )


def test_splitting_skewed_buckets_preserves_connected_components(cramped):
    rng, simhashes = random.Random(1), {0}
    while len(simhashes) < 250:
        flipped_bits = rng.sample(range(0, 64, 3), rng.randint(1, 4))
        simhashes.add(
            rng.choice(sorted(simhashes)) ^ sum(1 << bit for bit in flipped_bits)
        )
    simhashes = {to_signed_int64(simhash) for simhash in simhashes}
    edges = collect_rows(
        fingerprint_links(make_df(cramped, "fingerprint bigint", list(zip(simhashes))))
    )
    assert find_connected_components(simhashes, edges) == cluster_by_hamming_distance(
        simhashes, 2
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    representatives = {
        (doc_id, simhash)
        for doc_id, simhash, min_doc_id in expected_groups(ROWS)
        if doc_id == min_doc_id
    }
    assert_rows(
        [(row.doc_id, fingerprint(row.text)) for row in deduplicated_df.collect()],
        representatives,
    )


def test_groups_match_reference_for_sample_documents(spark):
    expected = expected_groups(
        read_sample_rows("documents", "doc_id", "text", size="sf0.001")
    )
    result_df = queries.simhash_groups(spark, get_sample_dir("sf0.001"))
    assert_rows(
        result_df,
        [
            (doc_id, f"{simhash:016x}", min_doc_id)
            for doc_id, simhash, min_doc_id in expected
        ],
    )
