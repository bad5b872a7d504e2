"""Test exact substring deduplication against a reference that indexes every byte window."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from reeltally.llm import queries, suffix_dedup
from reeltally.llm.suffix_dedup import remove_repeated_strings
from reeltally.llm.support import shards
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    rank,
    get_sample_dir,
    read_sample_rows,
)


def expected_dedup_rows(rows, window_size: int) -> list[tuple]:
    """Return the expected ``(doc_id, number of spans, n_removed, kept)`` for each document."""
    first_rank_by_window, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window_size + 1):
            if first_rank_by_window.setdefault(
                data[offset : offset + window_size], rank(doc_id)
            ) < rank(doc_id):
                removal_mask[offset : offset + window_size] = b"x" * window_size
        retained_bytes = (
            None
            if text is None
            else bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            )
        )
        results.append(
            (
                doc_id,
                len(re.findall(b"x+", removal_mask)),
                removal_mask.count(b"x"),
                retained_bytes,
            )
        )
    return results


def assert_dedup_matches_reference(
    spark, rows, window_size: int = 50, **options
) -> None:
    deduplicated_df = remove_repeated_strings(
        documents(spark, rows), window_size, **options
    )
    assert_rows(
        deduplicated_df.selectExpr(
            "doc_id", "size(removed_spans)", "n_removed", "kept"
        ),
        expected_dedup_rows(rows, window_size),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_dedup_matches_reference(spark, rows)


def test_handles_edge_cases_and_matches_at_window_boundary(spark):
    digits = "".join(map(str, range(100, 140)))
    rows = [
        (1, digits[:25]),
        (2, digits[25:80]),
        (3, digits[:74]),
        (4, f"é{digits[30:80]}è"),
        (5, f"{digits[31:80]}é"),
    ]
    rows += [
        (1000 + i, text and text[1:]) for i, (_, text) in enumerate(EDGE_CASE_DOCS)
    ] + [(None, generate_text("twice", 40))]
    assert_dedup_matches_reference(spark, rows + EDGE_CASE_DOCS)


@pytest.mark.parametrize(
    ("window", "hot", "rows_per_block", "fanout"),
    [(50, 3, 4, 2), (30, 9, 1, 3), (11, 10**6, 1000, 99), (1, 2, 9, 99)],
)
def test_dedup_matches_reference_for_highly_repetitive_texts(
    cramped, monkeypatch, window, hot, rows_per_block, fanout
):
    monkeypatch.setattr(shards, "FANOUT", fanout)
    monkeypatch.setattr(suffix_dedup, "SUFFIX_ARRAY_BYTES", 2000)
    cramped.conf.set(
        "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows_per_block)
    )
    rng = random.Random(window)
    phrases = [generate_text(seed, seed % 7) for seed in range(25)] + ["a" * 45]
    rows = [
        (rng.randrange(70), "".join(rng.choices(phrases, k=rng.randrange(25))))
        for _ in range(90)
    ]
    assert_dedup_matches_reference(cramped, rows, window, hot_anchor_texts=hot)


def test_dedup_matches_reference_for_sample_documents(spark):
    reference_rows = expected_dedup_rows(
        read_sample_rows("documents", "doc_id", "text", size="sf0.001"), 50
    )
    expected = [
        (
            doc_id,
            len(retained_bytes) + n_removed,
            n_removed,
            n_spans,
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_spans, n_removed, retained_bytes in reference_rows
    ]
    assert_rows(
        queries.suffix_array_deduplication(spark, get_sample_dir("sf0.001")), expected
    )
