"""Test content-defined chunking and chunk-level deduplication."""

from __future__ import annotations

import numpy as np
import pytest

from reeltally.llm import chunk_dedup, queries
from reeltally.llm.chunk_dedup import (
    MIN_REPEAT_BYTES,
    chunk_bounds,
    gear_hashes,
    remove_repeated_chunks,
)
from reeltally.llm.kernels.hashing import mix64
from reeltally.llm.support import shards
from tests.comparison import assert_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    block,
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)


def chunks(*texts: str | None) -> list[str]:
    text_block = block(*texts)
    bounds = chunk_bounds(text_block)
    return [
        text_block.raw[start:end].decode() for start, end in zip(bounds, bounds[1:])
    ]


def test_gear_hashes_match_rolling_hash_definition():
    data = block(generate_text(1, 50)).data
    rolling_hashes = [0]
    for gear in mix64(data).tolist():
        rolling_hashes.append(((rolling_hashes[-1] << 1) + gear) % 2**16)
    assert gear_hashes(data).tolist() == rolling_hashes[16:]


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(2, 2000)
    before = chunks(text)
    after = chunks(f"x{text[:5000]} inserted {text[5000:]}")
    assert len(before) > 300 and len(set(after) - set(before)) <= 6


def test_chunks_respect_max_size_and_character_and_document_boundaries():
    texts = [text for _, text in EDGE_CASE_DOCS]
    assert chunks(*texts) == [chunk for text in texts for chunk in chunks(text)]
    assert (
        max(len(chunk.encode()) for chunk in chunks(*texts))
        <= chunk_dedup.MAX_CHUNK_BYTES + 3
    )


@pytest.mark.parametrize(
    ("rows_per_block", "fanout"), [("1", 2), ("1", 99), ("1000", 99)]
)
def test_keeps_only_first_occurrence_of_passage_at_any_offset(
    cramped, monkeypatch, rows_per_block, fanout
):
    monkeypatch.setattr(shards, "FANOUT", fanout)
    cramped.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_block)
    passages = [generate_text(("passage", i), 51) for i in range(20)]
    unique_parts = {
        doc_id: (generate_text((doc_id, 1), doc_id), generate_text((doc_id, 2), 9))
        for doc_id in range(60)
    }
    rows = [
        (doc_id, f"{prefix} {passages[doc_id % 20]} {suffix}")
        for doc_id, (prefix, suffix) in unique_parts.items()
    ]
    deduped_texts = dict(
        remove_repeated_chunks(documents(cramped, rows[::-1]))
        .select("doc_id", "text")
        .collect()
    )
    assert [deduped_texts[doc_id] for doc_id in range(20)] == [
        text for _, text in rows[:20]
    ]
    for doc_id, text in rows[20:]:
        assert (
            len(deduped_texts[doc_id].encode()) <= len(text.encode()) - MIN_REPEAT_BYTES
        )
        assert deduped_texts[doc_id].startswith(
            unique_parts[doc_id][0]
        ) and deduped_texts[doc_id].endswith(unique_parts[doc_id][1])


def test_deduplicates_periodic_passages_at_any_offset(spark):
    passages = [f" {word}" * 80 for word in ("ba", "Heat", "Enein", "zuñapo")]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 3 + doc_id)}{passages[doc_id % 4]} {generate_text(-doc_id, 9)}",
        )
        for doc_id in range(8)
    ]
    actual_df = remove_repeated_chunks(documents(spark, rows)).selectExpr(
        "doc_id", "n_removed > 200"
    )
    assert_rows(actual_df, [(doc_id, doc_id >= 4) for doc_id in range(8)])


def test_preserves_edge_case_rows_and_empties_later_duplicates(spark):
    duplicates = [
        (1000 + i, text)
        for i, (doc_id, text) in enumerate(EDGE_CASE_DOCS)
        if doc_id and len(text or "") > 150
    ]
    duplicates += [(None, generate_text("twice", 40))] * 2
    deduped_df = remove_repeated_chunks(documents(spark, duplicates + EDGE_CASE_DOCS))
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "removed_spans",
        "n_removed",
    ]
    expected = [(*row, 0) for row in EDGE_CASE_DOCS] + [
        (doc_id, "", len(text.encode())) for doc_id, text in duplicates
    ]
    assert_rows(deduped_df.select("doc_id", "text", "n_removed"), expected)
    assert remove_repeated_chunks(documents(spark, [])).isEmpty()


def test_sample_deduplication_has_no_false_positives_and_high_recall(spark):
    results_by_id = {
        row.doc_id: row
        for row in queries.chunk_deduplication(
            spark, get_sample_dir("sf0.001")
        ).collect()
    }
    seen_windows, n_duplicate_bytes = set(), 0
    for doc_id, text in sorted(
        read_sample_rows("documents", "doc_id", "text", size="sf0.001")
    ):
        data = text.encode()
        windows = [
            data[offset : offset + MIN_REPEAT_BYTES]
            for offset in range(len(data) - MIN_REPEAT_BYTES + 1)
        ]
        duplicate_mask, removed_mask = np.zeros((2, len(data)), bool)
        for offset in (
            offset for offset, window in enumerate(windows) if window in seen_windows
        ):
            duplicate_mask[offset : offset + MIN_REPEAT_BYTES] = True
        for start, end in results_by_id[doc_id].removed_spans:
            removed_mask[start:end] = True
        assert duplicate_mask[removed_mask].all()
        assert (
            results_by_id[doc_id].text.encode()
            == np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        )
        seen_windows.update(windows)
        n_duplicate_bytes += duplicate_mask.sum()
    assert (
        sum(row.n_removed for row in results_by_id.values())
        >= 0.85 * n_duplicate_bytes
        > 0
    )
