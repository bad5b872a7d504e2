"""Test benchmark contamination detection against a brute-force sliding-window reference."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from reeltally.llm import decontamination, queries
from reeltally.llm.decontamination import (
    MatchTolerance,
    find_overlaps,
    flag_contaminated,
)
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def hash_words(text: str | None) -> np.ndarray:
    return np.array(
        [hash(word) for word in re.findall(r"[^\W_]+", (text or "").lower())], np.int64
    )


def overlap(doc_hashes: np.ndarray, item_hashes: np.ndarray) -> bool:
    window_size, max_substitutions = (
        (13, 2) if len(item_hashes) >= 13 else (len(item_hashes), 0)
    )
    if window_size < 7 or len(doc_hashes) < window_size:
        return False
    matches = np.equal.outer(doc_hashes, item_hashes)
    height = len(doc_hashes) - window_size + 1
    width = len(item_hashes) - window_size + 1
    return (
        sum(matches[i : i + height, i : i + width] for i in range(window_size)).max()
        >= window_size - max_substitutions
    )


def expected_pairs(rows, items) -> list[tuple]:
    rows, items = (
        [(key, hash_words(text)) for key, text in table] for table in (rows, items)
    )
    return [
        (doc_id, item_id)
        for doc_id, doc_hashes in rows
        for item_id, item_hashes in items
        if overlap(doc_hashes, item_hashes)
    ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask fits"):
        MatchTolerance(masks=("1111111", "1110100111"))


@pytest.mark.parametrize(
    "limits", [{}, {"FILTER_BITS": (64, 64)}, {"CROWDED_CONTEXTS": 0}]
)
def test_overlaps_match_reference_even_with_saturated_filter_or_hot_keys(
    cramped, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(decontamination, name, limit)
    rng = random.Random(1)
    items = [
        (size, generate_text(("item", size), size)) for size in (6, 7, 12, 13, 14, 30)
    ]
    rows = []
    for doc_id in range(400):
        words = rng.choice(items)[1].split()[rng.choice([0, 0, 1, 15]) :]
        for i in rng.sample(range(len(words)), min(rng.randrange(5), len(words))):
            words[i] = "other"
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(doc_id, doc_id % 3),
                        *words,
                        generate_text(-doc_id, doc_id % 5),
                    ]
                ),
            )
        )
    expected = expected_pairs(rows, items)
    assert 60 < len(expected) < 200
    overlaps_df = find_overlaps(
        documents(cramped, rows), make_df(cramped, ITEMS_SCHEMA, items)
    )
    assert_rows(overlaps_df.select("doc_id", "item_id"), expected)


def test_shared_item_template_does_not_cause_join_explosion(spark):
    template = generate_text("template", 11)
    prefix = generate_text("opening", 7)
    items = [
        (item_id, template + "".join(f" item{item_id}word{i}" for i in range(15)))
        for item_id in range(1, 401)
    ]
    items += [(item_id, f"{prefix} item{item_id}") for item_id in range(401, 801)] + [
        (None, f"{template} no id")
    ]
    rows = [
        (doc_id, f"{template} {generate_text(-doc_id, 20)}") for doc_id in range(100)
    ]
    rows += [
        (100, f"{prefix} {generate_text('clean', 20)}"),
        (101, f"so {prefix} item777"),
        (102, items[76][1]),
    ]
    overlaps_df = find_overlaps(
        documents(spark, rows), make_df(spark, ITEMS_SCHEMA, items)
    )
    expected = [(doc_id, 1, 2) for doc_id in (*range(100), 102)] + [
        (101, 777, 0),
        (102, 77, 0),
    ]
    assert_rows(overlaps_df.select("doc_id", "item_id", "substitutions"), expected)


def test_flag_contaminated_handles_edge_case_documents_and_items(spark):
    item_text = generate_text("item", 20)
    reformatted_text = f"🎞 {item_text.upper().replace(' ', ',  ')}"
    contaminated_rows = [
        (903, reformatted_text),
        (None, reformatted_text),
        *[(960, reformatted_text)] * 2,
    ]
    items_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [
            (2, item_text),
            (1, item_text),
            (1, item_text),
            (None, item_text),
            (3, None),
            (4, ""),
        ],
    )
    flagged_df = flag_contaminated(
        documents(spark, EDGE_CASE_DOCS + contaminated_rows), items_df
    )
    assert set(CONFLICTING_COLUMNS) < set(flagged_df.columns)
    assert_rows(
        flagged_df.select(
            "doc_id",
            "contaminated",
            "item_id",
            "overlap.substitutions",
            "overlap.start",
            "overlap.end",
        ),
        [(doc_id, False, *[None] * 4) for doc_id, _ in EDGE_CASE_DOCS]
        + [(doc_id, True, 1, 0, 2, len(text)) for doc_id, text in contaminated_rows],
    )
    assert flag_contaminated(documents(spark, []), items_df).isEmpty()
    assert (
        flag_contaminated(documents(spark, contaminated_rows), items_df.limit(0))
        .filter("contaminated")
        .isEmpty()
    )


def test_sample_contamination_flags_match_reference(spark):
    rows = read_sample_rows("documents", "doc_id", "text", size="sf0.001")
    contaminated_ids = {
        doc_id
        for doc_id, _ in expected_pairs(
            rows, read_sample_rows("benchmark", "item_id", "text", size="sf0.001")
        )
    }
    flagged_df = queries.benchmark_contamination(spark, get_sample_dir("sf0.001"))
    assert contaminated_ids
    assert_rows(
        flagged_df.select("doc_id", "contaminated"),
        [(doc_id, doc_id in contaminated_ids) for doc_id, _ in rows],
    )
