"""Test quality metrics, Kneser-Ney perplexity and perplexity thresholds against pure-Python references."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

import pytest

from reeltally.llm import kneser_ney, queries
from reeltally.llm.kneser_ney import (
    END,
    FALLBACK_DISCOUNTS,
    START,
    KneserNeyModel,
    estimate_discounts,
)
from reeltally.llm.quality import assess_quality
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    split_words,
)

QUALITY_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    window_counts = Counter(windows)
    n_repeat_words = len(
        {
            i + offset
            for i, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def ngrams(text: str | None, order: int) -> list[bytes]:
    padded = bytes([START] * (order - 1)) + (text or "").encode() + bytes([END])
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def build_reference_kneser_ney(texts, order: int):
    """Return a function that computes P(last byte | context) for an n-gram using interpolated modified Kneser-Ney."""
    raw_counts = Counter(
        ngram[start:]
        for text in texts
        for ngram in ngrams(text, order)
        for start in range(order)
    )
    continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
    counts_by_context = defaultdict(dict)
    counts_of_counts = defaultdict(Counter)
    for ngram, count in raw_counts.items():
        adjusted_count = (
            count
            if len(ngram) == order or ngram[0] == START
            else continuation_counts[ngram]
        )
        counts_by_context[ngram[:-1]][ngram] = adjusted_count
        counts_of_counts[len(ngram)][adjusted_count] += 1

    @cache
    def probability(ngram: bytes) -> float:
        lower_order_prob = probability(ngram[1:]) if ngram[1:] else 1 / 255
        counts = counts_by_context.get(ngram[:-1])
        if not counts:
            return lower_order_prob
        discounts = {
            other: estimate_discounts(counts_of_counts[len(ngram)])[min(count, 3) - 1]
            for other, count in counts.items()
        }
        return (
            counts.get(ngram, 0)
            - discounts.get(ngram, 0)
            + sum(discounts.values()) * lower_order_prob
        ) / sum(counts.values())

    return probability


def make_documents_with_language(spark, rows):
    return documents(spark, [(*row, None)[:3] for row in rows], ", lang string")


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        estimate_discounts({1: 5})
        == estimate_discounts({1: 100, 2: 1, 3: 90, 4: 1})
        == FALLBACK_DISCOUNTS
    )


def test_perplexity_matches_reference_for_any_resident_entry_limit(
    cramped, monkeypatch, tmp_path
):
    monkeypatch.setattr(kneser_ney, "SHARD_ENTRIES", 1000)
    training_rows = (
        read_sample_rows("documents", "doc_id", "text")[:8] + EDGE_CASE_DOCS[:4]
    )
    probability = build_reference_kneser_ney([text for _, text in training_rows], 4)
    assert sum(
        probability(b"the" + bytes([byte])) for byte in range(256) if byte != START
    ) == pytest.approx(1)
    KneserNeyModel.fit(documents(cramped, training_rows), order=4).save(
        str(tmp_path / "model")
    )
    model = KneserNeyModel.load(cramped, str(tmp_path / "model"))
    assert model.n_shards > 3

    rows = (
        training_rows[:3] + EDGE_CASE_DOCS + [(950, "x #|\n\nx #|\n \n \nx #|\r\nx #|")]
    )
    expected = []
    for doc_id, text in rows:
        log_probs = [math.log(probability(ngram)) for ngram in ngrams(text, 4)]
        expected.append(
            (
                *expected_quality_metrics(doc_id, text),
                math.exp(-sum(log_probs) / len(log_probs)),
            )
        )
    for resident_entries in (10**6, 800, 0):
        quality_df = assess_quality(
            make_documents_with_language(cramped, rows),
            model,
            resident_entries=resident_entries,
        )
        assert_rows(quality_df.select(*QUALITY_COLUMNS, "perplexity"), expected)


def test_perplexity_thresholds_are_computed_per_language(spark):
    """The "plain" language has far lower perplexity than the default one, so each one's texts are outliers in the other."""
    rows = [
        (doc_id, generate_text(doc_id, 150, ["da", "di"]), "plain")
        for doc_id in range(40)
    ]
    rows += [(doc_id, generate_text(doc_id, 150), None) for doc_id in range(40, 80)]
    noise = " ".join(random.Random(seed).randbytes(4).hex() for seed in range(60))
    rows += [
        (100, generate_text(100, 150), "plain"),
        (101, generate_text(101, 150, ["da", "di"]), None),
        (102, noise, None),
    ]
    docs_df = make_documents_with_language(spark, [*rows, (103, "too short", "lonely")])
    rejected_df = assess_quality(docs_df, KneserNeyModel.fit(docs_df, order=3)).filter(
        "NOT kept"
    )
    actual_df = rejected_df.selectExpr(
        "doc_id", "base_failed", "perplexity > max_perplexity"
    )
    assert_rows(
        actual_df,
        [
            (100, False, True),
            (101, False, False),
            (102, False, True),
            (103, True, None),
        ],
    )


def test_model_fit_on_empty_corpus_is_uniform_over_bytes(spark):
    model = KneserNeyModel.fit(documents(spark, []), order=2)
    assert assess_quality(make_documents_with_language(spark, []), model).isEmpty()
    quality_df = assess_quality(
        make_documents_with_language(spark, [(1, "abc")]), model
    )
    assert_rows(quality_df.select("perplexity", "kept"), [(255.0, False)])


def test_sample_metrics_match_reference_and_high_quality_documents_are_kept(spark):
    quality_df = queries.perplexity_quality(spark, get_sample_dir())
    assert_rows(
        quality_df.select(*QUALITY_COLUMNS),
        [
            expected_quality_metrics(*row)
            for row in read_sample_rows("documents", "doc_id", "text")
        ],
    )
    is_kept_by_id = dict(
        quality_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    confusion_matrix = Counter(
        (label, is_kept_by_id[doc_id])
        for doc_id, label in read_sample_rows("labels", "doc_id", "quality")
        if doc_id in is_kept_by_id
    )
    assert confusion_matrix[1, True] >= 30 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > confusion_matrix[1, False]
