"""Test the unigram baseline against reference counts, and the neural language model on held-out texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltally.llm import lm_scoring, queries
from reeltally.llm.lm_scoring import LanguageModel
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    block,
    documents,
    split_lowercase_words,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)

COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score"]


def compute_baseline_scores(training_rows, rows) -> tuple[int, list[tuple]]:
    counts = Counter(
        token
        for _, text in training_rows
        for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    scored_rows = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        scored_rows.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                sum(
                    math.log10((count + 0.1) / smoothed_total) for count in token_counts
                ),
            )
        )
    return counts.total(), scored_rows


@pytest.mark.parametrize(
    "training",
    [
        [(doc_id, generate_text(doc_id, 200)) for doc_id in range(9)]
        + EDGE_CASE_DOCS[:10],
        [],
    ],
)
def test_counts_are_exact_for_words_not_in_worker_memory(cramped, training):
    model = LanguageModel.fit(
        documents(cramped, training), vocabulary=10, resident_words=40
    )
    n_train_tokens, expected = compute_baseline_scores(training, EDGE_CASE_DOCS)
    scored_df = model.score(documents(cramped, EDGE_CASE_DOCS))
    assert model.train_tokens == n_train_tokens
    assert_rows(scored_df.select(*COLUMNS), expected)
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())
    assert model.score(documents(cramped, [])).isEmpty()


def test_untrained_model_matches_baseline_with_out_of_vocabulary_words(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, 100)) for doc_id in range(5)]
    )
    model = LanguageModel.fit(
        docs_df.filter("doc_id > 0"), vocabulary=20, epochs=0, resident_words=60
    )
    assert all(
        row.score == pytest.approx(row.base_score, rel=1e-5)
        for row in model.score(docs_df).collect()
    )


def test_learns_word_order_with_parameter_averaging_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "TASKS_PER_GROUP", 2)
    monkeypatch.setattr(lm_scoring, "PIECE_SIZE", 500)
    words = [f"w{i}" for i in range(12)]
    model = LanguageModel.fit(
        documents(
            spark, [(doc_id, " ".join((words * 200)[doc_id:])) for doc_id in range(90)]
        )
    )
    scores = model.scorer.score(
        block(" ".join(words * 3), " ".join(random.Random(1).sample(words * 3, 36)))
    )
    assert (
        scores["score"][0]
        > scores["base_score"][0] / 2
        > scores["base_score"][1]
        > scores["score"][1]
    )
    assert np.diff(scores["base_score"]) == pytest.approx(0)


def test_network_outperforms_exact_baseline_on_held_out_sample_documents(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    n_train_tokens, expected = compute_baseline_scores(
        [row for row in rows if zlib.crc32(str(row[0]).encode()) % 10], rows
    )
    scored_df = queries.language_model_scores(spark, get_sample_dir())
    assert_rows(
        scored_df.select(*COLUMNS, "train_tokens"),
        [(*row, n_train_tokens) for row in expected],
    )
    assert (
        scored_df.filter("held_out")
        .agg(F.expr("sum(score - base_score) / sum(n_tokens)"))
        .first()[0]
        > 0.1
    )
