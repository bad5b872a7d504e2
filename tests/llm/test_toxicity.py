"""Test toxic span detection and scoring on held-out texts. The synthetic corpus uses made-up words as insults."""

from __future__ import annotations

import random
import zlib

import pytest

from reeltally.llm import queries
from reeltally.llm.toxicity import fit_from_labels, fit_from_spans, score_toxicity
from tests.builders import make_df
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

INSULTS = ["grulk", "snarfwit", "snarfhead", "snarfling"]
LABELS_SCHEMA = "doc_id bigint, toxic bigint"


def make_annotated_text(doc_id: int) -> tuple[str, list[tuple[int, int]]]:
    """Return a synthetic text and its toxic spans. Every fourth document has two consecutive insults."""
    prefix = generate_text((doc_id, 1), 10 + doc_id % 30)
    suffix = generate_text((doc_id, 2), 15)
    insult = " ".join(random.Random(doc_id).choices(INSULTS, k=2))
    spans = [(len(prefix) + 1, len(prefix) + 1 + len(insult))]
    return (
        (f"{prefix} {suffix}", [])
        if doc_id % 4
        else (f"{prefix} {insult} {suffix}", spans)
    )


@pytest.fixture(scope="module", params=["labels", "spans"])
def model(request, spark):
    examples = [make_annotated_text(doc_id) for doc_id in range(240)]
    if request.param == "spans":
        schema = "text string, toxic_spans array<struct<start: int, end: int>>"
        return fit_from_spans(
            spark.createDataFrame(
                [*examples, (None, None), ("ba", [None, (None, 1)])], schema
            )
        )
    # Thirty near-duplicates of one toxic text share a non-toxic word that appears in no other text.
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    rows += [
        (300 + i, f"{examples[0][0]} bystander {generate_text(i, 3)}")
        for i in range(30)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0 or doc_id >= 300)) for doc_id, _ in rows] + [
        (0, 0),
        (None, 1),
        (900, 0),
        (903, None),
    ]
    return fit_from_labels(
        documents(spark, rows + EDGE_CASE_DOCS), make_df(spark, LABELS_SCHEMA, labels)
    )


def test_toxic_spans_use_code_point_offsets(model):
    text = f"🎞 {generate_text('new', 12)} «GRULK, snarfwit»! {generate_text('more', 20)} bystander snarfling"
    (spans,) = model.judge(block("é", text))["toxic_spans"].to_pylist()[1:]
    assert [text[span["start"] : span["end"]].strip("«»") for span in spans] == [
        "GRULK, snarfwit",
        "snarfling",
    ]


def test_classifies_unseen_texts_correctly(spark, model):
    scored_df = score_toxicity(
        documents(
            spark,
            [(doc_id, make_annotated_text(doc_id)[0]) for doc_id in range(1000, 1060)],
        ),
        model,
    )
    assert_rows(
        scored_df.select("doc_id", "predicted"),
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1000, 1060)],
    )


def test_edge_cases_are_non_toxic_and_long_text_is_not_truncated(spark, model):
    rows = [
        *EDGE_CASE_DOCS,
        (950, f"{generate_text('long', 12_000)} {' '.join(INSULTS * 5)}"),
    ]
    scored_df = score_toxicity(documents(spark, rows), model)
    assert set(CONFLICTING_COLUMNS) < set(scored_df.columns)
    result_df = scored_df.selectExpr("doc_id", "predicted", "score BETWEEN 0 AND 1")
    assert_rows(result_df, [(doc_id, int(doc_id == 950), True) for doc_id, _ in rows])
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_predicts_non_toxic_when_trained_without_positive_labels(spark, labels):
    docs_df = documents(spark, [(1, "ba ko"), (2, "grulk")])
    scored_df = score_toxicity(
        docs_df, fit_from_labels(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    )
    assert_rows(scored_df.selectExpr("predicted", "size(toxic_spans)"), [(0, 0)] * 2)


def test_precision_and_recall_on_held_out_sample_documents(spark):
    predictions = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, get_sample_dir("sf0.1")).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    labels = [
        row
        for row in read_sample_rows("labels", "doc_id", "toxic", size="sf0.1")
        if predictions[row[0]].held_out
    ]
    true_positives = sum(
        predictions[doc_id].predicted for doc_id, toxic in labels if toxic
    )
    assert true_positives >= 0.9 * sum(toxic for _, toxic in labels)
    assert true_positives >= 0.9 * sum(
        predictions[doc_id].predicted for doc_id, _ in labels
    )
