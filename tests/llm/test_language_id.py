"""Test word- and document-level language identification on held-out texts.

The small training corpus uses synthetic languages.
"""

from __future__ import annotations

import zlib

import pytest

from reeltally.llm import queries
from reeltally.llm.language_id import fit_language_identifier, identify_languages
from tests.comparison import assert_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    SYLLABLES,
    block,
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)

SYLLABLES_BY_LANGUAGE = {
    "aa": [*SYLLABLES, "o"],
    "bb": "sch ulk erg wit o".split(),
    "cc": "жи ло ва ну".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 80, syllables), lang)
        for doc_id in range(40)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
    ]
    return fit_language_identifier(
        documents(
            spark, [*rows, (None, None, "aa"), (1, "unlabelled", None)], ", lang string"
        )
    )


def test_detects_language_spans_in_mixed_language_text(model):
    segments = [
        ("aa", "bako risu vé teña"),
        ("cc", "жило вану ну"),
        ("bb", "schulk ergwit witsch"),
        ("aa", "moli napo"),
    ]
    text = ", 42 ".join(segment for _, segment in segments)
    _, spans = model.label(block("é", text))["lang_spans"].to_pylist()
    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in spans
    ] == segments


def test_ambiguous_word_is_labeled_from_context(model):
    spans_per_doc = model.label(block("bako o risu", "schulk o ergwit"))[
        "lang_spans"
    ].to_pylist()
    assert [[span["lang"] for span in spans] for spans in spans_per_doc] == [
        ["aa"],
        ["bb"],
    ]


def test_score_is_dominant_language_fraction_of_full_text(model):
    predictions = model.label(
        block(
            f"{generate_text(1, 3000)} {generate_text(2, 9000, SYLLABLES_BY_LANGUAGE['bb'])}"
        )
    )
    assert (predictions["lang_pred"].to_pylist(), predictions["score"][0]) == (
        ["bb"],
        pytest.approx(0.75, abs=0.01),
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_DOCS, (950, "12 … ٣ 🎞"), (951, "12x")]
    predictions_df = identify_languages(documents(spark, rows), model)
    assert set(CONFLICTING_COLUMNS) < set(predictions_df.columns)
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")), True) for doc_id, text in rows
    ]
    assert_rows(
        predictions_df.selectExpr(
            "doc_id", "lang_pred = 'und'", "score BETWEEN 0 AND 1"
        ),
        expected,
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], "und"), ([(1, "ba", None)], "und"), ([(1, "ba", "aa")], "aa")],
)
def test_fit_handles_empty_or_minimal_training_data(spark, rows, expected):
    model = fit_language_identifier(documents(spark, rows, ", lang string"))
    assert model.label(block("ko ri", None))["lang_pred"].to_pylist() == [
        expected,
        "und",
    ]


def test_accuracy_on_held_out_sample_documents(spark):
    labels = dict(read_sample_rows("documents", "doc_id", "lang"))
    predictions = (
        queries.document_languages(spark, get_sample_dir()).filter("held_out").collect()
    )
    assert {row.doc_id for row in predictions} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert sum(
        row.lang_pred == labels[row.doc_id] for row in predictions
    ) >= 0.98 * len(predictions)
