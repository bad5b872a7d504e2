"""Test the pipeline end to end on a small corpus with a synthetic toxic word, duplicates and benchmark leakage."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reeltally.sources.scratch import stage
from tests.builders import make_arrow_table
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars bigint"
ITEM = generate_text("item", 14)
PASSAGE = generate_text("passage", 80)
LONG = generate_text("original", 4000)

CLEAN_DOCS = [(doc_id, generate_text(doc_id, 30 + doc_id)) for doc_id in range(60)]
TOXIC_DOCS = [
    (
        doc_id,
        f"{generate_text(doc_id, 20)} grulk {generate_text(-doc_id, doc_id - 90)} grulk",
    )
    for doc_id in range(100, 130)
]
ORIGINAL_DOCS = [(200, LONG), (201, f"{generate_text(201, 30)} {PASSAGE}")]
DUPLICATE_DOCS = [(300, LONG), (301, f"{LONG} ba")]
DUPLICATE_PASSAGE_DOC = (
    400,
    f"{generate_text(400, 30)} {PASSAGE} {generate_text(-400, 30)}",
)
CONTAMINATED_DOC = (500, f"{generate_text(500, 30)} {ITEM}")
ROWS = [
    (doc_id, text, None, "made up", None if text is None else len(text))
    for doc_id, text in [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *ORIGINAL_DOCS,
        *DUPLICATE_DOCS,
        DUPLICATE_PASSAGE_DOC,
        CONTAMINATED_DOC,
        *EDGE_CASE_DOCS,
    ]
]


def write_warehouse(warehouse_dir, rows) -> str:
    labels = [(doc_id, int(doc_id >= 100)) for doc_id, _ in CLEAN_DOCS + TOXIC_DOCS]
    pq.write_table(
        make_arrow_table(f"doc_id bigint, text string{EXTRA_COLUMNS_DDL}", rows),
        warehouse_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table("doc_id bigint, toxic bigint", labels),
        warehouse_dir / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", [(1, ITEM)]),
        warehouse_dir / "benchmark.parquet",
    )
    return str(warehouse_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    warehouse_dir = write_warehouse(tmp_path, ROWS)
    docs_df = documents(spark, ROWS, EXTRA_COLUMNS_DDL)
    expected_ids = [row[0] for row in ROWS]
    expected_dtypes = docs_df.dtypes
    dropped_ids_per_stage = [
        [doc_id for doc_id, _ in TOXIC_DOCS],
        [300, 301, 901, 902, None, 903],
        [],
        [500],
    ]
    for (_, transform), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_per_stage
    ):
        docs_df = stage(transform(spark, docs_df, warehouse_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes
        assert_rows(docs_df.select("doc_id"), zip(expected_ids))

    tokenized_rows = corpus_pipeline.STAGES[-1][1](
        spark, docs_df, warehouse_dir
    ).collect()
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) and row.score == {1: "mine"}
        for row in tokenized_rows
    )
    (changed_row,) = [row for row in tokenized_rows if tuple(row[:5]) not in ROWS]
    assert (
        changed_row.doc_id == 400
        and changed_row.n_chars
        == len(changed_row.text)
        < len(DUPLICATE_PASSAGE_DOC[1]) - len(PASSAGE) / 2
    )


@pytest.mark.parametrize("rows", [ROWS[:3], []])
def test_pipeline_runs_end_to_end(spark, tmp_path, rows):
    result_df = corpus_pipeline.run(spark, write_warehouse(tmp_path, rows))
    assert_rows(result_df.drop("token_ids", "n_tokens"), [(*row, True) for row in rows])
