"""Composite keys that identify and order documents, even when ids are null or duplicated.

``rank`` is the ``doc_id``, with nulls last. ``variant`` is a hash of the text, so that a result for one text is
never applied to another with the same id. The hash is 64 bits because millions of texts may share an id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.support.blocks import Columns, unused_column_name

DOC_KEY_COLUMNS = ["rank", "variant"]
DOC_KEY_SCHEMA = "rank bigint, variant bigint"
MAX_RANK = 2**63 - 1


def doc_key_exprs() -> dict[str, Column]:
    """Return the expressions that derive ``rank`` and ``variant`` from ``doc_id`` and ``text``."""
    return {
        "rank": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_RANK)),
        "variant": F.xxhash64("text"),
    }


def select_keyed_docs(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text, rank, variant)`` for each document."""
    return docs.select("doc_id", F.col("text").cast("string")).withColumns(
        doc_key_exprs()
    )


def take_doc_keys(rows: pa.RecordBatch, indices: np.ndarray) -> Columns:
    """Return ``rank`` and ``variant`` for the rows at ``indices``."""
    return {name: rows[name].to_numpy()[indices] for name in DOC_KEY_COLUMNS}


def join_doc_results(
    docs: DataFrame, results: DataFrame, distinct: bool = False
) -> tuple[DataFrame, str]:
    """Left join ``results`` to ``docs`` as a nullable struct column, and return the DataFrame and that column's name.

    If ``distinct`` is set, deduplicate the documents by id and text.
    """
    join_keys = {
        unused_column_name(docs, name): column
        for name, column in doc_key_exprs().items()
    }
    result_col = unused_column_name(docs, "found")
    keyed_docs = docs.withColumns(join_keys)
    if distinct:
        keyed_docs = keyed_docs.dropDuplicates(list(join_keys))
    keyed_results = results.select(
        *DOC_KEY_COLUMNS, F.struct(*results.drop(*DOC_KEY_COLUMNS).columns)
    ).toDF(*join_keys, result_col)
    return (
        keyed_docs.join(keyed_results, list(join_keys), "left").drop(*join_keys),
        result_col,
    )
