"""Remove byte spans from documents."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.kernels.arrays import (
    list_array,
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    struct_array,
)
from reeltally.llm.kernels.texts import TextBlock
from reeltally.llm.support.blocks import (
    Columns,
    unused_column_name,
    with_computed_columns,
)
from reeltally.llm.support.identity import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    join_doc_results,
)

SPANS_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, length int"
_REMOVED_SCHEMA = "removed_spans array<struct<start: int, end: int>>, n_removed bigint"


def cut_spans(docs: DataFrame, spans: DataFrame, kept: str) -> DataFrame:
    """Add ``removed_spans`` (merged byte ranges), ``n_removed``, and the remaining bytes in the column named by ``kept``.

    ``spans`` may contain overlaps and duplicates. A document's length bounds its number of distinct spans, and only
    texts with spans are sent to Python. Null text stays null.
    """
    packed_span = F.shiftleft(F.col("start").cast("bigint"), 32) + F.col("length")
    joined, result_col = join_doc_results(
        docs,
        spans.groupBy(*DOC_KEY_COLUMNS).agg(F.collect_set(packed_span).alias("spans")),
    )
    text_bytes = F.col("text").cast("binary")
    has_spans = F.col(result_col).isNotNull()
    source = F.struct(
        F.when(has_spans, text_bytes).alias("text"),
        F.col(result_col)["spans"].alias("spans"),
    )
    remaining_col = unused_column_name(joined, "rest")
    cleaned = with_computed_columns(
        joined,
        source,
        partial(_cut_block_spans, remaining_col),
        f"{_REMOVED_SCHEMA}, {remaining_col} binary",
    )
    return cleaned.withColumn(
        kept, F.when(has_spans, F.col(remaining_col)).otherwise(text_bytes)
    ).drop(result_col, remaining_col)


def _cut_block_spans(kept: str, rows: pa.StructArray) -> Columns:
    texts = TextBlock.of(rows.field("text"))
    spans = rows.field("spans")
    starts, lengths = np.divmod(spans.flatten().to_numpy(), 2**32)
    text_indices = parent_indices(
        lengths_to_offsets(pc.list_value_length(spans).fill_null(0).to_numpy())
    )
    text_indices, starts, ends = merge_spans(text_indices, starts, starts + lengths)
    n_removed = np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64)
    remaining = np.delete(
        texts.data,
        concat_ranges(
            texts.offsets[text_indices] + starts, texts.offsets[text_indices] + ends
        ),
    )
    return {
        "removed_spans": list_array(
            text_indices, len(texts), struct_array(start=starts, end=ends)
        ),
        "n_removed": n_removed,
        kept: TextBlock(
            remaining.tobytes(), texts.offsets - lengths_to_offsets(n_removed)
        ).to_arrow(),
    }
