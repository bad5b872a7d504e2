"""Byte-pair encoding (BPE) and decoding of documents.

Rows are processed independently, with no shuffle. Workers receive the codec, whose size scales with its vocabulary.
Duplicate rows are preserved, empty input yields empty output, and other columns pass through unless an output
column has the same name. Null text is encoded as an empty string. Texts are never truncated.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.kernels.byte_pairs import BytePairCodec
from reeltally.llm.kernels.texts import TextBlock
from reeltally.llm.support.blocks import (
    Columns,
    share,
    with_computed_columns,
    with_text_metrics,
)


def load_codec(
    filename: str = "byte_bpe_50k.json", directory: str | None = None
) -> BytePairCodec:
    """Load a codec from a tokenizer file on the submitting machine. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return BytePairCodec.from_file(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
    )


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode ``text``, adding ``token_ids`` and ``n_tokens``. Special tokens are recognized but never inserted."""
    shared_codec = share(docs.sparkSession, codec)
    encoded = with_text_metrics(
        docs,
        lambda texts: {"token_ids": shared_codec.value.encode(texts)},
        "token_ids array<int>",
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def decode(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``. A null array yields an empty string; null and unknown ids are skipped."""
    shared_codec = share(encoded.sparkSession, codec)
    ids = F.col("token_ids").cast("array<int>")
    return with_computed_columns(
        encoded,
        ids,
        lambda id_lists: {"decoded": shared_codec.value.decode(id_lists)},
        "decoded string",
    )


def round_trip(
    docs: DataFrame, codec: BytePairCodec, packed: bool = False
) -> DataFrame:
    """Encode and decode in a single pass, using one Python worker per task instead of two.

    If ``packed`` is true, ``token_ids`` is binary: little-endian uint32 values, as stored in training files.
    """
    shared_codec = share(docs.sparkSession, codec)

    def encode_and_decode(texts: TextBlock) -> Columns:
        ids = shared_codec.value.encode(texts)
        offsets = ids.offsets.to_numpy().astype(np.int64)
        output_ids = (
            TextBlock(
                ids.values.to_numpy().astype("<u4").tobytes(), 4 * offsets
            ).to_arrow()
            if packed
            else ids
        )
        return {
            "token_ids": output_ids,
            "n_tokens": np.diff(offsets),
            "decoded": shared_codec.value.decode(ids),
        }

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint, decoded string"
    return with_text_metrics(docs, encode_and_decode, schema)
