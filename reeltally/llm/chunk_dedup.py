"""Deduplicate passages across documents using content-defined chunking.

A gear hash (Xia et al., "FastCDC", 2016) over a 16-byte rolling window determines chunk boundaries, so a passage
is split the same way regardless of its position, and an insertion only shifts nearby boundaries. Chunks are kept
small to track passage boundaries closely. A chunk that is too short to indicate duplication is hashed together
with the following chunks. Each digest is kept in the document with the lowest id and removed from all later ones.

Only digests and positions are shuffled to find duplicates. Duplicates that are colocated before the final shard
are resolved locally, so even a passage that appears in a third of the corpus does not cause shard skew.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.kernels.arrays import (
    group_minimum,
    concat_ranges,
    sliding_reduce,
    split_ranges,
)
from reeltally.llm.kernels.hashing import mix64
from reeltally.llm.kernels.texts import CONTINUATION_BYTES, WHITE_SPACE, TextBlock
from reeltally.llm.support.blocks import Columns
from reeltally.llm.support.identity import select_keyed_docs, take_doc_keys
from reeltally.llm.support.shards import Exchange, reroute_entries, text_shard_count
from reeltally.llm.support.spans import SPANS_SCHEMA, cut_spans

MIN_REPEAT_BYTES = 100

# The hash shifts by one bit per byte, so its window size in bytes equals its width in bits.
GEAR_WINDOW_BYTES = 16
# A chunk ends where this many leading hash bits are zero, unless the previous candidate boundary is less than
# MIN_CHUNK_BYTES away. This yields chunks of about 25 bytes.
MASK_BITS = 4
MIN_CHUNK_BYTES, MAX_CHUNK_BYTES = 8, 512
# A boundary is moved forward to the end of its word if that is at most this many bytes away.
WORD_BYTES = 24
# Low-entropy text may produce no hash boundaries, so chunks longer than this are split after every word.
LOW_ENTROPY_BYTES = 96

# Sentinel digest for a chunk that is already known to be a duplicate.
_KNOWN_DUPLICATE = 0


def remove_repeated_chunks(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove duplicate chunks from ``text`` and add ``removed_spans`` and ``n_removed``. No rows are dropped.

    Both columns are measured in UTF-8 bytes of the original text. Removed text is always part of a substring of at
    least ``min_bytes`` that also appears in a document with a lower ``doc_id``. Characters are never split. A few
    words may remain at either end of a passage. Duplicates within a single document are kept.

    Null, empty and short texts are returned unchanged; long texts are chunked in full. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Other columns pass through unless an output column has
    the same name. Empty input yields empty output. ``docs`` is scanned three times, so pass a materialized table.
    """
    rows = select_keyed_docs(docs)
    hash_chunks = partial(_hash_chunks, min_bytes)
    exchange = Exchange(
        f"digest bigint, {SPANS_SCHEMA}",
        hash_chunks,
        _mark_local_duplicates,
        _select_duplicate_chunks,
        SPANS_SCHEMA,
    )
    spans = exchange.run(rows, text_shard_count(rows))
    return cut_spans(docs, spans, "text").withColumn(
        "text", F.col("text").cast("string")
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit rolling hash ``hash = (hash << 1) + gear[byte]`` for each full 16-byte window."""
    gear = mix64(np.arange(256)).astype(np.uint16)
    return sliding_reduce(
        gear.take(data),
        GEAR_WINDOW_BYTES,
        lambda left, right, right_width: (left << right_width) + right,
    )


def chunk_bounds(texts: TextBlock) -> np.ndarray:
    """Return the sorted chunk boundaries of a block. Each text is chunked independently."""
    size = len(texts.raw)
    cut_points = (
        np.flatnonzero(gear_hashes(texts.data) >> (GEAR_WINDOW_BYTES - MASK_BITS) == 0)
        + GEAR_WINDOW_BYTES
    )
    cut_points = cut_points[
        cut_points - texts.offsets[texts.owners(cut_points - 1)] >= GEAR_WINDOW_BYTES
    ]
    cut_points = cut_points[np.diff(cut_points, prepend=0) >= MIN_CHUNK_BYTES]

    is_word_end = (
        np.diff(
            texts.among(WHITE_SPACE).view(np.int8),
            prepend=np.int8(0),
            append=np.int8(0),
        )
        > 0
    )
    is_word_end[texts.offsets] = True
    word_ends = np.flatnonzero(is_word_end)
    next_word_ends = word_ends[np.searchsorted(word_ends, cut_points)]
    bounds = _sorted_unique_positions(
        size,
        texts.offsets,
        np.where(next_word_ends - cut_points <= WORD_BYTES, next_word_ends, cut_points),
    )
    long_chunks = np.flatnonzero(np.diff(bounds) > LOW_ENTROPY_BYTES)
    bounds = _sorted_unique_positions(
        size,
        bounds,
        word_ends[
            concat_ranges(
                *np.searchsorted(
                    word_ends, (bounds[long_chunks], bounds[long_chunks + 1])
                )
            )
        ],
    )
    _, cut_points, _ = split_ranges(bounds[:-1], bounds[1:], MAX_CHUNK_BYTES)

    is_continuation = np.append(texts.among(CONTINUATION_BYTES), False)
    is_continuation[texts.offsets] = False
    for _ in range(3):
        cut_points += is_continuation[cut_points]
    return _sorted_unique_positions(size, texts.offsets, cut_points)


def _sorted_unique_positions(size: int, *positions: np.ndarray) -> np.ndarray:
    mask = np.zeros(size + 1, bool)
    mask[np.concatenate(positions)] = True
    return np.flatnonzero(mask)


def _extend_to_min_bytes(
    texts: TextBlock, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each chunk forward, and each text's last chunk backward, by whole chunks to at least ``min_bytes``."""
    bounds = chunk_bounds(texts)
    starts = bounds[:-1]
    starts = starts[starts + min_bytes <= texts.offsets[texts.owners(starts) + 1]]
    text_ends = texts.offsets[1:][np.diff(texts.offsets) >= min_bytes]
    last_starts = bounds[np.searchsorted(bounds, text_ends - min_bytes, "right") - 1]
    return np.append(starts, last_starts), np.append(
        bounds[np.searchsorted(bounds, starts + min_bytes)], text_ends
    )


def _hash_chunks(min_bytes: int, texts: TextBlock, rows: pa.RecordBatch) -> Columns:
    """Compute a 128-bit digest per chunk. One half is the shard key; the other is compared within the shard."""
    (starts, ends), raw = _extend_to_min_bytes(texts, min_bytes), texts.raw
    chunks = (
        raw[start:end] for start, end in zip(memoryview(starts), memoryview(ends))
    )
    shard_keys, digests = (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, chunks)), "<u8")
        .reshape(-1, 2)
        .T
    )
    row_indices = texts.owners(starts)
    return {
        **take_doc_keys(rows, row_indices),
        "route": shard_keys,
        "digest": np.maximum(digests, _KNOWN_DUPLICATE + 1).view(np.int64),
        "start": starts - texts.offsets[row_indices],
        "length": ends - starts,
    }


def _is_duplicate_chunk(chunks: pa.RecordBatch) -> np.ndarray:
    digests = chunks["digest"].to_numpy()
    ranks = chunks["rank"].to_numpy()
    return (digests == _KNOWN_DUPLICATE) | (ranks > group_minimum(ranks, digests))


def _mark_local_duplicates(chunks: pa.RecordBatch) -> Columns:
    is_duplicate = _is_duplicate_chunk(chunks)
    return {
        "route": reroute_entries(chunks, is_duplicate),
        "digest": np.where(is_duplicate, _KNOWN_DUPLICATE, chunks["digest"].to_numpy()),
    }


def _select_duplicate_chunks(chunks: pa.RecordBatch) -> pa.RecordBatch:
    return chunks.filter(_is_duplicate_chunk(chunks))
