"""Exact substring deduplication across documents using sharded suffix arrays.

A *window* is a substring of the minimum match length. Its *anchor* is the minimum hash of its half-length
substrings, so identical windows have the same anchor, and adjacent windows usually do too (Schleimer et al.,
"Winnowing", 2003). Partitioning windows by anchor therefore preserves every match between any two documents.

1. Shuffle only the anchors to find those shared by multiple documents. Other windows cannot be duplicates.
2. Send each run of windows with the same shared anchor to its shard as an *excerpt* of the text.
3. In each shard, deduplicate the excerpts and build a suffix array, by induced sorting, over those that still share
   an anchor. Group adjacent suffixes whose common prefix covers a full window, and remove that window from all but
   the group's earliest document.

To avoid skew, windows with a hot anchor are partitioned individually by their own hash. Duplicate anchors and
excerpts are combined before every shuffle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.kernels import arrays
from reeltally.llm.kernels.hashing import mix64, string_hashes, window_hashes
from reeltally.llm.kernels.suffix_array import permuted_common_prefixes, suffix_array
from reeltally.llm.kernels.texts import TextBlock
from reeltally.llm.support.blocks import Columns
from reeltally.llm.support.counts import collect_most_frequent
from reeltally.llm.support.identity import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    MAX_RANK,
    select_keyed_docs,
    take_doc_keys,
)
from reeltally.llm.support.shards import Exchange, reroute_entries, text_shard_count
from reeltally.llm.support.spans import SPANS_SCHEMA, cut_spans
from reeltally.operators.skew import MAX_HOT_KEYS
from reeltally.sources.scratch import release, stage

WINDOW_BYTES = 50

# These three settings only tune performance and do not affect results.
HOT_ANCHOR_TEXTS = 20_000
EXCERPT_WINDOWS = 64
SUFFIX_ARRAY_BYTES = 1 << 20


def remove_repeated_strings(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    hot_anchor_texts: int = HOT_ANCHOR_TEXTS,
) -> DataFrame:
    """Remove duplicate substrings and return only ``(doc_id, removed_spans, n_removed, kept)`` for every row.

    A byte of the UTF-8 text is removed if it is in a substring of length ``window_bytes`` that also occurs in a
    document with a smaller ``doc_id``. ``removed_spans`` are the maximal runs of such bytes. ``kept`` is binary
    because a span may end inside a multibyte character.

    Null text yields a null ``kept``. Empty and short texts are unchanged, and long texts are searched in full. Rows
    with the same id are not deduplicated against each other, and null ids sort last. Empty input yields no rows.
    ``docs`` is scanned three times, so pass a materialized table.
    """
    rows = select_keyed_docs(docs)
    n_shards = text_shard_count(rows)
    emit = partial(_emit_anchors, window_bytes)
    tag_schema = f"{DOC_KEY_SCHEMA}, tag int"
    anchor_exchange = Exchange(
        f"{tag_schema}, shared boolean",
        emit,
        _combine_anchors,
        _select_shared_anchors,
        tag_schema,
    )
    shared = stage(
        anchor_exchange.run(rows, n_shards)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_set("tag").alias("tags"))
    )

    emit = partial(
        _emit_excerpts, window_bytes, _collect_hot_tags(shared, hot_anchor_texts)
    )
    excerpt_schema = f"{SPANS_SCHEMA}, tag int, excerpt binary"
    excerpt_exchange = Exchange(
        excerpt_schema,
        emit,
        _combine_excerpts,
        partial(_find_duplicate_spans, window_bytes),
        SPANS_SCHEMA,
    )
    spans = excerpt_exchange.run(
        rows.join(shared, DOC_KEY_COLUMNS).sortWithinPartitions(*DOC_KEY_COLUMNS),
        n_shards,
    )
    # This join and the one above need the same rows and partitioning, so the texts are shuffled only once.
    return cut_spans(rows.drop(*DOC_KEY_COLUMNS), spans, "kept").drop("text")


def _find_anchor_runs(window: int, texts: TextBlock) -> tuple[np.ndarray, ...]:
    """Return ``(text_indices, anchors, starts, ends)`` for runs of window starts with the same anchor and text."""
    ngram_bytes = (window + 1) // 2
    hashes = window_hashes(texts.data, ngram_bytes)
    anchors = arrays.sliding_reduce(
        hashes, window - ngram_bytes + 1, lambda left, right, _: np.minimum(left, right)
    )
    start_limits = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
    is_boundary = np.zeros(len(texts.raw) + 1, bool)
    is_boundary[
        np.concatenate((arrays.run_offsets(anchors), texts.offsets, start_limits))
    ] = True
    bounds = np.flatnonzero(is_boundary)
    text_indices = texts.owners(bounds[:-1])
    valid_runs = np.flatnonzero(bounds[:-1] < start_limits[text_indices])
    # Minimum hashes are biased toward small values, so rehash them for a uniform distribution.
    return (
        text_indices[valid_runs],
        mix64(anchors[bounds[valid_runs]]),
        bounds[valid_runs],
        bounds[valid_runs + 1],
    )


def _anchor_tags(anchors: np.ndarray) -> np.ndarray:
    """Return the high 32 bits of each anchor. A collision only adds an excerpt to the suffix array search."""
    return (anchors >> 32).astype(np.uint32).view(np.int32)


def _emit_anchors(window: int, texts: TextBlock, rows: pa.RecordBatch) -> Columns:
    text_indices, anchors, _, _ = _find_anchor_runs(window, texts)
    return {
        **take_doc_keys(rows, text_indices),
        "route": anchors,
        "tag": _anchor_tags(anchors),
        "shared": np.zeros(len(text_indices), bool),
    }


def _combine_anchors(entries: pa.RecordBatch) -> Columns:
    """Mark anchors duplicated within a batch as shared, and route only the first occurrence to the anchor's shard."""
    indices = np.arange(len(entries))
    first_indices = arrays.group_minimum(indices, entries["route"].to_numpy())
    is_duplicated = np.bincount(first_indices)[first_indices] > 1
    return {
        "route": reroute_entries(entries, indices > first_indices),
        "shared": pc.or_(entries["shared"], is_duplicated),
    }


def _select_shared_anchors(entries: pa.RecordBatch) -> pa.RecordBatch:
    return entries.filter(
        pc.or_(entries["shared"], arrays.is_duplicated(entries["tag"].to_numpy()))
    )


def _collect_hot_tags(shared: DataFrame, hot_anchor_texts: int) -> np.ndarray:
    counts = shared.select(F.explode("tags").alias("tag")).groupBy("tag").count()
    hot_counts = stage(counts.filter(F.col("count") > hot_anchor_texts))
    hot_tags, _ = collect_most_frequent(hot_counts, MAX_HOT_KEYS)
    release(hot_counts)
    return hot_tags["tag"].to_numpy()


def _emit_excerpts(
    window: int, hot: np.ndarray, texts: TextBlock, rows: pa.RecordBatch
) -> Columns:
    """Emit the excerpts whose anchors are in their text's shared ``tags``."""
    text_indices, anchors, starts, ends = _find_anchor_runs(window, texts)
    tag_text_indices = arrays.parent_indices(
        arrays.lengths_to_offsets(pc.list_value_length(rows["tags"]).to_numpy())
    )
    shared_keys = pa.array((tag_text_indices << 32) + rows["tags"].flatten().to_numpy())
    selected = np.flatnonzero(
        pc.is_in((text_indices << 32) + _anchor_tags(anchors), shared_keys).to_numpy(
            zero_copy_only=False
        )
    )
    is_hot = np.isin(_anchor_tags(anchors[selected]), hot)
    run_indices, starts, ends = arrays.split_ranges(
        starts[selected], ends[selected], np.where(is_hot, 1, EXCERPT_WINDOWS)
    )
    text_indices = text_indices[selected][run_indices]
    routes = anchors[selected][run_indices]
    is_hot = is_hot[run_indices]

    ends, raw = ends + window - 1, texts.raw
    excerpt_bytes = (
        raw[start:end] for start, end in zip(memoryview(starts), memoryview(ends))
    )
    excerpts = pa.array(excerpt_bytes, pa.large_binary(), size=len(starts))
    routes[is_hot] = string_hashes(excerpts.filter(is_hot))
    span_columns = {
        "start": starts - texts.offsets[text_indices],
        "length": ends - starts,
    }
    return {
        **take_doc_keys(rows, text_indices),
        **span_columns,
        "route": routes,
        "tag": _anchor_tags(routes),
        "excerpt": excerpts,
    }


def _combine_excerpts(entries: pa.RecordBatch) -> Columns:
    """Clear the bytes of excerpts that duplicate an earlier document's excerpt in the batch, and reroute them."""
    excerpts = entries["excerpt"]
    ranks = entries["rank"].to_numpy()
    is_duplicate = ranks > arrays.group_minimum(
        ranks, excerpts.dictionary_encode().indices.to_numpy()
    )
    payloads = pc.if_else(is_duplicate, pa.scalar(b"", excerpts.type), excerpts)
    return {"route": reroute_entries(entries, is_duplicate), "excerpt": payloads}


def _find_duplicate_spans(window: int, entries: pa.RecordBatch) -> Columns:
    """Return the spans to remove from a shard's excerpts.

    Identical windows have the same tag, so a shard can be searched in batches of tags. An excerpt with a unique
    tag shares no window with any other excerpt.
    """
    encoded = entries["excerpt"].dictionary_encode()
    ranks = entries["rank"].to_numpy()
    ids = encoded.indices.to_numpy()
    sizes = pc.binary_length(encoded.dictionary).to_numpy()
    min_ranks = np.full(len(sizes), MAX_RANK)
    tags = np.empty(len(sizes), np.int32)
    np.minimum.at(min_ranks, ids, ranks)
    tags[ids] = entries["tag"].to_numpy()

    ids_by_tag = np.argsort(tags, kind="stable")
    ids_by_tag = ids_by_tag[arrays.is_duplicated(tags)[ids_by_tag]]
    bounds = arrays.run_offsets(tags[ids_by_tag])
    matches = [(ids_by_tag[:0],) * 3]
    for batch in arrays.batch_slices(
        arrays.lengths_to_offsets(sizes[ids_by_tag])[bounds], SUFFIX_ARRAY_BYTES
    ):
        batch_ids = ids_by_tag[bounds[batch.start] : bounds[batch.stop]]
        excerpt_indices, starts, ends = _find_duplicate_windows(
            window,
            TextBlock.of(encoded.dictionary.take(batch_ids)),
            min_ranks[batch_ids],
        )
        matches.append((batch_ids[excerpt_indices], starts, ends))
    excerpt_indices, starts, ends = arrays.merge_spans(
        *map(np.concatenate, zip(*matches))
    )

    # Matched spans apply to an excerpt's earliest document. In later documents the whole excerpt is a duplicate.
    is_duplicate = (ranks > min_ranks[ids]) | (sizes[ids] == 0)
    originals = np.flatnonzero(~is_duplicate)
    duplicates = np.flatnonzero(is_duplicate)
    span_offsets = arrays.lengths_to_offsets(
        np.bincount(excerpt_indices, minlength=len(sizes))
    )
    span_indices = arrays.concat_ranges(
        span_offsets[ids[originals]], span_offsets[ids[originals] + 1]
    )
    originals = np.repeat(originals, np.diff(span_offsets)[ids[originals]])
    excerpt_starts = entries["start"].to_numpy()
    return {
        **take_doc_keys(entries, np.append(originals, duplicates)),
        "start": np.append(
            excerpt_starts[originals] + starts[span_indices], excerpt_starts[duplicates]
        ),
        "length": np.append(
            (ends - starts)[span_indices], entries["length"].to_numpy()[duplicates]
        ),
    }


def _find_duplicate_windows(
    window: int, excerpts: TextBlock, ranks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return merged ``(excerpt_indices, starts, ends)`` spans of windows that also occur in a lower-rank excerpt."""
    # Shift bytes to 2..257, reserving 1 as the excerpt terminator and 0 as the final sentinel.
    text = np.append(
        np.insert(excerpts.data.astype(np.uint16) + 2, excerpts.offsets[1:], 1),
        np.uint16(0),
    )
    offsets = excerpts.offsets + np.arange(len(excerpts) + 1)
    suffixes = suffix_array(text)
    is_group_start = permuted_common_prefixes(text, suffixes)[suffixes] < window
    suffixes = suffixes[1:]
    group_offsets = np.flatnonzero(np.append(is_group_start[1:], True))
    excerpt_indices = arrays.parent_indices(offsets)[suffixes]
    duplicates = np.flatnonzero(
        ranks[excerpt_indices]
        > arrays.run_minimum(ranks[excerpt_indices], group_offsets)
    )
    duplicates = duplicates[
        suffixes[duplicates] + window < offsets[excerpt_indices[duplicates] + 1]
    ]
    starts = suffixes[duplicates] - offsets[excerpt_indices[duplicates]]
    return arrays.merge_spans(excerpt_indices[duplicates], starts, starts + window)
