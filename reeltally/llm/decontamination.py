"""Detect benchmark contamination in training documents using spaced seeds, which tolerate word substitutions.

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions (Ma, Tromp and Li,
"PatternHunter", 2002). The masks are lossless: for any placement of the allowed substitutions in a window, at least
one mask avoids them all. Document seeds are joined with benchmark seeds, and each hit is verified against the
context word hashes stored with the seed. A size-bounded Bloom filter drops nearly all non-matching seeds before
the join, so no text is shuffled.

A seed that occurs in many distinct benchmark contexts, such as a common question prefix, is a *hot* join key.
Instead of comparing its hits with every context, the surrounding windows are rehashed under every mask that
ignores exactly the allowed number of substitutions. Each resulting *heavy* seed matches at most one context.

Word matching ignores case and punctuation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.kernels.arrays import list_array
from reeltally.llm.kernels.hashing import GOLDEN_GAMMA, mix64, string_hashes
from reeltally.llm.kernels.texts import TextBlock, WordBlock
from reeltally.llm.support.blocks import (
    Columns,
    map_blocks,
    share,
    valid_text,
    with_computed_columns,
)
from reeltally.llm.support.identity import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    select_keyed_docs,
    take_doc_keys,
    join_doc_results,
)
from reeltally.operators.skew import broadcast_if_small, salted_join
from reeltally.sources.scratch import frees_its_stages, stage

# The Bloom filter uses 64 bits per seed, clamped to 1-16 MB. If it saturates, more false positives reach the join.
FILTER_BITS = (2**23, 2**27)
PROBE_SHIFTS = (0, 12, 24, 37)
# Seeds with more contexts than this are treated as hot keys. The value does not affect which documents are found.
CROWDED_CONTEXTS = 256

# Padding value for word positions before the start or after the end of a text.
_NO_WORD = 0
_HEAVY_SCHEMA = "heavy_seeds array<bigint>"
_VERIFIED = ["doc_id", *DOC_KEY_COLUMNS, "item_id", "substitutions", "start", "end"]


@dataclass(frozen=True)
class MatchTolerance:
    """Overlap criteria: ``window`` consecutive words of a benchmark item, with at most ``substitutions`` replaced.

    An item shorter than the window must match exactly and in full. An item shorter than every mask never matches,
    because it cannot be distinguished from a chance match.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110011")

    def __post_init__(self):
        placements = [
            {shift + pos for pos, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"no mask fits around substitutions at {substituted}")

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))

    @property
    def stretches(self) -> list[tuple[int, int]]:
        """The ``(start, length)`` of each slice of a seed's context that could be a full window or a shorter item."""
        starts = range(self.lead + 1)
        return [
            (start, length)
            for start in starts
            for length in range(self.window - start, self.window + 1)
        ]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return ``(doc_id, item_id, n_hits, substitutions, start, end)`` for each overlapping document-item pair.

    ``n_hits`` is the number of verified seeds, ``substitutions`` is the minimum over all windows, and ``start`` and
    ``end`` are code point offsets bounding the seeds. Passages shared by several items are attributed to the lowest
    ``item_id``, so a template common to many items and documents does not produce a cross product. This applies to
    items that share a seed's full context or, for hot seeds, just the matching words.
    """
    return _compute_overlaps(docs, benchmark, tolerance).drop(*DOC_KEY_COLUMNS)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and, for the item with the most hits, ``item_id`` and ``overlap``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``overlap`` holds the remaining ``find_overlaps``
    metrics; ties are broken by the lowest ``item_id``. Null and empty texts never match on either side, and long
    texts are searched in full. Rows with null or duplicate ids are evaluated on their own text. An empty benchmark
    flags nothing, and empty input yields empty output. Other columns pass through unless an output column has the
    same name.
    """
    metrics = F.struct("n_hits", "substitutions", "start", "end").alias("figures")
    best_match = F.min(
        F.struct((-F.col("n_hits")).alias("weakness"), "item_id", metrics)
    ).alias("strongest")
    doc_matches = (
        _compute_overlaps(docs, benchmark, tolerance)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.count("*").alias("n_items"), best_match)
    )
    joined, result_name = join_doc_results(docs, broadcast_if_small(stage(doc_matches)))
    result = F.col(result_name)
    flag_columns = {
        "contaminated": result.isNotNull(),
        "n_items": F.zeroifnull(result["n_items"]),
    }
    match_columns = {
        "item_id": result["strongest"]["item_id"],
        "overlap": result["strongest"]["figures"],
    }
    return joined.withColumns(flag_columns | match_columns).drop(result_name)


@frees_its_stages
def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    item_seeds = stage(_build_item_seeds(benchmark, tolerance))
    bloom = share(docs.sparkSession, _build_bloom_filter(item_seeds))

    def extract_candidate_seeds(texts: TextBlock, batch: pa.RecordBatch) -> Columns:
        row_indices, seeds = _extract_seeds(texts, tolerance, bloom.value)
        return {
            **seeds,
            **take_doc_keys(batch, row_indices),
            "doc_id": batch["doc_id"].take(row_indices),
        }

    keyed_docs = select_keyed_docs(docs).withColumns(
        {"doc_id": F.col("doc_id").cast("bigint"), "text": valid_text()}
    )
    schema = f"doc_id bigint, {DOC_KEY_SCHEMA}, seed bigint, around array<int>, start int, end int"
    hits = stage(map_blocks(keyed_docs, extract_candidate_seeds, schema).distinct())
    return (
        _verify_hits(hits, item_seeds, tolerance)
        .groupBy("doc_id", *DOC_KEY_COLUMNS, "item_id")
        .agg(
            F.count_distinct("start", "end").alias("n_hits"),
            F.min("substitutions").alias("substitutions"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )


def _verify_hits(
    hits: DataFrame, item_seeds: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Return the ``hits`` that are part of an overlap, with the matching item and substitution count."""
    hot_seeds = stage(
        item_seeds.groupBy("seed")
        .count()
        .filter(F.col("count") > CROWDED_CONTEXTS)
        .select("seed")
    )
    if hot_seeds.isEmpty():
        return _verify_hits_directly(hits, item_seeds, tolerance)
    regular_inputs = (
        salted_join(df, hot_seeds, ["seed"], "left_anti") for df in (hits, item_seeds)
    )
    hot_inputs = (
        salted_join(df, hot_seeds, ["seed"], "left_semi") for df in (hits, item_seeds)
    )
    return _verify_hits_directly(*regular_inputs, tolerance).union(
        _verify_hits_by_heavy_seeds(*hot_inputs, tolerance)
    )


def _verify_hits_directly(
    hits: DataFrame, item_seeds: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    compared = _with_substitutions(salted_join(hits, item_seeds, ["seed"]), tolerance)
    return compared.filter(F.col("substitutions") <= tolerance.substitutions).select(
        *_VERIFIED
    )


def _verify_hits_by_heavy_seeds(
    hits: DataFrame, item_seeds: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Verify hits by joining on heavy seeds, looking up each distinct word window once across all documents."""
    item_heavy_seeds = stage(_build_item_heavy_seeds(item_seeds, tolerance))
    bloom = share(hits.sparkSession, _build_bloom_filter(item_heavy_seeds))

    def compute_candidate_seeds(stretches: pa.ListArray) -> Columns:
        return _compute_heavy_seeds(tolerance, stretches, bloom.value)

    seeded = with_computed_columns(
        _explode_word_windows(hits, "around", tolerance),
        F.col("around"),
        compute_candidate_seeds,
        _HEAVY_SCHEMA,
    )
    candidates = stage(seeded.filter(F.size("heavy_seeds") > 0))
    lookup_seeds = (
        candidates.select("around", "heavy_seeds")
        .distinct()
        .select("around", F.explode("heavy_seeds").alias("seed"))
    )
    n_substitutions = F.size(
        F.array_remove(
            F.zip_with(
                "around", "expected", lambda actual, expected: actual != expected
            ),
            False,
        )
    )
    matches = salted_join(lookup_seeds, item_heavy_seeds, ["seed"]).groupBy(
        "around", "item_id"
    )
    return salted_join(
        candidates,
        matches.agg(F.min(n_substitutions).alias("substitutions")),
        ["around"],
    ).select(*_VERIFIED)


def _build_item_heavy_seeds(
    item_seeds: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Return one ``(seed, item_id, expected)`` row per heavy seed, with its lowest item id and that item's window."""
    required_length = F.least(
        F.size(F.array_remove("expected", _NO_WORD)), F.lit(tolerance.window)
    )
    windows = _explode_word_windows(
        item_seeds.withColumn("needed", required_length), "expected", tolerance
    )
    complete_windows = windows.filter(F.size("expected") == F.col("needed"))
    distinct_windows = complete_windows.groupBy("expected").agg(
        F.min("item_id").alias("item_id")
    )
    seeded = with_computed_columns(
        distinct_windows,
        F.col("expected"),
        partial(_compute_heavy_seeds, tolerance),
        _HEAVY_SCHEMA,
    )
    first_item = F.min(
        F.struct(F.col("item_id").isNull(), "item_id", "expected")
    ).alias("first")
    by_seed = (
        seeded.withColumn("seed", F.explode("heavy_seeds"))
        .groupBy("seed")
        .agg(first_item)
    )
    return by_seed.select("seed", "first.item_id", "first.expected")


def _explode_word_windows(
    seeds: DataFrame, context_col: str, tolerance: MatchTolerance
) -> DataFrame:
    """Explode ``context_col`` into one row per word window, dropping windows that extend beyond the text."""
    slices = F.array(
        *(
            F.slice(context_col, start + 1, length)
            for start, length in tolerance.stretches
        )
    )
    return seeds.withColumn(context_col, F.explode(slices)).filter(
        ~F.array_contains(context_col, _NO_WORD)
    )


def _compute_heavy_seeds(
    tolerance: MatchTolerance, stretches: pa.ListArray, bloom: np.ndarray | None = None
) -> Columns:
    """Hash each full window once per combination of ignored positions, and each shorter one once over all words."""
    positions = np.arange(tolerance.window)
    has_word = positions < pc.list_value_length(stretches).to_numpy()[:, None]
    words = np.full(has_word.shape, _NO_WORD, np.int32)
    words[has_word] = stretches.flatten().to_numpy()
    terms = mix64((positions << 32) + words)
    is_full_window = has_word[:, -1:]
    ignored = np.array(list(combinations(positions, tolerance.substitutions)), np.intp)
    seeds = (
        terms.sum(axis=1, keepdims=True)
        - terms[:, ignored].sum(axis=2) * is_full_window
    )
    row_indices, mask_indices = np.nonzero(
        is_full_window | (np.arange(len(ignored)) == 0)
    )
    row_indices, seeds = _apply_bloom_filter(
        row_indices, mix64(seeds[row_indices, mask_indices]), bloom
    )
    return {
        "heavy_seeds": list_array(row_indices, len(stretches), seeds.view(np.int64))
    }


def _build_item_seeds(benchmark: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    """Return one ``(seed, expected, item_id)`` row per distinct seed and context."""

    def extract_all_seeds(texts: TextBlock, batch: pa.RecordBatch) -> Columns:
        row_indices, seeds = _extract_seeds(texts, tolerance)
        return {
            "seed": seeds["seed"],
            "expected": seeds["around"],
            "item_id": batch["item_id"].take(row_indices),
        }

    items = benchmark.select(F.col("item_id").cast("bigint"), valid_text())
    seeds = map_blocks(
        items, extract_all_seeds, "seed bigint, expected array<int>, item_id bigint"
    )
    return seeds.groupBy("seed", "expected").agg(F.min("item_id").alias("item_id"))


def _extract_seeds(
    texts: TextBlock, tolerance: MatchTolerance, bloom: np.ndarray | None = None
) -> tuple[np.ndarray, Columns]:
    """Extract the seeds in a block that pass ``bloom``, returning their source row indices and the seed columns."""
    words = WordBlock.plain(texts)
    hashes = string_hashes(words.spellings)[words.ids]
    mask_results = []
    for mask_index, mask in enumerate(tolerance.masks):
        seeds = np.full(max(len(words) - len(mask) + 1, 0), mask_index, np.uint64)
        for pos in (pos for pos, bit in enumerate(mask) if bit == "1"):
            seeds *= GOLDEN_GAMMA
            seeds += hashes[pos : pos + len(seeds)]
        first_indices = words.window_starts(len(mask))
        first_indices, seeds = _apply_bloom_filter(
            first_indices, mix64(seeds[first_indices]), bloom
        )
        mask_results.append((seeds, first_indices, first_indices + len(mask) - 1))
    seeds, first_indices, last_indices = map(np.concatenate, zip(*mask_results))

    row_indices = words.owners[first_indices]
    width = tolerance.lead + tolerance.window
    hashes32 = np.maximum(hashes.astype(np.uint32), _NO_WORD + 1).view(np.int32)
    padded = np.insert(hashes32, np.repeat(words.offsets, width), _NO_WORD)
    contexts = np.lib.stride_tricks.sliding_window_view(padded, width)[
        first_indices + (row_indices + 1) * width - tolerance.lead
    ]
    starts, ends = texts.char_spans(
        words.starts[first_indices], words.ends[last_indices]
    )
    contexts = pa.ListArray.from_arrays(
        np.arange(len(first_indices) + 1) * width, contexts.ravel()
    )
    return row_indices, {
        "seed": seeds.view(np.int64),
        "around": contexts,
        "start": starts,
        "end": ends,
    }


def _apply_bloom_filter(
    indices: np.ndarray, seeds: np.ndarray, bloom: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``indices`` and ``seeds`` that pass the Bloom filter, or all of them if ``bloom`` is None."""
    for shift in PROBE_SHIFTS if bloom is not None else ():
        bits = seeds >> shift & 64 * len(bloom) - 1
        passed = np.flatnonzero(bloom[(bits >> 6).view(np.int64)] >> (bits & 63) & 1)
        indices, seeds = indices[passed], seeds[passed]
    return indices, seeds


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    min_bits, max_bits = FILTER_BITS
    n_bits = min(max(1 << (64 * seeds.count()).bit_length(), min_bits), max_bits)
    probes = F.array(
        *(
            F.shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
            for shift in PROBE_SHIFTS
        )
    )
    bits = seeds.select(F.explode(probes).alias("bit")).groupBy(
        F.shiftright("bit", 6).alias("cell")
    )
    cells = bits.agg(
        F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits")
    ).toArrow()
    bloom = np.zeros(n_bits // 64, np.int64)
    bloom[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bloom.view(np.uint64)


def _with_substitutions(hits: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    """Add the minimum substitution count over each hit's windows, or null if no window fits within both texts."""
    actual = F.col("around")
    expected = F.col("expected")
    positions = range(tolerance.lead + tolerance.window)
    if len(positions) > 62:
        raise ValueError("the window is too long for its shortest mask")

    def to_bitmask(conditions: list[Column]) -> Column:
        return reduce(
            add,
            (
                F.shiftleft(condition.cast("bigint"), pos)
                for pos, condition in enumerate(conditions)
            ),
        )

    comparison = F.struct(
        to_bitmask([actual[pos] != expected[pos] for pos in positions]).alias(
            "differing"
        ),
        to_bitmask([actual[pos] != _NO_WORD for pos in positions]).alias("in_text"),
        to_bitmask([expected[pos] != _NO_WORD for pos in positions]).alias("in_item"),
    )
    # Use a generator so that a downstream filter does not duplicate the comparison for every window, which would
    # make the generated code too large to compile.
    compared = hits.select("*", F.inline(F.array(comparison)))
    mismatches = F.col("differing")
    in_item = F.col("in_item")
    in_both = in_item.bitwiseAND(F.col("in_text"))
    window_masks = [
        (2**tolerance.window - 1) << shift for shift in range(tolerance.lead + 1)
    ]
    counts = [
        F.when(
            in_both.bitwiseAND(mask) == mask, F.bit_count(mismatches.bitwiseAND(mask))
        )
        for mask in window_masks
    ]
    short_item_match = F.when(
        (F.bit_count(in_item) < tolerance.window)
        & (mismatches.bitwiseAND(in_item) == 0),
        0,
    )
    return compared.withColumn("substitutions", F.least(*counts, short_item_match))
