"""Quality filtering for documents that are too short, too repetitive, or perplexity outliers for their language.

Unusually high perplexity indicates noise; unusually low perplexity indicates a template or filler. The lower and
upper bounds are derived from the perplexity quartiles of each language.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.llm.kernels.arrays import is_duplicated, merge_spans
from reeltally.llm.kernels.hashing import mix64, window_hashes
from reeltally.llm.kernels.texts import (
    CONTINUATION_BYTES,
    WHITE_SPACE,
    TextBlock,
    WordBlock,
)
from reeltally.llm.kneser_ney import MAX_RESIDENT_ENTRIES, SCORES_SCHEMA, KneserNeyModel
from reeltally.llm.support.blocks import Columns, share, with_text_metrics
from reeltally.llm.support.counts import resolve_pending_keys
from reeltally.operators.skew import HotKeys
from reeltally.sources.scratch import frees_its_stages, stage

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"

# The outlier bounds lie this many interquartile ranges of log perplexity beyond the quartiles.
BAND_WIDTH = 3.0
# Histogram bin width. Quartiles are exact for log10 perplexities rounded down to a multiple of this.
RESOLUTION = 0.0005

_COUNTS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


@frees_its_stages
def assess_quality(
    docs: DataFrame,
    model: KneserNeyModel,
    band_width: float = BAND_WIDTH,
    resident_entries: int = MAX_RESIDENT_ENTRIES,
) -> DataFrame:
    """Compute quality metrics for each ``(doc_id, text, lang)`` row, including duplicates; other columns are ignored.

    - ``n_words``, ``word_chars``: number of words, split on ASCII whitespace, and their total length in code points.
    - ``n_symbols``: number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by an 8-gram that occurs more than once in the text.
    - ``base_failed``: the text has fewer than 20 words, or over 30% of them are in repeated 8-grams.
    - ``perplexity``: per-byte perplexity of the whole text and its end marker. Independent of ``resident_entries``.
    - ``min_perplexity``, ``max_perplexity``: inclusive bounds for the language, computed from its texts that pass
      the base rules. Null if no text passes.
    - ``kept``: the text passes the base rules and its perplexity is within the bounds.

    Null text is treated as empty and fails the base rules. A null ``lang`` is treated as a separate language,
    ``doc_id`` is passed through, and empty input returns no rows.
    """
    broadcast_model = share(docs.sparkSession, model.resident(resident_entries))
    metrics = with_text_metrics(
        docs.select("doc_id", "lang", "text"),
        lambda texts: {
            **_compute_quality_counts(texts),
            **broadcast_model.value.score(texts),
        },
        f"{_COUNTS_SCHEMA}, {SCORES_SCHEMA}",
    )
    n_words = F.col("n_words")
    derived_cols = {
        "base_failed": (n_words < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words),
        "perplexity": F.pow(10.0, -F.col("log_probability") / F.col("n_predicted")),
        "language": F.xxhash64("lang"),
    }
    scored = resolve_pending_keys(metrics.drop("text"), model.gains).withColumns(
        derived_cols
    )
    scored = stage(scored.drop("log_probability", "n_predicted"))
    bounds = _compute_perplexity_bands(scored.filter(~F.col("base_failed")), band_width)
    with_bounds = (
        HotKeys(scored, ["language"]).attach(scored, bounds, "left").drop("language")
    )
    is_in_range = F.col("perplexity").between(
        F.col("min_perplexity"), F.col("max_perplexity")
    )
    return with_bounds.withColumn("kept", ~F.col("base_failed") & is_in_range)


def _compute_perplexity_bands(scored: DataFrame, band_width: float) -> DataFrame:
    """Return ``(language, min_perplexity, max_perplexity)``. Sorts only per-language histograms, not documents."""
    histogram = scored.groupBy(
        "language", F.floor(F.log10("perplexity") / RESOLUTION).alias("bin")
    ).count()
    language_window = Window.partitionBy("language")
    cdf = F.sum("count").over(language_window.orderBy("bin")) / F.sum("count").over(
        language_window
    )

    def quantile_bin(probability: float) -> Column:
        return F.min(F.when(F.col("reached") >= probability, F.col("bin")))

    q1 = quantile_bin(0.25) * RESOLUTION
    q3 = (quantile_bin(0.75) + 1) * RESOLUTION
    margin = band_width * (q3 - q1)
    bounds = F.pow(10.0, q1 - margin).alias("min_perplexity"), F.pow(
        10.0, q3 + margin
    ).alias("max_perplexity")
    return histogram.withColumn("reached", cdf).groupBy("language").agg(*bounds)


def _compute_quality_counts(texts: TextBlock) -> Columns:
    words = WordBlock.of(texts)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": np.diff(texts.offsets)
        - texts.count(texts.among(WHITE_SPACE + CONTINUATION_BYTES)),
        "n_symbols": texts.count(texts.among(SYMBOLS)),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": _count_repeated_words(texts, words),
    }


def _count_duplicate_lines(texts: TextBlock, words: WordBlock) -> np.ndarray:
    lines = WordBlock.of(texts, b"\n")
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    keys = np.sort((lines.owners << 32 | lines.ids)[has_word])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(texts: TextBlock, words: WordBlock) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    starts = starts[
        is_duplicated(
            window_hashes(mix64(words.owners << 32 | words.ids), REPEAT_WINDOW)[starts]
        )
    ]
    text_indices, starts, ends = merge_spans(
        words.owners[starts], starts, starts + REPEAT_WINDOW
    )
    return np.bincount(text_indices, ends - starts, len(texts))
