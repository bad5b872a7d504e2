"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998) over the bytes of a corpus.

Modelling UTF-8 bytes needs no vocabulary or word boundaries, so the model is language-agnostic and nothing is out of
vocabulary. It also rules out hot keys: a context has at most 256 continuations. Spark counts every n-gram of every
text and nothing is pruned.

The model is a table of shards, each a set of arrays sorted by hash. An entry is an n-gram or a context:

- ``value``: an n-gram's log10 probability, or a context's log10 back-off weight;
- ``gain``: the change in log10 probability from including the entry. Gains are additive, so shards can be queried
  independently.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.llm.kernels.arrays import list_array, run_offsets, sliding_reduce
from reeltally.llm.kernels.hashing import HashTable, mix64
from reeltally.llm.kernels.texts import TextBlock
from reeltally.llm.support.blocks import Columns
from reeltally.llm.support.counts import Counts, count_keys, collect_most_frequent
from reeltally.sources.scratch import frees_its_stages, release, stage

ORDER = 5
SHARD_ENTRIES = 65_536
# Maximum entries held in memory on each worker (about 70 MB). The rest are looked up in their shards.
MAX_RESIDENT_ENTRIES = 3_000_000
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too regular to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

SCORES_SCHEMA = "n_predicted bigint, log_probability double, pending array<bigint>"

# Start- and end-of-text markers. Neither byte occurs in valid UTF-8.
START, END = 0xFE, 0xFF
_UNIFORM_PROBABILITY = 1 / 255
# Key layout, from the low bits up: at most seven n-gram bytes, the n-gram order, and a context flag.
_ORDER_SHIFT, _CONTEXT_FLAG = 56, 1 << 60
_SHARD_SCHEMA = "shard int, hash array<bigint>, count array<bigint>, value array<double>, gain array<double>"


@dataclass(frozen=True)
class ResidentModel:
    """A model's most frequent entries, held in memory. ``complete`` is true if all entries are included."""

    order: int
    values: HashTable
    complete: bool

    def score(self, texts: TextBlock) -> Columns:
        """Return the ``SCORES_SCHEMA`` columns for each text.

        The log10 probability excludes the gains of the ``pending`` keys, which must be looked up in the shards.
        """
        ngrams = _extract_ngrams(self.order, texts)
        offsets = texts.offsets + np.arange(len(texts) + 1)
        scores = self.values.get(mix64(ngrams | self.order << _ORDER_SHIFT))
        missing = np.flatnonzero(np.isnan(scores))
        scores[missing] = 0
        pending = [(missing[:0], ngrams[:0])]
        for order in range(self.order, 0, -1):
            suffixes = ngrams[missing] & _low_bytes_mask(order)
            contexts = suffixes >> 8 | order << _ORDER_SHIFT | _CONTEXT_FLAG
            backoffs = self.values.get(mix64(contexts))
            if not self.complete:
                absent = np.isnan(backoffs)
                pending += [
                    (missing, suffixes | order << _ORDER_SHIFT),
                    (missing[absent], contexts[absent]),
                ]
            lower_order = self.values.get(
                mix64(suffixes & _low_bytes_mask(order - 1) | order - 1 << _ORDER_SHIFT)
            )
            scores[missing] += np.nan_to_num(backoffs) + np.nan_to_num(lower_order)
            missing = missing[np.isnan(lower_order)]
        scores[missing] += math.log10(_UNIFORM_PROBABILITY)

        positions, keys = map(np.concatenate, zip(*pending))
        sort_indices = np.argsort(positions, kind="stable")
        text_indices = np.searchsorted(offsets, positions[sort_indices], "right") - 1
        return {
            "n_predicted": np.diff(offsets),
            "log_probability": np.add.reduceat(scores, offsets[:-1]),
            "pending": list_array(text_indices, len(texts), keys[sort_indices]),
        }


@dataclass(frozen=True)
class KneserNeyModel:
    """A byte n-gram model of the given ``order``, hash-partitioned into ``n_shards`` rows of ``shards``."""

    order: int
    n_shards: int
    shards: DataFrame

    @classmethod
    def fit(cls, docs: DataFrame, order: int = ORDER) -> KneserNeyModel:
        """Fit on the whole ``text`` column. Null text is treated as empty, and empty input gives a uniform model."""
        if not 1 <= order <= 7:
            raise ValueError("order must be from 1 to 7")
        entries = _estimate_model_entries(docs, order)
        n_shards = entries.count() // SHARD_ENTRIES + 1
        entries_by_shard = entries.withColumn("shard", _shard_id(n_shards)).groupBy(
            "shard"
        )
        shards = stage(entries_by_shard.applyInArrow(_pack_sorted_shard, _SHARD_SCHEMA))
        release(entries)
        return cls(order, n_shards, shards)

    def save(self, path: str) -> None:
        """Write the model as Parquet to a new directory."""
        self.shards.withColumns(
            {"order": F.lit(self.order), "n_shards": F.lit(self.n_shards)}
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KneserNeyModel:
        """Load a model written by ``save``."""
        saved = spark.read.parquet(path)
        order, n_shards = saved.select("order", "n_shards").first() or (1, 1)
        return cls(order, n_shards, saved.drop("order", "n_shards"))

    def resident(self, limit: int = MAX_RESIDENT_ENTRIES) -> ResidentModel:
        """Collect up to ``limit`` of the most frequent entries into an in-memory model for the workers."""
        entries = self.shards.select(F.inline(F.arrays_zip("hash", "count", "value")))
        top, complete = collect_most_frequent(entries, limit)
        return ResidentModel(
            self.order,
            HashTable(top["hash"].to_numpy(), top["value"].to_numpy(), np.nan),
            complete,
        )

    def gains(self, keys: DataFrame) -> DataFrame:
        """Return ``(key, log_probability)`` with the gain of each pending key found in the model."""

        def lookup_gains(requested: pa.Table, shard: pa.Table) -> pa.Table:
            hashes, gains = (
                shard[name].combine_chunks().flatten().to_numpy()
                for name in ("hash", "gain")
            )
            key_gains = HashTable(hashes, gains, 0).get(
                mix64(requested["key"].to_numpy())
            )
            return pa.table(
                {"key": requested["key"], "log_probability": key_gains}
            ).filter(pa.array(key_gains != 0))

        keys_by_shard = (
            keys.distinct()
            .withColumn("shard", _shard_id(self.n_shards))
            .groupBy("shard")
        )
        cogrouped = keys_by_shard.cogroup(
            self.shards.select("shard", "hash", "gain").groupBy("shard")
        )
        return cogrouped.applyInArrow(
            lookup_gains, "key bigint, log_probability double"
        )


def estimate_discounts(count_freqs: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if not all(count_freqs.get(k) for k in (1, 2, 3, 4)):
        return FALLBACK_DISCOUNTS
    ratio = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
    estimates = tuple(
        k - (k + 1) * ratio * count_freqs[k + 1] / count_freqs[k] for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _low_bytes_mask(count: int) -> int:
    return (1 << 8 * count) - 1


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(n_shards)).cast("int")


def _extract_ngrams(order: int, texts: TextBlock) -> np.ndarray:
    """Return the n-gram ending at each byte and at each end-of-text marker, packed into an int64."""
    padding = np.array([START] * (order - 1) + [END], np.uint8)
    pad_positions = np.column_stack(
        [texts.offsets[:-1]] * (order - 1) + [texts.offsets[1:]]
    )
    padded = np.insert(texts.data, pad_positions.ravel(), np.tile(padding, len(texts)))
    ngrams = sliding_reduce(
        padded.astype(np.int64),
        order,
        lambda left, right, width: left << 8 * width | right,
    )
    return ngrams[padded[order - 1 :] != START]


def _count_ngrams(order: int, texts: TextBlock) -> Counts:
    ngrams = np.sort(_extract_ngrams(order, texts))
    runs = run_offsets(ngrams)
    return ngrams[runs[:-1]], np.diff(runs)


@frees_its_stages
def _estimate_model_entries(docs: DataFrame, order: int) -> DataFrame:
    counts = stage(
        _compute_adjusted_counts(count_keys(docs, partial(_count_ngrams, order)), order)
    )
    return _interpolate_orders(stage(_apply_discounts(counts, order)), order)


def _compute_adjusted_counts(counts: DataFrame, max_order: int) -> DataFrame:
    """Derive ``(order, gram, count, adjusted)`` for all orders from the highest-order ``counts``.

    Below ``max_order``, ``adjusted`` is the continuation count: the number of distinct bytes that precede the
    n-gram. N-grams that begin with the start marker keep their raw count.
    """
    levels = [
        counts.select(F.lit(max_order), "key", "count", "count").toDF(
            "order", "gram", "count", "adjusted"
        )
    ]
    for order in range(max_order - 1, 0, -1):
        is_text_start = F.shiftright("gram", 8 * (order - 1)) == START
        suffixes = levels[-1].select(
            F.col("gram").bitwiseAND(_low_bytes_mask(order)).alias("gram"), "count"
        )
        suffix_counts = suffixes.groupBy("gram").agg(
            F.sum("count").alias("count"), F.count("*").alias("preceded")
        )
        adjusted = (
            F.when(is_text_start, F.col("count"))
            .otherwise(F.col("preceded"))
            .alias("adjusted")
        )
        levels.append(
            suffix_counts.select(F.lit(order).alias("order"), "gram", "count", adjusted)
        )
    return reduce(DataFrame.union, levels)


def _apply_discounts(counts: DataFrame, max_order: int) -> DataFrame:
    """Add each n-gram's discounted conditional probability (``share``) and its context's ``backoff`` weight."""
    count_freqs = (
        counts.filter(F.col("adjusted") <= 4)
        .groupBy("order", "adjusted")
        .count()
        .collect()
    )
    table = [
        estimate_discounts({k: n for level, k, n in count_freqs if level == order})
        for order in range(1, max_order + 1)
    ]
    discount = F.lit([list(row) for row in table])[F.col("order") - 1][
        F.least("adjusted", F.lit(3)).cast("int") - 1
    ]
    context_window = Window.partitionBy("order", F.shiftright("gram", 8))
    total = F.sum("adjusted").over(context_window)
    return counts.select(
        "order",
        "gram",
        "count",
        ((F.col("adjusted") - discount) / total).alias("share"),
        (F.sum(discount).over(context_window) / total).alias("backoff"),
    )


def _interpolate_orders(discounted: DataFrame, max_order: int) -> DataFrame:
    """Interpolate each order with the next lower one and return ``(key, count, value, gain)``."""
    order_bits = F.shiftleft(F.col("order").cast("bigint"), _ORDER_SHIFT)
    contexts = discounted.groupBy(
        (order_bits + F.shiftright("gram", 8) + _CONTEXT_FLAG).alias("key")
    )
    log_backoff = F.log10(F.max("backoff"))
    parts = [
        contexts.agg(
            F.sum("count").alias("count"),
            log_backoff.alias("value"),
            log_backoff.alias("gain"),
        )
    ]
    level = discounted.filter(F.col("order") == 1).withColumn(
        "lower", F.lit(_UNIFORM_PROBABILITY)
    )
    backoff_probability = F.col("backoff") * F.col("lower")
    probability = F.col("share") + backoff_probability
    value = F.log10(probability)
    gain = F.log10(probability / backoff_probability)
    for order in range(1, max_order + 1):
        parts.append(level.select(order_bits + F.col("gram"), "count", value, gain))
        next_level = discounted.filter(F.col("order") == order + 1)
        next_level = next_level.withColumn(
            "tail", F.col("gram").bitwiseAND(_low_bytes_mask(order))
        )
        level = next_level.join(
            level.select("gram", probability).toDF("tail", "lower"), "tail"
        )
    return reduce(DataFrame.union, parts)


def _pack_sorted_shard(entries: pa.Table) -> pa.Table:
    hashes = mix64(entries["key"].to_numpy())
    order = np.argsort(hashes)
    columns = {"hash": hashes.view(np.int64)} | {
        name: entries[name].to_numpy() for name in ("count", "value", "gain")
    }
    return pa.table(
        {"shard": entries["shard"][:1]}
        | {name: [values[order]] for name, values in columns.items()}
    )
