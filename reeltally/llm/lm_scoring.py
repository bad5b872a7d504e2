"""Score documents with a log-bilinear neural language model and a unigram baseline.

Text is tokenized on ASCII whitespace, with A-Z lowercased and one end token per document. Words are identified
by a 64-bit hash. Every training token is counted and trained on once per epoch: each task trains a replica of the
network on its partition, and the replicas' parameters are averaged (McDonald, Hall and Mann, 2010).

The most frequent words have their own embeddings. All others map to a single rare token, whose probability is
split in proportion to their smoothed counts, with one share reserved for unseen words. The model is therefore
normalized over the same vocabulary as the baseline.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.kernels.arrays import list_array
from reeltally.llm.kernels.hashing import HashTable, string_hashes
from reeltally.llm.kernels.log_bilinear import END_TOKEN, LogBilinear
from reeltally.llm.kernels.texts import TextBlock, WordBlock
from reeltally.llm.support.blocks import (
    Columns,
    share,
    text_blocks,
    valid_text,
    with_text_metrics,
)
from reeltally.llm.support.counts import (
    Counts,
    count_keys,
    collect_most_frequent,
    resolve_pending_keys,
)

VOCABULARY_SIZE = 16_384
EMBEDDING_DIM = 16
CONTEXT_SIZE = 3
# Number of random corpus splits per epoch. Network replicas are averaged after training on each split.
AVERAGING_ROUNDS = 3
SMOOTHING = 0.1
# Maximum number of word counts held in memory on each worker. The rest are looked up with a join.
MAX_RESIDENT_WORDS = 262_144
# Parameters are averaged in slices of PIECE_SIZE, first within groups of TASKS_PER_GROUP tasks, then across groups.
PIECE_SIZE, TASKS_PER_GROUP = 8192, 1000

_RARE_TOKEN = END_TOKEN + 1
_STATE_SLICES_SCHEMA = "piece bigint, team bigint, tokens bigint, state array<float>"
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, pending array<bigint>"


@dataclass(frozen=True)
class Scorer:
    """Worker-side scoring state: the network, token IDs by word hash, frequent word counts and corpus totals."""

    network: LogBilinear
    tokens: HashTable
    counts: HashTable
    n_texts: int
    smoothed_total: float
    smoothed_rare_total: float

    def score(self, texts: TextBlock) -> Columns:
        """Score each text, treating words missing from ``counts`` as unseen and listing their hashes in ``pending``."""
        words = WordBlock.of(texts.lower())
        hashes = string_hashes(words.spellings)
        n_tokens = np.diff(words.offsets) + 1
        tokens = self.tokens.get(hashes)
        counts = self.counts.get(hashes)
        network_scores = self.network.log_probabilities(
            *self.network.examples(tokens[words.ids], words.offsets)
        )
        network_scores = np.add.reduceat(
            network_scores, words.offsets[:-1] + np.arange(len(texts))
        ) / math.log(10)
        rare_scores = np.where(
            tokens == _RARE_TOKEN,
            np.log10((counts + SMOOTHING) / self.smoothed_rare_total),
            0,
        )
        unigram_scores = np.log10((counts + SMOOTHING) / self.smoothed_total)
        unigram_end_score = math.log10((self.n_texts + SMOOTHING) / self.smoothed_total)
        pending = np.flatnonzero((counts == 0)[words.ids])
        return {
            "n_tokens": n_tokens,
            "n_known": n_tokens
            - np.bincount(words.owners[pending], minlength=len(texts))
            - (self.n_texts == 0),
            "base_score": words.total(unigram_scores[words.ids]) + unigram_end_score,
            "score": words.total(rare_scores[words.ids]) + network_scores,
            "pending": list_array(
                words.owners[pending],
                len(texts),
                hashes[words.ids[pending]].view(np.int64),
            ),
        }


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model with a bounded-size ``scorer`` and a ``(key, count)`` DataFrame of all training words."""

    scorer: Scorer
    counts: DataFrame
    train_tokens: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary: int = VOCABULARY_SIZE,
        dimensions: int = EMBEDDING_DIM,
        context: int = CONTEXT_SIZE,
        epochs: int = 1,
        resident_words: int = MAX_RESIDENT_WORDS,
    ) -> LanguageModel:
        """Train on ``text`` for ``epochs`` full passes. Nulls are treated as empty, and rows are not deduplicated.

        With empty input, every word is unseen and the end token has probability 0.5.
        """
        counts = count_keys(docs, _count_words)
        n_texts = docs.count()
        n_words, n_distinct = counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        top_words, _ = collect_most_frequent(counts, max(resident_words, vocabulary))
        top_words = top_words.sort_by([("count", "descending"), ("key", "ascending")])
        hashes = top_words["key"].to_numpy()
        frequencies = top_words["count"].to_numpy()
        vocab_counts = frequencies[: vocabulary - _RARE_TOKEN - 1]
        tokens = HashTable(
            hashes[: len(vocab_counts)],
            np.arange(len(vocab_counts)) + _RARE_TOKEN + 1,
            _RARE_TOKEN,
        )

        rare_total = (
            n_words
            - vocab_counts.sum()
            + SMOOTHING * (n_distinct - len(vocab_counts) + 1)
        )
        network = LogBilinear(
            np.append([n_texts + SMOOTHING, rare_total], vocab_counts + SMOOTHING),
            dimensions,
            context,
        )
        for round_idx in range(epochs * AVERAGING_ROUNDS):
            in_round = (
                F.pmod(
                    F.xxhash64("doc_id", F.octet_length("text")),
                    F.lit(AVERAGING_ROUNDS),
                )
                == round_idx % AVERAGING_ROUNDS
            )
            network = _train_round(docs.filter(in_round), network, tokens, round_idx)

        total = n_words + n_texts + SMOOTHING * (n_distinct + (n_texts > 0) + 1)
        scorer = Scorer(
            network,
            tokens,
            HashTable(hashes, frequencies, 0),
            n_texts,
            total,
            rare_total,
        )
        return cls(scorer, counts, n_words + n_texts)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for every row, ignoring extra input columns.

        ``n_known`` counts the tokens seen in training. Both scores are log10 probabilities of the whole text:
        ``base_score`` under smoothed unigram counts, ``score`` under the network. Null or empty text is scored as a
        single end token. ``doc_id`` is passed through, so it may be null or duplicated. Empty input returns no rows.
        """
        scorer = share(docs.sparkSession, self.scorer)
        input_df = docs.select("doc_id", "text")
        scored_df = with_text_metrics(
            input_df, lambda texts: scorer.value.score(texts), _SCORES_SCHEMA
        ).drop("text")
        correction = F.log10(1 + F.col("count") / SMOOTHING)
        corrections_df = self.counts.select(
            "key", F.lit(1), correction, correction
        ).toDF("key", "n_known", "base_score", "score")
        return resolve_pending_keys(scored_df, lambda _: corrections_df)


def _count_words(texts: TextBlock) -> Counts:
    words = WordBlock.of(texts.lower())
    return string_hashes(words.spellings), np.bincount(
        words.ids, minlength=len(words.spellings)
    )


def _train_round(
    docs: DataFrame, network: LogBilinear, tokens: HashTable, round_idx: int
) -> LogBilinear:
    """Train a replica of ``network`` on each partition and average the replicas, weighted by token count."""
    shared_model = share(docs.sparkSession, (network, tokens))

    def train_replica(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (base_network, token_lookup), partition_id = (
            shared_model.value,
            TaskContext.get().partitionId(),
        )
        replica = base_network.with_state(base_network.state)
        rng = np.random.default_rng([round_idx, partition_id])
        n_tokens = 0
        for texts, _ in text_blocks(partition):
            words = WordBlock.of(texts.lower())
            replica.train(
                *replica.examples(
                    token_lookup.get(string_hashes(words.spellings))[words.ids],
                    words.offsets,
                ),
                rng,
            )
            n_tokens += len(words) + len(texts)
        if n_tokens:
            starts = np.arange(0, len(replica.state), PIECE_SIZE)
            metadata = [
                starts,
                np.full(len(starts), partition_id // TASKS_PER_GROUP),
                np.full(len(starts), n_tokens),
            ]
            state = pa.ListArray.from_arrays(
                np.append(starts, len(replica.state)), replica.state
            )
            yield pa.record_batch(
                [*metadata, state], ["piece", "team", "tokens", "state"]
            )

    slices_df = docs.select(valid_text()).mapInArrow(
        train_replica, _STATE_SLICES_SCHEMA
    )
    for group_keys in (["piece", "team"], ["piece"]):
        slices_df = slices_df.groupBy(*group_keys).applyInArrow(
            _average_replicas, _STATE_SLICES_SCHEMA
        )
    state = (
        slices_df.toArrow()
        .sort_by("piece")["state"]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )
    return network.with_state(state) if len(state) else network


def _average_replicas(copies: pa.Table) -> pa.Table:
    states = (
        copies["state"].combine_chunks().flatten().to_numpy().reshape(len(copies), -1)
    )
    token_counts = copies["tokens"].to_numpy()
    aggregates = {
        "tokens": [token_counts.sum()],
        "state": [np.average(states, axis=0, weights=token_counts).astype(np.float32)],
    }
    return pa.table(
        {"piece": copies["piece"][:1], "team": copies["team"][:1], **aggregates}
    )
