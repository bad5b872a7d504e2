"""Detect toxic spans and score documents with a word-level linear-chain conditional random field (CRF).

The CRF is trained on word labels, which are first inferred if only document labels are available. Forward-backward
marginals give each word's probability of being toxic. Runs of high-probability words form the toxic spans, and a
logistic calibration curve maps the expected number of toxic words to the document score.

Training uses a sample of at most ``sample_bytes``. Scoring covers every word of every text and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.kernels import arrays, features
from reeltally.llm.kernels.crf import LabeledSequences, CrfTagger
from reeltally.llm.kernels.hashing import HashTable
from reeltally.llm.kernels.optimize import minimize
from reeltally.llm.kernels.texts import TextBlock, WordBlock
from reeltally.llm.support.blocks import (
    Columns,
    share,
    text_blocks,
    valid_text,
    with_text_metrics,
)
from reeltally.llm.support.sampling import (
    bounded_sample,
    collect_distinct,
    lot,
    text_cost,
)
from reeltally.operators.skew import salted_join
from reeltally.sources.scratch import stage

SAMPLE_BYTES = 16 << 20
# Number of passages sampled to train the CRF, and words per passage. Up to half contain a toxic word.
TRAINING_PASSAGES, PASSAGE_WORDS = 32_000, 16
REGULARIZATION = 0.3
THRESHOLD = 0.5

# A word or stem is a candidate cue if it occurs in two toxic texts and at least this fraction of its texts is toxic.
CUE_PRECISION = 0.6
# A candidate is accepted if it alone makes a text toxic with at least this probability.
CUE_STRENGTH = 0.15
STEM_LENGTHS = range(4, 9)

_EXCLUDED_SCORE = -50.0
_SCHEMA = "score double, toxic_words double, toxic_spans array<struct<start: int, end: int, probability: double>>"

# Returns a boolean toxicity label for each word in a block of the sample.
_Annotate = Callable[[TextBlock, WordBlock, pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A word ``tagger`` and a calibration ``curve`` that maps expected toxic word count and text length to a score."""

    tagger: CrfTagger
    curve: np.ndarray

    def judge(self, texts: TextBlock) -> Columns:
        """Return the score, expected toxic word count and toxic spans for each text."""
        words = WordBlock.plain(texts)
        probs = self.tagger.marginals(words)[:, 1]
        run_offsets = arrays.run_offsets(words.owners, probs >= THRESHOLD)
        max_probs = np.maximum.reduceat(probs, run_offsets[:-1])
        toxic_runs = np.flatnonzero(max_probs >= THRESHOLD)
        starts, ends = texts.char_spans(
            words.starts[run_offsets[toxic_runs]],
            words.ends[run_offsets[toxic_runs + 1] - 1],
        )
        spans = arrays.struct_array(
            start=starts, end=ends, probability=np.minimum(max_probs[toxic_runs], 1)
        )
        return {
            "score": _logistic(_calibration_features(words, probs) @ self.curve)
            * (np.diff(words.offsets) > 0),
            "toxic_words": words.total(probs),
            "toxic_spans": arrays.list_array(
                words.owners[run_offsets[toxic_runs]], len(texts), spans
            ),
        }


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> ToxicityModel:
    """Fit a model on ``(doc_id, text)`` documents and ``(doc_id, toxic)`` labels, where ``toxic`` is 1 or 0.

    Null ids and null labels are ignored, and conflicting labels resolve to toxic. If there are no toxic examples,
    the model predicts non-toxic for every text.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("label")
    )
    costs = stage(docs.select("doc_id", text_cost()))
    sampled_ids = bounded_sample(
        salted_join(costs, doc_labels, ["doc_id"]).withColumn("lot", lot("doc_id")),
        sample_bytes,
    )
    # Every sampled row counts against ``sample_bytes``, which bounds the number of broadcast ids.
    sample = collect_distinct(
        docs.select("doc_id", valid_text()).join(
            F.broadcast(sampled_ids.distinct()), "doc_id"
        )
    )
    return _fit(sample, partial(_is_cue, _find_cues(sample)))


def fit_from_spans(
    annotated: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> ToxicityModel:
    """Fit a model on ``text`` and its ``toxic_spans``, given as structs of ``start`` and ``end`` code point offsets.

    A word is toxic if it starts within a span. Null lists are treated as empty, and spans with nulls are ignored.
    """
    spans = F.filter(
        "toxic_spans", lambda span: (span["start"] >= 0) & (span["start"] < span["end"])
    )
    n_spans = F.zeroifnull(F.array_size(spans))
    sampling_cols = (
        (n_spans > 0).alias("label"),
        lot("text"),
        (text_cost() + 16 * n_spans).alias("cost"),
    )
    rows = annotated.select(valid_text(), spans.alias("spans"), *sampling_cols)
    return _fit(collect_distinct(bounded_sample(rows, sample_bytes)), _is_in_span)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5), ``toxic_words`` and ``toxic_spans``.

    Spans use code point offsets into ``text`` and report the maximum probability of their words. Null texts and
    texts without words score 0, and long texts are tagged as a single sequence. Scores depend only on the text, so
    duplicate rows score the same. Other columns pass through unless an output column has the same name. Empty
    input yields no rows.
    """
    broadcast_model = share(docs.sparkSession, model)
    scored = with_text_metrics(
        docs, lambda texts: broadcast_model.value.judge(texts), _SCHEMA
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _fit(sample: pa.RecordBatch, annotate: _Annotate) -> ToxicityModel:
    """Fit the tagger and calibration curve, processing the sample in blocks to keep memory close to the sample size."""
    passages = _sample_training_passages(sample, annotate)
    tagger = CrfTagger.fit(passages, 2, _extract_word_features, REGULARIZATION)
    if not passages.labels.any():
        return ToxicityModel(
            replace(tagger, biases=np.array([0, _EXCLUDED_SCORE])),
            np.array([0, 0, _EXCLUDED_SCORE]),
        )
    feature_matrix = np.vstack(
        [
            _calibration_features(words, tagger.marginals(words)[:, 1])
            for _, words, _ in _blocks(sample)
        ]
    )
    return ToxicityModel(
        tagger,
        _fit_calibration_curve(
            feature_matrix, _is_toxic(sample), sample["weight"].to_numpy()
        ),
    )


def _blocks(
    sample: pa.RecordBatch,
) -> Iterator[tuple[TextBlock, WordBlock, pa.RecordBatch]]:
    """Yield tokenized blocks of the sample. Always yields at least one, so an empty sample needs no special case."""
    for texts, rows in (
        text_blocks([sample])
        if len(sample)
        else [(TextBlock.of(sample["text"]), sample)]
    ):
        yield texts, WordBlock.plain(texts), rows


def _extract_word_features(spellings: pa.Array) -> Iterator[features.FeatureFamily]:
    yield features.whole_words(spellings)
    yield features.tags(pc.utf8_length(spellings).to_numpy())
    yield from features.prefixes(spellings, range(3, STEM_LENGTHS.stop))
    yield from features.suffixes(spellings, range(3, 5))


def _is_toxic(sample: pa.RecordBatch) -> np.ndarray:
    return sample["label"].to_numpy(zero_copy_only=False)


def _is_in_span(texts: TextBlock, words: WordBlock, rows: pa.RecordBatch) -> np.ndarray:
    word_positions = (words.owners << 32) + texts.char_spans(words.starts, words.ends)[
        0
    ]
    span_counts = pc.list_value_length(rows["spans"]).fill_null(0).to_numpy()
    base_offsets = arrays.parent_indices(arrays.lengths_to_offsets(span_counts)) << 32
    spans = rows["spans"].flatten()
    span_starts, span_ends = (
        np.sort(base_offsets + spans.field(name).to_numpy())
        for name in ("start", "end")
    )
    return np.searchsorted(span_starts, word_positions, "right") > np.searchsorted(
        span_ends, word_positions, "right"
    )


def _is_cue(
    cues: HashTable, _: TextBlock, words: WordBlock, rows: pa.RecordBatch
) -> np.ndarray:
    has_cue = np.zeros(len(words.spellings), bool)
    for word_ids, hashes in _candidate_cues(words.spellings):
        has_cue[word_ids] |= cues.get(hashes)
    return has_cue[words.ids] & _is_toxic(rows)[words.owners]


def _candidate_cues(spellings: pa.Array) -> Iterator[features.FeatureFamily]:
    yield features.whole_words(spellings)
    yield from features.prefixes(spellings, STEM_LENGTHS)


def _find_cues(sample: pa.RecordBatch) -> HashTable:
    """Build a lookup table that flags the words and stems that explain the toxic document labels.

    Uses a noisy-OR model fitted by expectation-maximization: each cue makes a text toxic with its own probability.
    Words that only co-occur with real cues, as in many near-duplicates of one toxic text, are explained away.
    """
    is_toxic = _is_toxic(sample)
    weights = sample["weight"].to_numpy()
    candidates = np.concatenate(
        [hashes for hashes, _ in _cue_occurrences(sample.filter(is_toxic))]
    )
    candidates.sort()
    candidates = _distinct(candidates[1:][candidates[1:] == candidates[:-1]])
    cue_lookup = HashTable(candidates, np.arange(len(candidates)), len(candidates))
    precision_margins = np.zeros(len(candidates) + 1)
    for hashes, text_indices in _cue_occurrences(sample):
        np.add.at(
            precision_margins,
            cue_lookup.get(hashes),
            (is_toxic[text_indices] - CUE_PRECISION) * weights[text_indices],
        )

    candidates = candidates[precision_margins[:-1] >= 0]
    occurrences = []
    cue_lookup = HashTable(candidates, np.arange(len(candidates)), -1)
    for hashes, text_indices in _cue_occurrences(sample):
        cue_ids = cue_lookup.get(hashes)
        occurrences.append((cue_ids[cue_ids >= 0], text_indices[cue_ids >= 0]))
    return HashTable(
        candidates,
        _estimate_cue_strengths(
            *map(np.concatenate, zip(*occurrences)), is_toxic, weights
        )
        >= CUE_STRENGTH,
        False,
    )


def _cue_occurrences(sample: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``(cue_hashes, text_indices)``, pairing each candidate cue with each text that contains it."""
    row_offset = 0
    for texts, words, _ in _blocks(sample):
        word_ids, word_text_indices = np.divmod(
            _distinct(words.ids << 32 | words.owners), 2**32
        )
        for cue_word_ids, hashes in _candidate_cues(words.spellings):
            word_to_cue = np.full(len(words.spellings), -1)
            unique_hashes, word_to_cue[cue_word_ids] = np.unique(
                hashes, return_inverse=True
            )
            pairs = word_to_cue[word_ids] << 32 | word_text_indices
            cue_ids, text_indices = np.divmod(_distinct(pairs[pairs >= 0]), 2**32)
            yield unique_hashes[cue_ids], row_offset + text_indices
        row_offset += len(texts)


def _estimate_cue_strengths(
    cues: np.ndarray, texts: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    # Add one non-toxic pseudocount per cue, so that redundant cues shrink toward zero.
    weights = weights / weights[is_toxic].max(initial=1)
    smoothed_counts = np.bincount(cues, weights[texts]) + 1
    strengths = 0.1 * smoothed_counts / (smoothed_counts + 20)
    for _ in range(100):
        toxic_probs = -np.expm1(
            np.bincount(texts, np.log1p(-strengths[cues]), len(is_toxic)) - 0.001
        )
        strengths = (
            strengths
            * np.bincount(cues, (is_toxic / toxic_probs)[texts])
            / smoothed_counts
        )
    return strengths


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[arrays.run_offsets(values)[:-1]]


def _sample_training_passages(
    sample: pa.RecordBatch, annotate: _Annotate
) -> LabeledSequences:
    """Sample random passages from each block in proportion to its size."""
    batches = []
    rng = np.random.default_rng(0)
    total_bytes = pc.sum(pc.binary_length(sample["text"])).as_py() or 1
    for texts, words, rows in _blocks(sample):
        is_toxic = annotate(texts, words, rows)
        quota = TRAINING_PASSAGES * len(texts.raw) // total_bytes
        _, starts, ends = arrays.split_ranges(
            words.offsets[:-1], words.offsets[1:], PASSAGE_WORDS
        )
        shuffled = rng.permutation(len(starts))
        has_toxic_word = np.logical_or.reduceat(is_toxic, starts)[shuffled]
        selected = np.append(
            shuffled[has_toxic_word][: quota // 2], shuffled[~has_toxic_word]
        )[:quota]
        word_indices = arrays.concat_ranges(starts[selected], ends[selected])
        batches.append(
            (
                words.spellings.take(words.ids[word_indices]),
                is_toxic[word_indices],
                (ends - starts)[selected],
            )
        )
    tokens, labels, lengths = zip(*batches)
    return LabeledSequences.of(
        pa.concat_arrays(tokens), np.concatenate(labels), np.concatenate(lengths)
    )


def _calibration_features(words: WordBlock, probs: np.ndarray) -> np.ndarray:
    """Return log1p of the expected toxic word count, log1p of the word count, and an intercept for each text."""
    lengths = np.diff(words.offsets)
    return np.column_stack(
        (np.log1p(words.total(probs)), np.log1p(lengths), np.ones(len(lengths)))
    )


def _fit_calibration_curve(
    feature_matrix: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    weights = weights / weights.mean()

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = feature_matrix @ coefficients
        loss = (
            weights @ (np.logaddexp(0, logits) - is_toxic * logits)
            + 0.01 * coefficients @ coefficients
        )
        return (
            loss,
            (weights * (_logistic(logits) - is_toxic)) @ feature_matrix
            + 0.02 * coefficients,
        )

    return minimize(objective, np.zeros(feature_matrix.shape[1]), 200)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
