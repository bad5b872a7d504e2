"""Word- and document-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes, character n-grams and lexicon entry. Each training document has a
single language label, so the CRF learns its transitions from synthetic passages that concatenate segments of
different documents. Forward-backward marginals then track language switches within a text.

Training uses a sample of at most ``sample_bytes``. Inference covers every word of every text and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.kernels import arrays, features
from reeltally.llm.kernels.crf import LabeledSequences, CrfTagger
from reeltally.llm.kernels.hashing import HashTable, string_hashes
from reeltally.llm.kernels.texts import TextBlock, WordBlock
from reeltally.llm.support.blocks import (
    BLOCK_BYTES,
    Columns,
    share,
    valid_text,
    with_text_metrics,
)
from reeltally.llm.support.sampling import (
    bounded_sample,
    collect_distinct,
    lot,
    text_cost,
)

UNDETERMINED = "und"

SAMPLE_BYTES = 8 << 20
# The sample is split into segments of up to STRETCH_WORDS words. Half of them, capped at TRAINING_STRETCHES, are
# concatenated in groups of three to train the CRF. The lexicon is built from the rest, so the CRF does not overfit it.
STRETCH_WORDS = 24
TRAINING_STRETCHES = 6000
STRETCHES_PER_PASSAGE = 3
REGULARIZATION = 3.0

_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: int, end: int, lang: string>>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A CRF ``tagger`` whose labels index into the alphabetically sorted ``languages``."""

    languages: list[str]
    tagger: CrfTagger

    def label(self, texts: TextBlock) -> Columns:
        """Return each text's dominant language, its expected fraction of the words, and the single-language spans."""
        words = _words_with_letters(texts)
        names = pa.array([*self.languages, UNDETERMINED])
        marginals = self.tagger.marginals(words)
        totals = np.column_stack([words.total(column) for column in marginals.T])
        n_words = np.diff(words.offsets)
        is_determined = (n_words > 0) & bool(self.languages)
        word_labels = marginals.argmax(axis=1)
        runs = arrays.run_offsets(words.owners, word_labels)
        starts, ends = texts.char_spans(
            words.starts[runs[:-1]], words.ends[runs[1:] - 1]
        )
        spans = arrays.struct_array(
            start=starts, end=ends, lang=names.take(word_labels[runs[:-1]])
        )
        return {
            "lang_pred": names.take(
                np.where(is_determined, totals.argmax(axis=1), len(self.languages))
            ),
            "score": np.minimum(totals.max(axis=1) / np.maximum(n_words, 1), 1)
            * is_determined,
            "lang_spans": arrays.list_array(words.owners[runs[:-1]], len(texts), spans),
        }


def fit_language_identifier(
    docs: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> LanguageIdentifier:
    """Train on ``(doc_id, text, lang)``; ``doc_id`` is only used for sampling. Rows with a null ``lang`` are skipped.

    With no labelled rows, the model reports every text as undetermined.
    """
    label = F.col("lang").cast("string").alias("label")
    rows = docs.select(
        valid_text(), label, lot("doc_id", F.octet_length("text")), text_cost()
    )
    sample = collect_distinct(bounded_sample(rows, sample_bytes))
    languages, doc_labels = np.unique(
        sample["label"].to_numpy(zero_copy_only=False), return_inverse=True
    )
    words = _words_with_letters(TextBlock.of(sample["text"]))
    rng = np.random.default_rng(0)
    labels = doc_labels[words.owners]
    n_labels = max(len(languages), 1)

    lengths = rng.integers(2, STRETCH_WORDS + 1, len(sample))
    _, starts, ends = arrays.split_ranges(
        words.offsets[:-1], words.offsets[1:], lengths
    )
    train_idx, lexicon_idx = np.split(
        rng.permutation(len(starts)), [min(TRAINING_STRETCHES, (len(starts) + 1) // 2)]
    )
    offsets = arrays.lengths_to_offsets((ends - starts)[train_idx])
    lengths = np.diff(offsets[:-1:STRETCHES_PER_PASSAGE], append=offsets[-1])
    positions = arrays.concat_ranges(starts[train_idx], ends[train_idx])
    passages = LabeledSequences.of(
        words.spellings.take(words.ids[positions]), labels[positions], lengths
    )
    lexicon = _build_lexicon(
        words, labels, arrays.concat_ranges(starts[lexicon_idx], ends[lexicon_idx])
    )
    return LanguageIdentifier(
        languages.tolist(),
        CrfTagger.fit(
            passages, n_labels, partial(_extract_features, lexicon), REGULARIZATION
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the expected fraction of words in that language) and ``lang_spans``.

    Span offsets are in code points of ``text``. Ties go to the first language in alphabetical order. A null text, or
    one with no letters, is ``und`` with score 0; a long text is tagged as a single sequence. Results depend only on
    the text, so duplicate rows get the same prediction. Other columns pass through unless an output column has the
    same name. Empty input returns no rows.
    """
    broadcast_model = share(docs.sparkSession, model)
    # Memory use grows with words times languages, so use smaller blocks when there are many languages.
    block_bytes = BLOCK_BYTES * 4 // max(len(model.languages), 4)
    return with_text_metrics(
        docs, lambda texts: broadcast_model.value.label(texts), _SCHEMA, block_bytes
    )


def _words_with_letters(texts: TextBlock) -> WordBlock:
    words = WordBlock.plain(texts)
    return words.having(pc.match_substring_regex(words.spellings, r"\pL"))


def _build_lexicon(
    words: WordBlock, labels: np.ndarray, positions: np.ndarray
) -> HashTable:
    """Map each word at ``positions`` to an integer encoding its most common language, frequency and exclusivity."""
    occurrences = pa.table(
        {
            "word": string_hashes(words.spellings)[words.ids[positions]],
            "label": labels[positions],
        }
    )
    label_counts = occurrences.group_by(["word", "label"]).aggregate(
        [([], "count_all")]
    )
    label_counts = label_counts.sort_by(
        [("word", "ascending"), ("count_all", "descending"), ("label", "ascending")]
    )
    hashes, languages, counts = (
        label_counts[name].to_numpy() for name in ("word", "label", "count_all")
    )
    run_starts = arrays.run_offsets(hashes)[:-1]
    totals = np.add.reduceat(counts, run_starts)
    frequency = np.digitize(totals, (2, 5, 50))
    exclusivity = np.digitize(counts[run_starts] / totals, (0.6, 0.9))
    return HashTable(
        hashes[run_starts],
        1 + languages[run_starts] * 16 + frequency * 4 + exclusivity,
        0,
    )


def _extract_features(
    lexicon: HashTable, spellings: pa.Array
) -> Iterator[features.FeatureFamily]:
    yield features.tags(lexicon.get(string_hashes(spellings)))
    yield from features.prefixes(spellings, range(1, 5))
    yield from features.suffixes(spellings, range(1, 5))
    yield from features.ngrams(spellings, 3)
