"""Queries that run each corpus operator on a full warehouse table, as ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm import bpe, warc
from reeltally.llm.chunk_dedup import remove_repeated_chunks
from reeltally.llm.decontamination import flag_contaminated
from reeltally.llm.kneser_ney import KneserNeyModel
from reeltally.llm.language_id import fit_language_identifier, identify_languages
from reeltally.llm.lm_scoring import LanguageModel
from reeltally.llm.quality import assess_quality
from reeltally.llm.simhash import near_duplicate_groups
from reeltally.llm.suffix_dedup import remove_repeated_strings
from reeltally.llm.toxicity import ToxicityModel, fit_from_labels, score_toxicity
from reeltally.sources.scratch import create_scratch_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a warehouse table: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
    ``benchmark`` (item_id, text) or ``pages`` (page_id, url, html)."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int, fold: int) -> Column:
    """Flag documents assigned to ``fold`` by the CRC-32 of ``doc_id`` as a string. A null id is never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the warehouse, holding out the labels of one fifth of the documents."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(5, 0))
    return fit_from_labels(read_table(spark, data_dir, "documents"), labels)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and summarize each page's record with revisits resolved."""
    archive_dir = f"{create_scratch_folder(spark, 'warc')}/archives"
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir).withColumn(
        "payload_bytes", F.length("payload").cast("bigint")
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    reference_cols = ["record_id", "refers_to_record"]
    summary = records.select(
        "page_id", *payload_cols, *reference_cols, "record_type", "n_segments", "fault"
    )
    resolved = warc.resolve_revisits(summary, payload_cols)
    return resolved.select(
        "page_id", *payload_cols, "record_type", "refers_to", "n_segments", "fault"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        read_table(spark, data_dir, "documents"), bpe.load_codec(), packed=True
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return tokenized.select("doc_id", "n_tokens", *digests)


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, perplexity under a model fit on all documents, and filter result."""
    docs = read_table(spark, data_dir, "documents")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assessed = assess_quality(docs, KneserNeyModel.fit(docs))
    return assessed.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), fit_toxicity(spark, data_dir)
    )
    return scored.select(
        "doc_id", held_out(5, 0), "score", "predicted", "toxic_words", "toxic_spans"
    )


def chunk_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in earlier documents, and return the remaining text and the removed spans."""
    deduplicated = remove_repeated_chunks(read_table(spark, data_dir, "documents"))
    has_repeats = (F.col("n_removed") > 0).alias("has_repeats")
    return deduplicated.select(
        "doc_id", has_repeats, "n_removed", "removed_spans", "text"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def suffix_array_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents, and return removal counts and a digest of the rest."""
    deduplicated = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    remaining_bytes = F.coalesce("kept", F.lit(b""))
    return deduplicated.select(
        "doc_id",
        (F.length(remaining_bytes) + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2(remaining_bytes, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and neural models trained on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = LanguageModel.fit(docs.filter(~held_out(10, 0)))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out(10, 0),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, with the matching item and the location of the overlap."""
    flagged = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "overlap")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and single-language spans, training on two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~held_out(3, 1)))
    )
    return predictions.select(
        "doc_id", held_out(3, 1), "lang_pred", "score", "lang_spans"
    )
