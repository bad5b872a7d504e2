"""Clean and tokenize raw documents, removing toxic text, near-duplicates, repeated passages and benchmark leaks.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
warehouse directory containing the labels and the benchmark. All stages but the last preserve the input columns,
regardless of their names. Every stage handles nulls in any column, text of any length, duplicate rows and empty input.

Usage: ``spark-submit corpus_pipeline.py WAREHOUSE OUT``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm import bpe
from reeltally.llm.chunk_dedup import remove_repeated_chunks
from reeltally.llm.decontamination import flag_contaminated
from reeltally.llm.queries import fit_toxicity, read_table
from reeltally.llm.simhash import drop_near_duplicates
from reeltally.llm.toxicity import score_toxicity
from reeltally.session import build_session
from reeltally.sources.scratch import release, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the warehouse's toxicity model. Documents with null or empty text are kept."""
    scored = score_toxicity(_nest_row_columns(docs), fit_toxicity(spark, sf_dir))
    return scored.filter(F.col("predicted") == 0).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest document id per SimHash group. Duplicate rows form one group, as do texts with no words."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and update ``n_chars``.

    A document is dropped if the removal leaves only whitespace. Documents with nothing removed are unchanged.
    """
    is_modified = F.col("n_removed") > 0
    deduplicated = remove_repeated_chunks(_nest_row_columns(docs)).filter(
        ~is_modified | F.col("text").rlike(r"\S")
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    return deduplicated.select(row.alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the warehouse's benchmark. Null and empty texts are kept."""
    flagged = flag_contaminated(
        _nest_row_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter(~F.col("contaminated")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag. Null text is treated as empty."""
    encoded = bpe.round_trip(docs, bpe.load_codec())
    return encoded.withColumn(
        "lossless", F.col("decoded") == F.coalesce("text", F.lit(""))
    ).drop("decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the warehouse's documents, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        previous = docs
        docs = stage(transform(spark, docs, sf_dir))
        release(previous)
    return docs


def _nest_row_columns(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text, row)``, nesting all columns in ``row`` to avoid name collisions with operator output."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean and tokenize the documents of a warehouse."
    )
    parser.add_argument(
        "warehouse",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out", help="new folder for the result")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.warehouse).write.parquet(args.out)


if __name__ == "__main__":
    main()
