"""Estimate the confidence that each movie's mean rating exceeds a threshold by bootstrapping its reviewers.

Users with the same rating count and sum are interchangeable, so each movie is reduced to a histogram with one bin
per combination (``kinds``), and a resample is one multinomial draw over it. Cost scales with the number of bins
rather than reviews. Movies with many bins are split into parts, which use a shared seed to allocate each
resample's draws consistently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.ratings import (
    AVG_RATING_THRESHOLD,
    COUNT_THRESHOLD,
    finite_rating,
)
from reeltally.operators.skew import HotKeys, estimate_partitions
from reeltally.sources.scratch import frees_its_stages, stage

# Enough resamples to keep the standard error of an estimated probability within 0.016.
RESAMPLES = 1000
KINDS_PER_PART = 2000
PERCENTILES = (5, 95)

_RESAMPLES_SCHEMA = "movie_id bigint, sums array<double>, counts array<double>"
_ESTIMATES_SCHEMA = (
    "movie_id bigint, chance_above double, avg_low double, avg_high double"
)


@frees_its_stages
def rating_confidence(
    reviews: DataFrame,
    count_above: int = COUNT_THRESHOLD,
    avg_above: float = AVG_RATING_THRESHOLD,
    resamples: int = RESAMPLES,
) -> DataFrame:
    """Bootstrap the mean rating of each movie with over ``count_above`` finite ratings by resampling its users.

    ``chance_above`` is the fraction of resampled means above ``avg_above``; ``avg_low`` and ``avg_high`` are their 5th
    and 95th percentiles. A sampled user contributes all their ratings of the movie. Each anonymous row is one user.
    """
    histogram = stage(_count_users_by_rating_totals(reviews))
    user_count = F.col("users")
    rating_count = F.sum(F.col("users") * F.col("ratings"))
    movie_stats = histogram.groupBy("movie_id").agg(
        rating_count.alias("rating_count"),
        F.sum(user_count).alias("reviewer_count"),
        (F.sum(user_count * F.col("total")) / rating_count).alias("avg_rating"),
        F.ceil(F.count("*") / KINDS_PER_PART).alias("parts"),
    )
    movie_stats = stage(movie_stats.filter(F.col("rating_count") > count_above))
    sorted_bins = F.sort_array(F.collect_list(F.struct("ratings", "total", "users")))
    parts = (
        HotKeys(histogram, ["movie_id"])
        .attach(histogram, movie_stats.select("movie_id", "parts"))
        .withColumn("part", F.pmod(F.xxhash64("ratings", "total"), "parts"))
        .repartition(estimate_partitions(histogram), "movie_id", "part")
        .groupBy("movie_id", "parts", "part")
        .agg(sorted_bins.alias("kinds"), F.sum(user_count).alias("size"))
    )
    estimates = _estimates(parts, avg_above, resamples)
    return movie_stats.drop("parts").join(estimates, "movie_id")


def _count_users_by_rating_totals(reviews: DataFrame) -> DataFrame:
    """Count users by movie, rating count and rating sum, returning ``(movie_id, ratings, total, users)``."""
    is_anonymous = F.col("user_id").isNull()
    n_rows = F.col("rows")
    bin_keys = F.when(is_anonymous, 1).otherwise(n_rows).alias("ratings"), F.coalesce(
        "single", "sum"
    ).alias("total")
    return (
        reviews.filter(finite_rating().isNotNull())
        .groupBy(
            "movie_id", "user_id", F.when(is_anonymous, F.col("rating")).alias("single")
        )
        .agg(F.count("*").alias("rows"), F.sum("rating").alias("sum"))
        .groupBy("movie_id", *bin_keys)
        .agg(F.sum(F.when(is_anonymous, n_rows).otherwise(1)).alias("users"))
    )


def _estimates(parts: DataFrame, avg_above: float, resamples: int) -> DataFrame:
    """Compute bootstrap estimates matching ``_ESTIMATES_SCHEMA``. Only resamples of multi-part movies are shuffled."""
    percentile_indices = np.percentile(
        np.arange(resamples), PERCENTILES, method="inverted_cdf"
    ).astype(int)

    # These functions are nested so they are pickled by value and executors do not need this package installed.
    def resample(
        seed: list[int], n_draws: int | np.ndarray, bins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts, sums, n_users = bins
        weights = (
            np.random.default_rng(seed)
            .multinomial(n_draws, n_users / n_users.sum(), resamples)
            .astype(float)
        )
        # Multiples of 0.25 sum exactly in any order. Otherwise, fix the order for consistent rounding across machines.
        is_exact = (
            not (sums % 0.25).any() and np.abs(sums).max() * np.max(n_draws) < 2**50
        )
        return (
            np.einsum("ij,j", weights, sums) if is_exact else (weights * sums).sum(1)
        ), np.einsum("ij,j", weights, counts)

    def resample_part(part: dict) -> tuple[np.ndarray, np.ndarray]:
        seed = part["movie_id"] % 2**64
        sizes = np.array(part["sizes"])
        shared_rng = np.random.default_rng([0, seed])
        n_draws = shared_rng.multinomial(sizes.sum(), sizes / sizes.sum(), resamples)[
            :, part["index"]
        ]
        bins = np.array([list(bin_row.values()) for bin_row in part["kinds"]], float).T
        return resample([1 + part["part"], seed], n_draws, bins)

    def summarize(movie_id: int, sums: np.ndarray, counts: np.ndarray) -> dict:
        means = np.sort(sums / counts)
        low, high = (
            (np.nan, np.nan)
            if np.isnan(means[-1])
            else means[percentile_indices].tolist()
        )
        probability = np.count_nonzero(means > avg_above) / resamples
        return {
            "movie_id": movie_id,
            "chance_above": probability,
            "avg_low": low,
            "avg_high": high,
        }

    def estimate_single_part(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.array(
                [field.to_numpy() for field in batch["kinds"].flatten().flatten()],
                float,
            )
            offsets = np.append(0, np.cumsum(batch["kinds"].value_lengths().to_numpy()))
            movies = zip(
                batch["movie_id"].to_pylist(),
                batch["size"].to_pylist(),
                offsets,
                offsets[1:],
            )
            yield pa.RecordBatch.from_pylist(
                [
                    summarize(
                        movie_id,
                        *resample([1, movie_id % 2**64], size, bins[:, start:end]),
                    )
                    for movie_id, size, start, end in movies
                ]
            )

    def resample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            sums, counts = resample_part(part)
            yield pa.record_batch(
                {"movie_id": [part["movie_id"]], "sums": [sums], "counts": [counts]}
            )

    def merge_parts(partials: pa.Table) -> pa.Table:
        sums, counts = (
            np.stack(partials[name].to_numpy()).sum(axis=0)
            for name in ("sums", "counts")
        )
        return pa.Table.from_pylist(
            [summarize(partials["movie_id"][0].as_py(), sums, counts)]
        )

    part_window = Window.partitionBy("movie_id").orderBy("part")
    full_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    part_cols = {
        "index": F.row_number().over(part_window) - 1,
        "sizes": F.collect_list("size").over(full_window),
    }
    partials = (
        parts.filter(F.col("parts") > 1)
        .withColumns(part_cols)
        .mapInArrow(resample_batches, _RESAMPLES_SCHEMA)
    )
    single_part_estimates = parts.filter(F.col("parts") == 1).mapInArrow(
        estimate_single_part, _ESTIMATES_SCHEMA
    )
    return single_part_estimates.union(
        partials.groupBy("movie_id").applyInArrow(merge_parts, _ESTIMATES_SCHEMA)
    )
