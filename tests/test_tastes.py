"""Tests that genres are exploded only after the shuffle and that partition sizes stay bounded."""

from __future__ import annotations

from pyspark.sql import functions as F

from reeltally.models.genres import infer_genres
from reeltally.models.tastes import genre_tastes
from reeltally.operators import skew
from reeltally.operators.catalog import movie_genres
from reeltally.operators.totals import audiences
from tests.volume import generate_random_reviews, measure_shuffle_bytes


def catalog(spark, num_movies: int):
    genre_cols = (
        F.concat(F.lit("genre "), F.pmod(F.xxhash64("id", F.lit(i)), F.lit(20)))
        for i in range(3)
    )
    return spark.range(num_movies).select(
        F.col("id").alias("movie_id"), F.concat_ws("|", *genre_cols).alias("genres")
    )


def test_genre_votes_are_not_exploded_before_shuffle(spark):
    reviews_df = generate_random_reviews(spark, 1000, 30, 2000)
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: infer_genres(catalog(reviews_df.sparkSession, 2000), reviews_df),
        )
        < 130 * 30_000
    )


def test_genre_tastes_partition_count_scales_with_viewers(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000, raising=False)
    viewers_df = audiences(generate_random_reviews(spark, 2000, 10, 500))
    genres_df = movie_genres(catalog(viewers_df.sparkSession, 500))
    tastes_df = genre_tastes(
        viewers_df, genres_df, skew.HotKeys(viewers_df, ["movie_id"])
    )
    views_per_partition = [
        views
        for _, views in tastes_df.groupBy(F.spark_partition_id())
        .sum("movies")
        .collect()
    ]
    assert sum(views_per_partition) == viewers_df.join(genres_df, "movie_id").count()
    assert max(views_per_partition) < 5000


def test_viewer_deduplication_keeps_partition_sizes_bounded(spark, monkeypatch, capsys):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000)
    reviews_df = generate_random_reviews(spark, 2000, 10, 500)
    viewers_df = audiences(reviews_df)
    rows_per_partition = [
        count
        for _, count in viewers_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(rows_per_partition)
        == reviews_df.select("user_id", "movie_id").distinct().count()
    )
    assert max(rows_per_partition) < 1200
    viewers_df.explain()
    assert "Aggregate" not in capsys.readouterr().out.rpartition("Exchange")[2]
