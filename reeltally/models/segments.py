"""Cluster active users into segments by the genres they review."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltally.models.tastes import genre_tastes
from reeltally.operators.catalog import movie_genres
from reeltally.operators.ordering import with_row_numbers
from reeltally.operators.skew import HotKeys, salted_join
from reeltally.operators.totals import audiences
from reeltally.sources.scratch import release, stage


@dataclass(frozen=True)
class Segments:
    """``members`` are ``(user_id, movie_count, segment)``; ``centers`` are ``(segment, size, genre, share)``."""

    members: DataFrame
    centers: DataFrame


def reviewer_taste_segments(
    movies: DataFrame,
    reviews: DataFrame,
    num_segments: int = 8,
    movie_count_threshold: int = 10,
    seed: int = 1,
) -> Segments:
    """Run k-means on the genre shares of users with more than ``movie_count_threshold`` movies."""
    viewers = stage(audiences(reviews))
    genre_shares = stage(
        genre_tastes(viewers, movie_genres(movies), HotKeys(viewers, ["movie_id"]))
        .filter(F.col("movie_count") > movie_count_threshold)
        .withColumn(
            "share",
            F.col("movies") / F.sum("movies").over(Window.partitionBy("user_id")),
        )
    )
    profiles = taste_profiles(genre_shares)
    if profiles.isEmpty():
        members = profiles.withColumn("segment", F.lit(0))
    else:
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            maxIter=50,
            tol=1e-3,
            featuresCol="profile",
            predictionCol="segment",
        )
        members = kmeans.fit(profiles).transform(profiles)
    members = stage(members.select("user_id", "movie_count", "segment"))
    release(viewers, profiles)
    segment_sizes = members.groupBy("segment").agg(F.count("*").alias("size"))
    share_sums = (
        genre_shares.join(members, "user_id")
        .groupBy("segment", "genre")
        .agg(F.sum("share").alias("share"))
    )
    centers = segment_sizes.join(share_sums, "segment").withColumn(
        "share", F.col("share") / F.col("size")
    )
    return Segments(members, centers)


def taste_profiles(genre_shares: DataFrame) -> DataFrame:
    """Return ``(user_id, movie_count, profile)``, where ``profile`` is a sparse vector of the user's genre shares."""
    genres = with_row_numbers(genre_shares.select("genre").distinct().orderBy("genre"))
    entries = F.sort_array(
        F.collect_list(
            F.struct((F.col("place") - 1).cast("int").alias("index"), "share")
        )
    )
    users = (
        salted_join(genre_shares, genres, ["genre"])
        .groupBy("user_id", "movie_count")
        .agg(entries.alias("entries"))
    )
    # No built-in function creates a sparse vector, so write its Parquet struct and read it back as a VectorUDT.
    vector_fields = f"0Y AS type, {genres.count()} AS size, entries.index AS indices, entries.share AS values"
    schema = StructType.fromDDL("user_id bigint, movie_count bigint").add(
        "profile", VectorUDT()
    )
    return stage(
        users.selectExpr(
            "user_id", "movie_count", f"struct({vector_fields}) AS profile"
        ),
        schema,
    )
