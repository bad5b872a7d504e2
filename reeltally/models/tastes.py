"""Count the movies each user has reviewed in each genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.operators.skew import HotKeys, estimate_partitions


def genre_tastes(
    viewers: DataFrame, genres: DataFrame, hot_movies: HotKeys
) -> DataFrame:
    """Return ``(user_id, genre, movies, movie_count)``: each user's movie count in that genre and in any genre.

    ``viewers`` must hold distinct ``(user_id, movie_id)`` rows and ``genres`` distinct ``(movie_id, genre)`` rows.
    """
    num_partitions = estimate_partitions(viewers)
    hot_users = HotKeys(viewers, ["user_id"])
    # Genres never contain the catalog's pipe delimiter, so a movie's genres can be shuffled as a single string.
    genre_lists = genres.groupBy("movie_id").agg(
        F.array_join(F.sort_array(F.collect_list("genre")), "|").alias("genres")
    )
    by_movie = hot_movies.deal(viewers).repartition(
        num_partitions, *hot_movies.part_keys
    )
    with_genres = by_movie.join(
        hot_movies.copy(genre_lists), hot_movies.part_keys
    ).select("user_id", "movie_id", "genres")
    # Append a null sentinel to each movie's genres so that one aggregation yields both per-genre and total counts.
    return (
        hot_users.deal(with_genres)
        .repartition(num_partitions, *hot_users.part_keys)
        .select(
            "user_id",
            F.explode(F.array_append(F.split("genres", r"\|"), F.lit(None))).alias(
                "genre"
            ),
        )
        .groupBy("user_id", "genre")
        .agg(F.count("*").alias("movies"))
        .withColumn("movie_count", F.max("movies").over(Window.partitionBy("user_id")))
        .filter(F.col("genre").isNotNull())
    )
