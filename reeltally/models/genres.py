"""Infer a movie's genre from the other movies its users have reviewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.models.tastes import genre_tastes
from reeltally.operators.catalog import movie_genres
from reeltally.operators.ordering import top_per_group, with_row_numbers
from reeltally.operators.skew import HotKeys, lookup_join, estimate_partitions
from reeltally.operators.totals import audiences
from reeltally.sources.scratch import frees_its_stages, stage

# Smoothing term added to each user's movie count, so that users with only a few movies carry little weight.
TASTE_DAMPING = 5

# Votes for a genre are divided by its overall frequency raised to this power. At 0, common genres always win;
# at 1, rare genres win through noise.
FREQUENCY_DISCOUNT = 0.7

# Votes are fixed-point integers (millionths), so that a movie's own contribution can be subtracted exactly.
VOTE_UNITS = 1_000_000

_TARGET_COLUMNS = ["movie_id", "audience", "has_genres"]


@frees_its_stages
def infer_genres(
    movies: DataFrame, reviews: DataFrame, audience_above: int = 10
) -> DataFrame:
    """For each movie with more than ``audience_above`` users, predict the genre most overrepresented among them.

    Each user votes with the genres of their *other* movies. A movie's own genres are excluded from every
    count used in its prediction (leave-one-out), so the prediction can be used to validate them. Movies with
    no votes fall back to the most common genre among the other movies.
    """
    viewers = stage(audiences(reviews))
    genres = stage(movie_genres(movies))
    hot_movies = HotKeys(viewers, ["movie_id"])
    tastes = stage(genre_tastes(viewers, genres, hot_movies))
    targets = stage(
        viewers.groupBy("movie_id")
        .agg(F.count("*").alias("audience"))
        .filter(F.col("audience") > audience_above)
        .join(
            genres.groupBy("movie_id").agg(F.count("*").alias("n_genres")),
            "movie_id",
            "left",
        )
        .withColumn("has_genres", F.col("n_genres").isNotNull())
    )
    frequencies = stage(
        with_row_numbers(
            _genre_frequencies(genres, tastes).orderBy(F.desc("titles"), "genre")
        )
    )
    genre_ranks = frequencies.select("genre", "place")
    own_ranks = (
        lookup_join(genres, genre_ranks, ["genre"])
        .groupBy("movie_id")
        .agg(F.collect_list("place").alias("own"))
    )
    vote_totals = stage(
        _compute_genre_votes(viewers, hot_movies, targets, tastes, genre_ranks)
        .union(_zero_vote_candidates(targets))
        .groupBy(*_TARGET_COLUMNS, "place")
        .agg(F.sum("votes").alias("votes"), F.sum("own_votes").alias("own_votes"))
        .filter(F.col("place") <= max(genre_ranks.count(), 1))
        .join(own_ranks, "movie_id", "left")
        .withColumn(
            "own", F.zeroifnull(F.array_contains("own", F.col("place")).cast("int"))
        )
    )

    is_own_genre = F.col("own")
    other_views = F.greatest(
        F.col("views") - is_own_genre * F.col("audience"), F.lit(1)
    )
    score = (F.col("votes") - is_own_genre * F.col("own_votes")) / F.pow(
        other_views, FREQUENCY_DISCOUNT
    )
    order_by = [score.desc(), (F.col("titles") - is_own_genre).desc(), "genre"]
    top_genres = top_per_group(
        lookup_join(vote_totals, frequencies, ["place"], "left"),
        ["movie_id"],
        order_by,
        1,
    )
    return top_genres.select(
        "movie_id", "has_genres", F.col("genre").alias("predicted_genre")
    )


def _compute_genre_votes(
    viewers: DataFrame,
    hot_movies: HotKeys,
    targets: DataFrame,
    tastes: DataFrame,
    genre_ranks: DataFrame,
) -> DataFrame:
    """Compute ``votes`` per movie, user and genre; ``own_votes`` is the movie's contribution if it has that genre.

    Each user's tastes are joined to their movies as one array, with each genre's rank (``place``) and count packed
    into a single integer. The array is exploded only after the shuffle, in the task that sums the movie's votes.
    """
    radix = genre_ranks.count() + 1
    num_partitions = estimate_partitions(viewers)
    hot_users = HotKeys(viewers, ["user_id"])
    packed_entry = F.col("movies") * radix + F.col("place")
    packed_tastes = (
        lookup_join(tastes, genre_ranks, ["genre"])
        .groupBy("user_id")
        .agg(
            F.max("movie_count").alias("movie_count"),
            F.sort_array(F.collect_list(packed_entry)).alias("taste"),
        )
    )
    by_user = hot_users.deal(viewers).repartition(num_partitions, *hot_users.part_keys)
    voters = by_user.join(hot_users.copy(packed_tastes), hot_users.part_keys).select(
        *packed_tastes.columns, "movie_id"
    )
    other_movie_count = F.col("movie_count") - F.col("has_genres").cast("int")
    vote_weight = F.floor(VOTE_UNITS / (other_movie_count + TASTE_DAMPING))
    return (
        hot_movies.deal(voters)
        .repartition(num_partitions, *hot_movies.part_keys)
        .join(hot_movies.copy(targets), hot_movies.part_keys)
        .withColumn("entry", F.explode("taste"))
        .select(
            *_TARGET_COLUMNS,
            (F.col("entry") % radix).alias("place"),
            (vote_weight * F.expr(f"entry DIV {radix}")).alias("votes"),
            vote_weight.alias("own_votes"),
        )
    )


def _zero_vote_candidates(targets: DataFrame) -> DataFrame:
    """Return zero-vote rows for each movie's fallback genres, or for a null genre if there are no genres.

    The fallback is the most common genre among the other movies. Excluding a movie only lowers the counts of its
    own genres, so the fallback is always in the top ``n_genres + 1``.
    """
    candidates = targets.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.zeroifnull("n_genres") + 1))
    )
    return candidates.select(*_TARGET_COLUMNS, "place", F.lit(0), F.lit(0))


def _genre_frequencies(genres: DataFrame, tastes: DataFrame) -> DataFrame:
    """Return ``(genre, titles, views)``: each genre's movie count and the sum of those movies' audience sizes."""
    counts = genres.select(
        "genre", F.lit(1).alias("titles"), F.lit(0).alias("views")
    ).union(tastes.select("genre", F.lit(0), "movies"))
    return counts.groupBy("genre").agg(
        F.sum("titles").alias("titles"), F.sum("views").alias("views")
    )
