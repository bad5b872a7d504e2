"""Look up titles and genres by movie id in a catalog that may have duplicate or missing ids.

The catalog grows with the data, so these joins have no broadcast hints: Spark broadcasts it only while it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.totals import METRIC_COLUMNS


def _canonical_title() -> Column:
    return F.coalesce(F.max("title"), F.lit("")).alias("title")


def unique_titles(movies: DataFrame) -> DataFrame:
    """Deduplicate to one ``(movie_id, title)`` row per id, keeping the maximum title, or ``''`` if there is none.

    Using the maximum makes the result independent of row order.
    """
    return movies.groupBy("movie_id").agg(_canonical_title())


def title_conflicts(movies: DataFrame) -> DataFrame:
    """Return ``unique_titles`` plus each id's ``row_count`` and number of distinct titles (``title_count``)."""
    return movies.groupBy("movie_id").agg(
        _canonical_title(),
        F.count("*").alias("row_count"),
        F.count_distinct("title").alias("title_count"),
    )


def attach_titles(stats: DataFrame, movies: DataFrame) -> DataFrame:
    """Full outer join per-movie ``stats`` with the catalog, adding ``title`` and ``in_catalog``.

    Ids missing from the catalog get the title ``''``. Counts and sums default to 0 for ids without reviews.
    """
    joined = stats.join(unique_titles(movies), "movie_id", "full")
    filled_metrics = {
        name: F.coalesce(name, F.lit(0))
        for name in METRIC_COLUMNS
        if name in stats.columns
    }
    return joined.withColumns(
        {
            **filled_metrics,
            "title": F.coalesce("title", F.lit("")),
            "in_catalog": F.col("title").isNotNull(),
        }
    )


def with_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title`` to a DataFrame already reduced to a few rows per movie. Missing titles default to ``''``."""
    return df.join(unique_titles(movies), "movie_id", "left").fillna({"title": ""})


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return distinct ``(movie_id, genre)`` pairs from all catalog rows, with genres trimmed and lowercased."""
    exploded = movies.select(
        "movie_id", F.explode(F.split("genres", r"\|")).alias("piece")
    )
    genres = exploded.select("movie_id", F.lower(F.trim("piece")).alias("genre"))
    return genres.filter(F.col("genre") != "").distinct()
