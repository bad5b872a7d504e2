"""Find duplicate catalog entries by fuzzy title matching.

Each title is normalized to a key of letters, numbers and year. Two ids match if their numbers and year are equal
and their letters are either identical, or one typo apart and similar enough. This keeps sequels and remakes
separate. Candidates come from equi-joins on typo variants, which avoids an all-pairs comparison.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.operators.catalog import attach_titles, unique_titles
from reeltally.operators.components import connected_components
from reeltally.operators.ordering import with_row_numbers
from reeltally.operators.skew import filter_by_keys, salted_join
from reeltally.operators.totals import finite_totals
from reeltally.sources.scratch import frees_its_stages, stage

# English, French, Spanish, Italian, German and Dutch articles that catalogs move to the end of a title.
ARTICLES = (
    "the|an|a|les|le|la|l['’]|une|un|los|las|el|una|il|lo|gli|der|die|das|eine|ein|het"
)
EDITIONS = (
    r"(?:(?:\d+(?:st|nd|rd|th) )?anniversary|collector['’]?s|definitive|deluxe|director['’]?s|extended|final|limited"
    "|remastered|restored|special|theatrical|ultimate|uncut|unrated|widescreen) (?:cut|edition|version)"
    "|restored|remastered|extended|unrated|uncut"
)
ROMAN_DIGITS = {"i": 1, "v": 5, "x": 10, "l": 50, "c": 100, "d": 500, "m": 1000}

# Similarity is 1 - edit cost / length. In a short title, an insertion, deletion or substitution is more likely a
# different word than a typo. Transpositions rarely form a different word, so they cost less.
MIN_SIMILARITY = 0.85
TRANSPOSITION_COST = 0.4

_ROMAN_NUMERAL = "^m{0,3}(?:cm|cd|d?c{0,3})(?:xc|xl|l?x{0,3})(?:ix|iv|v?i{0,3})$"
_YEAR = r" ?\((\d{4})\)$"
_INSTALLMENT = r"(?:,? (?:part|pt|chapter|episode|volume|vol)\.?)? \w+"
_TRAILING_ARTICLE = rf"^(.+), ({ARTICLES})((?:{_INSTALLMENT})?(?:(?::| -| \().*)?)$"  # weir, the part 2: floods
_EDITION_LABELS = (
    rf"^(?:{EDITIONS}): ",  # restored: the weir
    rf" ?[(\[](?:{EDITIONS}|[^()\[\]]+ (?:cut|edition|version))[)\]]",  # the weir (festival cut)
    rf"(?::|,| -) (?:{EDITIONS})(?={_YEAR}|$)",  # the weir - extended edition
)

# Map accented Latin and Greek letters to their base forms, including letters with no Unicode decomposition.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, [*range(0x00C0, 0x0400), *range(0x1E00, 0x1F00)])
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
} | {"đ": "d", "ı": "i", "ł": "l", "ø": "o"}

_TITLE_KEY_COLUMNS = ["letters", "numbers", "year"]


@frees_its_stages
def match_duplicate_movies(movies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Map each movie id to its canonical film, with pooled review statistics and rank by descending review count.

    ``film_id`` is the film's lowest movie id and ``film_size`` is its number of ids. ``pooled_avg`` is the mean
    of the film's finite ratings. An id without a usable title is treated as a separate film.
    """
    movie_stats = stage(
        attach_titles(finite_totals(reviews), movies)
        .join(find_duplicate_movies(movies), "movie_id", "left")
        .withColumn("film_id", F.coalesce("film_id", "movie_id"))
    )
    film_stats = movie_stats.groupBy("film_id").agg(
        F.count("*").alias("film_size"),
        F.sum("review_count").alias("pooled_count"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated_count")).alias("pooled_avg"),
    )
    ranked = with_row_numbers(film_stats.orderBy(F.desc("pooled_count"), "film_id"))
    return salted_join(movie_stats, ranked, ["film_id"]).select(
        "movie_id",
        "title",
        "film_id",
        "film_size",
        "review_count",
        "pooled_count",
        "pooled_avg",
        "place",
    )


def find_duplicate_movies(movies: DataFrame) -> DataFrame:
    """Return ``(movie_id, film_id)`` for ids that have at least one duplicate.

    Only the title shown in reports is matched. Otherwise, an id reused for unrelated films would merge them.
    """
    title_keys = stage(_build_title_keys(unique_titles(movies))).filter(
        F.concat("letters", "numbers") != ""
    )
    agg_exprs = F.min("movie_id").alias("leader"), F.min("initials").alias("initials")
    distinct_keys = stage(title_keys.groupBy(*_TITLE_KEY_COLUMNS).agg(*agg_exprs))
    exact_matches = salted_join(title_keys, distinct_keys, _TITLE_KEY_COLUMNS).select(
        "movie_id", "leader"
    )
    edges = exact_matches.union(_find_typo_links(distinct_keys)).union(
        _find_missing_year_links(distinct_keys)
    )
    return connected_components(
        edges.filter(F.col("movie_id") != F.col("leader"))
    ).toDF("movie_id", "film_id")


def _normalize_title(title: Column) -> Column:
    """Lowercase a title, strip accents and edition labels, and collapse whitespace."""
    text = F.translate(
        F.lower(title),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    text = F.regexp_replace(text, r"\p{InCombiningDiacriticalMarks}", "")
    text = F.trim(F.regexp_replace(text, r"(?U)\s+", " "))
    return F.trim(F.regexp_replace(text, "|".join(_EDITION_LABELS), ""))


def _parse_roman_numeral(numeral: Column) -> Column:
    """Parse a well-formed Roman numeral: sum its digits, then subtract twice each digit that precedes a larger one."""
    values = F.create_map(
        *(F.lit(item) for digit in ROMAN_DIGITS.items() for item in digit)
    )

    def sum_digits(pattern: str) -> Column:
        return F.aggregate(
            F.regexp_extract_all(numeral, F.lit(pattern), 0),
            F.lit(0),
            lambda acc, x: acc + values[x],
        )

    return sum_digits(".") - 2 * sum_digits("i(?=[vx])|x(?=[lc])|c(?=[dm])")


def _build_title_keys(movies: DataFrame) -> DataFrame:
    """Return ``(movie_id, letters, initials, numbers, year)`` for each title, using ``''`` for missing parts."""
    base_title = F.regexp_replace(
        F.regexp_replace("text", _YEAR, ""), _TRAILING_ARTICLE, "$2 $1$3"
    )
    words = F.transform(
        F.regexp_extract_all(
            base_title, F.lit(r"[\p{L}\p{M}]+(?:['’][\p{L}\p{M}]{1,2}\b)?|\p{N}+"), 0
        ),
        lambda word: F.when(
            word.rlike(_ROMAN_NUMERAL), _parse_roman_numeral(word).cast("string")
        ).otherwise(word),
    )
    alpha_words = F.filter("words", lambda word: ~word.rlike(r"\p{N}"))
    return (
        movies.select("movie_id", _normalize_title(F.col("title")).alias("text"))
        .select(
            "movie_id",
            F.regexp_extract("text", _YEAR, 1).alias("year"),
            words.alias("words"),
        )
        .select(
            "movie_id",
            F.translate(F.array_join(alpha_words, ""), "'’", "").alias("letters"),
            F.array_join(
                F.transform(alpha_words, lambda word: F.left(word, F.lit(1))), ""
            ).alias("initials"),
            F.array_join(
                F.filter("words", lambda word: word.rlike(r"\p{N}")), " "
            ).alias("numbers"),
            "year",
        )
    )


def _find_typo_links(title_keys: DataFrame) -> DataFrame:
    """Link title keys that are one typo apart and meet ``MIN_SIMILARITY``."""
    texts = title_keys.select("leader", "letters")
    pairs = (
        _find_typo_candidates(title_keys)
        .join(texts, "leader")
        .join(texts.toDF("movie_id", "other"), "movie_id")
    )
    edit_distance = F.levenshtein("letters", "other", 2)
    cost = F.when(edit_distance == 1, 1.0).when(
        (edit_distance == 2) & F.col("swapped"), TRANSPOSITION_COST
    )
    similarity = 1 - cost / F.greatest(F.length("letters"), F.length("other"))
    return pairs.filter(similarity >= MIN_SIMILARITY).select("movie_id", "leader")


def _find_typo_candidates(title_keys: DataFrame) -> DataFrame:
    """Return ``(movie_id, leader, swapped)`` for titles one deletion, substitution or adjacent transposition apart.

    Substitutions are found by deleting the same position from both titles. Their initials must match, since a
    different first letter implies a different name, and each title is linked only to the lowest id in its group.
    """
    letters, pos = F.col("letters"), F.col("at")
    prefix = F.left(letters, pos - 1)
    deleted = F.concat(prefix, F.substr(letters, pos + 1))
    transposed = F.concat(
        prefix, F.reverse(F.substr(letters, pos, F.lit(2))), F.substr(letters, pos + 2)
    )

    def hash_key(text: Column) -> Column:
        return F.xxhash64(text, "digits")

    candidates = stage(_filter_by_shared_halves(title_keys))
    positions = candidates.filter(letters != "").withColumn(
        "at", F.explode(F.sequence("first_at", "last_at"))
    )
    keys = (
        hash_key(deleted).alias("shortened"),
        hash_key(transposed).alias("turned"),
        F.xxhash64("at", "initials").alias("place"),
    )
    edits = positions.select(F.col("leader").alias("movie_id"), "digits", *keys)
    variants = edits.selectExpr(
        "movie_id",
        "digits",
        "stack(2, shortened, false, turned, true) AS (key, swapped)",
    )
    matches = variants.join(
        candidates.select("leader", "digits", hash_key(letters).alias("key")),
        ["key", "digits"],
    )
    # Each window partition has at most one title key per letter of the alphabet.
    min_id = F.min("movie_id").over(Window.partitionBy("shortened", "digits", "place"))
    pairs = matches.select("movie_id", "leader", "swapped").union(
        edits.select("movie_id", min_id, F.lit(False))
    )
    return pairs.filter(F.col("movie_id") != F.col("leader")).distinct()


def _filter_by_shared_halves(title_keys: DataFrame) -> DataFrame:
    """Return titles that may be one typo from another, with possible typo positions ``first_at`` to ``last_at``.

    A typo leaves either the prefix or the suffix unchanged, each just under half the length of the shorter title.
    Variants are therefore only needed for titles that share a prefix or suffix, and only outside the shared half.
    """
    texts = title_keys.select(
        "leader", "letters", "initials", F.xxhash64("numbers", "year").alias("digits")
    )
    length = F.length("letters")
    affix_length = F.expr("int((shorter - 1) DIV 2)")
    is_prefix = F.col("is_head")
    affix = F.when(is_prefix, F.left("letters", affix_length)).otherwise(
        F.right("letters", affix_length)
    )
    affixes = (
        texts.withColumn("shorter", F.explode(F.array(length, length - 1)))
        .withColumn("is_head", F.explode(F.lit([True, False])))
        .select(
            "leader",
            "is_head",
            F.xxhash64(affix, "shorter", "is_head", "digits").alias("half"),
        )
    )
    shared_affixes = stage(
        affixes.groupBy("half").count().filter(F.col("count") > 1).select("half")
    )
    match_flags = F.bool_or(is_prefix).alias("head"), F.bool_or(~is_prefix).alias(
        "tail"
    )
    unchanged_length = F.expr("int((length(letters) - 2) DIV 2)")
    return texts.join(
        filter_by_keys(affixes, shared_affixes).groupBy("leader").agg(*match_flags),
        "leader",
    ).select(
        *texts.columns,
        F.when(F.col("tail"), 1).otherwise(unchanged_length + 1).alias("first_at"),
        F.when(F.col("head"), length)
        .otherwise(length - unchanged_length)
        .alias("last_at"),
    )


def _find_missing_year_links(title_keys: DataFrame) -> DataFrame:
    """Link a title without a year to the same title with a year, unless multiple years match."""
    has_year = F.col("year") != ""
    return (
        title_keys.groupBy("letters", "numbers")
        .agg(
            F.min(F.when(~has_year, F.col("leader"))).alias("movie_id"),
            F.when(
                F.count_if(has_year) == 1, F.min(F.when(has_year, F.col("leader")))
            ).alias("leader"),
        )
        .select("movie_id", "leader")
        .dropna()
    )
