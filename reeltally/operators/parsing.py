"""Parse lines of text into typed rows.

The ``parse_`` functions keep every non-blank line and add a ``reason`` that is null for valid lines, so a
single pass yields both valid and quarantined rows. The others return only valid rows; with ``strict`` they
fail on the first malformed line instead. Input columns such as ``file_name`` are passed through.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.fields import (
    parse_integer,
    parse_number,
    parse_unix_time,
    is_blank,
    is_hidden,
    strip_trailing_empty_fields,
)
from reeltally.functions.ratings import finite_or_null
from reeltally.functions.titles import title_from_fields, strip_quotes

BLANK = "blank"
SHORT = "short"
BAD_ID = "bad_id"
BAD_RATING = "bad_rating"
BAD_COUNT = "bad_count"
BAD_MEAN = "bad_mean"


def data_lines(raw_lines: DataFrame, header: bool = True) -> DataFrame:
    """Filter hidden files and, if ``header`` is set, header rows out of a ``(file_name, line_no, line)`` table."""
    visible_lines = raw_lines.filter(~is_hidden(F.col("file_name")))
    return visible_lines.filter(F.col("line_no") != 1) if header else visible_lines


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_blank(F.col("line")))


def _with_values(lines: DataFrame, fields: Column, **columns: Column) -> DataFrame:
    """Add ``columns``, which may refer to ``_field(n)``, evaluating each only once per line.

    Catalyst copies a projected expression into every downstream filter on it. ``inline`` acts as an
    optimization barrier, so lines are not split and matched again for each predicate.
    """
    row = F.struct(*(column.alias(name) for name, column in columns.items()))
    return lines.select("*", fields.alias("_fields")).select(
        *lines.columns, F.inline(F.array(row))
    )


def _field(position: int) -> Column:
    return F.try_element_at("_fields", F.lit(position))


def _catalog_fields() -> Column:
    return F.split(strip_trailing_empty_fields(F.col("line")), ",")


def _missing_id_reason() -> Column:
    has_two_fields = strip_trailing_empty_fields(F.col("line")).contains(",")
    return F.when(
        F.col("movie_id").isNull(), F.when(has_two_fields, BAD_ID).otherwise(SHORT)
    )


def recover_titles(lines: DataFrame) -> DataFrame:
    """Add the ``title`` of each catalog line, preserving embedded commas whether or not it is quoted.

    The catalog is not standard CSV, so the title is extracted by position. It is null for single-field lines.
    """
    fields = F.col("_fields")
    title = F.when(F.size(fields) >= 2, title_from_fields(fields))
    return _with_values(lines, _catalog_fields(), title=title)


def unquote_titles(df: DataFrame) -> DataFrame:
    """Strip the enclosing double quotes from ``title``."""
    return df.withColumn("title", strip_quotes(F.col("title")))


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Add ``movie_id``, ``title``, ``genres`` and ``reason`` to ``id,title[,genres]`` lines."""
    fields = F.col("_fields")
    parsed = _with_values(
        _drop_blank_lines(lines),
        _catalog_fields(),
        movie_id=F.when(F.size(fields) >= 2, parse_integer(_field(1))),
        title=title_from_fields(fields),
        genres=F.when(F.size(fields) >= 3, _field(-1)),
    )
    return unquote_titles(parsed).withColumn("reason", _missing_id_reason())


def parse_review_keys(lines: DataFrame) -> DataFrame:
    """Add only ``movie_id`` and ``reason`` to review lines, which is enough to count reviews."""
    parsed = _with_values(
        _drop_blank_lines(lines),
        F.split("line", ",", 3),
        movie_id=parse_integer(_field(2)),
    )
    return parsed.withColumn("reason", _missing_id_reason())


def parse_review_ratings(lines: DataFrame, require_rating: bool = True) -> DataFrame:
    """Add ``movie_id``, ``rating`` and ``reason`` to review lines.

    An unparseable rating becomes null, and invalidates the line if ``require_rating`` is set.
    """
    parsed = _with_values(
        _drop_blank_lines(lines),
        F.split("line", ",", 4),
        movie_id=parse_integer(_field(2)),
        rating=parse_number(_field(3)),
    )
    reason = _missing_id_reason()
    if require_rating:
        reason = reason.when(F.col("rating").isNull(), BAD_RATING)
    return parsed.withColumn("reason", reason)


def parse_review_lines(lines: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Parse all four fields of ``user,movie,rating,time`` lines and add ``reason``.

    Only the movie id is required; other unparseable fields become null. Extra fields are ignored.
    With ``keep_blank``, blank lines are kept with the reason ``BLANK``.
    """
    parsed = _with_values(
        lines if keep_blank else _drop_blank_lines(lines),
        F.split("line", ",", 5),
        user_id=parse_integer(_field(1)),
        movie_id=parse_integer(_field(2)),
        rating=parse_number(_field(3)),
        rated_at=parse_unix_time(_field(4)),
    )
    return parsed.withColumn(
        "reason", F.when(is_blank(F.col("line")), BLANK).otherwise(_missing_id_reason())
    )


def parse_count_report(lines: DataFrame) -> DataFrame:
    """Add ``review_count``, ``title`` and ``reason`` to ``count<TAB>title`` lines."""
    parsed = _with_values(
        _drop_blank_lines(lines),
        F.split("line", "\t", 3),
        review_count=parse_integer(_field(1)),
        title=_field(2),
    )
    reason = F.when(F.col("title").isNull(), SHORT).when(
        F.col("review_count").isNull(), BAD_COUNT
    )
    return parsed.withColumn("reason", reason)


def parse_rating_report(lines: DataFrame, allow_infinity: bool = False) -> DataFrame:
    """Add ``title``, ``avg_rating``, ``review_count`` and ``reason`` to ``title<TAB>mean<TAB>count`` lines.

    The mean must be finite. With ``allow_infinity``, ``Infinity`` (caused by an infinite rating) is also accepted.
    """
    is_allowed_infinity = F.lit(allow_infinity) & (_field(2) == "Infinity")
    parsed = _with_values(
        _drop_blank_lines(lines),
        F.split("line", "\t", 4),
        title=_field(1),
        avg_rating=F.when(is_allowed_infinity, math.inf).otherwise(
            finite_or_null(parse_number(_field(2)))
        ),
        review_count=parse_integer(_field(3)),
    )
    reason = (
        F.when(F.regexp_count("line", F.lit("\t")) < 2, SHORT)
        .when(F.col("avg_rating").isNull(), BAD_MEAN)
        .when(F.col("review_count").isNull(), BAD_COUNT)
    )
    return parsed.withColumn("reason", reason)


def filter_valid_rows(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid rows of a ``parse_`` result, dropping ``line`` and ``reason``."""
    is_valid = F.col("reason").isNull()
    if strict:
        error_message = F.format_string("bad line (%s): %s", "reason", "line")
        is_valid = F.when(is_valid, True).otherwise(F.raise_error(error_message))
    return parsed.filter(is_valid).drop("line", "reason")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the invalid rows of a ``parse_`` result."""
    return parsed.filter(F.col("reason").isNotNull())


def ingest_movies(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``(movie_id, title, genres)`` for each good catalog line."""
    return filter_valid_rows(parse_movie_lines(lines), strict)


def ingest_reviews(lines: DataFrame, strict: bool = False) -> DataFrame:
    """``(user_id, movie_id, rating, rated_at)`` for each review line that names a movie."""
    return filter_valid_rows(parse_review_lines(lines), strict)


def review_keys(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return ``(movie_id)`` for each review line with a valid movie id, regardless of its rating."""
    return filter_valid_rows(parse_review_keys(lines), strict)


def review_ratings(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return ``(movie_id, rating)`` for each review line where both are valid."""
    return filter_valid_rows(parse_review_ratings(lines), strict)
