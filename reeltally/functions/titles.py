"""Column expressions for movie titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_from_fields(fields: Column) -> Column:
    """Extract the title from a comma-split catalog line by joining the fields between the id and the genres.

    A line with only two fields has no genres, so its second field is the title.
    """
    return F.array_join(
        F.slice(fields, 2, F.greatest(F.size(fields) - 2, F.lit(1))), ","
    )


def strip_quotes(title: Column) -> Column:
    """Strip at most one leading and one trailing double quote. Inner quotes are preserved."""
    return F.regexp_replace(title, r'\A"|"\z', "")


def sanitize_title(title: Column) -> Column:
    """Replace tabs and line breaks with spaces so that the title fits in a single report field."""
    return F.translate(title, "\t\r\n", "   ")


def normalized_title_key(title: Column) -> Column:
    """Build a comparison key by lowercasing the title, collapsing spaces and tabs, and trimming."""
    return F.trim(F.regexp_replace(F.lower(title), "[ \t]+", " "))


def release_decade(title: Column) -> Column:
    """Return the decade (e.g. ``'1990'``) of a title's trailing parenthesized year, or null if there is none."""
    digits = F.regexp_extract(title, r"\(([0-9]{3})[0-9]\) *\z", 1)
    return F.when(digits != "", F.concat(digits, F.lit("0")))
