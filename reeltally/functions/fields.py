"""Column expressions that parse text fields into typed values.

Each parser returns null for invalid input, regardless of ANSI mode. Input is validated by regex before
casting because a plain cast also accepts tabs, ``Infinity``, ``4.5f`` and hexadecimal floats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"[+-]?[0-9]+"
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
UNIX_SECONDS = r"[0-9]{1,10}"

# Fast path: nearly all numbers in a review log are one of these, and a set lookup is much cheaper than the regex.
HALF_STARS = [str(halves / 2) for halves in range(11)]


def _matches_with_padding(field: Column, pattern: str) -> Column:
    return field.rlike(rf"\A *(?:{pattern}) *\z")


def parse_integer(field: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits, allowing a sign and surrounding spaces."""
    return F.when(_matches_with_padding(field, INTEGER), field.try_cast("bigint"))


def parse_number(field: Column) -> Column:
    """Parse a double from a decimal with optional exponent or ``NaN``, allowing a sign and surrounding spaces."""
    return F.when(
        field.isin(HALF_STARS) | _matches_with_padding(field, f"{DECIMAL}|[+-]?NaN"),
        field.try_cast("double"),
    )


def parse_unix_time(field: Column) -> Column:
    """Parse Unix seconds as a ``TIMESTAMP_NTZ`` in UTC. Millisecond values have too many digits and return null."""
    seconds = F.when(field.rlike(rf"\A{UNIX_SECONDS}\z"), field.try_cast("bigint"))
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds.cast(
        "interval second"
    )


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def is_hidden(file_name: Column) -> Column:
    """Check whether a file is hidden and skipped by jobs, such as ``_SUCCESS`` or ``.upload.tmp``."""
    return file_name.startswith("_") | file_name.startswith(".")


def strip_trailing_empty_fields(line: Column) -> Column:
    """Remove trailing empty fields from a comma-separated line."""
    return F.when(line.endswith(","), F.rtrim(line, F.lit(","))).otherwise(line)
