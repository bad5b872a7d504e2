"""Tests for parsing text lines into typed columns."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal
from math import inf, nan

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from reeltally.operators import parsing
from reeltally.sources.reports import format_ratings
from tests.builders import make_df
from tests.comparison import assert_rows, collect_rows

# All lines below, including the malformed ones, are synthetic test data.
CATALOG_LINES = {
    "1,Plain (1995),Drama": (1, "Plain (1995)", "Drama"),
    '2,"Harbor, The (1996)",Drama': (2, "Harbor, The (1996)", "Drama"),
    "3,Red, Green, Blue,Comedy": (3, "Red, Green, Blue", "Comedy"),
    '4,"The ""Best"" Day",Drama': (4, 'The ""Best"" Day', "Drama"),
    "5,Solo": (5, "Solo", None),
    '6,"Last, The",': (6, "Last", ' The"'),
    "7,,Drama": (7, "", "Drama"),
    "8, Padded,Drama": (8, " Padded", "Drama"),
    "9,Title#9,Drama": (9, "Title#9", "Drama"),
    "10,Été (2001),Drama": (10, "Été (2001)", "Drama"),
    ' +5000000000 ,"Unclosed,Drama,,,': (5_000_000_000, "Unclosed", "Drama"),
}

MINUTE_AFTER_EPOCH = datetime(1970, 1, 1, 0, 1)
REVIEW_LINES = {
    "1,7,4.5,60": (1, 7, 4.5, MINUTE_AFTER_EPOCH),
    "anyone,7,4": (None, 7, 4.0, None),
    "1,7,9.5,60,x,y": (1, 7, 9.5, MINUTE_AFTER_EPOCH),
    "1,7,oops,9999999999": (1, 7, None, datetime(2286, 11, 20, 17, 46, 39)),
    "1, -7 , 4.50e+00 ,1700000000000": (1, -7, 4.5, None),
    "1,7,NaN, 60": (1, 7, nan, None),
    "1,7,1e999": (1, 7, inf, None),
    "1,7,Infinity": (1, 7, None, None),
    "1,7,0x1p2": (1, 7, None, None),
    ",7": (None, 7, None, None),
}


def lines(spark, texts):
    return make_df(spark, "line string", [(text,) for text in texts])


def test_parses_catalog_lines(spark):
    assert_rows(
        parsing.ingest_movies(lines(spark, CATALOG_LINES), strict=True),
        CATALOG_LINES.values(),
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_review_lines_regardless_of_time_zone_and_ansi_mode(cramped, ansi):
    cramped.conf.set("spark.sql.ansi.enabled", ansi)
    assert_rows(
        parsing.ingest_reviews(lines(cramped, REVIEW_LINES), strict=True),
        REVIEW_LINES.values(),
    )


def test_rating_is_required_for_averages_but_not_counts(spark):
    input_lines = lines(spark, ["1,7,4.5,100", "1,7,oops,100", "1,7,,100", "1,7"])
    assert_rows(parsing.review_keys(input_lines, strict=True), [(7,)] * 4)
    assert_rows(parsing.review_ratings(input_lines), [(7, 4.5)])


@pytest.mark.parametrize(
    ("read", "line", "reason"),
    [
        (parsing.ingest_movies, "11,,", "short"),
        (parsing.ingest_movies, "x,Name,Drama", "bad_id"),
        (parsing.review_keys, "1,,4.0,100", "bad_id"),
        (parsing.review_keys, "1,7.0,4.0,100", "bad_id"),
        (parsing.review_keys, "1,,,", "short"),
        (parsing.review_ratings, "1,7,oops,100", "bad_rating"),
    ],
)
def test_strict_parsing_raises_even_when_all_columns_are_pruned(
    spark, read, line, reason
):
    with pytest.raises(PySparkException, match=reason):
        read(lines(spark, [line]), strict=True).count()


def test_blank_lines_are_skipped(spark):
    assert parsing.parse_review_lines(lines(spark, ["", "   "])).isEmpty()


def plain_python_catalog_row(line):
    fields = line.rstrip(",").split(",")
    if len(fields) < 2 or not re.fullmatch(" *[+-]?[0-9]+ *", fields[0]):
        return None
    title = ",".join(fields[1:-1] or fields[1:]).removeprefix('"').removesuffix('"')
    return int(fields[0]), title, fields[-1] if len(fields) > 2 else None


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.from_regex(r'[ +\-12]{0,3}[,,"é\t  a]{0,8}', fullmatch=True), min_size=80
    )
)
def test_arbitrary_catalog_lines_match_reference_parser(spark, texts):
    expected = filter(None, map(plain_python_catalog_row, texts))
    assert_rows(parsing.ingest_movies(lines(spark, texts)), expected)


def test_means_are_formatted_as_shortest_repr_padded_to_16_decimals(spark):
    means = [
        half_stars / 2 / count
        for count in range(1, 40)
        for half_stars in range(2 * count, 10 * count + 1)
    ]
    formatted = dict(
        collect_rows(
            format_ratings(
                make_df(
                    spark, "avg_rating double", [(mean,) for mean in [*means, None]]
                )
            )
        )
    )
    assert formatted[45 / 11] == "4.0909090909090910"
    assert formatted == {None: None} | {
        mean: f"{Decimal(repr(mean)):.16f}" for mean in means
    }
