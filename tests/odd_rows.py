"""Edge-case warehouse tables. All rows, including the malformed lines, are synthetic test data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from math import inf, nan

from tests.builders import MOVIE_HEADER, REVIEW_HEADER, make_line_rows, make_review


def _make_edge_case_reviews() -> list[tuple]:
    """Build a small, dense review log with hot keys, coordinated accounts, duplicates and missing or invalid values."""
    rng = random.Random(7)
    movie_ids = [-3, 0, *range(1, 21), 2**62]
    rows = []
    for _ in range(1100):
        movie_id = rng.choice(movie_ids)
        rating = rng.choice(
            [3.5, 4.0, 4.5, 4.5] if movie_id % 3 else [0.5, 2.0, 3.25, 5.0]
        )
        rated_at = datetime(2023, 1, 1) + timedelta(
            days=rng.randrange(730), minutes=rng.randrange(1440)
        )
        delay_days = rng.choice([1] * 12 + [-1, 0, 7, 8, 45])
        rows.append(
            (
                rng.choice([None, -1, 2**40, *range(32)]),
                movie_id,
                rng.choice([rating] * 40 + [None, -1.0, 0.0, 10.0]),
                rng.choice([rated_at] * 30 + [None, datetime(1970, 1, 1)]),
                rated_at.date() + timedelta(days=delay_days),
            )
        )
    rows += [
        make_review(100 + i, 1, 3 + i / 128, f"2024-05-05 10:{i % 60:02}")
        for i in range(250)
    ]
    rows += [
        make_review(7, movie_id, 5.0, f"2024-03-01 {hour:02}:00")
        for movie_id in movie_ids
        for hour in range(8)
    ]
    rows += [
        make_review(500 + i, movie_id, 0.5)
        for i in range(20)
        for movie_id in (3, 6, 9, 12)
        if i != movie_id
    ]
    rows += [make_review(8, 2, 4.5)] * 60 + [
        make_review(8, 2, 4.5, loaded="2024-12-01")
    ]
    rows += [
        make_review(None, 30, None, None),
        make_review(None, 30, None, None, "2024-12-01"),
        make_review(None, 31),
    ]
    rows += [
        make_review(9, 4, nan, loaded=load_date)
        for load_date in ("2024-11-02", "2024-12-20")
    ]
    rows += [make_review(9, 5, inf), make_review(9, 32, -inf), make_review(9, 32, inf)]
    rows += [make_review(None, 33, 5.0)] * 11
    # Gaps of exactly 30 minutes, then just over, spanning the hour skipped by the Pacific DST transition.
    dst_times = ("01:45:00", "02:15:00", "02:45:00", "03:15:00.000001")
    rows += [
        make_review(40, 8, at=f"2024-03-10 {time}", loaded="2024-03-11")
        for time in dst_times
    ]
    rows += [
        make_review(41, 8, at=timestamp)
        for timestamp in ("1969-12-31 23:59:59.500", "1970-01-01 00:29:59.900")
    ]
    return rows


_EDGE_CASE_MOVIES = [
    (-3, None, None),
    (0, "", ""),
    (1, "Weir, The (1998)", "Drama| comedy |DRAMA|"),
    (1, "Weir, The (1998)", "Drama"),
    (1, "The Weir (1998) ", "Western"),
    (2, "Tab\tand\r\nbreak (2001)", "Comedy"),
    (3, "Twin (1975)", "Horror"),
    (4, "Twin (1975)", "|"),
    (5, " twin \t(1975)", "Drama"),
    (7, "～ (2020)", "Horror"),
    (7, "🎞 (2010)", None),
    (8, 'Été "bis" \\ (20)', "Comedy|Horror"),
    (10, "Long " * 400 + "(0007)", "Drama"),
    *(
        (
            movie_id,
            f"Film {movie_id} (199{movie_id % 10})",
            ("Drama", "Comedy")[movie_id % 2],
        )
        for movie_id in range(11, 20)
    ),
    *((movie_id, "Untitled", "Drama") for movie_id in range(900, 930)),
]

_EDGE_CASE_MOVIE_FILES = {
    "a b+%.csv": [
        "\ufeff" + MOVIE_HEADER,
        '1,"Weir, The (1998)",Drama',
        "2,Red, Green\tBlue,Comedy",
        "3,Twin (1975),Horror",
        ' +4 ,"Last, The",',
        "5,,Drama",
        '6,",Drama',
        "6,Solo",
        "8,Lone\rreturn \x01,Drama",
        "",
        "  ",
        "11,,",
        ",,",
        "x,Name,Drama",
        "99999999999999999999,Huge,Drama",
        MOVIE_HEADER,
    ],
    "007": ["7,No Header,Drama", "77,Second,Drama", "77,Second,Drama"],
    "blank-header.csv.gz": ["", "78,After A Blank,Drama"],
    "only-header.csv": [MOVIE_HEADER],
    "_hidden=1.csv": [MOVIE_HEADER, "1,Zzz,Drama"],
}

_EDGE_CASE_REVIEW_LINES = [
    *["1,1,4.5,100", "guest,2,4.25e0,1700000000", "3,99,5,9999999999,x,,", "4,8,4.5,0"]
    * 11,
    *["1,3,4.5,100"] * 11,
    "1,3,NaN,100",
    ", +1 , .5 ,1700000000000",
    "1,1,5.,-5",
    "1,1,Infinity, 5",
    "1,1,4.5f",
    "1,1,nan",
    "1,1",
    "1,\t1,4",
    "1,١,4",
    "1,1.0,4",
    "1,9223372036854775808,4",
    "1,-9223372036854775808,4",
    "1,,,",
    "1;1;4",
    '"1","1","4"',
    "",
]

_EDGE_CASE_REVIEW_FILES = {
    "a.csv": [REVIEW_HEADER, *_EDGE_CASE_REVIEW_LINES],
    "b.csv": ["5,5,5,5", *reversed(_EDGE_CASE_REVIEW_LINES)],
    "c.csv": [REVIEW_HEADER, *_EDGE_CASE_REVIEW_LINES, ""],
    "d.csv": [REVIEW_HEADER, "1,4,1", "1,4,1", "1,5,1"],
    "e.csv": [REVIEW_HEADER, "1,4,1", "1,5,1", "1,5,1"],
    "f.csv": [REVIEW_HEADER],
    ".g.csv.tmp": [REVIEW_HEADER, "1,4,1"],
}

EDGE_CASE_TABLES = {
    "movies": _EDGE_CASE_MOVIES,
    "reviews": _make_edge_case_reviews(),
    "archived_totals": [
        *[(1, date(2020, 3, 31), 900.0, 200)] * 2,
        (2, date(2020, 3, 31), None, 500),
        (7, date(2020, 6, 30), nan, 3),
        (50, date(2020, 6, 30), 55.0, 11),
        (51, date(2020, 6, 30), None, 4),
        (52, date(2020, 6, 30), 0.0, 0),
    ],
    "movie_lines": [
        *make_line_rows(_EDGE_CASE_MOVIE_FILES),
        ("no-first-line.csv", 5, "79,Starts Late,Drama"),
    ],
    "review_lines": make_line_rows(_EDGE_CASE_REVIEW_FILES),
    "count_report_lines": make_line_rows(
        {
            "r-0": [
                "10\tTwin (1975)",
                "9\tWeir, The (1998)",
                " +9 \t",
                "3\tTab\tcut",
                "x\tName",
                "7",
                "",
            ],
            "r-1": ["9\tWeir, The (1998)", "1\tGone", *["2\tUntitled"] * 30],
            "_logs": ["1\tHidden"],
        }
    ),
    "rating_report_lines": make_line_rows(
        {
            "r-0": [
                "Twin (1975)\t4.5\t12",
                "Twin (1975)\t4.5\t11",
                "\t4.0909090909090910\t11",
                "Cut\t4.1",
            ],
            "r-1": [
                "Tab and  break (2001)\t 1e1 \t+3\textra",
                "Bad\tNaN\t3",
                "Big\t1e999\t3",
                "Odd\t4\tx",
                "",
            ],
        }
    ),
}
