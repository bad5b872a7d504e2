"""Tests for duplicate movie matching and coordinated account detection. Titles and accounts are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

from reeltally.analytics.coordination import FAST_PATH_VOTES, coordinated_rating_groups
from reeltally.analytics.duplicates import match_duplicate_movies, find_duplicate_movies
from reeltally.queries import audits
from reeltally.sources.warehouse import MOVIES_SCHEMA, REVIEWS_SCHEMA
from tests.builders import make_df, make_review
from tests.comparison import assert_rows, run_reference_sql
from tests.volume import make_low_broadcast_limit_session, measure_shuffle_bytes

LONG_TITLE = "On And On " * 120

# Each inner list holds the title variants of one film.
TITLE_VARIANTS = [
    [
        "Weir of Drosvela, The (1998)",
        "The Weir of Drosvela (1998)",
        " THE WEIR\tOF DROSVELA  (1998) ",
        "The Wéir of Drøsvéla (1998)",
        "Restored: Weir of Drosvela, The (1998)",
        "The Weir of Drosvela (Director's Cut) (1998)",
        "The Weir of Drosvela - Extended Edition (1998)",
        "The Weir of Drosvla (1998)",
        "The Wier of Drosvela (1998)",
    ],
    ["The Weir of Drosvela (2019)"],
    ["The Weir of Drosvela"],
    [
        "Weir of Drosvela, The 2 (1998)",
        "The Weir of Drosvela II (1998)",
        "The Weir of Drosvela 2",
    ],
    ["The Weir of Drosvela III (1998)"],
    ["The Weir of Brosvela (1998)"],
    ["Vertigo (1958)", "Vertgio (1958)", "Vertigo (Collector's Edition) (1958)"],
    [
        "Drosvela (1971)",
        "Drosvelo (1971)",
        "Drosvela (25th Anniversary Edition) (1971)",
    ],
    ["Ferry XIII (1980)", "Ferry 13 (1980)"],
    ["Ferry XLIX (1980)", "Ferry 49 (1980)"],
    ["Long Harbour, The Part 2 (1990)", "The Long Harbour Part II (1990)"],
    ["Long Harbour, The (1990)"],
    ["Dolce Vita, La (1960)", "La Dolce Vita (1960)"],
    ["Avventura, L' (1960)", "L'Avventura (1960)"],
    ["Kiln (2001)"],
    ["Kilns (2001)"],
    ["1984 (1984)", "🎞 1984 (1984)"],
    ["Удалул Каром (2020)", "УДАЛУЛ КАРОМ (2020)"],
    [f"{LONG_TITLE}Upriver (2000)", f"{LONG_TITLE}Uprivr (2000)"],
    [f"{LONG_TITLE}Downhill (2000)"],
    [""],
    [""],
    [None],
    [None],
]


def test_matches_title_variants_but_not_sequels_remakes_or_other_titles(cramped):
    catalog = [
        (100 * film + i, title, None)
        for film, titles in enumerate(TITLE_VARIANTS)
        for i, title in enumerate(titles)
    ]
    expected = [
        (movie, movie // 100 * 100)
        for movie, _, _ in catalog
        if len(TITLE_VARIANTS[movie // 100]) > 1
    ]
    assert_rows(
        find_duplicate_movies(make_df(cramped, MOVIES_SCHEMA, catalog * 2)), expected
    )


def test_reused_id_does_not_merge_distinct_films(spark):
    titles = [
        (1, "Kiln (2000)"),
        (2, "Kiln (2000)"),
        (2, "Weir (1950)"),
        (3, "Weir (1950)"),
    ]
    assert_rows(
        find_duplicate_movies(make_df(spark, "movie_id bigint, title string", titles)),
        [(2, 2), (3, 2)],
    )


def test_reviews_are_pooled_before_ranking(spark):
    catalog = [
        (1, "Salted Kiln (2000)", None),
        (2, "salted kiln (2000)", None),
        (3, "Ferry (2000)", None),
    ]
    rows = (
        [make_review(1, 1, 5.0)] * 2
        + [make_review(1, 2, 2.0), make_review(1, 2, None)]
        + [make_review(1, 9, 3.0)] * 3
    )
    result = match_duplicate_movies(
        make_df(spark, MOVIES_SCHEMA, catalog), make_df(spark, REVIEWS_SCHEMA, rows)
    )
    assert_rows(
        result.drop("title"),
        [
            (1, 1, 2, 2, 4, 4.0, 1),
            (2, 1, 2, 2, 4, 4.0, 1),
            (9, 9, 1, 3, 3, 3.0, 2),
            (3, 3, 1, 0, 0, None, 3),
        ],
    )


def test_matches_known_title_variants_in_catalog(spark, warehouses):
    """Rows that share an id are known duplicates, so they should still match after being assigned unique ids."""
    rows = run_reference_sql(
        warehouses["medium"],
        "SELECT DISTINCT movie_id, title FROM movies WHERE title <> '' ORDER BY ALL",
    )
    renumbered = make_df(
        spark, MOVIES_SCHEMA, [(i, title, None) for i, (_, title) in enumerate(rows)]
    )
    film_ids = {i: i for i in range(len(rows))} | dict(
        find_duplicate_movies(renumbered).collect()
    )
    duplicate_indices = [i for i in range(1, len(rows)) if rows[i][0] == rows[i - 1][0]]
    assert (
        sum(film_ids[i] == film_ids[i - 1] for i in duplicate_indices)
        >= 0.95 * len(duplicate_indices)
        > 20
    )


def test_precision_and_recall_on_labelled_pairs(spark, warehouses):
    """Each title gets a misspelled variant that should match, plus a sequel and a remake that should not.

    Titles similar to another catalog title are excluded because the catalog already contains misspelled duplicates.
    """
    base_titles_sql = r"""
        WITH titles AS (SELECT DISTINCT title FROM movies WHERE regexp_full_match(title, '[A-Za-z ]+ \(\d{4}\)'))
        SELECT title FROM titles AS a ANTI JOIN titles AS b
        ON a.title[-6:] = b.title[-6:] AND a.title > b.title AND levenshtein(lower(a.title), lower(b.title)) <= 2
        ORDER BY title
    """
    rng, labelled = random.Random(5), {}
    for film, (title,) in enumerate(
        run_reference_sql(warehouses["medium"], base_titles_sql)
    ):
        name, year = title[:-7], int(title[-5:-1])
        midword_positions = [
            pos for pos in range(1, len(name) - 1) if name[pos - 1 : pos + 2].isalpha()
        ]
        pos = rng.choice(midword_positions or [1])
        typos = ["", name[pos] * 2, "q", name[pos + 1] + name[pos]]
        typo_index = rng.randrange(len(typos))
        misspelled = (
            name[:pos] + typos[typo_index] + name[pos + 1 + (typo_index == 3) :]
        )
        if " ".join(title.lower().split()) not in labelled:
            labelled |= {
                " ".join(title.lower().split()): (film, "same"),
                f"{misspelled} ({year})": (film, "same"),
            }
            labelled |= {
                f"{name} 7 ({year})": (film, "sequel"),
                f"{name} ({year + 200})": (film, "remake"),
            }
    catalog = make_df(
        spark, MOVIES_SCHEMA, [(i, title, None) for i, title in enumerate(labelled)]
    )

    def get_same_label_pairs(labels) -> set:
        groups = defaultdict(list)
        for movie, label in sorted(labels):
            groups[label].append(movie)
        return {pair for group in groups.values() for pair in combinations(group, 2)}

    expected = get_same_label_pairs(enumerate(labelled.values()))
    actual = get_same_label_pairs(find_duplicate_movies(catalog).collect())
    assert len(expected & actual) >= 0.99 * len(actual)
    assert len(expected & actual) >= 0.95 * len(expected) > 300


def test_matching_preserves_all_ids_and_reviews(spark, warehouses):
    result = audits.match_duplicate_movies(spark, warehouses["odd"]).toPandas()
    ids = run_reference_sql(
        warehouses["odd"],
        "SELECT movie_id FROM movies UNION SELECT movie_id FROM reviews",
    )
    assert_rows(zip(result.movie_id), ids)
    films = result.drop_duplicates("film_id")
    assert [(films.pooled_count.sum(),)] == run_reference_sql(
        warehouses["odd"], "SELECT count(*) FROM reviews"
    )
    assert sorted(films.place) == list(range(1, len(films) + 1))


def test_finds_coordinated_users_missed_by_fast_path(cramped):
    """Users 1 and 2 share three low-volume extreme-rating events; each also has larger ones with unrelated users."""
    rows = [make_review(user, movie, 5.0) for user in (1, 2) for movie in (1, 2, 3)]
    for user in (1, 2):
        for movie in range(100 * user, 100 * user + FAST_PATH_VOTES):
            rows += [
                make_review(reviewer, movie, 1.0)
                for reviewer in (user, 10 * movie, 10 * movie + 1)
            ]
    # Users are not linked by three events on only two movies, or by opposite ratings of the same movies.
    rows += [
        make_review(user, movie, 5.0, day)
        for user in (3, 4)
        for movie in (1, 2)
        for day in ("2024-01-01", "2024-01-02")
    ]
    rows += [make_review(5, movie, 0.5) for movie in (1, 2, 3)]
    assert_rows(
        coordinated_rating_groups(make_df(cramped, REVIEWS_SCHEMA, rows)),
        [(1, 1, 2), (2, 1, 2)],
    )


def test_finds_large_coordinated_group_without_materializing_all_edges(spark):
    """Each of 40,000 accounts gives the top rating to four of five movies, which implies 800 million edges."""
    reviews = spark.range(200_000).selectExpr(
        "id DIV 5 AS user_id",
        "id % 5 AS movie_id",
        "5.0D AS rating",
        "TIMESTAMP_NTZ '2024-03-01' AS rated_at",
    )
    result = coordinated_rating_groups(reviews.where("user_id % 5 <> movie_id"))
    assert_rows(result.groupBy("group_id", "group_size").count(), [(0, 40_000, 40_000)])


def test_skips_typo_variants_for_titles_without_a_matching_half(spark):
    column_exprs = (
        "id AS movie_id",
        "translate(sha1(string(id)), '0123456789', 'ghijklmnop') AS title",
    )
    movies = (
        make_low_broadcast_limit_session(spark).range(2000).selectExpr(*column_exprs)
    )
    assert (
        measure_shuffle_bytes(spark, lambda: find_duplicate_movies(movies).count())
        < 600 * 2000
    )
