"""Tests that evaluate models on held-out loads and check for data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reeltally.models import forecast, genres, prospects, ratings, recommend
from reeltally.models.linear import LinearModel
from reeltally.models.segments import reviewer_taste_segments, taste_profiles
from reeltally.queries import models as queries
from reeltally.sources.warehouse import MOVIES_SCHEMA, REVIEWS_SCHEMA, Warehouse
from tests.builders import make_df, make_review
from tests.comparison import GENRES_SQL, assert_rows, run_reference_sql, collect_rows


def rms(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def filter_loaded_before(reviews, cutoff: date):
    return reviews.where(F.col("loaded_on") < cutoff)


def group_into_sets(pairs) -> dict:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def test_predicted_ratings_beat_movie_mean_baseline(spark, warehouses):
    folder = warehouses["medium"]
    valid_reviews_sql = (
        "reviews WHERE user_id IS NOT NULL AND isfinite(rating) AND loaded_on"
    )
    result = queries.predict_ratings(spark, folder)
    holdout = run_reference_sql(
        folder,
        f"SELECT user_id, movie_id, avg(rating) FROM {valid_reviews_sql} >= '2024-07-01' GROUP BY ALL",
    )
    assert_rows(result.drop("predicted"), holdout)
    means = dict(
        run_reference_sql(
            folder,
            f"SELECT movie_id, avg(rating) FROM {valid_reviews_sql} < '2024-07-01' GROUP BY ROLLUP (1)",
        )
    )
    result_pdf = result.toPandas()
    assert result_pdf.predicted.between(0.5, 5).all()
    baseline = result_pdf.movie_id.map(lambda movie: means.get(movie, means[None]))
    assert rms(result_pdf.predicted - result_pdf.actual) <= 0.97 * rms(
        baseline - result_pdf.actual
    )


def test_top_rated_predictions_meet_auc_threshold(spark, warehouses):
    result = queries.predict_top_rated(spark, warehouses["medium"])
    expected_sql = """
        SELECT movie_id, count(rating) FILTER (loaded_on < '2024-01-01') AS early,
               count(rating) > 10 AND avg(rating) > 4 AND NOT isnan(avg(rating))
        FROM reviews GROUP BY 1 HAVING early BETWEEN 1 AND 10
    """
    assert_rows(
        result.drop("probability"),
        run_reference_sql(warehouses["medium"], expected_sql),
    )
    result_pdf = result.toPandas()
    assert result_pdf.probability.between(0, 1).all()
    positives, negatives = (
        result_pdf.probability[result_pdf.became_top_rated == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2 >= 0.8


def test_forecasts_beat_last_quarter_baseline(spark, warehouses):
    result = queries.forecast_review_counts(spark, warehouses["medium"])
    expected_sql = """
        SELECT movie_id, count(*) FILTER (loaded_on BETWEEN '2024-07-01' AND '2024-09-30'),
               count(*) FILTER (loaded_on BETWEEN '2024-10-01' AND '2024-12-31')
        FROM reviews GROUP BY 1 HAVING min(loaded_on) < '2024-10-01'
    """
    assert_rows(
        result.drop("forecast"), run_reference_sql(warehouses["medium"], expected_sql)
    )
    log_counts = np.log1p(result.toPandas())
    assert (log_counts.forecast >= 0).all()
    assert rms(log_counts.forecast - log_counts.actual) <= 0.95 * rms(
        log_counts.last_quarter - log_counts.actual
    )


@pytest.mark.parametrize(
    ("fit", "predict", "cutoff", "column"),
    [
        (
            prospects.fit_prospects,
            prospects.predict_top_rated,
            prospects.CUTOFF,
            "probability",
        ),
        (
            forecast.fit_forecast,
            forecast.forecast_review_counts,
            forecast.QUARTER_START,
            "forecast",
        ),
    ],
)
@pytest.mark.parametrize("warehouse", ["small", "odd"])
def test_holdout_data_does_not_leak_into_movie_predictions(
    spark, warehouses, warehouse, fit, predict, cutoff, column
):
    reviews = Warehouse(spark, warehouses[warehouse]).reviews
    with_holdout, without_holdout = (
        collect_rows(predict(df, fit(df)).select("movie_id", column))
        for df in (reviews, filter_loaded_before(reviews, cutoff))
    )
    assert_rows(with_holdout, without_holdout)
    assert all(np.isfinite(value) for _, value in with_holdout)


def test_holdout_data_does_not_leak_into_rating_predictions(
    cramped, warehouses, tmp_path
):
    reviews = Warehouse(cramped, warehouses["odd"]).reviews
    ratings.save_rating_model(
        ratings.fit_rating_model(filter_loaded_before(reviews, ratings.CUTOFF)),
        str(tmp_path),
    )
    without_holdout = collect_rows(
        ratings.predict_ratings(
            reviews, ratings.load_rating_model(cramped, str(tmp_path))
        )
    )
    assert_rows(
        ratings.predict_ratings(reviews, ratings.fit_rating_model(reviews)),
        without_holdout,
    )
    assert all(0.5 <= row[-1] <= 5 for row in without_holdout)


def test_linear_model_recovers_weights_and_round_trips(spark, tmp_path):
    examples = spark.range(200).selectExpr(
        "id % 7 AS x", "id % 5 AS y", "1 AS same", "3 + 2 * x - y AS label"
    )
    model = LinearModel.fit(examples, ["x", "y", "same"])
    assert model.weights == pytest.approx({"x": 2, "y": -1, "same": 0}, abs=0.01)
    model.save(spark, str(tmp_path / "model"))
    assert LinearModel.load(spark, str(tmp_path / "model")) == model


def test_all_negative_labels_give_small_constant_probability(spark):
    model = LinearModel.fit(
        spark.range(98).selectExpr("id AS x", "false AS label"), ["x"], logistic=True
    )
    assert (model.weights, 1 / (1 + np.exp(-model.intercept))) == (
        {},
        pytest.approx(0.01),
    )


def assert_full_lists_of_unseen_movies(
    recommendations: list[tuple], seen_by_user: dict
) -> None:
    movies = set().union(*seen_by_user.values())
    recs_by_user = defaultdict(list)
    for user, rank, movie in sorted(recommendations):
        recs_by_user[user].append(movie)
        assert rank == len(recs_by_user[user])
    assert recs_by_user.keys() <= seen_by_user.keys()
    for user, seen in seen_by_user.items():
        assert (
            len(set(recs_by_user[user]) & (movies - seen))
            == len(recs_by_user[user])
            == min(10, len(movies - seen))
        )


def test_recommendations_approach_popularity_baseline_hit_rate_with_higher_coverage(
    spark, warehouses
):
    folder = warehouses["medium"]
    pairs_sql = "SELECT user_id, movie_id FROM reviews WHERE user_id IS NOT NULL"
    seen_by_user = group_into_sets(
        run_reference_sql(folder, f"{pairs_sql} AND loaded_on < '2024-07-01'")
    )
    holdout = set(
        run_reference_sql(folder, f"{pairs_sql} AND loaded_on >= '2024-07-01'")
    )
    result = collect_rows(queries.recommend_movies(spark, folder))
    assert_full_lists_of_unseen_movies(result, seen_by_user)

    audience_sizes = Counter(movie for seen in seen_by_user.values() for movie in seen)
    by_popularity = sorted(
        audience_sizes, key=lambda movie: (-audience_sizes[movie], movie)
    )
    baseline = {
        (user, movie)
        for user in seen_by_user
        for movie in islice(
            (m for m in by_popularity if m not in seen_by_user[user]), 10
        )
    }
    recommended = {(user, movie) for user, _, movie in result}
    assert len(recommended & holdout) >= 0.9 * len(baseline & holdout)
    assert len({movie for _, movie in recommended}) >= 2 * len(
        {movie for _, movie in baseline}
    )


def test_users_who_have_seen_most_popular_movies_still_get_full_lists(cramped):
    seen_by_user = {
        size: set(range(size)) for size in (1, 10, 11, 20, 31, 60, 61, 69, 70)
    } | {99: set(range(0, 70, 2))}
    rows = [
        make_review(user, movie, None)
        for user, seen in seen_by_user.items()
        for movie in seen
    ] * 2
    rows += [
        make_review(None, 100),
        make_review(1, 101, loaded="2024-07-01"),
        make_review(500, 1, loaded="2024-07-01"),
    ]
    result = collect_rows(
        recommend.recommend_movies(make_df(cramped, REVIEWS_SCHEMA, rows))
    )
    assert_full_lists_of_unseen_movies(result, seen_by_user)


def test_recommends_related_movies_when_nearest_neighbors_are_already_seen(spark):
    """User 0 has seen the eleven most similar movies in a small cluster. Twelve unrelated movies have far more users."""
    rows = [make_review(user, movie) for user in range(1, 9) for movie in range(21)]
    rows += [make_review(user, movie) for user in (0, 9) for movie in range(11)]
    rows += [
        make_review(100 * movie + user, movie)
        for movie in range(100, 112)
        for user in range(30)
    ]
    result = recommend.recommend_movies(make_df(spark, REVIEWS_SCHEMA, rows)).where(
        "user_id = 0"
    )
    assert_rows(result.select("movie_id"), zip(range(11, 21)))


def test_each_genre_maps_to_a_distinct_feature_index(spark):
    shares = spark.range(600).selectExpr(
        "id AS user_id", "11L AS movie_count", "string(id) AS genre", "1D AS share"
    )
    profiles = [row.profile for row in taste_profiles(shares).collect()]
    assert sorted((profile.size, *profile.indices) for profile in profiles) == [
        (600, i) for i in range(600)
    ]


@pytest.mark.parametrize("warehouse", ["medium", "odd"])
def test_segments_are_compact_and_centers_are_member_means(
    spark, warehouses, warehouse
):
    tables = Warehouse(spark, warehouses[warehouse])
    segments = reviewer_taste_segments(tables.movies, tables.reviews)
    review_genres_sql = f"SELECT DISTINCT user_id, movie_id, genre FROM reviews JOIN {GENRES_SQL} USING (movie_id)"
    rows = run_reference_sql(
        tables.folder, f"{review_genres_sql} WHERE user_id IS NOT NULL"
    )
    review_genres = pd.DataFrame(rows, columns=["user", "movie", "genre"])
    movie_counts = (
        review_genres.groupby("user").movie.nunique().loc[lambda counts: counts > 10]
    )
    assert_rows(segments.members.drop("segment"), movie_counts.items())

    assignments = segments.members.toPandas().set_index("user_id").segment
    profiles = pd.crosstab(
        review_genres.user, review_genres.genre, normalize="index"
    ).loc[assignments.index]
    centers = profiles.groupby(assignments).mean()
    expected = [
        (segment, (assignments == segment).sum(), genre, share)
        for (segment, genre), share in centers.stack().items()
        if share
    ]
    assert_rows(segments.centers, expected)
    assigned_sq_dist = np.square(
        profiles.to_numpy() - centers.loc[assignments].to_numpy()
    ).sum(axis=1)
    nearest_sq_dist = (
        np.square(profiles.to_numpy()[:, None] - centers.to_numpy())
        .sum(axis=2)
        .min(axis=1)
    )
    assert (
        assignments.between(0, 7).all()
        and np.mean(assigned_sq_dist <= nearest_sq_dist + 1e-12) >= 0.95
    )
    assert (
        assigned_sq_dist.sum()
        <= 0.7 * np.square(profiles - profiles.mean()).to_numpy().sum()
    )


def test_inferred_genres_beat_most_frequent_genre_baseline(spark, warehouses):
    folder = warehouses["medium"]
    genres_by_movie = group_into_sets(run_reference_sql(folder, GENRES_SQL))
    result = collect_rows(queries.infer_genres(spark, folder))
    targets = run_reference_sql(
        folder,
        "SELECT movie_id FROM reviews GROUP BY 1 HAVING count(DISTINCT user_id) > 10",
    )
    assert_rows(
        [row[:2] for row in result],
        [(movie, movie in genres_by_movie) for (movie,) in targets],
    )
    baseline_hits = max(
        Counter(
            genre for movie, _, _ in result for genre in genres_by_movie[movie]
        ).values()
    )
    assert (
        sum(genre in genres_by_movie[movie] for movie, _, genre in result)
        >= 1.5 * baseline_hits
    )


@pytest.mark.parametrize("own_genres", [None, "Horror", "Drama|Western"])
def test_own_genres_do_not_leak_into_inferred_genre(cramped, own_genres):
    """One of movie 1's reviewers also reviewed a comedy. Movie 6's reviewers reviewed nothing else."""
    genres_by_movie = {
        1: own_genres,
        2: "Comedy",
        3: "Drama",
        4: "Drama",
        5: "Drama",
        6: own_genres,
    }
    catalog = [
        (movie, "", genre_names) for movie, genre_names in genres_by_movie.items()
    ]
    rows = (
        [make_review(user, 1) for user in range(11)]
        + [make_review(0, 2)]
        + [make_review(50 + user, 6) for user in range(11)]
    )
    result = genres.infer_genres(
        make_df(cramped, MOVIES_SCHEMA, catalog), make_df(cramped, REVIEWS_SCHEMA, rows)
    )
    assert_rows(result.drop("has_genres"), [(1, "comedy"), (6, "drama")])


def test_movie_with_many_genres_falls_back_to_most_frequent_genre_of_other_movies(
    spark,
):
    """Movie 1's thirty genres tie with western, which sorts last, only if movie 1 itself is counted."""
    many_genres = "|".join(f"g{i}" for i in range(30))
    catalog = [
        (1, "", many_genres),
        (2, "", many_genres),
        (3, "", "western"),
        (4, "", "western"),
    ]
    reviews = make_df(
        spark, REVIEWS_SCHEMA, [make_review(user, 1) for user in range(11)]
    )
    assert_rows(
        genres.infer_genres(make_df(spark, MOVIES_SCHEMA, catalog), reviews),
        [(1, True, "western")],
    )


def test_inferred_genre_is_null_when_catalog_has_no_genres(spark):
    reviews = make_df(
        spark, REVIEWS_SCHEMA, [make_review(user, 1) for user in range(11)]
    )
    assert_rows(
        genres.infer_genres(make_df(spark, MOVIES_SCHEMA, [(1, "A", " | ")]), reviews),
        [(1, False, None)],
    )
