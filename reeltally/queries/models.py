"""Models trained on earlier loads. Predictive models are saved, reloaded and evaluated on later loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.models import genres, recommend
from reeltally.plans import learning
from reeltally.sources.scratch import create_scratch_folder
from reeltally.sources.warehouse import Warehouse


def _train_and_score(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    reviews = Warehouse(spark, data_dir).reviews
    path = f"{create_scratch_folder(spark, 'model')}/{model_name}"
    learning.train(model_name, reviews, path)
    return learning.score(model_name, reviews, path)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual ratings for each user-movie pair rated from July 2024 onward."""
    return _train_and_score(spark, data_dir, "ratings")


def predict_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sparsely rated movie's probability, as of 2024, of becoming top-rated, and the actual outcome."""
    return _train_and_score(spark, data_dir, "prospects")


def forecast_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual review counts per movie for Q4 2024."""
    return _train_and_score(spark, data_dir, "forecast")


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return ten recommendations of unseen movies for each user, as of July 2024."""
    path = f"{create_scratch_folder(spark, 'model')}/recommendations"
    recommend.recommend_movies(Warehouse(spark, data_dir).reviews).write.parquet(path)
    return spark.read.parquet(path)


def reviewer_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active users into eight segments by the genres they review, and save the cluster centers."""
    warehouse = Warehouse(spark, data_dir)
    return learning.save_segments(
        warehouse.movies, warehouse.reviews, create_scratch_folder(spark, "model")
    )


def infer_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a genre for each movie with enough reviews, based on the other movies its audience reviews."""
    warehouse = Warehouse(spark, data_dir)
    return genres.infer_genres(warehouse.movies, warehouse.reviews)
