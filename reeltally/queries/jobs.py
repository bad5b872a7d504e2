"""End-to-end batch job runs. Each function returns the output its job wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.plans import ingest, maintenance, reports, review_log
from reeltally.sources.replay import replay_files, restore_dataset, restore_folder
from reeltally.sources.scratch import create_scratch_folder
from reeltally.sources.text import write_folder
from reeltally.sources.warehouse import Warehouse


def review_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report of all reviewed movies from raw text files, sorted by ascending review count."""
    input_dir = restore_dataset(Warehouse(spark, data_dir))
    return reports.run_popularity_ranking(
        spark, input_dir, create_scratch_folder(spark, "report"), numbered=True
    )


def top_rated_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report of top-rated movies from raw text files, sorted by ascending mean rating."""
    input_dir = restore_dataset(Warehouse(spark, data_dir))
    return reports.run_top_rated_movies(
        spark, input_dir, create_scratch_folder(spark, "report"), numbered=True
    )


def _simulate_interrupted_run(unranked_lines: DataFrame) -> str:
    output_dir = create_scratch_folder(unranked_lines.sparkSession, "report")
    write_folder(unranked_lines, f"{output_dir}/stage1", header=False)
    return output_dir


def rank_saved_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted popularity job from its unranked report without rereading the reviews."""
    output_dir = _simulate_interrupted_run(
        Warehouse(spark, data_dir).count_report_lines
    )
    return reports.rank_saved_count_report(spark, output_dir, numbered=True)


def rank_saved_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted top-rated job from its unranked report without rereading the reviews."""
    output_dir = _simulate_interrupted_run(
        Warehouse(spark, data_dir).rating_report_lines
    )
    return reports.rank_saved_rating_report(spark, output_dir, numbered=True)


def publish_both_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both text reports from the warehouse tables and read them back as typed, numbered rows."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = create_scratch_folder(spark, "report")
    reports.publish_both_reports(warehouse.movies, warehouse.reviews, output_dir)
    return reports.read_published_reports(spark, output_dir)


def ingest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw catalog files into a typed table, recovering titles with commas or quotes."""
    input_dir = restore_folder(Warehouse(spark, data_dir).movie_lines)
    return ingest.load_movies(
        spark, input_dir, create_scratch_folder(spark, "movies")
    ).read()


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw review files into a typed table, keeping reviews whose rating cannot be parsed."""
    input_dir = restore_folder(Warehouse(spark, data_dir).review_lines)
    return ingest.load_reviews(
        spark, input_dir, create_scratch_folder(spark, "reviews")
    ).read()


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return every input line that would fail a report in strict mode, with location and reason."""
    warehouse = Warehouse(spark, data_dir)
    path = create_scratch_folder(spark, "faults")
    return ingest.validate_delivery(
        warehouse.movie_lines, warehouse.review_lines, path
    ).read()


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw catalog files into the stored catalog and return the merge outcome for each movie."""
    warehouse = Warehouse(spark, data_dir)
    catalog = maintenance.Catalog(spark, create_scratch_folder(spark, "catalog"))
    catalog.seed(warehouse.movies)
    return catalog.merge_delivery(restore_folder(warehouse.movie_lines))


def totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed running totals from the archive, then update them incrementally from two review file deliveries."""
    warehouse = Warehouse(spark, data_dir)
    landing_dir = create_scratch_folder(spark, "landing")
    totals = maintenance.RunningTotals(spark, create_scratch_folder(spark, "totals"))
    totals.seed(warehouse.archived_totals)
    for _ in replay_files(warehouse.review_lines, landing_dir, deliveries=2):
        totals.add_files(landing_dir)
    return totals.read()


def rating_totals_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pre-aggregated totals by movie and load month so later reports can avoid scanning the reviews."""
    totals = maintenance.TotalsByLoadMonth(
        spark, create_scratch_folder(spark, "totals")
    )
    totals.refresh(Warehouse(spark, data_dir).reviews)
    return totals.read()


def late_review_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store metrics as of month close, restate them for late-arriving reviews and return the restatements."""
    reviews = Warehouse(spark, data_dir).reviews
    metrics = maintenance.MonthlyMetrics(spark, create_scratch_folder(spark, "monthly"))
    metrics.close(reviews)
    metrics.restate(reviews)
    return metrics.restated()


def append_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deduplicated reviews from the raw files to the review log and return per-file line counts."""
    warehouse = Warehouse(spark, data_dir)
    log = review_log.ReviewLog(spark, create_scratch_folder(spark, "log"))
    log.seed(warehouse.reviews)
    return log.append_delivery(restore_folder(warehouse.review_lines))


def purge_repeat_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge accounts that repeatedly rate the same movie from the review log and return the corrected totals."""
    log = review_log.ReviewLog(spark, create_scratch_folder(spark, "log"))
    totals = review_log.LogTotals(spark, create_scratch_folder(spark, "totals"))
    log.seed(Warehouse(spark, data_dir).reviews)
    totals.follow(log)
    review_log.purge_repeat_voters(log, totals)
    return totals.read()
