"""Command-line interface. Every command exits with 0 on success and a non-zero status on failure."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from reeltally.functions.ratings import AVG_RATING_THRESHOLD, COUNT_THRESHOLD
from reeltally.plans import ingest, learning, maintenance, reports, review_log
from reeltally.plans.quarantine import (
    BadLinesError,
    quarantine_table,
    read_quarantine,
    require_no_bad_lines,
)
from reeltally.queries import all_queries
from reeltally.session import build_session
from reeltally.sources.text import read_line_table, stream_lines
from reeltally.sources.warehouse import Warehouse, stream_reviews
from reeltally.streaming.job import StreamJob
from reeltally.streaming.movies import (
    ReviewCounts,
    TopRated,
    TopRatedAlerts,
    TrendingWindows,
)
from reeltally.streaming.reviews import DistinctReviews, LatestRatings, RatingSessions

# Maps each table kind to a factory that opens the table from its command's output folder.
TABLES = {
    "quarantine": quarantine_table,
    "faults": ingest.faults_table,
    "movies": ingest.movies_table,
    "reviews": ingest.reviews_table,
    "catalog": maintenance.Catalog,
    "totals": maintenance.RunningTotals,
    "monthly-totals": maintenance.TotalsByLoadMonth,
    "monthly-figures": maintenance.MonthlyMetrics,
    "log": review_log.ReviewLog,
    "log-totals": review_log.LogTotals,
    "stream-counts": ReviewCounts.open_table,
    "stream-top-rated": TopRated.open_table,
    "stream-alerts": TopRatedAlerts.open_table,
    "stream-trending": TrendingWindows.open_table,
    "stream-distinct": DistinctReviews.open_table,
    "stream-latest": LatestRatings.open_table,
    "stream-sessions": RatingSessions.open_table,
}

# A command's arguments are derived from its function's signature, excluding keyword-only parameters.
_ARGUMENTS = {
    "base": {"help": "folder with the subfolders movies and reviews"},
    "out": {"help": "folder for the job's output"},
    "folder": {"help": "folder of input files"},
    "path": {"help": "folder of the stored table"},
    "warehouse": {"help": "folder of Parquet tables"},
    "name": {"help": "name of the query, as the list command shows it"},
    "kind": {"choices": TABLES, "metavar": "kind", "help": "one of %(choices)s"},
    "model": {
        "choices": learning.MODELS,
        "metavar": "model",
        "help": "one of %(choices)s",
    },
    "model_path": {"help": "folder of the saved model"},
    "totals_path": {"help": "folder of the log's stored totals"},
    "--month": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "only the month that holds this date",
    },
    "--loaded-on": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "the date of the load, if not today",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "use only the loads before this day",
    },
    "--left-out": {
        "action": "store_true",
        "help": "the lines that loads into the table quarantined, not its rows",
    },
    "--start-from": {
        "metavar": "WAREHOUSE",
        "help": "start a new table from what this warehouse holds",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on any bad line instead of quarantining it",
    },
    "--count-above": {
        "type": int,
        "default": COUNT_THRESHOLD,
        "help": "a movie needs more ratings than this",
    },
    "--avg-above": {
        "type": float,
        "default": AVG_RATING_THRESHOLD,
        "help": "a movie needs a mean above this",
    },
    "--interval": {
        "help": "keep running with this time between batches, such as '1 minute'"
    },
    "--output": {
        "help": "write all rows to this new Parquet folder instead of showing the first few"
    },
}


def _publish_reports(spark: SparkSession, warehouse: str, out: str) -> None:
    """Write both reports from warehouse tables, skipping any that are already complete."""
    tables = Warehouse(spark, warehouse)
    reports.publish_both_reports(tables.movies, tables.reviews, out)


def _validate_delivery(spark: SparkSession, base: str, path: str) -> None:
    """Store a delivery's invalid lines with their line numbers, and fail if there are any."""
    movie_lines, review_lines = (
        read_line_table(spark, f"{base}/{name}") for name in ("movies", "reviews")
    )
    require_no_bad_lines(
        ingest.validate_delivery(movie_lines, review_lines, path).read()
    )


def _merge_catalog(
    spark: SparkSession, folder: str, path: str, start_from: str | None, strict: bool
) -> None:
    """Merge catalog files into a stored table of one title per movie."""
    catalog = maintenance.Catalog(spark, path)
    if start_from:
        catalog.seed(Warehouse(spark, start_from).movies)
    catalog.merge_delivery(folder, strict).groupBy("outcome").count().show()


def _add_totals(
    spark: SparkSession, folder: str, path: str, start_from: str | None, strict: bool
) -> None:
    """Add new review files to a stored table of per-movie totals."""
    totals = maintenance.RunningTotals(spark, path)
    if start_from:
        totals.seed(Warehouse(spark, start_from).archived_totals)
    totals.add_files(folder, strict)


def _write_monthly_totals(
    spark: SparkSession, warehouse: str, path: str, month: date | None
) -> None:
    """Store each movie's totals by load month."""
    maintenance.TotalsByLoadMonth(spark, path).refresh(
        Warehouse(spark, warehouse).reviews, month
    )


def _restate_months(spark: SparkSession, warehouse: str, path: str) -> None:
    """Store monthly metrics as of month close and as restated for late-arriving reviews."""
    metrics = maintenance.MonthlyMetrics(spark, path)
    reviews = Warehouse(spark, warehouse).reviews
    metrics.close(reviews)
    metrics.restate(reviews)


def _open_log(
    spark: SparkSession, path: str, start_from: str | None
) -> review_log.ReviewLog:
    log = review_log.ReviewLog(spark, path)
    if start_from:
        log.seed(Warehouse(spark, start_from).reviews)
    return log


def _append_delivery(
    spark: SparkSession,
    folder: str,
    path: str,
    start_from: str | None,
    strict: bool,
    loaded_on: date | None,
) -> None:
    """Append review files to a stored log, skipping duplicate reviews."""
    _open_log(spark, path, start_from).append_delivery(
        folder, strict, loaded_on
    ).groupBy().sum().show()


def _purge_repeat_voters(
    spark: SparkSession, path: str, totals_path: str, start_from: str | None
) -> None:
    """Delete accounts that repeatedly vote on one movie from a stored log, and correct its totals."""
    review_log.purge_repeat_voters(
        _open_log(spark, path, start_from), review_log.LogTotals(spark, totals_path)
    )


def _train(
    spark: SparkSession, model: str, warehouse: str, model_path: str, as_of: date | None
) -> None:
    """Train a model and save it."""
    learning.train(model, Warehouse(spark, warehouse).reviews, model_path, as_of)


def _score(
    spark: SparkSession,
    model: str,
    warehouse: str,
    model_path: str,
    as_of: date | None,
    output: str | None,
) -> None:
    """Predict with a saved model, without training."""
    _write_or_show(
        learning.score(model, Warehouse(spark, warehouse).reviews, model_path, as_of),
        output,
    )


def _segment_users(spark: SparkSession, warehouse: str, out: str) -> None:
    """Cluster regular users by their preferences, and save the segment assignments and centroids."""
    tables = Warehouse(spark, warehouse)
    learning.save_segments(tables.movies, tables.reviews, out)


def _run_streaming_job(job: StreamJob, interval: str | None) -> None:
    if interval:
        job.start(interval)
        job.spark.streams.awaitAnyTermination()
    else:
        job.catch_up()


def _stream_counts(
    spark: SparkSession, base: str, out: str, interval: str | None
) -> None:
    """Maintain review counts with movie titles as text files arrive."""
    movie_lines, review_lines = (
        stream_lines(spark, f"{base}/{name}") for name in ("movies", "reviews")
    )
    _run_streaming_job(ReviewCounts(movie_lines, review_lines, out), interval)


def _stream_top_rated(
    spark: SparkSession, folder: str, warehouse: str, out: str, interval: str | None
) -> None:
    """Maintain the top-rated list, with titles from the warehouse's catalog."""
    _run_streaming_job(
        TopRated(
            stream_reviews(spark, folder), Warehouse(spark, warehouse).movies, out
        ),
        interval,
    )


def _make_review_stream_command(job_type: type[StreamJob]) -> Callable[..., None]:
    def command(
        spark: SparkSession, folder: str, out: str, interval: str | None
    ) -> None:
        _run_streaming_job(job_type(stream_reviews(spark, folder), out), interval)

    command.__doc__ = job_type.__doc__
    return command


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)


def _export(
    spark: SparkSession, kind: str, path: str, left_out: bool, output: str | None
) -> None:
    """Show a stored table, or copy its current rows to plain Parquet."""
    table = TABLES[kind](spark, path)
    if table.is_new():
        raise FileNotFoundError(f"nothing has been written to {table.path}")
    _write_or_show(read_quarantine(table) if left_out else table.read(), output)


def _run_query(
    spark: SparkSession, name: str, warehouse: str, output: str | None
) -> None:
    """Run one query over a warehouse."""
    _write_or_show(all_queries()[name](spark, warehouse), output)


def _list_queries() -> None:
    """List the names and descriptions of all queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:28}{_get_doc_summary(query)}")


COMMANDS = {
    "popularity": reports.run_popularity_ranking,
    "top-rated": reports.run_top_rated_movies,
    "rank-counts": reports.rank_saved_count_report,
    "rank-ratings": reports.rank_saved_rating_report,
    "publish": _publish_reports,
    "validate": _validate_delivery,
    "load-movies": ingest.load_movies,
    "load-reviews": ingest.load_reviews,
    "merge-catalog": _merge_catalog,
    "add-totals": _add_totals,
    "monthly-totals": _write_monthly_totals,
    "restate-months": _restate_months,
    "append-delivery": _append_delivery,
    "purge-voters": _purge_repeat_voters,
    "train": _train,
    "score": _score,
    "segment": _segment_users,
    "stream-counts": _stream_counts,
    "stream-top-rated": _stream_top_rated,
    "stream-alerts": _make_review_stream_command(TopRatedAlerts),
    "stream-trending": _make_review_stream_command(TrendingWindows),
    "stream-distinct": _make_review_stream_command(DistinctReviews),
    "stream-latest": _make_review_stream_command(LatestRatings),
    "stream-sessions": _make_review_stream_command(RatingSessions),
    "export": _export,
    "query": _run_query,
    "list": _list_queries,
}


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="reeltally", description="Jobs for movie catalogs and review logs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_doc_summary(function),
            description=_get_doc_summary(function),
        )
        for param_name, param in inspect.signature(function).parameters.items():
            if param_name != "spark" and param.kind is not param.KEYWORD_ONLY:
                argument = (
                    param_name
                    if param_name in _ARGUMENTS
                    else f"--{param_name.replace('_', '-')}"
                )
                subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in ``argv`` and return the exit status."""
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    if command == "query" and arguments["name"] not in all_queries():
        parser.error(
            f"there is no query {arguments['name']!r}; the list command shows them all"
        )
    if command != "list":
        arguments["spark"] = build_session(f"reeltally {command}")
    try:
        COMMANDS[command](**arguments)
    except (BadLinesError, OSError, PySparkException) as error:
        print(f"reeltally {command}: {error}", file=sys.stderr)
        return 1
    return 0
