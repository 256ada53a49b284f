"""The ``lossbook`` CLI: IFRS 9 provisioning jobs and analyses for a retail loan book."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.models.pd_model import PdModel
from lossbook.operators.quality import KeyViolationError
from lossbook.plans.book import Book
from lossbook.plans.datamart import REPORTS, Datamart
from lossbook.plans.month_end import run_month_end
from lossbook.plans.provisioning import (
    model_exposures,
    run_provisioning,
    scorecard_exposures,
)
from lossbook.plans.scoring import score_feed
from lossbook.queries.catalog import QUERIES
from lossbook.session import build_session
from lossbook.sources.inputs import MissingInputError, read_input
from lossbook.sources.schemas import APPLICATION_FEED, LOAN_FEED, SCORECARD_TERMS
from lossbook.streaming import alerts, applications, arrears, panel, stages

STREAM_JOBS = {
    "panel-ingest": panel.PanelIngest,
    "vintage": panel.VintageTable,
    "client-stages": stages.ClientStages,
    "stage-provisions": stages.StageProvisions,
    "default-alerts": alerts.DefaultAlerts,
    "early-arrears": alerts.EarlyArrears,
    "arrears-windows": arrears.ArrearsWindows,
    "decision-log": applications.DecisionLog,
    "drift-monitor": applications.DriftMonitor,
}
PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exit with an error message and a non-zero status on missing input or a key violation."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lossbook").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except (MissingInputError, KeyViolationError) as error:
        raise SystemExit(f"lossbook: {error}") from error


def _run_pipeline(arguments: Namespace) -> None:
    """Load both input datasets, train the model, and publish provisions, validation metrics and reports."""
    mart = Datamart(build_session(), arguments.datamart)
    run_provisioning(mart, arguments.applications, arguments.loan_months)
    _show_reports(mart.spark)


def _run_month_end(arguments: Namespace) -> None:
    """Merge both feeds into a datamart and bring its stages, provisions and reports up to date."""
    spark = build_session()
    mart = Datamart.open(spark, arguments.datamart)
    if arguments.scorecards:
        assess = partial(
            scorecard_exposures,
            scorecard_terms=read_input(spark, arguments.scorecards, SCORECARD_TERMS),
        )
    else:
        assess = partial(
            model_exposures, model=PdModel.load(spark, mart.model_location)
        )
    application_feed = read_input(spark, arguments.application_feed, APPLICATION_FEED)
    loan_feed = (
        read_input(spark, arguments.loan_feed, LOAN_FEED)
        if arguments.loan_feed
        else None
    )
    run_month_end(mart, application_feed, loan_feed, assess)
    _show_reports(spark)


def _score_applications(arguments: Namespace) -> None:
    """Score a feed's latest applications with a datamart's model, and publish them as application_scores."""
    mart = Datamart.open(build_session(), arguments.datamart)
    _write_or_show(
        score_feed(
            mart, read_input(mart.spark, arguments.application_feed, APPLICATION_FEED)
        )
    )


def _sql(arguments: Namespace) -> None:
    """Run a SQL statement over a datamart's tables, views and reports."""
    mart = Datamart.open(build_session(), arguments.datamart)
    mart.publish_all()
    _write_or_show(mart.spark.sql(arguments.statement), arguments.output)


def _run_query(arguments: Namespace) -> None:
    """Run a predefined query on a data directory."""
    _write_or_show(
        QUERIES[arguments.name](build_session(), arguments.data), arguments.output
    )


def _list_queries(_: Namespace) -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def _run_stream_job(arguments: Namespace) -> None:
    """Start or resume a streaming job. Without --every, it ends when it has caught up."""
    job = STREAM_JOBS[arguments.job].for_book(
        Book(build_session(), arguments.data), arguments.location
    )
    job.watch(*arguments.inbox, every=arguments.every)
    _write_or_show(job.result())


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
        return
    # Format doubles so that Spark does not print large amounts in scientific notation.
    columns = [
        (
            F.call_function("format_number", df[index], F.lit("#,##0.######"))
            if dtype == "double"
            else df[index]
        )
        for index, (_, dtype) in enumerate(df.dtypes)
    ]
    df.select(*columns).toDF(*df.columns).show(PREVIEW_ROWS, truncate=False)


def _show_reports(spark: SparkSession) -> None:
    for name in REPORTS:
        print(name)
        _write_or_show(spark.table(name))


def _build_parser() -> ArgumentParser:
    path_help = {
        "--datamart": "folder of the datamart",
        "--applications": "CSV file, folder or glob pattern, or a location ending in .parquet",
        "--loan-months": "likewise; if nothing is there, clients are staged by default probability",
        "--application-feed": "Parquet messages with new and amended applications",
        "--data": "folder with the book's input tables",
        "--location": "folder for the job's tables and saved progress",
    }
    output_help = "new folder for the whole result as Parquet, in place of a preview"
    parser = ArgumentParser(
        prog="lossbook",
        description="IFRS 9 provisioning for a retail loan book, on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[Namespace], None], *required_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in required_options:
            subparser.add_argument(
                option, required=True, metavar="PATH", help=path_help[option]
            )
        return subparser

    add_command("run", _run_pipeline, "--datamart", "--applications", "--loan-months")
    month_end = add_command(
        "month-end", _run_month_end, "--datamart", "--application-feed"
    )
    month_end.add_argument(
        "--loan-feed",
        metavar="PATH",
        help="Parquet messages with new and corrected loan months",
    )
    month_end.add_argument(
        "--scorecards",
        metavar="PATH",
        help="use this table's champion, not the trained model",
    )
    add_command("score", _score_applications, "--datamart", "--application-feed")
    sql = add_command("sql", _sql, "--datamart")
    sql.add_argument("statement")
    sql.add_argument("--output", metavar="PATH", help=output_help)
    query = add_command("query", _run_query, "--data")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="as given by the list command"
    )
    query.add_argument("--output", metavar="PATH", help=output_help)
    add_command("list", _list_queries)
    stream = add_command("stream", _run_stream_job, "--location")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--data",
        default=".",
        metavar="PATH",
        help="input tables, for the jobs that score clients",
    )
    stream.add_argument(
        "--inbox",
        required=True,
        nargs="+",
        help="folder of each feed's messages, applications first",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch this often, e.g. '1 hour'",
    )
    return parser
