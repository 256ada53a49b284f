"""Queries that replay a data directory's archived feeds through a streaming job and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from lossbook.plans.book import Book
from lossbook.sources.schemas import LOAN_FEED
from lossbook.sources.workspace import new_scratch_path
from lossbook.streaming.alerts import DefaultAlerts, EarlyArrears
from lossbook.streaming.applications import DecisionLog, DriftMonitor
from lossbook.streaming.arrears import ArrearsWindows
from lossbook.streaming.job import StreamJob
from lossbook.streaming.panel import PanelIngest, VintageTable
from lossbook.streaming.replay import replay
from lossbook.streaming.stages import ClientStages, StageProvisions


def stream_panel_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the loan feed into a loan-month table, applying each correction exactly once."""
    return _replay_job(PanelIngest, Book(spark, data_dir))


def stream_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the vintage table from the loan feed, reassigning a loan's cohort if its first month arrives late."""
    return _replay_job(VintageTable, Book(spark, data_dir))


def stream_client_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each client's current stage as monthly records and corrections arrive."""
    return _replay_job(ClientStages, Book(spark, data_dir))


def stream_ecl_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update portfolio ECL by stage as loan records arrive."""
    return _replay_job(StageProvisions, Book(spark, data_dir))


def stream_default_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per loan on its first reported default, and flag alerts withdrawn by a correction."""
    return _replay_job(DefaultAlerts, Book(spark, data_dir))


def stream_arrears_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate arrears and late messages in the loan feed over seven-day sliding windows with a one-day slide."""
    return _replay_job(ArrearsWindows, Book(spark, data_dir))


def stream_early_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the application and loan feeds to flag clients in arrears within 180 days of applying."""
    return _replay_job(EarlyArrears, Book(spark, data_dir))


def stream_application_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each application message as it arrives and append the result to a decision log."""
    return _replay_job(DecisionLog, Book(spark, data_dir))


def stream_psi_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor incoming applications for score drift using monthly PSI against the development sample."""
    return _replay_job(DriftMonitor, Book(spark, data_dir))


def _replay_job(job_class: type[StreamJob], book: Book) -> DataFrame:
    job = job_class.for_book(book, new_scratch_path(book.spark, job_class.__name__))
    return replay(
        job,
        *[
            book.loan_feed() if feed == LOAN_FEED else book.application_feed()
            for feed in job.feeds
        ]
    )
