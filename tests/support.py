"""Helpers for building small inputs and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lossbook.operators.skew import HOT_KEY_ROWS_SETTING
from lossbook.session import build_session
from lossbook.sources import schemas
from lossbook.sources.tables import Table, TableVersion

TABLES = {
    "application_train": schemas.APPLICATIONS,
    "pos_cash_balance": schemas.LOAN_MONTHS,
    "application_feed": schemas.APPLICATION_FEED,
    "pos_cash_feed": schemas.LOAN_FEED,
    "application_csv": schemas.CSV_LINES,
    "pos_cash_csv": schemas.CSV_LINES,
    "scorecard_terms": schemas.SCORECARD_TERMS,
    "stress_scenarios": schemas.STRESS_SCENARIOS,
}


def start_session(temp_dir: Path) -> SparkSession:
    """Start a local session tuned for many small jobs, too short to benefit from the JVM's optimising JIT compiler."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[4]", settings)


def create_large_book_session(spark: SparkSession) -> SparkSession:
    """Create a session that forces large-table plans on small inputs and uses a time zone with daylight saving."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "25")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def counting_work(spark: SparkSession) -> Iterator[Counter]:
    """Record Spark metrics for a block: ``stages`` run, rows ``read`` and ``shuffled``, and bytes ``collected``."""
    context = spark.sparkContext._jsc.sc()

    def get_next_job_id() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.dagScheduler().numTotalJobs()

    metrics = Counter()
    first_job_id = get_next_job_id()
    yield metrics
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in range(first_job_id, get_next_job_id())
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long-running session, Spark immediately evicts skipped stages from the status store.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            stages=1, read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
        )
        metrics.update(collected=stage.resultSize())


class Stop(Exception):
    """Simulated failure that interrupts a running job."""


@contextmanager
def stopping_before(table: Table) -> Iterator[None]:
    """Inject a failure after the table's files are written but before they are committed."""
    original_commit = Table.commit

    def commit_or_fail(self: Table, version: TableVersion) -> None:
        if self.location == table.location:
            raise Stop
        original_commit(self, version)

    with patch.object(Table, "commit", commit_or_fail):
        yield


def day(offset: float) -> datetime:
    """Return the UTC timestamp ``offset`` days after 2025-01-01."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def make_df(
    spark: SparkSession, schema: StructType, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from records, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def panel(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    """Create a loan-month DataFrame from (loan, client, month, days past due) tuples."""
    columns = (schemas.LOAN, schemas.CLIENT, schemas.MONTH, schemas.DPD)
    return make_df(
        spark, schemas.LOAN_MONTHS, [dict(zip(columns, record)) for record in records]
    )


def make_loan_message(
    message_id: int,
    sent_day: float,
    loan: int,
    client: int,
    month: int,
    dpd: int | None,
) -> dict:
    """Build a loan-feed message with both the sent and received timestamps set to the given day."""
    return {
        "message_id": message_id,
        "sent_at": day(sent_day),
        "received_at": day(sent_day),
        schemas.LOAN: loan,
        schemas.CLIENT: client,
        schemas.MONTH: month,
        schemas.DPD: dpd,
    }


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write each table to the data directory as two Parquet files. Unspecified tables are written empty."""
    for name, schema in TABLES.items():
        rows = pa.Table.from_pylist(list(tables.get(name, ())), to_arrow_schema(schema))
        table_dir = folder / f"{name}.parquet"
        split_index = len(rows) // 3
        table_dir.mkdir()
        pq.write_table(rows[:split_index], table_dir / "first.parquet")
        pq.write_table(rows[split_index:], table_dir / "second.parquet")
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only the given columns."""
    result = result.select(list(columns)) if columns else result
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert table.schema.names == expected.schema.names
    assert table.schema.types == expected.schema.types
    assert_close_rows(collect_sorted_rows(table), collect_sorted_rows(expected))


def assert_close_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(rows, key=_exact_first_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10)
    return a == b


def _sort_key(row: Iterable) -> list:
    return [(value is not None, value) for value in row]


def _exact_first_sort_key(row: tuple) -> tuple:
    non_float_key = _sort_key(
        None if isinstance(value, float) else value for value in row
    )
    return non_float_key, _sort_key(row)
