"""Load source data into the datamart's base tables.

An input is a CSV file, a directory or glob pattern of CSV files, or a path ending in ``.parquet``. Parquet input
contains either raw CSV lines, one per row, or rows that are already typed.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.operators.quality import require_unique
from lossbook.plans.datamart import (
    APPLICATION_QUARANTINE,
    LOAN_MONTH_QUARANTINE,
    Datamart,
)
from lossbook.session import cached, run_concurrently
from lossbook.sources.csv_files import read_header, with_line_numbers, read_lines
from lossbook.sources.csv_records import (
    APPLICATION_LAYOUT,
    LOAN_MONTH_LAYOUT,
    CsvLayout,
    is_fast_path_line,
    apply_line_checks,
    parse_valid_lines,
    mark_duplicates,
    parse_fast_path_lines,
    get_rejected_lines,
)
from lossbook.sources.inputs import MissingInputError, require_input
from lossbook.sources.schemas import CSV_LINES
from lossbook.sources.tables import Table

logger = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """The loaded rows and quarantined lines. ``quarantine`` is None if the input was already typed."""

    rows: DataFrame
    quarantine: DataFrame | None


def load_applications(mart: Datamart, location: str) -> LoadResult:
    """Overwrite the applications table from ``location``. Raises ``MissingInputError`` if the input is missing."""
    result = _load(
        mart, location, APPLICATION_LAYOUT, mart.applications, APPLICATION_QUARANTINE
    )
    count, default_rate = result.rows.agg(F.count("*"), F.avg("target")).first()
    logger.info(
        "Loaded %d applications with %d columns; default rate %s",
        count,
        len(result.rows.columns),
        default_rate,
    )
    return result


def load_loan_months(mart: Datamart, location: str) -> LoadResult | None:
    """Overwrite the loan-month table. If the input is missing, log a warning, write nothing and return None."""
    try:
        result = _load(
            mart, location, LOAN_MONTH_LAYOUT, mart.loan_months, LOAN_MONTH_QUARANTINE
        )
    except MissingInputError as exc:
        logger.warning("%s; going on without payment history", exc)
        return None
    logger.info(
        "Loaded %d loan months with %d columns",
        result.rows.count(),
        len(result.rows.columns),
    )
    return result


def _load(
    mart: Datamart, location: str, layout: CsvLayout, table: Table, quarantine_name: str
) -> LoadResult:
    require_input(mart.spark, location)
    if location.rstrip("/").endswith(".parquet"):
        source_df = mart.spark.read.parquet(location)
        if "line_text" not in source_df.columns:
            return _load_typed_rows(source_df, layout, table)
        lines = source_df.to(CSV_LINES).filter(F.col("line_no") != 1)
    else:
        lines = read_lines(mart.spark, location)
        if (header := read_header(lines)) is None:
            raise MissingInputError(f"The input at {location} is empty")
        layout = layout.for_header(header)

    with cached(
        apply_line_checks(_select_lines_to_validate(lines, layout), layout)
    ) as checked_lines:
        validated_lines = mark_duplicates(checked_lines, layout)
        rows = parse_valid_lines(validated_lines, layout)
        staged, quarantine = run_concurrently(
            mart.spark,
            lambda: table.stage(
                rows
                if layout.unique
                else rows.union(parse_fast_path_lines(lines, layout))
            ),
            lambda: mart.store(
                quarantine_name, get_rejected_lines(validated_lines, layout)
            ),
        )
    table.commit(staged)
    if rejected_count := quarantine.count():
        logger.warning(
            "Set %d lines of %s aside in %s", rejected_count, location, quarantine_name
        )
    return LoadResult(table.read(), quarantine)


def _select_lines_to_validate(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return numbered lines to validate: all if the layout has a unique key, otherwise only non-fast-path lines."""
    predicate = None if layout.unique else ~is_fast_path_line(layout)
    if "line_no" not in lines.columns:
        return with_line_numbers(lines, predicate)
    return lines if predicate is None else lines.filter(predicate)


def _load_typed_rows(
    source_df: DataFrame, layout: CsvLayout, table: Table
) -> LoadResult:
    if layout.unique:
        require_unique(source_df, layout.unique, "The delivery")
    table.replace(source_df.select(*layout.schema.names).to(layout.schema))
    return LoadResult(table.read(), None)
