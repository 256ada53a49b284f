"""Readers for a loan book's input tables, stored as ``<name>.parquet`` in a single directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lossbook.sources import files, schemas


class MissingInputError(FileNotFoundError):
    """Raised when a required input does not exist."""


def require_input(spark: SparkSession, location: str) -> None:
    """Raise MissingInputError if no file or directory matches ``location``."""
    if not files.count_matches(spark, location):
        raise MissingInputError(f"No input found at {location}")


def read_input(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a required Parquet file or directory with an explicit schema."""
    require_input(spark, location)
    return spark.read.schema(schema).parquet(location)


@dataclass(frozen=True)
class InputReader:
    """Reads input tables from a data directory using explicit schemas."""

    spark: SparkSession
    folder: str

    def location(self, table_name: str) -> str:
        """Return the path to a table's Parquet file or directory."""
        return f"{self.folder}/{table_name}.parquet"

    def applications(self) -> DataFrame:
        """Read the labeled applications, one row per client."""
        return self._read("application_train", schemas.APPLICATIONS)

    def loan_months(self) -> DataFrame:
        """Read the monthly loan records."""
        return self._read("pos_cash_balance", schemas.LOAN_MONTHS)

    def application_feed(self) -> DataFrame:
        """Read the feed of new and amended applications."""
        return self._read("application_feed", schemas.APPLICATION_FEED)

    def loan_feed(self) -> DataFrame:
        """Read the feed of new and corrected monthly loan records."""
        return self._read("pos_cash_feed", schemas.LOAN_FEED)

    def application_lines(self) -> DataFrame:
        """Read the raw application CSV data, one row per line."""
        return self._read("application_csv", schemas.CSV_LINES)

    def loan_month_lines(self) -> DataFrame:
        """Read the raw loan-month CSV data, one row per line."""
        return self._read("pos_cash_csv", schemas.CSV_LINES)

    def scorecard_terms(self) -> DataFrame:
        """Read the active, manually defined scorecards, one row per term."""
        return self._read("scorecard_terms", schemas.SCORECARD_TERMS)

    def stress_scenarios(self) -> DataFrame:
        """Read the stress scenarios defined by the risk office."""
        return self._read("stress_scenarios", schemas.STRESS_SCENARIOS)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return read_input(self.spark, self.location(table_name), schema)
