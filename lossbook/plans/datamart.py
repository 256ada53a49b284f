"""The datamart: a loan book's stored tables and the temp views that expose them to SQL users."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.operators import reports
from lossbook.operators.exposure import build_exposure_view
from lossbook.operators.frames import union_by_name
from lossbook.operators.quality import require_unique
from lossbook.operators.skew import HOT_KEYS, hot_keys, store_hot_keys, load_hot_keys
from lossbook.operators.staging import (
    client_stages,
    get_current_client_stages,
    get_current_loan_stages,
    build_staging_view,
)
from lossbook.operators.vintage import vintage_analysis
from lossbook.session import run_concurrently
from lossbook.sources import files, schemas
from lossbook.sources.inputs import MissingInputError
from lossbook.sources.tables import KeyedTable, PartitionedTable, Table, TableVersion
from lossbook.sources.workspace import new_scratch_path

APPLICATION_QUARANTINE = "application_quarantine"
LOAN_MONTH_QUARANTINE = "pos_cash_quarantine"
PANEL_VIEWS = (
    "pos_cash_balance",
    "v_ifrs9_staging",
    "v_client_current_stage",
    "v_vintage_analysis",
)
REPORTS = {
    "report_portfolio_risk": reports.portfolio_risk,
    "report_scorecard_performance": reports.scorecard_performance,
    "report_booking_profile": reports.booking_profile,
}
CONTROL_COLUMNS = {
    "v_ifrs9_staging": "ifrs9_stage",
    "v_client_current_stage": "current_stage",
    "v_vintage_analysis": "default_count",
    "v_exposure": "ead",
}


def reporting_year() -> Column:
    """Return a loan month's partition value: 0 for the latest twelve months, -1 for the previous twelve, and so on."""
    return F.ceil(F.col(schemas.MONTH) / 12)


@dataclass(frozen=True)
class Datamart:
    """The tables stored under one root location."""

    spark: SparkSession
    location: str

    @classmethod
    def in_new_folder(cls, spark: SparkSession) -> Self:
        """Create an empty datamart in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "datamart"))

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Self:
        """Open an existing datamart. Raise if none is found, since a mistyped location would read as empty."""
        mart = cls(spark, location)
        if not mart.applications.exists():
            raise MissingInputError(f"No datamart found at {location}")
        return mart

    @property
    def applications(self) -> KeyedTable:
        """The applications table, with one row per client."""
        return KeyedTable(
            self.spark,
            self.path("application_train"),
            schemas.APPLICATIONS,
            [schemas.CLIENT],
        )

    @property
    def loan_months(self) -> PartitionedTable:
        """The monthly records. Corrections affect recent months, so older year partitions are rarely rewritten."""
        return PartitionedTable(
            self.spark,
            self.path("pos_cash_balance"),
            schemas.LOAN_MONTHS,
            reporting_year(),
        )

    @property
    def hot_loans(self) -> Table:
        """The loans too large for one task, stored along with the monthly records. Feeds cannot make a loan that large."""
        return Table(self.spark, self.path("hot_loans"), HOT_KEYS)

    @property
    def loan_stages(self) -> KeyedTable:
        """Each loan's current stage, with the few reports needed to restage it."""
        return KeyedTable(
            self.spark, self.path("loan_stages"), schemas.LOAN_STAGES, [schemas.LOAN]
        )

    @property
    def client_stages(self) -> KeyedTable:
        """Each borrower's current stage."""
        return KeyedTable(
            self.spark,
            self.path("client_stages"),
            schemas.CLIENT_STAGES,
            [schemas.CLIENT],
        )

    @property
    def ecl_results(self) -> KeyedTable:
        """The published provisions."""
        return KeyedTable(
            self.spark, self.path("ecl_results"), schemas.ECL_RESULTS, [schemas.CLIENT]
        )

    @property
    def ecl_history(self) -> PartitionedTable:
        """Historical month-end provisions, partitioned by month."""
        return PartitionedTable(
            self.spark,
            self.path("ecl_history"),
            schemas.ECL_HISTORY,
            F.col("as_of_month"),
        )

    @property
    def model_location(self) -> str:
        """The path of the trained PD model."""
        return self.path("pd_model")

    def path(self, name: str) -> str:
        """Return the path of a datamart table."""
        return f"{self.location}/{name}"

    def store_base_tables(self, applications: DataFrame, panel: DataFrame) -> None:
        """Overwrite the applications table and the monthly records."""
        run_concurrently(
            self.spark,
            lambda: self.applications.replace(applications),
            lambda: self.loan_months.replace(panel),
            lambda: self.note_hot_loans(panel),
        )

    def note_hot_loans(self, panel: DataFrame) -> None:
        """Save the hot loan keys of newly stored monthly records for use by the views."""
        store_hot_keys(self.hot_loans, hot_keys(panel, schemas.LOAN))

    def has_payment_history(self) -> bool:
        """Return whether the published stages were derived from the monthly records rather than from PD."""
        return self.ecl_results.notes().get("payment_history", True)

    def store_stages(self, panel: DataFrame) -> DataFrame:
        """Rebuild all loan and client stages so feeds can update them incrementally. Return the client stages."""
        self.loan_stages.replace(get_current_loan_stages(panel))
        self.client_stages.replace(client_stages(self.loan_stages.read()))
        return self.client_stages.read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an additional output table, such as chart data or rejected records, and read it back."""
        table = Table(self.spark, self.path(f"outputs/{name}"), df.schema)
        table.replace(df)
        return table.read()

    def stage_results(
        self, results: DataFrame, payment_history: bool = True
    ) -> TableVersion:
        """Write and validate an uncommitted version of the result table. Readers still see the published version."""
        staged_version = self.ecl_results.stage(
            results, payment_history=payment_history
        )
        require_unique(
            self.ecl_results.read_version(staged_version), schemas.CLIENT, "ecl_results"
        )
        return staged_version

    def publish_results(
        self, results: DataFrame, payment_history: bool = True
    ) -> DataFrame:
        """Overwrite the result table if ``results`` has one row per client, refresh the reports, and read it back.

        The ``payment_history`` flag is saved as table metadata so month-end runs use the same staging method.
        """
        self.ecl_results.commit(self.stage_results(results, payment_history))
        return self.publish_reports()

    def publish_reports(self) -> DataFrame:
        """Register ``ecl_results`` and the three reports as temp views over the current result table, and return it."""
        results = self.ecl_results.read()
        results.createOrReplaceTempView("ecl_results")
        for name, build_report in REPORTS.items():
            build_report(results).createOrReplaceTempView(name)
        return results

    def publish_views(self, with_panel: bool = True) -> None:
        """Register temp views for the current base tables and the exposure, staging and vintage queries over them."""
        applications = self.applications.read()
        applications.createOrReplaceTempView("application_train")
        build_exposure_view(applications).createOrReplaceTempView("v_exposure")
        if not with_panel:
            for name in (*PANEL_VIEWS, LOAN_MONTH_QUARANTINE):
                self.spark.catalog.dropTempView(name)
            return
        panel = self.loan_months.read()
        staged = build_staging_view(panel, load_hot_keys(self.hot_loans))
        vintage = vintage_analysis(panel)
        for name, view in zip(
            PANEL_VIEWS,
            (panel, staged, get_current_client_stages(staged), vintage),
            strict=True,
        ):
            view.createOrReplaceTempView(name)

    def publish_all(self) -> None:
        """Register the tables, views, reports and additional outputs in this session, for querying after a job."""
        for name in files.list_names(self.spark, self.path("outputs")):
            if table := Table.find(self.spark, self.path(f"outputs/{name}")):
                table.read().createOrReplaceTempView(name)
        if self.ecl_history.exists():
            self.ecl_history.read().createOrReplaceTempView("ecl_history")
        self.publish_views(
            with_panel=self.has_payment_history() and self.loan_months.exists()
        )
        self.publish_reports()

    def control_totals(self) -> DataFrame:
        """Return a row count and a control total for each published view, used to sign off a build."""
        return union_by_name(
            self.spark.table(name).agg(
                F.lit(name).alias("relation_name"),
                F.count("*").alias("row_count"),
                F.sum(column).cast("double").alias("control_total"),
            )
            for name, column in CONTROL_COLUMNS.items()
        )
