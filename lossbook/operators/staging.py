"""Impairment stages from payment history: per monthly report, per loan and per client.

Each loan's reports are ordered by month, days past due (DPD, nulls first) and client. Only exact duplicates
can tie, so the stages do not depend on how the input is sorted or partitioned.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.credit import (
    PERFORMING,
    STAGES,
    stage_from_arrears,
    stage_or_performing,
)
from lossbook.operators.feeds import HOLDS_FROM, HOLDS_UNTIL, SPAN
from lossbook.operators.frames import share_of_total, union_by_name
from lossbook.operators.skew import (
    hot_keys,
    repartition_by_size,
    skew_join,
    split_by_hot_keys,
    get_parallelism,
)
from lossbook.sources.schemas import CLIENT, DPD, LOAN, LOAN_MONTH_KEY, MONTH
from lossbook.sources.workspace import materialize

STAGE = "ifrs9_stage"
AS_OF = "as_of_month"
PREV_MONTH_DPD = "sk_dpd_prev_month"

_COPIES_PER_ROW = 10_000

# A transform of staged reports that handles each loan independently, so it can run in the task that staged the loan.
LoanTransform = Callable[[DataFrame], DataFrame]


def _identity(staged: DataFrame) -> DataFrame:
    return staged


def stage_loan_months(
    panel: DataFrame,
    then: LoanTransform = _identity,
    then_hot: LoanTransform | None = None,
) -> DataFrame:
    """Add the previous DPD, the stage and the loan's latest month to each report, and apply ``then``.

    A regular loan's reports reach the transform sorted within one partition. Reports of hot loans are spread
    across partitions and use ``then_hot`` instead, if provided.
    """
    return build_staging_view(panel, hot_keys(panel, LOAN), then, then_hot)


def build_staging_view(
    panel: DataFrame,
    hot_loans: DataFrame | None,
    then: LoanTransform = _identity,
    then_hot: LoanTransform | None = None,
) -> DataFrame:
    """Build the ``stage_loan_months`` result from precomputed ``hot_keys``, without triggering a Spark job."""
    columns = [CLIENT, LOAN, MONTH, DPD, PREV_MONTH_DPD, STAGE, "latest_month"]
    transforms = (then, then_hot or then)
    return union_by_name(
        transform(df.select(*columns))
        for transform, df in zip(
            transforms, _stage_regular_and_hot_loans(panel, hot_loans)
        )
    )


def get_current_client_stages(staged: DataFrame) -> DataFrame:
    """Compute ``client_stages`` from the output of ``stage_loan_months``."""
    return client_stages(_aggregate_loan_stages(staged))


def get_current_loan_stages(panel: DataFrame) -> DataFrame:
    """Return each loan's worst stage and DPD in its latest month, with one row per client reported in that month.

    ``deciding_reports`` holds that month's distinct reports and the preceding report. Corrections never delete a
    month, so earlier reports can no longer affect the loan's current stage.
    """
    prev_report = F.struct(
        F.col("month_before").alias(MONTH), F.col(PREV_MONTH_DPD).alias(DPD)
    )
    prev_month_reports = F.collect_set(
        F.when(F.col("month_before") < F.col(MONTH), prev_report)
    )
    deciding_reports = F.concat(prev_month_reports, F.collect_set(F.struct(MONTH, DPD)))
    return _aggregate_loan_stages(
        _stage_reports(panel), deciding_reports.alias("deciding_reports")
    )


def restaged_loans(loan_stages: DataFrame, updates: DataFrame) -> DataFrame:
    """Recompute ``get_current_loan_stages`` for loans with new or corrected months, without reading their history.

    ``updates`` has one row per loan and month, which replaces all existing reports for that key.
    """
    hot_loans = hot_keys(loan_stages, LOAN)
    affected_loans = skew_join(
        loan_stages, updates.select(LOAN).distinct(), [LOAN], "semi", hot_loans
    )
    deciding_reports = affected_loans.select(LOAN, CLIENT, F.inline("deciding_reports"))
    unchanged = skew_join(
        deciding_reports,
        updates.select(*LOAN_MONTH_KEY),
        LOAN_MONTH_KEY,
        "anti",
        hot_loans,
    )
    return get_current_loan_stages(
        materialize(
            unchanged.union(updates.select(*unchanged.columns)), "deciding-reports"
        )
    )


def client_stages(loan_stages: DataFrame) -> DataFrame:
    """Aggregate loans into each borrower's worst current stage, maximum DPD and loan count."""
    return loan_stages.groupBy(CLIENT).agg(
        F.max("current_stage").alias("current_stage"),
        F.max("max_dpd").alias("max_dpd"),
        F.count("*").alias("num_loans"),
    )


def get_restaged_clients(loan_stages: DataFrame, restaged: DataFrame) -> DataFrame:
    """Return the client rows that change when ``restaged`` is upserted into ``loan_stages`` by loan.

    The result has the ``client_stages`` columns plus ``old_stage``. A client whose last loan was reassigned to
    another client is returned in stage 1 with ``num_loans`` 0.
    """
    hot_loans = hot_keys(loan_stages, LOAN)
    replaced_loans = restaged.select(LOAN, F.lit(True).alias("is_replaced")).distinct()
    previous_clients = skew_join(
        loan_stages.select(LOAN, CLIENT), replaced_loans, [LOAN], "semi", hot_loans
    )
    affected_clients = (
        previous_clients.select(CLIENT).union(restaged.select(CLIENT)).distinct()
    )
    existing_loans = loan_stages.drop("deciding_reports").withColumn(
        "was_held", F.lit(True)
    )
    existing_loans = skew_join(
        existing_loans,
        affected_clients,
        [CLIENT],
        "semi",
        hot_keys(loan_stages, CLIENT),
    )
    existing_loans = skew_join(
        existing_loans, replaced_loans, [LOAN], "left", hot_loans
    )

    def aggregate_metrics(condition: Column) -> Column:
        return F.struct(
            stage_or_performing(F.max(F.when(condition, F.col("current_stage")))).alias(
                "current_stage"
            ),
            F.max(F.when(condition, F.col("max_dpd"))).alias("max_dpd"),
            F.count_if(condition).alias("num_loans"),
        )

    return (
        union_by_name([existing_loans, restaged])
        .groupBy(CLIENT)
        .agg(
            aggregate_metrics(F.isnotnull("was_held")).alias("old"),
            aggregate_metrics(F.isnull("is_replaced")).alias("new"),
        )
        .filter(F.col("old") != F.col("new"))
        .select(CLIENT, "new.*", F.col("old.current_stage").alias("old_stage"))
    )


def get_elevated_client_stages(panel: DataFrame) -> DataFrame:
    """Return the current stage of borrowers above stage 1, which is all that provisioning needs."""
    elevated = _stage_reports(panel).filter(_is_current() & (F.col(STAGE) > PERFORMING))
    return elevated.groupBy(CLIENT).agg(F.max(STAGE).alias("current_stage"))


def get_elevated_stages_as_of(
    panel: DataFrame, updates: DataFrame, months: Sequence[int]
) -> DataFrame:
    """Compute ``get_elevated_client_stages`` per ``as_of_month``, from reports up to it and ``updates`` known by then.

    ``updates`` are loan months from ``get_effective_versions``. The panel is staged once. A loan is restaged from its
    deciding reports only for the months from its first update onward.
    """
    hot_loans = hot_keys(panel, LOAN)
    valid_until = F.least(F.col("next_month") - 1, F.lit(max(months)))
    intervals = _stage_with_hot_loans(panel, hot_loans).withColumns(
        {HOLDS_FROM: F.col(MONTH), HOLDS_UNTIL: valid_until}
    )
    in_range = intervals.filter(
        (F.col(HOLDS_FROM) <= max(months)) & (F.col(HOLDS_UNTIL) >= min(months))
    )
    updates = materialize(_with_change_months(updates), "loan-feed-spans")
    first_updates = updates.select(LOAN, "mentioned_from").dropna()
    joined = skew_join(
        in_range.drop("latest_month", "next_month"),
        first_updates,
        [LOAN],
        "left",
        hot_loans,
    )
    is_updated = F.col("mentioned_from") <= F.col(HOLDS_UNTIL)
    is_elevated = F.col(STAGE) > PERFORMING
    relevant = materialize(joined.filter(is_updated | is_elevated), "current-reports")

    before_update = relevant.withColumn(
        HOLDS_UNTIL, F.least(HOLDS_UNTIL, F.col("mentioned_from") - 1)
    )
    after_update = relevant.filter(is_updated).withColumn(
        HOLDS_FROM, F.greatest(HOLDS_FROM, "mentioned_from")
    )
    # Materialize after exploding by month, so the staging partitions are sized from their actual input.
    deciding_reports = materialize(
        explode_intervals_by_month(
            _get_staging_intervals(after_update, updates, hot_loans), months
        ),
        "deciding-reports",
    )
    restaged = _stage_with_hot_loans(deciding_reports, hot_loans, [LOAN, AS_OF])
    staged = union_by_name(
        [
            restaged.filter(_is_current()),
            explode_intervals_by_month(before_update, months),
        ]
    )
    return (
        staged.filter(is_elevated)
        .groupBy(AS_OF, CLIENT)
        .agg(F.max(STAGE).alias("current_stage"))
    )


def explode_intervals_by_month(
    intervals: DataFrame, months: Sequence[int]
) -> DataFrame:
    """Emit one row per requested month in each validity interval, replacing the interval with ``as_of_month``."""
    return (
        intervals.withColumn(AS_OF, F.explode(F.lit(list(months))))
        .filter(is_effective_in(F.col(AS_OF)))
        .drop(*SPAN)
    )


def is_effective_in(month: Column) -> Column:
    """Return whether ``month`` falls within the row's validity interval."""
    return month.between(F.col(HOLDS_FROM), F.col(HOLDS_UNTIL))


def get_opening_and_closing_stages(panel: DataFrame, opening_month: int) -> DataFrame:
    """Compute borrowers' ``opening_month`` and current stages in one pass. A null or missing row means stage 1."""
    next_month = F.col("next_month")
    was_current = (F.col(MONTH) <= opening_month) & (
        next_month.isNull() | (next_month > opening_month)
    )
    elevated = _stage_reports(panel).filter(
        (was_current | _is_current()) & (F.col(STAGE) > PERFORMING)
    )
    return elevated.groupBy(CLIENT).agg(
        F.max(F.when(was_current, F.col(STAGE))).alias("opening_stage"),
        F.max(F.when(_is_current(), F.col(STAGE))).alias("closing_stage"),
    )


def strict_and_tolerant_stages(panel: DataFrame) -> DataFrame:
    """Return borrowers' current stages with and without small overdue amounts. A null or missing row means stage 1."""
    dpd_columns = {"strict_stage": DPD, "tolerant_stage": "sk_dpd_def"}
    hot_loans = hot_keys(panel, LOAN)
    regular_reports, hot_reports = split_by_hot_keys(panel, LOAN, hot_loans)
    regular_reports = repartition_by_size(regular_reports, LOAN)

    def compute_stage(dpd_col: str) -> Column:
        loan_window = Window.partitionBy(LOAN).orderBy(MONTH, dpd_col, CLIENT)
        return stage_from_arrears(
            F.col(dpd_col), F.lag(dpd_col, default=0).over(loan_window)
        )

    stages = {name: compute_stage(dpd_col) for name, dpd_col in dpd_columns.items()}
    staged_dfs = [
        regular_reports.withColumns(
            stages | {"latest_month": F.max(MONTH).over(Window.partitionBy(LOAN))}
        )
    ]
    for name, dpd_col in dpd_columns.items() if hot_loans is not None else ():
        with_adjacent = _with_adjacent_reports_for_hot_loans(
            hot_reports.withColumn(DPD, F.col(dpd_col)), hot_loans
        )
        staged_dfs.append(
            with_adjacent.withColumn(
                name, stage_from_arrears(F.col(DPD), F.col(PREV_MONTH_DPD))
            )
        )
    elevated = union_by_name(staged_dfs).filter(
        _is_current() & (F.greatest(*dpd_columns) > PERFORMING)
    )
    return elevated.groupBy(CLIENT).agg(
        *[F.max(name).alias(name) for name in dpd_columns]
    )


def compute_stage_distribution(applications: DataFrame, panel: DataFrame) -> DataFrame:
    """Count applicants per stage, and how many of them have no payment history."""
    stage = stage_or_performing(F.max(F.when(_is_current(), F.col(STAGE))))
    borrowers = _stage_reports(panel).groupBy(CLIENT).agg(stage.alias("current_stage"))
    return (
        applications.join(borrowers, CLIENT, "left")
        .groupBy(stage_or_performing(F.col("current_stage")).alias("stage"))
        .agg(
            F.count("*").alias("num_clients"),
            F.count_if(F.isnull("current_stage")).alias("without_history"),
        )
        .select(
            "stage",
            "num_clients",
            share_of_total("num_clients").alias("share"),
            "without_history",
        )
        .orderBy("stage")
    )


def compute_stage_mix_by_month(panel: DataFrame) -> DataFrame:
    """Count borrowers per stage as of every reported month.

    To avoid staging the portfolio once per month, each report is treated as valid from its month until the loan's
    next reported month. Running sums of the deltas give each client's stage, and then the stage mix.
    """
    month_stage_grid = (
        panel.select(MONTH)
        .distinct()
        .select(MONTH, F.explode(F.lit(list(STAGES))).alias("stage"))
    )
    return (
        _get_client_stage_transitions(_stage_reports(panel, _get_loan_stage_deltas))
        .selectExpr(MONTH, "stack(2, stage, 1, stage_before, -1) AS (stage, change)")
        .filter(F.col("stage").isNotNull())
        .unionByName(month_stage_grid.withColumn("change", F.lit(0)))
        .groupBy(F.col(MONTH).alias("as_of_month"), "stage")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "num_clients",
            F.sum("change").over(Window.partitionBy("stage").orderBy("as_of_month")),
        )
        .filter(F.col("num_clients") > 0)
        .select(
            "as_of_month",
            "stage",
            "num_clients",
            share_of_total("num_clients", "as_of_month").alias("share"),
        )
    )


def _with_change_months(updates: DataFrame) -> DataFrame:
    """Add the month in which each loan, and each loan month, is first updated. Each is set on its first row only.

    An update is superseded (``overtaken_from``) and stops affecting the stage once two later months of its loan are known.
    """
    loan_window = Window.partitionBy(LOAN).orderBy(MONTH, HOLDS_FROM)
    unbounded_window = loan_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    second_month, third_month = (
        F.lead(MONTH, offset).over(loan_window) for offset in (1, 2)
    )
    superseded_from = F.greatest(
        *[F.lead(HOLDS_FROM, offset).over(loan_window) for offset in (1, 2)]
    )
    return updates.withColumns(
        {
            "mentioned_from": F.when(
                F.row_number().over(loan_window) == 1,
                F.min(HOLDS_FROM).over(unbounded_window),
            ),
            "replaced_from": F.when(
                ~F.lag(MONTH).over(loan_window).eqNullSafe(F.col(MONTH)),
                F.col(HOLDS_FROM),
            ),
            "overtaken_from": F.when(
                (F.col(MONTH) < second_month) & (second_month < third_month),
                superseded_from,
            ),
        }
    )


def _get_staging_intervals(
    current_reports: DataFrame, updates: DataFrame, hot_loans: DataFrame | None
) -> DataFrame:
    """Union the current and preceding reports, valid until replaced, with the updates, valid until superseded."""

    def truncate_intervals(reports: DataFrame, end_col: str) -> DataFrame:
        valid_until = F.least(HOLDS_UNTIL, F.col(end_col) - 1)
        return reports.select(
            CLIENT, LOAN, MONTH, DPD, HOLDS_FROM, valid_until.alias(HOLDS_UNTIL)
        )

    unpivot_expr = f"stack(2, {MONTH}, {DPD}, nullif(month_before, {MONTH}), {PREV_MONTH_DPD}) AS ({MONTH}, {DPD})"
    base_reports = current_reports.selectExpr(CLIENT, LOAN, *SPAN, unpivot_expr).filter(
        F.isnotnull(MONTH)
    )
    replaced_months = updates.select(*LOAN_MONTH_KEY, "replaced_from").dropna()
    joined = skew_join(base_reports, replaced_months, LOAN_MONTH_KEY, "left", hot_loans)
    return truncate_intervals(joined, "replaced_from").union(
        truncate_intervals(updates, "overtaken_from")
    )


def _get_loan_stage_deltas(staged: DataFrame) -> DataFrame:
    """Return deltas for when a loan enters (+) and leaves (-) a client and stage. Unchanged months cancel out."""
    return (
        staged.selectExpr(
            LOAN,
            CLIENT,
            STAGE,
            f"stack(2, {MONTH}, 1, next_month, -1) AS (month, change)",
        )
        .filter(F.col("month").isNotNull())
        .groupBy(LOAN, CLIENT, STAGE, "month")
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )


def _get_client_stage_transitions(deltas: DataFrame) -> DataFrame:
    """Return each client's previous and new stage for months in which it may change. Null means no loans."""
    net_deltas = [
        F.expr(f"sum(if({STAGE} = {stage}, change, 0)) AS net_{stage}")
        for stage in STAGES
    ]
    client_months = repartition_by_size(
        deltas.groupBy(CLIENT, F.col("month").alias(MONTH)).agg(*net_deltas), CLIENT
    )
    client_window = Window.partitionBy(CLIENT).orderBy(MONTH)
    worst_stage = F.greatest(
        *[
            F.when(F.sum(f"net_{stage}").over(client_window) > 0, stage)
            for stage in STAGES
        ]
    )
    return client_months.withColumn("stage", worst_stage).withColumn(
        "stage_before", F.lag("stage").over(client_window)
    )


def _aggregate_loan_stages(staged: DataFrame, *extra_aggs: Column) -> DataFrame:
    grouped = staged.filter(_is_current()).groupBy(LOAN, CLIENT)
    return grouped.agg(
        F.max(STAGE).alias("current_stage"), F.max(DPD).alias("max_dpd"), *extra_aggs
    )


def _is_current() -> Column:
    return F.col(MONTH) == F.col("latest_month")


def _stage_reports(panel: DataFrame, then: LoanTransform = _identity) -> DataFrame:
    """Add the stage and adjacent-report columns to each report. Regular loans need one shuffle."""
    return _stage_with_hot_loans(panel, hot_keys(panel, LOAN), then=then)


def _stage_with_hot_loans(
    panel: DataFrame,
    hot_loans: DataFrame | None,
    partition_cols: Sequence[str] = (LOAN,),
    then: LoanTransform = _identity,
) -> DataFrame:
    """Stage each history identified by ``partition_cols``, the first of which is the loan ID."""
    return union_by_name(
        map(then, _stage_regular_and_hot_loans(panel, hot_loans, partition_cols))
    )


def _stage_regular_and_hot_loans(
    panel: DataFrame,
    hot_loans: DataFrame | None,
    partition_cols: Sequence[str] = (LOAN,),
) -> list[DataFrame]:
    """The staged reports of ordinary loans, followed by those of hot loans if there are any."""
    regular_reports, hot_reports = split_by_hot_keys(
        panel.select(CLIENT, *partition_cols, MONTH, DPD), LOAN, hot_loans
    )
    report_dfs = [
        _with_adjacent_reports(
            repartition_by_size(regular_reports, *partition_cols),
            partition_cols,
            MONTH,
            DPD,
            CLIENT,
        )
    ]
    if hot_loans is not None:
        report_dfs.append(
            _with_adjacent_reports_for_hot_loans(hot_reports, hot_loans, partition_cols)
        )
    return [
        df.withColumn(STAGE, stage_from_arrears(F.col(DPD), F.col(PREV_MONTH_DPD)))
        for df in report_dfs
    ]


def _with_adjacent_reports(
    df: DataFrame, partition_cols: Sequence[str], *order_cols: str
) -> DataFrame:
    """Add the month and DPD of the loan's previous row, the loan's latest month and its next reported month."""
    loan_window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    unbounded_window = loan_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    df = df.withColumns(
        {
            "month_before": F.lag(MONTH).over(loan_window),
            PREV_MONTH_DPD: F.lag(DPD, default=0).over(loan_window),
            "latest_month": F.max(MONTH).over(unbounded_window),
            "next_month": F.lead(MONTH).over(loan_window),
        }
    )
    # lead() returns the next month only on a month's last row, so propagate it to the month's other rows.
    max_next_month = F.max("next_month").over(
        Window.partitionBy(*partition_cols).orderBy(MONTH)
    )
    return df.withColumn(
        "next_month", F.when(max_next_month > F.col(MONTH), max_next_month)
    )


def _with_adjacent_reports_for_hot_loans(
    reports: DataFrame, hot_loans: DataFrame, partition_cols: Sequence[str] = (LOAN,)
) -> DataFrame:
    """Compute ``_with_adjacent_reports`` for loans too large for one task, e.g. from a placeholder ID or faulty export.

    The window runs over a loan's few distinct (month, DPD) groups. The first report in a group takes its lag
    values from the previous group, and all other reports take them from their own group.
    """
    report_counts = reports.groupBy(
        *partition_cols, MONTH, F.struct(DPD).alias("days"), CLIENT
    ).agg(F.count("*").alias("copies"))
    groups = (
        report_counts.groupBy(*partition_cols, MONTH, "days")
        .agg(F.min(CLIENT).alias("first_client"))
        .select("*", "days.*")
    )
    groups = _with_adjacent_reports(groups, partition_cols, MONTH, DPD)
    joined = skew_join(
        report_counts, groups, [*partition_cols, MONTH, "days"], "inner", hot_loans
    )

    # Duplicates were collapsed into one row. Split them into chunks and repartition before exploding to avoid skew.
    chunks = joined.withColumn(
        "first_copy", F.explode(F.sequence(F.lit(1), "copies", F.lit(_COPIES_PER_ROW)))
    )
    repartitioned = chunks.repartition(
        get_parallelism(reports.sparkSession), LOAN, MONTH, DPD, CLIENT, "first_copy"
    )
    last_copy = F.least(F.col("first_copy") + _COPIES_PER_ROW - 1, "copies")
    is_first_in_group = (F.col("copy") == 1) & (F.col(CLIENT) == F.col("first_client"))
    return repartitioned.withColumn(
        "copy", F.explode(F.sequence("first_copy", last_copy))
    ).select(
        *[CLIENT, *partition_cols, MONTH, DPD],
        F.when(is_first_in_group, F.col("month_before"))
        .otherwise(F.col(MONTH))
        .alias("month_before"),
        F.when(is_first_in_group, F.col(PREV_MONTH_DPD))
        .otherwise(F.col(DPD))
        .alias(PREV_MONTH_DPD),
        "latest_month",
        "next_month",
    )
