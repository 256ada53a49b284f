"""Default rates by disbursement cohort and months on book (MOB). A cohort is a loan's first reported month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.credit import in_default
from lossbook.functions.numeric import percentage
from lossbook.operators.delinquency import worst_days_per_month
from lossbook.operators.skew import get_parallelism
from lossbook.sources.schemas import CLIENT, DPD, LOAN, MONTH

_MONTHS_PER_MASK = 64


def vintage_analysis(panel: DataFrame) -> DataFrame:
    """Compute the non-cumulative default rate per cohort and MOB: reports in default over loans observed.

    A loan counts as one disbursement per associated client, and all its reports count toward each disbursement.
    """
    disbursements = F.collect_list(
        F.when(F.isnotnull("cohort"), F.struct("cohort", "clients"))
    )
    is_reported = F.bit_get("mask", F.pmod(MONTH, F.lit(_MONTHS_PER_MASK))) == 1
    vintage_counts = (
        _summarize_loan_histories(panel)
        # The summaries are exploded next, so prevent Spark from coalescing their small partitions.
        .repartition(get_parallelism(panel.sparkSession), LOAN)
        .withColumn("disbursements", disbursements.over(Window.partitionBy(LOAN)))
        .select(
            LOAN,
            "mask",
            "first_month",
            "last_month",
            "defaults",
            F.inline("disbursements"),
        )
        .withColumn(MONTH, F.explode(F.sequence("first_month", "last_month")))
        .filter(is_reported)
        .groupBy(LOAN, "cohort", MONTH)
        .agg(F.sum(F.col("clients") * F.col("defaults")).alias("defaults"))
        .groupBy("cohort", (F.col(MONTH) - F.col("cohort")).alias("mob"))
        .agg(
            F.count("*").alias("total_loans"), F.sum("defaults").alias("default_count")
        )
    )
    return with_default_rate(vintage_counts).orderBy("cohort", "mob")


def with_default_rate(cells: DataFrame) -> DataFrame:
    """Add the default rate in percent to the counts of a vintage table."""
    return cells.withColumn(
        "default_rate_pct", percentage(F.col("default_count"), F.col("total_loans"))
    )


def compute_cumulative_vintage(panel: DataFrame) -> DataFrame:
    """Compute the share of each cohort's loans that ever defaulted by each MOB, including cured and closed loans."""
    loan_window = Window.partitionBy(LOAN)
    loan_months = worst_days_per_month(panel).select(
        MONTH,
        F.min(MONTH).over(loan_window).alias("cohort"),
        F.min(F.when(in_default(F.col(DPD)), F.col(MONTH)))
        .over(loan_window)
        .alias("default_month"),
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("mob")
    return (
        loan_months.groupBy("cohort", (F.col(MONTH) - F.col("cohort")).alias("mob"))
        .agg(
            F.count("*").alias("loans"),
            F.count_if(F.col(MONTH) == F.col("default_month")).alias("new_defaults"),
        )
        .select(
            "cohort",
            "mob",
            F.first("loans").over(cumulative_window).alias("cohort_loans"),
            F.sum("new_defaults").over(cumulative_window).alias("cumulative_defaults"),
        )
        .withColumn(
            "cumulative_default_rate",
            F.col("cumulative_defaults") / F.col("cohort_loans"),
        )
    )


def _summarize_loan_histories(panel: DataFrame) -> DataFrame:
    """Reduce the panel to a few rows per loan in one pass, regardless of the number of clients or duplicates.

    Reported months are encoded as bits in ``mask``, and only months with ``defaults`` need separate rows. On rows
    with a ``cohort``, ``clients`` counts the clients first reported in that month.
    """
    month_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(MONTH, F.lit(_MONTHS_PER_MASK))
    )
    is_defaulted = in_default(F.col(DPD))
    reports = panel.select(
        LOAN,
        CLIENT,
        F.floor(F.col(MONTH) / _MONTHS_PER_MASK).alias("period"),
        F.when(is_defaulted, F.col(MONTH)).alias("default_month"),
        month_bit.alias("mask"),
        *[F.col(MONTH).alias(name) for name in ("first_month", "last_month")],
        F.when(is_defaulted, 1).otherwise(0).alias("defaults"),
    )
    agg_funcs = {
        "mask": F.bit_or,
        "first_month": F.min,
        "last_month": F.max,
        "defaults": F.sum,
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    is_first_row = (
        F.row_number().over(Window.partitionBy(LOAN, CLIENT).orderBy("first_month"))
        == 1
    )
    return (
        reports.groupBy(LOAN, CLIENT, "period", "default_month")
        .agg(*agg_exprs)
        .withColumn("cohort", F.when(is_first_row, F.col("first_month")))
        .groupBy(LOAN, "period", "default_month", "cohort")
        .agg(*agg_exprs, F.count("*").alias("clients"))
    )
