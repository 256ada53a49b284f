"""Monthly delinquency metrics: stage transitions, roll rates, cure rates and default curves.

Records are aggregated to one row per loan and month before any window is applied, so the size of a window
partition is bounded by the number of months.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossbook.functions.credit import (
    IMPAIRED,
    PERFORMING,
    STAGES,
    UNDERPERFORMING,
    in_default,
)
from lossbook.operators.frames import create_local_df, share_of_total
from lossbook.operators.skew import repartition_by_size
from lossbook.operators.staging import STAGE, stage_loan_months
from lossbook.sources.schemas import DPD, LOAN, MONTH

# Arrears buckets as (inclusive upper bound on days past due, label).
ARREARS_BUCKETS = ((0, "current"), (30, "1-30"), (60, "31-60"), (90, "61-90"))
DEFAULT_BUCKET = "over 90"
UNKNOWN_BUCKET = "unknown"


def worst_days_per_month(panel: DataFrame) -> DataFrame:
    """Return the maximum days past due for each loan and reported month."""
    return panel.groupBy(LOAN, MONTH).agg(F.max(DPD).alias(DPD))


def worst_stage_per_month(panel: DataFrame) -> DataFrame:
    """Return the maximum ``stage`` for each loan and reported month.

    Non-skewed loans are deduplicated with a window that reuses the sort order from staging. A groupBy would hold
    all of a task's loan months in hash tables and lose that order for the next window.
    """

    def max_stage_by_window(staged: DataFrame) -> DataFrame:
        month_window = Window.partitionBy(LOAN, MONTH).orderBy(DPD)
        running_max = F.max(STAGE).over(
            month_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        flagged = staged.withColumns(
            {
                "stage": running_max,
                "ends_month": F.lead(STAGE).over(month_window).isNull(),
            }
        )
        return flagged.filter("ends_month").select(LOAN, MONTH, "stage")

    def max_stage_by_group(staged: DataFrame) -> DataFrame:
        return staged.groupBy(LOAN, MONTH).agg(F.max(STAGE).alias("stage"))

    max_stages = stage_loan_months(
        panel, then=max_stage_by_window, then_hot=max_stage_by_group
    )
    # Without hot keys the rows are already partitioned this way, so Spark skips the shuffle.
    return repartition_by_size(max_stages, LOAN)


def stage_transitions(panel: DataFrame) -> DataFrame:
    """Compute the one-month stage transition matrix. Transitions across a reporting gap are excluded."""
    loan_window = Window.partitionBy(LOAN).orderBy(MONTH)
    is_consecutive = F.lead(MONTH).over(loan_window) == F.col(MONTH) + 1
    transitions = (
        worst_stage_per_month(panel)
        .withColumnRenamed("stage", "from_stage")
        .select(
            "from_stage",
            F.when(is_consecutive, F.lead("from_stage").over(loan_window)).alias(
                "to_stage"
            ),
        )
        .filter(F.col("to_stage").isNotNull())
        .withColumn("transitions", F.lit(1))
    )
    zero_counts = [(start, end, 0) for start in STAGES for end in STAGES]
    return (
        transitions.unionByName(
            create_local_df(panel.sparkSession, zero_counts, transitions.schema)
        )
        .groupBy("from_stage", "to_stage")
        .agg(F.sum("transitions").alias("transitions"))
        .withColumn("probability", share_of_total("transitions", "from_stage"))
    )


def pd_term_structure(transitions: DataFrame, months: int = 60) -> DataFrame:
    """Compute the cumulative probability of reaching stage 3 from stages 1 and 2 for each horizon.

    Monthly transitions form a Markov chain. Stage 3 and any stage without observed transitions are absorbing.
    """
    starts = (PERFORMING, UNDERPERFORMING)

    def probability(start: int, end: int) -> Column:
        is_match = (F.col("from_stage") == start) & (F.col("to_stage") == end)
        return F.coalesce(
            F.max(F.when(is_match, F.col("probability"))), F.lit(float(start == end))
        )

    def extend_horizon(acc: Column, _: Column) -> Column:
        later_pds = [
            sum(F.col(f"p{start}{via}") * acc[i] for i, via in enumerate(starts))
            for start in starts
        ]
        return F.array(
            *[
                F.col(f"p{start}{IMPAIRED}") + later_pd
                for start, later_pd in zip(starts, later_pds)
            ]
        )

    matrix = transitions.agg(
        *[
            probability(start, end).alias(f"p{start}{end}")
            for start in starts
            for end in STAGES
        ]
    )
    cumulative_pds = F.aggregate(
        F.sequence(F.lit(1), "horizon_months"), F.lit([0.0, 0.0]), extend_horizon
    )
    by_stage = F.explode(F.map_from_arrays(F.lit(list(starts)), cumulative_pds)).alias(
        "start_stage", "cumulative_pd"
    )
    return (
        matrix.withColumn(
            "horizon_months", F.explode(F.sequence(F.lit(1), F.lit(months)))
        )
        .select("horizon_months", by_stage)
        .select(
            "start_stage",
            "horizon_months",
            F.least("cumulative_pd", F.lit(1.0)).alias("cumulative_pd"),
        )
    )


def stage_backtest(panel: DataFrame, months: int = 12) -> DataFrame:
    """Compute, per month, the share of stage 1 and 2 loans reported in default within the next ``months``.

    Months with an incomplete outcome window are excluded, as their rates would be understated. ``num_exits``
    counts loans whose reporting ends within the window without a default. They are treated as non-defaults,
    although they were at risk for less time.
    """
    desc_window = Window.partitionBy(LOAN).orderBy(F.desc(MONTH))
    next_default_month = F.min(F.when(F.col("stage") == IMPAIRED, F.col(MONTH))).over(
        desc_window
    )
    return (
        worst_stage_per_month(panel)
        .withColumn("defaults_soon", next_default_month <= F.col(MONTH) + months)
        .withColumn("ends_soon", F.max(MONTH).over(desc_window) < F.col(MONTH) + months)
        .groupBy(MONTH, "stage")
        .agg(
            F.count("*").alias("num_loans"),
            F.count_if("defaults_soon").alias("num_defaults"),
            F.count_if(F.col("ends_soon") & F.isnull("defaults_soon")).alias(
                "num_exits"
            ),
        )
        .withColumn("last_month", F.max(MONTH).over(Window.partitionBy()))
        .filter(
            (F.col("stage") < IMPAIRED) & (F.col(MONTH) + months <= F.col("last_month"))
        )
        .drop("last_month")
        .withColumn("default_rate", F.col("num_defaults") / F.col("num_loans"))
    )


def roll_rates(panel: DataFrame) -> DataFrame:
    """Compute monthly roll rates between arrears buckets, as a share of each source bucket's loans.

    A loan with no record next month rolls into 'gap' if it reappears later, otherwise into 'ended'. The
    portfolio's last month has no outcome yet and is excluded.
    """
    loan_window = Window.partitionBy(LOAN).orderBy(MONTH)
    loan_months = worst_days_per_month(panel).withColumns(
        {
            "next_month": F.lead(MONTH).over(loan_window),
            "next_days": F.lead(DPD).over(loan_window),
        }
    )
    to_bucket = (
        F.when(F.col("next_month").isNull(), "ended")
        .when(F.col("next_month") > F.col(MONTH) + 1, "gap")
        .otherwise(_arrears_bucket(F.col("next_days")))
    )
    return (
        loan_months.groupBy(
            MONTH,
            _arrears_bucket(F.col(DPD)).alias("from_bucket"),
            to_bucket.alias("to_bucket"),
        )
        .agg(F.count("*").alias("num_loans"))
        .withColumn("last_month", F.max(MONTH).over(Window.partitionBy()))
        .filter(F.col(MONTH) < F.col("last_month"))
        .drop("last_month")
        .withColumn("roll_rate", share_of_total("num_loans", MONTH, "from_bucket"))
    )


def default_spells(panel: DataFrame) -> DataFrame:
    """Return each loan's default spells (runs of successive reported months in default) and their cure months."""
    loan_window = Window.partitionBy(LOAN).orderBy(MONTH)
    is_default = in_default(F.col(DPD))
    is_spell_start = is_default & ~in_default(F.col("days_before")).eqNullSafe(True)
    return (
        worst_days_per_month(panel)
        .withColumns(
            {
                "days_before": F.lag(DPD).over(loan_window),
                "next_month": F.lead(MONTH).over(loan_window),
            }
        )
        .filter(is_default)
        .withColumn(
            "spell_no", F.count_if(is_spell_start).over(loan_window).cast("int")
        )
        .groupBy(LOAN, "spell_no")
        .agg(
            F.min(MONTH).alias("start_month"),
            F.max(MONTH).alias("end_month"),
            F.count("*").cast("int").alias("months_in_default"),
            F.max(DPD).alias("peak_dpd"),
            F.max_by("next_month", MONTH).alias("cure_month"),
        )
    )


def cure_rates(panel: DataFrame) -> DataFrame:
    """Compute spells at risk, cures, re-defaults and the cure rate for each default duration.

    A month with null days past due does not count as a cure; it is skipped like an unreported month.
    """
    spells = default_spells(panel.filter(F.isnotnull(DPD)))
    has_redefault = F.col("spell_no") < F.max("spell_no").over(Window.partitionBy(LOAN))
    return (
        spells.withColumn("relapsed", has_redefault)
        .groupBy("months_in_default")
        .agg(
            F.count("*").alias("ended"),
            F.count("cure_month").alias("cures"),
            F.count_if("relapsed").alias("relapses"),
        )
        .withColumn(
            "at_risk", F.sum("ended").over(Window.orderBy(F.desc("months_in_default")))
        )
        .select("months_in_default", "at_risk", "cures", "relapses")
        .withColumn("cure_rate", F.col("cures") / F.col("at_risk"))
    )


def default_survival_curve(panel: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier default curve by months on book. Loans that end without default are censored."""
    loan_summary = panel.groupBy(LOAN).agg(
        F.min(MONTH).alias("first_month"),
        F.min(F.when(in_default(F.col(DPD)), F.col(MONTH))).alias("default_month"),
        F.max(MONTH).alias("last_month"),
    )
    months_on_book = F.coalesce("default_month", "last_month") - F.col("first_month")
    return (
        loan_summary.groupBy(months_on_book.alias("mob"))
        .agg(
            F.count("default_month").alias("defaults"),
            F.count_if(F.isnull("default_month")).alias("censored"),
        )
        .withColumn(
            "at_risk",
            F.sum(F.col("defaults") + F.col("censored")).over(
                Window.orderBy(F.desc("mob"))
            ),
        )
        .select(
            "mob",
            "at_risk",
            "defaults",
            "censored",
            (F.col("defaults") / F.col("at_risk")).alias("hazard"),
        )
        .withColumn(
            "cumulative_pd",
            1 - F.product(1 - F.col("hazard")).over(Window.orderBy("mob")),
        )
    )


def _arrears_bucket(dpd: Column) -> Column:
    buckets = [F.when(dpd <= max_dpd, label) for max_dpd, label in ARREARS_BUCKETS]
    return F.when(dpd.isNull(), UNKNOWN_BUCKET).otherwise(
        F.coalesce(*buckets, F.lit(DEFAULT_BUCKET))
    )
