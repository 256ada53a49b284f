"""Feature engineering for applications: null imputation, derived ratios and categorical encoding.

Fitted state (medians and category levels) is kept as plain Python values, so that it can be stored with a model
and applied to new applications.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, count
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.credit import years_since
from lossbook.operators.frames import create_local_df
from lossbook.operators.quantiles import compute_exact_medians
from lossbook.operators.ranking import SHARD, with_running_totals
from lossbook.session import run_concurrently
from lossbook.sources.schemas import CATEGORY_INPUTS, CLIENT, NUMERIC_INPUTS
from lossbook.sources.workspace import materialize

DERIVED_FEATURES = ("credit_income_ratio", "age_years", "years_employed")
DERIVED_FEATURE_INPUTS = (
    "amt_credit",
    "amt_income_total",
    "days_birth",
    "days_employed",
)
# These enter the model only through the features derived from them.
REPLACED_INPUTS = ("amt_credit", "days_birth", "days_employed")
NUMERIC_FEATURES = (
    *[name for name in NUMERIC_INPUTS if name not in REPLACED_INPUTS],
    *DERIVED_FEATURES,
)

Medians = Mapping[str, float | None]
Levels = Mapping[str, Sequence[str]]


def select_model_inputs(applications: DataFrame) -> DataFrame:
    """Select the columns used for modelling and provisioning."""
    return applications.select(
        CLIENT, "target", "flag_own_realty", *NUMERIC_INPUTS, *CATEGORY_INPUTS
    )


def impute_medians(applications: DataFrame, medians: Medians) -> DataFrame:
    """Cast the given columns to double and replace nulls with each column's median."""
    return applications.withColumns(
        {
            name: F.coalesce(name, F.lit(median).cast("double"))
            for name, median in medians.items()
        }
    )


@dataclass(frozen=True)
class NumericPreprocessor:
    """Median imputer for numeric inputs, with a fallback credit-to-income ratio for clients without income."""

    medians: Medians
    median_ratio: float | None

    @classmethod
    def learn(
        cls, applications: DataFrame, columns: Sequence[str] = NUMERIC_INPUTS
    ) -> Self:
        """Compute exact medians over all applications. The median ratio is computed after imputation."""
        medians = compute_exact_medians(applications, columns)
        ratios = impute_medians(applications, medians).select(
            _credit_income_ratio().alias("ratio")
        )
        return cls(medians, compute_exact_medians(ratios, ["ratio"])["ratio"])

    def apply(self, applications: DataFrame) -> DataFrame:
        """Impute nulls and add the derived features. A positive ``days_employed`` marks an unemployed client."""
        days_employed = F.col("days_employed")
        return impute_medians(applications, self.medians).withColumns(
            {
                "credit_income_ratio": F.coalesce(
                    _credit_income_ratio(), F.lit(self.median_ratio)
                ),
                "age_years": years_since(F.col("days_birth")),
                "years_employed": F.when(days_employed > 0, 0.0).otherwise(
                    years_since(days_employed)
                ),
            }
        )


def category_levels(applications: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct non-null ``level`` with its column index (``place``), in a single pass."""
    return (
        applications.select(F.posexplode(F.array(*columns)).alias("place", "level"))
        .dropna()
        .distinct()
    )


def one_hot_encode(
    applications: DataFrame, columns: Sequence[str] = CATEGORY_INPUTS
) -> DataFrame:
    """One-hot encode categorical columns in long format, with one row per client and indicator.

    Levels may differ only in case, so they are unsafe as column names. Each column's first level in code-point
    order is dropped. Levels are never collected to the driver, regardless of cardinality.
    """
    levels = category_levels(applications, columns).repartitionByRange("place", "level")
    sharded = materialize(
        levels.withColumns({SHARD: F.spark_partition_id(), "one": F.lit(1)}),
        "category-levels",
    )
    level_counts = sharded.agg(
        *[F.count_if(F.col("place") == col_idx) for col_idx in range(len(columns))]
    ).first()
    *offsets, num_indicators = accumulate(
        (max(n - 1, 0) for n in level_counts), initial=0
    )
    ranked = with_running_totals(sharded, ["level"], ["one"], ["place"]).filter(
        "one_through > 1"
    )
    features = ranked.select(
        (F.get(F.lit(offsets), "place") + F.col("one_through") - 2)
        .cast("int")
        .alias("feature_index"),
        F.concat_ws("_", F.get(F.lit(list(columns)), "place"), "level").alias(
            "feature"
        ),
        "place",
        "level",
    )
    feature_indices = F.posexplode(F.array_repeat(F.lit(0), num_indicators)).alias(
        "feature_index", "zero"
    )
    clients = applications.select(
        CLIENT, F.array(*columns).alias("own_levels"), feature_indices
    )
    return clients.join(features, "feature_index").selectExpr(
        CLIENT,
        "feature",
        "feature_index",
        "int(own_levels[place] <=> level) AS indicator",
    )


@dataclass(frozen=True)
class Features:
    """A model's inputs: ``numeric`` expressions by name, followed by any number of named 0/1 ``indicators``.

    Each categorical column sets at most one indicator. ``active`` holds that indicator's index per column, or null.
    """

    numeric: Mapping[str, Column]
    indicators: Sequence[str] = ()
    active: Sequence[Column] = ()

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.indicators]


@dataclass(frozen=True)
class CategoryEncoding:
    """Distinct levels per categorical column, in code-point order. The first is the baseline and has no indicator."""

    levels: Levels

    @classmethod
    def learn(
        cls, applications: DataFrame, columns: Sequence[str] = CATEGORY_INPUTS
    ) -> Self:
        """Collect the levels to the driver, since the model needs a coefficient for each of them."""
        levels = {column: [] for column in columns}
        for col_idx, level in sorted(
            zip(*category_levels(applications, columns).toArrow().to_pydict().values())
        ):
            levels[columns[col_idx]].append(level)
        return cls(levels)

    def apply(self, applications: DataFrame) -> DataFrame:
        """Add ``<column>_index``: the level's indicator index, -1 for the baseline, or null if missing or unseen.

        All columns share one broadcast lookup table, whose size is that of the model's list of levels.
        """
        counter = count()
        indices = defaultdict(lambda: [None] * len(self.levels))
        for col_idx, levels in enumerate(self.levels.values()):
            for rank, level in enumerate(levels):
                indices[level][col_idx] = next(counter) if rank else -1
        lookup = create_local_df(
            applications.sparkSession,
            list(indices.items()),
            "known string, indices array<int>",
        )
        for col_idx, column in enumerate(self.levels):
            joined = applications.join(
                F.broadcast(lookup), F.col(column) == F.col("known"), "left"
            )
            applications = joined.withColumn(
                f"{column}_index", F.get("indices", col_idx)
            ).drop(*lookup.columns)
        return applications

    def features(self, numeric: Mapping[str, Column]) -> Features:
        """Combine numeric features with indicators named <column>_<level>. Null and unseen levels set no indicator."""
        names = [
            f"{column}_{level}"
            for column, levels in self.levels.items()
            for level in levels[1:]
        ]
        return Features(
            numeric,
            names,
            [F.nullif(F.col(f"{column}_index"), F.lit(-1)) for column in self.levels],
        )

    def unknown_levels(self) -> Column:
        """Count a row's non-null categorical values that were not seen during fitting."""
        unseen_flags = [
            F.isnotnull(column) & F.isnull(f"{column}_index") for column in self.levels
        ]
        return sum((flag.cast("int") for flag in unseen_flags), F.lit(0))


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Numeric and categorical preprocessing that transforms applications into PD model features."""

    numeric: NumericPreprocessor
    categories: CategoryEncoding

    @classmethod
    def learn(cls, applications: DataFrame) -> Self:
        """Fit on the whole table. The target is not used, so the input may include test set clients."""
        return cls(
            *run_concurrently(
                applications.sparkSession,
                lambda: NumericPreprocessor.learn(applications),
                lambda: CategoryEncoding.learn(applications),
            )
        )

    def apply(self, applications: DataFrame) -> DataFrame:
        """Impute nulls, add the derived features and index the categorical columns."""
        return self.categories.apply(self.numeric.apply(applications))

    def features(self, extra_cols: Sequence[str] = ()) -> Features:
        """Return the feature expressions for a DataFrame transformed by ``apply``.

        An input that was all null during fitting is constant 0, and so gets no weight in a model.
        """
        numeric = {
            name: F.expr(f"coalesce({name}, 0D)")
            for name in (*NUMERIC_FEATURES, *extra_cols)
        }
        return self.categories.features(numeric)


def _credit_income_ratio() -> Column:
    return F.try_divide("amt_credit", "amt_income_total")
