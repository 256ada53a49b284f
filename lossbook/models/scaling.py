"""Feature standardisation using the mean and population standard deviation of the training data only."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.numeric import varies
from lossbook.operators.splits import SPLIT, TRAIN


def standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Standardise the given columns in both splits using training statistics. Constant columns are only centred."""
    moments = [
        F.struct(F.avg(name), F.when(varies(name), F.stddev_pop(name)).otherwise(1.0))
        for name in features
    ]
    train_stats = df.where(F.col(SPLIT) == TRAIN).agg(*moments).first()
    return df.withColumns(
        {
            name: (F.col(name) - mean) / scale
            for name, (mean, scale) in zip(features, train_stats)
        }
    )


@dataclass(frozen=True)
class CellMoments:
    """Per-cell feature statistics that can be combined over any set of cells."""

    table: pandas.DataFrame
    indicators: pandas.DataFrame
    indicator_count: int

    @classmethod
    def measure(cls, design_df: DataFrame, indicator_count: int) -> Self:
        """Compute the statistics in one pass.

        Expects the columns ``cell``, ``target``, ``features`` (numeric) and ``active`` (indicator indices, -1 if none).
        """
        values = F.posexplode(
            F.concat("features", F.col("active").cast("array<double>"))
        ).alias("feature", "value")
        indicator = F.when(F.col("feature") >= F.col("numeric"), F.col("value")).alias(
            "indicator"
        )
        moments_df = (
            design_df.select(
                "cell", "target", F.size("features").alias("numeric"), values
            )
            .groupBy("cell", "feature", indicator)
            .agg(
                F.count("*").alias("clients"),
                F.sum("target").alias("bads"),
                F.avg("value").alias("average"),
                F.var_pop("value").alias("variance"),
                F.min("value").alias("lowest"),
                F.max("value").alias("highest"),
            )
        )
        stats = moments_df.toArrow().to_pandas()
        return cls(
            stats[stats["indicator"].isna()],
            stats[stats["indicator"] >= 0],
            indicator_count,
        )

    def class_sizes(self, cells: Collection[int]) -> list[int]:
        """Return the row counts for target 0 and target 1 in the given cells."""
        cell_stats = self.table[
            self.table["cell"].isin(cells) & (self.table["feature"] == 0)
        ]
        return [
            int(cell_stats["clients"].sum() - cell_stats["bads"].sum()),
            int(cell_stats["bads"].sum()),
        ]

    def scaling(self, cells: Collection[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's mean and population standard deviation. Constant features get a scale of 1."""
        cell_stats = self.table[self.table["cell"].isin(cells)].pivot(
            index="cell", columns="feature"
        )
        row_counts, cell_means, variances, min_values, max_values = (
            cell_stats[name].to_numpy()
            for name in ("clients", "average", "variance", "lowest", "highest")
        )
        means = np.average(cell_means, axis=0, weights=row_counts)
        stddevs = np.sqrt(
            np.average(
                variances + (cell_means - means) ** 2, axis=0, weights=row_counts
            )
        )
        is_constant = min_values.min(axis=0) == max_values.max(axis=0)
        counts = self.indicators[self.indicators["cell"].isin(cells)]
        active_counts = np.bincount(
            counts["indicator"].astype(int), counts["clients"], self.indicator_count
        )
        frequencies = active_counts / row_counts[:, 0].sum()
        means = np.where(is_constant, min_values[0], means)
        stddevs = np.where(is_constant, 0.0, stddevs)
        stddevs = np.append(stddevs, np.sqrt(frequencies * (1 - frequencies)))
        return np.append(means, frequencies), np.where(stddevs > 0, stddevs, 1.0)
