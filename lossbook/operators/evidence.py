"""Weight of evidence (WoE): the log ratio of the share of goods to the share of bads in each feature bin."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossbook.operators.frames import COLUMN_INDEX, column_name_from_index
from lossbook.operators.quantiles import unpivot_and_bin, compute_quantile_edges

NULL_BIN = 0
# Added to both class counts of a bin, so that the WoE of a single-class bin stays finite.
SMOOTHING = 0.5


def count_classes_by_bin(
    applications: DataFrame, edges: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Return the value range and good/bad counts per non-empty feature bin. Bins start at 1; nulls go in bin 0."""
    return (
        unpivot_and_bin(applications, edges, "target")
        .groupBy(
            COLUMN_INDEX, F.coalesce(F.col("bin") + 1, F.lit(NULL_BIN)).alias("bin")
        )
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.count_if(F.col("target") == 0).alias("goods"),
            F.count_if(F.col("target") == 1).alias("bads"),
        )
        .select(
            column_name_from_index(list(edges)).alias("feature"),
            "bin",
            "min_value",
            "max_value",
            "goods",
            "bads",
        )
    )


def compute_information_values(
    applications: DataFrame, features: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute the WoE per exact quantile bin and the information value per feature; null if a class is absent."""
    window = Window.partitionBy("feature")
    good_share, bad_share = (
        F.try_divide(F.col(c) + SMOOTHING, F.sum(c).over(window))
        for c in ("goods", "bads")
    )
    return (
        count_classes_by_bin(
            applications, compute_quantile_edges(applications, features, num_bins)
        )
        .withColumns(
            {"woe": F.log(good_share / bad_share), "lead": good_share - bad_share}
        )
        .withColumn(
            "information_value", F.sum(F.col("lead") * F.col("woe")).over(window)
        )
        .drop("lead")
    )
