"""Per-segment PD models for segments with enough training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.models.logistic import FitRequest, fit_logistic, score_with_selected_fit
from lossbook.models.pd_model import DevelopmentSample
from lossbook.operators.splits import SPLIT, TRAIN

MIN_CLASS_SIZE = 30

_POOLED_INDEX = 0


def score_by_segment(
    sample: DevelopmentSample,
    segment_col: str = "name_income_type",
    min_class_size: int = MIN_CLASS_SIZE,
) -> DataFrame:
    """Add ``pd`` and ``own_model``. Rows in small or null segments fall back to the pooled model.

    All models are fitted in shared passes over the full sample. No segment is shuffled into a single task, so
    skew is not a problem even though the largest segment contains half of the clients.
    """
    df = sample.prepared()
    features = sample.preparation.features()
    is_training = F.col(SPLIT) == TRAIN
    minority_count = F.least(
        F.count_if(F.col("target") == 0), F.count_if(F.col("target") == 1)
    )
    sizes_df = (
        df.filter(is_training & F.isnotnull(segment_col))
        .groupBy(segment_col)
        .agg(minority_count.alias("size"))
    )
    segments = sorted(
        row[segment_col]
        for row in sizes_df.filter(F.col("size") >= min_class_size).collect()
    )

    index = F.coalesce(
        F.array_position(F.lit(segments).cast("array<string>"), F.col(segment_col)),
        F.lit(_POOLED_INDEX),
    )
    all_indices = range(len(segments) + 1)
    requests = [
        FitRequest(all_indices if i == _POOLED_INDEX else [i]) for i in all_indices
    ]
    fits = fit_logistic(df, features, F.when(is_training, index), requests)
    return score_with_selected_fit(df, features, fits, index).withColumn(
        "own_model", index != _POOLED_INDEX
    )
