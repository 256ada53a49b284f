"""Queries for feature engineering and model input analysis."""

from pyspark.sql import DataFrame, SparkSession

from lossbook.models.scaling import standardize
from lossbook.operators import profiling, splits, stability
from lossbook.operators.evidence import compute_information_values
from lossbook.operators.features import (
    DERIVED_FEATURES,
    DERIVED_FEATURE_INPUTS,
    NUMERIC_FEATURES,
    NumericPreprocessor,
    impute_medians,
    select_model_inputs,
    one_hot_encode,
)
from lossbook.operators.feeds import VERSION_ORDER, get_latest_versions
from lossbook.operators.quantiles import compute_exact_medians
from lossbook.session import run_concurrently
from lossbook.sources.inputs import InputReader
from lossbook.sources.schemas import CLIENT, NUMERIC_INPUTS
from lossbook.sources.workspace import materialize


def model_input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric inputs: missing values, spread, and the exact medians used for imputation."""
    return profiling.profile_inputs(
        InputReader(spark, data_dir).applications(), NUMERIC_INPUTS
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the medians and tail quantiles of the numeric inputs in a single pass."""
    return profiling.approx_quantiles(
        InputReader(spark, data_dir).applications(), NUMERIC_INPUTS
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the numeric inputs with each other, to detect collinearity, and with the default target."""
    return profiling.compute_pairwise_correlation(
        InputReader(spark, data_dir).applications(), ["target", *NUMERIC_INPUTS]
    )


def woe_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric input's information value and its weight of evidence per decile."""
    return compute_information_values(
        InputReader(spark, data_dir).applications(), NUMERIC_INPUTS
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric input's drift between the development sample and the feed's latest applications."""
    inputs = InputReader(spark, data_dir)
    recent = get_latest_versions(
        inputs.application_feed().select(CLIENT, *VERSION_ORDER, *NUMERIC_INPUTS),
        [CLIENT],
    )
    return stability.compute_feature_drift(
        inputs.applications(), recent, NUMERIC_INPUTS
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model's columns and impute missing numeric inputs with each column's exact median."""
    clients = select_model_inputs(InputReader(spark, data_dir).applications())
    return impute_medians(clients, compute_exact_medians(clients, NUMERIC_INPUTS))


def feature_engineering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the model's credit-to-income ratio, age and job tenure for every client."""
    applications = InputReader(spark, data_dir).applications()
    return (
        NumericPreprocessor.learn(applications, DERIVED_FEATURE_INPUTS)
        .apply(applications)
        .select(CLIENT, *DERIVED_FEATURES)
    )


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode education, family status and income type, dropping each column's first level."""
    return one_hot_encode(InputReader(spark, data_dir).applications())


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible random 80/20 train/test split, stratified by target with exact per-class counts."""
    clients = InputReader(spark, data_dir).applications().select(CLIENT, "target")
    return splits.random_split(clients).select(CLIENT, "target", splits.SPLIT)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution and the training weights that balance defaulters and non-defaulters."""
    return splits.class_weights(InputReader(spark, data_dir).applications())


def standard_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the numeric feature matrix, standardised using training set statistics only."""
    inputs = (
        InputReader(spark, data_dir)
        .applications()
        .select(CLIENT, "target", *NUMERIC_INPUTS)
    )
    clients, preprocessor = run_concurrently(
        spark,
        lambda: materialize(splits.systematic_split(inputs), "split"),
        lambda: NumericPreprocessor.learn(inputs),
    )
    return standardize(preprocessor.apply(clients), NUMERIC_FEATURES).select(
        CLIENT, splits.SPLIT, *NUMERIC_FEATURES
    )
