"""Probability of default (PD) model: a class-balanced logistic regression on application features.

Class balancing weights each defaulter by the ratio of good clients to defaulters. The model ranks well, but its
probabilities are centred on 0.5 and are not calibrated to the portfolio's default rate.
"""

import dataclasses
import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lossbook.functions.credit import score_points
from lossbook.models.logistic import FitRequest, LogisticFit, fit_logistic
from lossbook.operators.features import (
    CategoryEncoding,
    NumericPreprocessor,
    FeaturePreprocessor,
    select_model_inputs,
)
from lossbook.operators.frames import create_local_df
from lossbook.operators.splits import SPLIT, TRAIN, systematic_split
from lossbook.session import run_concurrently
from lossbook.sources.inputs import MissingInputError
from lossbook.sources.tables import Table
from lossbook.sources.workspace import materialize

logger = logging.getLogger(__name__)

TRAINING_CELL = 0
TRAINING_FIT_REQUEST = FitRequest(cells=[TRAINING_CELL])

_MODEL_SCHEMA = StructType([StructField("model_json", StringType())])


def training_cell() -> Column:
    """Return ``TRAINING_CELL`` for training rows and null for test rows, which excludes them from fitting."""
    return F.when(F.col(SPLIT) == TRAIN, TRAINING_CELL)


@dataclass(frozen=True)
class DevelopmentSample:
    """Labelled clients with a train/test split, and the preprocessor fitted on them."""

    clients: DataFrame
    preparation: FeaturePreprocessor

    @classmethod
    def draw(cls, applications_df: DataFrame) -> Self:
        """Split the sample and materialize it once, since training, validation and scoring all read it."""
        labelled_df = select_model_inputs(applications_df).filter(
            F.col("target").isNotNull()
        )
        return cls(
            *run_concurrently(
                applications_df.sparkSession,
                lambda: materialize(
                    systematic_split(labelled_df), "development-sample"
                ),
                lambda: FeaturePreprocessor.learn(labelled_df),
            )
        )

    def prepared(self) -> DataFrame:
        """Return the sample with missing values imputed, derived features added and categories encoded."""
        return self.preparation.apply(self.clients)


@dataclass(frozen=True)
class PdModel:
    """A fitted model and the preprocessing needed to score raw applications."""

    preparation: FeaturePreprocessor
    fit: LogisticFit
    extra_features: Sequence[str] = ()

    @classmethod
    def train(cls, sample: DevelopmentSample) -> Self:
        """Fit scaling and coefficients on the training split. Fails if either class is missing."""
        (fit,) = fit_logistic(
            sample.prepared(),
            sample.preparation.features(),
            training_cell(),
            [TRAINING_FIT_REQUEST],
        )
        logger.info(
            "Fitted %d features on %d good and %d defaulted clients",
            len(fit.features),
            *fit.class_sizes,
        )
        return cls(sample.preparation, fit)

    def score(self, applications_df: DataFrame) -> DataFrame:
        """Preprocess applications and add ``pd`` and ``score``. Requires no shuffle and supports streaming input."""
        pd = self.fit.pd(self.preparation.features(self.extra_features))
        preprocessed_df = self.preparation.apply(applications_df)
        return preprocessed_df.withColumn("pd", pd).withColumn(
            "score", score_points(F.col("pd"))
        )

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return coefficients and scaling parameters, with one row per feature and one for the intercept."""
        fit = self.fit
        rows = [
            *zip(fit.features, fit.means, fit.scales, fit.coefficients),
            ("intercept", 0.0, 1.0, fit.intercept),
        ]
        return create_local_df(
            spark,
            rows,
            "feature string, train_mean double, train_scale double, coefficient double",
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Save medians, category levels, scaling and coefficients as one JSON document, overwriting any saved model."""
        model_df = create_local_df(
            spark, [[json.dumps(dataclasses.asdict(self))]], _MODEL_SCHEMA
        )
        Table(spark, location, _MODEL_SCHEMA).replace(model_df)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        """Load the most recently saved model."""
        row = Table(spark, location, _MODEL_SCHEMA).read().first()
        if row is None:
            raise MissingInputError(f"No model is stored at {location}")
        document = json.loads(row.model_json)
        params = document["preparation"]
        preprocessor = FeaturePreprocessor(
            NumericPreprocessor(**params["numeric"]),
            CategoryEncoding(**params["categories"]),
        )
        return cls(
            preprocessor,
            LogisticFit(**document["fit"]),
            tuple(document["extra_features"]),
        )
