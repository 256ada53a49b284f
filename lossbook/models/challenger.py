"""Random forest challenger to the logistic model, to test whether feature interactions improve client ranking."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.models.pd_model import DevelopmentSample, PdModel
from lossbook.models.validation import log_model_comparison
from lossbook.operators.splits import SEED, SPLIT, TRAIN
from lossbook.sources.schemas import CLIENT
from lossbook.sources.workspace import materialize


def score_with_challenger(
    sample: DevelopmentSample,
    num_trees: int = 60,
    max_depth: int = 6,
    min_leaf_size: int = 20,
) -> DataFrame:
    """Fit the forest on the training split and predict ``pd`` for every client. Logs test metrics for both models.

    The logistic model's PD is included as a feature, so the trees can focus on effects that model cannot capture.
    They regress on the 0/1 target and therefore predict default rates without further calibration. A random forest
    grows all trees by one level per pass, whereas boosting would need separate passes for each tree. Each categorical
    feature is encoded as a single input regardless of cardinality: the logistic model's effect for the client's level.
    """
    features = sample.preparation.features()
    logistic_fit = PdModel.train(sample).fit
    feature_array = F.array(
        "logistic_pd", *features.numeric.values(), *logistic_fit.level_effects(features)
    )
    clients = sample.prepared().withColumn("logistic_pd", logistic_fit.pd(features))
    clients = clients.withColumn("vector", array_to_vector(feature_array))
    forest = RandomForestRegressor(
        featuresCol="vector",
        labelCol="target",
        predictionCol="pd",
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_size,
        seed=SEED,
    ).fit(clients.filter(F.col(SPLIT) == TRAIN))
    scored = materialize(
        forest.transform(clients).select(CLIENT, "target", SPLIT, "pd", "logistic_pd"),
        "challenger",
    )
    log_model_comparison(
        scored, {"random forest": F.col("pd"), "logistic model": F.col("logistic_pd")}
    )
    return scored.drop("logistic_pd")
