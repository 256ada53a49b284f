"""Reproducible, stratified 80/20 train/test splits of clients, with exact counts per target class."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossbook.operators.frames import share_of_total
from lossbook.operators.ranking import with_positions
from lossbook.sources.schemas import CLIENT

SPLIT, TRAIN, TEST = "split_name", "train", "test"
FOLDS = 5
TEST_FOLD = 0
SEED = 42

_DISCARDED_HASH_BITS = 11


def systematic_split(clients: DataFrame) -> DataFrame:
    """Assign each class's clients to five folds, round-robin in client id order. Fold 0 is held out as the test set.

    Models use this split because it can be reproduced from the table alone.
    """
    return _assign_folds(clients, with_positions(clients, CLIENT, groups=["target"]))


def random_split(clients: DataFrame, seed: int = SEED) -> DataFrame:
    """Split like ``systematic_split``, but order each class by a seeded hash of the client id."""
    hashed_clients = clients.withColumn(
        "lot", F.shiftright(F.xxhash64(F.lit(seed), CLIENT), _DISCARDED_HASH_BITS)
    )
    return _assign_folds(
        clients, with_positions(hashed_clients, "lot", CLIENT, groups=["target"])
    )


def class_weights(clients: DataFrame) -> DataFrame:
    """Return the class distribution and the weights that give each class equal total weight in the training set."""
    all_classes = Window.partitionBy()
    return (
        clients.groupBy("target")
        .agg(F.count("*").alias("num_clients"))
        .withColumn("share", share_of_total("num_clients"))
        .withColumn("train_clients", F.expr(f"num_clients - num_clients div {FOLDS}"))
        .withColumn(
            "class_weight",
            F.avg("train_clients").over(all_classes) / F.col("train_clients"),
        )
    )


def _assign_folds(clients: DataFrame, ranked_clients: DataFrame) -> DataFrame:
    fold = (F.col("position") % FOLDS).cast("int")
    split = F.when(fold == TEST_FOLD, TEST).otherwise(TRAIN)
    return ranked_clients.select(
        *clients.columns, fold.alias("fold"), split.alias(SPLIT)
    )
