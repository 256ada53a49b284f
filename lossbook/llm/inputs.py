"""Corpus input tables and the holdout folds excluded from each model's training data."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class HoldoutFold(NamedTuple):
    """Holds out documents where the CRC-32 of the id as a string, modulo ``modulus``, equals ``remainder``."""

    modulus: int
    remainder: int

    def held_out(self) -> Column:
        checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
        return (checksum % self.modulus == self.remainder).alias("held_out")


LANGUAGE_MODEL_FOLD = HoldoutFold(modulus=7, remainder=2)
QUALITY_FOLD = HoldoutFold(modulus=3, remainder=1)
LANGUAGE_FOLD = HoldoutFold(modulus=4, remainder=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
