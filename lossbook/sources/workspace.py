"""Working space in the folder that the cluster shares, as named by ``spark.checkpoint.dir``."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory. If unset, fall back to a temporary directory in local mode and raise otherwise."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lossbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/lossbook/{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, so it is computed once and survives executor loss.

    Unlike a checkpoint, the Parquet copy supports column pruning and gives the optimizer size statistics.
    """
    scratch_path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(scratch_path)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_path)
