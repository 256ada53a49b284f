"""Utilities for handling data skew and limiting partition size.

Hot keys are detected from a small sample of the key column. Sampling only decides which of two exact plans
processes a row; it never affects the result.
"""

import hashlib
import math
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from lossbook.sources import files
from lossbook.sources.tables import Table
from lossbook.sources.workspace import materialize, new_scratch_path, get_shared_dir

HOT_KEY_ROWS_SETTING = "spark.lossbook.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
# A hot key must also have this share of the rows with frequent keys, which keeps the list small enough to broadcast.
MIN_HOT_SHARE = 1e-6
HOT_KEYS = StructType(
    [StructField("hot_key", LongType()), StructField("hot_parts", IntegerType())]
)

TASK_BYTES_SETTING = "spark.lossbook.taskBytes"
# About a million monthly records in Parquet. Sorting and grouping them takes roughly 50x this size in memory.
DEFAULT_TASK_BYTES = 8 << 20
TASK_ROWS_SETTING = "spark.lossbook.taskRows"
# Sorted or highly compressed files hold far more rows per byte, and memory use scales with row count.
DEFAULT_TASK_ROWS = 1_000_000

# The sample is sized so that a key at the hot-key threshold appears about this many times.
_MIN_SAMPLES_PER_HOT_KEY = 25
_SALTS_PER_TASK = 4


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for a window, aggregation or join, scaling the partition count with the source size.

    Spark only coalesces shuffle partitions, based on compressed size, so tasks would otherwise grow with the table.
    Partitions are limited by both source bytes and row count. An input that fits in one task is returned unchanged.
    """
    spark = df.sparkSession
    source_bytes = files.estimate_source_bytes(df)
    min_partitions = max(
        source_bytes / int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES))),
        source_bytes
        * files.estimate_rows_per_byte(df)
        / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))),
    )
    if min_partitions <= 1:
        return df
    return df.repartition(
        math.ceil(min_partitions / get_parallelism(spark)) * get_parallelism(spark),
        *keys,
    )


def hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return the hot keys of an id column with the number of salt buckets for each, or None if there are none.

    File-backed inputs are sampled once: the result is cached in the shared directory until the source files change.
    """
    spark, keys_df = df.sparkSession, df.select(key)
    row_threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    if fingerprint := files.get_source_fingerprint(keys_df):
        cache_path = f"{get_shared_dir(spark)}/lossbook/hot-keys/{hashlib.sha256(fingerprint.encode()).hexdigest()}-{row_threshold}"
    else:
        cache_path = new_scratch_path(spark, "hot-keys")
    table = Table(spark, cache_path, HOT_KEYS)
    if not table.exists():
        # A concurrent job may be writing the same result.
        with suppress(FileExistsError):
            store_hot_keys(table, _detect_hot_keys_by_sampling(keys_df, row_threshold))
    return load_hot_keys(table)


def store_hot_keys(table: Table, hot_keys_df: DataFrame | None) -> None:
    """Write the result of ``hot_keys`` to a table."""
    if hot_keys_df is None:
        table.clear()
    else:
        table.replace(hot_keys_df, any_hot=True)


def load_hot_keys(table: Table) -> DataFrame | None:
    """Return the stored hot keys, or None if there are none. Does not trigger a Spark job."""
    return table.read() if table.notes().get("any_hot") else None


def split_by_hot_keys(
    df: DataFrame, key: str, hot_keys_df: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular-key rows and hot-key rows. The latter is None if there are no hot keys."""
    if hot_keys_df is None:
        return df, None
    broadcast_keys = F.broadcast(hot_keys_df)
    join_condition = F.col(key) == F.col("hot_key")
    return df.join(broadcast_keys, join_condition, "anti"), df.join(
        broadcast_keys, join_condition, "semi"
    )


def aggregate_min_max(
    df: DataFrame,
    partition_keys: Sequence[str],
    group_col: str,
    agg_exprs: Sequence[Column],
    hot_keys_df: DataFrame | None,
) -> DataFrame:
    """Aggregate by ``partition_keys`` and ``group_col``, co-locating each partition key with ``repartition_by_size``.

    ``agg_exprs`` must be the min or max of every other column, aliased to its original name. Rows with a hot value
    in the first partition key are pre-aggregated before repartitioning.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*partition_keys, group_col).agg(*agg_exprs)

    regular_df, skewed_df = split_by_hot_keys(df, partition_keys[0], hot_keys_df)
    return aggregate(
        repartition_by_size(
            (
                regular_df
                if skewed_df is None
                else regular_df.unionByName(aggregate(skewed_df))
            ),
            *partition_keys,
        )
    )


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str,
    hot_keys_df: DataFrame | None,
    bounded: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of the first join column.

    Matches in ``right_df`` are replicated per salt. The salt hashes in the partition id to spread identical rows too.
    Set ``bounded`` to apply ``repartition_by_size`` before the join, for inputs as large as the full panel.
    """

    def run_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        return (repartition_by_size(left, *keys) if bounded else left).join(
            right, list(keys), how
        )

    if hot_keys_df is None:
        return run_join(left_df, right_df, *on)

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined_df = df.join(
            F.broadcast(hot_keys_df), F.col(on[0]) == F.col("hot_key"), "left"
        )
        return joined_df.fillna({"hot_parts": 1})

    row_salt = F.pmod(
        F.hash(*left_df.columns, F.spark_partition_id()), F.col("hot_parts")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("hot_parts") - 1))
    salted_df = with_salt_count(left_df).select(
        *left_df.columns, row_salt.alias("hot_part")
    )
    replicated_df = with_salt_count(right_df).select(
        *right_df.columns, all_salts.alias("hot_part")
    )
    return run_join(salted_df, replicated_df, *on, "hot_part").drop("hot_part")


def salted_left_join(
    left_df: DataFrame, right_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left-join a table with one row per key, using salting when the hot keys of ``left_df`` are unknown.

    Left rows are salted by a hash of ``salt_by``, and each matching right row is replicated only for the salts in use.
    ``left_df`` is read twice.
    """
    num_salts = _SALTS_PER_TASK * get_parallelism(left_df.sparkSession)
    salted_df = left_df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts))
    )
    replicated_df = (
        salted_df.select(join_key, "salt").distinct().join(right_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "salt"], "left").drop("salt")


def _detect_hot_keys_by_sampling(
    keys_df: DataFrame, row_threshold: int
) -> DataFrame | None:
    min_samples = min(_MIN_SAMPLES_PER_HOT_KEY, row_threshold)
    sample_df = (
        keys_df.toDF("hot_key").dropna().sample(min_samples / row_threshold, seed=0)
    )
    frequent_keys_df = (
        sample_df.groupBy("hot_key").count().filter(F.col("count") >= min_samples)
    )
    if frequent_keys_df.isEmpty():
        return None
    frequent_keys_df = materialize(frequent_keys_df, "frequent-keys")
    (total_count,) = frequent_keys_df.agg(F.sum("count")).first()
    num_salts = F.least(
        F.ceil(F.col("count") / min_samples),
        F.lit(_SALTS_PER_TASK * get_parallelism(keys_df.sparkSession)),
    )
    hot_keys_df = frequent_keys_df.filter(
        F.col("count") >= F.lit(total_count) * MIN_HOT_SHARE
    )
    return hot_keys_df.select(
        F.col("hot_key").cast("long"), num_salts.cast("int").alias("hot_parts")
    )
