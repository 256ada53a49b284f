"""Test that hot keys are detected and spread across partitions without changing results."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.operators import skew
from lossbook.operators.staging import stage_loan_months
from tests.support import counting_work, collect_sorted_rows


def count_partitions_with_value(df: DataFrame, column: str, value: int) -> int:
    return len(
        {
            partition_id
            for row_value, partition_id in collect_sorted_rows(
                df.select(column, F.spark_partition_id())
            )
            if row_value == value
        }
    )


def test_only_very_frequent_keys_are_hot(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500).alias("key")
    )
    assert collect_sorted_rows(skew.hot_keys(df, "key"), "hot_key") == [(-1,)]
    assert skew.hot_keys(df.filter("key >= 0"), "key") is None


def test_split_separates_regular_keys_from_thousands_of_hot_keys(large_spark):
    df = large_spark.range(70_000).selectExpr("if(id < 60000, id % 2000, id) AS key")
    regular_df, hot_df = skew.split_by_hot_keys(df, "key", skew.hot_keys(df, "key"))
    assert (regular_df.count(), hot_df.count()) == (10_000, 60_000)


def test_hot_key_detection_is_cached_until_input_files_change(large_spark, tmp_path):
    def detect_hot_keys(condition: str = "true") -> DataFrame | None:
        return skew.hot_keys(
            large_spark.read.schema("key long")
            .parquet(str(tmp_path))
            .filter(condition),
            "key",
        )

    large_spark.range(100).selectExpr("id AS key").write.mode("append").parquet(
        str(tmp_path)
    )
    assert detect_hot_keys() is None
    with counting_work(large_spark) as job_metrics:
        assert detect_hot_keys() is None
    assert not job_metrics
    large_spark.range(100).selectExpr("7L AS key").write.mode("append").parquet(
        str(tmp_path)
    )
    assert detect_hot_keys("key > 7") is None
    assert collect_sorted_rows(detect_hot_keys(), "hot_key") == [(7,)]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_plain_join_and_spreads_hot_keys(large_spark, how):
    df = large_spark.range(0, 900, 1, 4).selectExpr(
        "if(id % 3 < 2, id % 3, nullif(id, 5)) AS key", "id"
    )
    lookup_df = large_spark.range(0, 900, 2).selectExpr("id AS key", "-id AS value")
    joined_df = skew.skew_join(df, lookup_df, ["key"], how, skew.hot_keys(df, "key"))
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    assert count_partitions_with_value(joined_df, "key", int(how == "anti")) == 3


def test_salted_left_join_matches_plain_join_and_spreads_keys(large_spark):
    df = large_spark.range(300).withColumn(
        "key", F.expr("if(id < 200, 0, nullif(id % 4, 3))")
    )
    lookup_df = large_spark.range(-1, 2).selectExpr("id AS key", "id + 5 AS value")
    joined_df = skew.salted_left_join(df, lookup_df, "key", "id")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", "left")
    )
    assert count_partitions_with_value(joined_df, "key", 0) == 3


def test_heavily_duplicated_record_is_staged_across_partitions(large_spark):
    columns = (
        "7L AS sk_id_curr",
        "1L AS sk_id_prev",
        "-1 AS months_balance",
        "30 AS sk_dpd",
    )
    staged_df = stage_loan_months(large_spark.range(95_001).selectExpr(*columns))
    assert collect_sorted_rows(staged_df.groupBy("ifrs9_stage").count()) == [
        (1, 95_000),
        (2, 1),
    ]
    assert count_partitions_with_value(staged_df, "sk_id_prev", 1) == 4


def test_hot_loan_is_staged_across_partitions(large_spark):
    columns = (
        "id AS sk_id_curr",
        "1L AS sk_id_prev",
        "int(-id % 40) AS months_balance",
        "int(id % 7) AS sk_dpd",
    )
    assert (
        count_partitions_with_value(
            stage_loan_months(large_spark.range(900).selectExpr(*columns)),
            "sk_id_prev",
            1,
        )
        == 4
    )
