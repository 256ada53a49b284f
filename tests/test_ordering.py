"""Test quantiles, global ranking and train/test splits against results computed locally."""

import statistics
from random import Random

import pytest
from pyspark.sql import functions as F

from lossbook.operators.frames import collect_bounded, create_local_df
from lossbook.operators.quantiles import (
    unpivot_and_bin,
    compute_exact_medians,
    compute_quantile_edges,
    get_values_at_ranks,
)
from lossbook.operators.ranking import SHARD, with_positions, with_shards
from lossbook.operators.splits import SPLIT, TEST, random_split
from lossbook.queries.features import stratified_split
from tests.support import collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def columns() -> dict[str, list[float | None]]:
    rng = Random(3)
    return {
        "spread": [rng.gauss(0, 1e3) for _ in range(600)],
        "narrow": [1e9 + rng.choice([1e-6, 1e6]) * rng.random() for _ in range(600)],
        "tied": [
            rng.choice([0.0, 0.0, 1.0, 1.0000001, -1.0, None]) for _ in range(600)
        ],
        "extreme": [
            rng.choice([-1.7e308, 5e-324, 1.69e308, 1.7e308, 1.7e308])
            for _ in range(600)
        ],
        "single": [7.5, *[None] * 599],
        "absent": [None] * 600,
    }


@pytest.fixture(scope="module")
def table(spark, columns):
    return create_local_df(
        spark,
        list(zip(*columns.values())),
        ", ".join(f"{name} double" for name in columns),
    )


def sorted_non_null(values: list[float | None]) -> list[float]:
    return sorted(value for value in values if value is not None)


@pytest.mark.parametrize("max_sorted", [1, 20, 1000])
def test_values_at_ranks_are_exact_for_any_sort_limit(table, columns, max_sorted):
    actual = get_values_at_ranks(
        table,
        list(columns),
        lambda count: [*range(1, count + 1, 37), count],
        max_sorted,
    )
    assert actual == {
        name: sorted_non_null(values)[::37] + sorted_non_null(values)[-1:]
        for name, values in columns.items()
    }


def test_medians_average_middle_values_without_overflow(table, columns):
    halved_columns = {
        name: [value / 2 for value in sorted_non_null(values)]
        for name, values in columns.items()
    }
    expected = {
        name: 2 * statistics.median(values) if values else None
        for name, values in halved_columns.items()
    }
    assert compute_exact_medians(table, list(columns)) == expected


def test_empty_table_has_no_median(table):
    assert compute_exact_medians(table.limit(0), ["spread"]) == {"spread": None}


def test_equal_values_share_a_quantile_bin(spark):
    df = create_local_df(
        spark,
        [(value, None) for value in (1, 1, 1, 1, 2, 3, 4, 5, None)],
        "a int, b int",
    )
    edges = compute_quantile_edges(df, ["a", "b"], 4)
    assert edges == {"a": [1, 1, 3], "b": []}
    assert dict(collect_sorted_rows(unpivot_and_bin(df, edges), "value", "bin")) == {
        None: None,
        1: 0,
        2: 2,
        3: 2,
        4: 3,
        5: 3,
    }


def test_skewed_value_is_ranked_across_multiple_shards(spark):
    pairs = [(50 if i % 2 else i % 97, i) for i in range(2000)]
    df = create_local_df(spark, pairs, "value int, id long")
    ranked_df = with_positions(df, "value", tie_breaker="id")
    assert collect_sorted_rows(ranked_df, "position", "value", "id") == [
        (n, *pair) for n, pair in enumerate(sorted(pairs), start=1)
    ]
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                with_shards(df, "value", "id").groupBy(SHARD).count()
            )
        )
        < 150
    )


def test_stratified_split_keeps_test_fraction_per_class_and_id_range(spark, tmp_path):
    clients = [
        {"sk_id_curr": 2**40 + i, "target": int(i % 13 == 0)} for i in range(2003)
    ]
    split = stratified_split(
        spark, write_tables(tmp_path, application_train=clients)
    ).toPandas()
    is_holdout = split[SPLIT] == TEST
    assert sorted(split.sk_id_curr) == [client["sk_id_curr"] for client in clients]
    assert (
        is_holdout.groupby(split.target).sum().tolist()
        == (split.groupby("target").size() // 5).tolist()
    )
    assert (
        is_holdout.groupby((split.sk_id_curr - 2**40) // 501)
        .mean()
        .between(0.13, 0.27)
        .all()
    )


def test_random_split_depends_on_seed_but_not_on_partitioning(spark):
    clients_df = spark.range(500).select(
        F.col("id").alias("sk_id_curr"), (F.col("id") % 2).alias("target")
    )
    baseline = collect_sorted_rows(random_split(clients_df))
    assert (
        collect_sorted_rows(random_split(clients_df.repartition(7, "sk_id_curr")))
        == baseline
    )
    assert collect_sorted_rows(random_split(clients_df, seed=1)) != baseline


def test_highest_id_of_a_class_can_be_held_out(spark):
    clients_df = spark.range(7).select(
        F.col("id").alias("sk_id_curr"), F.lit(0).alias("target")
    )
    assert any(
        (6, TEST)
        in collect_sorted_rows(random_split(clients_df, seed), "sk_id_curr", SPLIT)
        for seed in range(40)
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="more than 2 ids"):
        collect_bounded(spark.range(3), 2, "ids")
