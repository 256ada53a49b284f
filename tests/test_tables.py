"""Tests for atomic table writes and idempotent micro-batch replay."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from lossbook.operators.frames import create_local_df
from lossbook.sources.tables import KeyedTable, PartitionedTable, Table
from lossbook.sources.workspace import SHARED_DIR_CONFIG_KEY, materialize
from tests.support import collect_sorted_rows

SCHEMA = StructType(
    [StructField("key", IntegerType()), StructField("value", StringType())]
)


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_df(spark, records, SCHEMA).coalesce(1)


@pytest.fixture
def place(spark, tmp_path) -> tuple:
    return spark, str(tmp_path), SCHEMA


def test_table_reads_as_empty_until_it_is_written(place, rows):
    table = Table(*place)
    assert (table.exists(), table.read().schema, collect_sorted_rows(table.read())) == (
        False,
        SCHEMA,
        [],
    )
    assert Table.find(table.spark, table.location) is None
    table.replace(rows())
    assert Table.find(table.spark, table.location) == table


def test_failed_write_preserves_committed_rows(place, rows):
    table = Table(*place)
    table.replace(rows((1, "old")))
    failing_df = rows((1, "new"), (2, "new")).withColumn(
        "value", F.expr("if(key = 2, raise_error('stop'), value)")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [(1, "old")]


def test_snapshot_is_unchanged_when_used_to_overwrite_table(place, rows):
    table = Table(*place)
    table.replace(rows((1, "old")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.lit("new")))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, "old")],
        [(1, "new")],
    )


def test_commit_fails_after_concurrent_write(place, rows):
    table = Table(*place)
    staged_write = table.stage(rows((1, "slow")))
    table.replace(rows((1, "quick")))
    with pytest.raises(FileExistsError):
        table.commit(staged_write)
    assert collect_sorted_rows(table.read()) == [(1, "quick")]


def test_upserts_replace_and_remove_keys(place, rows):
    table, expected = KeyedTable(*place, ["key"]), []
    for changes in (
        [(1, "a"), (1, "b"), (2, "a"), (3, "a")],
        [(1, "c"), (2, None)],
        [(3, None)],
        [(2, "d")],
        [],
    ):
        table.upsert(rows(*changes), removed=F.isnull("value"))
        expected = [row for row in expected if row[0] not in dict(changes)] + [
            row for row in changes if row[1]
        ]
        assert collect_sorted_rows(table.read()) == sorted(expected)
    table.replace(table.read())
    assert collect_sorted_rows(table.read()) == [(1, "c"), (2, "d")]


def test_reads_and_writes_tolerate_unrelated_files_and_missing_versions(
    place, rows, tmp_path
):
    table = Table(*place)
    for value in ("first", "second", "third"):
        table.replace(rows((1, value)))
    (tmp_path / "versions" / "0000000001.json").unlink()
    assert collect_sorted_rows(table.read()) == [(1, "third")]
    for filename in ("_SUCCESS", "0000000009.json.bak", "notes.json"):
        (tmp_path / "versions" / filename).touch()
    assert collect_sorted_rows(table.read()) == [(1, "third")]
    table.replace(rows((1, "fourth")))
    assert collect_sorted_rows(table.read()) == [(1, "fourth")]


def test_untouched_partitions_are_not_rewritten(place, rows):
    table = PartitionedTable(*place, F.col("key"))
    table.replace(rows((-1, "a"), (1, "a"), (11, "a")))
    _, untouched_df = table.read_split([1, 2])
    table.replace_partitions([1, 2], rows((2, "b")))
    assert collect_sorted_rows(table.read()) == [(-1, "a"), (2, "b"), (11, "a")]
    assert sorted(table.read_split([1, 2])[1].inputFiles()) == sorted(
        untouched_df.inputFiles()
    )


def test_replayed_batch_writes_nothing(place, rows):
    table = KeyedTable(*place, ["key"])
    table.for_batch(0).upsert(rows((1, "first")))
    for value in ("second", "replayed"):
        assert collect_sorted_rows(table.for_batch(1).upsert(rows((2, value)))) == [
            (2, "second")
        ]
    assert collect_sorted_rows(table.read()) == [(1, "first"), (2, "second")]
    with pytest.raises(RuntimeError, match="ahead of the stream"):
        table.for_batch(0).upsert(rows())


def test_materialize_writes_to_shared_directory(spark, rows):
    materialized_df = materialize(rows((1, "a")), "example")
    assert collect_sorted_rows(materialized_df) == [(1, "a")]
    assert all(
        spark.conf.get(SHARED_DIR_CONFIG_KEY) in path
        for path in materialized_df.inputFiles()
    )
