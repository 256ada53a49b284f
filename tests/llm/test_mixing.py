"""Test source mixing against a sequential scheduler and check that each source deviates by less than one block."""

import math
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lossbook.llm.mixing import SCHEDULE_COLUMNS, mix_sources, tempered_weights
from lossbook.llm.pfair import earliest_deadline_first
from lossbook.llm.queries import source_mix
from tests.llm.corpus import documents, add_edge_cases, record, read_sample_column
from tests.support import get_physical_plan, collect_sorted_rows

BLOCK_COLUMNS = ("slot", "lane", "block", "release", "deadline")


def corpus(spark, sizes: dict):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark,
        [record(doc_id, None, source=source) for doc_id, source in enumerate(sources)],
    )


def collect_in_order(mix_df) -> list[dict]:
    return (
        mix_df.select("doc_id", "source", *SCHEDULE_COLUMNS)
        .toArrow()
        .sort_by("position")
        .to_pylist()
    )


def build_reference_schedule(weights: dict, num_slots: int) -> list[tuple]:
    """Return (slot, lane, block, release, deadline) tuples, asserting each lane stays less than one block from its share."""
    total_weight = sum(map(Fraction, weights.values()))
    shares = {lane: Fraction(weight) / total_weight for lane, weight in weights.items()}
    windows = {lane: (0, math.ceil(1 / share)) for lane, share in shares.items()}
    block_counts, schedule = Counter(), []
    for slot in range(num_slots):
        _, lane = min(
            (deadline, lane)
            for lane, (release, deadline) in windows.items()
            if release <= slot
        )
        schedule.append((slot, lane, block_counts[lane], *windows[lane]))
        assert shares[lane] * slot - block_counts[lane] < 1
        block_counts[lane] += 1
        assert block_counts[lane] - shares[lane] * (slot + 1) < 1
        windows[lane] = block_counts[lane] // shares[lane], math.ceil(
            (block_counts[lane] + 1) / shares[lane]
        )
    assert all(
        abs(block_counts[lane] - share * num_slots) < 1
        for lane, share in shares.items()
    )
    return schedule


def assert_proportionate_fair(rows: list[dict], block_size: int, weights: dict) -> None:
    """Assert that each source is scheduled according to its requested weight."""
    lanes = {row["source"]: row["lane"] for row in rows}
    assert len(set(lanes.values())) == len(weights)
    assert [row["position"] for row in rows] == list(range(len(rows)))
    assert len({(row["doc_id"], row["epoch"]) for row in rows}) == len(rows)
    expected = build_reference_schedule(
        {lanes[source]: weight for source, weight in weights.items()},
        len(rows) // block_size,
    )
    assert [tuple(row[name] for name in BLOCK_COLUMNS) for row in rows] == [
        block for block in expected for _ in range(block_size)
    ]


@pytest.mark.parametrize(
    ("quotas", "slots", "segment_slots"),
    [
        ([1], 10, 3),
        ([5, 5, 5, 5], 50, 1),
        ([700, 130, 90, 41, 17, 11, 5, 3, 2, 1], 7_000, 1),
        ([int(1.9**power) for power in range(1, 48)], 3_000, 50),
        ([10**13 // rank for rank in range(1, 300)], 5_000, 128),
    ],
    ids=["one lane", "ties", "short segments", "vanishing weights", "long tail"],
)
def test_segmented_schedule_matches_sequential_reference(
    spark, quotas, slots, segment_slots
):
    lanes_df = spark.createDataFrame(
        pa.table({"lane": range(len(quotas)), "quota": quotas})
    )
    schedule_df = earliest_deadline_first(
        lanes_df.withColumn("cycle", F.lit(sum(quotas))), slots, segment_slots
    )
    assert sorted(
        collect_sorted_rows(schedule_df, *BLOCK_COLUMNS)
    ) == build_reference_schedule(dict(enumerate(quotas)), slots)


def test_mixes_all_sample_documents_without_python_udfs(spark, sample_dir):
    mix_df = source_mix(spark, sample_dir)
    rows = collect_in_order(mix_df)
    sources = read_sample_column(sample_dir, "documents", "source")
    assert_proportionate_fair(
        rows,
        4,
        {source: size**0.5 for source, size in Counter(sources.values()).items()},
    )
    assert {row["doc_id"]: row["source"] for row in rows} == sources
    assert not any(
        node in get_physical_plan(mix_df)
        for node in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )


def test_small_sources_repeat_until_largest_is_exhausted(sharded_spark):
    docs_df = add_edge_cases(
        corpus(
            sharded_spark,
            {"web": 200, "books": 9, None: 5, "code": 1, "spam": 7, "unlisted": 3},
        )
    )
    weights = {
        "web": 61,
        "books": 22,
        None: 13,
        "code": 4,
        "spam": 0,
        "absent": 50,
        "odd": math.nan,
    }
    rows = collect_in_order(mix_sources(docs_df, weights, block_size=3))
    assert_proportionate_fair(rows, 3, {"web": 61, "books": 22, None: 13, "code": 4})
    target_weights = {"web": 0.61, "books": 0.22, None: 0.13, "code": 0.04}
    assert {row["source"]: row["target_weight"] for row in rows} == target_weights
    assert {row["doc_id"] for row in rows} == set(range(215))
    assert any(row["epoch"] == 0 for row in rows[-3:])
    assert [row["epoch"] for row in rows if row["source"] == "books"][:19] == [
        0
    ] * 9 + [1] * 9 + [2]


def test_mix_without_repeats_stops_at_first_exhausted_source(spark):
    rows = collect_in_order(
        mix_sources(
            corpus(spark, {"a": 100, "b": 11}),
            {"a": 3, "b": 1},
            block_size=2,
            repeat=False,
        )
    )
    assert_proportionate_fair(rows, 2, {"a": 3, "b": 1})
    assert Counter((row["source"], row["epoch"]) for row in rows) == {
        ("a", 0): 36,
        ("b", 0): 10,
    }


def test_repeating_decimal_weights_are_preserved_exactly(spark):
    rows = collect_in_order(
        mix_sources(
            corpus(spark, {"a": 40, "b": 40, "c": 40}),
            {"a": 1 / 3, "b": 1 / 7, "c": 11 / 21},
            1,
        )
    )
    assert_proportionate_fair(rows, 1, {"a": 7, "b": 3, "c": 11})
    assert {row["source"]: row["target_weight"] for row in rows} == {
        "a": 1 / 3,
        "b": 1 / 7,
        "c": 11 / 21,
    }


def test_irrational_weights_do_not_drift_in_a_long_mix(spark):
    sizes = {"web": 9_001, "books": 523, "code": 77, "law": 2}
    docs_df = corpus(spark, sizes)
    rows = collect_in_order(
        mix_sources(docs_df, tempered_weights(docs_df), block_size=1)
    )
    assert_proportionate_fair(
        rows, 1, {source: size**0.5 for source, size in sizes.items()}
    )


def test_preserves_individual_weights_for_thousands_of_small_sources(spark):
    weights = {"large": 1_000} | {f"site{i}": 1 + i % 2 for i in range(3_000)}
    docs_df = corpus(spark, dict.fromkeys(weights, 1) | {"large": 1_000})
    weights_df = spark.createDataFrame(
        pa.table({"source": list(weights), "weight": list(weights.values())})
    )
    rows = collect_in_order(mix_sources(docs_df, weights_df, block_size=1))
    assert_proportionate_fair(rows, 1, weights)
    assert {row["doc_id"] for row in rows} == set(range(4_000))


@pytest.mark.parametrize(
    ("sizes", "weights"),
    [({}, {"a": 1}), ({"a": 3}, {})],
    ids=["no documents", "no weights"],
)
def test_mix_is_empty_without_documents_or_weights(spark, sizes, weights):
    assert collect_in_order(mix_sources(corpus(spark, sizes), weights)) == []
