"""Test the helpers shared by the corpus operators."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lossbook.llm.arrays import factorize_hashes, merge_spans, rolling_minima
from lossbook.llm.components import connected_components
from lossbook.llm.frames import broadcast_if_small, deduplicate_by_id
from lossbook.llm.words import TokenisedTexts
from lossbook.operators.frames import create_local_df
from tests.llm.corpus import collect_by_id, documents, record
from tests.support import get_physical_plan


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("ab \n\t\x00\x1cé", max_size=30)
        | st.text("ab", min_size=30, max_size=36),
        max_size=6,
    )
)
def test_tokenisation_matches_bytes_split_and_hashes_uniquely_identify_words(texts):
    words = TokenisedTexts([text.encode() for text in texts])
    expected = [word for text in texts for word in text.encode().split()]
    assert [
        words.data[start:end] for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(text.encode().split()) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_factorize_hashes_distinguishes_low_order_bits():
    hashes = np.array([2**64 - 1, 3, 2**63, 1, 3, 2, 1, 2**64 - 2], np.uint64)
    codes, distinct = factorize_hashes(hashes)
    assert (
        distinct.tolist() == sorted(set(hashes.tolist()))
        and (distinct[codes] == hashes).all()
    )


def test_merges_adjacent_and_nested_spans():
    starts, ends = merge_spans(np.array([9, 0, 3, 1, 20]), np.array([12, 3, 5, 2, 21]))
    assert list(zip(starts, ends)) == [(0, 5), (9, 12), (20, 21)]


def test_rolling_minima():
    assert rolling_minima(np.array([5, 3, 8, 9, 7, 1]), 3).tolist() == [3, 3, 7, 1]


def test_deduplicate_keeps_one_row_per_id_and_drops_null_ids(spark):
    rows = [
        record(1, "a"),
        record(1, "b"),
        record(1, "b"),
        record(2, None),
        record(None, "c"),
    ]
    assert collect_by_id(deduplicate_by_id(documents(spark, rows)), "text") == {
        1: "b",
        2: None,
    }


def test_broadcasts_only_within_size_threshold(large_spark, sharded_spark):
    for session, expect_broadcast in ((large_spark, True), (sharded_spark, False)):
        joined_df = session.range(9).join(
            broadcast_if_small(session.range(5), F.lit(8)), "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == expect_broadcast


def test_connected_components_with_long_chain_star_and_duplicate_edges(spark):
    chain = random.Random(0).sample(range(-50, 150), 200)
    star = [(1_200, leaf) for leaf in range(1_000, 1_400)]
    edges_df = create_local_df(
        spark,
        [*zip(chain, chain[1:]), *star, (700, 701), (701, 700), (900, 900)],
        "a long, b long",
    )
    expected = (
        dict.fromkeys(range(-49, 150), -50)
        | dict.fromkeys(range(1_001, 1_400), 1_000)
        | {701: 700}
    )
    assert collect_by_id(connected_components(edges_df), "root") == expected
