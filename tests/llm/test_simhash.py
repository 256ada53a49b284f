"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lossbook.llm import bk_trees
from lossbook.llm.queries import simhash_groups
from lossbook.llm.simhash import bucket_masks, hamming_components, near_duplicate_groups
from lossbook.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    add_edge_cases,
    generate_text,
    read_sample_column,
)

ALL_BITS = 2**64 - 1


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: dict[int, int], radius: int = 4
) -> dict[int, int]:
    component_ids = {doc_id: doc_id for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            component_ids[a] != component_ids[b]
            and ((fingerprints[a] ^ fingerprints[b]) & ALL_BITS).bit_count() <= radius
        ):
            min_root, max_root = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component_ids.items()
            }
    return component_ids


def flip_bits(value: int, num_bits: int, rng: random.Random) -> int:
    unsigned = (
        value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
    ) & ALL_BITS
    return unsigned - (unsigned >> 63 << 64)


def test_sample_documents_match_brute_force(spark, sample_dir):
    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in read_sample_column(sample_dir, "documents", "text").items()
    }
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in find_connected_components(fingerprints).items()
    }
    assert (
        collect_by_id(simhash_groups(spark, sample_dir), "fingerprint", "component_id")
        == expected
    )


def test_handles_edge_cases_and_groups_near_duplicates(spark):
    long_text = generate_text(1, 20_000)
    texts = EDGE_CASE_TEXTS | {
        1: long_text,
        2: f"{long_text} more",
        3: long_text.upper().replace("É", "é"),
    }
    texts |= {4: "a b", 5: "A\tB", 6: "a b c d e"}
    actual = collect_by_id(
        near_duplicate_groups(add_edge_cases(documents(spark, texts))),
        "fingerprint",
        "component_id",
    )
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    assert {
        doc_id: value & ALL_BITS for doc_id, (value, _) in actual.items()
    } == fingerprints
    assert {
        doc_id: root for doc_id, (_, root) in actual.items()
    } == find_connected_components(fingerprints)
    assert [actual[doc_id][1] for doc_id in (2, 3, 5, -6)] == [1, 1, 4, -(2**63)]


@pytest.mark.parametrize(
    "session", ["spark", "sharded_spark"], ids=["trees broadcast", "trees shuffled"]
)
def test_components_match_brute_force_with_skewed_buckets_and_chains(request, session):
    rng = random.Random(3)
    values = [
        flip_bits(0x1234_5678_9ABC_DEF0, rng.randint(1, 6), rng) for _ in range(250)
    ] + [-1] * 100
    for _ in range(40):
        values.append(flip_bits(values[-1], 4, rng))
    values += [
        flip_bits(values[-1], 5, rng),
        *[flip_bits(0, 32, rng) for _ in range(50)],
    ]
    fingerprints = dict(zip(rng.sample(range(1_000), len(values)), values))
    fingerprints_df = create_local_df(
        request.getfixturevalue(session),
        list(fingerprints.items()),
        "doc_id long, fingerprint long",
    )
    assert collect_by_id(
        hamming_components(fingerprints_df, shard_size=16), "component_id"
    ) == find_connected_components(fingerprints)


def test_bk_tree_keys_children_by_distance_and_radius_search_is_exact():
    rng = random.Random(4)
    values = np.array([flip_bits(-77, rng.randint(0, 9), rng) for _ in range(300)])
    distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
    tree = bk_trees.build_forest(values, np.zeros(300, np.int64))
    assert sorted(tree.children) == list(range(1, 300))
    assert (distances[tree.edges // 65, tree.children] == tree.edges % 65).all()
    matched_pairs = [
        pair
        for level in bk_trees.search(tree, values, np.zeros(300, np.int64), 4)
        for pair in zip(*level)
    ]
    assert sorted(matched_pairs) == list(zip(*np.nonzero(distances <= 4)))


@pytest.mark.parametrize(
    ("population", "tables"), [(0, 5), (10**7, 15), (10**10, 35), (10**11, 70)]
)
def test_fingerprints_within_radius_share_a_bucket_at_any_corpus_size(
    population, tables
):
    masks = bucket_masks(4, population)
    rng = random.Random(5)
    assert len(masks) == tables
    assert all(
        any(not mask & flipped_bits for mask in masks)
        for flipped_bits in (flip_bits(0, 4, rng) for _ in range(2_000))
    )


def test_empty_table(spark):
    assert (
        collect_by_id(
            near_duplicate_groups(documents(spark, {})), "fingerprint", "component_id"
        )
        == {}
    )
