"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002), searched with BK-trees.

Fingerprints are deduplicated, then bucketed using the pigeonhole principle of Manku, Jain and Das Sarma (2007): two
fingerprints within the Hamming radius agree on at least ``k`` of ``radius + k`` bit blocks, so they share a bucket
for some combination of ``k`` blocks. Each bucket is split into shards of bounded size, and each shard is indexed as a
BK-tree and queried with its own members. If a bucket has several shards, their trees are joined to the other shards by
broadcast, or by shuffle if they exceed the broadcast threshold. Tasks emit only a spanning forest of the edges found.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.llm import bk_trees
from lossbook.llm.arrays import lengths_to_offsets, slices_by_size
from lossbook.llm.components import EDGE_SCHEMA, connected_components, find_local_roots
from lossbook.llm.frames import (
    broadcast_if_small,
    join_lookup,
    deduplicate_by_id,
    stored,
    with_arrow_columns,
)
from lossbook.llm.shards import flatten_column
from lossbook.llm.words import encode_utf8
from lossbook.operators.skew import salted_left_join, get_parallelism

SHINGLE_SEED = 42

_FINGERPRINT_BITS = 64
_FINGERPRINTS_PER_BUCKET = 64
_MAX_PENDING_STEPS = 1 << 20
_TREE_SCHEMA = "edges array<long>, children array<long>"


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each ``doc_id`` with its 64-bit ``fingerprint``: the bits set in over half of its shingles' XXH64 hashes.

    Shingles are word n-grams with ASCII letters lowercased, duplicates included. A text shorter than
    ``shingle_words`` is a single shingle, and a null or empty text has fingerprint zero.
    """

    def compute_fingerprints(texts):
        return {
            "fingerprint": [
                _fingerprint(text, shingle_words) for text in encode_utf8(texts)
            ]
        }

    texts_df = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    return with_arrow_columns(
        texts_df, compute_fingerprints, "fingerprint long", "text"
    ).drop("text")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the component. Null and empty texts
    have fingerprint zero and are matched like any other; long texts are not truncated. Rows with a null id are
    dropped, rows are deduplicated by id, empty input gives empty output, and other columns are ignored.
    """
    return hamming_components(
        stored(fingerprints(docs, shingle_words), "fingerprints"), radius
    )


def hamming_components(
    fingerprints_df: DataFrame, radius: int = 4, shard_size: int = 512
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``. ``shard_size`` does not affect the result."""
    if not 0 <= radius < _FINGERPRINT_BITS // 2:
        raise ValueError(
            f"The radius must be from 0 to {_FINGERPRINT_BITS // 2 - 1} bits"
        )
    distinct_df = stored(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "distinct-fingerprints",
    )
    shards = stored(
        _build_shards(distinct_df, radius, shard_size), "fingerprint-shards"
    )
    edges = shards.select("nodes", "prints").mapInArrow(
        partial(_find_intra_shard_edges, radius=radius), EDGE_SCHEMA
    )
    hot_bucket_shards = shards.filter("parts > 1")
    if not hot_bucket_shards.isEmpty():
        edges = edges.union(
            _pair_shards(hot_bucket_shards).mapInArrow(
                partial(_find_cross_shard_edges, radius=radius), EDGE_SCHEMA
            )
        )

    roots_df = distinct_df.join(connected_components(edges), "node", "left")
    components = roots_df.select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return salted_left_join(
        fingerprints_df, components, "fingerprint", "doc_id"
    ).select("doc_id", "fingerprint", "component_id")


def bucket_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return a bitmask per block combination, using enough blocks to keep buckets small for ``num_fingerprints``."""
    target_bits = math.log2(max(num_fingerprints / _FINGERPRINTS_PER_BUCKET, 1))
    blocks_per_mask = next(
        (k for k in (1, 2, 3) if _FINGERPRINT_BITS * k / (radius + k) >= target_bits), 4
    )
    blocks = [
        sum(
            1 << bit
            for bit in range(first_bit, _FINGERPRINT_BITS, radius + blocks_per_mask)
        )
        for first_bit in range(radius + blocks_per_mask)
    ]
    return (
        np.array(
            [sum(combination) for combination in combinations(blocks, blocks_per_mask)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _build_shards(distinct_df: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Split each bucket into ``parts`` shards: one row per ``part``, with its ``nodes`` and their ``prints``."""
    masks = bucket_masks(radius, distinct_df.count())
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(F.lit(mask)))
        for mask in masks
    ]
    members = distinct_df.select(
        "node", "fingerprint", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    shard_counts = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / shard_size).alias("parts")
    )
    hot_buckets = stored(shard_counts.filter("parts > 1"), "crowded-buckets")
    joined_df = join_lookup(members, hot_buckets, "bucket", "node", F.lit(32))
    salt = F.pmod(F.xxhash64("node", "bucket"), F.col("parts")).alias("part")
    grouped = joined_df.fillna({"parts": 1}).groupBy("bucket", "parts", salt)
    shards = grouped.agg(
        F.collect_list(F.struct("node", "fingerprint")).alias("members")
    )
    return shards.filter("parts > 1 OR size(members) > 1").select(
        "bucket",
        "parts",
        "part",
        F.col("members.node").alias("nodes"),
        F.col("members.fingerprint").alias("prints"),
    )


def _pair_shards(shards: DataFrame) -> DataFrame:
    """Join each shard to the BK-tree of every earlier shard in its bucket."""

    def build_trees(fingerprint_lists):
        trees = [
            bk_trees.build_forest(row.values.to_numpy(), np.zeros(len(row), np.int64))
            for row in fingerprint_lists
        ]
        return {
            "edges": [tree.edges for tree in trees],
            "children": [tree.children for tree in trees],
        }

    trees_df = shards.selectExpr(
        "bucket", "part AS host", "nodes AS tree_nodes", "prints AS tree_prints"
    )
    trees_df = stored(
        with_arrow_columns(trees_df, build_trees, _TREE_SCHEMA, "tree_prints"),
        "shard-trees",
    )
    probes_df = shards.filter("part > 0").withColumn(
        "host", F.explode(F.sequence(F.lit(0), F.col("part") - 1))
    )
    repartitioned_df = probes_df.repartition(
        get_parallelism(shards.sparkSession), "bucket", "host"
    )
    return repartitioned_df.join(
        broadcast_if_small(trees_df, 32 * F.size("tree_nodes")), ["bucket", "host"]
    )


def _find_intra_shard_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shard_sizes = batch["nodes"].value_lengths().to_numpy().astype(np.int64)
        for row_slice in slices_by_size(shard_sizes**2, _MAX_PENDING_STEPS):
            nodes = flatten_column(batch[row_slice], "nodes")
            simhashes = flatten_column(batch[row_slice], "prints")
            sizes = shard_sizes[row_slice]
            roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
            yield _spanning_edges(
                nodes,
                nodes,
                bk_trees.search(
                    bk_trees.build_forest(simhashes, roots), simhashes, roots, radius
                ),
            )


def _find_cross_shard_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for pair in (batch.slice(row, 1) for batch in batches for row in range(len(batch))):
        tree = bk_trees.BKForest(
            flatten_column(pair, "tree_prints"),
            flatten_column(pair, "edges"),
            flatten_column(pair, "children"),
        )
        probes = flatten_column(pair, "prints")
        hits = bk_trees.search(tree, probes, np.zeros(len(probes), np.int64), radius)
        yield _spanning_edges(
            flatten_column(pair, "nodes"), flatten_column(pair, "tree_nodes"), hits
        )


def _spanning_edges(
    probe_nodes: np.ndarray, tree_nodes: np.ndarray, hits: Iterator[tuple]
) -> pa.RecordBatch:
    probe_indices, match_indices = (np.concatenate(chunks) for chunks in zip(*hits))
    nodes, roots = find_local_roots(
        probe_nodes[probe_indices], tree_nodes[match_indices]
    )
    is_non_root = nodes[roots] != nodes
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots][is_non_root]})
