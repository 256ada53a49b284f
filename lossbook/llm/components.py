"""Distributed connected components using two-level stars (Park et al., 2016).

Each node is hashed to a partition (its ``home``). In each iteration, a partition takes the edges incident to its
nodes and rewires every component they form: each node points to the component's smallest node in its own partition,
and those local minima point to the component's overall minimum. This spreads a component of any size across all
partitions, and no node receives more than one edge from any other partition.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.llm.arrays import mix64
from lossbook.llm.frames import stored
from lossbook.operators.skew import get_parallelism

EDGE_SCHEMA = "a long, b long"

_STAR_SCHEMA = f"{EDGE_SCHEMA}, home_a long, home_b long"
_REWIRED_SCHEMA = f"{_STAR_SCHEMA}, root long, at_home boolean, changed boolean"


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return each non-root ``node`` with the smallest node in its component as ``root``."""
    num_partitions = get_parallelism(edges.sparkSession)

    def contract_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                _build_two_level_stars(
                    batch["a"].to_numpy(), batch["b"].to_numpy(), num_partitions
                )[0]
            )

    def rewire_partition(key, table):
        input_edges = np.unique(np.column_stack([table["a"], table["b"]]), axis=0)
        stars, roots = _build_two_level_stars(
            input_edges[:, 0], input_edges[:, 1], num_partitions
        )
        changed = not np.array_equal(
            input_edges, np.column_stack([stars["a"], stars["b"]])
        )
        is_local = stars["home_a"] == key[0].as_py()
        return pa.table(
            {
                **stars,
                "root": roots,
                "at_home": is_local,
                "changed": np.full(len(roots), changed),
            }
        )

    stars = stored(edges.select("a", "b"), "links").mapInArrow(
        contract_batches, _STAR_SCHEMA
    )
    while True:
        outgoing = stars.select("a", "b", F.col("home_a").alias("home"))
        # Edges from one partition to the same node are merged in that partition, so the target needs only one of them.
        incoming = (
            stars.filter("home_a != home_b")
            .groupBy("b", "home_a", "home_b")
            .agg(F.min("a").alias("a"))
        )
        incident_edges = outgoing.union(incoming.select("a", "b", "home_b"))
        stars = stored(
            incident_edges.groupBy("home").applyInArrow(
                rewire_partition, _REWIRED_SCHEMA
            ),
            "stars",
        )
        if not stars.agg(F.bool_or("changed")).first()[0]:
            return stars.filter("at_home").select(F.col("a").alias("node"), "root")


def find_local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and, for each, the index of the smallest node in its component."""
    nodes, endpoint_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.split(endpoint_indices, 2)
    roots = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return nodes, roots


def _build_two_level_stars(
    a: np.ndarray, b: np.ndarray, num_partitions: int
) -> tuple[dict, np.ndarray]:
    nodes, roots = find_local_roots(a, b)
    partitions = (mix64(nodes) % np.uint64(num_partitions)).astype(np.int64)
    _, local_minima, group_ids = np.unique(
        roots * num_partitions + partitions, return_index=True, return_inverse=True
    )
    node_indices = np.arange(len(nodes))
    non_roots = np.flatnonzero(roots != node_indices)
    parents = np.where(
        local_minima[group_ids] == node_indices, roots, local_minima[group_ids]
    )[non_roots]
    stars = {
        "a": nodes[non_roots],
        "b": nodes[parents],
        "home_a": partitions[non_roots],
        "home_b": partitions[parents],
    }
    return stars, nodes[roots[non_roots]]
