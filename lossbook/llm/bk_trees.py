"""Burkhard-Keller trees (BK-trees) over 64-bit fingerprints, built and searched breadth-first."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lossbook.llm.arrays import concat_ranges

_NUM_DISTANCES = 65


class BKForest(NamedTuple):
    """A forest of BK-trees whose nodes are indices into ``fingerprints``.

    A node has at most one child per Hamming distance. ``edges`` holds the sorted keys ``65 * parent + distance``,
    and ``children`` holds the child node of each edge.
    """

    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray


def build_forest(fingerprints: np.ndarray, roots: np.ndarray) -> BKForest:
    """Insert each fingerprint under its root. The first node on an edge becomes the child; the rest descend into it."""
    pending = np.flatnonzero(roots != np.arange(len(roots)))
    parents = roots[pending]
    edges = [np.zeros(0, np.int64)]
    children = [np.zeros(0, np.int64)]
    while len(pending):
        edge_keys = parents * _NUM_DISTANCES + _hamming_distance(
            fingerprints[pending], fingerprints[parents]
        )
        new_edges, first_indices, edge_indices = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        edges.append(new_edges)
        children.append(pending[first_indices])
        next_parents = pending[first_indices][edge_indices]
        pending, parents = (
            pending[next_parents != pending],
            next_parents[next_parents != pending],
        )
    order = np.argsort(np.concatenate(edges))
    return BKForest(
        fingerprints, np.concatenate(edges)[order], np.concatenate(children)[order]
    )


def search(
    forest: BKForest, probes: np.ndarray, roots: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Search from each probe's root, yielding the probe indices and nodes that match within ``radius`` per level.

    By the triangle inequality, a probe at distance d from a node need only follow edges from d - radius to d + radius.
    """
    probe_ids, nodes = np.arange(len(probes)), roots
    while len(probe_ids):
        distance = _hamming_distance(probes[probe_ids], forest.fingerprints[nodes])
        yield probe_ids[distance <= radius], nodes[distance <= radius]
        start = np.searchsorted(
            forest.edges, nodes * _NUM_DISTANCES + np.maximum(distance - radius, 0)
        )
        end = np.searchsorted(
            forest.edges,
            nodes * _NUM_DISTANCES + np.minimum(distance + radius + 1, _NUM_DISTANCES),
        )
        probe_ids = np.repeat(probe_ids, end - start)
        nodes = forest.children[concat_ranges(start, end - start)]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
