"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree (Muja and Lowe, 2009).

The tree is fitted on a bounded sample, then every vector is assigned to a leaf. Queries probe leaves in best-bin-first
order, using a priority queue of unexplored branches keyed by centroid distance. The number of leaves to probe is
calibrated: a sample of queries is answered by brute force over all vectors, and the probe count is increased until it
reaches the target recall. Inner product search is reduced to distance search by adding one dimension, as in
Bachrach et al. (2014).

Leaves are packed into cells of bounded size, and oversized leaves are split across several cells. Each task searches
one cell for one block of the queries routed to it.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossbook.llm.arrays import concat_ranges, find_runs, mix64, slices_by_size
from lossbook.llm.frames import (
    arrow_schema,
    broadcast_if_small,
    arrow_struct_column,
    deduplicate_by_id,
    deterministic_sample,
    stored,
)
from lossbook.llm.shards import to_list_array
from lossbook.operators.skew import get_parallelism

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, leaf int"
_PROBE_SCHEMA = "cell int, vec_id long, embedding array<double>, leaves array<int>"
_KMEANS_ITERATIONS = 10
_MAX_SCORES_PER_BATCH = 1 << 20
# Cells are sized to give every task one, with a lower bound: a cell that returns most of its vectors saves no work.
_MIN_CELL_ROWS_PER_RESULT = 40


class KMeansTree(NamedTuple):
    """Hierarchical k-means tree rooted at node 0.

    Node ``n`` has ``child_counts[n]`` consecutive children starting at ``first_child[n]``. ``leaf_of[n]`` numbers the
    leaves in depth-first order. The centroids lie in an augmented space with one extra dimension, in which vectors
    divided by ``scale`` have unit norm.
    """

    centres: np.ndarray
    first_child: list[int]
    child_counts: list[int]
    leaf_of: list[int]
    scale: float

    @property
    def width(self) -> int:
        return self.centres.shape[1] - 1

    @property
    def leaf_count(self) -> int:
        return max(self.leaf_of) + 1

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        points = _augment_vectors(vectors, self.scale)
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            first, count = self.first_child[node], self.child_counts[node]
            if count:
                nearest = _assign_clusters(
                    points[rows], self.centres[first : first + count]
                )
                stack += [
                    (first + child, rows[nearest == child])
                    for child in np.unique(nearest)
                ]
            else:
                leaf_ids[rows] = self.leaf_of[node]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order."""
        point = np.append(query / (math.hypot(*query) or 1), 0)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            first = self.first_child[node]
            count = self.child_counts[node]
            if count:
                distances = ((self.centres[first : first + count] - point) ** 2).sum(
                    axis=1
                )
                for child, distance in enumerate(distances.tolist(), first):
                    heapq.heappush(queue, (distance, child))
            else:
                yield self.leaf_of[node]


class RecallCalibration(NamedTuple):
    """The number of leaves to probe per query, and the recall this achieved on the calibration sample."""

    leaf_visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree and all valid vectors, materialised with their assigned ``leaf``."""

    tree: KMeansTree
    vectors: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        branching: int = 32,
        leaf_size: int = 32,
        sample_values: int = 1 << 21,
    ) -> Self:
        """Build an index from the ``vec_id`` and ``embedding`` columns.

        The tree is fitted on a sample of ``sample_values`` vector components in total, and splits until each leaf has
        at most ``leaf_size`` sampled vectors. Null vectors, zero vectors and vectors with a null or non-finite
        component are dropped; shorter vectors are zero-padded. Rows with a null id are dropped, ids are deduplicated,
        and other columns are ignored. Empty input produces an index that returns no results.
        """
        vectors = _filter_valid_vectors(embeddings)
        dim = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
        sample = _to_matrix(
            deterministic_sample(vectors, "vec_id", max(sample_values // dim, 1))[
                "embedding"
            ],
            dim,
        )
        tree = _fit_tree(sample, branching, leaf_size)
        leaf = arrow_struct_column(
            lambda batch: {"leaf": tree.leaves(_to_matrix(batch, dim))},
            "leaf int",
            "embedding",
        )["leaf"]
        return cls(tree, stored(vectors.withColumn("leaf", leaf), "vector-index"))

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.95, trials: int = 256
    ) -> RecallCalibration:
        """Increase the probe count until a sample of up to ``trials`` queries reaches the target recall at ``k``."""
        tree = self.tree
        sample = deterministic_sample(_filter_valid_vectors(queries), "vec_id", trials)
        ids = sample["vec_id"].to_numpy()
        points = _to_matrix(sample["embedding"], tree.width)

        def search_brute_force(batches):
            for batch in batches:
                yield from _top_k_in_cell(batch, ids, points, None, tree.width, k)

        ground_truth = _rank_top_k(
            self.vectors.mapInArrow(search_brute_force, _CANDIDATE_SCHEMA), k
        ).toArrow()
        ranks = [np.zeros(0)]
        for query_id, point in zip(ids, points):
            leaf_ranks = np.argsort(list(tree.best_bins(point))) + 1
            ranks.append(
                leaf_ranks[
                    ground_truth["leaf"].to_numpy()[
                        ground_truth["query_id"].to_numpy() == query_id
                    ]
                ]
            )
        ranks, visits = np.concatenate(ranks), 1
        while (ranks <= visits).sum() < min(recall, 1) * len(ranks):
            visits = math.ceil(visits * 1.05)
        return RecallCalibration(
            min(visits, tree.leaf_count),
            float(np.mean(ranks <= visits)) if len(ranks) else 1.0,
        )

    def search(
        self, queries: DataFrame, k: int, leaf_visits: int, cell_values: int = 1 << 19
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top ``k`` vectors in each query's leaves.

        Queries have the same schema and validation rules as indexed vectors. A query never matches its own id. Scores
        are exact, and ties go to the smaller id. Extra leaves are probed if a query has too few candidates. Each cell
        and each query block holds up to about ``cell_values`` vector components.
        """
        tree = self.tree
        queries = _filter_valid_vectors(queries)
        cell_rows = max(cell_values // tree.width, 1)
        sizes = np.zeros(tree.leaf_count, np.int64)
        for leaf, size in self.vectors.groupBy("leaf").count().collect():
            sizes[leaf] = size
        rows_per_task = max(
            sizes.sum() // get_parallelism(queries.sparkSession),
            _MIN_CELL_ROWS_PER_RESULT * k,
        )
        layout = _build_cell_layout(sizes, min(cell_rows, rows_per_task))

        def assign_cells(leaves, ids):
            leaves = leaves.to_numpy()
            hashes = mix64(ids.to_numpy()).view(np.int64)
            return {
                "cell": layout.first_cell[leaves] + hashes % layout.cell_counts[leaves]
            }

        def search_cell(cell_vectors, probes):
            ids = probes["vec_id"].to_numpy()
            points = _to_matrix(probes["embedding"], tree.width)
            candidates = _top_k_in_cell(
                cell_vectors,
                ids,
                points,
                probes["leaves"].combine_chunks(),
                tree.width,
                k,
            )
            return pa.Table.from_batches(candidates, schema)

        schema = arrow_schema(_CANDIDATE_SCHEMA)
        route = partial(
            _route_queries, tree=tree, layout=layout, leaf_visits=leaf_visits, k=k
        )
        probes = stored(queries.mapInArrow(route, _PROBE_SCHEMA), "cell-visitors")
        block_counts = probes.groupBy("cell").agg(
            F.ceil(F.count("*") / cell_rows).cast("int").alias("blocks")
        )
        block_counts = broadcast_if_small(
            stored(block_counts, "cell-demand"), F.lit(16)
        )
        probes = probes.join(block_counts, "cell").withColumn(
            "block", F.pmod(F.hash("vec_id"), F.col("blocks"))
        )
        cell_vectors = self.vectors.withColumn(
            "cell",
            arrow_struct_column(assign_cells, "cell int", "leaf", "vec_id")["cell"],
        )
        cell_vectors = cell_vectors.join(block_counts.toDF("cell", "copies"), "cell")
        cell_vectors = cell_vectors.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
        )
        grouped = cell_vectors.groupBy("cell", "block").cogroup(
            probes.groupBy("cell", "block")
        )
        return _rank_top_k(
            grouped.applyInArrow(search_cell, _CANDIDATE_SCHEMA), k
        ).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95
) -> DataFrame:
    """Build, calibrate and search an index, appending ``leaf_visits`` and ``calibrated_recall`` to the results.

    See ``VectorIndex.build`` and ``VectorIndex.search`` for how invalid and duplicate rows are handled.
    """
    index = VectorIndex.build(embeddings)
    leaf_visits, calibrated_recall = index.calibrate(queries, k, recall)
    neighbours = index.search(queries, k, leaf_visits)
    return neighbours.withColumns(
        {
            "leaf_visits": F.lit(leaf_visits),
            "calibrated_recall": F.lit(calibrated_recall),
        }
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    max_abs = F.greatest(
        F.abs(F.array_max("embedding")), F.abs(F.array_min("embedding"))
    )
    # NaN sorts above infinity. For an absent value, array_contains returns null exactly when the array has a null.
    has_no_nulls = F.array_contains("embedding", math.inf).isNotNull()
    return deduplicate_by_id(vectors, "vec_id").filter(
        has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``dim``. Indexed vectors are zero beyond that dimension."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix[:, :dim]


def _augment_vectors(vectors: np.ndarray, scale: float) -> np.ndarray:
    scaled = vectors / scale
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * points @ centroids.T, axis=1)


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``num_clusters`` centroids and each point's cluster label. Empty clusters are dropped."""
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        _, labels = np.unique(_assign_clusters(points, centroids), return_inverse=True)
        membership = np.eye(labels.max() + 1)[labels]
        centroids = membership.T @ points / membership.sum(axis=0)[:, None]
    return centroids, labels


def _fit_tree(sample: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
    scale = (
        float(np.hypot.reduce(sample, axis=1, initial=0).max()) if len(sample) else 1.0
    )
    points = _augment_vectors(sample, scale)
    rng = np.random.default_rng(0)
    centroids = [np.zeros(points.shape[1])]
    children = {}
    leaves = {}
    stack = [(0, np.arange(len(points)))]
    while stack:
        node, rows = stack.pop()
        num_clusters = min(branching, math.ceil(len(rows) / leaf_size))
        child_centroids, labels = (
            _k_means(points[rows], num_clusters, rng) if num_clusters > 1 else ((), ())
        )
        if len(child_centroids) > 1:
            children[node] = len(centroids), len(child_centroids)
            stack += [
                (len(centroids) + child, rows[labels == child])
                for child in range(len(child_centroids))
            ]
            centroids.extend(child_centroids)
        else:
            leaves[node] = len(leaves)
    nodes = range(len(centroids))
    first_child, child_counts = map(
        list, zip(*[children.get(node, (0, 0)) for node in nodes])
    )
    return KMeansTree(
        np.array(centroids),
        first_child,
        child_counts,
        [leaves.get(node, -1) for node in nodes],
        scale,
    )


class _CellLayout(NamedTuple):
    """The vector count, first cell and cell count of each leaf."""

    sizes: np.ndarray
    first_cell: np.ndarray
    cell_counts: np.ndarray


def _build_cell_layout(sizes: np.ndarray, cell_rows: int) -> _CellLayout:
    """Pack small adjacent leaves into shared cells and split oversized leaves across several."""
    first_cell = np.zeros(len(sizes), np.int64)
    cell = 0
    used_rows = 0
    for leaf, size in enumerate(sizes):
        if used_rows and used_rows + size > cell_rows:
            cell = cell + math.ceil(used_rows / cell_rows)
            used_rows = 0
        first_cell[leaf], used_rows = cell, used_rows + size
    return _CellLayout(sizes, first_cell, np.maximum(-(-sizes // cell_rows), 1))


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    tree: KMeansTree,
    layout: _CellLayout,
    leaf_visits: int,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query for each cell that contains any of the leaves it probes."""

    def select_leaves(point: np.ndarray) -> Iterator[int]:
        num_candidates = 0
        for num_probed, leaf in enumerate(tree.best_bins(point)):
            if num_probed >= leaf_visits and num_candidates > k:
                return
            num_candidates += layout.sizes[leaf]
            yield leaf

    for queries in (
        batch.slice(start, 256)
        for batch in batches
        for start in range(0, len(batch), 256)
    ):
        query_leaves = [
            sorted(select_leaves(point))
            for point in _to_matrix(queries["embedding"], tree.width)
        ]
        leaves = np.concatenate(query_leaves, dtype=np.int32)
        cell_counts = layout.cell_counts[leaves]
        rows = np.repeat(
            np.repeat(np.arange(len(query_leaves)), [len(ids) for ids in query_leaves]),
            cell_counts,
        )
        cells = concat_ranges(layout.first_cell[leaves], cell_counts)
        starts, lengths = find_runs(rows, cells)
        probes = queries.take(rows[starts]).add_column(
            0, "cell", pa.array(cells[starts], pa.int32())
        )
        yield probes.append_column(
            "leaves", to_list_array(lengths, np.repeat(leaves, cell_counts))
        )


def _top_k_in_cell(
    cell_vectors: pa.Table | pa.RecordBatch,
    query_ids: np.ndarray,
    queries: np.ndarray,
    probes: pa.ListArray | None,
    dim: int,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` vectors from the leaves in ``probes``, or from all leaves if it is None.

    Matrix multiplication may round identical vectors differently, so all candidates within the floating-point error
    bound of the top ``k`` are rescored by summing their components in a fixed order.
    """
    if not len(cell_vectors):
        return
    cell_vectors = cell_vectors.sort_by("leaf")
    ids = cell_vectors["vec_id"].to_numpy()
    leaves = cell_vectors["leaf"].to_numpy()
    vectors = _to_matrix(cell_vectors["embedding"], dim)
    tol = 4 * dim * np.finfo(float).eps * np.abs(vectors).max()
    for chunk in slices_by_size(np.full(len(queries), len(ids)), _MAX_SCORES_PER_BATCH):
        points = queries[chunk]
        scores = (
            points @ vectors.T
            if probes is None
            else _leaf_scores(points, probes[chunk], vectors, leaves)
        )
        scores[query_ids[chunk, None] == ids] = -np.inf
        kth = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        rows, columns = np.nonzero(
            (scores >= (kth - tol * np.abs(points).sum(axis=1))[:, None])
            & (scores > -np.inf)
        )
        exact_scores = sum(
            points[rows, component] * vectors[columns, component]
            for component in range(dim)
        )
        order = np.lexsort([ids[columns], -exact_scores, rows])
        starts, lengths = find_runs(rows)
        top_k = order[concat_ranges(starts, np.minimum(lengths, k))]
        arrays = [
            query_ids[chunk][rows[top_k]],
            ids[columns[top_k]],
            exact_scores[top_k],
            leaves[columns[top_k]],
        ]
        yield pa.record_batch(arrays, ["query_id", "vec_id", "score", "leaf"])


def _leaf_scores(
    points: np.ndarray, probes: pa.ListArray, vectors: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Compute each query's inner products with the vectors in its probed leaves. All other scores are ``-inf``."""
    scores = np.full((len(points), len(vectors)), -np.inf)
    probed_leaves = probes.flatten().to_numpy()
    order = np.argsort(probed_leaves, kind="stable")
    query_indices = np.repeat(
        np.arange(len(points)), probes.value_lengths().to_numpy()
    )[order]
    for start, count in zip(*find_runs(probed_leaves[order])):
        leaf = probed_leaves[order[start]]
        rows = query_indices[start : start + count]
        leaf_slice = slice(*np.searchsorted(leaves, [leaf, leaf + 1]))
        scores[rows, leaf_slice] = points[rows] @ vectors[leaf_slice].T
    return scores


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
