"""Test nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from lossbook.llm.neighbours import VectorIndex, nearest_neighbours
from lossbook.llm.queries import embedding_neighbours
from tests.llm.corpus import add_edge_cases, read_sample_column
from tests.support import assert_close_rows, make_df, collect_sorted_rows

EMBEDDINGS = StructType(
    [
        StructField("vec_id", LongType()),
        StructField("embedding", ArrayType(DoubleType())),
    ]
)
RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [1.0, -math.inf],
]


def embeddings(spark, vectors: dict):
    return make_df(
        spark,
        EMBEDDINGS,
        [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in vectors.items()],
    )


def brute_force_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        nearest_ids = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_sample_queries_meet_recall_target_with_exact_scores(spark, sample_dir):
    vectors = read_sample_column(sample_dir, "embeddings", "embedding")
    actual = collect_sorted_rows(
        embedding_neighbours(spark, sample_dir), *RESULT_COLUMNS
    )
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert len(actual) == len(expected)
    assert recall(actual, expected) >= 0.95
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[neighbour_id]), abs=1e-14
        )


def test_calibration_on_clustered_vectors_probes_few_leaves_and_generalises(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 12))[rng.integers(30, size=1_500)] + rng.normal(
        0, 0.15, (1_500, 12)
    )
    vectors = dict(enumerate((points * rng.uniform(0.8, 1.2, (1_500, 1))).tolist()))
    embeddings_df = embeddings(spark, vectors)
    index = VectorIndex.build(
        embeddings_df, branching=6, leaf_size=8, sample_values=9_600
    )
    queries_df = embeddings_df.filter("vec_id < 200")
    leaf_visits, calibration_recall = index.calibrate(queries_df, k=10, trials=100)
    assert index.vectors.count() == 1_500
    assert calibration_recall >= 0.95
    assert leaf_visits < index.tree.leaf_count / 4
    assert (
        recall(
            collect_sorted_rows(index.search(queries_df, 10, leaf_visits)),
            brute_force_neighbours(vectors, range(200), 10),
        )
        >= 0.9
    )


def test_probing_all_leaves_is_exact_with_skewed_leaf_and_ties(sharded_spark):
    rng = np.random.default_rng(2)
    vectors = {
        vec_id: [0.9, 0.7, 1.1] if vec_id % 3 == 0 else rng.normal(size=3).tolist()
        for vec_id in range(-20, 220)
    }
    embeddings_df = embeddings(sharded_spark, vectors)
    index = VectorIndex.build(embeddings_df, branching=3, leaf_size=10)
    neighbours_df = index.search(
        embeddings_df.filter(F.col("vec_id") % 5 == 0),
        7,
        index.tree.leaf_count,
        cell_values=90,
    )
    assert_close_rows(
        collect_sorted_rows(neighbours_df),
        brute_force_neighbours(vectors, range(-20, 220, 5), 7),
    )


def test_search_probes_more_leaves_until_it_has_enough_candidates(spark):
    embeddings_df = embeddings(
        spark, dict(enumerate(np.random.default_rng(3).normal(size=(120, 4)).tolist()))
    )
    neighbours_df = VectorIndex.build(embeddings_df, leaf_size=2).search(
        embeddings_df.filter("vec_id < 10"), k=15, leaf_visits=1
    )
    assert (
        collect_sorted_rows(neighbours_df.groupBy("query_id").count(), "count")
        == [(15,)] * 10
    )


def test_excludes_invalid_vectors_and_pads_short_vectors(spark):
    valid_vectors = {
        10: [1.0, 2.0, 3.0],
        12: [2.0],
        13: [-1.0, 0.0],
        15: [1e-200, 0.0, 0.0],
    }
    embeddings_df = add_edge_cases(
        embeddings(spark, dict(enumerate(INVALID_EMBEDDINGS)) | valid_vectors)
    )
    assert_close_rows(
        collect_sorted_rows(
            nearest_neighbours(embeddings_df, embeddings_df), *RESULT_COLUMNS
        ),
        brute_force_neighbours(valid_vectors, valid_vectors, 20),
    )


@pytest.mark.parametrize("vectors", [{}, {0: [1.0]}], ids=["none", "one"])
def test_returns_no_neighbours_without_candidates(spark, vectors):
    assert (
        collect_sorted_rows(
            nearest_neighbours(
                embeddings(spark, vectors), embeddings(spark, {0: [1.0]})
            ),
            *RESULT_COLUMNS,
        )
        == []
    )
