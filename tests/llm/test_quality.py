"""Test the factorisation machine against its definition, and the quality classifier on held-out documents."""

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lossbook.llm.factorisation import FactorisationMachine, SparseRows
from lossbook.llm.quality import QualityModel
from lossbook.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    add_edge_cases,
    generate_text,
    record,
    read_sample_column,
)


def test_linear_time_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(4, 9)))
    features = np.array([0, 2, 3, 7, 8])
    values = rng.normal(0, 0.5, 5)
    scaled_factors = model.factors[:, features] * values
    log_odds = (
        0.3
        + model.weights[features] @ values
        + sum(a @ b for a, b in combinations(scaled_factors.T, 2))
    )
    rows = SparseRows(np.array([0, 5]), features, values)
    assert model.probabilities(rows)[0] == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_factorisation_machine_learns_xor():
    rows = SparseRows(
        np.arange(0, 9, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8)
    )
    xor_labels = np.array([0.0, 1.0, 1.0, 0.0])
    assert FactorisationMachine.fit(rows, xor_labels, 4).probabilities(
        rows
    ) == pytest.approx(xor_labels, abs=0.05)


def test_per_class_recall_on_held_out_sample_documents(spark, large_sample_dir):
    actual = collect_by_id(
        quality_scores(spark, large_sample_dir), "held_out", "predicted"
    )
    labels = read_sample_column(large_sample_dir, "labels", "quality")
    assert (
        actual.keys()
        == read_sample_column(large_sample_dir, "documents", "lang").keys()
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, (held_out, _) in actual.items()
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    actual[doc_id][1] == quality
                    for doc_id in labels
                    if actual[doc_id][0] and labels[doc_id] == quality
                ]
            )
            > 0.97
        )


def test_scores_edge_cases_and_detects_spam_at_end_of_long_text(spark):
    def generate_spam(seed: int, num_words: int) -> str:
        """Generate synthetic low-quality text with upper-case words and excessive punctuation."""
        return generate_text(seed, num_words).upper().replace(" ", "!!! ")

    texts = {
        doc_id: generate_text(doc_id, 80) if doc_id % 2 else generate_spam(doc_id, 80)
        for doc_id in range(60)
    }
    texts |= EDGE_CASE_TEXTS | {
        100: f"{generate_text(1, 500)} {generate_spam(2, 40_000)}",
        101: texts[1],
        102: generate_text(102, 90),
    }
    docs_df = add_edge_cases(documents(spark, texts))
    labels_df = docs_df.filter("doc_id BETWEEN -7 AND 59").selectExpr(
        "doc_id", "if(doc_id < 0, NULL, doc_id % 2) AS quality"
    )
    model = QualityModel.fit(
        docs_df, labels_df, ["n_chars"], max_rows=50, max_bytes=30_000
    )
    actual = collect_by_id(model.score(docs_df), "score", "predicted")
    assert actual.keys() == texts.keys()
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for score, predicted in actual.values()
    )
    assert [actual[doc_id][1] for doc_id in (*range(60), 100, 102)] == [0, 1] * 31
    assert actual[101] == actual[1]


def test_classifies_identical_texts_by_metadata(spark):
    docs_df = documents(
        spark,
        [
            record(doc_id, "same text", source="good" if doc_id % 2 else None)
            for doc_id in range(20)
        ],
    )
    labels_df = docs_df.filter("doc_id < 10").withColumn("quality", F.col("doc_id") % 2)
    predicted = collect_by_id(
        QualityModel.fit(docs_df, labels_df, ["source"]).score(docs_df), "predicted"
    )
    assert predicted == {doc_id: doc_id % 2 for doc_id in range(20)}


@pytest.mark.parametrize(
    "texts", [{}, {1: "a b", 2: None}], ids=["no documents", "no labels"]
)
def test_scores_default_to_one_half_without_valid_labels(spark, texts):
    docs_df = documents(spark, texts)
    model = QualityModel.fit(docs_df, docs_df.withColumn("quality", F.lit(7)))
    assert collect_by_id(model.score(docs_df), "score", "predicted") == dict.fromkeys(
        texts, (0.5, 1)
    )
