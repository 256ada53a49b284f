"""Test the q-gram filter and banded alignment against a full alignment of every passage with every text."""

import random
import re

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import functions as F

from lossbook.llm.decontamination import (
    MatchTolerance,
    benchmark_matches,
    detect_contamination,
)
from lossbook.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    add_edge_cases,
    generate_text,
    read_sample_column,
)
from tests.support import counting_work, collect_sorted_rows

RESULT_COLUMNS = ("contaminated", "item_ids", "min_edits")
CLEAN_RESULT = (False, [], None)


def benchmark(spark, items: dict):
    return documents(spark, items).select(F.col("doc_id").alias("item_id"), "text")


def plain(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def to_normalised_code_points(text: str) -> np.ndarray:
    return np.array([ord(character) for character in plain(text)])


def min_edit_distance(passages: np.ndarray, text: np.ndarray) -> int:
    costs = np.zeros((len(passages), len(text) + 1), int)
    insertion_costs = np.arange(len(text) + 1)
    for characters in passages.T:
        next_costs = costs + 1
        next_costs[:, 1:] = np.minimum(
            next_costs[:, 1:], costs[:, :-1] + (text != characters[:, None])
        )
        costs = (
            np.minimum.accumulate(next_costs - insertion_costs, axis=1)
            + insertion_costs
        )
    return costs.min()


def brute_force_matches(
    texts: dict, items: dict, tolerance: MatchTolerance
) -> list[tuple]:
    matches = []
    for item_id, item_text in items.items():
        length = min(len(plain(item_text)), tolerance.passage_length)
        if length >= tolerance.min_length:
            passages = sliding_window_view(to_normalised_code_points(item_text), length)
            distances = {
                doc_id: min_edit_distance(passages, to_normalised_code_points(text))
                for doc_id, text in texts.items()
            }
            matches += [
                (doc_id, item_id, distance)
                for doc_id, distance in distances.items()
                if distance <= tolerance.edits(length)
            ]
    return sorted(matches)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Corrupt a test text with random insertions, deletions, substitutions or a mix of all three."""
    edit_types = rng.choice(
        [[(0, "z")], [(1, "")], [(1, "z")], [(0, "z"), (1, ""), (1, "z")]]
    )
    for _ in range(num_edits):
        offset, (num_deleted, inserted) = rng.randrange(len(text)), rng.choice(
            edit_types
        )
        text = text[:offset] + inserted + text[offset + num_deleted :]
    return text


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, large_sample_dir
):
    texts, items = (
        {
            row_id: plain(text)
            for row_id, text in read_sample_column(
                large_sample_dir, table, "text"
            ).items()
        }
        for table in ("documents", "benchmark")
    )
    expected = {
        doc_id: [item_id for item_id in sorted(items) if items[item_id] in text]
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        collect_by_id(benchmark_contamination(spark, large_sample_dir), "item_ids")
        == expected
    )


@pytest.mark.parametrize(
    "tolerance",
    [MatchTolerance(), MatchTolerance(40, 0.2, 10, 6)],
    ids=["default", "lenient"],
)
def test_matches_brute_force_near_edit_distance_threshold(spark, tolerance):
    rng = random.Random(7)
    items = {
        item_id: generate_text(item_id, num_words)
        for item_id, num_words in enumerate([2, 5, 9, 16, 17, 40])
    }
    quotes = [
        apply_random_edits(
            items[doc_id % 6], rng.randint(0, len(items[doc_id % 6]) // 6), rng
        )
        for doc_id in range(150)
    ]
    texts = {
        n: f"{generate_text(100 + n, n % 4)} {quote} {generate_text(400 + n, n % 3)}"
        for n, quote in enumerate(quotes)
    }
    expected = brute_force_matches(texts, items, tolerance)
    assert len(expected) > 40
    assert (
        collect_sorted_rows(
            benchmark_matches(
                documents(spark, texts), benchmark(spark, items), tolerance, 300
            )
        )
        == expected
    )


def test_verbatim_passages_are_found_at_every_offset(spark):
    item = plain(generate_text(3, 60))
    texts = {
        offset: f"{generate_text(offset, 1 + offset % 3)} {item[offset : offset + 100]} {generate_text(offset, 1)}"
        for offset in range(len(item) - 99)
    }
    matches_df = benchmark_matches(documents(spark, texts), benchmark(spark, {1: item}))
    assert len(texts) > 200
    assert collect_sorted_rows(matches_df) == [(offset, 1, 0) for offset in texts]


@pytest.mark.parametrize(
    "tolerance",
    [MatchTolerance(), MatchTolerance(40, 0.2, 10, 6)],
    ids=["default", "lenient"],
)
def test_edited_excerpts_match_brute_force_at_every_offset(spark, tolerance):
    rng = random.Random(11)
    item = plain(generate_text(4, 36))
    length = tolerance.passage_length
    excerpts = [
        item[offset : offset + length + rng.randint(-5, 15)]
        for offset in range(len(item) - length + 1)
    ]
    texts = {
        offset: apply_random_edits(excerpt, rng.randint(0, 14), rng)
        for offset, excerpt in enumerate(excerpts)
    }
    expected = brute_force_matches(texts, {1: item}, tolerance)
    assert 40 < len(expected) < len(texts)
    assert (
        collect_sorted_rows(
            benchmark_matches(
                documents(spark, texts), benchmark(spark, {1: item}), tolerance
            )
        )
        == expected
    )


def test_sharded_benchmark_stays_on_executors_and_scans_texts_once(
    spark, tmp_path, monkeypatch
):
    items = {item_id: generate_text(item_id, 30) for item_id in range(8)}
    documents(
        spark, {doc_id: items[doc_id % 8] for doc_id in range(200)}
    ).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    benchmark_df = benchmark(spark, items)
    with monkeypatch.context() as patch, counting_work(spark) as metrics:
        for collect_method in ("toLocalIterator", "toArrow", "toPandas"):
            patch.setattr(
                type(docs_df),
                collect_method,
                lambda *_: pytest.fail("The benchmark was fetched"),
            )
        matches_df = benchmark_matches(docs_df, benchmark_df, index_bytes=200)
    assert collect_sorted_rows(matches_df) == [
        (doc_id, doc_id % 8, 0) for doc_id in range(200)
    ]
    # One scan reads only the ids, and a second reads them with the texts.
    assert metrics["read"] < 3 * 200


def test_handles_edge_cases_reformatted_quotations_and_long_texts(spark):
    item = generate_text(0, 50)
    short_item = generate_text(1, 12)
    items = {1: item, 2: item, 3: None, 4: "", 5: "one", 6: short_item, 7: "ab" * 60}
    texts = EDGE_CASE_TEXTS | {
        1: f"Q: {item.upper().replace(' ', ',\n ')}?",
        2: f"{generate_text(2, 40_000)} {item[100:260]}",
        3: item[:60],
        4: short_item[:35],
        5: short_item[35:],
        6: "ab" * 40_000,
    }
    result_df = detect_contamination(
        add_edge_cases(documents(spark, texts)), add_edge_cases(benchmark(spark, items))
    )
    contaminated = {1: (True, [1, 2], 0), 2: (True, [1, 2], 0), 6: (True, [7], 0)}
    assert (
        collect_by_id(result_df, *RESULT_COLUMNS)
        == dict.fromkeys(texts, CLEAN_RESULT) | contaminated
    )


@pytest.mark.parametrize(
    ("texts", "items"),
    [
        ({}, {1: generate_text(1, 30)}),
        ({1: generate_text(1, 30)}, {}),
        ({1: None}, {1: generate_text(1, 30)}),
    ],
)
def test_empty_or_null_input_has_no_contamination(spark, texts, items):
    result_df = detect_contamination(documents(spark, texts), benchmark(spark, items))
    assert collect_by_id(result_df, *RESULT_COLUMNS) == dict.fromkeys(
        texts, CLEAN_RESULT
    )
