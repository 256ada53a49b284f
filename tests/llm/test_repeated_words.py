"""Test substring deduplication against SQL and brute-force sliding-window references."""

import random

import duckdb
import pyarrow as pa
import pytest

from lossbook.llm.queries import repeated_passages
from lossbook.llm.queries_sql import REPEATED_PASSAGES_SQL
from lossbook.llm.repeated_words import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    add_edge_cases,
    generate_text,
)
from tests.support import assert_same_table


def brute_force_deduplicate(texts: dict, window: int) -> dict:
    seen_ngrams, expected = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = (texts[doc_id] or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        expected[doc_id] = (
            len(words),
            len(removed_positions),
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ],
        )
    return expected


def assert_matches_brute_force(actual: dict, texts: dict, window: int) -> None:
    tokenised = {
        doc_id: (num_words, num_removed, (text or "").encode().split())
        for doc_id, (num_words, num_removed, text, _) in actual.items()
    }
    assert tokenised == brute_force_deduplicate(texts, window)
    for doc_id, (_, num_removed, text, repeats) in actual.items():
        assert num_removed or text == texts[doc_id]
        for start, length, source_id, source_start in map(dict.values, repeats):
            assert (source_id, source_start) < (doc_id, start)
            doc_words = texts[doc_id].encode().split()
            source_words = texts[source_id].encode().split()
            assert doc_words[start:][:length] == source_words[source_start:][:length]


def results(docs_df, window: int = 20) -> dict:
    return collect_by_id(
        remove_repeated_passages(docs_df, window),
        "n_words",
        "n_removed",
        "text",
        "repeats",
    )


def test_sample_documents_match_sql_reference(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_table(
            repeated_passages(spark, sample_dir),
            pa.table(connection.sql(REPEATED_PASSAGES_SQL)),
        )


def test_handles_edge_cases_and_repeats_at_every_offset(spark):
    passage = generate_text(0, 20)
    short_passage = generate_text(1, 19)
    long_passage = generate_text(2, 60)
    texts = EDGE_CASE_TEXTS | {
        doc_id: f"{generate_text(doc_id, doc_id)} <{doc_id} {passage} {doc_id}> {short_passage}"
        for doc_id in range(10, 31)
    }
    texts |= {
        40: f"{generate_text(40, 30_000)} {long_passage}",
        41: f" Before:\n{long_passage.replace(' ', '\t ')}  after.\n",
        42: long_passage,
    }
    actual = results(add_edge_cases(documents(spark, texts)))
    assert_matches_brute_force(actual, texts, 20)
    assert [actual[doc_id][1] for doc_id in range(10, 31)] == [0] + [20] * 20
    expected_repeat = {
        "start": 1,
        "length": 60,
        "source_id": 40,
        "source_start": 30_000,
    }
    assert actual[41][2:] == (" Before:\nafter.\n", [expected_repeat])


@pytest.mark.parametrize("window", [1, 7, 8])
def test_removes_overlapping_repeats_across_shards(sharded_spark, window):
    rng = random.Random(window)
    texts = {
        doc_id: " ".join(rng.choices(["a", "b", "B"], k=rng.randint(0, 120)))
        for doc_id in range(-30, 50)
    }
    texts |= dict.fromkeys(range(50, 90), texts[0])
    assert_matches_brute_force(
        results(documents(sharded_spark, texts), window), texts, window
    )


@pytest.mark.parametrize("texts", [{}, {1: None}], ids=["no documents", "no words"])
def test_handles_empty_or_null_input(spark, texts):
    assert results(documents(spark, texts)) == dict.fromkeys(texts, (0, 0, None, []))
