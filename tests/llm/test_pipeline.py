"""Test that each corpus pipeline stage takes effect and leaves clean documents unchanged."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lossbook.llm.frames import stored
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    add_edge_cases,
    generate_text,
    record,
)
from tests.support import collect_sorted_rows

ITEM = generate_text(1_000, 18)
PASSAGE = generate_text(1_001, 60)


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_filters_deduplicates_and_mixes_documents(spark, folder):
    clean_texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(24)} | {
        30: generate_text(30, 4_000),
        31: f"{generate_text(31, 90)} {PASSAGE}",
    }
    dirty_texts = {
        40: "1234 5678",
        41: clean_texts[3],
        42: f"{clean_texts[30]} again",
        43: f"{generate_text(43, 100)} {PASSAGE} end",
        44: PASSAGE,
        45: f"{generate_text(45, 100)} {ITEM}",
    }
    texts = clean_texts | dirty_texts
    rows = [
        record(doc_id, text, lang="aa", source="web" if doc_id % 5 else "books")
        for doc_id, text in texts.items()
    ]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.main([folder, f"{folder}/mix"])
    mix_df = spark.read.parquet(f"{folder}/mix")
    expected = clean_texts | {43: f"{generate_text(43, 100)} end"}
    actual = collect_by_id(mix_df.filter("epoch = 0"), "text", "n_chars")
    assert actual == {doc_id: (text, len(text)) for doc_id, text in expected.items()}
    assert mix_df.filter("source = 'books'").count() / mix_df.count() == pytest.approx(
        6**0.5 / (6**0.5 + 21**0.5), abs=0.1
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", set(EDGE_CASE_TEXTS)),
        ("simhash_near_dedup", {-7, -6}),
        ("substring_dedup", set()),
        ("benchmark_decontamination", set()),
    ],
)
def test_filter_stage_preserves_columns_on_edge_cases(
    sharded_spark, folder, name, dropped
):
    clean_records = [
        record(
            doc_id,
            generate_text(doc_id, 20_000 if doc_id == 1 else 100),
            lang="aa" if doc_id else None,
        )
        for doc_id in range(12)
    ]
    docs_df = add_edge_cases(
        documents(
            sharded_spark,
            clean_records + [record(*item) for item in EDGE_CASE_TEXTS.items()],
        )
    )
    filtered_df = stored(
        dict(corpus_pipeline.STAGES)[name](sharded_spark, docs_df, folder), name
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert (
        collect_by_id(filtered_df, "text").keys()
        == {*range(12), *EDGE_CASE_TEXTS} - dropped
    )
    assert set(
        collect_sorted_rows(
            filtered_df, *[f"`{column}`" for column in CONFLICTING_COLUMN_NAMES]
        )
    ) == {("clash",) * len(CONFLICTING_COLUMN_NAMES)}


def test_mixing_stage_handles_edge_cases(spark, folder):
    mix_df = corpus_pipeline.STAGES[-1][1](
        spark, add_edge_cases(documents(spark, EDGE_CASE_TEXTS)), folder
    )
    assert collect_by_id(mix_df.filter("epoch = 0"), "text") == EDGE_CASE_TEXTS


def test_empty_corpus(spark, folder):
    documents(spark, {}).write.parquet(f"{folder}/documents.parquet")
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, folder), "doc_id", "position")
        == []
    )
