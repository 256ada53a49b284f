"""Test language identification on held-out documents and synthetic languages."""

import zlib

import numpy as np
import pytest

from lossbook.llm.language import LanguageDictionaries
from lossbook.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    add_edge_cases,
    generate_text,
    record,
    read_sample_column,
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ran", "pe"),
    "bb": ("ust", "ov", "esh", "yd", "ug"),
    "cc": ("да", "ли", "мо"),
}
RESULT_COLUMNS = ("lang_pred", "score", "rejected")


def make_labelled_records(languages=tuple(SYLLABLES)) -> list[dict]:
    return [
        record(doc_id, generate_text(doc_id, 80, SYLLABLES[lang]), lang=lang)
        for doc_id, lang in enumerate(languages * 12)
    ]


def test_accuracy_on_held_out_sample_documents(spark, large_sample_dir):
    actual = collect_by_id(
        document_languages(spark, large_sample_dir), "held_out", *RESULT_COLUMNS
    )
    languages = read_sample_column(large_sample_dir, "documents", "lang")
    assert actual.keys() == languages.keys()
    assert all(
        row[0] == (zlib.crc32(str(doc_id).encode()) % 4 == 2) and 0 <= row[2] <= 1
        for doc_id, row in actual.items()
    )
    assert (
        np.mean(
            [row[1] == languages[doc_id] for doc_id, row in actual.items() if row[0]]
        )
        > 0.99
    )
    assert np.mean([row[3] for row in actual.values()]) < 0.005


def test_handles_edge_cases_long_texts_and_unseen_scripts(spark):
    texts = EDGE_CASE_TEXTS | {
        100: "12 + 34 = 46 🙂",
        101: generate_text(1, 30, SYLLABLES["cc"]).upper(),
        102: f"{generate_text(2, 2_000, SYLLABLES['aa'])} {generate_text(3, 30_000, SYLLABLES['bb'])}",
        103: generate_text(4, 50, "αβγδεζηθ"),
    }
    docs_df = add_edge_cases(
        documents(
            spark, make_labelled_records() + [record(*item) for item in texts.items()]
        )
    )
    dictionaries = LanguageDictionaries.learn(
        docs_df.union(add_edge_cases(documents(spark, [record(200, "1", lang="x")])))
    )
    actual = collect_by_id(dictionaries.identify(docs_df), *RESULT_COLUMNS)
    assert list(dictionaries.samples) == list(SYLLABLES)
    assert len(actual) == 36 + len(texts)
    assert {actual[doc_id] for doc_id in (-(2**63), -7, -6, 100)} == {("und", 0, True)}
    assert [actual[doc_id][::2] for doc_id in (101, 102)] == [
        ("cc", False),
        ("bb", False),
    ]
    assert actual[103][0] in SYLLABLES and actual[103][2]


def test_tie_resolves_to_first_language_and_is_rejected(spark):
    identical_dictionaries = LanguageDictionaries(
        dict.fromkeys(["aa", "ab"], generate_text(0, 500).lower().encode())
    )
    assert collect_by_id(
        identical_dictionaries.identify(documents(spark, {1: generate_text(1, 50)})),
        *RESULT_COLUMNS,
    ) == {1: ("aa", 0, True)}


def test_single_language_uses_no_dictionary_baseline_and_caps_sample_size(spark):
    dictionaries = LanguageDictionaries.learn(
        documents(spark, make_labelled_records(("aa",))), dictionary_bytes=2_000
    )
    docs_df = documents(
        spark,
        {
            1: generate_text(50, 40, SYLLABLES["aa"]),
            2: generate_text(51, 40, SYLLABLES["cc"]),
        },
    )
    assert len(dictionaries.samples["aa"]) == 2_000
    assert collect_by_id(dictionaries.identify(docs_df), "lang_pred", "rejected") == {
        1: ("aa", False),
        2: ("aa", True),
    }


@pytest.mark.parametrize(
    "texts", [{}, {1: "some words"}], ids=["no documents", "no languages"]
)
def test_predicts_undetermined_without_language_labels(spark, texts):
    docs_df = documents(spark, texts)
    assert collect_by_id(
        LanguageDictionaries.learn(docs_df).identify(docs_df), *RESULT_COLUMNS
    ) == dict.fromkeys(texts, ("und", 0, True))
