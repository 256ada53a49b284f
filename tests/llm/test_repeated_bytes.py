"""Test the column-wise BWT against sorted suffixes, and byte deduplication against brute-force window counts."""

import hashlib
import random
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import pytest
from pyarrow.fs import LocalFileSystem

from lossbook.llm import collection_bwt
from lossbook.llm.queries import repeated_byte_spans
from lossbook.llm.repeated_bytes import remove_repeated_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    add_edge_cases,
    generate_text,
    read_sample_column,
)

RESULT_COLUMNS = ("n_bytes", "n_removed", "spans", "kept")


def brute_force_deduplicate(texts: dict, min_length: int) -> dict:
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        data[offset : offset + min_length]
        for data in encoded_texts.values()
        for offset in range(len(data) - min_length + 1)
    )
    expected = {}
    for doc_id, data in encoded_texts.items():
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - min_length + 1):
            if window_counts[data[offset : offset + min_length]] > 1:
                removal_mask[offset : offset + min_length] = b"\1" * min_length
        removed_runs = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(data)), removal_mask.__getitem__
            )
            if is_removed
        ]
        spans = [
            {"start": offsets[0], "end": offsets[-1] + 1} for offsets in removed_runs
        ]
        expected[doc_id] = (
            len(data),
            sum(removal_mask),
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        )
    return expected


@pytest.mark.parametrize("chunk_entries", [1, 7, 1 << 17])
@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\0abc\xc3\xfe"])
def test_bwt_and_lcp_array_match_naive_suffix_sort(
    tmp_path, monkeypatch, alphabet, chunk_entries
):
    monkeypatch.setattr(collection_bwt, "CHUNK_ENTRIES", chunk_entries)
    rng = random.Random(chunk_entries)
    strings = [
        b"",
        *[bytes(rng.choices(alphabet, k=rng.randint(1, 18))) for _ in range(12)],
    ]
    strings += strings[:3]
    index = collection_bwt.build_index(strings, 4, LocalFileSystem(), str(tmp_path))

    suffixes = sorted(
        (string[offset:], n, offset)
        for n, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )
    expected_bwt = [
        strings[n][offset - 1] if offset else collection_bwt.END_MARK
        for _, n, offset in suffixes
    ]
    expected_positions = {
        slot: sum(map(len, strings[:n])) + offset
        for slot, (suffix, n, offset) in enumerate(suffixes)
        if len(suffix) >= 4
    }
    assert index.transform.tolist() == expected_bwt
    assert index.common_prefixes.tolist() == [
        0,
        *[len(commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)],
    ]
    assert dict(zip(index.slots, index.positions)) == expected_positions
    assert not list(tmp_path.iterdir())


def test_sample_documents_match_brute_force(spark, sample_dir):
    texts = read_sample_column(sample_dir, "documents", "text")
    expected = {
        doc_id: (
            num_bytes,
            num_removed,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (
            num_bytes,
            num_removed,
            spans,
            retained_bytes,
        ) in brute_force_deduplicate(texts, 400).items()
    }
    assert (
        collect_by_id(
            repeated_byte_spans(spark, sample_dir),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )


def test_handles_edge_cases_and_repeats_at_length_threshold(spark):
    passage, short_passage, split_passage = (
        generate_text(seed, 200, "abcdefgh")[:length]
        for seed, length in ((1, 400), (2, 399), (3, 500))
    )
    texts = EDGE_CASE_TEXTS | {
        1: passage,
        2: f"{generate_text(4, 30_000)}<{passage}",
        3: f"<{short_passage}>",
        4: f"[{short_passage}]",
        5: "y" * 400,
    }
    texts |= {
        6: "z" * 401,
        7: split_passage[:250],
        8: split_passage[250:],
        9: f"{split_passage[:250]}\n{split_passage[250:]}",
        10: split_passage,
    }
    texts |= {11: f"é{split_passage[::-1]}é", 12: f"©{split_passage[::-1]}è"}
    actual = collect_by_id(
        remove_repeated_bytes(add_edge_cases(documents(spark, texts))), *RESULT_COLUMNS
    )
    assert actual == brute_force_deduplicate(texts, 400)
    assert [actual[doc_id][1] for doc_id in range(1, 12)] == [
        400,
        400,
        0,
        0,
        0,
        401,
        0,
        0,
        0,
        0,
        502,
    ]


def test_length_threshold_counts_bytes_not_words(spark):
    short_words, long_words = (
        " ".join(f"{stem}{i:02d}" for i in range(60)) for stem in ("ab", "abcdef")
    )
    texts = {
        1: f"<{short_words}>",
        2: f"[{short_words}]",
        3: f"<{long_words}>",
        4: f"[{long_words}]",
    }
    actual = collect_by_id(
        remove_repeated_bytes(documents(spark, texts)), "n_bytes", "n_removed"
    )
    assert actual == {1: (301, 0), 2: (301, 0), 3: (541, 539), 4: (541, 539)}


@pytest.mark.parametrize("crowded_at", [2, 2_048], ids=["crowded", "ordinary"])
def test_removes_frequent_passages_and_duplicates_across_shards(
    sharded_spark, crowded_at
):
    rng = random.Random(6)
    passage = generate_text(0, 40)
    quotes = {
        doc_id: passage[rng.randint(0, 60) :][: rng.randint(20, 200)]
        for doc_id in range(1, 90)
    }
    texts = {
        doc_id: generate_text(doc_id, 9) + quote + generate_text(-doc_id, 5)
        for doc_id, quote in quotes.items()
    }
    texts |= dict.fromkeys(range(100, 150), generate_text(100, 30)) | {
        doc_id: generate_text(doc_id, 60, "a") for doc_id in range(200, 210)
    }
    result_df = remove_repeated_bytes(
        documents(sharded_spark, texts), min_length=32, crowded_at=crowded_at
    )
    assert collect_by_id(result_df, *RESULT_COLUMNS) == brute_force_deduplicate(
        texts, 32
    )


@pytest.mark.parametrize("texts", [{}, {1: None}], ids=["no documents", "no bytes"])
def test_handles_empty_or_null_input(spark, texts):
    assert collect_by_id(
        remove_repeated_bytes(documents(spark, texts)), *RESULT_COLUMNS
    ) == brute_force_deduplicate(texts, 400)
