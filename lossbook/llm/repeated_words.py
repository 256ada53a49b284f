"""Substring deduplication with fixed-block anchors: keep the first occurrence of a passage and remove later ones.

Every text is split into non-overlapping blocks of half a window, so that every window contains one complete block,
its anchor. Then:

1. The anchors are indexed by hash and probed with every block-sized word n-gram in the corpus.
2. An anchor that matches at another position is extended left and right to each window that it anchors.
   Equal extensions are grouped to find their first occurrence. Occurrences are never compared pairwise, so the cost
   is linear in the number of times a passage occurs.
3. Extensions that are consecutive in both the duplicate and its source are merged into maximal repeats.

Extensions are compared by 128-bit fingerprints of their words.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lossbook.llm.arrays import combine_hashes, merge_spans, rolling_hashes, find_runs
from lossbook.llm.frames import deduplicate_by_id, stored
from lossbook.llm.shards import (
    ADDRESS_SCHEMA,
    KeyRouter,
    Shard,
    Shards,
    flatten_column,
    to_list_array,
    build_responses,
)
from lossbook.llm.words import TokenisedTexts, encode_utf8, remove_spans

_PROBE_SCHEMA = (
    f"{ADDRESS_SCHEMA}, key array<int>, anchor array<boolean>, recurs array<boolean>"
)
_HIT_SCHEMA = f"{ADDRESS_SCHEMA}, hit array<boolean>"
_EXTENSION_SCHEMA = f"{ADDRESS_SCHEMA}, key array<long>, tail array<long>, doc_id array<long>, start array<int>"
_SOURCE_SCHEMA = f"{ADDRESS_SCHEMA}, source_id array<long>, source_start array<int>"
_RESULT_SCHEMA = """
    n_words long, n_removed long,
    repeats array<struct<start: int, length: int, source_id: long, source_start: int>>
"""


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a run of ``window`` consecutive words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position. Windows may overlap and are matched against the original
    input. Returns the documents with the deduplicated ``text``, the original ``n_words``, ``n_removed``, and the
    ``repeats``: the zero-based start and length of each, in words, and the location of its first occurrence.

    Whitespace following a removed passage is also removed; all other whitespace is preserved. Texts without repeats,
    including null, empty and short ones, are returned unchanged. Rows with a null id are dropped, rows are
    deduplicated by id, empty input gives empty output, and result columns replace input columns of the same name.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    docs = deduplicate_by_id(docs.drop(*result_schema.names))
    shards = Shards(docs)
    probes = shards.map(partial(_build_probes, window=window), _PROBE_SCHEMA)
    hits = stored(
        probes.groupBy("bucket").applyInArrow(_match_anchors, _HIT_SCHEMA),
        "anchor-hits",
    )
    extensions = shards.map(
        partial(_build_extensions, window=window), _EXTENSION_SCHEMA, hits
    )
    sources = stored(
        extensions.groupBy("bucket").applyInArrow(
            _find_first_occurrences, _SOURCE_SCHEMA
        ),
        "repeat-sources",
    )
    return shards.map(
        partial(_rewrite_shard, window=window),
        StructType([*docs.schema, *result_schema]),
        hits,
        sources,
    )


class _Blocks:
    """A shard's word n-grams of half a window. Those starting at multiples of that length are anchors."""

    def __init__(self, shard: Shard, window: int):
        self.shard = shard
        self.window = window
        self.size = (window + 1) // 2
        self.words = TokenisedTexts(encode_utf8(shard.rows["text"]))
        self.owner = self.words.owners()
        self.place = (np.arange(len(self.owner)) - self.words.first[self.owner]).astype(
            np.int32
        )
        self.remaining = self.words.counts[self.owner] - self.place
        self.hashes = rolling_hashes(self.words.hashes(), self.size)
        self.starts = np.flatnonzero(
            (self.remaining >= self.size) & (self.place + self.remaining >= window)
        )
        self.is_anchor = self.place[self.starts] % self.size == 0
        self.codes, self.keys = pd.factorize(self.hashes[self.starts])
        self.route = KeyRouter(shard, self.keys)

    def doc_ids(self, word_indices: np.ndarray) -> np.ndarray:
        return (
            self.shard.rows["doc_id"]
            .to_numpy()
            .astype(np.int64)[self.owner[word_indices]]
        )


class _Extensions:
    """The windows around a shard's matched anchors. Only the first occurrence of each, its ``leader``, is shuffled."""

    def __init__(self, blocks: _Blocks):
        is_hit = blocks.route.answers(blocks.shard.answers[0], "hit")[blocks.codes]
        anchors = blocks.starts[is_hit & blocks.is_anchor, None]
        left_offsets = np.arange(blocks.size)[::-1]
        in_bounds = (blocks.place[anchors] >= left_offsets) & (
            blocks.remaining[anchors] + left_offsets >= blocks.window
        )
        self.starts = (anchors - left_offsets)[in_bounds]
        head_hashes = blocks.hashes[self.starts]
        tail_hashes = blocks.hashes[self.starts + blocks.window - blocks.size]
        self.leader, first_indices = pd.factorize(
            _first_occurrence_indices(head_hashes, tail_hashes)
        )
        self.leader_starts = self.starts[first_indices]
        self.heads = head_hashes[first_indices]
        self.tails = tail_hashes[first_indices]
        self.route = KeyRouter(blocks.shard, combine_hashes(self.heads, self.tails))


def _build_probes(shard: Shard, window: int) -> dict:
    """Build one probe per distinct block hash.

    A 32-bit key suffices within a bucket, since a collision only costs an extension that matches nothing.
    """
    blocks = _Blocks(shard, window)
    return blocks.route.questions(
        key=blocks.keys.astype(np.int32),
        anchor=np.bincount(blocks.codes[blocks.is_anchor], minlength=len(blocks.keys))
        > 0,
        recurs=np.bincount(blocks.codes) > 1,
    )


def _match_anchors(probes: pa.Table) -> pa.Table:
    """Flag repeated anchors. Every anchor matches itself, so a hit requires at least two occurrences."""
    codes, _ = pd.factorize(flatten_column(probes, "key"))
    probe_counts = np.bincount(codes, 1 + flatten_column(probes, "recurs"))[codes]
    return build_responses(
        probes, hit=flatten_column(probes, "anchor") & (probe_counts > 1)
    )


def _build_extensions(shard: Shard, window: int) -> dict:
    blocks = _Blocks(shard, window)
    extensions = _Extensions(blocks)
    return extensions.route.questions(
        key=extensions.heads.view(np.int64),
        tail=extensions.tails.view(np.int64),
        doc_id=blocks.doc_ids(extensions.leader_starts),
        start=blocks.place[extensions.leader_starts],
    )


def _find_first_occurrences(extensions: pa.Table) -> pa.Table:
    doc_ids = flatten_column(extensions, "doc_id")
    starts = flatten_column(extensions, "start")
    first_indices = _first_occurrence_indices(
        flatten_column(extensions, "key"), flatten_column(extensions, "tail"), doc_ids
    )
    return build_responses(
        extensions, source_id=doc_ids[first_indices], source_start=starts[first_indices]
    )


def _first_occurrence_indices(
    head_hashes: np.ndarray, tail_hashes: np.ndarray, *sort_keys: np.ndarray
) -> np.ndarray:
    """Return the index of each fingerprint's first occurrence, ordering by ``sort_keys`` if given."""
    order = np.lexsort([*sort_keys, tail_hashes, head_hashes])
    starts, lengths = find_runs(head_hashes[order], tail_hashes[order])
    first_indices = np.empty_like(order)
    first_indices[order] = np.repeat(order[starts], lengths)
    return first_indices


def _rewrite_shard(shard: Shard, window: int) -> dict:
    blocks = _Blocks(shard, window)
    extensions = _Extensions(blocks)
    source_ids = extensions.route.answers(shard.answers[1], "source_id")[
        extensions.leader
    ]
    source_starts = extensions.route.answers(shard.answers[1], "source_start")[
        extensions.leader
    ]
    is_duplicate = (source_ids != blocks.doc_ids(extensions.starts)) | (
        source_starts != blocks.place[extensions.starts]
    )
    starts = extensions.starts[is_duplicate]
    source_ids = source_ids[is_duplicate]
    source_starts = source_starts[is_duplicate]

    run_starts, run_lengths = find_runs(
        blocks.owner[starts],
        starts - np.arange(len(starts)),
        source_ids,
        starts - source_starts,
    )
    repeat_starts = starts[run_starts]
    lengths = run_lengths + window - 1
    repeats = pa.StructArray.from_arrays(
        [
            blocks.place[repeat_starts],
            lengths.astype(np.int32),
            source_ids[run_starts],
            source_starts[run_starts],
        ],
        ["start", "length", "source_id", "source_start"],
    )

    words = blocks.words
    doc_indices = blocks.owner[repeat_starts]
    num_docs = len(shard.rows)
    next_word_starts = np.append(words.starts, len(words.data))[repeat_starts + lengths]
    removed_spans = merge_spans(
        words.starts[repeat_starts],
        np.minimum(next_word_starts, words.text_starts[doc_indices + 1] - 1),
    )
    start_word_indices, end_word_indices = np.searchsorted(words.starts, removed_spans)
    null_mask = shard.rows["text"].is_null().to_numpy(zero_copy_only=False)
    return {
        **dict(zip(shard.rows.schema.names, shard.rows.columns)),
        "text": pa.array(
            remove_spans(words.data, words.text_starts, *removed_spans),
            pa.binary(),
            null_mask,
        ).view(pa.string()),
        "n_words": words.counts,
        "n_removed": np.bincount(
            blocks.owner[start_word_indices],
            end_word_indices - start_word_indices,
            num_docs,
        ).astype(np.int64),
        "repeats": to_list_array(np.bincount(doc_indices, minlength=num_docs), repeats),
    }
