"""Suffix-array deduplication: remove all occurrences of any long byte string that is repeated in the corpus.

Repeats are detected from the longest common prefixes (LCP) of sorted suffixes, which ``collection_bwt`` builds
column by column. That takes one step per byte of the longest string, and each collection must fit in one task. The
corpus is therefore partitioned in a way that preserves every match:

1. Each window, a string of the minimum length, is keyed by its seed (minimizer): its substring with the smallest
   hash. Adjacent windows with the same seed form a segment, shorter than two windows. Equal windows have equal seeds.
2. Seeds are counted across the corpus. A segment whose seed occurs only once cannot contain a repeat.
3. The remaining segments are shuffled by seed. Duplicate segments are indexed once and marked as fully repeated.
   Every window of a segment contains its seed, so the seed's bytes are replaced by a short id in the collection.
4. A seed with too many distinct segments for one collection, such as one at the edge of a very common passage, is a
   hot key, flagged as ``crowded``. Its segments are split into single windows, each used as its own seed.

Hashes only determine how segments are grouped. Repeats are confirmed by comparing the actual bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.llm.arrays import (
    combine_hashes,
    eight_byte_view,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    rolling_minima,
    find_runs,
    mix64,
)
from lossbook.llm.collection_bwt import build_index
from lossbook.llm.files import resolve_folder_uri, resolve_filesystem
from lossbook.llm.frames import arrow_schema, deduplicate_by_id, stored
from lossbook.llm.shards import (
    ADDRESS_SCHEMA,
    COUNT_REQUEST_SCHEMA,
    KeyRouter,
    Shard,
    Shards,
    aggregate_key_counts,
    flatten_column,
    to_list_array,
    only_totals,
    build_responses,
)
from lossbook.llm.words import joined, encode_utf8, remove_spans
from lossbook.operators.skew import get_parallelism
from lossbook.sources.workspace import new_scratch_path

COLLECTION_BYTES = 2 << 20

_SEED_COUNT_SCHEMA = (
    f"{COUNT_REQUEST_SCHEMA}, variants array<int>, first_variant array<int>"
)
_SEED_FLAG_SCHEMA = f"{ADDRESS_SCHEMA}, shared array<boolean>, crowded array<boolean>"
_SEGMENT_SCHEMA = "seed long, content binary, seed_at int, copied boolean, shard long, start long, end long"
_SPAN_SCHEMA = "shard long, start long, end long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
_SCAN_BYTES = 1 << 15
_OFFSET_MASK = np.uint64((1 << 20) - 1)


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 400, crowded_at: int = 2048
) -> DataFrame:
    """Remove every byte covered by a window of ``min_length`` UTF-8 bytes that also occurs at another position.

    Occurrences may overlap within a document, but no match crosses a document boundary. Returns ``doc_id``, the
    original ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as half-open byte ranges, and the ``kept``
    bytes, which may begin or end mid-character. ``crowded_at`` is the maximum number of distinct segments per seed
    in a collection; it does not affect the result.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Rows with a null id are
    dropped, rows are deduplicated by id, empty input gives empty output, and other columns are ignored. Invalid
    UTF-8 is first converted to replacement characters.
    """
    if not 8 <= min_length <= 16_000:
        raise ValueError("The minimum length must be from 8 to 16,000 bytes")
    spark = docs.sparkSession
    shards = Shards(
        deduplicate_by_id(
            docs.select(
                F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
            )
        )
    )
    seed_counts = shards.map(
        partial(_count_seeds, window=min_length), _SEED_COUNT_SCHEMA
    ).groupBy("bucket")
    responses = [
        stored(
            seed_counts.applyInArrow(
                lambda requests: _classify_seeds(requests, crowded_at),
                _SEED_FLAG_SCHEMA,
            ),
            "seeds",
        )
    ]
    if not responses[0].where(F.array_contains("crowded", True)).isEmpty():
        window_counts = shards.map(
            partial(_count_hot_seed_windows, window=min_length),
            COUNT_REQUEST_SCHEMA,
            *responses,
        )
        # Not materialized, so that these responses and the segments reuse the same shuffle of the shards.
        responses.append(only_totals(aggregate_key_counts(window_counts, min_total=2)))

    segments = shards.map(
        partial(_shared_segments, window=min_length), _SEGMENT_SCHEMA, *responses
    )
    sorted_segments = segments.repartition(
        get_parallelism(spark), "seed"
    ).sortWithinPartitions("seed", "content")
    folder = resolve_folder_uri(spark, new_scratch_path(spark, "transforms"))
    span_schema = arrow_schema(_SPAN_SCHEMA)

    def find_repeats(batches):
        rows = (
            _Segment(*row)
            for batch in batches
            for row in zip(*batch.to_pydict().values())
        )
        for spans in batched(_find_repeated_spans(rows, min_length, folder), 50_000):
            yield pa.record_batch(list(np.array(spans, np.int64).T), schema=span_schema)

    return shards.map(
        _remove_shard_repeats,
        _RESULT_SCHEMA,
        stored(
            sorted_segments.mapInArrow(find_repeats, _SPAN_SCHEMA), "repeated-spans"
        ),
    )


class _Segment(NamedTuple):
    """A run of adjacent windows in a shard. ``content`` may be None if they are already known to be repeated."""

    seed: int
    content: bytes | None
    seed_at: int
    copied: bool
    shard: int
    start: int
    end: int


class _Segmentation:
    """A shard's windows, split into segments wherever the seed position changes."""

    def __init__(self, shard: Shard, window: int):
        self.shard, self.window = shard, window
        self.data, text_starts = joined(encode_utf8(shard.rows["text"]))
        seed_positions = _seed_positions(self.data, window, _seed_length(window))
        for start, end in zip(text_starts[:-1].tolist(), text_starts[1:].tolist()):
            seed_positions[max(start, end - window) : end] = -1
        starts, counts = find_runs(seed_positions)
        within_text = seed_positions[starts] >= 0
        self.starts = starts[within_text]
        self.window_counts = counts[within_text]
        self.ends = self.starts + self.window_counts + window - 1
        self.seed_at = seed_positions
        self.seeds = self.hashes(
            seed_positions[self.starts],
            seed_positions[self.starts] + _seed_length(window),
        )
        self.codes, self.keys = pd.factorize(self.seeds)
        self.route = KeyRouter(shard, self.keys)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.fromiter(
            (xxhash.xxh3_64_intdigest(self.data[a:b]) for a, b in zip(starts, ends)),
            np.uint64,
        )

    def verdict(self, flag_name: str) -> np.ndarray:
        return self.route.answers(self.shard.answers[0], flag_name)[self.codes]

    def crowded_windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offsets of windows with hot seeds, and their hashes factorized into codes and uniques."""
        is_hot = self.verdict("crowded")
        starts = concat_ranges(self.starts[is_hot], self.window_counts[is_hot])
        return starts, *pd.factorize(self.hashes(starts, starts + self.window))


def _seed_length(window: int) -> int:
    """Return the seed length. Longer seeds leave shorter strings to index, but produce more segments to shuffle."""
    return max(8, window * 5 // 8)


def _seed_positions(data: bytes, window: int, seed_length: int) -> np.ndarray:
    """Return the offset of the leftmost minimizer of the window at each byte, or -1 where no full window fits."""
    positions = np.full(len(data), -1, np.int32)
    offsets = np.arange(_SCAN_BYTES + window, dtype=np.uint64)
    for start in range(0, len(data) - window + 1, _SCAN_BYTES):
        byte_ngrams = eight_byte_view(data[start : start + _SCAN_BYTES + window - 1])[
            :-7
        ]
        hashes = rolling_hashes(mix64(byte_ngrams.copy()), seed_length, covered=8)
        minima = rolling_minima(
            hashes & ~_OFFSET_MASK | offsets[: len(hashes)], window - seed_length + 1
        )
        positions[start : start + len(minima)] = (minima & _OFFSET_MASK) + np.uint64(
            start
        )
    return positions


def _count_seeds(shard: Shard, window: int) -> dict:
    segments = _Segmentation(shard, window)
    hashes_by_seed = pd.Series(segments.hashes(segments.starts, segments.ends)).groupby(
        segments.codes
    )
    return segments.route.questions(
        key=segments.keys.view(np.int64),
        n=hashes_by_seed.size().to_numpy(np.int32),
        variants=hashes_by_seed.nunique().to_numpy(np.int32),
        first_variant=hashes_by_seed.first().to_numpy().astype(np.int32),
    )


def _classify_seeds(requests: pa.Table, crowded_at: int) -> pa.Table:
    """Flag repeated seeds as ``shared`` and hot seeds as ``crowded``.

    A seed's distinct segment count is estimated by an upper bound: each shard's first segment is deduplicated across
    shards, and its other distinct segments are assumed to be unique.
    """
    codes, _ = pd.factorize(flatten_column(requests, "key"))
    first_variant_counts = (
        pd.Series(flatten_column(requests, "first_variant"))
        .groupby(codes)
        .nunique()
        .to_numpy()
    )
    max_variants = first_variant_counts + np.bincount(
        codes, flatten_column(requests, "variants") - 1
    )
    return build_responses(
        requests,
        shared=np.bincount(codes, flatten_column(requests, "n"))[codes] > 1,
        crowded=max_variants[codes] > crowded_at,
    )


def _count_hot_seed_windows(shard: Shard, window: int) -> dict:
    _, codes, keys = _Segmentation(shard, window).crowded_windows()
    return KeyRouter(shard, keys).questions(
        key=keys.view(np.int64), n=np.bincount(codes).astype(np.int32)
    )


def _shared_segments(shard: Shard, window: int) -> dict:
    """Return each distinct segment that may contain a repeat, and the merged spans of duplicates without content."""
    segments = _Segmentation(shard, window)
    keep_unsplit = segments.verdict("shared") & ~segments.verdict("crowded")
    seeds = segments.seeds[keep_unsplit]
    starts = segments.starts[keep_unsplit]
    ends = segments.ends[keep_unsplit]
    if len(shard.answers) > 1:
        window_starts, codes, keys = segments.crowded_windows()
        is_shared = KeyRouter(shard, keys).totals(shard.answers[1])[codes] > 0
        seeds = np.append(seeds, keys[codes[is_shared]])
        starts = np.append(starts, window_starts[is_shared])
        ends = np.append(ends, window_starts[is_shared] + window)

    index_by_content: dict[bytes, int] = {}
    spans = enumerate(zip(starts, ends))
    first_indices = np.fromiter(
        (index_by_content.setdefault(segments.data[a:b], i) for i, (a, b) in spans),
        np.int64,
    )
    is_first = first_indices == np.arange(len(first_indices))
    duplicate_starts, duplicate_ends = merge_spans(starts[~is_first], ends[~is_first])
    return {
        "seed": np.append(
            seeds[is_first],
            combine_hashes(duplicate_starts.view(np.uint64), np.uint64(shard.number)),
        ).view(np.int64),
        "content": [*index_by_content, *[None] * len(duplicate_starts)],
        "seed_at": np.append(
            (segments.seed_at[starts] - starts)[is_first],
            np.zeros_like(duplicate_starts),
        ),
        "copied": np.append(
            np.bincount(first_indices, minlength=len(first_indices))[is_first] > 1,
            np.ones(len(duplicate_starts), bool),
        ),
        "shard": np.full(len(index_by_content) + len(duplicate_starts), shard.number),
        "start": np.append(starts[is_first], duplicate_starts),
        "end": np.append(ends[is_first], duplicate_ends),
    }


def _find_repeated_spans(
    segments: Iterable[_Segment], window: int, folder: str
) -> Iterator[tuple[int, int, int]]:
    """Yield the repeated spans in a stream of segments sorted by seed and content."""
    collection: list[_Segment] = []
    collection_bytes = 0
    for _, seed_group in groupby(segments, attrgetter("seed")):
        distinct: list[_Segment] = []
        for segment in seed_group:
            if distinct and segment.content == distinct[-1].content:
                distinct[-1] = distinct[-1]._replace(copied=True)
                yield segment.shard, segment.start, segment.end
            else:
                distinct.append(segment)
        yield from (
            (segment.shard, segment.start, segment.end)
            for segment in distinct
            if segment.copied
        )
        if not all(segment.copied for segment in distinct):
            candidates = [segment for segment in distinct if segment.content]
            collection += candidates
            collection_bytes += sum(len(segment.content) for segment in candidates)
        if collection_bytes >= COLLECTION_BYTES:
            yield from _find_spans_in_collection(collection, window, folder)
            collection, collection_bytes = [], 0
    if collection:
        yield from _find_spans_in_collection(collection, window, folder)


def _find_spans_in_collection(
    segments: list[_Segment], window: int, folder: str
) -> Iterator[tuple[int, int, int]]:
    """Yield the spans of windows whose suffix shares a window-length prefix with an adjacent suffix in sort order."""
    contents = _encode_seeds(segments, _seed_length(window))
    encoded_window = window - len(segments[0].content) + len(contents[0])
    index = build_index(contents, encoded_window, *resolve_filesystem(folder))
    matches_previous = np.append(index.common_prefixes >= encoded_window, False)
    positions = np.sort(
        index.positions[
            matches_previous[index.slots] | matches_previous[index.slots + 1]
        ]
    )
    starts, counts = find_runs(positions - np.arange(len(positions)))
    offsets = lengths_to_offsets([len(content) for content in contents])
    segment_indices = np.searchsorted(offsets, positions[starts], "right") - 1
    for segment_index, offset, count in zip(
        segment_indices, positions[starts] - offsets[segment_indices], counts
    ):
        segment = segments[segment_index]
        yield segment.shard, segment.start + offset, segment.start + offset + count + window - 1


def _encode_seeds(segments: list[_Segment], seed_length: int) -> list[bytes]:
    """Dictionary-encode the seed in each segment's content. Ids are prefixed with a byte that never occurs in UTF-8."""
    seed_ids: dict[bytes, int] = {}
    contents = []
    for content, start in ((segment.content, segment.seed_at) for segment in segments):
        seed_id = seed_ids.setdefault(
            content[start : start + seed_length], len(seed_ids)
        )
        contents.append(
            b"%b\xfe%05x%b" % (content[:start], seed_id, content[start + seed_length :])
        )
    return contents


def _remove_shard_repeats(shard: Shard) -> dict:
    data, text_starts = joined(encode_utf8(shard.rows["text"]))
    starts, ends = merge_spans(
        shard.answers[0]["start"].to_numpy(), shard.answers[0]["end"].to_numpy()
    )
    doc_indices = np.searchsorted(text_starts, starts, "right") - 1
    spans = pa.StructArray.from_arrays(
        [starts - text_starts[doc_indices], ends - text_starts[doc_indices]],
        ["start", "end"],
    )
    return {
        "doc_id": shard.rows["doc_id"],
        "n_bytes": np.diff(text_starts) - 1,
        "n_removed": np.bincount(doc_indices, ends - starts, len(shard.rows)).astype(
            np.int64
        ),
        "spans": to_list_array(
            np.bincount(doc_indices, minlength=len(shard.rows)), spans
        ),
        "kept": remove_spans(data, text_starts, starts, ends),
    }
