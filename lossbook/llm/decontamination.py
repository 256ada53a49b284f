"""Benchmark decontamination: find documents that contain an exact or approximate match of a benchmark item.

A passage is a window of an item, at any offset. By the q-gram lemma (Jokinen and Ukkonen, 1991), a text that contains a
passage of m characters with at most k edits shares at least m + 1 - q * (k + 1) of its q-grams, and these lie on k + 1
adjacent diagonals. Each item's q-grams are therefore indexed once, and shared q-grams are counted in a sliding window
over overlapping diagonal bands. Windows that reach the threshold are verified by banded alignment. The filter has no
false negatives.

Both sides are lowercased, and every run of characters other than letters, marks and digits is collapsed to one space.
"""

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    find_runs,
    slices_by_size,
)
from lossbook.llm.files import resolve_folder_uri, resolve_filesystem
from lossbook.llm.frames import arrow_schema, deduplicate_by_id, stored
from lossbook.llm.words import text_slices
from lossbook.sources.workspace import new_scratch_path

_MATCH_SCHEMA = "doc_id long, item_id long, edits int"
_PART_SCHEMA = "item_id array<long>, text array<string>"
_SPACE, _NOTHING = 0x20, 0
_SLICE_BYTES = 1 << 20
_SLICES_PER_BATCH = 8
_SCAN_CHARACTERS = 1 << 16
_MAX_HITS_PER_BATCH = 1 << 20
_MAX_WINDOWS_PER_BATCH = 1 << 18
_MAX_REGIONS_PER_BATCH = 1 << 12


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for approximate matching.

    Any ``passage_length`` consecutive characters of an item are a passage; a shorter item is a single passage.
    A match allows up to ``edit_rate`` edits per character. Items under ``min_length`` characters, such as "yes", are
    too short to indicate contamination. ``q`` only affects speed, and is reduced to keep the q-gram bound positive.
    """

    passage_length: int = 100
    edit_rate: float = 0.08
    min_length: int = 20
    q: int = 10

    def __post_init__(self):
        if not (
            0 <= self.edit_rate < 0.5
            and 2 <= self.min_length <= self.passage_length
            and self.q >= 1
        ):
            raise ValueError(f"{self} cannot be searched for")

    def edits(self, length: int) -> int:
        return math.floor(length * self.edit_rate + 1e-9)

    def gram_length(self, length: int) -> int:
        return min(self.q, length // (self.edits(length) + 1))


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    index_bytes: int = 1 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and the minimum ``edits`` wherever a document matches a passage of an item.

    The benchmark is written to the shared folder in parts of about ``index_bytes``. Tasks read the documents once and
    index one part at a time. Null and empty texts on either side match nothing, and long texts are searched in full.
    Items without an id are reported with a null id. Documents are deduplicated by id, and those with a null id are
    dropped. Empty input returns no rows, and other columns are ignored.
    """
    texts = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    texts = texts.withColumn("text", F.make_valid_utf8("text"))
    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    ).distinct()
    folder = _write_benchmark_parts(
        items.filter(F.col("text").isNotNull()), index_bytes
    )
    matches = stored(
        texts.mapInArrow(
            partial(_scan, folder=folder, tolerance=tolerance), _MATCH_SCHEMA
        ),
        "benchmark-matches",
    )
    return matches.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return a ``contaminated`` flag, the sorted matching ``item_ids`` and ``min_edits`` for every ``doc_id``.

    Nulls and duplicates are handled as in ``benchmark_matches``. A clean document has no item ids and a null distance.
    """
    matches_by_doc = benchmark_matches(docs, benchmark, tolerance).groupBy("doc_id")
    summary = matches_by_doc.agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.min("edits").alias("min_edits"),
    )
    doc_ids = docs.select(F.col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.join(summary, "doc_id", "left").select(
        "doc_id",
        F.col("min_edits").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
        "min_edits",
    )


def _write_benchmark_parts(items: DataFrame, part_bytes: int) -> str:
    """Write the items to a new folder and return its URI. A file exceeds ``part_bytes`` by less than its last item."""
    spark = items.sparkSession
    schema = arrow_schema(_PART_SCHEMA)

    def pack_parts(batches):
        for part in (
            batch[span]
            for batch in batches
            for span in text_slices(batch["text"], part_bytes)
        ):
            yield pa.RecordBatch.from_pylist([part.to_pydict()], schema)

    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    folder = new_scratch_path(spark, "benchmark-parts")
    items.repartition(total_bytes // part_bytes + 1).mapInArrow(
        pack_parts, _PART_SCHEMA
    ).write.option("maxRecordsPerFile", 1).parquet(folder)
    return resolve_folder_uri(spark, folder)


def _normalise_texts(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the normalised texts, and their start offsets plus the end offset."""
    lowered = [f"{text or ''} ".lower() for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    unique_codes = np.flatnonzero(np.bincount(codes))
    lookup = np.zeros(codes.max(initial=0) + 1, np.uint32)
    lookup[unique_codes] = [
        code if unicodedata.category(chr(code))[0] in "LMN" else _SPACE
        for code in unique_codes
    ]
    codes = lookup.take(codes)
    is_space = codes == _SPACE
    extra_spaces = np.flatnonzero(is_space & np.roll(is_space, 1))
    offsets = lengths_to_offsets([len(text) for text in lowered])
    return np.delete(codes, extra_spaces), offsets - np.searchsorted(
        extra_spaces, offsets
    )


class _CandidateRegions(NamedTuple):
    """Candidate matches: ``places`` are passage offsets in the items, ``positions`` are band offsets in the texts."""

    texts: np.ndarray
    items: np.ndarray
    places: np.ndarray
    positions: np.ndarray
    shared_grams: np.ndarray


class _QGramIndex:
    """An inverted index from q-gram hash to offsets in the items. A hash collision can only inflate a count."""

    def __init__(
        self,
        q: int,
        items: list[np.ndarray],
        item_ids: list[list[int]],
        tolerance: MatchTolerance,
    ):
        self.q, self.item_ids = q, item_ids
        sizes = np.array([len(item) for item in items])
        self.characters = np.concatenate(items)
        self.starts = lengths_to_offsets(sizes)
        self.lengths = np.minimum(sizes, tolerance.passage_length)
        self.budgets = np.array([tolerance.edits(length) for length in self.lengths])
        self.bounds = self.lengths + 1 - q * (self.budgets + 1)
        # Bands start every ``step`` diagonals and are two steps wide, so any k + 1 adjacent diagonals fit in one band.
        self.step = max(int(self.budgets.max()), 1)

        item_indices = np.repeat(np.arange(len(items), dtype=np.int32), sizes - q + 1)
        item_pos = concat_ranges(self.starts[:-1], sizes - q + 1).astype(np.int32)
        hashes = self._hashes(self.characters)[item_pos]
        order = np.argsort(hashes)
        self.owners = item_indices[order]
        self.places = item_pos[order]
        self.first, self.counts = (
            array.astype(np.int32) for array in find_runs(hashes[order])
        )
        self.grams = hashes[order[self.first]]
        self.shift = np.uint64(60 - len(self.grams).bit_length())
        self.occupied = np.zeros(1 << 64 - int(self.shift), bool)
        self.occupied[self.grams >> self.shift] = True

    def matches(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item id, edit distance) for matches in normalised texts, including each pair's best."""
        for shared_grams in self._stretches(codes):
            for regions in self._regions(*self._bands(*shared_grams), offsets):
                for text, item, edits in zip(*self._closest(codes, offsets, regions)):
                    yield from (
                        (text, item_id, edits) for item_id in self.item_ids[item]
                    )

    def _stretches(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield shared q-grams in chunks that overlap by the longest match. Chunks with too many hits are halved."""
        overlap = int(self.lengths.max()) + self.step
        pending = [
            (offset, offset + _SCAN_CHARACTERS + overlap)
            for offset in range(0, len(codes), _SCAN_CHARACTERS)
        ]
        while pending:
            start, end = pending.pop()
            text_pos, grams = self._shared_grams(codes[start:end])
            if (
                self.counts[grams].sum() > _MAX_HITS_PER_BATCH
                and end - start > 4 * overlap
            ):
                middle = (start + end - overlap) // 2
                pending += [(start, middle + overlap), (middle, end)]
            else:
                yield start + text_pos, grams

    def _hashes(self, codes: np.ndarray) -> np.ndarray:
        return rolling_hashes(codes.astype(np.uint64), self.q)

    def _shared_grams(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = self._hashes(codes)
        text_pos = np.flatnonzero(
            self.occupied.take((hashes >> self.shift).view(np.int64))
        )
        grams = np.minimum(
            np.searchsorted(self.grams, hashes[text_pos]), len(self.grams) - 1
        )
        is_shared = self.grams[grams] == hashes[text_pos]
        return text_pos[is_shared], grams[is_shared]

    def _bands(
        self, text_pos: np.ndarray, grams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bands that reach the q-gram threshold over their whole item, and their hits, both sorted.

        A band is packed as (item index, first step) and a hit as (band index, item position), with 32 bits per field.
        """
        postings = concat_ranges(self.first[grams], self.counts[grams])
        item_pos = self.places[postings]
        diagonals = (
            np.repeat(text_pos + len(self.characters), self.counts[grams]) - item_pos
        )
        band_keys = (
            self.owners[postings].astype(np.int64) << 32 | diagonals // self.step
        )
        order = np.argsort(band_keys)
        run_starts, counts = find_runs(band_keys[order])
        bands = band_keys[order[run_starts]]
        counts[:-1] += np.where(np.diff(bands) == 1, counts[1:], 0)
        selected = np.flatnonzero(counts >= self.bounds[bands >> 32])
        band_indices = np.repeat(np.arange(len(selected)), counts[selected])
        return bands[selected], np.sort(
            band_indices << 32
            | item_pos[order[concat_ranges(run_starts[selected], counts[selected])]]
        )

    def _regions(
        self, bands: np.ndarray, hits: np.ndarray, offsets: np.ndarray
    ) -> Iterator[_CandidateRegions]:
        """Yield batches of the band windows that reach the q-gram threshold, paired with each text they overlap."""
        run_starts, counts = self._windows(bands, hits)
        for span in slices_by_size(counts, _MAX_WINDOWS_PER_BATCH):
            windows = concat_ranges(run_starts[span], counts[span])
            items, steps = np.divmod(bands[windows >> 32], 1 << 32)
            item_pos, lengths = windows & 0xFFFFFFFF, self.lengths[items]
            text_pos = steps * self.step - len(self.characters) + item_pos
            hit_counts = np.searchsorted(
                hits, windows + lengths - self.q, "right"
            ) - np.searchsorted(hits, windows)

            first_text = np.maximum(np.searchsorted(offsets, text_pos, "right") - 1, 0)
            text_counts = (
                np.searchsorted(offsets[:-1], text_pos + lengths + 2 * self.step)
                - first_text
            )
            columns = (
                np.repeat(column, text_counts)
                for column in (items, item_pos, text_pos, hit_counts)
            )
            yield _CandidateRegions(concat_ranges(first_text, text_counts), *columns)

    def _windows(
        self, bands: np.ndarray, hits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each run of windows that reach the threshold and share their first hit."""
        items = bands[hits >> 32] >> 32
        item_pos = hits & 0xFFFFFFFF
        band_bases = hits - item_pos
        lengths = self.lengths[items]
        last_hit = np.arange(len(hits)) + self.bounds[items] - 1
        min_start = np.maximum(
            hits.take(last_hit, mode="clip") + self.q - lengths,
            band_bases + self.starts[items],
        )
        min_start[1:] = np.maximum(min_start[1:], hits[:-1] + 1)
        max_start = np.minimum(hits, band_bases + self.starts[items + 1] - lengths)
        is_valid = (last_hit < len(hits)) & (min_start <= max_start)
        return min_start[is_valid], (max_start - min_start + 1)[is_valid]

    def _closest(
        self, codes: np.ndarray, offsets: np.ndarray, regions: _CandidateRegions
    ) -> tuple[np.ndarray, ...]:
        """Return the text, item and minimum edit distance of each pair that has a region within the edit budget.

        Each pair's region with the most shared q-grams is aligned first, giving an upper bound. Other regions are
        pruned unless both the q-gram lemma and the overlap with their neighbours in the band allow a lower distance.
        """
        order = np.lexsort(
            (
                regions.places,
                regions.positions - regions.places,
                regions.items,
                regions.texts,
            )
        )
        texts, items, item_pos, text_pos, hit_counts = (
            column[order] for column in regions
        )
        lengths = self.lengths[items]
        edits = self.budgets[items] + 1

        def align_regions(indices: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            distances = np.empty(len(indices), np.int32)
            for start in range(0, len(indices), _MAX_REGIONS_PER_BATCH):
                span = slice(start, start + _MAX_REGIONS_PER_BATCH)
                batch = indices[span]
                text_bounds = offsets[texts[batch]], offsets[texts[batch] + 1] - 1
                distances[span] = self._align(
                    codes, item_pos[batch], sizes[span], text_pos[batch], *text_bounds
                )
            return distances

        pair_starts, counts = find_runs(texts, items)
        top_regions = np.lexsort((-hit_counts, items, texts))[pair_starts]
        edits[top_regions] = np.minimum(
            edits[top_regions], align_regions(top_regions, lengths[top_regions])
        )
        upper_bounds = np.repeat(edits[top_regions], counts)
        candidates = np.flatnonzero(
            (upper_bounds > 0) & (hit_counts >= lengths + 1 - self.q * upper_bounds)
        )

        group_keys = texts, items, text_pos - item_pos, item_pos // (lengths // 2)
        group_starts, group_sizes = find_runs(
            *(column[candidates] for column in group_keys)
        )
        left = candidates[group_starts]
        right = candidates[group_starts + group_sizes - 1]
        overlap_edits = align_regions(
            right, item_pos[left] + lengths[left] - item_pos[right]
        )
        candidates = candidates[
            np.repeat(overlap_edits, group_sizes) < upper_bounds[candidates]
        ]
        edits[candidates] = align_regions(candidates, lengths[candidates])

        min_edits = np.minimum.reduceat(edits, pair_starts)
        is_match = min_edits <= self.budgets[items[pair_starts]]
        return (
            texts[pair_starts[is_match]],
            items[pair_starts[is_match]],
            min_edits[is_match],
        )

    def _align(
        self,
        codes: np.ndarray,
        item_pos: np.ndarray,
        lengths: np.ndarray,
        text_pos: np.ndarray,
        text_starts: np.ndarray,
        text_ends: np.ndarray,
    ) -> np.ndarray:
        """Return each passage's minimum edit distance to a substring of its text, within k diagonals of its band."""
        width = 4 * self.step
        indices = text_pos - self.step + np.arange(lengths.max() + width)[:, None]
        text = np.where(
            (indices >= text_starts) & (indices < text_ends),
            codes.take(indices, mode="clip"),
            _NOTHING,
        )
        passages = self.characters.take(
            item_pos + np.arange(lengths.max())[:, None], mode="clip"
        )
        gap_costs = np.arange(width, dtype=np.int32)[:, None]
        costs = np.zeros((width, len(item_pos)), np.int32)
        edits = np.zeros(len(item_pos), np.int32)
        for row in range(lengths.max()):
            row_costs = costs + (text[row : row + width] != passages[row])
            row_costs[:-1] = np.minimum(row_costs[:-1], costs[1:] + 1)
            costs = np.minimum.accumulate(row_costs - gap_costs) + gap_costs
            edits[lengths == row + 1] = costs[:, lengths == row + 1].min(axis=0)
        return edits


def _build_qgram_indexes(
    items: list[tuple[int, str]], tolerance: MatchTolerance
) -> list[_QGramIndex]:
    """Build one index per q-gram length. Items with the same normalised text are indexed once."""
    codes, offsets = _normalise_texts([text for _, text in items])
    items_by_q: dict[int, dict[bytes, list[int]]] = {}
    for (item_id, _), start, end in zip(items, offsets, offsets[1:]):
        item = codes[start : max(start, end - 1)]
        if len(item) >= tolerance.min_length:
            ids_by_text = items_by_q.setdefault(
                tolerance.gram_length(min(len(item), tolerance.passage_length)), {}
            )
            ids_by_text.setdefault(item.tobytes(), []).append(item_id)
    return [
        _QGramIndex(
            q,
            [np.frombuffer(item, np.uint32) for item in ids_by_text],
            list(ids_by_text.values()),
            tolerance,
        )
        for q, ids_by_text in items_by_q.items()
    ]


def _scan(
    batches: Iterator[pa.RecordBatch], folder: str, tolerance: MatchTolerance
) -> Iterator[pa.RecordBatch]:
    """Match a few document slices at a time against each benchmark part. A single-part benchmark is indexed once."""
    filesystem, path = resolve_filesystem(folder)
    part_paths = [
        file.path
        for file in filesystem.get_file_info(FileSelector(path))
        if file.extension == "parquet"
    ]

    @lru_cache(maxsize=1)
    def load_indexes(part_path: str) -> list[_QGramIndex]:
        with filesystem.open_input_file(part_path) as file:
            rows = pq.ParquetFile(file).read(use_threads=False).to_pylist()
        return _build_qgram_indexes(
            [item for row in rows for item in zip(row["item_id"], row["text"])],
            tolerance,
        )

    schema = pa.schema(
        {"doc_id": pa.int64(), "item_id": pa.int64(), "edits": pa.int32()}
    )
    slices = (
        batch[span]
        for batch in batches
        for span in text_slices(batch["text"], _SLICE_BYTES)
    )
    normalised = (
        (docs["doc_id"].to_pylist(), _normalise_texts(docs["text"].to_pylist()))
        for docs in slices
    )
    for buffered_slices in batched(normalised, _SLICES_PER_BATCH):
        for index in (
            index for part_path in part_paths for index in load_indexes(part_path)
        ):
            for doc_ids, texts in buffered_slices:
                if matches := {
                    (doc_ids[text], item_id, int(edits))
                    for text, item_id, edits in index.matches(*texts)
                }:
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(schema.names, match)) for match in matches], schema
                    )
