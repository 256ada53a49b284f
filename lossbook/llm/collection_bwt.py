"""Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Implements the BWT construction of Bauer, Cox and Rosone (2013), with the LCP extension of Cox, Garofalo, Rosone
and Sciortino (2016). Strings are left-aligned and processed from the last column to the first. For every string
that is long enough, each iteration inserts the suffix starting at that column, represented by its preceding symbol.
The BWT and LCP values are stored on disk. Each iteration reads the current file sequentially, merges in the new
entries and writes the next file, computing the next iteration's insertion slots in the same pass. Only one chunk
of the file is in memory at a time.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self
from uuid import uuid4

import numpy as np
from pyarrow.fs import FileSystem

from lossbook.llm.arrays import lengths_to_offsets

# Sentinel that precedes the first byte of each string. This byte never occurs in valid UTF-8.
END_MARK = 0xFF
CHUNK_ENTRIES = 1 << 17

_LONGEST_STRING = np.iinfo(np.int16).max - 1


class CollectionIndex(NamedTuple):
    """BWT and LCP arrays: for each sorted suffix, its preceding symbol and its LCP length with the previous suffix.

    The suffix array is sampled: the suffix at ``slots[i]`` starts at ``positions[i]`` of the concatenated strings.
    """

    transform: np.ndarray
    common_prefixes: np.ndarray
    slots: np.ndarray
    positions: np.ndarray


def build_index(
    strings: Sequence[bytes], min_suffix_len: int, filesystem: FileSystem, folder: str
) -> CollectionIndex:
    """Build the index, sampling suffixes of at least ``min_suffix_len`` bytes. Temporary files go in ``folder``."""
    lengths = np.array([len(string) for string in strings])
    if lengths.max() > _LONGEST_STRING:
        raise ValueError(f"Cut strings to {_LONGEST_STRING} bytes")
    starts = lengths_to_offsets(lengths)[:-1]
    data = np.frombuffer(b"".join(strings), np.uint8)
    string_ids = slots = lcp_slots = np.zeros(0, np.int64)
    lcps, symbol_counts, sample = (
        np.zeros(0, np.int16),
        np.zeros(256, np.int64),
        _SuffixSample(),
    )

    with _EntryFiles(filesystem, folder) as entries:
        for column in range(lengths.max(), -1, -1):
            # Each string's empty suffix is inserted first. Empty suffixes sort before all others, by string index.
            active_ids = np.flatnonzero(lengths >= column)
            empty_slots = np.flatnonzero(lengths[active_ids] == column)
            string_ids, slots = np.append(
                active_ids[empty_slots], string_ids
            ), np.append(empty_slots, slots)
            lcp_slots, lcps = np.append(empty_slots, lcp_slots), np.append(
                np.zeros(len(empty_slots), np.int16), lcps
            )

            positions = starts[string_ids] + column
            symbols = (
                data[positions - 1]
                if column
                else np.full(len(string_ids), END_MARK, np.uint8)
            )
            symbol_counts += np.bincount(symbols, minlength=256)
            sample.insert(
                slots, positions, lengths[string_ids] - column >= min_suffix_len
            )

            next_column = _NextColumn(
                np.count_nonzero(lengths >= column - 1)
                + lengths_to_offsets(symbol_counts)[:-1]
            )
            updates = [
                next_column.scan(*chunk)
                for chunk in entries.merge(slots, symbols, lcp_slots, lcps)
            ]
            lcp_slots, lcps, is_new = (np.concatenate(part) for part in zip(*updates))
            order = np.argsort(lcp_slots)
            lcp_slots, lcps = lcp_slots[order], lcps[order]
            string_ids, slots = (
                string_ids[np.argsort(symbols, kind="stable")],
                lcp_slots[is_new[order]],
            )

        bwt, lcp_array = (np.concatenate(part) for part in zip(*entries.read()))
    return CollectionIndex(bwt, lcp_array, sample.slots, sample.positions)


class _SuffixSample:
    """A sampled suffix array of slots and text positions. Slots shift as other suffixes are inserted before them."""

    def __init__(self):
        self.slots = self.positions = np.zeros(0, np.int32)

    def insert(
        self, slots: np.ndarray, positions: np.ndarray, is_sampled: np.ndarray
    ) -> None:
        insert_indices = np.searchsorted(
            self.slots, (slots - np.arange(len(slots))).astype(np.int32)
        )
        gaps = np.diff(insert_indices, prepend=0, append=len(self.slots))
        shifted_slots = self.slots + np.repeat(
            np.arange(len(gaps), dtype=np.int32), gaps
        )
        self.slots = np.insert(
            shifted_slots, insert_indices[is_sampled], slots[is_sampled]
        )
        self.positions = np.insert(
            self.positions, insert_indices[is_sampled], positions[is_sampled]
        )


class _EntryFiles:
    """On-disk storage for the partial index. Each chunk holds its LCP values followed by its BWT symbols."""

    def __init__(self, filesystem: FileSystem, folder: str):
        self.files = filesystem
        self.folder = f"{folder}/{uuid4().hex}"
        self.generation, self.chunk_sizes = 0, [0]

    def __enter__(self) -> Self:
        self.files.create_dir(self.folder)
        self.files.open_output_stream(self._path(0)).close()
        return self

    def __exit__(self, *_) -> None:
        self.files.delete_dir(self.folder)

    def read(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        with self.files.open_input_stream(self._path(self.generation)) as source:
            for size in self.chunk_sizes:
                chunk = source.read(3 * size)
                yield np.frombuffer(chunk, np.uint8, size, 2 * size), np.frombuffer(
                    chunk, np.int16, size
                )

    def merge(
        self,
        slots: np.ndarray,
        symbols: np.ndarray,
        changed: np.ndarray,
        lcps: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Write the next file, inserting ``symbols`` at ``slots`` and setting ``lcps`` at the ``changed`` slots.

        Yields each chunk's symbols, its LCP values and a mask of its pre-existing entries.
        """
        old_ends = np.cumsum(self.chunk_sizes)
        insert_ends = np.searchsorted(slots - np.arange(len(slots)), old_ends, "right")
        start, insert_start, sizes = 0, 0, []
        with self.files.open_output_stream(self._path(self.generation + 1)) as sink:
            for (old_symbols, old_lcps), insert_end in zip(
                self.read(), insert_ends.tolist(), strict=True
            ):
                size = len(old_symbols) + insert_end - insert_start
                is_old, chunk_bwt, chunk_lcps = (
                    np.ones(size, bool),
                    np.empty(size, np.uint8),
                    np.empty(size, np.int16),
                )
                insert_indices = slots[insert_start:insert_end] - start
                is_old[insert_indices] = False
                chunk_bwt[is_old], chunk_bwt[insert_indices] = (
                    old_symbols,
                    symbols[insert_start:insert_end],
                )
                update_slice = slice(*np.searchsorted(changed, [start, start + size]))
                chunk_lcps[is_old] = old_lcps
                chunk_lcps[changed[update_slice] - start] = lcps[update_slice]
                part_size = -(-size // -(-size // CHUNK_ENTRIES))
                for part in (
                    slice(offset, offset + part_size)
                    for offset in range(0, size, part_size)
                ):
                    sink.write(chunk_lcps[part])
                    sink.write(chunk_bwt[part])
                    sizes.append(len(chunk_bwt[part]))
                    yield chunk_bwt[part], chunk_lcps[part], is_old[part]
                start, insert_start = start + size, insert_end
        self.files.delete_file(self._path(self.generation))
        self.generation, self.chunk_sizes = self.generation + 1, sizes

    def _path(self, generation: int) -> str:
        return f"{self.folder}/column-{generation}"


class _NextColumn:
    """Computes, chunk by chunk, the slots and LCP values that result from prepending a symbol to the latest suffixes.

    By the LF mapping, the k-th occurrence of symbol c maps to the k-th suffix that starts with c. That suffix's LCP
    with its predecessor is one plus the minimum LCP since the previous occurrence of c.
    """

    def __init__(self, first_slots: np.ndarray):
        self.next_slot = first_slots
        self.least_since = np.full(256, -1, np.int16)
        self.last_was_new = np.zeros(256, bool)

    def scan(
        self, symbols: np.ndarray, lcps: np.ndarray, is_old: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the slots that need an LCP update, their LCP values, and a mask of those that get a new suffix."""
        order = np.argsort(symbols, kind="stable")
        bounds = np.searchsorted(symbols, np.arange(256, dtype=np.uint8), sorter=order)
        present_symbols = np.flatnonzero(bounds[1:] > bounds[:-1])
        first_indices = bounds[present_symbols]
        last_indices = bounds[present_symbols + 1] - 1
        is_new = ~is_old.take(order[: bounds[END_MARK]], mode="wrap")
        needs_update = is_new.copy()
        needs_update[1:] |= is_new[:-1]
        needs_update[first_indices] = (
            is_new[first_indices] | self.last_was_new[present_symbols]
        )

        update_indices = np.flatnonzero(needs_update)
        update_symbols = symbols[order[update_indices]]
        rank = update_indices - bounds[update_symbols]
        starts = np.concatenate(
            [
                np.where(rank > 0, order[update_indices - 1] + 1, 0),
                order[last_indices] + 1,
            ]
        )
        ends = np.concatenate(
            [order[update_indices] + 1, np.full(len(last_indices), len(symbols))]
        )
        min_lcps, tail_min_lcps = np.split(
            _range_minima(lcps, starts, ends), [len(update_indices)]
        )
        min_lcps = np.where(
            rank > 0, min_lcps, np.minimum(min_lcps, self.least_since[update_symbols])
        )
        slots = self.next_slot[update_symbols] + rank

        self.next_slot[present_symbols] += last_indices + 1 - first_indices
        self.least_since = np.minimum(self.least_since, lcps.min())
        self.least_since[present_symbols] = tail_min_lcps
        self.last_was_new[present_symbols] = is_new[last_indices]
        return slots, min_lcps + 1, is_new[update_indices]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range. Ranges are reduced in descending order to avoid scanning the gaps."""
    descending_order = np.argsort(starts)[::-1]
    bounds = np.column_stack([starts[descending_order], ends[descending_order]]).ravel()
    minima = np.empty(len(starts), values.dtype)
    minima[descending_order] = np.minimum.reduceat(
        np.append(values, np.int16(_LONGEST_STRING)), bounds
    )[::2]
    return minima
