"""Small numpy routines for work inside a task."""

from collections.abc import Iterator, Sequence

import numpy as np

# Odd multipliers with well-spread bits: the golden ratio, and the first constant of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX = np.uint64(0xBF58476D1CE4E5B9)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over all bits, one to one."""
    mixed = values.view(np.uint64) * _SPLITMIX
    mixed ^= mixed >> np.uint64(29)
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of each ordered pair of hashes."""
    return mix64(left * _GOLDEN_GAMMA + right)


def rolling_hashes(hashes: np.ndarray, length: int, covered: int = 1) -> np.ndarray:
    """The hash of every run of ``length`` items, from the hashes of all runs of ``covered`` items."""
    while covered < length:
        step = min(covered, length - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def rolling_minima(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every run of ``length`` values."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def eight_byte_view(data: bytes) -> np.ndarray:
    """For every position, the eight bytes that start there as one integer; zeros follow the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of every run of rows that are equal in all columns."""
    fresh = np.ones(len(columns[0]), bool)
    fresh[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    starts = np.flatnonzero(fresh)
    return starts, np.diff(starts, append=len(fresh))


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each hash's place among the distinct ones, and those in order.

    Sorting plain integers is several times quicker than a hash table or an argsort. So each hash lends its lowest
    bits to its index, and the rare disorder that this leaves is mended afterwards.
    """
    index_bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_bits | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_bits).view(np.int64)
    ordered = hashes[order]
    if (ordered[1:] < ordered[:-1]).any():
        order = order[np.argsort(ordered, kind="stable")]
        ordered = hashes[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    codes = np.empty(len(hashes), np.int32)
    codes[order] = np.cumsum(fresh, dtype=np.int32) - 1
    return codes, ordered.compress(fresh)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal spans that half-open spans cover, in order."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def slices_by_size(sizes: Sequence[int] | np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices that exceed ``limit`` in total size by less than their last item."""
    for start, length in zip(*find_runs(lengths_to_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(start + length))
