"""Vectorised word tokenisation. Words are split on ASCII whitespace (space, and tab through carriage return)."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lossbook.llm.arrays import (
    combine_hashes,
    eight_byte_view,
    lengths_to_offsets,
    mix64,
    slices_by_size,
)

_LONG_WORD_BYTES = 32
_ROW_OVERHEAD_BYTES = 32


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode texts as UTF-8, mapping nulls to empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of about ``target_bytes`` bytes each, without splitting any text."""
    return slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        target_bytes,
    )


def joined(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """Return one buffer of newline-terminated texts, and their start offsets followed by the end offset."""
    return b"\n".join([*texts, b""]), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


def remove_spans(
    data: bytes, text_starts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    """Remove byte spans from a ``joined`` buffer and split it back into texts.

    Spans must be sorted and must not cross text boundaries.
    """
    remaining = b"".join(
        data[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(data)])
    )
    offsets = (
        text_starts
        - lengths_to_offsets(ends - starts)[np.searchsorted(starts, text_starts)]
    )
    return [remaining[start : end - 1] for start, end in pairwise(offsets.tolist())]


class TokenisedTexts:
    """A batch of texts split into words, indexed consecutively across the batch.

    ``starts`` and ``ends`` are the words' byte offsets in ``data``. Text ``i`` begins at byte ``text_starts[i]`` and
    has ``counts[i]`` words, starting at word index ``first[i]``.
    """

    def __init__(self, texts: list[bytes]):
        self.data, self.text_starts = joined(texts)
        byte_values = np.frombuffer(self.data, np.uint8)
        is_word_byte = (byte_values != 0x20) & (
            (byte_values < 0x09) | (byte_values > 0x0D)
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        view = eight_byte_view(self.data)

        def hash_chunk(word_idx: np.ndarray | slice, offset: int) -> np.ndarray:
            excess_bits = 8 * np.maximum(offset + 8 - lengths[word_idx], 0).astype(
                np.uint64
            )
            return mix64(
                view[self.starts[word_idx] + offset] << excess_bits >> excess_bits
            )

        hashes = combine_hashes(hash_chunk(slice(None), 0), lengths.view(np.uint64))
        pending_idx = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[pending_idx] = combine_hashes(
                hashes[pending_idx], hash_chunk(pending_idx, offset)
            )
            pending_idx = pending_idx[lengths[pending_idx] > offset + 8]
        spans = zip(self.starts[pending_idx].tolist(), self.ends[pending_idx].tolist())
        hashes[pending_idx] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.data[a:b]) for a, b in spans), np.uint64
        )
        return hashes
