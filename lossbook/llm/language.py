"""Compression-based language identification: a text compresses best against samples of its own language.

Each language has a zstandard raw-content dictionary, which is plain sample text for the compressor to match against.
Every text gets a fast compression pass with each dictionary. If the margin is small, a slower pass is added.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossbook.llm.frames import (
    broadcast_if_small,
    deduplicate_by_id,
    stored,
    hash_sample_filter,
    with_arrow_columns,
)
from lossbook.llm.words import text_slices, encode_utf8

UNDETERMINED = "und"
MIN_MARGIN = 0.01
TOTAL_DICTIONARY_BYTES = 16 << 20

_RESULT_SCHEMA = "lang_pred string, score double, rejected boolean"
_EXCERPT_CHARACTERS = 256
_CONFIDENT_MARGIN = 0.15
_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_ASCII_NON_LETTERS = bytes(
    code
    for code in range(128)
    if not bytes([code]).isalpha() and not bytes([code]).isspace()
)
# zstandard stores a chunk uncompressed unless it shrinks enough. Appending this padding makes every match count.
_PADDING = bytes(64)


class _CompressionConfig(NamedTuple):
    """Chunk size and zstandard settings. Unchunked, a long text would soon match itself better than any dictionary."""

    piece_bytes: int
    settings: dict[str, int]


# Both configs avoid entropy coding of literals, which would narrow the gap between good and bad dictionaries:
# the first through its target length, the second by using chunks too short for it.
_FAST_COMPRESSION = _CompressionConfig(
    1024, {"strategy": zstandard.STRATEGY_FAST, "target_length": 1, "min_match": 5}
)
_THOROUGH_COMPRESSION = _CompressionConfig(
    48,
    {
        "strategy": zstandard.STRATEGY_LAZY,
        "search_log": 4,
        "chain_log": 17,
        "min_match": 4,
    },
)


@dataclass(frozen=True)
class LanguageDictionaries:
    """Per-language sample text, used as compression dictionaries."""

    samples: dict[str, bytes]

    @classmethod
    def learn(cls, labelled_docs: DataFrame, dictionary_bytes: int = 1 << 16) -> Self:
        """Build a dictionary for each ``lang`` from excerpts of a deterministic sample of its documents.

        ``dictionary_bytes`` caps each dictionary. If the dictionaries would exceed 16 MB in total, that budget is
        split evenly between languages. Rows with a null id, a null language or no letters are ignored.
        """
        excerpts = _sample_excerpts(
            deduplicate_by_id(labelled_docs.select("doc_id", "text", "lang")).filter(
                F.col("lang").isNotNull()
            )
        )
        language_counts = stored(excerpts.groupBy("lang").count(), "languages")
        max_bytes = min(
            dictionary_bytes, TOTAL_DICTIONARY_BYTES // max(language_counts.count(), 1)
        )
        sample_size = math.ceil(1.25 * max_bytes / _EXCERPT_CHARACTERS)
        with_counts = excerpts.join(
            broadcast_if_small(language_counts, F.octet_length("lang") + 16), "lang"
        )
        candidates = with_counts.filter(
            hash_sample_filter("doc_id", F.col("count"), sample_size)
        )
        sample_rank = F.row_number().over(
            Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"))
        )
        sampled = (
            candidates.withColumn("turn", sample_rank)
            .filter(F.col("turn") <= sample_size)
            .toArrow()
        )
        sampled = sampled.sort_by([("lang", "ascending"), ("turn", "ascending")])
        excerpts_by_language: dict[str, list[bytes]] = {}
        for language, excerpt in dict.fromkeys(
            zip(sampled["lang"].to_pylist(), _normalise_texts(sampled["text"]))
        ):
            excerpts_by_language.setdefault(language, []).append(excerpt)
        filtered = _drop_foreign_excerpts(list(excerpts_by_language.values()))
        return cls(
            {
                language: b"".join(texts)[:max_bytes]
                for language, texts in zip(excerpts_by_language, filtered)
            }
        )

    def identify(self, docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
        """Add ``lang_pred``, the language that compresses the full text to the fewest bytes; ties go to the first name.

        ``score``, from 0 to 1, is the fraction of bytes saved relative to the runner-up, or to using no dictionary if
        that compresses better. A document is ``rejected`` if it scores below ``min_margin``.

        If a text is null or has no letters, or no language was learned, it is labelled ``und`` with score 0 and
        rejected. Rows are deduplicated by id, and those with a null id are dropped. Empty input returns no rows, and
        output columns replace existing columns with the same names.
        """
        labels = np.array([*self.samples, UNDETERMINED])
        samples = list(self.samples.values())

        def classify(texts):
            predicted = np.full(len(texts), len(samples))
            margin = np.zeros(len(texts))
            has_letter = (
                pc.match_substring_regex(texts, r"\p{L}")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            for span in text_slices(texts, 4 << 20) if samples else ():
                indices = span.start + np.flatnonzero(has_letter[span])
                predicted[indices], margin[indices] = _classify_texts(
                    _normalise_texts(texts.take(indices)), samples
                )
            rejected = (predicted == len(samples)) | (margin < min_margin)
            return {
                "lang_pred": labels[predicted],
                "score": margin,
                "rejected": rejected,
            }

        return with_arrow_columns(
            deduplicate_by_id(docs), classify, _RESULT_SCHEMA, F.make_valid_utf8("text")
        )


def _sample_excerpts(docs: DataFrame) -> DataFrame:
    """Take one excerpt per text at a hash-based offset, dropping excerpts with no letters."""
    num_offsets = F.greatest(F.length("text") - _EXCERPT_CHARACTERS + 1, F.lit(1))
    start = F.pmod(F.hash("doc_id", F.lit("excerpt")), num_offsets) + 1
    excerpts = docs.withColumn(
        "text", F.make_valid_utf8(F.substring("text", start, _EXCERPT_CHARACTERS))
    )
    return excerpts.filter(F.col("text").rlike(r"\p{L}"))


def _drop_foreign_excerpts(
    excerpts_by_language: list[list[bytes]],
) -> list[list[bytes]]:
    """Drop excerpts that two-fold cross-validation confidently assigns to another language.

    A language keeps all its excerpts if at least half of them would be dropped.
    """
    fold_samples = [
        [b"".join(excerpts[fold::2]) for excerpts in excerpts_by_language]
        for fold in (0, 1)
    ]
    filtered = []
    for language, excerpts in enumerate(excerpts_by_language):
        keep_mask = np.ones(len(excerpts), bool)
        for fold in (0, 1):
            predicted, margin = _select_best_languages(
                _compressed_sizes(
                    excerpts[fold::2], fold_samples[1 - fold], _FAST_COMPRESSION
                )
            )
            keep_mask[fold::2] = (predicted == language) | (margin < _CONFIDENT_MARGIN)
        filtered.append(
            [
                excerpt
                for excerpt, keep in zip(excerpts, keep_mask)
                if keep or keep_mask.mean() <= 0.5
            ]
        )
    return filtered


def _normalise_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Lowercase texts and remove ASCII digits and punctuation, which carry little language signal."""
    return [
        b" %b " % text.translate(_SPACES, _ASCII_NON_LETTERS)
        for text in encode_utf8(pc.utf8_lower(texts))
    ]


def _classify_texts(
    texts: list[bytes], samples: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    sizes = _compressed_sizes(texts, samples, _FAST_COMPRESSION)
    ambiguous = np.flatnonzero(_select_best_languages(sizes)[1] < _CONFIDENT_MARGIN)
    sizes[ambiguous] += _compressed_sizes(
        [texts[row] for row in ambiguous], samples, _THOROUGH_COMPRESSION
    )
    return _select_best_languages(sizes)


def _compressed_sizes(
    texts: list[bytes], samples: list[bytes], config: _CompressionConfig
) -> np.ndarray:
    """Return one row per text: its compressed size with each dictionary and then with none, minus framing overhead."""
    chunk_bytes = config.piece_bytes
    chunked_texts = [
        [
            text[start : start + chunk_bytes] + _PADDING
            for start in range(0, len(text), chunk_bytes)
        ]
        for text in texts
    ]
    params = zstandard.ZstdCompressionParameters(
        window_log=20, hash_log=17, **config.settings
    )
    dictionaries = [
        zstandard.ZstdCompressionDict(sample, zstandard.DICT_TYPE_RAWCONTENT)
        for sample in samples
    ]
    sizes = []
    for dictionary in [*dictionaries, None]:
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        ).compress
        sizes.append([sum(map(len, map(compress, chunks))) for chunks in chunked_texts])
    overhead = (len(compress(_PADDING)) - 2) * np.array(
        [len(chunks) for chunks in chunked_texts]
    )
    return np.maximum(np.array(sizes, float) - overhead, 1).T


def _select_best_languages(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    best = sizes[:, :-1].argmin(axis=1)
    is_best = np.arange(sizes.shape[1]) == best[:, None]
    runner_up = np.where(is_best, np.inf, sizes).min(axis=1)
    return best, np.maximum(1 - sizes[is_best] / runner_up, 0)
