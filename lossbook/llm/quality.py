"""Text quality classifier: a factorisation machine over hashed words, text statistics and metadata features."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lossbook.llm.arrays import lengths_to_offsets, find_runs
from lossbook.llm.factorisation import FactorisationMachine, SparseRows
from lossbook.llm.frames import (
    arrow_struct_column,
    deduplicate_by_id,
    deterministic_sample,
    stored,
    with_arrow_columns,
)
from lossbook.llm.shards import flatten_column, to_list_array
from lossbook.llm.words import TokenisedTexts, text_slices, encode_utf8

WORD_FEATURES = 1 << 16
METADATA_FEATURES = 1 << 10

# Byte classes whose relative frequencies are used as features: uppercase letters, digits, prose punctuation, other
# symbols, newlines and non-ASCII bytes.
_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _PROSE_PUNCTUATION.encode(),
    bytes(ord(char) for char in string.punctuation if char not in _PROSE_PUNCTUATION),
    b"\n",
    bytes(range(128, 256)),
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 5
_NUM_BINS = 10
_FEATURE_COUNT = WORD_FEATURES + METADATA_FEATURES + _NUM_STATISTICS * (1 + _NUM_BINS)
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the names of its metadata columns."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        max_rows: int = 10_000,
        max_bytes: int = 32 << 20,
    ) -> Self:
        """Train on documents whose ``quality`` in ``labels`` is 0 or 1; other labels are ignored.

        Training uses a deterministic sample of at most ``max_rows`` whole documents and ``max_bytes`` of text. Numeric
        ``metadata`` columns are binned by order of magnitude, others are categorical, and null is its own category.
        """
        docs = deduplicate_by_id(docs.select("doc_id", "text", *metadata))
        labels = deduplicate_by_id(
            labels.select("doc_id", "quality").filter(F.col("quality").isin(0, 1))
        )
        sizes = docs.select(
            "doc_id", F.zeroifnull(F.octet_length("text")).alias("bytes")
        ).join(labels, "doc_id")
        sampled = F.broadcast(_bounded_sample(sizes, max_rows, max_bytes))

        def encode(texts, codes):
            parts = [
                _extract_features(texts[chunk], codes[chunk])
                for chunk in text_slices(texts, _SLICE_BYTES)
            ]
            lengths = np.concatenate([np.diff(part.offsets) for part in parts])
            return {
                "features": to_list_array(
                    lengths,
                    np.concatenate([part.features for part in parts], dtype=np.int32),
                ),
                "values": to_list_array(
                    lengths,
                    np.concatenate([part.values for part in parts], dtype=np.float32),
                ),
            }

        inputs = docs.select(
            "doc_id", "text", _metadata_codes(docs, metadata).alias("codes")
        ).join(sampled, "doc_id")
        features_col = arrow_struct_column(
            encode, "features array<int>, values array<float>", "text", "codes"
        )
        sample = inputs.select("doc_id", "quality", features_col.alias("row")).select(
            "doc_id", "quality", "row.*"
        )
        sample = sample.toArrow().sort_by("doc_id")
        lengths = pc.list_value_length(sample["features"]).to_numpy()
        rows = SparseRows(
            lengths_to_offsets(lengths),
            flatten_column(sample, "features"),
            flatten_column(sample, "values"),
        )
        targets = sample["quality"].to_numpy().astype(float)
        return cls(
            FactorisationMachine.fit(rows, targets, _FEATURE_COUNT), tuple(metadata)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full text has quality 1, and ``predicted``, 1 if ``score >= 0.5``.

        Null or empty text is scored as having no words. A model trained without labels returns 0.5. Rows with a null
        id are dropped, ids are deduplicated, empty input returns no rows, and existing ``score`` and ``predicted``
        columns are overwritten.
        """
        model = self.machine

        def predict(texts, codes):
            parts = (
                _extract_features(texts[chunk], codes[chunk])
                for chunk in text_slices(texts, _SLICE_BYTES)
            )
            scores = np.concatenate([np.zeros(0), *map(model.probabilities, parts)])
            return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

        codes = _metadata_codes(docs, self.metadata)
        return with_arrow_columns(
            deduplicate_by_id(docs),
            predict,
            "score double, predicted int",
            "text",
            codes,
        )


def _bounded_sample(sizes: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    sample = deterministic_sample(
        stored(sizes.filter(F.col("bytes") <= max_bytes), "labelled-sizes"),
        "doc_id",
        max_rows,
    )
    row_limit = np.searchsorted(
        np.cumsum(sample["bytes"].to_numpy()), max_bytes, "right"
    )
    return sizes.sparkSession.createDataFrame(sample.slice(0, row_limit), sizes.schema)


def _metadata_codes(docs: DataFrame, metadata: Sequence[str]) -> Column:
    def hash_column(name: str) -> Column:
        is_numeric = isinstance(docs.schema[name].dataType, NumericType)
        value = F.floor(F.asinh(name) * 1.5) if is_numeric else F.col(name)
        return F.pmod(F.xxhash64(F.lit(name), value), F.lit(METADATA_FEATURES))

    return F.array(*map(hash_column, metadata)).cast("array<long>")


def _extract_features(texts: pa.Array, metadata_codes: pa.ListArray) -> SparseRows:
    """Build sparse features from square-root term frequencies, text statistics (raw and binned) and metadata."""
    encoded_texts = encode_utf8(texts)
    words = TokenisedTexts([text.lower() for text in encoded_texts])
    num_docs = len(encoded_texts)
    term_keys = words.owners() * WORD_FEATURES + (
        words.hashes() % np.uint64(WORD_FEATURES)
    ).astype(np.int64)
    adjacent_repeats = np.bincount(
        term_keys[1:][term_keys[1:] == term_keys[:-1]] // WORD_FEATURES,
        minlength=num_docs,
    )
    term_keys.sort()
    starts, term_counts = find_runs(term_keys)
    word_rows, word_features = np.divmod(term_keys[starts], WORD_FEATURES)
    max_term_counts = np.zeros(num_docs)
    np.maximum.at(max_term_counts, word_rows, term_counts.astype(float))

    histograms = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in encoded_texts
        ]
    )
    byte_counts = np.maximum(histograms.sum(axis=1), 1)
    word_counts = np.maximum(words.counts, 1)
    statistics = np.column_stack(
        [
            *[
                np.sqrt(histograms[:, list(byte_class)].sum(axis=1) / byte_counts)
                for byte_class in _BYTE_CLASSES
            ],
            np.log1p(words.counts) / 10,
            byte_counts / word_counts / 16,
            np.bincount(word_rows, minlength=num_docs) / word_counts,
            np.sqrt(max_term_counts / word_counts),
            np.sqrt(adjacent_repeats / word_counts),
        ]
    ).clip(0, 1)

    stat_features = (
        WORD_FEATURES + METADATA_FEATURES + np.arange(_NUM_STATISTICS) * (1 + _NUM_BINS)
    )
    bin_features = (
        stat_features
        + 1
        + np.minimum(statistics * _NUM_BINS, _NUM_BINS - 1).astype(np.int64)
    )
    meta_features = WORD_FEATURES + metadata_codes.flatten().to_numpy().reshape(
        num_docs, -1
    )
    dense_features = np.column_stack(
        [
            np.broadcast_to(stat_features, bin_features.shape),
            bin_features,
            meta_features,
        ]
    )
    dense_values = np.column_stack(
        [
            2 * statistics,
            np.full(bin_features.shape, 0.3),
            np.full(meta_features.shape, 0.3),
        ]
    )

    rows = np.append(np.repeat(np.arange(num_docs), dense_features.shape[1]), word_rows)
    order = np.argsort(rows, kind="stable")
    values = np.append(dense_values, np.sqrt(term_counts / word_counts[word_rows]))
    return SparseRows(
        lengths_to_offsets(np.bincount(rows)),
        np.append(dense_features, word_features)[order],
        values[order],
    )
