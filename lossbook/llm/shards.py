"""Corpus-wide counts and lookups for keys too numerous to store one per row, such as every window of every text.

The documents are materialized once, as compressed shards of a few megabytes. A task pre-aggregates a shard to its
distinct keys and emits requests: one row of arrays per hash bucket. A second task computes the responses for a whole
bucket, which are then cogrouped with their shard. Even a hot key that makes up a third of the corpus is thus shuffled
only once per shard, and no task holds much more than one shard's worth of data.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from copy import copy
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lossbook.llm.arrays import (
    factorize_hashes,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from lossbook.llm.frames import arrow_schema, stored
from lossbook.llm.words import text_slices

SHARD_BYTES_SETTING = "spark.lossbook.shardBytes"
DEFAULT_SHARD_BYTES = 4 << 20

ADDRESS_SCHEMA = "shard long, bucket int"
COUNT_REQUEST_SCHEMA = f"{ADDRESS_SCHEMA}, key array<long>, n array<int>"
LOOKUP_REQUEST_SCHEMA = f"{ADDRESS_SCHEMA}, key array<int>"
PACKED_RECORDS_SCHEMA = "bucket int, records binary"

_LARGE_TOTAL = np.iinfo(np.uint16).max


class Shard(NamedTuple):
    """The task input for one shard: its documents sorted by id, and its rows from each response table."""

    number: int
    buckets: int
    rows: pa.RecordBatch
    answers: Sequence[pa.Table]


class Shards:
    """Documents with ``doc_id``, ``text`` and any other columns, materialized as shards in the shared folder.

    ``preprocess`` optionally transforms each shard's documents once; all later tasks receive its output instead.
    """

    def __init__(
        self,
        docs: DataFrame,
        preprocess: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
    ):
        shard_bytes = int(
            docs.sparkSession.conf.get(SHARD_BYTES_SETTING, str(DEFAULT_SHARD_BYTES))
        )
        column_names = docs.columns

        def serialize_shards(batches):
            for batch in (batch.rename_columns(column_names) for batch in batches):
                for row_slice in text_slices(batch["text"], shard_bytes):
                    yield pa.record_batch(
                        {
                            "rows": [
                                _compress_batch(
                                    preprocess(batch[row_slice].sort_by("doc_id"))
                                )
                            ]
                        }
                    )

        # Use positional names because Spark would parse a dot in a column name as struct field access.
        renamed_df = docs.toDF(*[f"column_{i}" for i in range(len(column_names))])
        shards_df = renamed_df.mapInArrow(serialize_shards, "rows binary").withColumn(
            "shard", F.monotonically_increasing_id()
        )
        self.table = stored(shards_df, "shards")
        self.buckets = max(self.table.count(), 1)

    def map(
        self,
        func: Callable[[Shard], Mapping],
        schema: str | StructType,
        *answers: DataFrame,
    ) -> DataFrame:
        """Apply ``func`` to each shard. It must return a mapping of column names to values."""
        num_buckets = self.buckets
        output_schema = arrow_schema(schema)
        table_indices = range(len(answers))

        def process_shard(serialized, responses):
            rows = pa.ipc.open_stream(
                serialized["rows"][0].as_buffer()
            ).read_next_batch()
            return pa.table(
                dict(
                    func(
                        Shard(
                            serialized["shard"][0].as_py(), num_buckets, rows, responses
                        )
                    )
                ),
                schema=output_schema,
            )

        def process_batches(batches):
            for batch in batches:
                for row in range(len(batch)):
                    yield from process_shard(batch.slice(row, 1), []).to_batches()

        def process_cogroup(serialized, responses):
            return process_shard(
                serialized,
                [
                    responses.filter(pc.equal(responses["topic"], i))
                    for i in table_indices
                ],
            )

        if not answers:
            return self.table.mapInArrow(process_batches, schema)
        tagged_dfs = [df.withColumn("topic", F.lit(i)) for i, df in enumerate(answers)]
        responses_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
        )
        return (
            self.table.groupBy("shard")
            .cogroup(responses_df.groupBy("shard"))
            .applyInArrow(process_cogroup, schema)
        )

    def lots(
        self, num_groups: int, *answers: DataFrame
    ) -> Iterator[tuple["Shards", list[DataFrame]]]:
        """Hash-partition the shards into groups, each with its own responses. The bucket count is unchanged."""
        for group_index in range(num_groups):
            group, in_group = (
                copy(self),
                F.pmod(F.xxhash64("shard"), F.lit(num_groups)) == group_index,
            )
            group.table = self.table.where(in_group)
            yield group, [df.where(in_group) for df in answers]

    def look_up(self, requests_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Return the candidate ``key`` and ``value`` entries for each shard's ``LOOKUP_REQUEST_SCHEMA`` requests.

        Requests carry only the lower 32 bits of a key. Responses are far fewer, and carry the full key.
        """

        def look_up_bucket(requests, entries):
            keys = entries["key"].to_numpy()
            requested_keys = flatten_column(requests, "key")
            order = np.argsort(keys.astype(np.int32))
            truncated_keys = keys.astype(np.int32)[order]
            starts, counts = find_runs(truncated_keys)
            run_indices = pd.Index(truncated_keys[starts]).get_indexer(requested_keys)
            hits = np.flatnonzero(run_indices >= 0)
            match_counts = counts[run_indices[hits]]
            entry_indices = order[
                concat_ranges(starts[run_indices[hits]], match_counts)
            ]
            request_indices = pc.list_parent_indices(
                requests["key"].combine_chunks()
            ).to_numpy()
            lengths = np.bincount(
                np.repeat(request_indices[hits], match_counts), minlength=len(requests)
            )
            responses = {
                name: to_list_array(lengths, entries[name].to_numpy()[entry_indices])
                for name in ("key", "value")
            }
            return pa.table(
                {"shard": requests["shard"], "bucket": requests["bucket"], **responses}
            )

        grouped = requests_df.groupBy("bucket").cogroup(self.by_bucket(lookup_df))
        return grouped.applyInArrow(
            look_up_bucket, f"{ADDRESS_SCHEMA}, key array<long>, value array<double>"
        )

    def by_bucket(self, df: DataFrame) -> GroupedData:
        """Group rows by the bucket that ``KeyRouter`` assigns to their ``key``."""
        bucket = (F.shiftrightunsigned("key", 32) % self.buckets).cast("int")
        return df.withColumn("bucket", bucket).groupBy("bucket")


class KeyRouter:
    """Routes a shard's 64-bit keys to buckets by their upper 32 bits, and maps responses back to the keys."""

    def __init__(self, shard: Shard, keys: np.ndarray):
        buckets = ((keys >> np.uint64(32)) % np.uint64(shard.buckets)).astype(
            np.min_scalar_type(shard.buckets)
        )
        self.shard = shard.number
        self.order = np.argsort(buckets, kind="stable")
        self.buckets = buckets[self.order]

    def questions(self, **fields: np.ndarray) -> dict:
        """Build one request row per bucket, with the fields of its keys as arrays."""
        starts, lengths = find_runs(self.buckets)
        arrays = {
            name: to_list_array(lengths, values[self.order])
            for name, values in fields.items()
        }
        return {
            "shard": np.full(len(starts), self.shard),
            "bucket": self.buckets[starts].astype(np.int32),
            **arrays,
        }

    def records(self, fields: np.ndarray) -> dict:
        """Pack 64-bit integers of shape (fields, keys) into ``PACKED_RECORDS_SCHEMA`` rows, which need no response.

        Each field is byte-shuffled before compression, so small values take little more than their significant bits.
        """
        starts, lengths = find_runs(self.buckets)
        record_bytes = np.ascontiguousarray(fields.T[self.order]).view(np.uint8)
        compressor = zstandard.ZstdCompressor(1)
        compressed = [
            compressor.compress(record_bytes[start:end].T.tobytes())
            for start, end in zip(starts, starts + lengths)
        ]
        return {"bucket": self.buckets[starts].astype(np.int32), "records": compressed}

    def answers(self, responses: pa.Table, name: str) -> np.ndarray:
        """Return one response field for all keys, in the original key order."""
        return self._aligned(
            flatten_column(responses.select(["bucket", name]).sort_by("bucket"), name)
        )

    def totals(self, responses: pa.Table) -> np.ndarray:
        """Return each key's total from the output of ``aggregate_key_counts``."""
        responses = responses.select(["bucket", "small", "large"]).sort_by("bucket")
        totals = np.frombuffer(
            b"".join(responses["small"].to_pylist()), np.uint16
        ).astype(np.int64)
        totals[totals == _LARGE_TOTAL] = flatten_column(responses, "large")
        return self._aligned(totals)

    def chosen(self, responses: pa.Table) -> np.ndarray:
        """Return a mask of the keys for which ``aggregate_key_counts`` chose this shard as the representative."""
        responses = responses.select(["bucket", "chosen"]).sort_by("bucket")
        return self._aligned(
            np.frombuffer(b"".join(responses["chosen"].to_pylist()), bool)
        )

    def _aligned(self, values: np.ndarray) -> np.ndarray:
        aligned = np.empty_like(values)
        aligned[self.order] = values
        return aligned


def aggregate_key_counts(requests_df: DataFrame, min_total: int = 0) -> DataFrame:
    """Sum ``COUNT_REQUEST_SCHEMA`` counts per key across all shards. Totals below ``min_total`` are returned as 0.

    For each key with a nonzero total, one requesting shard is ``chosen`` as its representative. The responses are
    read many times, so they are encoded as raw bytes: two per total, with an overflow array for the few larger totals.
    """

    def aggregate_bucket(requests):
        # The last shard to request a key is chosen. Permute each bucket differently to balance keys across shards.
        requests = requests.take(
            np.random.default_rng(requests["bucket"][0].as_py()).permutation(
                len(requests)
            )
        )
        codes, keys = factorize_hashes(flatten_column(requests, "key").view(np.uint64))
        sums = np.bincount(codes, flatten_column(requests, "n")).astype(np.int64)
        sums[sums < min_total] = 0
        last_indices = np.empty(len(keys), np.int64)
        is_representative = np.zeros(len(codes), bool)
        totals = sums[codes]
        last_indices[codes] = np.arange(len(codes))
        is_representative[last_indices[sums > 0]] = True

        offsets = lengths_to_offsets(pc.list_value_length(requests["key"]))
        overflow_indices = np.flatnonzero(totals >= _LARGE_TOTAL)
        responses = {
            "small": _to_binary_array(
                offsets, np.minimum(totals, _LARGE_TOTAL).astype(np.uint16)
            ),
            "large": to_list_array(
                np.diff(np.searchsorted(overflow_indices, offsets)),
                totals[overflow_indices],
            ),
            "chosen": _to_binary_array(offsets, is_representative),
            "chosen_keys": np.add.reduceat(
                is_representative, offsets[:-1], dtype=np.int64
            ),
            "chosen_total": np.add.reduceat(totals * is_representative, offsets[:-1]),
        }
        return pa.table(
            {"shard": requests["shard"], "bucket": requests["bucket"], **responses}
        )

    totals_schema = "small binary, large array<long>, chosen binary, chosen_keys long, chosen_total long"
    return requests_df.groupBy("bucket").applyInArrow(
        aggregate_bucket, f"{ADDRESS_SCHEMA}, {totals_schema}"
    )


def only_totals(answers: DataFrame) -> DataFrame:
    """Select the ``aggregate_key_counts`` columns needed by ``KeyRouter.totals``."""
    return answers.select("shard", "bucket", "small", "large")


def build_responses(requests: pa.Table, **fields: np.ndarray) -> pa.Table:
    """Build a response row for each requesting shard, from fields with one value per requested ``key``."""
    lengths = pc.list_value_length(requests["key"]).to_numpy()
    arrays = {name: to_list_array(lengths, values) for name, values in fields.items()}
    return pa.table(
        {"shard": requests["shard"], "bucket": requests["bucket"], **arrays}
    )


def unpack_records(packed: pa.Table, num_fields: int) -> np.ndarray:
    """Decode a bucket's ``PACKED_RECORDS_SCHEMA`` rows into an array of shape (``num_fields``, records)."""
    chunks = [
        np.frombuffer(zstandard.decompress(chunk), np.uint8)
        for chunk in packed["records"].to_pylist()
    ]
    record_bytes = np.concatenate(
        [
            chunk.reshape(8 * num_fields, -1)
            for chunk in [np.empty(0, np.uint8), *chunks]
        ],
        axis=1,
    ).T
    return np.ascontiguousarray(record_bytes).view(np.int64).T


def flatten_column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(table[name]).to_numpy(zero_copy_only=False)


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def _to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _compress_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
