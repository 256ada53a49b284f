"""Keyed state in Spark's state store, and map-side pre-aggregation to limit skew from hot keys."""

import json
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pandas
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lossbook.functions.credit import in_default
from lossbook.sources.schemas import CLIENT, DPD, LOAN, MONTH
from lossbook.streaming import transitions

# Python call overhead is far higher per state value than per key, so up to 256 consecutive IDs share one value.
_SHARED_ID_BITS = 8

# Pickle the transitions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(transitions)

Transition = Callable[[dict, list[dict]], Iterator[dict]]


def apply_stateful_transition(
    stream: DataFrame,
    key_cols: Sequence[str],
    transition: Transition,
    schema: str,
    shared_by: Column | None = None,
) -> DataFrame:
    """Apply ``transition`` to each key in a batch and return its output rows with the key columns added.

    ``transition`` receives the key's state (initially an empty dictionary) to update in place, and its new rows. The
    first key column is an ID. Rows and state are serialised as JSON, which keeps nullable 64-bit integers exact.

    Keys are bucketed into one state value if their IDs are in the same range and their other key columns match.
    ``shared_by``, an expression over the key columns, overrides this bucketing.
    """
    get_key = itemgetter(*key_cols)

    def update_bucket(
        _: Any, batches: Iterator[pandas.DataFrame], state: GroupState
    ) -> Iterator[pandas.DataFrame]:
        state_by_key = json.loads(state.get[0]) if state.exists else {}
        rows = sorted(
            (json.loads(row) for batch in batches for row in batch["row"]), key=get_key
        )
        results = []
        for key, group in groupby(rows, get_key):
            group = list(group)
            key_values = {name: group[0][name] for name in key_cols}
            results += [
                json.dumps(key_values | row)
                for row in transition(state_by_key.setdefault(str(key), {}), group)
            ]
        state.update((json.dumps(state_by_key),))
        if results:
            yield pandas.DataFrame({"row": results})

    bucket = F.shiftright(key_cols[0], _SHARED_ID_BITS)
    other_key_cols = key_cols[1:]
    if shared_by is not None:
        bucket, other_key_cols = shared_by, []
    serialised = stream.select(
        bucket.alias("neighbours"),
        *other_key_cols,
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"),
    )
    output = serialised.groupBy("neighbours", *other_key_cols).applyInPandasWithState(
        update_bucket,
        "row string",
        "states string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return output.select(
        F.inline(F.array(F.from_json("row", schema, {"mode": "FAILFAST"})))
    )


def prepare_loan_reports(messages: DataFrame) -> DataFrame:
    """Convert loan messages to the input schema of the transition functions.

    Within each Arrow batch, keep only the earliest and latest report per loan, month and default flag.
    """

    def keep_first_and_last(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordered = batch.sort_by(
                [("sent", "ascending"), ("message_id", "ascending")]
            )
            indexed = pa.table(ordered).append_column("place", [np.arange(len(batch))])
            grouped = indexed.group_by(
                ["loan", "month", "defaulted"], use_threads=False
            )
            bounds = grouped.aggregate([("place", "min_max")])
            yield ordered.take(
                np.unique(
                    [
                        pc.struct_field(bounds["place_min_max"], field)
                        for field in ("min", "max")
                    ]
                )
            )

    reports = messages.select(
        *[
            F.col(column).alias(name)
            for name, column in dict(
                loan=LOAN, month=MONTH, client=CLIENT, days=DPD
            ).items()
        ],
        F.unix_micros("sent_at").alias("sent"),
        "message_id",
        in_default(F.col(DPD)).eqNullSafe(True).alias("defaulted"),
    )
    return reports.mapInArrow(keep_first_and_last, reports.schema)


def preaggregate_batches(stream: DataFrame, summed: str | None = None) -> DataFrame:
    """Deduplicate each Arrow batch or, if ``summed`` is given, sum that column grouped by all the others."""
    col_names = stream.columns

    def preaggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(
                [name for name in col_names if name != summed], use_threads=False
            )
            aggregated = grouped.aggregate([(summed, "sum")] if summed else [])
            reordered = aggregated.select(
                [f"{name}_sum" if name == summed else name for name in col_names]
            )
            yield from reordered.rename_columns(col_names).to_batches()

    return stream.mapInArrow(preaggregate, stream.schema)


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``key_cols``. Rows with the same key must be identical."""
    return preaggregate_batches(stream).dropDuplicates(list(key_cols))
