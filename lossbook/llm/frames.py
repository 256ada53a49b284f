"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lossbook.operators.skew import salted_left_join
from lossbook.session import session_settings
from lossbook.sources.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.lossbook.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared folder so it survives executor loss, and clean up its shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row whose JSON representation sorts last.

    The id column is checked for duplicates first, to avoid shuffling the texts when ids are already unique.
    """
    df = df.where(F.col(key).isNotNull())
    if df.groupBy(key).count().where("count > 1").isEmpty():
        return df
    row_struct = F.struct("*")
    return (
        df.groupBy(key)
        .agg(F.max_by(row_struct, F.to_json(row_struct)).alias("row"))
        .select("row.*")
    )


def fits_broadcast(df: DataFrame, row_bytes: Column) -> bool:
    """Check whether the total ``row_bytes`` of a materialized DataFrame is within the session's broadcast limit."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits the limit. Otherwise a join shuffles it."""
    return F.broadcast(df) if fits_broadcast(df, row_bytes) else df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, row_bytes: Column
) -> DataFrame:
    """Left-join a materialized lookup table with one row per key. Broadcast it if it fits, otherwise salt hot keys."""
    if fits_broadcast(lookup_df, row_bytes):
        return df.join(F.broadcast(lookup_df), key, "left")
    return salted_left_join(df, lookup_df, key, salt_by)


def hash_sample_filter(key: str, population_size: Column, sample_size: int) -> Column:
    """Build a deterministic filter that oversamples ``sample_size`` by a safe margin, bounded for any population."""
    modulus = F.greatest(F.floor(population_size / (2 * sample_size + 50)), F.lit(1))
    return F.pmod(F.xxhash64(key, F.lit("thinning")), modulus) == 0


def deterministic_sample(df: DataFrame, key: str, sample_size: int) -> pa.Table:
    """Collect up to ``sample_size`` rows, selected and ordered by hashes of their id. Scans ``df`` twice."""
    candidates = df.where(hash_sample_filter(key, F.lit(df.count()), sample_size))
    return candidates.orderBy(F.xxhash64(key), key).limit(sample_size).toArrow()


def arrow_struct_column(
    compute: Callable[..., Mapping], schema: str, *inputs: Column | str
) -> Column:
    """Build a struct column by applying ``compute`` to Arrow batches of the inputs."""
    output_schema = arrow_schema(schema)

    def compute_struct(*columns: pa.Array) -> pa.Array:
        return pa.record_batch(
            dict(compute(*columns)), schema=output_schema
        ).to_struct_array()

    # Mark the UDF as nondeterministic so the optimiser does not re-evaluate it for a filter on its result.
    return F.arrow_udf(compute_struct, schema).asNondeterministic()(*inputs)


def with_arrow_columns(
    df: DataFrame, compute: Callable[..., Mapping], schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the fields of ``arrow_struct_column`` as columns, replacing existing columns with the same names."""
    names = StructType.fromDDL(schema).names
    struct_name = names[0]
    with_struct = df.drop(*names).withColumn(
        struct_name, arrow_struct_column(compute, schema, *inputs)
    )
    return with_struct.withColumns({name: F.col(struct_name)[name] for name in names})
