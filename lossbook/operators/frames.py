"""DataFrame helpers for bounded collects, small local DataFrames, unpivoting and combining summaries."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lossbook.functions.numeric import array_literal

COLUMN_INDEX = "column_no"
# Maximum number of partial aggregates, such as sketches or top-k lists, merged by a single task.
MAX_MERGED_PARTITIONS = 10_000


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame that is expected to be small. Raise instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit:,} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow avoids a Python worker on every subsequent read."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[col_idx] for row in rows]
        for col_idx, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row each into a single row with all of their columns."""
    combined = union_by_name(summaries)
    return combined.agg(*[F.max(column).alias(column) for column in combined.columns])


def explode_named_values(
    exprs: Mapping[str, Column], name_col: str, value_col: str
) -> Column:
    """Return a generator column that explodes named expressions into one (name, value) row each."""
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(k).alias(name_col), v.alias(value_col))
                for k, v in exprs.items()
            ]
        )
    )


def unpivot_numeric(df: DataFrame, columns: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot numeric columns into ``column_no`` and a double ``value``, keeping ``id_cols``.

    Operating on a single value column keeps the generated code small. Repeating the same expressions for every
    column would exceed the JVM's compilation size limit and run many times slower.
    """
    values_sql = ", ".join(f"double(`{column}`)" for column in columns)
    return df.selectExpr(
        *id_cols, f"posexplode(array({values_sql})) AS ({COLUMN_INDEX}, value)"
    )


def column_name_from_index(columns: Sequence[str]) -> Column:
    """Map the ``column_no`` produced by ``unpivot_numeric`` back to its column name."""
    return array_literal(list(columns), "array<string>")[F.col(COLUMN_INDEX)]


def share_of_total(column: str, *group_cols: str) -> Column:
    """Return each row's share of its group total. Intended for aggregated data, as each group runs in one task."""
    return F.try_divide(
        F.col(column), F.sum(column).over(Window.partitionBy(*group_cols))
    )
