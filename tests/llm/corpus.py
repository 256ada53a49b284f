"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tests.support import make_df

DOCUMENTS = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("text", StringType()),
        StructField("lang", StringType()),
        StructField("source", StringType()),
        StructField("n_chars", LongType()),
    ]
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "count",
        "row",
        "rows",
        "salt",
        "shard",
        "bucket",
        "key",
        "name",
        "others",
        "training",
        "codes",
        "bytes",
        "lot",
    ),
    *(
        "score",
        "predicted",
        "rejected",
        "lang_pred",
        "held_out",
        "quality",
        "fingerprint",
        "component_id",
        "leaf",
    ),
    *(
        "n_words",
        "n_removed",
        "repeats",
        "item_id",
        "position",
        "epoch",
        "lane",
        "rank",
        "payload",
        "original",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = {
    -(2**63): None,
    -7: "",
    -6: " \t\n\x0b\x0c\r ",
    -5: "one",
    -4: "ÉCOLE École école 日本語 \x00 \x1f🙂",
    -3: "x" * 5_000,
    2**63 - 1: "tie " * 150,
}


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "Mi", "né", "su", "t", "ran", "pe"),
) -> str:
    """Generate a text of random words, each with one to four syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def record(doc_id: int | None, text: str | None, **extra_fields: str | None) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "n_chars": None if text is None else len(text),
        **extra_fields,
    }


def documents(
    spark: SparkSession, content: Mapping[int, str | None] | Iterable[Mapping]
) -> DataFrame:
    """Create a documents DataFrame in shuffled order from records or an id-to-text mapping."""
    records = (
        [record(*item) for item in content.items()]
        if isinstance(content, Mapping)
        else list(content)
    )
    random.Random(0).shuffle(records)
    return make_df(spark, DOCUMENTS, records).coalesce(2)


def add_edge_cases(df: DataFrame) -> DataFrame:
    """Add conflicting columns, plus a duplicate and a null-id copy of each row whose id is divisible by three."""
    id_column = df.columns[0]
    duplicates_df = df.filter(F.col(id_column) % 3 == 0)
    augmented_df = df.union(duplicates_df).union(
        duplicates_df.withColumn(id_column, F.lit(None).cast("long"))
    )
    return augmented_df.coalesce(3).withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES if name != id_column}
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by the DataFrame's first column, which must be unique."""
    table = df.select(df.columns[0], *columns).toArrow()
    ids, *values = (column.to_pylist() for column in table.columns)
    assert len(set(ids)) == len(ids)
    return dict(zip(ids, values[0] if len(values) == 1 else zip(*values)))


def read_sample_column(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a sample table into a dict keyed by id."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))
