"""Strict validation and parsing of CSV lines against an explicit schema.

Spark's CSV reader repairs stray quotes, skips blank lines and accepts numbers with padding or digit grouping.
An audited load must account for every line, so each one gets a validation status (``verdict``). A whole-line
regex selects the fast-path lines that Spark's parser handles correctly. The rest are parsed field by field.
"""

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lossbook.functions.numeric import array_literal
from lossbook.sources import schemas
from lossbook.sources.workspace import materialize

HEADER, MALFORMED, INVALID, SURPLUS, LOADED = VERDICTS = (
    "header",
    "malformed",
    "invalid",
    "surplus",
    "loaded",
)

NULL_MARKERS = ("NaN", "NA", "")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_INTEGER = r"\A-?[0-9]++\z"
_DECIMAL = r"\A-?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
# Match numbers too short to overflow their type, and strings without characters that Spark's parser would drop.
_FAST_PATH_PATTERNS = {
    "int": r"-?[0-9]{1,9}+",
    "bigint": r"-?[0-9]{1,18}+",
    "double": r"-?[0-9]{1,99}+(?:\.[0-9]++)?+",
    "string": r'(?!"?(?:NaN|NA)\b)(?:[^",\x{FFFF}]++|"(?:[^"\x00\x{FFFF}]++|"")++")',
}


@dataclass(frozen=True)
class CsvLayout:
    """Field layout and validation rules for a CSV input.

    ``fields`` lists all fields in file order; those not in ``schema`` are dropped. ``allowed`` maps integer columns
    to their accepted values. Valid lines are deduplicated on the ``unique`` ID column, keeping the first.
    """

    schema: StructType
    fields: Sequence[str]
    required: Sequence[str]
    allowed: Mapping[str, Sequence[int]] = field(default_factory=dict)
    unique: str | None = None

    def for_header(self, header: str) -> Self:
        """Return a copy of this layout matching ``header``, which may have reordered or extra columns."""
        fields = [name.strip().lower() for name in next(csv.reader([header]))]
        missing_columns = [name for name in self.schema.names if name not in fields]
        if missing_columns:
            raise ValueError(
                f"The CSV header lacks these columns: {', '.join(missing_columns)}"
            )
        return replace(self, fields=fields)

    def type_of(self, name: str) -> str:
        """Return a field's SQL type. Fields not in the schema are treated as strings."""
        return (
            self.schema[name].dataType.simpleString()
            if name in self.schema.names
            else "string"
        )


APPLICATION_LAYOUT = CsvLayout(
    schemas.APPLICATIONS,
    fields=[*schemas.APPLICATIONS.names, "remark"],
    required=[schemas.CLIENT, "target"],
    allowed={"target": [0, 1]},
    unique=schemas.CLIENT,
)
LOAN_MONTH_LAYOUT = CsvLayout(
    schemas.LOAN_MONTHS,
    fields=schemas.LOAN_MONTHS.names,
    required=[schemas.LOAN, schemas.CLIENT, schemas.MONTH],
)


def is_fast_path_line(layout: CsvLayout) -> Column:
    """Check whether a line matches the fast-path regex. Most valid lines match; invalid lines never do."""
    return F.col("line_text").rlike(
        _line_pattern(
            [_fast_path_field_pattern(name, layout) for name in layout.fields]
        )
    )


def parse_fast_path_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse the fast-path lines into typed rows."""
    records = lines.filter(is_fast_path_line(layout)).select(
        _parse_record(layout).alias("record")
    )
    return records.selectExpr(
        *[
            f"{_parsed_value_sql(name, layout)} AS {name}"
            for name in layout.schema.names
        ]
    )


def validate_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add a validation status (``verdict``) and a fast-path flag (``ordinary``) to each numbered line."""
    return mark_duplicates(apply_line_checks(lines, layout), layout)


def apply_line_checks(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Apply the row-level checks of ``validate_lines``, without duplicate detection."""
    verdict = (
        F.when(F.col("line_no") == 1, HEADER)
        .when(F.col("ordinary"), LOADED)
        .when(
            ~F.col("line_text").rlike(_line_pattern([_FIELD] * len(layout.fields))),
            MALFORMED,
        )
        .when(_first_invalid_column(layout).isNotNull(), INVALID)
        .otherwise(LOADED)
    )
    return lines.withColumn("ordinary", is_fast_path_line(layout)).withColumn(
        "verdict", verdict
    )


def mark_duplicates(validated: DataFrame, layout: CsvLayout) -> DataFrame:
    """Mark a valid line as a duplicate if a valid line with a lower ``line_id`` has the same unique key.

    Only IDs and keys are shuffled, using an aggregation and a join on ``line_id``, so a hot key does not cause
    skew. Duplicates are usually few, and materializing them lets Spark broadcast them in the final join.
    """
    if not layout.unique:
        return validated
    # Extract only the key. It is an integer, so it contains no quotes or commas.
    key_pattern = (
        rf'\A(?:(?:{_FIELD}),){{{layout.fields.index(layout.unique)}}}"?([^",]*+)'
    )
    key = F.regexp_extract("line_text", key_pattern, 1).try_cast("bigint")
    valid_lines = validated.filter(F.col("verdict") == LOADED)
    first_lines = valid_lines.groupBy(key).agg(F.min("line_id").alias("line_id"))
    duplicates = materialize(
        valid_lines.select("line_id").join(first_lines, "line_id", "anti"),
        "surplus-lines",
    )
    flagged = validated.join(
        duplicates.withColumn("surplus", F.lit(SURPLUS)), "line_id", "left"
    )
    return flagged.withColumn("verdict", F.coalesce("surplus", "verdict")).drop(
        "surplus"
    )


def parse_valid_lines(validated: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse lines marked ``LOADED`` into typed rows. Only lines that miss the fast path are parsed field by field."""
    fast_path = F.col("ordinary")
    parsed = F.when(fast_path, _parse_record(layout)).alias("record"), F.when(
        ~fast_path, _fields()
    ).alias("fields")

    def to_sql(name: str) -> str:
        fallback_sql = (
            f"{layout.type_of(name)}(get(fields, {layout.fields.index(name)}))"
        )
        return f"coalesce({_parsed_value_sql(name, layout)}, {fallback_sql}) AS {name}"

    return (
        validated.filter(F.col("verdict") == LOADED)
        .select(*parsed)
        .selectExpr(*map(to_sql, layout.schema.names))
    )


def get_rejected_lines(validated: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return rejected lines, excluding headers. For invalid lines, ``bad_column`` names the first failing column."""
    rejected = validated.filter(~F.col("verdict").isin(HEADER, LOADED)).drop("ordinary")
    return rejected.withColumn(
        "bad_column", F.when(F.col("verdict") == INVALID, _first_invalid_column(layout))
    )


def reconcile_line_counts(validated: DataFrame) -> DataFrame:
    """Count each file's lines by ``verdict``. The counts sum to ``total_lines``."""
    counts = [
        F.count_if(F.col("verdict") == verdict).alias(f"{verdict}_lines")
        for verdict in VERDICTS
    ]
    return validated.groupBy("file_name").agg(
        F.count("*").alias("total_lines"), *counts
    )


def _parse_record(layout: CsvLayout) -> Column:
    """Parse a fast-path line into a struct with Spark's CSV parser."""
    schema_ddl = ", ".join(
        f"field_{index} {layout.type_of(name)}"
        for index, name in enumerate(layout.fields)
    )
    return F.from_csv(
        "line_text", schema_ddl, {"escape": '"', "nullValue": "NA", "emptyValue": "NA"}
    )


def _parsed_value_sql(name: str, layout: CsvLayout) -> str:
    """Build the SQL expression that extracts a column from ``record``, converting NaN to null."""
    return f"nullif(record.field_{layout.fields.index(name)}, try_cast('NaN' AS {layout.type_of(name)}))"


def _line_pattern(fields: Sequence[str]) -> str:
    return r"\A" + ",".join(f"(?:{pattern})" for pattern in fields) + r"\z"


def _fast_path_field_pattern(name: str, layout: CsvLayout) -> str:
    patterns = [
        str(value)
        for value in layout.allowed.get(
            name, [_FAST_PATH_PATTERNS[layout.type_of(name)]]
        )
    ]
    return "|".join(patterns if name in layout.required else [*patterns, *NULL_MARKERS])


def _fields() -> Column:
    """Split a well-formed line into unquoted fields, converting null markers to null."""
    line = F.col("line_text")

    def unquote(text: Column) -> Column:
        inner = F.substring(text, 2, F.length(text) - 2)
        return F.when(
            text.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(text)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    values = F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )
    return F.transform(values, lambda text: F.when(~text.isin(*NULL_MARKERS), text))


def _first_invalid_column(layout: CsvLayout) -> Column:
    """Return the name of the first invalid field in a well-formed line, or null if all fields are valid."""

    def get_name_if_invalid(text: Column, rule: Column) -> Column:
        is_valid = (
            F.when(text.isNull(), ~rule["required"])
            .when(rule["type"] == "string", True)
            .when(
                rule["type"] == "double",
                text.rlike(_DECIMAL) & (F.abs(text.try_cast("double")) < float("inf")),
            )
            .when(~text.rlike(_INTEGER), False)
            .when(
                rule["allowed"].isNotNull(),
                F.array_contains(rule["allowed"], text.try_cast("bigint")),
            )
            .when(rule["type"] == "int", text.try_cast("int").isNotNull())
            .otherwise(text.try_cast("bigint").isNotNull())
        )
        return F.when(~is_valid.eqNullSafe(True), rule["name"])

    rules = [
        dict(
            name=name,
            type=layout.type_of(name),
            required=name in layout.required,
            allowed=layout.allowed.get(name),
        )
        for name in layout.fields
    ]
    rule_type = "array<struct<name: string, type: string, required: boolean, allowed: array<bigint>>>"
    return F.get(
        F.filter(
            F.zip_with(_fields(), array_literal(rules, rule_type), get_name_if_invalid),
            F.isnotnull,
        ),
        0,
    )
