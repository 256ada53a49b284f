"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing its replacement, so a failed job leaves nothing to read.
Here each write goes to a new directory and becomes visible once a numbered version manifest references it.
Files are never deleted, so a DataFrame keeps reading the snapshot it was created from. Each table supports
only one writer at a time.
"""

import dataclasses
import json
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from lossbook.sources import files

_VERSION = "_version"
_REMOVED = "_removed"
_PART = "part"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its data directories and the metadata (``notes``) from the last full overwrite."""

    number: int = 0
    folders: Sequence[str] = ()
    batch_id: int | None = None
    notes: Mapping[str, Any] = dataclasses.field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """A table that is overwritten in full. Reads return no rows until the first commit."""

    spark: SparkSession
    location: str
    schema: StructType
    batch_id: int | None = dataclasses.field(default=None, kw_only=True)

    @staticmethod
    def find(spark: SparkSession, location: str) -> "Table | None":
        """Return a plain ``Table`` for ``location`` with its stored schema, or None if none is found."""
        schema_json = Table(spark, location, StructType()).notes().get("columns")
        return (
            Table(spark, location, StructType.fromJson(schema_json))
            if schema_json
            else None
        )

    def for_batch(self, batch_id: int) -> Self:
        """Return this table as an idempotent micro-batch sink that skips the write if it is already committed."""
        return dataclasses.replace(self, batch_id=batch_id)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._latest().number > 0

    def notes(self) -> Mapping[str, Any]:
        """Return the metadata recorded by the last full overwrite."""
        return self._latest().notes

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self.read_version(self._latest())

    def read_version(self, version: TableVersion) -> DataFrame:
        """Read a specific version, either staged or committed."""
        return self._scan(version.folders, self.schema)

    def read_as_stream(self) -> DataFrame:
        """Read the table as a stream that emits each row once. The table must have exactly one data directory."""
        (folder,) = self._latest().folders
        return self.spark.readStream.schema(self.schema).parquet(
            f"{self.location}/{folder}"
        )

    def replace(self, rows: DataFrame, **metadata: Any) -> None:
        """Atomically overwrite the table with ``rows``."""
        self._publish_once(rows, lambda _: self.stage(rows, **metadata))

    def clear(self) -> None:
        """Truncate the table by committing an empty version."""
        self.commit(TableVersion(self._latest().number + 1))

    def stage(self, rows: DataFrame, **metadata: Any) -> TableVersion:
        """Write the next version without committing it, so that it can be validated before readers see it."""
        version_number = self._latest().number + 1
        metadata = {**metadata, "columns": self.schema.jsonValue()}
        return TableVersion(
            version_number,
            self._write(rows.select(*self.schema.names)),
            self.batch_id,
            metadata,
        )

    def commit(self, version: TableVersion) -> None:
        """Commit a staged version. Fails if another version was committed since it was staged."""
        manifest = json.dumps(dataclasses.asdict(version))
        files.create_text_atomically(
            self.spark,
            f"{self._versions}/{version.number:010d}.json",
            manifest,
            f"{self.location}/drafts",
        )

    @property
    def _versions(self) -> str:
        return f"{self.location}/versions"

    def _latest(self) -> TableVersion:
        names = [
            name
            for name in files.list_names(self.spark, self._versions)
            if re.fullmatch(r"\d{10}\.json", name)
        ]
        if not names:
            return TableVersion()
        return TableVersion(
            **json.loads(files.read_text(self.spark, f"{self._versions}/{max(names)}"))
        )

    def _publish_once(
        self, rows: DataFrame, stage_next: Callable[[TableVersion], TableVersion]
    ) -> TableVersion:
        """Stage and commit the next version, unless a previous attempt already committed this batch."""
        version = self._latest()
        if (
            None in (self.batch_id, version.batch_id)
            or version.batch_id < self.batch_id
        ):
            version = stage_next(version)
            self.commit(version)
        elif version.batch_id == self.batch_id:
            # A replayed batch must still be evaluated so that the streaming query updates its state store.
            rows.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{self.location} is ahead of the stream's saved progress; they belong together"
            )
        return version

    def _extended(
        self, version: TableVersion, retained_folders: Sequence[str], rows: DataFrame
    ) -> TableVersion:
        return TableVersion(
            version.number + 1,
            [*retained_folders, *self._write(rows)],
            self.batch_id,
            version.notes,
        )

    def _write(self, rows: DataFrame) -> list[str]:
        folder = f"data/{uuid4().hex}"
        rows.write.parquet(f"{self.location}/{folder}")
        return [folder]

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*columns).limit(0)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.location}/{folder}" for folder in folders]
        )


@dataclass(frozen=True)
class KeyedTable(Table):
    """A merge-on-read table for sparse updates. Upserts write only changed keys; reads get each key's latest rows."""

    key: Sequence[str]

    def read_version(self, version: TableVersion) -> DataFrame:
        schema = StructType(
            [
                *self.schema,
                StructField(_VERSION, IntegerType()),
                StructField(_REMOVED, BooleanType()),
            ]
        )
        df = self._scan(version.folders, schema)
        if upsert_folders := version.folders[1:]:
            updates = (
                self._scan(upsert_folders, schema)
                .select(*self.key, _VERSION)
                .distinct()
            )
            key_conditions = [df[column] == updates[column] for column in self.key]
            df = df.join(
                updates,
                [
                    *key_conditions,
                    F.coalesce(df[_VERSION], F.lit(0)) < updates[_VERSION],
                ],
                "anti",
            )
        return df.filter(~F.col(_REMOVED).eqNullSafe(True)).select(*self.schema.names)

    def upsert(self, changes: DataFrame, removed: Column | None = None) -> DataFrame:
        """Replace all rows for each key in ``changes``. Rows matching ``removed`` are written as tombstones.

        Returns the persisted changes, including any columns outside the table schema, for downstream steps.
        """
        markers = {
            _VERSION: F.lit(self._latest().number + 1),
            _REMOVED: F.lit(False) if removed is None else removed,
        }
        df = changes.withColumns(markers)
        committed = self._publish_once(
            df, lambda version: self._extended(version, version.folders, df)
        )
        return self._scan(committed.folders[-1:], changes.schema)


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A table for updates that touch few partitions. Only the affected partitions are rewritten.

    ``partition`` is an integer expression that assigns each row to a partition.
    """

    partition: Column

    def read_split(self, partitions: Collection[int]) -> tuple[DataFrame, DataFrame]:
        """Read the given partitions and the remaining ones as two DataFrames, each scanning only its own files."""
        selected_folders, other_folders = self._split(self._latest(), partitions)
        return self._scan(selected_folders, self.schema), self._scan(
            other_folders, self.schema
        )

    def replace_partitions(
        self,
        partitions: Collection[int],
        rows: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the given partitions with ``rows`` and return the persisted rows with all their columns.

        ``check`` validates the staged rows before they become visible. If it raises, nothing is committed.
        """

        def read_partitions(version: TableVersion) -> DataFrame:
            return self._scan(self._split(version, partitions)[0], rows.schema)

        def stage_next(current: TableVersion) -> TableVersion:
            staged = self._extended(current, self._split(current, partitions)[1], rows)
            if check:
                check(read_partitions(staged))
            return staged

        return read_partitions(self._publish_once(rows, stage_next))

    @staticmethod
    def _split(
        version: TableVersion, partitions: Collection[int]
    ) -> tuple[list[str], list[str]]:
        suffixes = tuple(f"/{_PART}={partition}" for partition in partitions)
        selected_folders = [
            folder for folder in version.folders if folder.endswith(suffixes)
        ]
        return selected_folders, [
            folder for folder in version.folders if folder not in selected_folders
        ]

    def _write(self, rows: DataFrame) -> list[str]:
        folder = f"data/{uuid4().hex}"
        rows.withColumn(_PART, self.partition).write.partitionBy(_PART).parquet(
            f"{self.location}/{folder}"
        )
        names = files.list_names(self.spark, f"{self.location}/{folder}")
        return [f"{folder}/{name}" for name in names if name.startswith(f"{_PART}=")]
