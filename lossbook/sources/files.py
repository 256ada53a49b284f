"""File utilities for Hadoop-compatible file systems."""

import math
from collections.abc import Sequence
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_UNKNOWN_SIZE = 2**63 - 1
_FOOTER_SAMPLE_SIZE = 16


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories matching a path or glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return len(file_system.globStatus(path) or ())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    return sorted(entry.getPath().getName() for entry in _list_statuses(spark, folder))


def get_source_fingerprint(df: DataFrame) -> str | None:
    """Return a fingerprint of a DataFrame's query plan and input files, or None if it reads no files."""
    plan = df._jdf.queryExecution().optimizedPlan()
    input_files = sorted(df.inputFiles())
    return (
        f"{plan.canonicalized().toString()}{plan.stats().sizeInBytes()}{input_files}"
        if input_files
        else None
    )


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's sources without triggering a job. Unknown sizes count as zero."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    ]
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def estimate_rows_per_byte(df: DataFrame) -> float:
    """Estimate rows per byte of a DataFrame's input files by sampling Parquet footers, without triggering a job."""
    input_files = sorted(df.inputFiles())
    step = max(math.ceil(len(input_files) / _FOOTER_SAMPLE_SIZE), 1)
    file_stats = [
        _read_parquet_stats(df.sparkSession, uri) for uri in input_files[::step]
    ]
    return sum(num_rows for num_rows, _ in file_stats) / max(
        sum(num_bytes for _, num_bytes in file_stats), 1
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(
    spark: SparkSession, location: str, text: str, staging_dir: str
) -> None:
    """Atomically create a small text file by writing it to ``staging_dir`` and renaming it."""
    file_system, path = _get_filesystem_and_path(spark, location)
    _, staging_path = _get_filesystem_and_path(spark, f"{staging_dir}/{uuid4().hex}")
    stream = file_system.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(staging_path, path):
        raise FileExistsError(f"{location} was written by another job")


def _read_parquet_stats(spark: SparkSession, uri: str) -> tuple[int, int]:
    """Return (row count, size in bytes), or (0, 0) for a file without a readable Parquet footer, such as a CSV."""
    apache = spark._jvm.org.apache
    hadoop_conf = spark._jsc.hadoopConfiguration()
    parquet = apache.parquet
    path = apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    try:
        file = parquet.hadoop.util.HadoopInputFile.fromPath(path, hadoop_conf)
        reader = parquet.hadoop.ParquetFileReader.open(
            file, parquet.HadoopReadOptions.builder(hadoop_conf).build()
        )
    except Py4JJavaError:
        return 0, 0
    try:
        return reader.getRecordCount(), file.getLength()
    finally:
        reader.close()


def _list_statuses(spark: SparkSession, folder: str) -> Sequence[JavaObject]:
    file_system, path = _get_filesystem_and_path(spark, folder)
    return file_system.listStatus(path) if file_system.exists(path) else ()


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
