"""Helpers for accessing shared cluster storage from Spark tasks."""

from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return a folder's fully qualified URI as Spark resolves it, so that tasks access the same location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    qualified = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path)
    return quote(qualified.toString(), safe="/:@")


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a URI, mapping Hadoop's ``s3a`` scheme to Arrow's ``s3``."""
    return FileSystem.from_uri(f"s3{uri[3:]}" if uri.startswith("s3a:") else uri)
