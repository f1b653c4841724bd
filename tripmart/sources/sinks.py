"""Writing layer tables.

The default mode is ``errorifexists``: a second write to the same target
fails unless the caller asks for ``overwrite``, which replaces the old
content entirely.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

#: How Parquet files are written.  Columns of dimension keys repeat at most 86,400 texts; their dictionary
#: exceeds the usual 1 MB, beyond which every row would hold the whole text.
COMPACT = {"compression": "zstd", "parquet.dictionary.page.size": str(8 << 20)}


def write_path(df: DataFrame, path: str, partition_by: str | Iterable[str] | None = None,
               fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write a table to a path, optionally partitioned (hive layout)."""
    writer = df.write.format(fmt).mode(mode).options(**(COMPACT if fmt == "parquet" else {}))
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.save(path)


def write_table(df: DataFrame, name: str, path: str | None = None,
                partition_by: str | Iterable[str] | None = None,
                fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Save a catalog table: managed without ``path``, external with it."""
    writer = df.write.format(fmt).mode(mode).options(**(COMPACT if fmt == "parquet" else {}))
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def drop_tables(spark: SparkSession, names: Iterable[str]) -> None:
    """Drop catalog tables before a rebuild; missing tables are ignored.

    External tables keep their files, so rebuilding them needs ``overwrite``.
    """
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def ensure_database(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")


def count_files(spark: SparkSession, path: str) -> int:
    """Number of files at or below a path; 0 when nothing is there."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getContentSummary(at).getFileCount() if files.exists(at) else 0


def remove_path(spark: SparkSession, path: str) -> None:
    """Remove a table's folder on any file system; a missing one is ignored.  Only for folders that the caller has written itself."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(spark._jsc.hadoopConfiguration()).delete(at, True)
