"""Input tables and layer tables, by path or by catalog name."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def input_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the raw input tables (``trips_zoned``, ``taxi_zones``, ...) of a folder."""
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def read_path(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a layer table written by path.

    With a schema, partition columns keep their declared type (instead of an
    inferred one) and the columns come back in declared order.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


def read_table(spark: SparkSession, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a catalog table, re-selected into declared order when a schema is given."""
    df = spark.read.table(name)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df
