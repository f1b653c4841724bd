"""Row and column operators of the bronze and silver layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions import clock_time


def trim_names(df: DataFrame) -> DataFrame:
    """Strip surrounding whitespace from every column name; values are untouched."""
    return df.toDF(*[c.strip() for c in df.columns])


def with_lineage(df: DataFrame, created_on, file_col: str | None = None) -> DataFrame:
    """Add ``file_name`` (the row's landing file) and ``created_on`` (one run-wide instant).

    ``file_col`` names a column already holding the landing file; without it
    the file comes from the scan's own metadata.
    """
    file_name = F.col(file_col) if file_col else F.col("_metadata.file_path")
    at = created_on if isinstance(created_on, Column) else F.lit(created_on).cast("timestamp")
    return df.withColumn("file_name", file_name).withColumn("created_on", at)


def keep_positive(df: DataFrame, total: str = "total_amount", distance: str = "trip_distance") -> DataFrame:
    """Silver's row filter: a non-null total above 0 and a distance above 0.

    Null distances fail ``> 0`` and go too.  As in Spark's ordering, NaN
    compares above every number and passes.
    """
    return df.where(F.col(total).isNotNull() & (F.col(total) > 0) & (F.col(distance) > 0))


def split_instant(ts: str, prefix: str) -> list[Column]:
    """``<prefix>_date`` and ``<prefix>_time`` (HH:mm:ss) of an instant column."""
    return [F.to_date(F.col(ts)).alias(f"{prefix}_date"), clock_time(F.col(ts)).alias(f"{prefix}_time")]


def conform(df: DataFrame, schema: T.StructType, sources: dict[str, Column | str] | None = None) -> DataFrame:
    """Project to a declared schema: rename, cast and order in one select.

    ``sources`` maps an output column to the input column or expression that
    feeds it; unmapped columns are read by their own name.  Casts of input
    data use ``try_cast`` so bad text gives null instead of an error.
    """
    sources = sources or {}
    cols = []
    for f in schema.fields:
        src = sources.get(f.name, f.name)
        c = F.col(src) if isinstance(src, str) else src
        cols.append(c.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep, per key, the row with the smallest ``order`` (ties: any of them).

    A single grouped aggregate with partial aggregation on the map side;
    ``dropDuplicates`` would keep an arbitrary row instead.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min(F.struct(order, *[c for c in others if c != order])).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others])


def preview(df: DataFrame, n: int = 10, order: Sequence[str] | None = None) -> DataFrame:
    """At most ``n`` rows for a quick look; a total order makes it repeatable."""
    if order:
        df = df.orderBy(*order)
    return df.limit(n)
