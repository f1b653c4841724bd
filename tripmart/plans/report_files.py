"""The flat trip report as plain CSV files by month, with a manifest to check them against."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions import cents
from tripmart.plans.publish import trip_report_extract
from tripmart.plans.warehouse import warehouse_for

#: Quotes are doubled, outer spaces and line breaks kept; a null is nothing, an empty text a pair of quotes.
CSV = {"header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_report_files(report: DataFrame, path: str, most_rows: int = 1_000_000, mode: str = "errorifexists") -> None:
    """Write each row to one CSV file of at most ``most_rows`` rows, in the folder of its pickup month (``month=2019-03-01``).

    A stopped run leaves no finished file; starting it again with mode ``overwrite`` replaces whatever is at ``path``.
    """
    by_month = report.withColumn("month", F.trunc("pickup_at", "month")).hint("rebalance", "month")
    by_month.write.partitionBy("month").options(**CSV, maxRecordsPerFile=most_rows).mode(mode).csv(path)


def read_report_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all files with the report's column types, besides ``month``, ``path`` and ``size_bytes`` of their file."""
    columns = T.StructType([*schema.fields, T.StructField("month", T.DateType())])
    nothing = uuid.uuid4().hex  # stands for a field without text while reading, so that an empty text stays one
    rows = spark.read.schema(columns).options(**CSV, multiLine=True, mode="FAILFAST", nullValue=nothing).csv(path)
    return rows.select("*", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size_bytes"))


def manifest(rows: DataFrame) -> DataFrame:
    """``month, path, rows, size_bytes, revenue_cents`` of each file."""
    amount = cents(F.nanvl(F.coalesce("total_amount", F.lit(0.0)), F.lit(0.0)))
    return rows.groupBy("month", "path", "size_bytes").agg(F.count("*").alias("rows"), F.sum(amount).alias("revenue_cents")).select("month", "path", "rows", "size_bytes", "revenue_cents")


def months_of(files: DataFrame) -> DataFrame:
    """Files, rows and revenue of each month."""
    return files.groupBy("month").agg(F.count("*").alias("files"), F.sum("rows").alias("rows"), (F.sum("revenue_cents") / 100).alias("revenue"))


def report_file_export(spark: SparkSession, source_dir: str, most_rows: int = 1_000_000) -> DataFrame:
    """Export every fact trip to CSV files, save their manifest, and sum up what the files hold by month."""
    report, wh = trip_report_extract(spark, source_dir), warehouse_for(spark, source_dir)
    path, listed = wh.gold_path("trip_report_files"), wh.gold_path("trip_report_manifest")
    write_report_files(report, path, most_rows, mode="overwrite")
    manifest(read_report_files(spark, path, report.schema)).write.mode("overwrite").parquet(listed)
    return months_of(spark.read.parquet(listed))
