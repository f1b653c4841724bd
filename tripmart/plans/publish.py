"""Publishing the gold tables as external catalog tables, and the trips as one flat report table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import instant_of
from tripmart.operators.joins import swap_key
from tripmart.sources.sinks import ensure_database, write_table


def publish(wh, mode: str = "errorifexists", root: str | None = None, database: str | None = None) -> DataFrame:
    """Write the five dimensions and the fact of one run, each once, as external tables.

    Each table goes to ``<root>/<name>`` and is registered as
    ``<database>.<name>``; the fact is partitioned by its vendor key.  The
    fact is copied from the written table, so its trip ids are the built
    ones.  An existing table or location makes this fail unless ``mode`` is
    ``overwrite``.  Returns table_name, location and rows of each table.
    """
    from tripmart.plans.warehouse import PUBLISHED

    from concurrent.futures import ThreadPoolExecutor

    database = database or wh.gold_database
    ensure_database(wh.spark, database)

    def one(name: str):
        location = f"{root.rstrip('/')}/{name}" if root else wh.gold_path(name)
        df = wh.read(name)
        wh.written.add(location)
        write_table(df, f"{database}.{name}", path=location,
                    partition_by="vendor_id" if name == "fact_trips" else None, fmt=wh.fmt, mode=mode)
        return name, location, wh.spark.read.table(f"{database}.{name}").count()

    # The six tables are independent writes, run as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(PUBLISHED)) as pool:
        out = list(pool.map(one, PUBLISHED))
    return wh.spark.createDataFrame(out, "table_name string, location string, rows bigint")


def published_report(wh) -> DataFrame:
    """table_name, location and rows of the run's published tables."""
    from tripmart.plans.warehouse import PUBLISHED

    wh.ensure("published")
    rows = []
    for name in PUBLISHED:
        full = f"{wh.gold_database}.{name}"
        rows.append((name, wh.gold_path(name), wh.spark.read.table(full).count()))
    return wh.spark.createDataFrame(rows, "table_name string, location string, rows bigint").select(
        "table_name", "location", F.col("rows").cast("bigint")
    )


#: Fact key -> (dimension, its key, the label that stands for it, name of the label in the report).
LABELS = {
    "vendor_id": ("dim_vendor", "vendor_key", "vendor_name", "vendor_name"),
    "payment_type_id": ("dim_payment", "payment_key", "payment_type_text", "payment_type_text"),
    "pickup_location_id": ("dim_location", "location_key", "location_name", "pickup_zone"),
    "dropoff_location_id": ("dim_location", "location_key", "location_name", "dropoff_zone"),
    "pickup_date_id": ("dim_date", "date_key", "date", "pickup_date"),
    "pickup_time_id": ("dim_time", "time_key", "time", "pickup_time"),
    "dropoff_date_id": ("dim_date", "date_key", "date", "dropoff_date"),
    "dropoff_time_id": ("dim_time", "time_key", "time", "dropoff_time"),
}


def trip_report(wh) -> DataFrame:
    """Every fact trip with its dimension values spelled out and the landing file that it came from."""
    rows, frames, sizes = wh.traced_fact(), wh.dimension_frames(), wh.dimension_rows()
    for column, (dim, key, label, name) in LABELS.items():
        rows = swap_key(rows, frames[dim], column, key, label, name, sizes[dim])
    return rows.select(
        "trip_id", "vendor_name", instant_of(F.col("pickup_date"), F.col("pickup_time")).alias("pickup_at"), instant_of(F.col("dropoff_date"), F.col("dropoff_time")).alias("dropoff_at"),
        "pickup_zone", "dropoff_zone", "payment_type_text", "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "total_amount", "file_name")


def trip_report_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the flat trip report as a catalog table, once per run, and read it."""
    from tripmart.plans.warehouse import warehouse_for

    wh = warehouse_for(spark, source_dir)
    name = f"{wh.gold_database}.trip_report"
    if not wh.done("trip_report"):
        ensure_database(spark, wh.gold_database)
        wh.written.add(wh.gold_path("trip_report"))
        write_table(trip_report(wh), name, path=wh.gold_path("trip_report"), fmt=wh.fmt, mode="overwrite")
        wh._record("trip_report", "gold", "trip_report", spark.read.table(name).count())
    return spark.read.table(name)
