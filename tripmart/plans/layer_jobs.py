"""Jobs that build or read the warehouse layers of one input folder.

Each job takes (spark, source_dir) and returns a DataFrame.  They share the
session's warehouse run over that folder (see ``plans.warehouse``), so a
layer is written once per session and every later job reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.cleaning import preview
from tripmart.operators.spatial import assign_zone
from tripmart.plans.publish import published_report
from tripmart.plans.warehouse import warehouse_for


def bronze_zoned_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone-id trips landed in bronze: every delivered line, unused columns dropped, lineage added."""
    return warehouse_for(spark, source_dir).table("bronze_zoned")


def bronze_coords_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coordinate trips landed in bronze: header names trimmed, values exactly as delivered."""
    return warehouse_for(spark, source_dir).table("bronze_coords")


def silver_zoned_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone-id trips cleaned and conformed to the 18 silver columns."""
    return warehouse_for(spark, source_dir).table("silver_zoned")


def silver_coords_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coordinate trips cleaned, placed in zones and conformed to the 17 silver columns."""
    return warehouse_for(spark, source_dir).table("silver_coords")


def silver_preview(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """A handful of zone-id silver rows for a quick look at the layer."""
    return preview(warehouse_for(spark, source_dir).table("silver_zoned"), n)


def dim_vendor_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vendor dimension: feed code, name and key."""
    return warehouse_for(spark, source_dir).table("dim_vendor")


def dim_payment_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment dimension: feed code, label and key."""
    return warehouse_for(spark, source_dir).table("dim_payment")


def dim_time_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The time dimension: one row per second of the day."""
    return warehouse_for(spark, source_dir).table("dim_time")


def dim_date_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension: every day of the calendar years the fact covers."""
    return warehouse_for(spark, source_dir).table("dim_date")


def dim_location_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The location dimension: the first zone feature per name, with an int id and a key."""
    return warehouse_for(spark, source_dir).table("dim_location")


def fact_trips_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trip fact: eight inner dimension lookups over zone-id silver, plus a trip id."""
    return warehouse_for(spark, source_dir).table("fact_trips")


def fact_both_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """One trip fact over both feeds, the coordinate feed's text codes and zones mapped to the dimensions."""
    return warehouse_for(spark, source_dir).table("fact_both_feeds")


def gold_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the five dimensions and the fact as external tables; report their rows."""
    return published_report(warehouse_for(spark, source_dir))


def warehouse_end_to_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run bronze, silver and gold for both feeds; report every written table's rows."""
    return warehouse_for(spark, source_dir).run()


def _lookup(spark: SparkSession, source_dir: str, x: str, y: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    points = wh.input("trips_coords").select(x, y)
    return assign_zone(points, wh.zone_index(), x, y, "location_id", wh.cell, wh.zone_index_fits_broadcast())


def zone_lookup_pickup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone of every coordinate-feed pickup point (strict containment, first feature wins)."""
    return _lookup(spark, source_dir, "pickup_longitude", "pickup_latitude")


def zone_lookup_dropoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone of every coordinate-feed dropoff point (strict containment, first feature wins)."""
    return _lookup(spark, source_dir, "dropoff_longitude", "dropoff_latitude")

