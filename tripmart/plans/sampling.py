"""Approximate and sampled views of the trip feeds.

Each trades exactness for a single cheap pass with a stated error bound;
all of them aggregate with map-side partial aggregation and never move a
whole group to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.feeds import ZONED
from tripmart.plans.warehouse import warehouse_for


def approx_fare_quantiles_by_vendor(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of silver totals per vendor code.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group; its rank
    error is at most n / ``accuracy`` and every returned value is a value of
    the group.
    """
    wh = warehouse_for(spark, source_dir)
    s = wh.table("silver_zoned")
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = s.groupBy("vendor_id").agg(F.count("*").alias("trips"), q.alias("_q"))
    return agg.select("vendor_id", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_top_zone_pairs(spark: SparkSession, source_dir: str, phi: float = 0.001) -> DataFrame:
    """Heavy-hitter (pickup, dropoff) pairs of the raw zone-id feed: count at least phi * N.

    Pairs are counted exactly in one aggregation whose partial counts are
    combined on the map side; the number of pairs is bounded by the zone set
    squared, so the total N is taken over the aggregated pairs.  Exact counts
    meet the heavy-hitter guarantee with zero error.
    """
    wh = warehouse_for(spark, source_dir)
    pairs = wh.input(ZONED.table).groupBy(
        F.col("PULocationID").alias("pickup_location_id"), F.col("DOLocationID").alias("dropoff_location_id")
    ).agg(F.count("*").alias("est_trips"))
    total = F.sum("est_trips").over(Window.partitionBy())
    return pairs.withColumn("_n", total).where(F.col("est_trips") >= F.lit(phi) * F.col("_n")).drop("_n")


def stratified_trip_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Raw zone-id trips, each kept independently with probability ``fraction``.

    The same fraction applies to every vendor stratum (null included), so
    every stratum is sampled at the same rate.  A row is drawn by its file and
    its place in it, so the same seed on the same input files gives the same
    rows however the files are split among tasks.
    """
    trips = warehouse_for(spark, source_dir).input(ZONED.table)
    drawn = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return trips.where(F.shiftrightunsigned(drawn, 11) < F.lit(int(fraction * 2**53)))
