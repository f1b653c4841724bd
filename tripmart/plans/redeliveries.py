"""What a re-delivered landing file changed against the delivery before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart import session
from tripmart.feeds import COORDS, FEEDS, ZONED, Feed
from tripmart.functions import cents
from tripmart.sources.tables import input_table

#: Columns that tell which trip a line is about, besides vendor and both instants.
PLACES = {ZONED.name: ("PULocationID", "DOLocationID"), COORDS.name: ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")}


def successive_deliveries(inventory: DataFrame) -> DataFrame:
    """``feed, file_base, file_path, previous_path`` of each delivery that follows another of the same file name."""
    named = inventory.select("feed", F.regexp_extract("file_path", r"([^/]+)$", 1).alias("file_base"), "file_path", "arrived_at")
    order = Window.partitionBy("feed", "file_base").orderBy("arrived_at", "file_path")
    return named.withColumn("previous_path", F.lag("file_path").over(order)).where("previous_path is not null").drop("arrived_at")


def compare_deliveries(trips: DataFrame, pairs: DataFrame, feed: Feed) -> DataFrame:
    """Match the lines of each delivery with those of the one before: equal lines first, then lines about the same trip.

    Both are compared as multisets, so repeated lines pair up one by one.  Null equals null and NaN equals NaN.
    """
    sides = pairs.select("file_path", F.explode(F.array(
        F.struct(F.col("file_path").alias("source_file"), F.lit(1).alias("new")), F.struct(F.col("previous_path").alias("source_file"), F.lit(0).alias("new")))).alias("side"))
    lines = trips.join(sides.select("file_path", "side.*"), "source_file")
    values = [c for c in trips.columns if c != "source_file"]
    amount = cents(F.nanvl(F.coalesce("total_amount", F.lit(0.0)), F.lit(0.0)))
    equal = lines.groupBy("file_path", *values).agg(F.sum("new").alias("new"), F.sum(1 - F.col("new")).alias("old"))
    both = F.least("new", "old")
    equal = equal.select("*", both.alias("unchanged"), (F.col("new") - both).alias("new_left"), (F.col("old") - both).alias("old_left"), (amount * (F.col("new") - F.col("old"))).alias("change"))
    trip = [feed.vendor, feed.pickup, feed.dropoff, *PLACES[feed.name]]
    same = equal.groupBy("file_path", *trip).agg(*[F.sum(c).alias(c) for c in ("new", "old", "unchanged", "new_left", "old_left", "change")])
    same = same.withColumn("corrected", F.least("new_left", "old_left"))
    sums = same.groupBy("file_path").agg(*[F.sum(c).alias(c) for c in ("new", "old", "unchanged", "corrected", "change")])
    number = lambda c: F.coalesce(c, F.lit(0).cast("bigint"))
    counted = pairs.join(sums, "file_path", "left").withColumns({c: number(c) for c in sums.columns if c != "file_path"})
    return counted.select(
        "feed", "file_base", "file_path", "previous_path", F.col("old").alias("previous_rows"), F.col("new").alias("rows"), "unchanged", "corrected",
        F.expr("old - unchanged - corrected").alias("removed"), F.expr("new - unchanged - corrected").alias("added"), (F.col("change") / 100).alias("total_change"))


def redelivery_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per re-delivered landing file: unchanged, corrected, removed and added lines, and the change of the total."""
    session.configure(spark)
    pairs = successive_deliveries(input_table(spark, source_dir, "landing_files"))
    zoned, coords = (compare_deliveries(input_table(spark, source_dir, feed.table), pairs.where(F.col("feed") == name), feed) for name, feed in FEEDS.items())
    return zoned.unionByName(coords)
