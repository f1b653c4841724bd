"""How many taxis the city needs at once, and how many trips could have shared one.

Both jobs follow trips along the time line.  Neither sorts a whole time line in one task: it
is cut into hours or days, and what holds across the cuts is carried over as small sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions import instant_of
from tripmart.plans.warehouse import warehouse_for

HOUR, DAY = 3600, 86_400


def distinct_trips(silver: DataFrame) -> DataFrame:
    """``vendor_id, begins, ends`` (seconds since 1970) and both zones of each trip; repeated and re-delivered lines count once."""
    seconds = lambda side: F.unix_timestamp(instant_of(F.col(f"{side}_date"), F.col(f"{side}_time")))
    return silver.select("vendor_id", seconds("pickup").alias("begins"), seconds("dropoff").alias("ends"), "pickup_location_id", "dropoff_location_id").distinct()


def peak_fleet(silver: DataFrame) -> DataFrame:
    """Per clock hour with a trip underway: the most trips underway at once, when first, and how many on average.

    Trips that take no time or more than a day don't count.  A trip is underway from its
    pickup second up to, but not including, its dropoff second.
    """
    trips = distinct_trips(silver).where((F.col("ends") - F.col("begins")).between(1, DAY))
    events = trips.select(F.explode(F.array(F.struct(F.col("begins").alias("at"), F.lit(1).alias("change")), F.struct(F.col("ends").alias("at"), F.lit(-1).alias("change")))).alias("e"))
    changes = events.groupBy("e.at").agg(F.sum("e.change").alias("change")).withColumn("hour", F.expr(f"at - pmod(at, {HOUR})"))
    in_order = Window.orderBy("hour")
    hours = changes.groupBy("hour").agg(F.sum("change").alias("net"), F.sum((F.col("hour") + HOUR - F.col("at")) * F.col("change")).alias("moved"))
    hours = hours.withColumns({"after": F.sum("net").over(in_order), "next": F.lead("hour").over(in_order)})
    # Hours without any pickup or dropoff follow the one before them, as long as trips are underway.
    last = F.when(F.col("after") > 0, F.col("next") - HOUR).otherwise(F.col("hour"))
    each = hours.select("*", F.explode(F.sequence("hour", last, F.lit(HOUR))).alias("clock"))
    quiet = F.col("clock") > F.col("hour")
    each = each.select(F.col("clock").alias("hour"), F.when(quiet, F.col("after")).otherwise(F.col("after") - F.col("net")).alias("before"), F.when(quiet, 0).otherwise(F.col("moved")).alias("moved"))
    opening = each.select("hour", F.col("hour").alias("at"), F.lit(0).cast("long").alias("change"))
    steps = changes.select("hour", "at", "change").unionByName(opening).groupBy("hour", "at").agg(F.sum("change").alias("change"))
    risen = steps.withColumn("risen", F.sum("change").over(Window.partitionBy("hour").orderBy("at")))
    peaks = risen.groupBy("hour").agg(F.max(F.struct("risen", (-F.col("at")).alias("early"))).alias("peak"))
    underway = F.col("before") * HOUR + F.col("moved")
    return peaks.join(each, "hour").where(underway > 0).select(
        F.timestamp_seconds("hour").alias("hour_start"), (F.col("before") + F.col("peak.risen")).alias("peak_trips"),
        F.timestamp_seconds(-F.col("peak.early")).alias("peak_at"), (underway / HOUR).alias("avg_trips"))


def shared_rides(silver: DataFrame, wait: int = 300) -> DataFrame:
    """Per pickup zone: trips, those that could share a taxi with another, and how many trips sharing saves at most.

    Trips between the same zones can share when their pickups lie at most ``wait`` seconds apart.  In a
    chain of n trips with no larger gap, n div 2 pairs fit and no more.
    """
    pair = ["pickup_location_id", "dropoff_location_id"]
    starts = distinct_trips(silver).groupBy(*pair, "begins").agg(F.count("*").alias("n")).withColumn("day", F.floor(F.col("begins") / DAY))
    in_day, days = Window.partitionBy(*pair, "day").orderBy("begins"), Window.partitionBy(*pair).orderBy("day")
    last = starts.groupBy(*pair, "day").agg(F.max("begins").alias("last")).withColumn("before", F.lag("last").over(days)).drop("last")
    null_safe = [F.col(f"s.{c}").eqNullSafe(F.col(f"d.{c}")) for c in [*pair, "day"]]
    placed = starts.withColumn("previous", F.lag("begins").over(in_day)).alias("s").join(last.alias("d"), null_safe).select("s.*", F.coalesce("s.previous", "d.before").alias("previous_begins"))
    gap = (F.col("previous_begins").isNull() | (F.col("begins") - F.col("previous_begins") > wait)).cast("long")
    chained = placed.withColumn("gap", gap).withColumn("chain", F.sum("gap").over(in_day))
    # A day's chain 0 goes on from the day before; counting all earlier gaps gives chains one number across days.
    parts = chained.groupBy(*pair, "day", "chain").agg(F.sum("n").alias("n"), F.sum("gap").alias("gaps"))
    earlier = parts.groupBy(*pair, "day").agg(F.sum("gaps").alias("gaps")).withColumn("offset", F.sum("gaps").over(days) - F.col("gaps")).drop("gaps")
    whole = parts.alias("s").join(earlier.alias("d"), null_safe).select("s.*", (F.col("s.chain") + F.col("d.offset")).alias("number"))
    chains = whole.groupBy(*pair, "number").agg(F.sum("n").alias("n"))
    shared = F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0).cast("long"))
    zones = chains.groupBy("pickup_location_id").agg(F.sum("n").alias("trips"), shared.alias("shareable"), F.sum(F.expr("n div 2")).alias("saved_trips"))
    return zones.withColumn("saved_share", F.col("saved_trips") / F.col("trips"))


def peak_fleet_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most zone-id trips underway at the same moment, for each hour."""
    return peak_fleet(warehouse_for(spark, source_dir).table("silver_zoned"))


def shared_ride_potential(spark: SparkSession, source_dir: str, wait: int = 300) -> DataFrame:
    """Per pickup zone, how many zone-id trips could be saved by sharing taxis."""
    return shared_rides(warehouse_for(spark, source_dir).table("silver_zoned"), wait)
