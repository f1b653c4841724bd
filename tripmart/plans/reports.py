"""Reports over the star schema and the silver layer.

Star-schema reports read the published fact with the natural values its
keys stand for (eight broadcast lookups, no shuffle of trips), then
aggregate with map-side partial aggregation.  Money is summed in whole
cents and divided once, so totals do not depend on summation order.
Windows without a partition only ever run over already-aggregated rows whose
count is bounded by the calendar, the vendor list or the zone set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions import cents, duration_seconds, month_start
from tripmart.operators.stats import exact_percentiles
from tripmart.plans.warehouse import warehouse_for
from tripmart.sources.zones import zone_features

PAYMENT_LABELS = ["CRD", "CSH", "DIS", "UNK", "NOC"]


def _labelled_fact(wh, *needed: str) -> DataFrame:
    """Fact rows with vendor_name, payment_type_text and the ``needed`` natural values."""
    from tripmart.plans.dimensions import natural_fact

    nat = natural_fact(wh.table("fact_trips"), wh.dimension_frames(), wh.dimension_rows(), set(needed))
    vend = F.broadcast(wh.table("dim_vendor").select(F.col("vendor_key").alias("vendor_id"), "vendor_name"))
    pay = F.broadcast(wh.table("dim_payment").select(F.col("payment_key").alias("payment_type_id"),
                                                    "payment_type_text"))
    return nat.join(vend, "vendor_id").join(pay, "payment_type_id")


def vendor_tip_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vendors ranked by average tip over the trip fact (ties share a rank)."""
    wh = warehouse_for(spark, source_dir)
    vend = F.broadcast(wh.table("dim_vendor").select(F.col("vendor_key").alias("vendor_id"), "vendor_name"))
    per_vendor = (
        wh.table("fact_trips").select("vendor_id", "tip_amount").join(vend, "vendor_id")
        .groupBy("vendor_name")
        .agg(F.count("tip_amount").alias("trips"), F.sum(cents(F.col("tip_amount"))).alias("tip_cents"))
    )
    return rank_by_average_tip(per_vendor)


def rank_by_average_tip(per_vendor: DataFrame) -> DataFrame:
    """vendor_name, trips, avg_tip, tip_rank from (vendor_name, trips, tip_cents); vendors without any tip value come last."""
    avg = F.when(F.col("trips") > 0, F.col("tip_cents") / (F.col("trips") * 100.0))
    ranked = per_vendor.withColumn("avg_tip", avg)
    return ranked.select(
        "vendor_name", F.col("trips").cast("bigint").alias("trips"), "avg_tip",
        F.rank().over(Window.orderBy(F.desc("avg_tip"))).cast("int").alias("tip_rank"),
    )


def trips_by_pickup_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, revenue and distance per pickup zone, with its share and rank."""
    wh = warehouse_for(spark, source_dir)
    agg = wh.natural_fact("pickup_location_id").groupBy("pickup_location_id").agg(
        F.count("*").alias("trips"),
        (F.sum(cents(F.col("total_amount"))) / 100.0).alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
    )
    names = F.broadcast(wh.table("dim_location").select(F.col("location_id").alias("pickup_location_id"),
                                                        "location_name"))
    everything = Window.partitionBy()
    return agg.join(names, "pickup_location_id", "left").select(
        "pickup_location_id", "location_name", "trips", "revenue", "avg_distance",
        (F.col("trips") / F.sum("trips").over(everything)).alias("trip_share"),
        F.rank().over(Window.orderBy(F.desc("trips"))).cast("int").alias("zone_rank"),
    )


def _weekday(date) -> F.Column:
    """1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(date) + 5) % 7 + 1).cast("int")


def hourly_demand_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, average fare and tip for each of the 168 (weekday, hour) pairs."""
    wh = warehouse_for(spark, source_dir)
    silver = wh.table("silver_zoned")
    agg = silver.groupBy(
        _weekday(F.col("pickup_date")).alias("weekday"),
        F.substring("pickup_time", 1, 2).cast("int").alias("hour"),
    ).agg(F.count("*").alias("trips"), F.avg("fare_amount").alias("avg_fare"), F.avg("tip_amount").alias("avg_tip"))
    grid = spark.range(0, 7 * 24, 1, 1).select(
        (F.col("id") / 24 + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    return grid.join(agg, ["weekday", "hour"], "left").select(
        "weekday", "hour", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"), "avg_fare", "avg_tip"
    )


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily trips, revenue and tips, with a trailing seven-day revenue sum."""
    wh = warehouse_for(spark, source_dir)
    daily = wh.natural_fact("pickup_date").groupBy("pickup_date").agg(
        F.count("*").alias("trips"),
        F.sum(cents(F.col("total_amount"))).alias("rev_c"),
        F.sum(cents(F.col("tip_amount"))).alias("tip_c"),
    )
    week = Window.orderBy(F.unix_date("pickup_date")).rangeBetween(-6, 0)
    return daily.select(
        "pickup_date", "trips", (F.col("rev_c") / 100.0).alias("revenue"), (F.col("tip_c") / 100.0).alias("tips"),
        (F.sum("rev_c").over(week) / 100.0).alias("revenue_7d"),
    )


def monthly_vendor_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly trips, revenue, distance, passengers and market share per vendor."""
    wh = warehouse_for(spark, source_dir)
    agg = _labelled_fact(wh, "pickup_date").groupBy(month_start(F.col("pickup_date")).alias("month"), "vendor_name").agg(
        F.count("*").alias("trips"),
        (F.sum(cents(F.col("total_amount"))) / 100.0).alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("passenger_count").alias("avg_passengers"),
    )
    return agg.withColumn("market_share", F.col("trips") / F.sum("trips").over(Window.partitionBy("month")))


def payment_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of each payment type, with average tip and tip rate."""
    wh = warehouse_for(spark, source_dir)
    agg = _labelled_fact(wh, "pickup_date").groupBy(
        month_start(F.col("pickup_date")).alias("month"), "payment_type_text").agg(
        F.count("*").alias("trips"),
        F.avg("tip_amount").alias("avg_tip"),
        F.sum(cents(F.col("tip_amount"))).alias("tip_c"),
        F.sum(cents(F.col("fare_amount"))).alias("fare_c"),
    )
    return agg.select(
        "month", "payment_type_text", "trips",
        (F.col("trips") / F.sum("trips").over(Window.partitionBy("month"))).alias("trip_share"),
        "avg_tip",
        F.when(F.col("fare_c") != 0, F.col("tip_c") / F.col("fare_c")).alias("tip_rate"),
    )


def top_zone_pairs(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The most travelled pickup-to-dropoff pairs; ties at the cut are kept."""
    wh = warehouse_for(spark, source_dir)
    pairs = wh.natural_fact("pickup_location_id", "dropoff_location_id").groupBy(
        "pickup_location_id", "dropoff_location_id").agg(
        F.count("*").alias("trips"), F.avg("total_amount").alias("avg_total")
    )
    ranked = pairs.withColumn("pair_rank", F.rank().over(Window.orderBy(F.desc("trips"))).cast("int"))
    return ranked.where(F.col("pair_rank") <= k)


def zone_flow_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures, arrivals, net flow and internal trips per zone."""
    wh = warehouse_for(spark, source_dir)
    nat = wh.natural_fact("pickup_location_id", "dropoff_location_id")
    ends = nat.select(
        F.explode(F.array(
            F.struct(F.col("pickup_location_id").alias("location_id"), F.lit(1).alias("dep"), F.lit(0).alias("arr"),
                     (F.col("pickup_location_id") == F.col("dropoff_location_id")).cast("int").alias("inside")),
            F.struct(F.col("dropoff_location_id").alias("location_id"), F.lit(0).alias("dep"), F.lit(1).alias("arr"),
                     F.lit(0).alias("inside")),
        )).alias("e")
    ).select("e.*")
    agg = ends.groupBy("location_id").agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"),
        F.sum("inside").cast("bigint").alias("internal"),
    )
    return agg.select("location_id", "departures", "arrivals",
                      (F.col("arrivals") - F.col("departures")).alias("net"), "internal")


def _silver_durations(wh) -> DataFrame:
    s = wh.table("silver_zoned")
    return s.withColumn(
        "duration_s", duration_seconds(F.col("pickup_date"), F.col("pickup_time"), F.col("dropoff_date"),
                                       F.col("dropoff_time"))
    )


def trip_duration_percentiles_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median and 90th percentile of trip duration per pickup zone."""
    wh = warehouse_for(spark, source_dir)
    d = _silver_durations(wh)
    basic = d.groupBy("pickup_location_id").agg(
        F.count("*").alias("trips"), F.min("duration_s").alias("min_s"), F.max("duration_s").alias("max_s")
    )
    pct = exact_percentiles(d, ["pickup_location_id"], "duration_s", {"median_s": 0.5, "p90_s": 0.9})
    return basic.join(pct, "pickup_location_id", "left").select(
        "pickup_location_id", "trips", "median_s", "p90_s", "min_s", "max_s"
    )


def busiest_hour_per_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each pickup zone's hour(s) of day with the most pickups."""
    wh = warehouse_for(spark, source_dir)
    counts = wh.table("silver_zoned").groupBy(
        "pickup_location_id", F.substring("pickup_time", 1, 2).cast("int").alias("hour")
    ).agg(F.count("*").alias("trips"))
    zone = Window.partitionBy("pickup_location_id")
    return counts.select(
        "*", F.max("trips").over(zone).alias("_top"), F.sum("trips").over(zone).alias("_all")
    ).where(F.col("trips") == F.col("_top")).select(
        "pickup_location_id", "hour", "trips", (F.col("trips") / F.col("_all")).alias("share")
    )


def passenger_count_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact trips per passenger count, with share and average total."""
    wh = warehouse_for(spark, source_dir)
    agg = wh.table("fact_trips").groupBy("passenger_count").agg(
        F.count("*").alias("trips"), F.avg("total_amount").alias("avg_total")
    )
    return agg.select("passenger_count", "trips",
                      (F.col("trips") / F.sum("trips").over(Window.partitionBy())).alias("trip_share"), "avg_total")


def vendor_payment_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact trips per vendor (rows) and payment label (columns)."""
    wh = warehouse_for(spark, source_dir)
    piv = _labelled_fact(wh).groupBy("vendor_name").pivot("payment_type_text", PAYMENT_LABELS).count()
    cols = [F.coalesce(F.col(p), F.lit(0)).cast("bigint").alias(p) for p in PAYMENT_LABELS]
    out = piv.select("vendor_name", *cols)
    return out.withColumn("total", sum((F.col(p) for p in PAYMENT_LABELS), F.lit(0)).cast("bigint"))


def borough_zone_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue rolled up from pickup zone to borough to a grand total."""
    wh = warehouse_for(spark, source_dir)
    feats = zone_features(wh.input("taxi_zones")).where(F.col("location_id").isNotNull())
    first = feats.groupBy("location_id").agg(F.min(F.struct("feature_pos", "borough")).alias("f"))
    borough = F.broadcast(first.select(F.col("location_id").alias("pickup_location_id"),
                                       F.col("f.borough").alias("borough")))
    trips = wh.natural_fact("pickup_location_id").select("pickup_location_id", "total_amount").join(borough, "pickup_location_id", "left")
    rolled = trips.rollup("borough", "pickup_location_id").agg(
        F.count("*").alias("trips"), F.sum(cents(F.col("total_amount"))).alias("rev_c"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "zone").when(F.col("_gid") == 1, "borough").otherwise("all")
    return rolled.select(
        level.alias("level"), "borough", "pickup_location_id", "trips", (F.col("rev_c") / 100.0).alias("revenue")
    )


def weekly_zone_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Week-over-week change in pickups per zone (weeks start on Monday)."""
    wh = warehouse_for(spark, source_dir)
    week = F.date_sub(F.col("pickup_date"), _weekday(F.col("pickup_date")) - 1)
    weekly = wh.natural_fact("pickup_location_id", "pickup_date").groupBy("pickup_location_id", week.alias("week")).agg(F.count("*").alias("trips"))
    prev = weekly.select("pickup_location_id", F.date_add("week", 7).alias("week"), F.col("trips").alias("prev_trips"))
    joined = weekly.join(prev, ["pickup_location_id", "week"], "left").withColumn(
        "prev_trips", F.coalesce("prev_trips", F.lit(0)).cast("bigint")
    )
    change = F.col("trips") - F.col("prev_trips")
    return joined.select(
        "pickup_location_id", "week", "trips", "prev_trips", change.alias("change"),
        F.when(F.col("prev_trips") != 0, change / F.col("prev_trips")).alias("pct_change"),
    )


def fare_per_mile_by_rate_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fare per mile and exact median fare per rate code of the raw zone-id feed."""
    wh = warehouse_for(spark, source_dir)
    raw = wh.input("trips_zoned").where((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0))
    agg = raw.groupBy("RatecodeID").agg(
        F.count("*").alias("trips"), (F.sum("fare_amount") / F.sum("trip_distance")).alias("fare_per_mile")
    )
    med = exact_percentiles(raw, ["RatecodeID"], "fare_amount", {"median_fare": 0.5})
    return agg.join(med, agg["RatecodeID"].eqNullSafe(med["RatecodeID"]), "left").select(
        agg["RatecodeID"], "trips", "fare_per_mile", "median_fare"
    )


def feed_year_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2014 coordinate feed against the 2019 zone-id feed, month of year by month of year."""
    wh = warehouse_for(spark, source_dir)
    cols = ["pickup_date", "trip_distance", "fare_amount", "tip_amount"]
    z = wh.table("silver_zoned").select(*cols, (F.col("payment_type") == 1).alias("card"), F.lit("zoned").alias("feed"))
    c = wh.table("silver_coords").select(
        *cols, (F.upper(F.trim(F.col("payment_type"))) == "CRD").alias("card"), F.lit("coords").alias("feed")
    )
    both = z.unionByName(c)
    return both.groupBy("feed", F.month("pickup_date").alias("month_of_year")).agg(
        F.count("*").alias("trips"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("tip_amount").alias("avg_tip"),
        (F.sum(F.coalesce(F.col("card").cast("int"), F.lit(0))) / F.count("*")).alias("card_share"),
    )


def zone_growth_2014_2019(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickups per zone in the 2014 coordinate feed against the 2019 zone-id feed."""
    wh = warehouse_for(spark, source_dir)
    z = wh.table("silver_zoned").where(F.year("pickup_date") == 2019).where(F.col("pickup_location_id").isNotNull())
    c = wh.table("silver_coords").where(F.year("pickup_date") == 2014).where(F.col("pickup_location_id").isNotNull())
    n19 = z.groupBy(F.col("pickup_location_id").alias("location_id")).agg(F.count("*").alias("trips_2019"))
    n14 = c.groupBy(F.col("pickup_location_id").alias("location_id")).agg(F.count("*").alias("trips_2014"))
    j = n14.join(n19, "location_id", "full")
    t14 = F.coalesce("trips_2014", F.lit(0)).cast("bigint")
    t19 = F.coalesce("trips_2019", F.lit(0)).cast("bigint")
    return j.select("location_id", t14.alias("trips_2014"), t19.alias("trips_2019"),
                    F.when(t14 != 0, t19 / t14).alias("growth"))


def zone_travel_time_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, mean and exact median travel time and speed per zone pair."""
    wh = warehouse_for(spark, source_dir)
    d = _silver_durations(wh).where(F.col("duration_s").between(1, 86400))
    keys = ["pickup_location_id", "dropoff_location_id"]
    agg = d.groupBy(*keys).agg(
        F.count("*").alias("trips"), F.avg("duration_s").alias("avg_s"),
        F.sum(F.col("trip_distance").cast("double")).alias("_dist"), F.sum("duration_s").alias("_secs"),
    )
    med = exact_percentiles(d, keys, "duration_s", {"median_s": 0.5})
    return agg.join(med, [agg[k].eqNullSafe(med[k]) for k in keys], "left").select(
        *[agg[k] for k in keys], "trips", "avg_s", "median_s",
        (F.col("_dist") / (F.col("_secs") / 3600.0)).alias("avg_mph"),
    )


def tip_rate_by_zone_and_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tip over fare per pickup zone and hour of day, over card-paid fact trips.

    Tips are recorded only for card trips, so the rate uses card trips
    (payment code 1) alone.  Columns: pickup_location_id, hour, trips (all
    fact trips), card_trips, tip_rate (card tips over card fares, both in
    whole cents; null when those fares sum to 0) and avg_card_tip.
    """
    wh = warehouse_for(spark, source_dir)
    nat = wh.natural_fact("pickup_location_id", "pickup_time", "payment_type")
    card = F.col("payment_type") == 1
    agg = nat.groupBy("pickup_location_id", F.substring("pickup_time", 1, 2).cast("int").alias("hour")).agg(
        F.count("*").alias("trips"),
        F.count_if(card).alias("card_trips"),
        F.sum(F.when(card, cents(F.col("tip_amount")))).alias("_tip_c"),
        F.sum(F.when(card, cents(F.col("fare_amount")))).alias("_fare_c"),
        F.avg(F.when(card, F.col("tip_amount"))).alias("avg_card_tip"),
    )
    return agg.select(
        "pickup_location_id", "hour", "trips", "card_trips",
        F.when(F.col("_fare_c") != 0, F.col("_tip_c") / F.col("_fare_c")).alias("tip_rate"), "avg_card_tip",
    )


def trip_speed_outliers(spark: SparkSession, source_dir: str, min_trips: int = 20, fence: float = 3.0,
                        accuracy: int = 10_000) -> DataFrame:
    """Fact trips whose average speed is far outside their zone pair's usual range.

    Speed is trip_distance over the pickup-to-dropoff time, for trips of 1 to
    86,400 seconds.  Per (pickup, dropoff) zone pair with at least
    ``min_trips`` such trips, quartiles come from ``percentile_approx`` (a
    mergeable sketch per pair, so a busy pair never lands whole in one
    task); a trip is an outlier below q1 - fence * IQR or above
    q3 + fence * IQR.  These trips pass the silver rules, so this is a
    quality screen on top of them.
    """
    wh = warehouse_for(spark, source_dir)
    nat = wh.natural_fact("pickup_location_id", "dropoff_location_id", "pickup_date", "pickup_time",
                          "dropoff_date", "dropoff_time")
    d = duration_seconds(F.col("pickup_date"), F.col("pickup_time"), F.col("dropoff_date"), F.col("dropoff_time"))
    trips = nat.select(
        "trip_id", "pickup_location_id", "dropoff_location_id", "pickup_date", "pickup_time", "trip_distance",
        d.alias("duration_s"),
    ).where(F.col("duration_s").between(1, 86400)).withColumn(
        "speed_mph", F.col("trip_distance").cast("double") / (F.col("duration_s") / 3600.0))
    pair = ["pickup_location_id", "dropoff_location_id"]
    q = trips.groupBy(*pair).agg(
        F.count("*").alias("_n"), F.percentile_approx("speed_mph", [0.25, 0.75], accuracy).alias("_q"))
    bounds = q.where(F.col("_n") >= min_trips).select(
        *pair, (F.col("_q")[0] - fence * (F.col("_q")[1] - F.col("_q")[0])).alias("low"),
        (F.col("_q")[1] + fence * (F.col("_q")[1] - F.col("_q")[0])).alias("high"))
    return trips.join(bounds, pair).where((F.col("speed_mph") < F.col("low")) | (F.col("speed_mph") > F.col("high")))
