"""Learned predictions and forecasts over zone-id silver trips.

Models are gradient-boosted trees trained on all trips picked up before the
evaluation quarter and scored on the quarter's trips; features are built with
native expressions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import duration_seconds
from tripmart.operators import boosting
from tripmart.plans.warehouse import warehouse_for

TEST_FROM = _dt.date(2019, 10, 1)
TEST_TO = _dt.date(2019, 12, 31)


def feature(c) -> F.Column:
    """A model input as a finite double: null, NaN and infinities become -1."""
    v = c.cast("double")
    return F.when(v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")), F.lit(-1.0)).otherwise(v)


def _features(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        feature(F.substring("pickup_time", 1, 2)).alias("f_hour"),
        (feature(F.substring("pickup_time", 4, 2)) / 60).alias("f_minute"),
        feature(F.dayofweek("pickup_date")).alias("f_weekday"),
        feature(F.col("pickup_location_id")).alias("f_pu"),
        feature(F.col("dropoff_location_id")).alias("f_do"),
        feature(F.col("passenger_count")).alias("f_pax"),
        feature(F.col("trip_distance")).alias("f_dist"),
        feature(F.col("vendor_id")).alias("f_vendor"),
        feature(F.col("payment_type")).alias("f_pay"),
    )


def _split(df: DataFrame):
    train = df.where(F.col("pickup_date") < F.lit(TEST_FROM))
    test = df.where(F.col("pickup_date").between(F.lit(TEST_FROM), F.lit(TEST_TO)))
    return train, test


def fit_and_score(train: DataFrame, test: DataFrame, features: list[str], label: str, out: str,
                  max_iter: int = 40, depth: int = 6, seed: int = 7) -> DataFrame:
    """Train boosted trees on ``train`` and add prediction column ``out`` to ``test``."""
    labelled = train.where(F.col(label).isNotNull() & ~F.isnan(F.col(label)))
    model = boosting.fit(labelled, features, label, trees=max_iter, depth=depth, bins=64, step=0.2, seed=seed)
    return test.withColumn(out, model.predicted(*features))


def tip_amount_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted tips of card-paid trips in the last quarter, learned from earlier months."""
    wh = warehouse_for(spark, source_dir)
    s = _features(wh.table("silver_zoned").where(F.col("payment_type") == 1)).withColumn(
        "f_fare", feature(F.col("fare_amount"))).withColumn(
        "f_tolls", feature(F.col("tolls_amount"))).withColumn("f_extra", feature(F.col("extra"))).withColumn(
        "label", F.col("tip_amount").cast("double"))
    train, test = _split(s)
    feats = ["f_fare", "f_tolls", "f_extra", "f_dist", "f_hour", "f_weekday", "f_pu", "f_do", "f_pax", "f_vendor"]
    scored = fit_and_score(train, test, feats, "label", "predicted_tip")
    return scored.select("pickup_date", "pickup_time", "pickup_location_id", "fare_amount", "tip_amount",
                         F.col("predicted_tip").cast("double"))


def fare_amount_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted metered fares of last-quarter trips from distance, duration, zones and time."""
    wh = warehouse_for(spark, source_dir)
    s = _features(wh.table("silver_zoned")).withColumn(
        "f_dur", feature(duration_seconds(F.col("pickup_date"), F.col("pickup_time"), F.col("dropoff_date"),
                                          F.col("dropoff_time")))
    ).where((F.col("fare_amount") > 0) & (F.col("f_dur") > 0)).withColumn(
        "f_tolls", feature(F.col("tolls_amount"))).withColumn("label", F.col("fare_amount").cast("double"))
    train, test = _split(s)
    feats = ["f_dist", "f_dur", "f_hour", "f_weekday", "f_pu", "f_do", "f_tolls", "f_vendor", "f_pax"]
    scored = fit_and_score(train, test, feats, "label", "predicted_fare")
    return scored.select("pickup_date", "pickup_time", "pickup_location_id", "trip_distance", "fare_amount",
                         F.col("predicted_fare").cast("double"))


def trip_duration_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted durations (seconds) of last-quarter trips from what is known at pickup plus distance."""
    wh = warehouse_for(spark, source_dir)
    s = _features(wh.table("silver_zoned")).withColumn(
        "duration_s", duration_seconds(F.col("pickup_date"), F.col("pickup_time"), F.col("dropoff_date"),
                                       F.col("dropoff_time"))
    ).where(F.col("duration_s").between(1, 86400)).withColumn("label", F.col("duration_s").cast("double"))
    train, test = _split(s)
    feats = ["f_dist", "f_hour", "f_minute", "f_weekday", "f_pu", "f_do", "f_vendor", "f_pax"]
    scored = fit_and_score(train, test, feats, "label", "predicted_s")
    return scored.select("pickup_date", "pickup_time", "pickup_location_id", "dropoff_location_id",
                         F.col("duration_s").cast("bigint"), F.col("predicted_s").cast("double"))


def delivered_span(trips: DataFrame) -> tuple[_dt.date, _dt.date]:
    """First and last pickup day in the month that the trip's landing file is for, which leaves out stray dates.

    Days count however few trips they have. A file whose path names no month vouches for all its dates.
    """
    month = F.regexp_extract("file_name", r"/(\d{4}/\d{2})/", 1)
    own = F.coalesce((month == "") | (month == F.date_format("pickup_date", "yyyy/MM")), F.lit(True))
    return tuple(trips.where(own).agg(F.min("pickup_date"), F.max("pickup_date")).first())


def demand_forecast(trips: DataFrame, span: tuple[_dt.date, _dt.date] | None = None) -> DataFrame:
    """Hourly pickups of every zone in the week after the history of (pickup_location_id, pickup_date, pickup_time, file_name).

    A zone's forecast for an hour is its mean over the same weekday and hour of the
    whole history; hours in which a zone never had a pickup are forecast as zero.
    ``span`` is the history's first and last day, by default those of ``delivered_span``.
    """
    first, last = span or delivered_span(trips)
    if last is None:
        return trips.sparkSession.createDataFrame([], "pickup_location_id int, hour_start timestamp, weekday int, hour int, forecast_trips double")
    history = trips.where(F.col("pickup_date").between(F.lit(first), F.lit(last)))
    slot = (F.datediff("pickup_date", F.lit(last)) - 1) % 7
    ahead = F.when(slot < 0, slot + 7).otherwise(slot) * 24 + F.substring("pickup_time", 1, 2).cast("int")
    profile = history.groupBy("pickup_location_id", ahead.alias("ahead")).agg(F.count("*").alias("trips"))
    # Weeks back from the last day in which the same weekday lies in the history.
    days = (last - first).days + 1
    weeks = F.floor((days - 7 + F.floor(F.col("ahead") / 24)) / 7) + 1
    zones = profile.select("pickup_location_id").distinct().select("pickup_location_id", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("ahead"))
    begin = _dt.datetime.combine(last + _dt.timedelta(days=1), _dt.time())
    start = F.lit(begin).cast("timestamp") + F.make_dt_interval(hours=F.col("ahead").cast("int"))
    filled = zones.join(profile, ["pickup_location_id", "ahead"], "left").withColumn("hour_start", start)
    return filled.select(
        "pickup_location_id", "hour_start", ((F.dayofweek("hour_start") + 5) % 7 + 1).alias("weekday"), F.hour("hour_start").alias("hour"),
        F.coalesce(F.col("trips") / F.greatest(weeks, F.lit(1)), F.lit(0.0)).alias("forecast_trips"))


def zone_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly pickups per zone for the week after the zone-id trip history ends; repeated and re-delivered lines count once."""
    silver = warehouse_for(spark, source_dir).table("silver_zoned")
    once = silver.dropDuplicates(["vendor_id", "pickup_date", "pickup_time", "dropoff_date", "dropoff_time", "pickup_location_id", "dropoff_location_id"])
    return demand_forecast(once, delivered_span(silver))
