"""No job may lose rows when inputs grow, repeat or come as folders of files."""

import datetime as dt
import os
import tempfile

from conftest import data_dir
from pyspark.sql import functions as F

from tripmart.feeds import COORDS, ZONED
from tripmart.plans import audits, maintenance, models, reports, sampling
from tripmart.sources.tables import input_table


def test_a_repeated_cutoff_keeps_earlier_rows_and_exact_times(spark):
    folder = data_dir("sf0.001")
    inventory = input_table(spark, folder, "landing_files")
    trips = {ZONED.name: input_table(spark, folder, ZONED.table), COORDS.name: input_table(spark, folder, COORDS.table)}
    root, cutoff = tempfile.mkdtemp(prefix="run-"), inventory.agg(F.max("arrived_at")).first()[0]
    half = inventory.where(F.crc32("file_path") % 2 == 0)
    at = dt.datetime(2020, 1, 1, 3, 4, 5, 438827)
    assert maintenance.ingest_round(spark, half, trips, root, cutoff, at) == half.count()
    assert maintenance.ingest_round(spark, inventory, trips, root, cutoff, at) == inventory.count() - half.count()
    assert maintenance.ingest_round(spark, inventory, trips, root, cutoff, at) == 0
    bronze = maintenance.incremental_bronze(spark, root, ZONED)
    assert bronze.count() == trips[ZONED.name].count()
    log = spark.read.schema(maintenance.INGEST_LOG).json(os.path.join(root, "_ingest_log"))
    assert log.select("created_on").distinct().collect() == bronze.select("created_on").distinct().collect()


def test_sample_does_not_depend_on_file_splits(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before, drawn = spark.conf.get(key), []
    for size in ("64k", "128m"):
        spark.conf.set(key, size)
        drawn.append(sorted(map(str, sampling.stratified_trip_sample(spark, data_dir(), 0.01).collect())))
    spark.conf.set(key, before)
    assert drawn[0] == drawn[1]
    rows = input_table(spark, data_dir(), ZONED.table).count()
    assert 0.7 * rows < 100 * len(drawn[0]) < 1.3 * rows


def delivered(spark, trips, month):
    given = spark.createDataFrame(trips, "pickup_location_id int, pickup_date date, pickup_time string")
    return given.withColumn("file_name", F.lit(f"landing/zoned/{month}/trips.csv"))


def test_forecast_follows_the_last_day_of_a_shrunken_feed(spark):
    busy = [(7, dt.date(2031, 3, 1) + dt.timedelta(days=d), "08:15:00") for d in range(31) for _ in range(40)]
    quiet = [(8, dt.date(2031, 4, 1) + dt.timedelta(days=d), "08:15:00") for d in range(30)] + [(8, dt.date(2098, 1, 1), "08:15:00")]
    rows = models.demand_forecast(delivered(spark, busy, "2031/03").unionByName(delivered(spark, quiet, "2031/04"))).collect()
    assert {r.pickup_location_id for r in rows} == {7, 8}
    assert min(r.hour_start for r in rows) == dt.datetime(2031, 5, 1)


def test_forecast_covers_every_hour_of_every_zone(spark):
    start = dt.date(2031, 3, 3)
    trips = [(7, start + dt.timedelta(days=d), "08:15:00") for d in range(21) for _ in range(15 * (1 + (d % 7 == 0)))]
    trips += [(9, start, "10:00:00"), (9, dt.date(2098, 1, 1), "10:00:00")] + [(7, start + dt.timedelta(days=d), "09:00:00") for d in range(21)]
    rows = models.demand_forecast(delivered(spark, trips, "2031/03")).collect()
    assert len(rows) == 2 * 168
    found = {(r.pickup_location_id, r.hour_start): r.forecast_trips for r in rows}
    assert found[7, dt.datetime(2031, 3, 24, 8)] == 30 and found[7, dt.datetime(2031, 3, 25, 8)] == 15
    assert found[9, dt.datetime(2031, 3, 24, 10)] == 1 / 3 and found[9, dt.datetime(2031, 3, 25, 10)] == 0


def test_vendors_without_tip_values_stay_in_the_ranking(spark):
    given = spark.createDataFrame([("a", 2, 300), ("b", 0, None)], "vendor_name string, trips long, tip_cents long")
    assert sorted(map(tuple, reports.rank_by_average_tip(given).collect())) == [("a", 2, 1.5, 1), ("b", 0, None, 2)]


def test_zone_audit_reports_an_id_with_two_names(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    zones = input_table(spark, data_dir("sf0.001"), "taxi_zones")
    other = zones.where("feature_pos = 0").withColumn("feature_pos", F.lit(9999).cast("long")).withColumn("properties", F.col("properties").withField("zone", F.lit("Another Name")))
    zones.unionByName(other).coalesce(1).write.parquet(os.path.join(folder, "taxi_zones.parquet"))
    input_table(spark, data_dir("sf0.001"), "trips_zoned").write.parquet(os.path.join(folder, "trips_zoned.parquet"))
    assert audits.zone_catalog_audit(spark, folder).where(F.array_contains("names", "Another Name")).count() == 1
