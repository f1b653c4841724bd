"""Incremental ingest, re-delivery merge and month reload keep their promises."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripmart.feeds import COORDS, ZONED
from tripmart.plans import layers, maintenance
from tripmart.plans.warehouse import warehouse_for


def _bronze_multiset(df):
    return sorted((tuple(r) for r in df.drop("created_on").collect()), key=repr)


def test_incremental_rounds_equal_one_full_ingest_even_after_a_stopped_round(spark):
    folder = data_dir("sf0.01")
    wh = warehouse_for(spark, folder)
    root = tempfile.mkdtemp(prefix="run-")
    inventory = wh.input("landing_files")
    trips = {ZONED.name: wh.input(ZONED.table), COORDS.name: wh.input(COORDS.table)}
    middle = dt.datetime(2019, 6, 1)
    # A round whose rows were written but whose commit never happened: its
    # folder exists, yet readers must not see it and the next round retakes it.
    stopped_round = os.path.join(root, "bronze_zoned", "round=stopped")
    layers.bronze(wh.input(ZONED.table).limit(100), ZONED, dt.datetime(2020, 1, 1)).write.partitionBy(
        ZONED.vendor).parquet(stopped_round)
    assert maintenance.ingest_round(spark, inventory, trips, root, middle) > 0
    latest = inventory.agg(F.max("arrived_at")).first()[0]
    maintenance.ingest_round(spark, inventory, trips, root, latest)
    assert maintenance.ingest_round(spark, inventory, trips, root, latest) == 0
    for feed in (ZONED, COORDS):
        got = maintenance.incremental_bronze(spark, root, feed)
        assert _bronze_multiset(got) == _bronze_multiset(wh.table(f"bronze_{feed.name}"))


def test_rounds_of_single_files_read_the_trips_once(spark):
    """Rows of each file reach bronze by a round of their own, without a pass over all trips for every round."""
    base = warehouse_for(spark, data_dir("sf0.01"))
    root = tempfile.mkdtemp(prefix="run-")
    read = spark.sparkContext.accumulator(0)
    some = base.input(ZONED.table).limit(40).drop("source_file").withColumn("source_file", F.concat(F.lit("a/"), (F.monotonically_increasing_id() % 4).cast("string"))).toPandas()
    rows = spark.createDataFrame(some, base.input(ZONED.table).schema)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    inventory = spark.createDataFrame([(ZONED.name, f"a/{i}", dt.datetime(2019, 1, 1 + i)) for i in range(5)], "feed string, file_path string, arrived_at timestamp")
    assert maintenance.ingest_each_arrival(spark, inventory, rows.mapInPandas(counted, rows.schema), root, ZONED) == 5
    assert read.value == 40
    assert maintenance.ingest_each_arrival(spark, inventory, rows, root, ZONED) == 0
    bronze = maintenance.incremental_bronze(spark, root, ZONED)
    assert _bronze_multiset(bronze) == _bronze_multiset(layers.bronze(rows, ZONED, dt.datetime(2020, 1, 1)))
    assert maintenance.live_rounds(spark, root, ZONED).count() == 5
    assert not [name for name in os.listdir(root) if name.startswith("_by_file")]


def test_month_replace_touches_only_given_months(spark):
    folder = data_dir("sf0.01")
    wh = warehouse_for(spark, folder)
    maintenance.fact_month_replace(spark, folder, ["2019-03-01"])
    before = maintenance.monthly_fact(wh)
    other_ids = sorted(r[0] for r in before.join(
        wh.table("dim_date").select(F.col("date_key").alias("pickup_date_id"), "date"), "pickup_date_id")
        .where(F.trunc("date", "month") != F.lit(dt.date(2019, 3, 1))).select("trip_id").collect())
    out = maintenance.fact_month_replace(spark, folder, ["2019-03-01"]).collect()
    assert out[0]["rows_before"] == out[0]["rows_after"] > 0
    after = maintenance.monthly_fact(wh)
    other_after = sorted(r[0] for r in after.join(
        wh.table("dim_date").select(F.col("date_key").alias("pickup_date_id"), "date"), "pickup_date_id")
        .where(F.trunc("date", "month") != F.lit(dt.date(2019, 3, 1))).select("trip_id").collect())
    assert other_ids == other_after
    assert after.count() == wh.table("fact_trips").count()


def test_month_without_silver_rows_ends_empty(spark):
    folder = data_dir("sf0.01")
    wh = warehouse_for(spark, folder)
    maintenance.fact_month_replace(spark, folder, ["2019-03-01"])
    # A month whose trips all leave silver: hide March from the reload by
    # pointing the warehouse's silver at a copy without it.
    path = wh.path("silver_zoned")
    march = F.trunc("pickup_date", "month") == F.lit(dt.date(2019, 3, 1))
    without = tempfile.mkdtemp(prefix="run-")
    wh.table("silver_zoned").where(~march).write.mode("overwrite").partitionBy("vendor_id").parquet(without)
    original = wh.path
    wh.path = lambda t: without if t == "silver_zoned" else original(t)
    try:
        out = maintenance.fact_month_replace(spark, folder, ["2019-03-01"]).collect()
    finally:
        del wh.path
    assert out[0]["rows_before"] > 0 and out[0]["rows_after"] == 0
    assert original("silver_zoned") == path


def test_log_entries_are_computed_by_many_tasks_and_land_in_one_file(spark):
    def task(batches):
        from pyspark import TaskContext

        for batch in batches:
            yield batch.assign(task=TaskContext.get().taskAttemptId())

    entries = maintenance.in_one_file(spark.range(40, numPartitions=8).mapInPandas(task, "id long, task long"))
    assert entries.select("task").distinct().count() == 8
    assert entries.rdd.getNumPartitions() == 1
