"""The standing warehouse, compaction, reset and the trip report keep every row exactly once."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripmart.feeds import COORDS, FEEDS, ZONED
from tripmart.plans import maintenance, publish, reset
from tripmart.plans.warehouse import Warehouse, warehouse_for
from tripmart.sources.landing import LandingError, find_landing_files


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def new_folder():
    return tempfile.mkdtemp(prefix="run-")


@pytest.fixture(scope="module")
def base(spark):
    return warehouse_for(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def delivered(base):
    files = base.input("landing_files").cache()
    return files, {name: base.input(feed.table).cache() for name, feed in FEEDS.items()}


def rows(warehouse, table):
    return warehouse.read(table).drop("created_on", "trip_id", "file_name" if table == "fact_trips" else "")


def test_compaction_keeps_rows_and_later_rounds_append(spark, base, delivered):
    files, trips = delivered
    root = new_folder()
    zoned = files.where(F.col("feed") == "zoned")
    days = [r[0] for r in zoned.select("arrived_at").distinct().orderBy("arrived_at").collect()]
    for day in days[:-1]:
        maintenance.ingest_round(spark, zoned, trips, root, day)
    before = maintenance.incremental_bronze(spark, root, ZONED).cache()
    count = before.count()
    # What a compaction stopped before its commit leaves behind.
    before.limit(50).write.partitionBy("VendorID").parquet(os.path.join(root, "bronze_zoned", "round=compacted-stopped"))
    report = {r.VendorID: r for r in maintenance.compact_bronze(spark, root, ZONED, target=20_000).collect()}
    after = maintenance.incremental_bronze(spark, root, ZONED)
    assert same_rows(before, after) and sum(r["rows"] for r in report.values()) == count
    for r in report.values():
        assert 1 <= r.files_after <= min(r.files_before, 1 + 2 * r.bytes_before / 20_000)
    assert sum(r.files_after for r in report.values()) < sum(r.files_before for r in report.values())
    maintenance.compact_bronze(spark, root, ZONED, target=20_000)
    assert same_rows(before, maintenance.incremental_bronze(spark, root, ZONED))
    assert maintenance.ingest_round(spark, zoned, trips, root, days[-1]) == 1
    assert maintenance.incremental_bronze(spark, root, ZONED).count() == trips["zoned"].count()


def test_reset_removes_tables_and_files_and_nothing_else(spark):
    wh = Warehouse(spark, data_dir("sf0.001"), new_folder())
    spark.sql("CREATE DATABASE IF NOT EXISTS bystander")
    spark.range(3).write.mode("overwrite").saveAsTable("bystander.kept")
    other = os.path.join(wh.root, "silver", "notes.txt")
    expected = {(r.table_name): r["rows"] for r in wh.run().collect()}
    reset.save_managed(wh)
    with open(other, "w") as notes:
        notes.write("not a table")
    assert spark.catalog.tableExists(reset.managed_name(wh, "dim_time")) and spark.catalog.tableExists(f"{wh.gold_database}.fact_trips")
    report = reset.reset(wh).collect()
    assert len(report) == 16 and {(r.registered_after, r.files_after) for r in report} == {(False, 0)}
    assert all(r.rows_before == expected[r.table_name] for r in report)
    assert os.path.exists(other) and spark.table("bystander.kept").count() == 3
    assert [n for _, _, names in os.walk(wh.root) for n in names if n.endswith(".parquet")] == []
    assert {(r.rows_before, r.registered_after, r.files_after) for r in reset.reset(wh).collect()} == {(0, False, 0)}
    assert {r.table_name: r["rows"] for r in wh.run().collect()} == expected
    reset.save_managed(wh)  # fails if anything is left


def test_trip_report_has_the_fact_and_a_matching_silver_row(spark, base):
    report = publish.trip_report_extract(spark, base.source_dir)
    assert same_rows(report.select("trip_id"), base.table("fact_trips").select("trip_id"))
    silver, zones = base.table("silver_zoned"), base.table("dim_location")
    for side in ("pickup", "dropoff"):
        silver = silver.join(zones.select(F.col("location_id").alias(f"{side}_location_id"), F.col("location_name").alias(f"{side}_zone")), f"{side}_location_id")
        silver = silver.withColumn(f"{side}_at", F.expr(f"cast({side}_date || ' ' || {side}_time as timestamp)"))
    silver = silver.join(base.table("dim_vendor").select(F.col("vendor_number").alias("vendor_id"), "vendor_name"), "vendor_id")
    silver = silver.join(base.table("dim_payment").select(F.col("payment_types_ids").alias("payment_type"), "payment_type_text"), "payment_type")
    silver = silver.where("year(pickup_date) in (2014, 2019) and year(dropoff_date) in (2014, 2019)")
    columns = report.drop("trip_id").columns
    assert same_rows(report.select(columns), silver.select(columns))


def test_csv_files_are_found_with_their_headers(spark):
    folder = new_folder()
    names = [", ".join(COORDS.layout), ",".join(reversed(COORDS.layout))]
    for place, text in (("a b/x+1.csv", names[0] + "\n"), ("a b/c/é.csv", names[1] + "\n" + "," * 17 + "\n"), ("notes.txt", "no trips")):
        os.makedirs(os.path.dirname(os.path.join(folder, place)), exist_ok=True)
        with open(os.path.join(folder, place), "w") as file:
            file.write(text)
    found = {r.file_path: r.header_line for r in find_landing_files(spark, folder, COORDS).collect()}
    assert found == {"a b/x+1.csv": names[0], "a b/c/é.csv": names[1]}
    with open(os.path.join(folder, "broken.csv"), "w") as file:
        file.write("no header\n")
    with pytest.raises(LandingError):
        find_landing_files(spark, folder, COORDS)
