"""Warehouse layers, dimensions and the fact, on the sf0.01 tables and small made-up rows."""

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import duck
from tripmart.plans import audits, dimensions, layer_jobs
from tripmart.plans.warehouse import TABLES, warehouse_for
from tripmart.sources.sinks import write_path

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


@pytest.fixture(scope="module")
def wh(spark):
    w = warehouse_for(spark, data_dir("sf0.01"))
    w.run()
    return w


def test_layer_counts_match_sql(wh):
    con = duck(data_dir("sf0.01"))
    raw = con.execute("SELECT count(*) FROM trips_zoned").fetchone()[0]
    silver = con.execute(
        "SELECT count(*) FROM trips_zoned WHERE total_amount IS NOT NULL AND total_amount > 0 AND trip_distance > 0"
    ).fetchone()[0]
    report = {r["table_name"]: r["rows"] for r in wh.report().collect()}
    assert report["bronze_zoned"] == raw
    assert report["silver_zoned"] == silver
    assert report["dim_time"] == 86400 and report["dim_date"] == 730
    assert report["dim_vendor"] == 3 and report["dim_payment"] == 5


def test_fact_plus_rejected_equals_bronze(spark, wh):
    rejected = audits.rejected_trips(spark, wh.source_dir).count()
    fact = wh.table("fact_trips")
    assert fact.count() + rejected == wh.table("bronze_zoned").count()
    ids = fact.select("trip_id").collect()
    assert len({r[0] for r in ids}) == len(ids)
    assert all(UUID.match(r[0]) for r in ids[:1000])
    assert fact.columns == [
        "trip_id", "vendor_id", "pickup_date_id", "pickup_time_id", "dropoff_date_id", "dropoff_time_id",
        "passenger_count", "trip_distance", "pickup_location_id", "dropoff_location_id", "payment_type_id",
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "total_amount"]


def test_key_integrity_has_no_missing_keys(spark, wh):
    rows = audits.fact_key_integrity(spark, wh.source_dir).collect()
    assert len(rows) == 9 and all(r["missing"] == 0 for r in rows)


def test_schema_conformance_all_ok(spark, wh):
    rows = audits.schema_conformance_check(spark, wh.source_dir).collect()
    assert rows and all(r["ok"] for r in rows), [r for r in rows if not r["ok"]]


def test_dimension_keys_are_stable(spark):
    a = {r["time"]: r["time_key"] for r in dimensions.dim_time(spark).where("hour = 0 AND minute = 0").collect()}
    b = {r["time"]: r["time_key"] for r in dimensions.dim_time(spark).where("hour = 0 AND minute = 0").collect()}
    assert a == b and all(UUID.match(k) for k in a.values())
    times = dimensions.dim_time(spark).agg(F.min("time"), F.max("time"), F.count("*")).first()
    assert tuple(times) == ("00:00:00", "23:59:59", 86400)


def test_leap_year_calendar(spark):
    assert dimensions.dim_date(spark, (2020,)).count() == 366
    assert dimensions.dim_date(spark).count() == 730


def _zones(spark, rows):
    schema = ("feature_pos long, properties struct<location_i:string, zone:string, borough:string>, "
              "geometry struct<type:string, coordinates:string>")
    return spark.createDataFrame([(i, p, None) for i, p in enumerate(rows)], schema)


def test_location_dimension_keeps_first_name_and_rejects_split_ids(spark):
    ok = _zones(spark, [("1", "A", "x"), ("2", "B", "x"), ("3", "A", "x"), ("02", "B", "x"), ("4", "a", "x")])
    dim = {r["location_name"]: r["location_id"] for r in dimensions.dim_location(ok).collect()}
    assert dim == {"A": 1, "B": 2, "a": 4}
    bad = _zones(spark, [("1", "A", "x"), ("1", "C", "x")])
    with pytest.raises(dimensions.DimensionError):
        dimensions.check_location_ids(dimensions.dim_location(bad))


def test_second_write_fails_unless_overwrite(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    df = spark.createDataFrame([(1, "a"), (None, "b")], "VendorID int, v string")
    write_path(df, target, "VendorID")
    with pytest.raises(Exception):
        write_path(df, target, "VendorID")
    write_path(df.limit(1), target, "VendorID", mode="overwrite")
    assert spark.read.parquet(target).count() == 1


def test_bronze_keeps_code_text_and_nulls(spark):
    from tripmart.feeds import COORDS
    from tripmart.plans import layers
    from tripmart.sources.tables import read_path

    raw = spark.read.parquet(os.path.join(data_dir("sf0.01"), "trips_coords.parquet"))
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "bronze")
    b = layers.bronze(raw, COORDS, dt.datetime(2020, 1, 1))
    write_path(b, target, COORDS.vendor)
    back = read_path(spark, target, COORDS.bronze_schema())
    got = {r[0] for r in back.select("vendor_id").distinct().collect()}
    want = {r[0] for r in raw.select("vendor_id").distinct().collect()}
    assert got == want
    assert back.count() == raw.count()


def test_silver_preview_rows_come_from_silver(spark, wh):
    rows = layer_jobs.silver_preview(spark, wh.source_dir, 5).collect()
    assert len(rows) == 5
    silver = wh.table("silver_zoned")
    assert silver.join(spark.createDataFrame(rows, silver.schema), silver.columns, "left_semi").count() >= 5


def test_every_table_logged_once(wh):
    assert all(wh.done(t) for _, t in TABLES)


def test_publish_fails_on_existing_target_unless_overwrite(spark, wh):
    from tripmart.plans.publish import publish

    root = tempfile.mkdtemp(prefix="run-")
    first = {r["table_name"]: r["rows"] for r in publish(wh, root=root, database="tm_publish_check").collect()}
    assert first["dim_time"] == 86400 and first["fact_trips"] == wh.table("fact_trips").count()
    with pytest.raises(Exception):
        publish(wh, root=root, database="tm_publish_check")
    again = publish(wh, mode="overwrite", root=root, database="tm_publish_check").collect()
    assert {r["table_name"]: r["rows"] for r in again} == first
    parts = spark.read.parquet(os.path.join(root, "fact_trips")).columns
    assert "vendor_id" in parts


def test_drop_catalog_tables_is_idempotent(spark):
    w = warehouse_for(spark, data_dir("sf0.001"))
    w.drop_catalog_tables()
    w.drop_catalog_tables()


def test_odd_tables_keep_the_warehouse_invariants(spark):
    folder = data_dir("odd")
    w = warehouse_for(spark, folder)
    w.run()
    rejected = audits.rejected_trips(spark, folder).count()
    assert w.table("fact_trips").count() + rejected == w.table("bronze_zoned").count()
    assert all(r["missing"] == 0 for r in audits.fact_key_integrity(spark, folder).collect())
    assert all(r["ok"] for r in audits.schema_conformance_check(spark, folder).collect())
    ids = w.table("fact_trips").agg(F.count("trip_id"), F.count_distinct("trip_id")).first()
    assert ids[0] == ids[1]


def test_schema_report_flags_drift(spark):
    from tripmart.plans.warehouse import Warehouse

    w = Warehouse(spark, data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-"))
    w.run()
    # Rewrite silver with total_amount as double and extra moved ahead of file_name.
    silver = w.read("silver_zoned")
    cols = [c for c in silver.columns if c not in ("total_amount", "extra")]
    drifted = silver.select(*cols[:-2], F.col("total_amount").cast("double"), "extra", *cols[-2:])
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "silver")
    drifted.write.partitionBy("vendor_id").parquet(target)
    original = w.path
    w.path = lambda t: target if t == "silver_zoned" else original(t)
    try:
        bad = {(r.table_name, r.column_name) for r in audits.schema_report(w).collect() if not r.ok}
    finally:
        del w.path
    assert ("silver_zoned", "total_amount") in bad
    assert ("silver_zoned", "extra") in bad
    assert all(t == "silver_zoned" for t, _ in bad)


def test_keys_of_a_large_dimension_are_written_as_a_dictionary(spark):
    folder = tempfile.mkdtemp(prefix="run-") + "/keys"
    rows = spark.range(200_000, numPartitions=1).select(F.sha2(F.pmod(F.xxhash64("id"), F.lit(86_400)).cast("string"), 256).alias("key"))
    write_path(rows, folder)
    name, = [n for n in os.listdir(folder) if n.endswith(".parquet")]
    assert os.path.getsize(f"{folder}/{name}") < 200_000 * 32  # a row's own text would take 64 digits, 32 bytes at best
    assert sorted(r[0] for r in spark.read.parquet(folder).distinct().collect()) == sorted(r[0] for r in rows.distinct().collect())
