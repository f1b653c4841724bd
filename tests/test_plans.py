"""Physical plans of the layer builds: no Python evaluation, no nested loops, no shuffle of trips."""

from tests.conftest import data_dir
from tripmart import session
from tripmart.plans import dimensions, layers
from tripmart.plans.warehouse import warehouse_for


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_lean(plan: str) -> None:
    assert "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_build_is_broadcast_lookups_only(spark):
    wh = warehouse_for(spark, data_dir("sf0.01"))
    fact = dimensions.fact_trips(wh.table("silver_zoned"), wh.dimension_frames(), wh.dimension_rows())
    plan = _plan(fact)
    _assert_lean(plan)
    assert plan.count("BroadcastHashJoin") == 8


def test_silver_builds_do_not_shuffle_trips(spark):
    wh = warehouse_for(spark, data_dir("sf0.01"))
    _assert_lean(_plan(layers.silver_zoned(wh.table("bronze_zoned"))))
    coords = layers.silver_coords(wh.table("bronze_coords"), wh.zone_index(), wh.cell, True)
    plan = _plan(coords)
    _assert_lean(plan)
    assert plan.count("BroadcastHashJoin") == 2


def test_report_reads_only_needed_columns(spark):
    from tripmart.plans import reports

    df = reports.trips_by_pickup_zone(spark, data_dir("sf0.01"))
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    fact_scans = [line for line in text.splitlines() if line.startswith("ReadSchema") and "trip_distance" in line]
    assert fact_scans
    for line in fact_scans:
        assert "tip_amount" not in line and "fare_amount" not in line and "trip_id" not in line


def test_writing_by_vendor_does_not_sort_the_rows(spark):
    session.configure(spark)
    spark.sql("CREATE TABLE by_vendor (fare double, vendor int) USING parquet PARTITIONED BY (vendor)")
    plan = spark.sql("EXPLAIN INSERT INTO by_vendor SELECT id / 2D, CAST(id % 3 AS int) FROM range(9)").first()[0]
    assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan
