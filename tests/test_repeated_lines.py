"""Repeated trip lines within and across landing files, on a few made-up rows."""

import math
import tempfile

from tests.conftest import data_dir
from tripmart.plans import audits


def test_lines_are_compared_in_one_shuffle(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    given = {t: spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet") for t in ("trips_zoned", "trips_coords")}
    line = given["trips_zoned"].first().asDict() | {"extra": None, "tip_amount": math.nan}
    other = line | {"tip_amount": None}
    rows = [line | {"source_file": f} for f in "aaabc"] + [other | {"source_file": f} for f in "bbd"]
    spark.createDataFrame(rows, given["trips_zoned"].schema).repartition(3).write.parquet(f"{folder}/trips_zoned.parquet")
    given["trips_coords"].limit(0).write.parquet(f"{folder}/trips_coords.parquet")
    report = audits.duplicate_trip_report(spark, folder)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, report.collect())) == [
        ("a", "zoned", 3, 1, 2, 1), ("b", "zoned", 3, 2, 1, 2), ("c", "zoned", 1, 1, 0, 1), ("d", "zoned", 1, 1, 0, 1)]
    assert plan.count("Exchange hashpartitioning") == 4  # for each feed, one of its lines and one of the files' counts
