"""Odd points: far outside all zones, fewer than the clusters asked for, or delivered twice."""

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripmart.plans.graph import _assign, lloyd_fixed_point
from tripmart.plans.models import zone_demand_forecast
from tripmart.sources.tables import input_table


def test_empty_clusters_move_to_far_points(spark):
    points = spark.createDataFrame([(0.0, 0.0)] * 5 + [(1.0, 0.0), (9.0, 9.0), (9.0, 8.0)], "px double, py double")
    centers = lloyd_fixed_point(points, [(0.0, 0.0)] * 4)
    assert sorted(centers) == [(0.0, 0.0), (1.0, 0.0), (9.0, 8.0), (9.0, 9.0)]
    assert _assign(points, centers).select("cluster").distinct().count() == 4
    with pytest.raises(ValueError, match="fewer distinct points"):
        lloyd_fixed_point(points, [(0.0, 0.0)] * 5)


def test_forecast_counts_a_trip_delivered_twice_once(spark):
    folder, names = tempfile.mkdtemp(prefix="run-"), ["trips_zoned", "taxi_zones", "landing_files"]
    for name in names:
        table = input_table(spark, data_dir("sf0.001"), name)
        (table.unionByName(table) if name == "trips_zoned" else table).write.parquet(os.path.join(folder, f"{name}.parquet"))
    once, twice = (zone_demand_forecast(spark, path).agg(F.count("*"), F.round(F.sum("forecast_trips"), 6)).first() for path in (data_dir("sf0.001"), folder))
    assert once == twice and once[1] > 0
