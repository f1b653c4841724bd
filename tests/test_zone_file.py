import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripmart.operators.spatial import assign_zone, zone_index
from tripmart.plans.dimensions import dim_location
from tripmart.sources.zones import as_zone_table, read_zone_file

SQUARE = [[[0.1, 0.1], [2.0, 0.1], [2.0, 2.0], [0.1, 2.0], [0.1, 0.1]]]
ISLANDS = [[[[3.0, 3.0], [4.0, 3.0], [4.0, 4.0], [3.0, 3.0]]], [[[5.0, 5.0], [6.0, 5.0], [6.0, 6.0], [5.0, 5.0]], [[5.5, 5.2], [5.7, 5.4], [5.7, 5.2], [5.5, 5.2]]]]
ZONES = [("007", ' Höhe "A", [x] ', "b", "Polygon", SQUARE), ("7", "null", None, "MultiPolygon", ISLANDS), ("9", "x\\y\n", "b", None, None)]


def zone_file(layout):
    shape = lambda kind, coordinates: kind and {"type": kind, "coordinates": coordinates}
    if layout == "geojson":
        content = {"type": "FeatureCollection", "features": [{"type": "Feature", "properties": {"location_i": i, "zone": z, "borough": b}, "geometry": shape(k, c)} for i, z, b, k, c in ZONES]}
    else:
        names = ["sid", "geometry", "zone", "location_i", "borough"]
        content = {"meta": {"view": {}, "columns": [{"name": n, "id": 1} for n in names]}, "data": [["row", shape(k, c), z, i, b] for i, z, b, k, c in ZONES]}
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "zones.json")
    with open(path, "w") as file:
        json.dump(content, file, indent=1, ensure_ascii=layout == "export")
    return path


@pytest.mark.parametrize("layout", ["geojson", "export"])
def test_both_layouts_give_the_zones_as_written(spark, layout):
    rows = read_zone_file(spark, zone_file(layout), layout).orderBy("feature_pos").collect()
    expected = [(n, int(i), z, b, k, [c] if k == "Polygon" else c) for n, (i, z, b, k, c) in enumerate(ZONES)]
    assert [tuple(r) for r in rows] == expected


def test_lookups_and_dimension_accept_the_rows(spark):
    zones = as_zone_table(read_zone_file(spark, zone_file("geojson")))
    points = spark.createDataFrame([(1.0, 1.0), (3.9, 3.5), (5.65, 5.25), (5.9, 5.5), (9.0, 9.0)], "x double, y double")
    placed = assign_zone(points, zone_index(zones, 0.5), "x", "y", "zone", 0.5, True)
    assert [r.zone for r in placed.orderBy("x").collect()] == [7, 7, None, 7, None]
    assert {r.location_name for r in dim_location(zones).collect()} == {z for _, z, *_ in ZONES}


def test_unknown_layout_raises(spark):
    with pytest.raises(ValueError):
        read_zone_file(spark, zone_file("export"), "shape")
