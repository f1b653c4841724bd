"""Point-in-polygon placement against an exact brute force, plus hand-made edge cases."""

import json
import math
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripmart.operators.spatial import assign_zone, zone_index


def _exact_lookup(features, x, y):
    """First feature strictly containing (x, y), computed with exact rationals."""
    if x is None or y is None or not (math.isfinite(x) and math.isfinite(y)):
        return None
    px, py = Fraction(x), Fraction(y)
    for lid, parts in features:
        for rings in parts:
            xs = [p[0] for r in rings for p in r]
            ys = [p[1] for r in rings for p in r]
            if not (min(xs) < x < max(xs) and min(ys) < y < max(ys)):
                continue
            count, on_edge = 0, False
            for ring in rings:
                for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
                    ax, ay, bx, by = map(Fraction, (ax, ay, bx, by))
                    t = (py - ay) * (bx - ax) - (px - ax) * (by - ay)
                    if t == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
                        on_edge = True
                    elif (ay > py) != (by > py) and ((t > 0) == (by > ay)):
                        count += 1
            if not on_edge and count % 2 == 1:
                return lid
    return None


def _features(zones_pdf):
    out = []
    for _, r in zones_pdf.sort_values("feature_pos").iterrows():
        g = r.geometry
        if g is None or g["coordinates"] is None:
            continue
        c = json.loads(g["coordinates"])
        out.append((int(r.properties["location_i"]), [c] if g["type"] == "Polygon" else c))
    return out


def _vector_lookup(features, xs, ys):
    """First containing feature per point: float tests, exact rationals wherever a test is close to zero."""
    import numpy as np

    out = [None] * len(xs)
    todo = np.isfinite(xs) & np.isfinite(ys)
    for lid, parts in features:
        for rings in parts:
            pts = np.array([p for r in rings for p in r], dtype=float)
            inbox = todo & (xs > pts[:, 0].min()) & (xs < pts[:, 0].max()) & (ys > pts[:, 1].min()) & (
                ys < pts[:, 1].max())
            idx = np.nonzero(inbox)[0]
            if len(idx) == 0:
                continue
            px, py = xs[idx][:, None], ys[idx][:, None]
            e = np.array([(a[0], a[1], b[0], b[1]) for r in rings for a, b in zip(r[:-1], r[1:])], dtype=float)
            ax, ay, bx, by = (e[:, k][None, :] for k in range(4))
            t = (py - ay) * (bx - ax) - (px - ax) * (by - ay)
            scale = np.abs(py - ay) * np.abs(bx - ax) + np.abs(px - ax) * np.abs(by - ay)
            close = (np.abs(t) <= 1e-12 * scale).any(axis=1)
            crosses = ((ay > py) != (by > py)) & ((t > 0) == (by > ay))
            inside = (crosses.sum(axis=1) % 2) == 1
            for j, i in enumerate(idx):
                if close[j]:
                    hit = _exact_lookup([(lid, [rings])], float(xs[i]), float(ys[i])) is not None
                else:
                    hit = bool(inside[j])
                if hit:
                    out[i] = lid
                    todo[i] = False
    return out


@pytest.mark.parametrize("scale,x,y", [
    ("sf0.01", "pickup_longitude", "pickup_latitude"),
    ("sf0.01", "dropoff_longitude", "dropoff_latitude"),
    ("sf0.1", "pickup_longitude", "pickup_latitude"),
])
def test_every_point_matches_exact_lookup(spark, scale, x, y):
    import numpy as np

    folder = data_dir(scale)
    zones = spark.read.parquet(f"{folder}/taxi_zones.parquet")
    trips = spark.read.parquet(f"{folder}/trips_coords.parquet").select(x, y)
    got = assign_zone(trips, zone_index(zones), x, y, "zone").toPandas()
    assert len(got) == trips.count()
    xs = got[x].to_numpy(dtype=float, na_value=np.nan)
    ys = got[y].to_numpy(dtype=float, na_value=np.nan)
    want = _vector_lookup(_features(zones.toPandas()), xs, ys)
    have = [None if pd.isna(z) else int(z) for z in got.zone]
    bad = [(a, b, w, h) for a, b, w, h in zip(xs, ys, want, have) if w != h]
    assert not bad, bad[:5]


def _zone_table(spark, features):
    rows = []
    for pos, (lid, gtype, coords) in enumerate(features):
        geometry = None if coords is None else (gtype, json.dumps(coords))
        rows.append((pos, (str(lid), f"zone {lid}", "b"), geometry))
    schema = ("feature_pos long, properties struct<location_i:string, zone:string, borough:string>, "
              "geometry struct<type:string, coordinates:string>")
    return spark.createDataFrame(rows, schema)


# A concave ring (an arrowhead with a notch at the top), shell counter-clockwise.
CONCAVE = [[[0, 0], [8, 0], [8, 8], [4, 4], [0, 8], [0, 0]]]


@pytest.mark.parametrize("cell", [0.25, 0.5, 3.0])
def test_concave_ring_edges_vertices_and_holes(spark, cell):
    square_with_hole = [[[10, 0], [20, 0], [20, 10], [10, 10], [10, 0]], [[12, 2], [12, 4], [14, 4], [14, 2], [12, 2]]]
    overlapping = [[[0, 0], [20, 0], [20, 10], [0, 10], [0, 0]]]
    zones = _zone_table(spark, [(1, "Polygon", CONCAVE), (2, "Polygon", square_with_hole),
                                (3, "MultiPolygon", [overlapping]), (4, "Polygon", None)])
    pts = [
        (4.0, 2.0, 1), (2.0, 4.0, 1),            # inside the concave ring
        (4.0, 6.0, 3), (-1.0, 4.0, None),        # in the notch (only the big zone), outside all
        (6.0, 6.0, 3), (4.0, 0.0, None),         # on an edge of 1: not in 1; (4,0) is on the big zone's edge too
        (4.0, 4.0, 3),                           # on a vertex of 1
        (13.0, 3.0, 3), (11.0, 1.0, 2),          # inside the hole of 2 / inside 2
        (float("nan"), 1.0, None), (None, 1.0, None), (float("inf"), 1.0, None),
    ]
    df = spark.createDataFrame(pts, "x double, y double, want int")
    got = assign_zone(df, zone_index(zones, cell), "x", "y", "zone", cell).collect()
    assert len(got) == len(pts)
    for r in got:
        assert r["zone"] == r["want"], r


def test_clockwise_ring_gives_same_zone(spark):
    clockwise = [[list(p) for p in reversed(CONCAVE[0])]]
    zones = _zone_table(spark, [(5, "Polygon", clockwise)])
    df = spark.createDataFrame([(4.0, 2.0), (4.0, 6.0)], "x double, y double")
    got = {(r["x"], r["y"]): r["zone"] for r in assign_zone(df, zone_index(zones), "x", "y", "zone").collect()}
    assert got == {(4.0, 2.0): 5, (4.0, 6.0): None}


def test_lookup_plan_has_no_python_and_no_trip_shuffle(spark):
    folder = data_dir("sf0.01")
    zones = spark.read.parquet(f"{folder}/taxi_zones.parquet")
    trips = spark.read.parquet(f"{folder}/trips_coords.parquet")
    plan = assign_zone(trips, zone_index(zones), "pickup_longitude", "pickup_latitude", "zone")._jdf \
        .queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
