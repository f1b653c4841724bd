"""Models, clustering and PageRank checked against their stated quality or fixed point."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripmart.plans import graph, models, sampling


def _mae_ratio(df, label, pred, train_median):
    pdf = df.select(label, pred).toPandas()
    mae = np.mean(np.abs(pdf[label] - pdf[pred]))
    base = np.mean(np.abs(pdf[label] - train_median))
    return mae / base


@pytest.mark.parametrize("job,label,pred,limit", [
    (models.tip_amount_model, "tip_amount", "predicted_tip", 0.75),
    (models.fare_amount_model, "fare_amount", "predicted_fare", 0.5),
    (models.trip_duration_model, "duration_s", "predicted_s", 0.7),
])
def test_models_beat_the_median(spark, job, label, pred, limit):
    from tripmart.functions import duration_seconds
    from tripmart.plans.warehouse import warehouse_for

    folder = data_dir("sf0.01")
    out = job(spark, folder)
    s = warehouse_for(spark, folder).table("silver_zoned").where(F.col("pickup_date") < "2019-10-01")
    if label == "tip_amount":
        s = s.where("payment_type = 1")
    if label == "fare_amount":
        s = s.where("fare_amount > 0").where(
            duration_seconds(F.col("pickup_date"), F.col("pickup_time"), F.col("dropoff_date"), F.col("dropoff_time")) > 0)
    if label == "duration_s":
        s = s.withColumn("duration_s", duration_seconds(F.col("pickup_date"), F.col("pickup_time"),
                                                         F.col("dropoff_date"), F.col("dropoff_time"))).where(
            F.col("duration_s").between(1, 86400))
    median = float(np.median(s.select(label).toPandas()[label].astype(float)))
    assert _mae_ratio(out, label, pred, median) <= limit


def test_pagerank_matches_dense_power_iteration(spark):
    from tripmart.plans.warehouse import warehouse_for

    folder = data_dir("sf0.01")
    ranks = graph.zone_flow_pagerank(spark, folder).toPandas().set_index("location_id")
    edges = warehouse_for(spark, folder).natural_fact("pickup_location_id", "dropoff_location_id").groupBy(
        "pickup_location_id", "dropoff_location_id").count().toPandas()
    ids = sorted(set(edges.pickup_location_id) | set(edges.dropoff_location_id))
    pos = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for a, b, c in edges.itertuples(index=False):
        w[pos[a], pos[b]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        nxt = 0.15 / n + 0.85 * (((r / np.where(out > 0, out, 1))[:, None] * w).sum(axis=0) + dangling / n)
        done = np.abs(nxt - r).max() < 1e-15
        r = nxt
        if done:
            break
    assert len(ranks) == n
    for v in ids:
        assert abs(ranks.loc[v, "pagerank"] - r[pos[v]]) < 1e-10
    assert abs(ranks.pagerank.sum() - 1) < 1e-9
    assert ranks.position.min() == 1


def test_sample_rate_per_vendor(spark):
    folder = data_dir("sf0.01")
    got = sampling.stratified_trip_sample(spark, folder, 0.1, 3)
    again = sampling.stratified_trip_sample(spark, folder, 0.1, 3)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    raw = spark.read.parquet(f"{folder}/trips_zoned.parquet")
    n = {r[0]: r[1] for r in raw.groupBy("VendorID").count().collect()}
    k = {r[0]: r[1] for r in got.groupBy("VendorID").count().collect()}
    for v, cnt in n.items():
        assert abs(k.get(v, 0) - 0.1 * cnt) <= 4 * (cnt * 0.1 * 0.9) ** 0.5 + 1


def test_speed_outliers_lie_outside_their_pair_fences(spark):
    from tripmart.plans import reports

    out = reports.trip_speed_outliers(spark, data_dir("sf0.01")).toPandas()
    assert len(out) > 0
    assert ((out.speed_mph < out.low) | (out.speed_mph > out.high)).all()
    assert out.trip_id.is_unique
    assert (out.duration_s.between(1, 86400)).all()

    # Brute force: sorted speeds per pair, nearest-rank quartiles, the same fences.
    import math

    from tripmart.functions import duration_seconds
    from tripmart.plans.warehouse import warehouse_for

    nat = warehouse_for(spark, data_dir("sf0.01")).natural_fact()
    d = duration_seconds(F.col("pickup_date"), F.col("pickup_time"), F.col("dropoff_date"), F.col("dropoff_time"))
    pdf = nat.select("trip_id", "pickup_location_id", "dropoff_location_id", "trip_distance", d.alias("s")).where(
        F.col("s").between(1, 86400)).toPandas()
    pdf["speed"] = pdf.trip_distance.astype(float) / (pdf.s / 3600.0)
    want = set()
    for _, g in pdf.groupby(["pickup_location_id", "dropoff_location_id"]):
        if len(g) < 20:
            continue
        v = np.sort(g.speed.to_numpy())
        q1, q3 = v[math.ceil(0.25 * len(v)) - 1], v[math.ceil(0.75 * len(v)) - 1]
        low, high = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
        want |= set(g.trip_id[(g.speed < low) | (g.speed > high)])
    assert set(out.trip_id) == want
