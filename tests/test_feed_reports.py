"""Reports over both feeds recomputed from the verified silver tables and zone lookups."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripmart.functions import duration_seconds
from tripmart.plans import reports
from tripmart.plans.warehouse import warehouse_for


@pytest.fixture(scope="module")
def silver(spark):
    wh = warehouse_for(spark, data_dir("sf0.01"))
    z = wh.table("silver_zoned").toPandas()
    c = wh.table("silver_coords").toPandas()
    return z, c


def test_feed_year_comparison(spark, silver):
    z, c = silver
    z = z.assign(feed="zoned", card=z.payment_type == 1)
    c = c.assign(feed="coords", card=c.payment_type.str.strip().str.upper() == "CRD")
    both = pd.concat([z, c])
    both["m"] = pd.to_datetime(both.pickup_date).dt.month
    want = both.groupby(["feed", "m"]).agg(trips=("card", "size"), avg_distance=("trip_distance", "mean"),
                                           card_share=("card", "mean"))
    got = reports.feed_year_comparison(spark, data_dir("sf0.01")).toPandas().set_index(["feed", "month_of_year"])
    assert len(got) == len(want)
    for (feed, m), w in want.iterrows():
        g = got.loc[(feed, m)]
        assert g.trips == w.trips
        assert g.avg_distance == pytest.approx(w.avg_distance, rel=1e-6)
        assert g.card_share == pytest.approx(w.card_share, rel=1e-12)


def test_zone_growth(spark, silver):
    z, c = silver
    n19 = z[pd.to_datetime(z.pickup_date).dt.year == 2019].dropna(subset=["pickup_location_id"]).groupby(
        "pickup_location_id").size()
    n14 = c[pd.to_datetime(c.pickup_date).dt.year == 2014].dropna(subset=["pickup_location_id"]).groupby(
        "pickup_location_id").size()
    got = reports.zone_growth_2014_2019(spark, data_dir("sf0.01")).toPandas().set_index("location_id")
    ids = set(n19.index) | set(n14.index)
    assert set(got.index) == ids
    for i in ids:
        t14, t19 = int(n14.get(i, 0)), int(n19.get(i, 0))
        assert (got.loc[i, "trips_2014"], got.loc[i, "trips_2019"]) == (t14, t19)
        if t14:
            assert got.loc[i, "growth"] == pytest.approx(t19 / t14)
        else:
            assert pd.isna(got.loc[i, "growth"])


def test_fact_both_feeds_counts(spark, silver):
    from tripmart.plans.layer_jobs import fact_both_feeds

    folder = data_dir("sf0.01")
    wh = warehouse_for(spark, folder)
    got = fact_both_feeds(spark, folder)
    by_feed = {r.feed: r["count"] for r in got.groupBy("feed").count().collect()}
    assert by_feed["zoned"] == wh.table("fact_trips").count()
    _, c = silver
    ids = {r.location_id for r in wh.table("dim_location").collect()}
    vendor = c.vendor_id.str.strip().str.upper().isin(["CMT", "VTS", "UNKNOWN"])
    pay = c.payment_type.str.strip().str.upper().isin(["CRD", "CSH", "DIS", "UNK", "NOC"])
    years = pd.to_datetime(c.pickup_date).dt.year.isin([2014, 2019]) & pd.to_datetime(
        c.dropoff_date).dt.year.isin([2014, 2019])
    zones = c.pickup_location_id.isin(ids) & c.dropoff_location_id.isin(ids)
    assert by_feed["coords"] == int((vendor & pay & years & zones).sum())
    n = got.agg(F.count("trip_id"), F.count_distinct("trip_id")).first()
    assert n[0] == n[1]
    assert got.where("feed = 'coords'").where(F.col("extra").isNotNull()).count() == 0


def test_durations_do_not_depend_on_the_session_time_zone(spark):
    """Stored clock times are UTC, also in the hour that New York skips."""
    row = spark.sql("select date'2014-03-08' d, '23:59:59' t, date'2014-03-09' e, '02:30:00' u")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = row.select(duration_seconds("d", "t", "e", "u"), duration_seconds("e", "u", "d", "t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(got) == (9001, -9001)
