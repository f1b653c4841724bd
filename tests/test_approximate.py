"""Approximate jobs stay within their stated error; the zone part listing matches the file."""

import json

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripmart.plans import sampling
from tripmart.plans.warehouse import warehouse_for


def test_fare_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    got = {r.vendor_id: r for r in sampling.approx_fare_quantiles_by_vendor(spark, folder).collect()}
    silver = warehouse_for(spark, folder).table("silver_zoned").select(
        "vendor_id", F.col("total_amount").cast("double").alias("t")).toPandas()
    for vendor, g in silver.groupby(silver.vendor_id.fillna(-1)):
        row = got[None if vendor == -1 else int(vendor)]
        values = np.sort(g.t.to_numpy())
        n = len(values)
        assert row.trips == n
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = np.nonzero(values == est)[0]
            assert len(ranks) > 0
            assert min(abs(k + 1 - q * n) for k in ranks) <= 0.01 * n + 1
