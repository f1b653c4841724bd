"""Exact order statistics that stay correct and balanced under skewed groups.

Exact percentiles are computed from value frequencies: rows are first
counted per (group, value) with map-side partial aggregation, so a hot group
shrinks to its number of distinct values before anything is sorted, and no
task ever holds a whole group's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, groups: Sequence[str], value: str,
                      percentiles: dict[str, float]) -> DataFrame:
    """Per group, the exact percentiles of ``value`` with linear interpolation.

    For n values sorted ascending, percentile p is taken at position
    p * (n - 1), counted from 0, interpolating between the two neighbours
    (so p = 0.5 of an even count is the mean of the two middle values).
    Null values are ignored.  Returns the group columns and one double column
    per entry of ``percentiles`` (output name -> p).
    """
    g = list(groups)
    freq = df.where(F.col(value).isNotNull()).groupBy(*g, value).agg(F.count("*").alias("_cnt"))
    by_group = Window.partitionBy(*g)
    running = by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = freq.select(
        *g, F.col(value).cast("double").alias("_v"), "_cnt",
        F.sum("_cnt").over(running).alias("_upto"),
        F.sum("_cnt").over(by_group).alias("_n"),
    ).withColumn("_from", F.col("_upto") - F.col("_cnt"))
    aggs = []
    for name, p in percentiles.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        at_lo = (F.col("_from") <= lo) & (lo < F.col("_upto"))
        at_hi = (F.col("_from") <= hi) & (hi < F.col("_upto"))
        aggs += [
            F.max(F.when(at_lo, F.col("_v"))).alias(f"_{name}_lo"),
            F.max(F.when(at_hi, F.col("_v"))).alias(f"_{name}_hi"),
            F.first(pos - lo).alias(f"_{name}_frac"),
        ]
    out = ranked.groupBy(*g).agg(*aggs)
    cols = [F.col(c) for c in g]
    for name in percentiles:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        cols.append(F.when(frac == 0, lo_v).otherwise(lo_v + (hi_v - lo_v) * frac).alias(name))
    return out.select(*cols)
