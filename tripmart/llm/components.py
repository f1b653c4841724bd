"""Connected components of a link table that may be as large as the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node reachable from every node that has a link, roots left out.

    ``links`` has two columns of one orderable type; links to oneself and
    repeated links are allowed.  Each pass hangs the larger neighbours of a
    node, then the smaller ones, below the smallest of them.  The number of passes
    grows with the logarithm of the longest chain.  Minima are combined before
    they are shuffled, and every pass is checkpointed to shared storage.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root").distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        moved = large.join(low, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = moved.unionByName(low.select("node", F.col("low").alias("root"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
