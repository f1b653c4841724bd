"""Iterative analyses over aggregated trips: zone PageRank and pickup hotspots.

Both aggregate the trips first (edges between zones; pickup points), then
iterate on Spark.  Lineage is cut with ``checkpoint`` to the session's
shared checkpoint folder so long iterations neither grow the plan without
bound nor depend on executors that may be lost.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart import session
from tripmart.operators.joins import sized_broadcast
from tripmart.plans.warehouse import warehouse_for
from tripmart.plans.zone_reports import placed_pickups

DAMPING = 0.85


def pagerank(edges: DataFrame, damping: float = DAMPING, tol: float = 1e-12, max_iter: int = 1000,
             check_every: int = 10) -> DataFrame:
    """PageRank over weighted directed edges (src, dst, w); dangling mass spread evenly.

    One step is one join of the ranks with a fixed link table and one
    aggregation: the link table holds the out-edge shares, a zero-share
    self-link for every node (so every node gets a row) and, for nodes with
    no out-edges, a link to a null destination that collects the dangling
    mass, which a window over the (node-count-sized) result then spreads
    evenly.  Steps are declared lazily; every ``check_every`` steps the ranks
    are checkpointed, cutting the lineage, and the last step's largest change
    is checked.  Iteration stops once no rank moves by more than ``tol``.
    Returns node and rank.
    """
    spark = edges.sparkSession
    session.checkpoint_dir(spark)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.checkpoint()
    n = nodes.count()
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    shares = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    selves = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"))
    sinks = nodes.join(out.select(F.col("src").alias("node")), "node", "left_anti").select(
        F.col("node").alias("src"), F.lit(None).cast(nodes.schema["node"].dataType).alias("dst"), F.lit(1.0).alias("p"))
    links = sized_broadcast(shares.unionByName(selves).unionByName(sinks).checkpoint())
    base = (1 - damping) / n
    everything = Window.partitionBy()

    def step(rank: DataFrame) -> DataFrame:
        got = links.join(rank.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("c"))
        mass = F.sum(F.when(F.col("dst").isNull(), F.col("c"))).over(everything)
        spread = got.select("dst", "c", F.coalesce(mass, F.lit(0.0)).alias("dm")).where(F.col("dst").isNotNull())
        return spread.select(F.col("dst").alias("node"),
                             (F.lit(base) + damping * F.col("dm") / n + damping * F.col("c")).alias("rank"))

    rank = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    done = 0
    while done < max_iter:
        for _ in range(check_every - 1):
            rank = step(rank)
        previous = rank.checkpoint()
        rank = step(previous).checkpoint()
        done += check_every
        delta = rank.join(previous.withColumnRenamed("rank", "_old"), "node").agg(
            F.max(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        if delta is None or delta < tol:
            return rank
    raise RuntimeError(f"ranks still move by {delta} after {done} steps")


def zone_flow_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zones ranked by PageRank over the fact trips between them, weighted by trip counts."""
    wh = warehouse_for(spark, source_dir)
    edges = wh.natural_fact("pickup_location_id", "dropoff_location_id").groupBy(F.col("pickup_location_id").alias("src"),
                                      F.col("dropoff_location_id").alias("dst")).agg(F.count("*").cast("double").alias("w"))
    ranks = pagerank(edges)
    pos = F.rank().over(Window.orderBy(F.desc("pr")))
    rounded = ranks.select(F.col("node").cast("int").alias("location_id"), F.col("rank").alias("pagerank"),
                           F.round("rank", 12).alias("pr"))
    return rounded.select("location_id", "pagerank", pos.cast("int").alias("position"))


def _assign(points: DataFrame, centers: list[tuple[float, float]]) -> DataFrame:
    """Nearest center (ties to the lower number) of every point, as a native expression."""
    arr = F.array(*[F.struct(F.lit(i).alias("k"), F.lit(float(x)).alias("x"), F.lit(float(y)).alias("y"))
                    for i, (x, y) in enumerate(centers)])
    def d2(c):
        return (F.col("px") - c["x"]) ** 2 + (F.col("py") - c["y"]) ** 2

    best = F.aggregate(
        arr, F.struct(F.lit(-1).alias("k"), F.lit(float("inf")).alias("d")),
        lambda acc, c: F.when(d2(c) < acc["d"], F.struct(c["k"].alias("k"), d2(c).alias("d"))).otherwise(acc),
    )
    return points.withColumn("_best", best).select("px", "py", F.col("_best.k").alias("cluster"),
                                                   F.col("_best.d").alias("d2"))


def lloyd_fixed_point(points: DataFrame, centers: list[tuple[float, float]], max_iter: int = 200,
                      tol: float = 1e-12) -> list[tuple[float, float]]:
    """Lloyd steps until every center is the mean of the points nearest to it.

    Each step is one aggregation of k rows.  An empty cluster moves to the point
    farthest from its center, so none is empty at the end; with fewer distinct
    points than centers that is impossible, and a ValueError says so.
    """
    for _ in range(max_iter):
        stats = _assign(points, centers).groupBy("cluster").agg(F.avg("px").alias("x"), F.avg("py").alias("y")).collect()
        moved = {r["cluster"]: (r["x"], r["y"]) for r in stats}
        empty = [i for i in range(len(centers)) if i not in moved]
        if empty:
            farthest = _assign(points, centers).where("d2 > 0").distinct().orderBy(F.desc("d2"), "px", "py").limit(len(empty)).collect()
            if len(farthest) < len(empty):
                raise ValueError(f"fewer distinct points than the {len(centers)} clusters asked for")
            moved.update((i, (r["px"], r["py"])) for i, r in zip(empty, farthest))
        new = [moved[i] for i in range(len(centers))]
        shift = max(abs(a[0] - b[0]) + abs(a[1] - b[1]) for a, b in zip(new, centers))
        centers = new
        if shift < tol and not empty:
            return centers
    raise RuntimeError(f"centers still move by {shift} after {max_iter} steps")


def pickup_hotspots_kmeans(spark: SparkSession, source_dir: str, k: int = 20, seed: int = 11) -> DataFrame:
    """k pickup hotspots: k-means centers of coordinate-feed pickups that fall in a zone.

    Spark ML's k-means (k-means|| start) does the bulk of the work; Lloyd
    steps then run to an exact fixed point, each center the mean of the
    points nearest to it (ties to the lower cluster number) and none empty.
    """
    wh = warehouse_for(spark, source_dir)
    session.checkpoint_dir(spark)
    pts = placed_pickups(wh).where(F.col("location_id").isNotNull()).select(
        F.col("pickup_longitude").alias("px"), F.col("pickup_latitude").alias("py")).checkpoint()
    vec = VectorAssembler(inputCols=["px", "py"], outputCol="v").transform(pts)
    model = KMeans(k=k, seed=seed, featuresCol="v", maxIter=100, tol=1e-12).fit(vec)
    start = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    centers = lloyd_fixed_point(pts, start + start[:1] * (k - len(start)))  # the start may find fewer than k
    final = _assign(pts, centers).groupBy("cluster").agg(F.count("*").alias("size"), F.sum("d2").alias("inertia")).collect()
    rows = [(r["cluster"], *centers[r["cluster"]], r["size"], r["inertia"]) for r in final]
    return spark.createDataFrame(rows, "cluster int, center_x double, center_y double, size bigint, inertia double")
