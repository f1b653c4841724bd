"""Point-in-polygon placement of trip points in zones, as a broadcast equi-join.

A point belongs to the first feature, in file order, whose geometry strictly
contains it: inside a part's shell, outside that part's holes, and on no edge
or vertex.  Spark has no spatial index, so one is built from the zone edges:

* The plane is cut into square cells of side ``cell``.  For a point in cell
  (cx, cy), a ray cast towards +x can only meet edges whose y-range overlaps
  the cell's row and whose right end lies at or right of the cell; an edge
  through the point is among them too.  The index keeps, per cell, exactly
  those edges of every part, grouped into candidates sorted by
  (feature_pos, part_no).
* Trips are left-joined to the index on the cell.  There is one index row per
  cell, so trips are neither multiplied nor shuffled when the index is
  broadcast, and no row id is needed.
* Higher-order functions then count ray crossings (cross products, no
  division) and look for an edge through the point; the first candidate with
  an odd count and no edge through the point wins.

The index depends only on the zone set, never on the trips, and its size is
measured before it is broadcast.  Null, NaN or infinite coordinates, and
points outside every cell, get a null zone and keep their row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.sources.zones import zone_edges, zone_parts

# Default cell side, in coordinate units (degrees): 1/256.
DEFAULT_CELL = 1.0 / 256
# Broadcast the index only while it holds at most this many edge copies.
MAX_BROADCAST_EDGES = 4_000_000
# Widening of every cell range, far above the rounding of x / cell.
_SLACK = 1e-9


def _cell_of(v: Column, cell: float) -> Column:
    return F.floor(v / F.lit(cell)).cast("long")


def auto_cell(zones: DataFrame) -> float:
    """A cell side suited to a zone set: a power of two near a quarter of the median part size.

    Cells much smaller than the parts copy each edge into many cells; cells
    much larger put many parts' edges into every cell.
    """
    parts = zone_parts(zones)
    edges = zone_edges(parts)
    sizes = edges.groupBy("feature_pos", "part_no").agg(
        F.greatest(F.max("ax") - F.min("ax"), F.max("ay") - F.min("ay")).alias("extent"))
    median = sizes.agg(F.percentile_approx("extent", 0.5)).first()[0]
    if not median or median <= 0 or median != median:
        return DEFAULT_CELL
    return float(2.0 ** round(math.log2(median / 4)))


def zone_index(zones: DataFrame, cell: float | None = DEFAULT_CELL) -> DataFrame:
    """Build the cell index of a zone table (``cell=None`` picks :func:`auto_cell`).

    Columns: cx, cy (long) and cands, an array of structs (feature_pos,
    part_no, location_id, minx, miny, maxx, maxy, edges) sorted by
    feature_pos then part_no; edges are structs (ax, ay, bx, by).
    """
    if cell is None:
        cell = auto_cell(zones)
    parts = zone_parts(zones)
    edges = zone_edges(parts)
    boxes = edges.groupBy("feature_pos", "part_no").agg(
        F.first("location_id").alias("location_id"),
        F.least(F.min("ax"), F.min("bx")).alias("minx"),
        F.least(F.min("ay"), F.min("by")).alias("miny"),
        F.greatest(F.max("ax"), F.max("bx")).alias("maxx"),
        F.greatest(F.max("ay"), F.max("by")).alias("maxy"),
    )
    e = edges.join(boxes.drop("location_id"), ["feature_pos", "part_no"])
    lo_y = F.least("ay", "by") - _SLACK
    hi_y = F.greatest("ay", "by") + _SLACK
    hi_x = F.greatest("ax", "bx") + _SLACK
    spread = e.select(
        "feature_pos", "part_no", "ax", "ay", "bx", "by",
        F.explode(F.sequence(_cell_of(F.col("minx") - _SLACK, cell), _cell_of(hi_x, cell))).alias("cx"),
        _cell_of(lo_y, cell).alias("cy0"), _cell_of(hi_y, cell).alias("cy1"),
    ).select(
        "feature_pos", "part_no", "ax", "ay", "bx", "by", "cx",
        F.explode(F.sequence("cy0", "cy1")).alias("cy"),
    )
    per_part = spread.groupBy("cx", "cy", "feature_pos", "part_no").agg(
        F.collect_list(F.struct("ax", "ay", "bx", "by")).alias("edges")
    ).join(boxes, ["feature_pos", "part_no"])
    return per_part.groupBy("cx", "cy").agg(
        F.sort_array(
            F.collect_list(
                F.struct("feature_pos", "part_no", "location_id", "minx", "miny", "maxx", "maxy", "edges")
            )
        ).alias("cands")
    )


def index_edge_copies(index: DataFrame) -> int:
    """Total number of edge copies held by an index (what its broadcast size grows with)."""
    row = index.agg(F.sum(F.aggregate("cands", F.lit(0), lambda acc, c: acc + F.size(c["edges"])))).first()
    return int(row[0] or 0)


def _inside(c: Column, px: Column, py: Column) -> Column:
    """Strict containment of (px, py) in one candidate part."""

    def step(acc, e):
        t = (py - e["ay"]) * (e["bx"] - e["ax"]) - (px - e["ax"]) * (e["by"] - e["ay"])
        on_edge = (
            (t == 0)
            & (px >= F.least(e["ax"], e["bx"])) & (px <= F.greatest(e["ax"], e["bx"]))
            & (py >= F.least(e["ay"], e["by"])) & (py <= F.greatest(e["ay"], e["by"]))
        )
        crosses = ((e["ay"] > py) != (e["by"] > py)) & ((t > 0) == (e["by"] > e["ay"]))
        return acc + F.when(on_edge, F.lit(1 << 20)).when(crosses, F.lit(1)).otherwise(F.lit(0))

    odd_and_clear = F.aggregate(
        c["edges"], F.lit(0), step, lambda total: (total < F.lit(1 << 20)) & (total % 2 == 1)
    )
    return (px > c["minx"]) & (px < c["maxx"]) & (py > c["miny"]) & (py < c["maxy"]) & odd_and_clear


def _finite(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))


def assign_zone(df: DataFrame, index: DataFrame, x: str, y: str, out: str,
                cell: float = DEFAULT_CELL, broadcast: bool | None = None) -> DataFrame:
    """Add ``out``: the zone id of point (x, y), or null.  Rows are kept as they are.

    ``index`` must come from :func:`zone_index` with the same ``cell``.  When
    ``broadcast`` is None the index is broadcast if its measured size is at
    most ``MAX_BROADCAST_EDGES`` edge copies; otherwise it is shuffle-joined
    on the cell and adaptive execution splits hot cells.
    """
    if broadcast is None:
        broadcast = index_edge_copies(index) <= MAX_BROADCAST_EDGES
    px, py = F.col(x), F.col(y)
    # Cells only for finite points whose cell number fits a long.
    ok = _finite(px) & _finite(py) & (F.abs(px / F.lit(cell)) < F.lit(4e18)) & (F.abs(py / F.lit(cell)) < F.lit(4e18))
    tag = f"__{out}"
    keyed = df.withColumn(f"{tag}_cx", F.when(ok, _cell_of(px, cell))).withColumn(
        f"{tag}_cy", F.when(ok, _cell_of(py, cell))
    )
    idx = index.select(
        F.col("cx").alias(f"{tag}_cx"), F.col("cy").alias(f"{tag}_cy"), F.col("cands").alias(f"{tag}_cands")
    )
    if broadcast:
        idx = F.broadcast(idx)
    joined = keyed.join(idx, [f"{tag}_cx", f"{tag}_cy"], "left")
    hits = F.filter(F.col(f"{tag}_cands"), lambda c: _inside(c, px, py))
    return joined.withColumn(out, F.get(hits, 0)["location_id"]).drop(f"{tag}_cx", f"{tag}_cy", f"{tag}_cands")
