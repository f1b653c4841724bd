"""The zone set: one row per feature, GeoJSON coordinates held as text.

Polygon and MultiPolygon coordinates nest to different depths, so the text
is parsed with one schema after wrapping a Polygon in one more bracket pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A MultiPolygon: parts -> rings -> vertices -> (x, y).
PARTS_TYPE = "array<array<array<array<double>>>>"


# Nested values of a zone file are read as text first, since they differ in depth.
FEATURE_COLLECTION = "features array<struct<properties: struct<location_i: string, zone: string, borough: string>, geometry: struct<type: string, coordinates: string>>>"
EXPORT = "meta struct<columns: array<struct<name: string>>>, data array<array<string>>"
GEOMETRY = "type string, coordinates string"


def _polygons(kind: Column, coordinates: Column) -> Column:
    """The parts of a geometry; a Polygon is one part."""
    text = F.when(kind == "Polygon", F.concat(F.lit("["), coordinates, F.lit("]"))).when(kind == "MultiPolygon", coordinates)
    return F.from_json(text, PARTS_TYPE)


def read_zone_file(spark: SparkSession, path: str, layout: str = "geojson") -> DataFrame:
    """Zone rows of a JSON file, one per feature in file order.

    ``geojson`` is a feature collection; ``export`` names its columns under ``meta`` and holds one array per
    feature under ``data``, in that order.  Columns: feature_pos, location_id, zone, borough, geometry_type,
    polygons (parts, rings, points, [x, y]).  A feature without geometry has null for the last two.
    """
    text = spark.read.text(path, wholetext=True)
    if layout == "geojson":
        rows = text.select(F.posexplode(F.from_json("value", FEATURE_COLLECTION)["features"]).alias("feature_pos", "f"))
        rows = rows.select("feature_pos", "f.properties.*", F.col("f.geometry").alias("geometry"))
    elif layout == "export":
        parsed = text.select(F.from_json("value", EXPORT).alias("file"))
        rows = parsed.select(F.col("file.meta.columns.name").alias("names"), F.posexplode("file.data").alias("feature_pos", "values"))
        value = lambda name: F.get("values", F.array_position("names", name).cast("int") - 1)
        rows = rows.select("feature_pos", *[value(c).alias(c) for c in ("location_i", "zone", "borough")], F.from_json(value("geometry"), GEOMETRY).alias("geometry"))
    else:
        raise ValueError(f"unknown layout of a zone file: {layout}")
    kind = F.col("geometry").getField("type")
    return rows.select(
        F.col("feature_pos").cast("long").alias("feature_pos"), F.col("location_i").try_cast("int").alias("location_id"), "zone", "borough",
        kind.alias("geometry_type"), _polygons(kind, F.col("geometry").getField("coordinates")).alias("polygons"))


def as_zone_table(rows: DataFrame) -> DataFrame:
    """Rows of a zone file in the layout of the zone table, which the location dimension and the zone lookups take."""
    parts = F.when(F.col("geometry_type") == "Polygon", F.to_json(F.col("polygons")[0])).otherwise(F.to_json("polygons"))
    geometry = F.when(F.col("geometry_type").isNotNull(), F.struct(F.col("geometry_type").alias("type"), parts.alias("coordinates")))
    properties = F.struct(F.col("location_id").cast("string").alias("location_i"), "zone", "borough")
    return rows.select("feature_pos", properties.alias("properties"), geometry.alias("geometry"))


def zone_features(zones: DataFrame) -> DataFrame:
    """Flatten the zone table: feature_pos, location_i, location_id, zone, borough, geometry."""
    g = F.col("geometry")
    return zones.select(
        F.col("feature_pos").cast("long").alias("feature_pos"),
        F.col("properties.location_i").alias("location_i"),
        F.col("properties.location_i").try_cast("int").alias("location_id"),
        F.col("properties.zone").alias("zone"),
        F.col("properties.borough").alias("borough"),
        g.getField("type").alias("geometry_type"),
        g.getField("coordinates").alias("coordinates"),
    )


def zone_parts(zones: DataFrame) -> DataFrame:
    """One row per polygon part of each feature with a geometry.

    Columns: feature_pos, location_id, zone, borough, geometry_type, part_no,
    rings (array of rings, shell first; a ring is an array of [x, y]).
    """
    f = zone_features(zones)
    parsed = f.withColumn("parts", _polygons(F.col("geometry_type"), F.col("coordinates"))).where(F.col("parts").isNotNull())
    return parsed.select(
        "feature_pos", "location_id", "zone", "borough", "geometry_type",
        F.posexplode("parts").alias("part_no", "rings"),
    ).withColumn("part_no", F.col("part_no").cast("int"))


def zone_edges(parts: DataFrame) -> DataFrame:
    """One row per ring edge: the part's keys plus ring_no and (ax, ay, bx, by).

    Rings given without the repeated closing point are closed here.
    """
    rings = parts.select(
        "feature_pos", "location_id", "part_no",
        F.posexplode("rings").alias("ring_no", "ring"),
    ).where(F.size("ring") >= 2)
    closed = F.when(
        (F.element_at("ring", 1)[0] == F.element_at("ring", -1)[0])
        & (F.element_at("ring", 1)[1] == F.element_at("ring", -1)[1]),
        F.col("ring"),
    ).otherwise(F.concat("ring", F.array(F.element_at("ring", 1))))
    pairs = F.transform(
        F.sequence(F.lit(1), F.size(closed) - 1),
        lambda i: F.struct(F.element_at(closed, i).alias("a"), F.element_at(closed, i + 1).alias("b")),
    )
    return rings.select(
        "feature_pos", "location_id", "part_no", "ring_no",
        F.posexplode(pairs).alias("edge_no", "e"),
    ).select(
        "feature_pos", "location_id", "part_no", "ring_no", "edge_no",
        F.col("e.a")[0].alias("ax"), F.col("e.a")[1].alias("ay"),
        F.col("e.b")[0].alias("bx"), F.col("e.b")[1].alias("by"),
    )
