"""The five dimensions of the star schema and the trip fact.

Dimension keys are UUID-shaped MD5 digests of ``<dimension>|<natural key>``,
so they are the same on every run and a restarted run still joins with
tables written before the stop.  Trips have no natural key and repeated
trips are legal, so ``trip_id`` is a random UUID, fixed once the fact is
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions import keyed_uuid
from tripmart.operators.cleaning import keep_first
from tripmart.operators.joins import swap_key
from tripmart.sources.zones import zone_features

# Vendor rows: (row id, code used by the feeds, name).
VENDORS = [(1, 1, "CMT"), (2, 2, "VTS"), (3, 4, "Unknown")]
# Payment rows: (code used by the feeds, label).
PAYMENTS = [(1, "CRD"), (2, "CSH"), (3, "DIS"), (4, "UNK"), (5, "NOC")]
# Calendar years covered by the date dimension.
CALENDAR_YEARS = (2014, 2019)


class DimensionError(ValueError):
    """A dimension cannot be built from its input."""


def dim_vendor(spark: SparkSession) -> DataFrame:
    rows = spark.createDataFrame(VENDORS, "vendor_ids int, vendor_number int, vendor_name string")
    return rows.withColumn("vendor_key", keyed_uuid("vendor", F.col("vendor_number")))


def dim_payment(spark: SparkSession) -> DataFrame:
    rows = spark.createDataFrame(PAYMENTS, "payment_types_ids int, payment_type_text string")
    return rows.withColumn("payment_key", keyed_uuid("payment", F.col("payment_types_ids")))


def dim_time(spark: SparkSession) -> DataFrame:
    """One row per second of the day (86,400), labelled from its integer parts."""
    s = F.col("id")
    hour, minute, second = (s / 3600).cast("int"), ((s % 3600) / 60).cast("int"), (s % 60).cast("int")
    label = F.format_string("%02d:%02d:%02d", hour, minute, second)
    return spark.range(0, 24 * 3600, 1, numPartitions=1).select(
        keyed_uuid("time", label).alias("time_key"),
        label.alias("time"),
        hour.alias("hour"),
        minute.alias("minute"),
        second.alias("second"),
    )


def dim_date(spark: SparkSession, years=CALENDAR_YEARS) -> DataFrame:
    """One row per day of each given year, with nothing between the years."""
    yrs = spark.createDataFrame([(int(y),) for y in years], "year int")
    days = yrs.select(
        F.explode(F.sequence(F.make_date("year", F.lit(1), F.lit(1)), F.make_date("year", F.lit(12), F.lit(31)))).alias("date")
    )
    return days.select(
        keyed_uuid("date", F.col("date")).alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
    )


def dim_location(zones: DataFrame) -> DataFrame:
    """First feature per zone name (names compared exactly), with an int id and a key.

    Ids whose name an earlier feature took are absent.  Null geometries are
    read like any other feature.
    """
    f = zone_features(zones).select("zone", "feature_pos", "location_id")
    first = keep_first(f, ["zone"], "feature_pos")
    return first.select(
        F.col("location_id").cast("int").alias("location_id"),
        F.col("zone").alias("location_name"),
        keyed_uuid("location", F.col("location_id")).alias("location_key"),
    )


def check_location_ids(dim: DataFrame) -> None:
    """Raise when one location id sits under two names (it would double trips)."""
    clash = dim.groupBy("location_id").agg(F.count("*").alias("n")).where("n > 1").limit(5).collect()
    if clash:
        ids = ", ".join(str(r["location_id"]) for r in clash)
        raise DimensionError(f"location ids under more than one name: {ids}")


def fact_trips(silver: DataFrame, dims: dict[str, DataFrame], dim_rows: dict[str, int] | None = None,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """The trip fact: eight inner lookups swap natural values for keys, plus a trip id.

    ``dims`` holds dim_time, dim_date, dim_payment, dim_location and
    dim_vendor; each is broadcast when its known row count is small.  Silver
    columns named in ``keep`` follow the fact's own.
    """
    n = dim_rows or {}
    df = silver
    df = swap_key(df, dims["dim_time"], "pickup_time", "time", "time_key", "pickup_time_id", n.get("dim_time"))
    df = swap_key(df, dims["dim_time"], "dropoff_time", "time", "time_key", "dropoff_time_id", n.get("dim_time"))
    df = swap_key(df, dims["dim_date"], "pickup_date", "date", "date_key", "pickup_date_id", n.get("dim_date"))
    df = swap_key(df, dims["dim_date"], "dropoff_date", "date", "date_key", "dropoff_date_id", n.get("dim_date"))
    df = swap_key(df, dims["dim_payment"], "payment_type", "payment_types_ids", "payment_key", "payment_type_id",
                  n.get("dim_payment"))
    df = swap_key(df, dims["dim_location"], "pickup_location_id", "location_id", "location_key",
                  "pickup_location_id", n.get("dim_location"))
    df = swap_key(df, dims["dim_location"], "dropoff_location_id", "location_id", "location_key",
                  "dropoff_location_id", n.get("dim_location"))
    df = swap_key(df, dims["dim_vendor"], "vendor_id", "vendor_number", "vendor_key", "vendor_id",
                  n.get("dim_vendor"))
    df = df.withColumn("trip_id", F.expr("uuid()"))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.FACT_TRIPS.fields], *keep)


def coords_codes(silver_coords: DataFrame, vendor: DataFrame, payment: DataFrame) -> DataFrame:
    """Coordinate-feed silver rows with vendor and payment text mapped to feed codes.

    Text matches the dimension labels after trimming spaces, ignoring case
    ('cmt' and 'VTS ' match; 'Cas' matches nothing and gives null).  The
    feed has no ``extra``; it is null.
    """
    v = F.broadcast(vendor.select(F.upper("vendor_name").alias("_vn"), F.col("vendor_number").alias("_vid")))
    p = F.broadcast(payment.select(F.upper("payment_type_text").alias("_pn"), F.col("payment_types_ids").alias("_pid")))
    df = silver_coords.withColumn("_vn", F.upper(F.trim("vendor_id"))).withColumn("_pn", F.upper(F.trim("payment_type")))
    df = df.join(v, "_vn", "left").join(p, "_pn", "left")
    cols = []
    for c in silver_coords.columns:
        if c == "vendor_id":
            cols.append(F.col("_vid").cast("int").alias(c))
        elif c == "payment_type":
            cols.append(F.col("_pid").cast("int").alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols, F.lit(None).cast("double").alias("extra"))


# Fact key column -> (dimension, key column, natural column, name of the natural value).
NATURAL_VALUES = {
    "vendor_id": ("dim_vendor", "vendor_key", "vendor_number", "vendor_id"),
    "pickup_date_id": ("dim_date", "date_key", "date", "pickup_date"),
    "pickup_time_id": ("dim_time", "time_key", "time", "pickup_time"),
    "dropoff_date_id": ("dim_date", "date_key", "date", "dropoff_date"),
    "dropoff_time_id": ("dim_time", "time_key", "time", "dropoff_time"),
    "pickup_location_id": ("dim_location", "location_key", "location_id", "pickup_location_id"),
    "dropoff_location_id": ("dim_location", "location_key", "location_id", "dropoff_location_id"),
    "payment_type_id": ("dim_payment", "payment_key", "payment_types_ids", "payment_type"),
}


def natural_fact(fact: DataFrame, dims: dict[str, DataFrame], dim_rows: dict[str, int] | None = None,
                 needed=None) -> DataFrame:
    """Fact rows read back with the natural values their keys stand for.

    Only the keys whose natural value is ``needed`` (names such as
    ``pickup_date`` or ``payment_type``; all when None) are swapped, each
    through a broadcast lookup of its dimension.  Every fact key has its
    dimension row (the fact is built by inner lookups), so skipping a lookup
    never changes which rows are returned.
    """
    n = dim_rows or {}
    df = fact
    for key_col, (dim, key, natural, out) in NATURAL_VALUES.items():
        if needed is None or out in needed:
            df = swap_key(df, dims[dim], key_col, key, natural, out, n.get(dim))
    return df
