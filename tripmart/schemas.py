"""Declared schemas of every table the warehouse writes.

Each layer table is checked against its declaration before it is written
and can be audited after it is read back (see ``plans.audits``).
"""

from __future__ import annotations

from pyspark.sql import types as T

from tripmart.feeds import COORDS, ZONED


_TYPES = {
    "int": T.IntegerType(), "bigint": T.LongType(), "float": T.FloatType(), "double": T.DoubleType(),
    "string": T.StringType(), "date": T.DateType(), "timestamp": T.TimestampType(), "boolean": T.BooleanType(),
}


def _struct(spec: str) -> T.StructType:
    """A schema from ``"name type, name type, ..."`` with simple types (no session needed)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


BRONZE_ZONED = ZONED.bronze_schema()
BRONZE_COORDS = COORDS.bronze_schema()

SILVER_ZONED = _struct(
    "vendor_id int, pickup_date date, pickup_time string, dropoff_date date, dropoff_time string, "
    "passenger_count int, trip_distance float, pickup_location_id int, dropoff_location_id int, "
    "payment_type int, fare_amount float, mta_tax float, tip_amount float, tolls_amount float, "
    "total_amount float, file_name string, created_on timestamp, extra double"
)

SILVER_COORDS = _struct(
    "vendor_id string, pickup_date date, pickup_time string, dropoff_date date, dropoff_time string, "
    "passenger_count int, trip_distance float, pickup_location_id int, dropoff_location_id int, "
    "payment_type string, fare_amount float, mta_tax float, tip_amount float, tolls_amount float, "
    "total_amount float, file_name string, created_on timestamp"
)

DIM_VENDOR = _struct("vendor_ids int, vendor_number int, vendor_name string, vendor_key string")
DIM_PAYMENT = _struct("payment_types_ids int, payment_type_text string, payment_key string")
DIM_TIME = _struct("time_key string, time string, hour int, minute int, second int")
DIM_DATE = _struct("date_key string, date date, year int, month int, day int")
DIM_LOCATION = _struct("location_id int, location_name string, location_key string")

FACT_TRIPS = _struct(
    "trip_id string, vendor_id string, pickup_date_id string, pickup_time_id string, "
    "dropoff_date_id string, dropoff_time_id string, passenger_count int, trip_distance float, "
    "pickup_location_id string, dropoff_location_id string, payment_type_id string, "
    "fare_amount float, extra double, mta_tax float, tip_amount float, tolls_amount float, "
    "total_amount float"
)

FACT_BOTH_FEEDS = T.StructType(FACT_TRIPS.fields + [T.StructField("feed", T.StringType(), True)])

# The fact as it is written: with the landing file of each trip, which the table itself doesn't show.
TRACED_FACT = T.StructType(FACT_TRIPS.fields + [T.StructField("file_name", T.StringType(), True)])

# Table name -> declared schema, for every table a warehouse run writes.
DECLARED = {
    "bronze_zoned": BRONZE_ZONED,
    "bronze_coords": BRONZE_COORDS,
    "silver_zoned": SILVER_ZONED,
    "silver_coords": SILVER_COORDS,
    "dim_vendor": DIM_VENDOR,
    "dim_payment": DIM_PAYMENT,
    "dim_time": DIM_TIME,
    "dim_date": DIM_DATE,
    "dim_location": DIM_LOCATION,
    "fact_trips": FACT_TRIPS,
}


def check(df, schema: T.StructType, what: str) -> None:
    """Raise when ``df`` does not have exactly the declared columns and types."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    if got != want:
        raise ValueError(f"{what}: schema {got} differs from the declared {want}")
