"""The two trip feeds, described as data so one code path serves both.

The zone-id feed (2019 layout) carries pickup and dropoff zone ids; the
coordinate feed (2014 layout) carries longitude/latitude points that are
placed in zones during silver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Feed:
    name: str
    table: str
    layout: tuple[str, ...]          # delivered header, in order
    types: dict                      # declared type of every layout column
    dropped: tuple[str, ...]         # columns bronze does not keep
    vendor: str                      # bronze vendor column (partition column)
    pickup: str
    dropoff: str

    @property
    def bronze_columns(self) -> tuple[str, ...]:
        kept = tuple(c for c in self.layout if c not in self.dropped)
        return kept + ("file_name", "created_on")

    def csv_schema(self, header: list[str]) -> T.StructType:
        """Schema for a CSV whose trimmed header is ``header``."""
        return T.StructType([T.StructField(h, self.types.get(h, T.StringType()), True) for h in header])

    def bronze_schema(self) -> T.StructType:
        fields = []
        for c in self.bronze_columns:
            if c == "file_name":
                fields.append(T.StructField(c, T.StringType(), True))
            elif c == "created_on":
                fields.append(T.StructField(c, T.TimestampType(), True))
            else:
                fields.append(T.StructField(c, self.types[c], True))
        return T.StructType(fields)


_I, _D, _S, _TS = T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampType()

# Delivered header of the zone-id feed, in file order.
ZONED = Feed(
    name="zoned",
    table="trips_zoned",
    layout=(
        "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
        "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
        "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
        "improvement_surcharge", "total_amount", "congestion_surcharge",
    ),
    types={
        "VendorID": _I, "tpep_pickup_datetime": _TS, "tpep_dropoff_datetime": _TS,
        "passenger_count": _I, "trip_distance": _D, "RatecodeID": _I, "store_and_fwd_flag": _S,
        "PULocationID": _I, "DOLocationID": _I, "payment_type": _I, "fare_amount": _D,
        "extra": _D, "mta_tax": _D, "tip_amount": _D, "tolls_amount": _D,
        "improvement_surcharge": _D, "total_amount": _D, "congestion_surcharge": _D,
    },
    dropped=("RatecodeID", "store_and_fwd_flag", "improvement_surcharge", "congestion_surcharge"),
    vendor="VendorID",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
)

# Delivered header of the coordinate feed, in file order.
COORDS = Feed(
    name="coords",
    table="trips_coords",
    layout=(
        "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
        "pickup_longitude", "pickup_latitude", "rate_code", "store_and_fwd_flag",
        "dropoff_longitude", "dropoff_latitude", "payment_type", "fare_amount", "surcharge",
        "mta_tax", "tip_amount", "tolls_amount", "total_amount",
    ),
    types={
        "vendor_id": _S, "pickup_datetime": _TS, "dropoff_datetime": _TS, "passenger_count": _I,
        "trip_distance": _D, "pickup_longitude": _D, "pickup_latitude": _D, "rate_code": _I,
        "store_and_fwd_flag": _S, "dropoff_longitude": _D, "dropoff_latitude": _D,
        "payment_type": _S, "fare_amount": _D, "surcharge": _D, "mta_tax": _D,
        "tip_amount": _D, "tolls_amount": _D, "total_amount": _D,
    },
    dropped=("rate_code", "store_and_fwd_flag", "surcharge"),
    vendor="vendor_id",
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
)

FEEDS = {ZONED.name: ZONED, COORDS.name: COORDS}
