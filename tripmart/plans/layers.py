"""Bronze and silver layer transforms (pure DataFrame -> DataFrame).

Bronze keeps every delivered line, minus unused columns, plus lineage.
Silver splits instants into date and clock time, drops rows whose total or
distance is not positive, places coordinate-feed points in zones and
conforms both feeds to a declared, ordered schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.feeds import COORDS, ZONED, Feed
from tripmart.operators.cleaning import conform, keep_positive, split_instant, trim_names, with_lineage
from tripmart.operators.spatial import DEFAULT_CELL, assign_zone


def bronze(raw: DataFrame, feed: Feed, created_on, file_col: str | None = "source_file") -> DataFrame:
    """Bronze rows of a feed: trimmed names, unused columns dropped, lineage added.

    ``raw`` is the delivered rows (a trips table, or CSVs read by
    ``sources.landing``); ``file_col`` names its landing-file column, which
    becomes ``file_name`` and is not kept itself.
    """
    df = trim_names(raw)
    df = with_lineage(df, created_on, file_col)
    schema = feed.bronze_schema()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def silver_zoned(bronze_rows: DataFrame) -> DataFrame:
    """Silver rows of the zone-id feed (18 declared columns)."""
    df = keep_positive(bronze_rows).select(
        "*", *split_instant(ZONED.pickup, "pickup"), *split_instant(ZONED.dropoff, "dropoff")
    )
    return conform(
        df,
        schemas.SILVER_ZONED,
        {"vendor_id": "VendorID", "pickup_location_id": "PULocationID", "dropoff_location_id": "DOLocationID"},
    )


def silver_coords(bronze_rows: DataFrame, zone_index: DataFrame, cell: float = DEFAULT_CELL,
                  broadcast: bool | None = None) -> DataFrame:
    """Silver rows of the coordinate feed (17 declared columns).

    The filter runs before the zone lookups, and only the two coordinates of
    each point enter the containment test.
    """
    df = keep_positive(bronze_rows).select(
        "*", *split_instant(COORDS.pickup, "pickup"), *split_instant(COORDS.dropoff, "dropoff")
    )
    df = assign_zone(df, zone_index, "pickup_longitude", "pickup_latitude", "pickup_location_id", cell, broadcast)
    df = assign_zone(df, zone_index, "dropoff_longitude", "dropoff_latitude", "dropoff_location_id", cell, broadcast)
    return conform(df, schemas.SILVER_COORDS)
