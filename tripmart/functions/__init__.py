"""Column-level helpers built only from Spark's built-in functions."""

from tripmart.functions.columns import (
    cents,
    clock_time,
    duration_seconds,
    instant_of,
    keyed_uuid,
    month_start,
    uuid_shaped,
)

__all__ = [
    "cents",
    "clock_time",
    "duration_seconds",
    "instant_of",
    "keyed_uuid",
    "month_start",
    "uuid_shaped",
]
