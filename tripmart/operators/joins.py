"""Lookup joins of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are broadcast; larger ones are shuffle-joined.
MAX_BROADCAST_ROWS = 2_000_000


def sized_broadcast(dim: DataFrame, rows: int | None = None, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only for a side whose row count is known to be small.

    ``rows`` is the dimension's row count when the caller already knows it
    (for example from the step that wrote it); otherwise it is counted.
    """
    if rows is None:
        rows = dim.count()
    return F.broadcast(dim) if rows <= limit else dim


def swap_key(df: DataFrame, dim: DataFrame, column: str, natural: str, key: str, out: str,
             rows: int | None = None) -> DataFrame:
    """Replace ``df[column]`` by the matching dimension key, named ``out``.

    Inner join: a null or unknown natural value removes the row.  The
    dimension is projected to (natural, key) under role-specific names, so a
    dimension used in two roles never gives ambiguous columns.
    """
    nat, k = f"__{out}_natural", f"__{out}_key"
    side = sized_broadcast(dim.select(F.col(natural).alias(nat), F.col(key).alias(k)), rows)
    joined = df.join(side, df[column] == side[nat], "inner")
    cols = [F.col(k).alias(out) if c == column else F.col(c) for c in df.columns]
    return joined.select(*cols)
