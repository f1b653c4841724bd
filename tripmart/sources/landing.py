"""Landing CSV files, read with declared types and bound by header name.

Spark's CSV reader binds columns by position.  Files of one feed can be
delivered with different headers (a column missing, two columns swapped),
so files are grouped by their delivered header and each group is read with
a schema in that header's own order; the groups are then selected by name
into the feed's layout and unioned.  The number of reads is the number of
distinct headers, not the number of files.
"""

from __future__ import annotations

import posixpath
from functools import reduce
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.feeds import Feed

CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "mode": "PERMISSIVE",
}


class LandingError(ValueError):
    """A delivered file cannot be read as one of its feed."""


def path_below(folder: str) -> Column:
    """The path of the row's file below ``folder``."""
    whole = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    above = urlsplit(folder).path.rstrip("/") + "/"
    return whole.substr(F.instr(whole, F.lit(above)) + len(above), F.lit(1 << 30))


def find_landing_files(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """``file_path, feed, header_line`` of every CSV at any depth below ``folder``.

    The executors read the files and keep the lines that name the feed's pickup column, which
    only headers do.  A file without such a line raises.
    """
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
    lines = spark.read.options(**options).text(folder).select(path_below(folder).alias("file_path"), F.col("value").alias("header_line"))
    found = lines.where(F.col("header_line").contains(feed.pickup)).distinct().select("file_path", F.lit(feed.name).alias("feed"), "header_line")
    delivered = spark.read.format("binaryFile").options(**options).load(folder).select("path").count()
    if found.select("file_path").distinct().count() != delivered or found.count() != delivered:
        raise LandingError(f"{folder}: not each of {delivered} files has one header with {feed.pickup}")
    return found


def read_feed_csv(spark: SparkSession, inventory: DataFrame, landing_root: str, feed: Feed,
                  relative: bool = False) -> DataFrame:
    """All landing CSVs of one feed as delivered rows, in the feed's layout plus ``file_name``.

    ``inventory`` lists the delivered files (file_path relative to
    ``landing_root``, feed, header_line).  A column a file lacks reads as
    null; columns outside the layout are ignored.  ``file_name`` is the full
    path of the row's file, or with ``relative`` its inventory path.
    """
    groups = (
        inventory.where(F.col("feed") == feed.name)
        .groupBy("header_line").agg(F.sort_array(F.collect_list("file_path")).alias("paths"))
        .collect()
    )
    parts = []
    for g in groups:
        header = [h.strip() for h in g["header_line"].split(",")]
        paths = [posixpath.join(landing_root, p) for p in g["paths"]]
        df = spark.read.options(**CSV_OPTIONS).schema(feed.csv_schema(header)).csv(paths)
        cols = [
            (F.col(f"`{c}`") if c in header else F.lit(None)).cast(feed.types[c]).alias(c) for c in feed.layout
        ]
        file_name = path_below(landing_root) if relative else F.col("_metadata.file_path")
        parts.append(df.select(*cols, file_name.alias("file_name")))
    if not parts:
        schema = ", ".join(f"`{c}` {feed.types[c].simpleString()}" for c in feed.layout)
        return spark.createDataFrame([], f"{schema}, file_name string")
    return reduce(DataFrame.unionByName, parts)
