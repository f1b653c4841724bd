"""Session defaults and shared storage locations.

The library never creates its own SparkSession; it adjusts the runtime
settings it depends on and reads shared locations from the session.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import SparkSession

# Settings every job relies on.  Wall-clock times are stored as UTC instants,
# so dates and clock times must be read in UTC.  Tables partitioned by few values,
# such as vendors, are written to all their folders at once: without this every
# task sorts, and spills, all its rows by folder first.
RUNTIME_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

WAREHOUSE_ROOT_KEY = "tripmart.warehouse.root"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on and return the session."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def warehouse_base(spark: SparkSession) -> str:
    """Shared folder under which warehouse runs are written.

    ``tripmart.warehouse.root`` wins when set; otherwise the catalog's own
    warehouse folder (``spark.sql.warehouse.dir``), which a cluster places on
    shared storage.
    """
    root = spark.conf.get(WAREHOUSE_ROOT_KEY, None)
    if not root:
        root = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "tripmart")
    return root.rstrip("/")


def run_root(spark: SparkSession, source_dir: str) -> str:
    """A folder for one session's warehouse over one input folder."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    app = spark.sparkContext.applicationId.replace(":", "-")
    return posixpath.join(warehouse_base(spark), f"{app}", f"src-{tag}")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the warehouse when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = posixpath.join(warehouse_base(spark), "_checkpoints")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()
