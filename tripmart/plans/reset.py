"""Removing a finished warehouse, tables and files, so that a full rebuild starts clean.

A warehouse has layer tables by path, gold tables whose files the catalog owns, and the
same gold tables published at paths.  Dropping a catalog table removes the files of the
managed ones only.  The other folders are removed if this warehouse object has written them
itself; landing data and everything else stays.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from tripmart import session
from tripmart.plans import dimensions
from tripmart.plans.warehouse import DIMENSIONS, PUBLISHED, Warehouse
from tripmart.sources.sinks import count_files, drop_tables, ensure_database, remove_path, write_table
from tripmart.sources.tables import read_table

LAYERS = ["bronze_zoned", "bronze_coords", "silver_zoned", "silver_coords"]


def managed_name(wh: Warehouse, table: str) -> str:
    return f"{wh.database}_managed.{table}"


def save_managed(wh: Warehouse) -> None:
    """Save the dimensions as managed tables, and the fact built from them as read back by name."""
    ensure_database(wh.spark, f"{wh.database}_managed")
    for name, rows in wh.dimension_frames().items():
        write_table(rows, managed_name(wh, name), fmt=wh.fmt)
    frames = {name: read_table(wh.spark, managed_name(wh, name)) for name in DIMENSIONS}
    fact = dimensions.fact_trips(wh.table("silver_zoned"), frames, wh.dimension_rows())
    write_table(fact, managed_name(wh, "fact_trips"), partition_by="vendor_id", fmt=wh.fmt)


def location(spark: SparkSession, name: str) -> str | None:
    """Where a catalog table's files lie; None without such a table."""
    if not spark.catalog.tableExists(name):
        return None
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]


def reset(wh: Warehouse) -> DataFrame:
    """Remove the warehouse's tables with their files; missing ones are no error.

    Returns one row per table: its rows before, whether the catalog still knows it and how many of its files are left.
    """
    spark = wh.spark
    tables = [("path", t, None, wh.path(t)) for t in LAYERS]
    tables += [("managed", t, managed_name(wh, t), location(spark, managed_name(wh, t))) for t in PUBLISHED]
    tables += [("external", t, f"{wh.gold_database}.{t}", wh.gold_path(t)) for t in PUBLISHED]

    def rows(name: str | None, table: str) -> int:
        if name is None:
            return int(wh.log()[table]["rows"]) if wh.done(table) else 0
        return read_table(spark, name).count() if spark.catalog.tableExists(name) else 0

    before = [rows(name, table) for _, table, name, _ in tables]
    drop_tables(spark, [name for _, _, name, _ in tables if name])
    wh.drop_catalog_tables()
    for path in sorted(wh.written):
        remove_path(spark, path)
    wh.written.clear()
    wh._log_cache = None
    after = [(bool(name) and spark.catalog.tableExists(name), count_files(spark, path) if path else 0) for _, _, name, path in tables]
    report = [(kind, table, n, *left) for (kind, table, *_), n, left in zip(tables, before, after)]
    return spark.createDataFrame(report, "kind string, table_name string, rows_before bigint, registered_after boolean, files_after bigint")


def warehouse_reset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finish a warehouse of its own, its gold tables managed as well as external, and remove all of it."""
    session.configure(spark)
    wh = Warehouse(spark, source_dir.rstrip("/"), posixpath.join(session.run_root(spark, source_dir), f"reset-{uuid.uuid4().hex}"))
    wh.run()
    save_managed(wh)
    return reset(wh)
