"""One warehouse run: bronze -> silver -> gold, restartable step by step.

A run lives under one root folder.  Each step writes one table and then
appends a line to the run log (a small JSON table under the root).  A step
found in the log is finished and is never written again; a step missing from
the log is (re)written with ``overwrite``, which replaces anything a stopped
attempt left behind.  The run's start instant is logged first, so bronze rows
written before and after a restart carry the same ``created_on``, and
dimension keys are digests of natural keys, so tables written before and
after a stop still join.

Layout under the root::

    bronze/zoned, bronze/coords      partitioned by the feed's vendor column
    silver/zoned, silver/coords      partitioned by vendor_id
    stage/<table>                    zone index, five dimensions, the fact
    gold/<table>                     published external tables
    _runlog                          finished steps
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import posixpath
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas, session
from tripmart.feeds import COORDS, ZONED
from tripmart.operators.spatial import DEFAULT_CELL, index_edge_copies, zone_index
from tripmart.plans import dimensions as dims
from tripmart.plans import layers
from tripmart.sources.sinks import drop_tables, ensure_database, write_path
from tripmart.sources.tables import input_table, read_path

# Logged instants keep their microseconds: rows written after a restart carry the same one.
LOG_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
LOG_SCHEMA = "step string, layer string, table_name string, rows long, at timestamp"

# Tables a full run writes, in dependency order, with their layer.
TABLES = [
    ("bronze", "bronze_zoned"),
    ("bronze", "bronze_coords"),
    ("silver", "silver_zoned"),
    ("silver", "silver_coords"),
    ("gold", "dim_vendor"),
    ("gold", "dim_payment"),
    ("gold", "dim_time"),
    ("gold", "dim_date"),
    ("gold", "dim_location"),
    ("gold", "fact_trips"),
]
DIMENSIONS = ["dim_vendor", "dim_payment", "dim_time", "dim_date", "dim_location"]
PUBLISHED = DIMENSIONS + ["fact_trips"]


class StepStopped(RuntimeError):
    """Raised by ``run(stop_after=...)`` to end a run early on purpose."""


@dataclass
class Warehouse:
    spark: SparkSession
    source_dir: str
    root: str
    fmt: str = "parquet"
    cell: float = DEFAULT_CELL
    inputs: dict[str, DataFrame] = field(default_factory=dict, repr=False)  # used instead of the tables of source_dir
    written: set[str] = field(default_factory=set, repr=False)  # folders that this object has made
    _log_cache: dict | None = field(default=None, repr=False)
    _lock: threading.RLock = field(default_factory=threading.RLock, repr=False)
    _step_locks: dict = field(default_factory=dict, repr=False)

    # ---------------------------------------------------------------- naming
    @property
    def database(self) -> str:
        return "tm_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]

    @property
    def gold_database(self) -> str:
        return self.database + "_gold"

    def path(self, table: str) -> str:
        layer = table.split("_", 1)[0]
        if layer in ("bronze", "silver"):
            return posixpath.join(self.root, layer, table.split("_", 1)[1])
        return posixpath.join(self.root, "stage", table)

    def gold_path(self, table: str) -> str:
        return posixpath.join(self.root, "gold", table)

    def input(self, name: str) -> DataFrame:
        if name in self.inputs:
            return self.inputs[name]
        return input_table(self.spark, self.source_dir, name)

    # ---------------------------------------------------------------- run log
    @property
    def log_path(self) -> str:
        return posixpath.join(self.root, "_runlog")

    def log(self) -> dict:
        """Finished steps: step -> (layer, table_name, rows, at)."""
        if self._log_cache is None:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).json(self.log_path).collect()
            except AnalysisException:
                rows = []
            self._log_cache = {r["step"]: r for r in rows}
        return self._log_cache

    def _record(self, step: str, layer: str, table: str, rows: int) -> None:
        with self._lock:
            self._append_log(step, layer, table, rows)

    def _append_log(self, step: str, layer: str, table: str, rows: int) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        entry = self.spark.createDataFrame([(step, layer, table, int(rows), now)], LOG_SCHEMA)
        self.written.add(self.log_path)
        entry.coalesce(1).write.mode("append").option("timestampFormat", LOG_INSTANT).json(self.log_path)
        # The durable log now holds the entry; keep the in-memory copy in step.
        self.log()[step] = Row(step=step, layer=layer, table_name=table, rows=int(rows), at=now)

    def done(self, step: str) -> bool:
        return step in self.log()

    @property
    def started_at(self) -> _dt.datetime:
        """The run's start instant, logged once and reused after restarts."""
        if not self.done("run_started"):
            self._record("run_started", "run", "", 0)
        return self.log()["run_started"]["at"]

    # ---------------------------------------------------------------- steps
    def _write_layer(self, table: str, df: DataFrame, partition_by: str | None) -> None:
        mode = "overwrite"  # only a stopped attempt of this very step can have left files
        self.written.add(self.path(table))
        write_path(df, self.path(table), partition_by, self.fmt, mode)

    def _register(self, table: str) -> None:
        with self._lock:
            ensure_database(self.spark, self.database)
            name = f"{self.database}.{table}"
            if not self.spark.catalog.tableExists(name):
                self.spark.catalog.createTable(name, path=self.path(table), source=self.fmt, schema=schemas.DECLARED.get(table))

    def _finish(self, step: str, layer: str, table: str) -> None:
        rows = self.read(table).count()
        self._record(step, layer, table, rows)

    def _step_lock(self, step: str) -> threading.RLock:
        with self._lock:
            return self._step_locks.setdefault(step, threading.RLock())

    def ensure(self, table: str) -> None:
        """Make sure ``table`` is written, running it (and what it needs) if not.

        Safe to call from several threads: a step is built by one of them while
        the others wait for it.
        """
        if self.done(table):
            return
        with self._step_lock(table):
            if self.done(table):
                return
            getattr(self, f"_build_{table}")()

    def _build_bronze_zoned(self) -> None:
        self.started_at
        df = layers.bronze(self.input(ZONED.table), ZONED, self.started_at)
        schemas.check(df, schemas.BRONZE_ZONED, "bronze_zoned")
        self._write_layer("bronze_zoned", df, ZONED.vendor)
        self._finish("bronze_zoned", "bronze", "bronze_zoned")

    def _build_bronze_coords(self) -> None:
        df = layers.bronze(self.input(COORDS.table), COORDS, self.started_at)
        schemas.check(df, schemas.BRONZE_COORDS, "bronze_coords")
        self._write_layer("bronze_coords", df, COORDS.vendor)
        self._finish("bronze_coords", "bronze", "bronze_coords")

    def _build_silver_zoned(self) -> None:
        self.ensure("bronze_zoned")
        df = layers.silver_zoned(self.read("bronze_zoned"))
        schemas.check(df, schemas.SILVER_ZONED, "silver_zoned")
        self._write_layer("silver_zoned", df, "vendor_id")
        self._finish("silver_zoned", "silver", "silver_zoned")

    def _build_zone_index(self) -> None:
        idx = zone_index(self.input("taxi_zones"), self.cell)
        self.written.add(self.path("zone_index"))
        write_path(idx, self.path("zone_index"), None, "parquet", "overwrite")
        written = read_path(self.spark, self.path("zone_index"))
        self._record("zone_index", "stage", "zone_index", index_edge_copies(written))

    def zone_index(self) -> DataFrame:
        self.ensure("zone_index")
        return read_path(self.spark, self.path("zone_index"))

    def zone_index_fits_broadcast(self) -> bool:
        from tripmart.operators.spatial import MAX_BROADCAST_EDGES

        self.ensure("zone_index")
        return self.log()["zone_index"]["rows"] <= MAX_BROADCAST_EDGES

    def _build_silver_coords(self) -> None:
        self.ensure("bronze_coords")
        df = layers.silver_coords(
            self.read("bronze_coords"), self.zone_index(), self.cell, self.zone_index_fits_broadcast()
        )
        schemas.check(df, schemas.SILVER_COORDS, "silver_coords")
        self._write_layer("silver_coords", df, "vendor_id")
        self._finish("silver_coords", "silver", "silver_coords")

    def _build_dim(self, table: str, df: DataFrame) -> None:
        schemas.check(df, schemas.DECLARED[table], table)
        self._write_layer(table, df.coalesce(1), None)
        self._register(table)
        self._finish(table, "gold", table)

    def _build_dim_vendor(self) -> None:
        self._build_dim("dim_vendor", dims.dim_vendor(self.spark))

    def _build_dim_payment(self) -> None:
        self._build_dim("dim_payment", dims.dim_payment(self.spark))

    def _build_dim_time(self) -> None:
        self._build_dim("dim_time", dims.dim_time(self.spark))

    def _build_dim_date(self) -> None:
        self._build_dim("dim_date", dims.dim_date(self.spark))

    def _build_dim_location(self) -> None:
        df = dims.dim_location(self.input("taxi_zones"))
        dims.check_location_ids(df)
        self._build_dim("dim_location", df)

    def dimension_frames(self) -> dict[str, DataFrame]:
        for d in DIMENSIONS:
            self.ensure(d)
        return {d: self.read(d) for d in DIMENSIONS}

    def dimension_rows(self) -> dict[str, int]:
        return {d: int(self.log()[d]["rows"]) for d in DIMENSIONS}

    def _build_fact_trips(self) -> None:
        self.ensure("silver_zoned")
        frames = self.dimension_frames()
        df = dims.fact_trips(self.read("silver_zoned"), frames, self.dimension_rows(), keep=("file_name",))
        schemas.check(df, schemas.TRACED_FACT, "fact_trips")
        self._write_layer("fact_trips", df, None)
        self._register("fact_trips")
        self._finish("fact_trips", "gold", "fact_trips")

    def _build_fact_both_feeds(self) -> None:
        self.ensure("silver_zoned")
        self.ensure("silver_coords")
        frames, rows = self.dimension_frames(), self.dimension_rows()
        zoned = dims.fact_trips(self.read("silver_zoned"), frames, rows).withColumn("feed", F.lit("zoned"))
        coded = dims.coords_codes(self.read("silver_coords"), frames["dim_vendor"], frames["dim_payment"])
        coords = dims.fact_trips(coded, frames, rows).withColumn("feed", F.lit("coords"))
        path = self.path("fact_both_feeds")
        self.written.add(path)
        write_path(zoned.unionByName(coords), path, None, self.fmt, "overwrite")
        self._register("fact_both_feeds")
        self._record("fact_both_feeds", "gold", "fact_both_feeds", self.read("fact_both_feeds").count())

    def _build_published(self) -> None:
        from tripmart.plans.publish import publish

        for t in PUBLISHED:
            self.ensure(t)
        publish(self, mode="overwrite")
        self._record("published", "gold", "", 0)

    # ---------------------------------------------------------------- reads
    def read(self, table: str) -> DataFrame:
        schema = schemas.DECLARED.get(table)
        if table == "fact_both_feeds":
            schema = schemas.FACT_BOTH_FEEDS
        return read_path(self.spark, self.path(table), schema, self.fmt)

    def traced_fact(self) -> DataFrame:
        """Fact rows with the landing file that each trip came from."""
        self.ensure("fact_trips")
        return read_path(self.spark, self.path("fact_trips"), schemas.TRACED_FACT, self.fmt)

    def table(self, table: str) -> DataFrame:
        """A finished table of this run, built first when missing."""
        self.ensure(table)
        return self.read(table)

    def natural_fact(self, *needed: str) -> DataFrame:
        """Fact rows with the natural values of their silver rows (only ``needed`` ones, if given)."""
        frames = self.dimension_frames()
        return dims.natural_fact(self.table("fact_trips"), frames, self.dimension_rows(), set(needed) or None)

    # ---------------------------------------------------------------- whole run
    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run every missing step in dependency order; report each table's rows.

        A failing step stops the run and leaves earlier tables in place; the
        next call resumes from the first unfinished step.
        """
        self.started_at
        ensure_database(self.spark, self.database)
        if stop_after is None:
            # Every step starts as soon as what it needs is written; independent
            # steps run as concurrent Spark jobs sharing the cluster.
            steps = ["bronze_zoned", "bronze_coords", "zone_index"] + DIMENSIONS + [
                "silver_zoned", "silver_coords", "fact_trips"]
            with ThreadPoolExecutor(max_workers=len(steps)) as pool:
                for f in [pool.submit(self.ensure, t) for t in steps]:
                    f.result()
        for _, table in TABLES:
            self.ensure(table)
            if stop_after == table:
                raise StepStopped(table)
        self.ensure("published")
        return self.report()

    def drop_catalog_tables(self) -> None:
        """Drop this run's catalog tables before a rebuild (files stay; rebuilds use overwrite)."""
        names = [f"{self.database}.{t}" for t in DIMENSIONS + ["fact_trips", "fact_both_feeds"]]
        names += [f"{self.gold_database}.{t}" for t in PUBLISHED]
        drop_tables(self.spark, names)

    def report(self) -> DataFrame:
        log = self.log()
        rows = [(layer, t, int(log[t]["rows"])) for layer, t in TABLES if t in log]
        return self.spark.createDataFrame(rows, "layer string, table_name string, rows bigint")


_RUNS: dict[tuple[str, str], Warehouse] = {}


def warehouse_for(spark: SparkSession, source_dir: str, root: str | None = None) -> Warehouse:
    """The warehouse of this session over ``source_dir``, reused across jobs."""
    session.configure(spark)
    root = root or session.run_root(spark, source_dir)
    key = (spark.sparkContext.applicationId, root)
    if key not in _RUNS:
        _RUNS[key] = Warehouse(spark, source_dir.rstrip("/"), root)
    return _RUNS[key]


def resume(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Finish a stopped run under ``root``: skip logged steps, rewrite the rest.

    Returns the same per-table report as an uninterrupted run.
    """
    session.configure(spark)
    return Warehouse(spark, source_dir.rstrip("/"), root).run()
