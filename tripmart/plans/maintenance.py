"""Keeping bronze and the fact current as files keep landing.

* Incremental ingest appends only files not yet recorded, round by round.
  Each round writes its rows under its own ``round=<id>`` folder and then
  commits by appending the round's files to an ingest log; readers see only
  committed rounds, so a round stopped before its commit is invisible and
  its files are simply taken again by the next round.
* Compaction rewrites the rows of many small rounds as one round of few large
  files.  One appended entry swaps it for the rounds that it replaces.
* Month replace reloads chosen pickup months of a month-partitioned copy of
  the fact with dynamic partition overwrite, leaving other months untouched.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schemas
from tripmart.feeds import COORDS, FEEDS, ZONED
from tripmart.functions import month_start
from tripmart.plans import dimensions as dims
from tripmart.plans import layers
from tripmart.plans.warehouse import LOG_INSTANT, warehouse_for
from tripmart.sources.sinks import remove_path, write_path
from tripmart.sources.tables import read_path

COMPACTION_LOG = "feed string, round string, replaces array<string>"
TARGET_BYTES = 128 << 20
INGEST_LOG = "file_path string, feed string, ingested_rows bigint, created_on timestamp, round string"
#: Rounds that are appended side by side.
ROUNDS_AT_A_TIME = 8


# ------------------------------------------------------------ incremental ingest
def _committed(spark: SparkSession, log_path: str, schema: str = INGEST_LOG) -> DataFrame:
    try:
        return spark.read.schema(schema).json(log_path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def in_one_file(entries: DataFrame) -> DataFrame:
    """Log entries in one partition, still computed by many tasks: ``coalesce`` would give all joins and groups before it to one."""
    return entries.repartition(1)


def live_rounds(spark: SparkSession, root: str, feed) -> DataFrame:
    """``round``: the committed rounds of a feed that no compaction has replaced, and the compacted ones."""
    ingested = _committed(spark, posixpath.join(root, "_ingest_log")).where(F.col("feed") == feed.name).select("round")
    compacted = _committed(spark, posixpath.join(root, "_compaction_log"), COMPACTION_LOG).where(F.col("feed") == feed.name)
    replaced = compacted.select(F.explode("replaces").alias("round"))
    return ingested.unionByName(compacted.select("round")).distinct().join(replaced, "round", "left_anti")


def _round_rows(spark: SparkSession, root: str, feed, rounds: DataFrame, *more: str) -> DataFrame:
    schema = T.StructType(feed.bronze_schema().fields + [T.StructField("round", T.StringType())])
    rows = spark.read.schema(schema).parquet(posixpath.join(root, f"bronze_{feed.name}")).select("*", *more)
    return rows.join(F.broadcast(rounds), "round", "left_semi")


def incremental_bronze(spark: SparkSession, root: str, feed) -> DataFrame:
    """The incrementally ingested bronze rows of a feed: committed rounds only."""
    try:
        return _round_rows(spark, root, feed, live_rounds(spark, root, feed)).select(feed.bronze_schema().names)
    except AnalysisException:
        return spark.createDataFrame([], feed.bronze_schema())


def rows_from_tables(trips: dict[str, DataFrame]):
    """A round reader over tables of delivered rows keyed by ``source_file``."""

    def read(files: DataFrame, feed) -> DataFrame:
        wanted = files.select(F.col("file_path").alias("source_file"))
        return trips[feed.name].join(F.broadcast(wanted), "source_file", "left_semi")

    return read


def rows_from_csv(spark: SparkSession, landing_root: str):
    """A round reader that opens only the round's own landing CSVs."""
    from tripmart.sources.landing import read_feed_csv

    def read(files: DataFrame, feed) -> DataFrame:
        rows = read_feed_csv(spark, files, landing_root, feed, relative=True)
        return rows.withColumnRenamed("file_name", "source_file")

    return read


def _write_round(spark: SparkSession, delivered: DataFrame, root: str, feed, round_id: str, created_on: _dt.datetime) -> DataFrame:
    """Write delivered rows to a round's own folder; return ``file_path, ingested_rows`` as written."""
    target = posixpath.join(root, f"bronze_{feed.name}", f"round={round_id}")
    write_path(layers.bronze(delivered, feed, created_on), target, feed.vendor, "parquet", "overwrite")
    return read_path(spark, target, feed.bronze_schema()).groupBy(F.col("file_name").alias("file_path")).agg(
        F.count("*").alias("ingested_rows"))


def ingest_round(spark: SparkSession, inventory: DataFrame, trips, root: str,
                 cutoff: _dt.datetime, created_on: _dt.datetime | None = None) -> int:
    """Ingest every file arrived by ``cutoff`` and not yet committed; return the number of files.

    ``trips`` reads the delivered rows of a round's files: a function of
    (files, feed) such as :func:`rows_from_csv`, or a dict of tables keyed by
    feed name (see :func:`rows_from_tables`).
    """
    reader = rows_from_tables(trips) if isinstance(trips, dict) else trips
    log_path = posixpath.join(root, "_ingest_log")
    created_on = created_on or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    round_id = f"{cutoff:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"  # its own folder: a committed round is never overwritten
    done = _committed(spark, log_path).select("file_path")
    new = inventory.where(F.col("arrived_at") <= F.lit(cutoff)).join(done, "file_path", "left_anti")
    new = new.cache()
    if new.limit(1).count() == 0:
        new.unpersist()
        return 0
    counts = []
    feeds_with_files = {r["feed"] for r in new.select("feed").distinct().collect()}
    for name, feed in FEEDS.items():
        if name not in feeds_with_files:
            continue
        files = new.where(F.col("feed") == name)
        written = _write_round(spark, reader(files, feed), root, feed, round_id, created_on)
        counts.append(files.select("file_path").join(written, "file_path", "left")
                      .select("file_path", F.lit(name).alias("feed"),
                              F.coalesce("ingested_rows", F.lit(0)).cast("bigint").alias("ingested_rows")))
    entries = reduce(DataFrame.unionByName, counts).select(
        "file_path", "feed", "ingested_rows", F.lit(created_on).cast("timestamp").alias("created_on"),
        F.lit(round_id).alias("round"))
    entries = in_one_file(entries).cache()
    n = entries.count()
    entries.write.mode("append").option("timestampFormat", LOG_INSTANT).json(log_path)  # the commit
    entries.unpersist()
    new.unpersist()
    return n


def ingest_each_arrival(spark: SparkSession, inventory: DataFrame, trips: DataFrame, root: str, feed) -> int:
    """Ingest a feed's new files with one round for each instant at which files arrived; return the number of files.

    The delivered rows ``trips`` are first laid out by file, so that each round reads only the rows of
    its own files.  Some rounds are appended side by side and then committed together.
    """
    log_path = posixpath.join(root, "_ingest_log")
    new = inventory.where(F.col("feed") == feed.name).join(_committed(spark, log_path).select("file_path"), "file_path", "left_anti")
    arrivals = new.groupBy("arrived_at").agg(F.collect_list("file_path").alias("paths")).orderBy("arrived_at").collect()
    if not arrivals:
        return 0
    by_file = posixpath.join(root, f"_by_file-{uuid.uuid4().hex}")
    wanted = new.select(F.col("file_path").alias("source_file"))
    write_path(trips.join(F.broadcast(wanted), "source_file", "left_semi"), by_file, "source_file")
    delivered = read_path(spark, by_file, trips.schema)

    def append(arrival, created_on: _dt.datetime) -> list[tuple]:
        round_id = f"{arrival['arrived_at']:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        own = delivered.where(F.col("source_file").isin(arrival["paths"]))
        rows = dict(map(tuple, _write_round(spark, own, root, feed, round_id, created_on).collect()))
        return [(path, feed.name, rows.get(path, 0), round_id) for path in arrival["paths"]]

    with ThreadPoolExecutor(ROUNDS_AT_A_TIME) as pool:
        for first in range(0, len(arrivals), 2 * ROUNDS_AT_A_TIME):
            created_on = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
            appended = pool.map(lambda arrival: append(arrival, created_on), arrivals[first:first + 2 * ROUNDS_AT_A_TIME])
            entries = spark.createDataFrame([entry for entries in appended for entry in entries], "file_path string, feed string, ingested_rows bigint, round string")
            entries = entries.withColumn("created_on", F.lit(created_on).cast("timestamp")).coalesce(1)
            entries.write.mode("append").option("timestampFormat", LOG_INSTANT).json(log_path)  # the commit
    remove_path(spark, by_file)
    return sum(len(arrival["paths"]) for arrival in arrivals)


def landing_incremental_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest landing files round by round (one round per arrival month, then one more).

    Returns the ingest log: one row per ingested file with its feed, row
    count and the created_on its rows carry.
    """
    wh = warehouse_for(spark, source_dir)
    root = posixpath.join(wh.root, "incremental")
    inventory = wh.input("landing_files")
    trips = {ZONED.name: wh.input(ZONED.table), COORDS.name: wh.input(COORDS.table)}
    months = [r["m"] for r in inventory.select(F.date_trunc("month", "arrived_at").alias("m")).distinct()
              .orderBy("m").collect()]
    latest = inventory.agg(F.max("arrived_at")).first()[0]
    cutoffs = [m - _dt.timedelta(microseconds=1) for m in months[1:]] + [latest, latest]
    for cut in cutoffs:
        ingest_round(spark, inventory, trips, root, cut)
    return _committed(spark, posixpath.join(root, "_ingest_log")).select(
        "file_path", "feed", "ingested_rows", "created_on")


# ------------------------------------------------------------ compaction
def data_files(spark: SparkSession, root: str, feed) -> DataFrame:
    """Per vendor, the rows of an incrementally built bronze table and the number and bytes of its data files."""
    found = _round_rows(spark, root, feed, live_rounds(spark, root, feed), "_metadata.file_path", "_metadata.file_size").groupBy(feed.vendor, "file_path", "file_size").agg(F.count("*").alias("rows"))
    return found.groupBy(feed.vendor).agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("file_size").alias("bytes"))


def compact_bronze(spark: SparkSession, root: str, feed, target: int = TARGET_BYTES) -> DataFrame:
    """Rewrite a feed's bronze table so that its data files have about ``target`` bytes.

    A table whose vendors all have few enough files stays as it is.  Otherwise its
    rows are written as a new round, which one log entry swaps for the old ones.  Until then readers
    see the old files, so a stopped run changes nothing.  Replaced files stay in storage, unread.
    Returns rows, files and bytes before and files after, for each vendor.
    """
    before = data_files(spark, root, feed).cache()
    wanted = F.least(F.col("files"), F.ceil(F.col("bytes") / target)).cast("int")
    if not before.where(F.col("files") > wanted).isEmpty():
        replaced = [r["round"] for r in live_rounds(spark, root, feed).collect()]  # rounds committed from now on stay as they are
        number = f"compacted-{uuid.uuid4().hex}"
        rounds = spark.createDataFrame([(r,) for r in replaced], "round string")
        rows = _round_rows(spark, root, feed, rounds).select(feed.bronze_schema().names)
        parts = before.select(F.col(feed.vendor).alias("_vendor"), wanted.alias("_files"))
        # Whole rows decide on their file, so a repeated task deals them out alike.
        dealt = rows.join(F.broadcast(parts), F.col(feed.vendor).eqNullSafe(F.col("_vendor"))).withColumn("_file", F.pmod(F.xxhash64(*rows.columns), F.col("_files")))
        files = before.agg(F.sum(wanted)).first()[0]
        write_path(dealt.repartition(files, feed.vendor, "_file").select(rows.columns), posixpath.join(root, f"bronze_{feed.name}", f"round={number}"), feed.vendor)
        commit = spark.createDataFrame([(feed.name, number, replaced)], COMPACTION_LOG)
        commit.coalesce(1).write.mode("append").json(posixpath.join(root, "_compaction_log"))
    after = data_files(spark, root, feed).select(F.col(feed.vendor).alias("_vendor"), F.col("files").alias("files_after"))
    return before.join(after, F.col(feed.vendor).eqNullSafe(F.col("_vendor"))).select(
        feed.vendor, "rows", F.col("files").alias("files_before"), F.col("bytes").alias("bytes_before"), "files_after")


def bronze_compaction(spark: SparkSession, source_dir: str, target: int = TARGET_BYTES) -> DataFrame:
    """Ingest the zone-id feed by one append per landing file, then compact its bronze table."""
    wh = warehouse_for(spark, source_dir)
    root = posixpath.join(wh.root, "appended")
    ingest_each_arrival(spark, wh.input("landing_files"), wh.input(ZONED.table), root, ZONED)
    return compact_bronze(spark, root, ZONED, target)


# ------------------------------------------------------------ month replace
DEFAULT_MONTHS = ("2019-03-01", "2019-10-01")


def _monthly_path(wh) -> str:
    return posixpath.join(wh.root, "stage", "fact_trips_by_month")


def _fact_with_month(wh, fact: DataFrame) -> DataFrame:
    dates = F.broadcast(wh.table("dim_date").select(F.col("date_key").alias("pickup_date_id"), "date"))
    return fact.join(dates, "pickup_date_id").select(*fact.columns, month_start(F.col("date")).alias("pickup_month"))


def replace_months(wh, months) -> DataFrame:
    """Reload the given pickup months of the month-partitioned fact from silver.

    Dynamic partition overwrite replaces exactly the months the fresh rows
    fall in; a month of ``months`` whose silver rows are all gone has its
    partition folder (written by this warehouse run) replaced by an empty one.
    """
    spark = wh.spark
    path = _monthly_path(wh)
    if not wh.done("fact_trips_by_month"):
        write_path(_fact_with_month(wh, wh.table("fact_trips")), path, "pickup_month", wh.fmt, "overwrite")
        wh._record("fact_trips_by_month", "gold", "fact_trips_by_month", spark.read.format(wh.fmt).load(path).count())

    def counts():
        cur = spark.read.format(wh.fmt).load(path).where(F.col("pickup_month").isin(list(months)))
        return cur.groupBy(F.col("pickup_month").cast("date").alias("pickup_month")).agg(F.count("*").alias("n"))

    before = counts().collect()
    silver = wh.table("silver_zoned").where(month_start(F.col("pickup_date")).isin(
        [_dt.date.fromisoformat(m) for m in months]))
    fresh = dims.fact_trips(silver, wh.dimension_frames(), wh.dimension_rows())
    fresh = _fact_with_month(wh, fresh).cache()
    fresh_months = {r[0] for r in fresh.select("pickup_month").distinct().collect()}
    fresh.write.format(wh.fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("pickup_month").save(path)
    fresh.unpersist()
    empty = spark.createDataFrame([], schemas.FACT_TRIPS)
    for r in before:
        if r["pickup_month"] not in fresh_months:
            empty.write.format(wh.fmt).mode("overwrite").save(f"{path}/pickup_month={r['pickup_month'].isoformat()}")
    after = counts().collect()
    b = {r["pickup_month"]: r["n"] for r in before}
    a = {r["pickup_month"]: r["n"] for r in after}
    rows = [(_dt.date.fromisoformat(m), int(b.get(_dt.date.fromisoformat(m), 0)),
             int(a.get(_dt.date.fromisoformat(m), 0))) for m in months]
    return spark.createDataFrame(rows, "month date, rows_before bigint, rows_after bigint")


def fact_month_replace(spark: SparkSession, source_dir: str, months=DEFAULT_MONTHS) -> DataFrame:
    """Reload given pickup months of the fact, leaving every other month's rows and ids untouched."""
    return replace_months(warehouse_for(spark, source_dir), list(months))


def monthly_fact(wh) -> DataFrame:
    """The month-partitioned fact, read with its 17 declared columns."""
    return read_path(wh.spark, _monthly_path(wh), schemas.FACT_TRIPS, wh.fmt)
