"""Data-quality and integrity reports over the raw feeds and the warehouse.

They make visible what the warehouse drops or keeps by design: rejected
trips and why, repeated and late lines, implausible trips, amounts that do
not add up, dangling fact keys and schema drift.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import schemas
from tripmart.feeds import COORDS, ZONED, Feed
from tripmart.functions import cents, duration_seconds, month_start
from tripmart.operators.cleaning import keep_first
from tripmart.plans.warehouse import TABLES, warehouse_for
from tripmart.sources.sinks import write_path
from tripmart.sources.zones import zone_features

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _distinct_counts(df: DataFrame, cols: list, as_value) -> DataFrame | None:
    """Distinct non-null values of several columns via one unpivot and one grouped count."""
    if not cols:
        return None
    cells = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), as_value(F.col(f"`{raw}`"), dtype).alias("v"))
        for name, raw, dtype in cols
    ]))
    long = df.select(cells.alias("x")).select("x.*").where(F.col("v").isNotNull())
    values = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("_n"))
    return values.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))


def _as_number(c, dtype):
    """A value as a double that keeps distinct values distinct (NaN one value, -0.0 equal to 0.0)."""
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c.cast("double"))
    return c.cast("double")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, nulls, NaN, zeros, negatives and distinct non-null values.

    Null, NaN, zero and negative counts for all columns come from one
    aggregation pass.  Distinct values come from unpivoting the columns to
    (column, value) and counting per distinct pair with map-side partial
    aggregation: one shuffle for all numeric and time columns (as exact
    doubles) and one for text columns.  All NaN count as one value and -0.0
    equals 0.0.
    """
    counters = [F.count(F.lit(1)).alias("_rows")]
    numbers, texts = [], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        numeric = isinstance(f.dataType, _NUMERIC)
        floating = isinstance(f.dataType, (T.FloatType, T.DoubleType))
        is_nan = F.isnan(c) if floating else F.lit(False)
        counters += [
            F.count_if(c.isNull()).alias(f"_n{i}"),
            F.count_if(F.coalesce(is_nan, F.lit(False))).alias(f"_nan{i}"),
            (F.count_if(F.coalesce(~is_nan & (c == 0), F.lit(False))) if numeric else F.lit(0)).alias(f"_z{i}"),
            (F.count_if(F.coalesce(~is_nan & (c < 0), F.lit(False))) if numeric else F.lit(0)).alias(f"_neg{i}"),
        ]
        exact_double = numeric and not isinstance(f.dataType, (T.LongType, T.DecimalType))
        target = numbers if exact_double or isinstance(f.dataType, (T.TimestampType, T.DateType)) else texts
        target.append((f.name.strip(), f.name, f.dataType))
    wide = df.agg(*counters)
    per_column = F.explode(F.array(*[
        F.struct(F.lit(f.name.strip()).alias("column_name"), F.col(f"_n{i}").alias("nulls"),
                 F.col(f"_nan{i}").alias("nans"), F.col(f"_z{i}").alias("zeros"), F.col(f"_neg{i}").alias("negatives"))
        for i, f in enumerate(df.schema.fields)
    ]))
    counts = wide.select(F.col("_rows").alias("rows"), per_column.alias("c")).select("rows", "c.*")
    parts = [p for p in (_distinct_counts(df, numbers, _as_number),
                         _distinct_counts(df, texts, lambda c, _: c.cast("string"))) if p is not None]
    distincts = reduce(DataFrame.unionByName, parts)
    out = counts.join(distincts, "column_name", "left")
    return out.select(F.lit(table_name).alias("table_name"), "column_name",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                        ("rows", "nulls", "nans", "zeros", "negatives", "distinct_values")])


def data_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every column of both raw trip feeds."""
    wh = warehouse_for(spark, source_dir)
    return column_profile(wh.input(ZONED.table), ZONED.table).unionByName(
        column_profile(wh.input(COORDS.table), COORDS.table)
    )


def _repeats(df: DataFrame, feed: Feed) -> DataFrame:
    # Pickups come first: rows are sorted by them, and they tell most lines apart.
    values = [feed.pickup, *(c for c in df.columns if c not in (feed.pickup, "source_file"))]
    in_order = Window.partitionBy(*values).orderBy("source_file")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lines = df.select("source_file", F.lag("source_file").over(in_order).eqNullSafe(F.col("source_file")).alias("again"),
                      (F.first("source_file").over(whole) != F.last("source_file").over(whole)).alias("shared"))
    return lines.groupBy(F.col("source_file").alias("file_path")).agg(
        F.count("*").alias("rows"), F.count_if(~F.col("again")).alias("distinct_rows"), F.count_if(~F.col("again") & F.col("shared")).alias("shared_elsewhere"),
    ).select("file_path", F.lit(feed.name).alias("feed"), "rows", "distinct_rows",
             (F.col("rows") - F.col("distinct_rows")).alias("in_file_repeats"), "shared_elsewhere")


def duplicate_trip_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated trip lines per landing file: within the file and shared with other files.

    Equal lines are brought together by one sort, which spills where memory is
    short; no task keeps a table of its lines.
    """
    wh = warehouse_for(spark, source_dir)
    out = _repeats(wh.input(ZONED.table), ZONED).unionByName(_repeats(wh.input(COORDS.table), COORDS))
    return out.select("file_path", "feed", "rows", "distinct_rows", "in_file_repeats", "shared_elsewhere")


def file_month(path) -> F.Column:
    """First day of the month a landing path covers (``landing/FEED/YYYY/MM/...``)."""
    m = F.regexp_extract(path, r"landing/[^/]+/(\d{4})/(\d{2})/", 0)
    year = F.regexp_extract(path, r"landing/[^/]+/(\d{4})/(\d{2})/", 1)
    month = F.regexp_extract(path, r"landing/[^/]+/(\d{4})/(\d{2})/", 2)
    return F.when(m != "", F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))


def late_record_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing file, trips picked up before or after the month it covers."""
    wh = warehouse_for(spark, source_dir)
    files = wh.input("landing_files").select("file_path", "feed", "arrived_at", file_month(F.col("file_path")).alias("m"))
    trips = wh.input(ZONED.table).select("source_file", F.col(ZONED.pickup).alias("pickup")).unionByName(
        wh.input(COORDS.table).select("source_file", F.col(COORDS.pickup).alias("pickup"))
    )
    trips = trips.withColumn("m", file_month(F.col("source_file")))
    start = F.to_timestamp(F.col("m"))
    after = F.to_timestamp(F.add_months(F.col("m"), 1))
    per_file = trips.groupBy("source_file").agg(
        F.count("*").alias("rows"),
        F.sum(F.when(F.col("pickup") < start, 1).otherwise(0)).alias("late_rows"),
        F.sum(F.when(F.col("pickup") >= after, 1).otherwise(0)).alias("early_rows"),
        F.max(F.when(F.col("pickup") < start,
                     F.floor((F.unix_micros(start) - F.unix_micros(F.col("pickup"))) / F.lit(86_400_000_000))))
        .alias("max_late_days"),
    )
    return files.join(per_file, files["file_path"] == per_file["source_file"], "left").select(
        "file_path", "feed", "arrived_at",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
        F.coalesce("early_rows", F.lit(0)).cast("bigint").alias("early_rows"),
        F.col("max_late_days").cast("int").alias("max_late_days"),
    )


def implausible_trip_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips per month that pass the filters yet look implausible."""
    wh = warehouse_for(spark, source_dir)
    s = wh.table("silver_zoned")
    d = duration_seconds(F.col("pickup_date"), F.col("pickup_time"), F.col("dropoff_date"), F.col("dropoff_time"))
    rules = F.array_compact(F.array(
        F.when(d <= 0, F.lit("non_positive_duration")),
        F.when(d > 86400, F.lit("over_one_day")),
        F.when(F.col("passenger_count") == 0, F.lit("zero_passengers")),
        F.when(F.col("tip_amount") < 0, F.lit("negative_tip")),
    ))
    flagged = s.select(month_start(F.col("pickup_date")).alias("month"), F.explode(rules).alias("rule"))
    return flagged.groupBy("rule", "month").agg(F.count("*").alias("trips")).select("rule", "month", "trips")


def total_amount_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the amount parts of each raw zone-id trip add up to its total, per payment type."""
    wh = warehouse_for(spark, source_dir)
    raw = wh.input(ZONED.table).where(F.col("total_amount").isNotNull())
    parts = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
             "congestion_surcharge"]
    parts_c = reduce(lambda a, b: a + b, [F.coalesce(cents(F.col(p)), F.lit(0)) for p in parts])
    gap = F.abs(parts_c - cents(F.col("total_amount")))
    return raw.groupBy("payment_type").agg(
        F.count("*").alias("trips"),
        F.sum(F.when(gap == 0, 1).otherwise(0)).cast("bigint").alias("matched"),
        F.sum(F.when(gap != 0, 1).otherwise(0)).cast("bigint").alias("mismatched"),
        (F.coalesce(F.max(gap), F.lit(0)) / 100.0).alias("max_gap"),
    )


def rejected_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bronze zone-id trip that does not reach the fact, with the first failing check.

    The rows are also written as a quarantine table next to the fact.
    """
    wh = warehouse_for(spark, source_dir)
    dims = wh.dimension_frames()
    b = wh.table("bronze_zoned")

    def known(df, col, dim, natural, flag):
        side = F.broadcast(dims[dim].select(F.col(natural).alias(f"_{flag}"), F.lit(True).alias(flag)))
        return df.join(side, df[col] == side[f"_{flag}"], "left").drop(f"_{flag}")

    df = b.withColumn("_pd", F.to_date(ZONED.pickup)).withColumn("_dd", F.to_date(ZONED.dropoff))
    df = known(df, "VendorID", "dim_vendor", "vendor_number", "_v")
    df = known(df, "payment_type", "dim_payment", "payment_types_ids", "_p")
    df = known(df, "_pd", "dim_date", "date", "_d1")
    df = known(df, "_dd", "dim_date", "date", "_d2")
    df = known(df, "PULocationID", "dim_location", "location_id", "_l1")
    df = known(df, "DOLocationID", "dim_location", "location_id", "_l2")
    total, dist = F.col("total_amount"), F.col("trip_distance")
    reason = (
        F.when(total.isNull() | ~(total > 0), "total_not_positive")
        .when(dist.isNull() | ~(dist > 0), "distance_not_positive")
        .when(F.col("_v").isNull(), "unknown_vendor")
        .when(F.col("_p").isNull(), "unknown_payment")
        .when(F.col("_d1").isNull() | F.col("_d2").isNull(), "date_outside_calendar")
        .when(F.col("_l1").isNull(), "unknown_pickup_zone")
        .when(F.col("_l2").isNull(), "unknown_dropoff_zone")
    )
    out = df.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "VendorID", ZONED.pickup, ZONED.dropoff, "PULocationID", "DOLocationID", "payment_type", "trip_distance",
        "total_amount", "file_name", "reason"
    )
    path = wh.path("rejected_trips")
    if not wh.done("rejected_trips"):
        write_path(out, path, None, wh.fmt, "overwrite")
        wh._record("rejected_trips", "gold", "rejected_trips", wh.spark.read.parquet(path).count())
    return wh.spark.read.parquet(path)


def fact_key_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact key column checked against its dimension; trip ids checked for repeats.

    The nine key columns are unpivoted to (column, value), looked up in one
    broadcast union of dimension keys, and counted per distinct value.
    """
    wh = warehouse_for(spark, source_dir)
    wh.ensure("published")
    gold = wh.gold_database
    refs = [
        ("vendor_id", "dim_vendor", "vendor_key"), ("pickup_date_id", "dim_date", "date_key"),
        ("pickup_time_id", "dim_time", "time_key"), ("dropoff_date_id", "dim_date", "date_key"),
        ("dropoff_time_id", "dim_time", "time_key"), ("pickup_location_id", "dim_location", "location_key"),
        ("dropoff_location_id", "dim_location", "location_key"), ("payment_type_id", "dim_payment", "payment_key"),
    ]
    fact = spark.read.table(f"{gold}.fact_trips")
    cells = [F.struct(F.lit(c).alias("key_column"), F.lit(d).alias("dimension"), F.col(c).alias("v"))
             for c, d, _ in refs]
    cells.append(F.struct(F.lit("trip_id").alias("key_column"), F.lit(None).cast("string").alias("dimension"),
                          F.col("trip_id").alias("v")))
    long = fact.select(F.explode(F.array(*cells)).alias("x")).select("x.*")
    keys = reduce(DataFrame.unionByName, [
        spark.read.table(f"{gold}.{d}").select(F.lit(d).alias("_dim"), F.col(k).alias("_key"), F.lit(True).alias("_ok"))
        for d, k in sorted({(d, k) for _, d, k in refs})
    ])
    looked = long.join(F.broadcast(keys), (long["dimension"] == keys["_dim"]) & (long["v"] == keys["_key"]), "left")
    per_value = looked.groupBy("key_column", "dimension", "v").agg(
        F.count("*").alias("n"), F.max(F.coalesce("_ok", F.lit(False))).alias("ok")
    )
    bad = F.when(F.col("v").isNull(), F.col("n")).when(
        F.col("dimension").isNull(), F.when(F.col("n") > 1, F.col("n")).otherwise(0)
    ).when(~F.col("ok"), F.col("n")).otherwise(0)
    return per_value.groupBy("key_column", "dimension").agg(
        F.sum("n").cast("bigint").alias("fact_rows"),
        F.sum(bad).cast("bigint").alias("missing"),
        F.count("v").cast("bigint").alias("distinct_keys"),
    )


def landing_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each landing file's delivered header against its feed's expected layout."""
    wh = warehouse_for(spark, source_dir)
    files = wh.input("landing_files")
    header = F.transform(F.split(F.col("header_line"), ","), lambda h: F.trim(h))
    expected = F.when(F.col("feed") == ZONED.name, F.array(*[F.lit(c) for c in ZONED.layout])).when(
        F.col("feed") == COORDS.name, F.array(*[F.lit(c) for c in COORDS.layout])
    )
    df = files.select("file_path", "feed", header.alias("h"), expected.alias("e"))
    missing = F.filter(F.col("e"), lambda c: ~F.array_contains(F.col("h"), c))
    unexpected = F.filter(F.col("h"), lambda c: ~F.array_contains(F.col("e"), c))
    status = (
        F.when(F.size(missing) > 0, "missing")
        .when(F.size(unexpected) > 0, "unexpected")
        .when(F.col("h") != F.col("e"), "reordered")
        .otherwise("ok")
    )
    return df.select("file_path", "feed", status.alias("status"), missing.alias("missing_columns"))


def schema_conformance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every written layer table's columns and types against its declared schema."""
    return schema_report(warehouse_for(spark, source_dir))


# Layer tables written partitioned, and their partition column.
PARTITION_COLUMNS = {
    "bronze_zoned": ZONED.vendor,
    "bronze_coords": COORDS.vendor,
    "silver_zoned": "vendor_id",
    "silver_coords": "vendor_id",
    "fact_trips": "vendor_id",
}


def schema_report(wh) -> DataFrame:
    """Columns and types of a run's layer tables, as stored, against their declarations.

    Tables are read back as stored (partition columns included) and compared
    on metadata only; partition columns are placed at their declared position.
    """
    spark = wh.spark
    rows = []
    wh.ensure("published")
    for _, table in TABLES:
        wh.ensure(table)
        # The fact is checked as published; its build also stores each trip's landing file.
        actual = spark.read.format(wh.fmt).load(wh.gold_path(table) if table == "fact_trips" else wh.path(table)).schema
        declared = schemas.DECLARED[table]
        names = [f.name.strip().lower() for f in declared.fields]
        act = {f.name.strip().lower(): f for f in actual.fields}
        # Stored order, except that a partition column (read back last) counts
        # at its declared position.
        part = PARTITION_COLUMNS.get(table, "").lower()
        order = [f.name.strip().lower() for f in actual.fields if f.name.strip().lower() != part]
        if part in act:
            order.insert(names.index(part) if part in names else len(order), part)
        for n in dict.fromkeys(names + order):
            d = next((f for f in declared.fields if f.name.strip().lower() == n), None)
            a = act.get(n)
            exp_t = d.dataType.simpleString() if d else None
            act_t = a.dataType.simpleString() if a else None
            in_order = d is not None and a is not None and names.index(n) == order.index(n)
            rows.append((table, (d or a).name, exp_t, act_t, in_order,
                         bool(exp_t is not None and exp_t == act_t and in_order)))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, expected_type string, actual_type string, "
              "in_order boolean, ok boolean")


def zone_catalog_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone ids whose catalog entries collide on name or feature, and the trips the dimension loses."""
    wh = warehouse_for(spark, source_dir)
    f = zone_features(wh.input("taxi_zones")).select("location_id", "zone", "feature_pos")
    per_id = f.groupBy("location_id").agg(
        F.array_sort(F.collect_set("zone")).alias("names"),
        F.array_sort(F.collect_list("feature_pos")).alias("features"),
    )
    ids_per_name = f.groupBy("zone").agg(F.countDistinct("location_id").alias("_ids"))
    shared = f.join(ids_per_name.where("_ids > 1"), "zone", "left_semi").select("location_id").distinct()
    flagged = per_id.join(shared.withColumn("_shared", F.lit(True)), "location_id", "left").where(
        (F.size("features") > 1) | (F.size("names") > 1) | F.col("_shared").isNotNull()
    )
    kept_ids = keep_first(f, ["zone"], "feature_pos").select("location_id", F.lit(True).alias("kept")).distinct()
    flagged = flagged.join(F.broadcast(kept_ids), "location_id", "left").withColumn(
        "kept", F.coalesce("kept", F.lit(False))
    )
    trips = wh.input(ZONED.table)
    ends = trips.select(F.explode(F.array(
        F.struct(F.col("PULocationID").alias("location_id"), F.lit(1).alias("pu"), F.lit(0).alias("do")),
        F.struct(F.col("DOLocationID").alias("location_id"), F.lit(0).alias("pu"), F.lit(1).alias("do")),
    )).alias("e")).select("e.*")
    lost = ends.join(F.broadcast(flagged.where(~F.col("kept")).select("location_id")), "location_id").groupBy(
        "location_id").agg(F.sum("pu").alias("lost_pickups"), F.sum("do").alias("lost_dropoffs"))
    return flagged.join(lost, "location_id", "left").select(
        "location_id", "names", "features", "kept",
        F.coalesce("lost_pickups", F.lit(0)).cast("bigint").alias("lost_pickups"),
        F.coalesce("lost_dropoffs", F.lit(0)).cast("bigint").alias("lost_dropoffs"),
    )

