"""Plain SQL statements of what several jobs return, for checking them.

Each constant is one self-contained query over the raw input tables
(``trips_zoned``, ``trips_coords``, ``taxi_zones``, ``landing_files``),
written for DuckDB.  They restate the warehouse rules directly (the silver
filter, the fact's eight lookups as membership tests, first-zone-by-name)
instead of reusing the library, so a test comparing a job with its
statement checks the job against an independent formulation.
"""

# Zone-id silver rows, instants read in UTC.
_SILVER = """
z AS (
  SELECT *, timezone('UTC', tpep_pickup_datetime) AS pu, timezone('UTC', tpep_dropoff_datetime) AS dt
  FROM trips_zoned
),
silver AS (
  SELECT VendorID AS vendor_id, CAST(pu AS DATE) AS pickup_date, strftime(pu, '%H:%M:%S') AS pickup_time,
         CAST(dt AS DATE) AS dropoff_date, strftime(dt, '%H:%M:%S') AS dropoff_time, passenger_count,
         CAST(trip_distance AS FLOAT) AS trip_distance, PULocationID AS pickup_location_id,
         DOLocationID AS dropoff_location_id, payment_type, CAST(fare_amount AS FLOAT) AS fare_amount,
         CAST(mta_tax AS FLOAT) AS mta_tax, CAST(tip_amount AS FLOAT) AS tip_amount,
         CAST(tolls_amount AS FLOAT) AS tolls_amount, CAST(total_amount AS FLOAT) AS total_amount,
         source_file AS file_name, extra,
         epoch(dt) - epoch(pu) AS duration_s
  FROM z WHERE total_amount IS NOT NULL AND total_amount > 0 AND trip_distance > 0
)"""

# Location dimension: the first feature per exact name.
_LOCATIONS = """
loc AS (
  SELECT TRY_CAST(arg_min(properties.location_i, feature_pos) AS INTEGER) AS location_id,
         properties.zone AS location_name
  FROM taxi_zones GROUP BY properties.zone
)"""

# Silver rows that pass all eight fact lookups, with their natural values.
_FACT = _SILVER + "," + _LOCATIONS + """,
fact AS (
  SELECT s.*,
         CASE s.vendor_id WHEN 1 THEN 'CMT' WHEN 2 THEN 'VTS' WHEN 4 THEN 'Unknown' END AS vendor_name,
         CASE s.payment_type WHEN 1 THEN 'CRD' WHEN 2 THEN 'CSH' WHEN 3 THEN 'DIS' WHEN 4 THEN 'UNK'
                             WHEN 5 THEN 'NOC' END AS payment_type_text
  FROM silver s
  WHERE s.vendor_id IN (1, 2, 4) AND s.payment_type BETWEEN 1 AND 5
    AND year(s.pickup_date) IN (2014, 2019) AND year(s.dropoff_date) IN (2014, 2019)
    AND s.pickup_location_id IN (SELECT location_id FROM loc)
    AND s.dropoff_location_id IN (SELECT location_id FROM loc)
)"""


def _cents(col: str) -> str:
    return f"CAST(round(CAST({col} AS DOUBLE) * 100) AS BIGINT)"


VENDOR_TIP_RANKING = "WITH " + _FACT + f"""
SELECT vendor_name, trips, avg_tip, CAST(rank() OVER (ORDER BY avg_tip DESC) AS INTEGER) AS tip_rank
FROM (
  SELECT vendor_name, count(tip_amount) AS trips,
         sum({_cents('tip_amount')}) / (count(tip_amount) * 100.0) AS avg_tip
  FROM fact GROUP BY vendor_name
) WHERE trips > 0
"""

TRIPS_BY_PICKUP_ZONE = "WITH " + _FACT + f""",
agg AS (
  SELECT pickup_location_id, count(*) AS trips, sum({_cents('total_amount')}) / 100.0 AS revenue,
         avg(trip_distance) AS avg_distance
  FROM fact GROUP BY pickup_location_id
)
SELECT a.pickup_location_id, l.location_name, a.trips, a.revenue, a.avg_distance,
       a.trips / sum(a.trips) OVER () AS trip_share,
       CAST(rank() OVER (ORDER BY a.trips DESC) AS INTEGER) AS zone_rank
FROM agg a LEFT JOIN loc l ON l.location_id = a.pickup_location_id
"""

HOURLY_DEMAND_PROFILE = "WITH " + _SILVER + """,
grid AS (
  SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour
  FROM range(1, 8) t(w), range(0, 24) u(h)
),
agg AS (
  SELECT CAST(isodow(pickup_date) AS INTEGER) AS weekday, CAST(substr(pickup_time, 1, 2) AS INTEGER) AS hour,
         count(*) AS trips, avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip
  FROM silver GROUP BY 1, 2
)
SELECT g.weekday, g.hour, coalesce(a.trips, 0) AS trips, a.avg_fare, a.avg_tip
FROM grid g LEFT JOIN agg a USING (weekday, hour)
"""

DAILY_REVENUE = "WITH " + _FACT + f""",
d AS (
  SELECT pickup_date, count(*) AS trips, sum({_cents('total_amount')}) AS rev_c, sum({_cents('tip_amount')}) AS tip_c
  FROM fact GROUP BY pickup_date
)
SELECT pickup_date, trips, rev_c / 100.0 AS revenue, tip_c / 100.0 AS tips,
       sum(rev_c) OVER (ORDER BY pickup_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 100.0
         AS revenue_7d
FROM d
"""

MONTHLY_VENDOR_SUMMARY = "WITH " + _FACT + f""",
m AS (
  SELECT date_trunc('month', pickup_date) AS month, vendor_name, count(*) AS trips,
         sum({_cents('total_amount')}) / 100.0 AS revenue, avg(trip_distance) AS avg_distance,
         avg(passenger_count) AS avg_passengers
  FROM fact GROUP BY 1, 2
)
SELECT CAST(month AS DATE) AS month, vendor_name, trips, revenue, avg_distance, avg_passengers,
       trips / sum(trips) OVER (PARTITION BY month) AS market_share
FROM m
"""

PAYMENT_MIX_BY_MONTH = "WITH " + _FACT + f""",
m AS (
  SELECT date_trunc('month', pickup_date) AS month, payment_type_text, count(*) AS trips,
         avg(tip_amount) AS avg_tip, sum({_cents('tip_amount')}) AS tip_c, sum({_cents('fare_amount')}) AS fare_c
  FROM fact GROUP BY 1, 2
)
SELECT CAST(month AS DATE) AS month, payment_type_text, trips,
       trips / sum(trips) OVER (PARTITION BY month) AS trip_share, avg_tip,
       CASE WHEN fare_c <> 0 THEN tip_c / fare_c END AS tip_rate
FROM m
"""

TOP_ZONE_PAIRS = "WITH " + _FACT + """
SELECT * FROM (
  SELECT pickup_location_id, dropoff_location_id, count(*) AS trips, avg(total_amount) AS avg_total,
         CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS pair_rank
  FROM fact GROUP BY 1, 2
) WHERE pair_rank <= 20
"""

ZONE_FLOW_BALANCE = "WITH " + _FACT + """,
d AS (SELECT pickup_location_id AS location_id, count(*) AS departures,
             count(*) FILTER (WHERE pickup_location_id = dropoff_location_id) AS internal
      FROM fact GROUP BY 1),
a AS (SELECT dropoff_location_id AS location_id, count(*) AS arrivals FROM fact GROUP BY 1)
SELECT location_id, coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals,
       coalesce(arrivals, 0) - coalesce(departures, 0) AS net, coalesce(internal, 0) AS internal
FROM d FULL JOIN a USING (location_id)
"""

TRIP_DURATION_PERCENTILES_BY_ZONE = "WITH " + _SILVER + """
SELECT pickup_location_id, count(*) AS trips,
       quantile_cont(duration_s, 0.5) AS median_s, quantile_cont(duration_s, 0.9) AS p90_s,
       CAST(min(duration_s) AS BIGINT) AS min_s, CAST(max(duration_s) AS BIGINT) AS max_s
FROM silver GROUP BY pickup_location_id
"""

BUSIEST_HOUR_PER_ZONE = "WITH " + _SILVER + """,
c AS (
  SELECT pickup_location_id, CAST(substr(pickup_time, 1, 2) AS INTEGER) AS hour, count(*) AS trips
  FROM silver GROUP BY 1, 2
)
SELECT pickup_location_id, hour, trips, share FROM (
  SELECT *, max(trips) OVER (PARTITION BY pickup_location_id) AS top,
         trips / sum(trips) OVER (PARTITION BY pickup_location_id) AS share
  FROM c
) WHERE trips = top
"""

PASSENGER_COUNT_DISTRIBUTION = "WITH " + _FACT + """
SELECT passenger_count, count(*) AS trips, count(*) / sum(count(*)) OVER () AS trip_share,
       avg(total_amount) AS avg_total
FROM fact GROUP BY passenger_count
"""

VENDOR_PAYMENT_PIVOT = "WITH " + _FACT + """
SELECT vendor_name,
       count(*) FILTER (WHERE payment_type_text = 'CRD') AS CRD,
       count(*) FILTER (WHERE payment_type_text = 'CSH') AS CSH,
       count(*) FILTER (WHERE payment_type_text = 'DIS') AS DIS,
       count(*) FILTER (WHERE payment_type_text = 'UNK') AS UNK,
       count(*) FILTER (WHERE payment_type_text = 'NOC') AS NOC,
       count(*) AS total
FROM fact GROUP BY vendor_name
"""

BOROUGH_ZONE_ROLLUP = "WITH " + _FACT + f""",
b AS (
  SELECT TRY_CAST(properties.location_i AS INTEGER) AS location_id, arg_min(properties.borough, feature_pos) AS borough
  FROM taxi_zones WHERE TRY_CAST(properties.location_i AS INTEGER) IS NOT NULL GROUP BY 1
),
t AS (SELECT b.borough, f.pickup_location_id, f.total_amount FROM fact f LEFT JOIN b ON b.location_id = f.pickup_location_id)
SELECT CASE grouping(borough, pickup_location_id) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'all' END AS level,
       borough, pickup_location_id, count(*) AS trips, sum({_cents('total_amount')}) / 100.0 AS revenue
FROM t GROUP BY ROLLUP (borough, pickup_location_id)
"""

WEEKLY_ZONE_TREND = "WITH " + _FACT + """,
w AS (
  SELECT pickup_location_id, CAST(pickup_date - CAST(isodow(pickup_date) - 1 AS INTEGER) AS DATE) AS week, count(*) AS trips
  FROM fact GROUP BY 1, 2
)
SELECT w.pickup_location_id, w.week, w.trips, coalesce(p.trips, 0) AS prev_trips,
       w.trips - coalesce(p.trips, 0) AS change,
       CASE WHEN coalesce(p.trips, 0) <> 0 THEN (w.trips - p.trips) / p.trips END AS pct_change
FROM w LEFT JOIN w p ON p.pickup_location_id = w.pickup_location_id AND p.week = CAST(w.week - 7 AS DATE)
"""

FARE_PER_MILE_BY_RATE_CODE = """
SELECT RatecodeID, count(*) AS trips, sum(fare_amount) / sum(trip_distance) AS fare_per_mile,
       quantile_cont(fare_amount, 0.5) AS median_fare
FROM trips_zoned WHERE trip_distance > 0 AND fare_amount > 0 GROUP BY RatecodeID
"""

TOTAL_AMOUNT_RECONCILIATION = f"""
WITH g AS (
  SELECT payment_type,
         abs(coalesce({_cents('fare_amount')}, 0) + coalesce({_cents('extra')}, 0) + coalesce({_cents('mta_tax')}, 0)
           + coalesce({_cents('tip_amount')}, 0) + coalesce({_cents('tolls_amount')}, 0)
           + coalesce({_cents('improvement_surcharge')}, 0) + coalesce({_cents('congestion_surcharge')}, 0)
           - {_cents('total_amount')}) AS gap
  FROM trips_zoned WHERE total_amount IS NOT NULL
)
SELECT payment_type, count(*) AS trips, count(*) FILTER (WHERE gap = 0) AS matched,
       count(*) FILTER (WHERE gap <> 0) AS mismatched, coalesce(max(gap), 0) / 100.0 AS max_gap
FROM g GROUP BY payment_type
"""

IMPLAUSIBLE_TRIP_REPORT = "WITH " + _SILVER + """,
r AS (
  SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month, duration_s, passenger_count, tip_amount FROM silver
)
SELECT rule, month, count(*) AS trips FROM (
  SELECT 'non_positive_duration' AS rule, month FROM r WHERE duration_s <= 0
  UNION ALL SELECT 'over_one_day', month FROM r WHERE duration_s > 86400
  UNION ALL SELECT 'zero_passengers', month FROM r WHERE passenger_count = 0
  UNION ALL SELECT 'negative_tip', month FROM r WHERE tip_amount < 0
) GROUP BY rule, month
"""

LATE_RECORD_REPORT = """
WITH f AS (
  SELECT file_path, feed, timezone('UTC', arrived_at) AS arrived_at,
         make_date(CAST(regexp_extract(file_path, 'landing/[^/]+/(\\d{4})/(\\d{2})/', 1) AS INTEGER),
                   CAST(regexp_extract(file_path, 'landing/[^/]+/(\\d{4})/(\\d{2})/', 2) AS INTEGER), 1) AS m
  FROM landing_files
),
t AS (
  SELECT source_file, timezone('UTC', tpep_pickup_datetime) AS pu FROM trips_zoned
  UNION ALL SELECT source_file, timezone('UTC', pickup_datetime) FROM trips_coords
)
SELECT f.file_path, f.feed, f.arrived_at, count(t.source_file) AS rows,
       count(*) FILTER (WHERE t.pu < CAST(f.m AS TIMESTAMP)) AS late_rows,
       count(*) FILTER (WHERE t.pu >= CAST(f.m + INTERVAL 1 MONTH AS TIMESTAMP)) AS early_rows,
       CAST(max(CASE WHEN t.pu < CAST(f.m AS TIMESTAMP)
                     THEN floor((epoch_us(CAST(f.m AS TIMESTAMP)) - epoch_us(t.pu)) / 86400000000) END) AS INTEGER)
         AS max_late_days
FROM f LEFT JOIN t ON t.source_file = f.file_path
GROUP BY f.file_path, f.feed, f.arrived_at
"""

DIM_LOCATION_BUILD = "WITH " + _LOCATIONS + """
SELECT location_id, location_name,
       lower(substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4)
             || '-' || substr(h, 21, 12)) AS location_key
FROM (SELECT *, md5('location|' || CAST(location_id AS VARCHAR)) AS h FROM loc)
"""

PICKUP_GRID_HEATMAP = """
SELECT CAST(floor(pickup_longitude / 0.00390625) AS BIGINT) AS cell_x,
       CAST(floor(pickup_latitude / 0.00390625) AS BIGINT) AS cell_y,
       count(*) AS trips, avg(total_amount) AS avg_total
FROM trips_coords
WHERE isfinite(pickup_longitude) AND isfinite(pickup_latitude)
GROUP BY 1, 2
"""

APPROX_TOP_ZONE_PAIRS = """
SELECT PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, count(*) AS est_trips
FROM trips_zoned GROUP BY 1, 2
HAVING count(*) >= 0.001 * (SELECT count(*) FROM trips_zoned)
"""

ZONE_TRAVEL_TIME_MATRIX = "WITH " + _SILVER + """
SELECT pickup_location_id, dropoff_location_id, count(*) AS trips, avg(duration_s) AS avg_s,
       quantile_cont(duration_s, 0.5) AS median_s,
       sum(CAST(trip_distance AS DOUBLE)) / (sum(duration_s) / 3600.0) AS avg_mph
FROM silver WHERE duration_s BETWEEN 1 AND 86400 GROUP BY 1, 2
"""


REJECTED_TRIPS = "WITH " + _LOCATIONS + """,
b AS (
  SELECT *, CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS pd,
         CAST(timezone('UTC', tpep_dropoff_datetime) AS DATE) AS dd
  FROM trips_zoned
),
r AS (
  SELECT VendorID, timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime,
         timezone('UTC', tpep_dropoff_datetime) AS tpep_dropoff_datetime, PULocationID, DOLocationID, payment_type,
         trip_distance, total_amount, source_file AS file_name,
         CASE
           WHEN total_amount IS NULL OR NOT (total_amount > 0) THEN 'total_not_positive'
           WHEN trip_distance IS NULL OR NOT (trip_distance > 0) THEN 'distance_not_positive'
           WHEN VendorID IS NULL OR VendorID NOT IN (1, 2, 4) THEN 'unknown_vendor'
           WHEN payment_type IS NULL OR payment_type NOT BETWEEN 1 AND 5 THEN 'unknown_payment'
           WHEN year(pd) NOT IN (2014, 2019) OR year(dd) NOT IN (2014, 2019) THEN 'date_outside_calendar'
           WHEN PULocationID NOT IN (SELECT location_id FROM loc WHERE location_id IS NOT NULL) THEN 'unknown_pickup_zone'
           WHEN DOLocationID NOT IN (SELECT location_id FROM loc WHERE location_id IS NOT NULL) THEN 'unknown_dropoff_zone'
         END AS reason
  FROM b
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

# Delivered header layouts, in order: the zone-id feed, then the coordinate feed.
_ZONED_LAYOUT = ("VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
                 "RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, "
                 "mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge")
_COORDS_LAYOUT = ("vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pickup_longitude, "
                  "pickup_latitude, rate_code, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, "
                  "payment_type, fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount")


def _sql_list(layout: str) -> str:
    return "[" + ", ".join(f"'{c.strip()}'" for c in layout.split(",")) + "]"


LANDING_HEADER_CHECK = f"""
WITH f AS (
  SELECT file_path, feed, list_transform(string_split(header_line, ','), lambda x: trim(x)) AS h,
         CASE feed WHEN 'zoned' THEN {_sql_list(_ZONED_LAYOUT)} WHEN 'coords' THEN {_sql_list(_COORDS_LAYOUT)} END AS e
  FROM landing_files
)
SELECT file_path, feed,
       CASE WHEN len(list_filter(e, lambda x: NOT list_contains(h, x))) > 0 THEN 'missing'
            WHEN len(list_filter(h, lambda x: NOT list_contains(e, x))) > 0 THEN 'unexpected'
            WHEN h <> e THEN 'reordered' ELSE 'ok' END AS status,
       list_filter(e, lambda x: NOT list_contains(h, x)) AS missing_columns
FROM f
"""

_ZONED_VALUES = ", ".join(c.strip() for c in _ZONED_LAYOUT.split(","))
_COORDS_VALUES = ", ".join(c.strip() for c in _COORDS_LAYOUT.split(","))


def _repeats_sql(table: str, feed: str, values: str) -> str:
    return f"""
  SELECT source_file AS file_path, '{feed}' AS feed, sum(n) AS rows, count(*) AS distinct_rows,
         sum(n) - count(*) AS in_file_repeats, count(*) FILTER (WHERE files > 1) AS shared_elsewhere
  FROM (
    SELECT *, count(*) OVER (PARTITION BY {values}) AS files
    FROM (SELECT source_file, {values}, count(*) AS n FROM {table} GROUP BY ALL)
  ) GROUP BY source_file"""


DUPLICATE_TRIP_REPORT = (
    "SELECT file_path, feed, CAST(rows AS BIGINT) AS rows, distinct_rows, CAST(in_file_repeats AS BIGINT) AS "
    "in_file_repeats, shared_elsewhere FROM ("
    + _repeats_sql("trips_zoned", "zoned", _ZONED_VALUES) + "\n  UNION ALL"
    + _repeats_sql("trips_coords", "coords", _COORDS_VALUES) + "\n)"
)

BRONZE_REDELIVERY_MERGE = """
WITH w AS (
  SELECT feed, regexp_extract(file_path, '([^/]+)$', 1) AS file_base, file_path,
         row_number() OVER (PARTITION BY feed, regexp_extract(file_path, '([^/]+)$', 1)
                            ORDER BY arrived_at DESC, file_path DESC) AS n
  FROM landing_files
),
t AS (
  SELECT source_file, count(*) AS rows FROM trips_zoned GROUP BY 1
  UNION ALL SELECT source_file, count(*) FROM trips_coords GROUP BY 1
)
SELECT w.feed, w.file_base, w.file_path, coalesce(t.rows, 0) AS rows
FROM w LEFT JOIN t ON t.source_file = w.file_path WHERE w.n = 1
"""

ZONE_CATALOG_AUDIT = "WITH " + _LOCATIONS + """,
f AS (SELECT TRY_CAST(properties.location_i AS INTEGER) AS location_id, properties.zone AS zone, feature_pos
      FROM taxi_zones),
per_id AS (SELECT location_id, list_sort(list_distinct(list(zone))) AS names, list_sort(list(feature_pos)) AS features
           FROM f GROUP BY location_id),
shared AS (SELECT DISTINCT f.location_id FROM f JOIN (
             SELECT zone FROM f GROUP BY zone HAVING count(DISTINCT location_id) > 1) z USING (zone)),
flagged AS (
  SELECT p.*, p.location_id IN (SELECT location_id FROM loc WHERE location_id IS NOT NULL) AS kept
  FROM per_id p
  WHERE len(p.features) > 1 OR len(p.names) > 1 OR p.location_id IN (SELECT location_id FROM shared)
)
SELECT location_id, names, features, kept,
       CASE WHEN kept THEN 0 ELSE (SELECT count(*) FROM trips_zoned t WHERE t.PULocationID = flagged.location_id) END
         AS lost_pickups,
       CASE WHEN kept THEN 0 ELSE (SELECT count(*) FROM trips_zoned t WHERE t.DOLocationID = flagged.location_id) END
         AS lost_dropoffs
FROM flagged
"""


# Column names and kinds of the two raw trip tables, in file order.
_ZONED_KINDS = [(c.strip(), "text" if c.strip() == "store_and_fwd_flag" else
                 "time" if c.strip().endswith("datetime") else "number") for c in _ZONED_LAYOUT.split(",")]
_COORDS_KINDS = [(c.strip(), "text" if c.strip() in ("vendor_id", "store_and_fwd_flag", "payment_type") else
                  "time" if c.strip().endswith("datetime") else "number") for c in _COORDS_LAYOUT.split(",")]


def _profile_sql(table: str, kinds) -> str:
    parts = []
    for name, kind in kinds + [("source_file", "text")]:
        c = f'"{name}"'
        if kind == "number":
            nan = f"count(*) FILTER (WHERE isnan(CAST({c} AS DOUBLE)))"
            zero = f"count(*) FILTER (WHERE {c} = 0 AND NOT isnan(CAST({c} AS DOUBLE)))"
            neg = f"count(*) FILTER (WHERE {c} < 0 AND NOT isnan(CAST({c} AS DOUBLE)))"
        else:
            nan = zero = neg = "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, {nan} AS nans, {zero} AS zeros, {neg} AS negatives, "
            f"count(DISTINCT {c}) AS distinct_values FROM {table}")
    return "\nUNION ALL ".join(parts)


DATA_QUALITY_PROFILE = _profile_sql("trips_zoned", _ZONED_KINDS) + "\nUNION ALL " + _profile_sql(
    "trips_coords", _COORDS_KINDS)


TIP_RATE_BY_ZONE_AND_HOUR = "WITH " + _FACT + f"""
SELECT pickup_location_id, CAST(substr(pickup_time, 1, 2) AS INTEGER) AS hour, count(*) AS trips,
       count(*) FILTER (WHERE payment_type = 1) AS card_trips,
       CASE WHEN sum({_cents('fare_amount')}) FILTER (WHERE payment_type = 1) <> 0
            THEN sum({_cents('tip_amount')}) FILTER (WHERE payment_type = 1)
                 / sum({_cents('fare_amount')}) FILTER (WHERE payment_type = 1) END AS tip_rate,
       avg(tip_amount) FILTER (WHERE payment_type = 1) AS avg_card_tip
FROM fact GROUP BY 1, 2
"""

# Query name -> statement.
BY_QUERY = {
    "vendor_tip_ranking": VENDOR_TIP_RANKING,
    "trips_by_pickup_zone": TRIPS_BY_PICKUP_ZONE,
    "hourly_demand_profile": HOURLY_DEMAND_PROFILE,
    "daily_revenue": DAILY_REVENUE,
    "monthly_vendor_summary": MONTHLY_VENDOR_SUMMARY,
    "payment_mix_by_month": PAYMENT_MIX_BY_MONTH,
    "top_zone_pairs": TOP_ZONE_PAIRS,
    "zone_flow_balance": ZONE_FLOW_BALANCE,
    "trip_duration_percentiles_by_zone": TRIP_DURATION_PERCENTILES_BY_ZONE,
    "busiest_hour_per_zone": BUSIEST_HOUR_PER_ZONE,
    "passenger_count_distribution": PASSENGER_COUNT_DISTRIBUTION,
    "vendor_payment_pivot": VENDOR_PAYMENT_PIVOT,
    "borough_zone_rollup": BOROUGH_ZONE_ROLLUP,
    "weekly_zone_trend": WEEKLY_ZONE_TREND,
    "fare_per_mile_by_rate_code": FARE_PER_MILE_BY_RATE_CODE,
    "total_amount_reconciliation": TOTAL_AMOUNT_RECONCILIATION,
    "implausible_trip_report": IMPLAUSIBLE_TRIP_REPORT,
    "late_record_report": LATE_RECORD_REPORT,
    "dim_location_build": DIM_LOCATION_BUILD,
    "approx_top_zone_pairs": APPROX_TOP_ZONE_PAIRS,
    "zone_travel_time_matrix": ZONE_TRAVEL_TIME_MATRIX,
    "rejected_trips": REJECTED_TRIPS,
    "landing_header_check": LANDING_HEADER_CHECK,
    "duplicate_trip_report": DUPLICATE_TRIP_REPORT,
    "zone_catalog_audit": ZONE_CATALOG_AUDIT,
    "data_quality_profile": DATA_QUALITY_PROFILE,
    "tip_rate_by_zone_and_hour": TIP_RATE_BY_ZONE_AND_HOUR,
}
