"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete statement over the input tables registered as
views under their names (trip_records, trip_records_legacy, zone_lookup,
landing_objects). They are written independently of the Spark code, as a
second statement of the same rules; the tests compare the jobs with them.
Shared steps are common table expressions defined once below.
"""

from __future__ import annotations


def _iso(c: str) -> str:
    """ISO text of a zone-less time, with six fraction digits when non-zero."""
    return (
        f"(strftime({c}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond({c}) % 1000000 <> 0 "
        f"THEN '.' || lpad(CAST(microsecond({c}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END)"
    )


def _trim(c: str) -> str:
    """Strip leading and trailing characters with the Unicode White_Space property."""
    ws = r"[\s\x{0B}\x{85}\p{Z}]"
    return f"regexp_replace({c}, '^{ws}+|{ws}+$', '', 'g')"


def _key64(c: str) -> str:
    """Unsigned 64-bit number of the first 16 hex digits of MD5, as text."""
    return f"CAST(CAST(('0x' || substr(md5(CAST({c} AS VARCHAR)), 1, 16)) AS UBIGINT) AS VARCHAR)"


def _mean2(c: str) -> str:
    """Mean of non-NULL values on six-decimal fixed point, rounded half away
    from zero to 2 places, in integer arithmetic."""
    s = f"sum(CAST(round({c} * 1000000) AS HUGEINT))"
    n = f"count({c})"
    return (
        f"CASE WHEN {n} > 0 THEN sign({s}) * ((2 * abs({s}) + {n} * 10000) // (2 * {n} * 10000)) / 100.0 END"
    )


def _weighted2(mean: str, trips: str) -> str:
    num = f"sum(CAST(round({mean} * 100) AS HUGEINT) * {trips})"
    den = f"sum({trips})"
    return f"CASE WHEN {den} <> 0 THEN sign({num}) * ((2 * abs({num}) + {den}) // (2 * {den})) / 100.0 END"


def _date_key(d: str) -> str:
    return f"CAST(strftime({d}, '%Y%m%d') AS BIGINT)"


_DOUBLES = (
    "trip_distance fare_amount extra mta_tax tip_amount tolls_amount ehail_fee "
    "improvement_surcharge total_amount congestion_surcharge"
).split()


def _layout(table: str, has_cbd: bool) -> str:
    cbd = "CAST(cbd_congestion_fee AS DOUBLE)" if has_cbd else "CAST(NULL AS DOUBLE)"
    doubles = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _DOUBLES)
    return f"""SELECT CAST(VendorID AS BIGINT) AS VendorID,
       CAST(lpep_pickup_datetime AS TIMESTAMP) AS lpep_pickup_datetime,
       CAST(lpep_dropoff_datetime AS TIMESTAMP) AS lpep_dropoff_datetime,
       CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag,
       CAST(RatecodeID AS DOUBLE) AS RatecodeID,
       CAST(PULocationID AS BIGINT) AS PULocationID,
       CAST(DOLocationID AS BIGINT) AS DOLocationID,
       CAST(passenger_count AS DOUBLE) AS passenger_count,
       {doubles},
       CAST(payment_type AS DOUBLE) AS payment_type,
       CAST(trip_type AS DOUBLE) AS trip_type,
       {cbd} AS cbd_congestion_fee,
       source_file, arrival_hour
FROM {table}"""


RAW_CTE = f"""raw AS (
{_layout("trip_records", True)}
UNION ALL
{_layout("trip_records_legacy", False)}
)"""

_RAW_COLS = (
    "VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, "
    "PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, "
    "tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, "
    "trip_type, congestion_surcharge, cbd_congestion_fee"
)

_TRIP_ID = (
    "md5(concat_ws('-', coalesce(CAST(VendorID AS VARCHAR), 'None'), "
    f"coalesce({_iso('lpep_pickup_datetime')}, 'None'), coalesce({_iso('lpep_dropoff_datetime')}, 'None'), "
    "coalesce(CAST(PULocationID AS VARCHAR), 'None'), coalesce(CAST(DOLocationID AS VARCHAR), 'None')))"
)

BRONZE_CTE = f"""bronze AS (
SELECT {_TRIP_ID} AS trip_id,
       VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       coalesce(nullif(store_and_fwd_flag, ''), 'Unknown') AS store_and_fwd_flag,
       RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
       payment_type, trip_type, congestion_surcharge, cbd_congestion_fee,
       arrival_hour AS ingestion_ts, source_file
FROM raw
WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
  AND lpep_pickup_datetime <= lpep_dropoff_datetime
)"""

_PAID_OK = (
    "((payment_type IS NOT NULL AND payment_type NOT IN (1, 2)) "
    "OR (total_amount IS NOT NULL AND total_amount >= 0))"
)

_N = "TRY_CAST(round(passenger_count) AS BIGINT)"

SILVER_COLUMNS = (
    "trip_id, vendor_id, pickup_datetime, dropoff_datetime, store_and_fwd_flag, rate_code, "
    "pickup_location_id, dropoff_location_id, passenger_count, passenger_count_status, trip_distance, "
    "fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, "
    "cbd_congestion_fee, total_amount, payment_type, trip_type, ingestion_ts, ingestion_date"
)

_TIE_BREAK = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in (
        "vendor_id pickup_datetime dropoff_datetime store_and_fwd_flag rate_code pickup_location_id "
        "dropoff_location_id passenger_count passenger_count_status trip_distance fare_amount extra "
        "mta_tax tip_amount tolls_amount improvement_surcharge congestion_surcharge cbd_congestion_fee "
        "payment_type trip_type ingestion_date"
    ).split()
)

SILVER_CTE = f"""candidates AS (
SELECT trip_id,
       VendorID AS vendor_id,
       lpep_pickup_datetime AS pickup_datetime,
       lpep_dropoff_datetime AS dropoff_datetime,
       CASE lower(store_and_fwd_flag) WHEN 'y' THEN 'Yes' WHEN 'n' THEN 'No' ELSE 'Unknown' END AS store_and_fwd_flag,
       CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
            WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride'
            ELSE 'Unknown' END AS rate_code,
       PULocationID AS pickup_location_id,
       DOLocationID AS dropoff_location_id,
       CASE WHEN {_N} > 0 THEN {_N} END AS passenger_count,
       CASE WHEN passenger_count IS NULL THEN 'missing' WHEN {_N} IS NULL THEN 'invalid'
            WHEN {_N} = 0 THEN 'zero_reported' WHEN {_N} BETWEEN 1 AND 6 THEN 'valid'
            ELSE 'out_of_range' END AS passenger_count_status,
       CASE WHEN trip_distance < 0 THEN NULL ELSE trip_distance END AS trip_distance,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       CASE WHEN congestion_surcharge < 0 THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
       CASE WHEN cbd_congestion_fee < 0 THEN NULL ELSE cbd_congestion_fee END AS cbd_congestion_fee,
       CASE WHEN total_amount < 0 THEN NULL ELSE total_amount END AS total_amount,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' ELSE 'Unknown' END AS payment_type,
       CASE trip_type WHEN 1 THEN 'Street-hail' WHEN 2 THEN 'Dispatch' ELSE 'Unknown' END AS trip_type,
       ingestion_ts,
       CAST(timezone('UTC', ingestion_ts) AS DATE) AS ingestion_date,
       total_amount AS raw_total
FROM bronze
WHERE {_PAID_OK}
),
silver AS (
SELECT {SILVER_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id
         ORDER BY ingestion_ts DESC, raw_total DESC NULLS LAST, {_TIE_BREAK}) AS rn
  FROM candidates)
WHERE rn = 1
)"""

ZONES_CTE = f"""trimmed_zones AS (
SELECT DISTINCT CAST(LocationID AS BIGINT) AS location_id, {_trim("Borough")} AS borough,
       {_trim("Zone")} AS zone, {_trim("service_zone")} AS service_zone
FROM zone_lookup WHERE LocationID IS NOT NULL
),
silver_zones AS (
SELECT location_id, borough, zone, service_zone FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id
         ORDER BY borough ASC NULLS FIRST, zone ASC NULLS FIRST, service_zone ASC NULLS FIRST) AS rn
  FROM trimmed_zones)
WHERE rn = 1
)"""

DIMS_CTE = f"""dim_locations AS (
SELECT {_key64("location_id")} AS location_key, location_id, borough, zone, service_zone FROM silver_zones
),
dim_payments AS (
SELECT DISTINCT {_key64("payment_type")} AS payment_key, payment_type FROM silver WHERE payment_type IS NOT NULL
),
observed_dates AS (
SELECT CAST(pickup_datetime AS DATE) AS full_date FROM silver WHERE pickup_datetime IS NOT NULL
UNION
SELECT CAST(dropoff_datetime AS DATE) FROM silver WHERE dropoff_datetime IS NOT NULL
)"""


def _calendar(d: str) -> str:
    return f"""{_date_key(d)} AS date_key, {d} AS full_date,
       CAST(year({d}) AS BIGINT) AS year, CAST(quarter({d}) AS BIGINT) AS quarter,
       CAST(month({d}) AS BIGINT) AS month, strftime({d}, '%B') AS month_name,
       CAST(strftime({d}, '%U') AS BIGINT) AS week_of_year, CAST(day({d}) AS BIGINT) AS day_of_month,
       CAST(dayofweek({d}) + 1 AS BIGINT) AS day_of_week, strftime({d}, '%A') AS day_name,
       dayofweek({d}) IN (0, 6) AS is_weekend"""


FACT_CTE = f"""fact AS (
SELECT s.trip_id AS trip_key,
       {_date_key("CAST(s.pickup_datetime AS DATE)")} AS pickup_date_key,
       {_date_key("CAST(s.dropoff_datetime AS DATE)")} AS dropoff_date_key,
       pl.location_key AS pickup_location_key,
       dl.location_key AS dropoff_location_key,
       p.payment_key AS payment_type_key,
       s.passenger_count, s.trip_distance, s.fare_amount, s.extra, s.mta_tax, s.tip_amount,
       s.tolls_amount, s.improvement_surcharge, s.congestion_surcharge, s.total_amount,
       date_diff('second', date_trunc('second', s.pickup_datetime), date_trunc('second', s.dropoff_datetime))
           AS trip_duration_seconds,
       s.ingestion_ts, s.ingestion_date,
       CAST(s.pickup_datetime AS DATE) AS pickup_date
FROM silver s
LEFT JOIN dim_locations pl ON s.pickup_location_id = pl.location_id
LEFT JOIN dim_locations dl ON s.dropoff_location_id = dl.location_id
LEFT JOIN dim_payments p ON s.payment_type = p.payment_type
)"""

_MEASURES = f"""sum(fare_amount) AS total_fare_amount, sum(tip_amount) AS total_tip_amount,
       sum(total_amount) AS total_amount, count(*) AS total_trips,
       {_mean2("trip_duration_seconds")} AS average_trip_duration,
       {_mean2("trip_distance")} AS average_trip_distance"""

DAILY_CTE = f"""daily AS (
SELECT date_key, full_date, location_key, location_role, {_MEASURES}
FROM (
  SELECT pickup_date_key AS date_key, pickup_date AS full_date, pickup_location_key AS location_key,
         'pickup' AS location_role, fare_amount, tip_amount, total_amount, trip_duration_seconds, trip_distance
  FROM fact WHERE pickup_date > DATE '2024-01-01'
  UNION ALL
  SELECT dropoff_date_key, pickup_date, dropoff_location_key, 'dropoff', fare_amount, tip_amount,
         total_amount, trip_duration_seconds, trip_distance
  FROM fact WHERE pickup_date > DATE '2024-01-01'
)
GROUP BY ALL
)"""

MONTHLY_CTE = f"""monthly AS (
SELECT date_key // 10000 AS year, (date_key // 100) % 100 AS month,
       make_date(CAST(date_key // 10000 AS INTEGER), CAST((date_key // 100) % 100 AS INTEGER), 1) AS month_start_date,
       location_key, location_role,
       sum(total_fare_amount) AS total_fare_amount, sum(total_tip_amount) AS total_tip_amount,
       sum(total_amount) AS total_amount, CAST(sum(total_trips) AS BIGINT) AS total_trips,
       {_weighted2("average_trip_duration", "total_trips")} AS average_trip_duration,
       {_weighted2("average_trip_distance", "total_trips")} AS average_trip_distance
FROM daily
GROUP BY ALL
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_STAR = (RAW_CTE, BRONZE_CTE, SILVER_CTE, ZONES_CTE, DIMS_CTE, FACT_CTE)

# ---------------------------------------------------------------------------
# Landed rows

UNIFIED_TRIP_ROWS = _with(RAW_CTE) + f"SELECT {_RAW_COLS}, arrival_hour FROM raw"

ARRIVAL_RANGE_ROWS = _with(RAW_CTE) + """SELECT source_file, arrival_hour, VendorID, lpep_pickup_datetime,
       lpep_dropoff_datetime, PULocationID, DOLocationID, payment_type, fare_amount, tip_amount,
       total_amount, cbd_congestion_fee
FROM raw
WHERE arrival_hour BETWEEN TIMESTAMPTZ '2025-06-01 00:00:00+00' AND TIMESTAMPTZ '2025-06-07 23:00:00+00'"""

HOURLY_PARQUET_FILES = r"""SELECT make_timestamptz(CAST(substr(object_path, 5, 4) AS BIGINT), CAST(substr(object_path, 10, 2) AS BIGINT),
         CAST(substr(object_path, 13, 2) AS BIGINT), CAST(substr(object_path, 16, 2) AS BIGINT), 0, 0, 'UTC')
         AS arrival_hour,
       object_path, size_bytes
FROM landing_objects
WHERE regexp_full_match(object_path, 'raw/[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[^/]+\.parquet')"""

VALID_INTERVAL_ROWS = _with(RAW_CTE) + """SELECT source_file, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       PULocationID, DOLocationID, payment_type, total_amount
FROM raw
WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
  AND lpep_pickup_datetime <= lpep_dropoff_datetime"""

FILLED_STORE_FLAGS = _with(RAW_CTE) + """SELECT store_and_fwd_flag,
       coalesce(nullif(store_and_fwd_flag, ''), 'Unknown') AS flag_filled FROM raw"""

DECODED_STORE_FLAGS = _with(RAW_CTE) + """SELECT store_and_fwd_flag,
       CASE lower(store_and_fwd_flag) WHEN 'y' THEN 'Yes' WHEN 'n' THEN 'No' ELSE 'Unknown' END AS flag_label
FROM raw"""

DECODED_RATE_CODES = _with(RAW_CTE) + """SELECT RatecodeID,
       CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
            WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride'
            ELSE 'Unknown' END AS rate_code
FROM raw"""

DECODED_PAYMENT_TYPES = _with(RAW_CTE) + """SELECT payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' ELSE 'Unknown' END AS payment_label
FROM raw"""

DECODED_TRIP_TYPES = _with(RAW_CTE) + """SELECT trip_type,
       CASE trip_type WHEN 1 THEN 'Street-hail' WHEN 2 THEN 'Dispatch' ELSE 'Unknown' END AS trip_type_label
FROM raw"""

CLEANED_PASSENGER_COUNTS = _with(RAW_CTE) + f"""SELECT passenger_count,
       CASE WHEN {_N} > 0 THEN {_N} END AS passenger_count_clean,
       CASE WHEN passenger_count IS NULL THEN 'missing' WHEN {_N} IS NULL THEN 'invalid'
            WHEN {_N} = 0 THEN 'zero_reported' WHEN {_N} BETWEEN 1 AND 6 THEN 'valid'
            ELSE 'out_of_range' END AS passenger_count_status
FROM raw"""

TRIMMED_ZONE_ROWS = f"""SELECT CAST(LocationID AS BIGINT) AS LocationID, {_trim("Borough")} AS Borough,
       {_trim("Zone")} AS Zone, {_trim("service_zone")} AS service_zone
FROM zone_lookup"""

TRIP_ID_HASHES = _with(RAW_CTE) + f"""SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       PULocationID, DOLocationID, {_TRIP_ID} AS trip_id
FROM raw WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL"""

SURROGATE_KEYS = f"""SELECT kind, natural_key, {_key64("natural_key")} AS surrogate_key FROM (
  SELECT DISTINCT 'location' AS kind, CAST(CAST(LocationID AS BIGINT) AS VARCHAR) AS natural_key
  FROM zone_lookup WHERE LocationID IS NOT NULL
  UNION ALL
  SELECT 'payment', unnest(['Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown'])
)"""

PICKUP_CALENDAR = _with(
    RAW_CTE,
    """d AS (SELECT DISTINCT CAST(lpep_pickup_datetime AS DATE) AS full_date FROM raw
          WHERE lpep_pickup_datetime IS NOT NULL)""",
) + f"SELECT {_calendar('full_date')} FROM d"

TRIP_DURATIONS = _with(RAW_CTE) + """SELECT lpep_pickup_datetime, lpep_dropoff_datetime,
       date_diff('second', date_trunc('second', lpep_pickup_datetime), date_trunc('second', lpep_dropoff_datetime))
           AS trip_duration_seconds
FROM raw WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL"""

RAW_NULL_PROFILE = _with(RAW_CTE) + """SELECT column_name, total_rows, non_null, total_rows - non_null AS nulls FROM (
  UNPIVOT (SELECT count(*) AS total_rows, """ + ", ".join(
    f"count({c}) AS {c}" for c in _RAW_COLS.split(", ")
) + """ FROM raw) ON """ + ", ".join(_RAW_COLS.split(", ")) + """ INTO NAME column_name VALUE non_null)"""

TIME_ORDER_ISSUES = _with(RAW_CTE) + """SELECT source_file, lpep_pickup_datetime, lpep_dropoff_datetime,
       CASE WHEN lpep_pickup_datetime IS NULL OR lpep_dropoff_datetime IS NULL THEN 'missing' ELSE 'reversed' END AS issue
FROM raw
WHERE lpep_pickup_datetime IS NULL OR lpep_dropoff_datetime IS NULL OR lpep_dropoff_datetime < lpep_pickup_datetime"""

LATENESS_BANDS = _with(RAW_CTE) + """SELECT lateness_band, count(*) AS rows FROM (
  SELECT CASE WHEN late < INTERVAL 0 SECOND THEN 'before_dropoff'
              WHEN late <= INTERVAL 2 HOUR THEN 'within_2h'
              WHEN late <= INTERVAL 24 HOUR THEN 'within_1d'
              WHEN late <= INTERVAL 168 HOUR THEN 'within_7d'
              ELSE 'later' END AS lateness_band
  FROM (SELECT timezone('UTC', arrival_hour) - lpep_dropoff_datetime AS late FROM raw
        WHERE lpep_dropoff_datetime IS NOT NULL))
GROUP BY ALL"""

IDENTICAL_DELIVERY_GROUPS = _with(RAW_CTE) + f"""SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       PULocationID, DOLocationID, total_amount, copies, files FROM (
  SELECT {_RAW_COLS}, count(*) AS copies, count(DISTINCT source_file) AS files
  FROM raw GROUP BY {_RAW_COLS})
WHERE copies > 1"""

FILE_INGEST_AUDIT = _with(RAW_CTE) + """SELECT source_file, min(arrival_hour) AS arrival_hour, count(*) AS rows_read,
       count(*) FILTER (WHERE lpep_pickup_datetime IS NULL OR lpep_dropoff_datetime IS NULL) AS rows_missing_time,
       count(*) FILTER (WHERE lpep_dropoff_datetime < lpep_pickup_datetime) AS rows_reversed,
       count(*) FILTER (WHERE lpep_pickup_datetime <= lpep_dropoff_datetime) AS rows_kept
FROM raw GROUP BY source_file"""

UNTRIMMED_ZONE_VALUES = """SELECT CAST(LocationID AS BIGINT) AS LocationID, column_name, value FROM (
  UNPIVOT (SELECT LocationID, Borough, Zone, service_zone FROM zone_lookup)
  ON Borough, Zone, service_zone INTO NAME column_name VALUE value)
WHERE value IS NOT NULL AND """ + _trim("value") + " <> value"

REJECTED_TRIP_ROWS = _with(RAW_CTE) + f"""SELECT source_file, arrival_hour, VendorID, lpep_pickup_datetime,
       lpep_dropoff_datetime, PULocationID, DOLocationID, payment_type, total_amount,
       CASE WHEN lpep_pickup_datetime IS NULL OR lpep_dropoff_datetime IS NULL THEN 'missing_time'
            WHEN lpep_dropoff_datetime < lpep_pickup_datetime THEN 'reversed_time'
            ELSE 'paid_negative_or_unknown_total' END AS reason
FROM raw
WHERE lpep_pickup_datetime IS NULL OR lpep_dropoff_datetime IS NULL
   OR lpep_dropoff_datetime < lpep_pickup_datetime OR NOT {_PAID_OK}"""

# ---------------------------------------------------------------------------
# Bronze

BRONZE_TRIP_ROWS = _with(RAW_CTE, BRONZE_CTE) + f"SELECT trip_id, {_RAW_COLS}, ingestion_ts FROM bronze"

BRONZE_CODE_VALUES = _with(RAW_CTE, BRONZE_CTE) + """SELECT 'store_and_fwd_flag' AS column_name,
       store_and_fwd_flag AS text_value, CAST(NULL AS DOUBLE) AS numeric_value, count(*) AS rows
FROM bronze GROUP BY store_and_fwd_flag
UNION ALL
SELECT 'RatecodeID', NULL, RatecodeID, count(*) FROM bronze GROUP BY RatecodeID
UNION ALL
SELECT 'passenger_count', NULL, passenger_count, count(*) FROM bronze GROUP BY passenger_count"""

BRONZE_MISSING_ZONE_IDS = _with(RAW_CTE, BRONZE_CTE) + """SELECT trip_id, PULocationID, DOLocationID, ingestion_ts
FROM bronze WHERE PULocationID IS NULL OR DOLocationID IS NULL"""

DUPLICATE_KEYS = _with(RAW_CTE, BRONZE_CTE) + """SELECT 'bronze_trips' AS table_name, trip_id AS key_value, count(*) AS cnt
FROM bronze GROUP BY trip_id HAVING count(*) > 1
UNION ALL
SELECT 'zone_lookup', CAST(CAST(LocationID AS BIGINT) AS VARCHAR), count(*)
FROM zone_lookup GROUP BY LocationID HAVING count(*) > 1"""

PAID_TOTAL_KEPT_ROWS = _with(RAW_CTE, BRONZE_CTE) + f"""SELECT trip_id, payment_type, total_amount, ingestion_ts
FROM bronze WHERE {_PAID_OK}"""

NEGATIVES_NULLED = _with(RAW_CTE, BRONZE_CTE) + """SELECT trip_id, ingestion_ts,
       CASE WHEN trip_distance < 0 THEN NULL ELSE trip_distance END AS trip_distance,
       CASE WHEN congestion_surcharge < 0 THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
       CASE WHEN cbd_congestion_fee < 0 THEN NULL ELSE cbd_congestion_fee END AS cbd_congestion_fee,
       CASE WHEN total_amount < 0 THEN NULL ELSE total_amount END AS total_amount,
       fare_amount, tip_amount
FROM bronze"""

STANDARDIZED_TRIPS = _with(RAW_CTE, BRONZE_CTE) + """SELECT trip_id, VendorID AS vendor_id,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, ingestion_ts,
       CAST(timezone('UTC', ingestion_ts) AS DATE) AS ingestion_date
FROM bronze"""

LATEST_VALID_VERSIONS = _with(RAW_CTE, BRONZE_CTE) + f"""SELECT trip_id, ingestion_ts, payment_type, tip_amount, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingestion_ts DESC, total_amount DESC NULLS LAST,
         payment_type ASC NULLS FIRST, tip_amount ASC NULLS FIRST) AS rn
  FROM bronze WHERE {_PAID_OK})
WHERE rn = 1"""

CORRECTED_TRIPS = _with(RAW_CTE, BRONZE_CTE) + f"""SELECT trip_id, count(*) AS deliveries,
       min(ingestion_ts) AS first_ingestion_ts, max(ingestion_ts) AS last_ingestion_ts,
       list(total_amount ORDER BY ingestion_ts, total_amount ASC NULLS LAST)[1] AS first_total_amount,
       list(total_amount ORDER BY ingestion_ts DESC, total_amount DESC NULLS LAST)[1] AS final_total_amount
FROM bronze WHERE {_PAID_OK}
GROUP BY trip_id HAVING min(ingestion_ts) < max(ingestion_ts)"""

# ---------------------------------------------------------------------------
# Silver and gold

SILVER_TRIPS = _with(RAW_CTE, BRONZE_CTE, SILVER_CTE) + "SELECT * FROM silver"

SILVER_TRIP_DATES = _with(RAW_CTE, BRONZE_CTE, SILVER_CTE, ZONES_CTE, DIMS_CTE) + "SELECT full_date FROM observed_dates"

SILVER_ZONES = _with(ZONES_CTE) + "SELECT * FROM silver_zones"

DATE_DIMENSION = _with(RAW_CTE, BRONZE_CTE, SILVER_CTE, ZONES_CTE, DIMS_CTE) + f"SELECT {_calendar('full_date')} FROM observed_dates"

LOCATION_DIMENSION = _with(RAW_CTE, BRONZE_CTE, SILVER_CTE, ZONES_CTE, DIMS_CTE) + "SELECT * FROM dim_locations"

PAYMENT_DIMENSION = _with(RAW_CTE, BRONZE_CTE, SILVER_CTE, ZONES_CTE, DIMS_CTE) + "SELECT * FROM dim_payments"

FACT_TRIPS = _with(*_STAR) + "SELECT * EXCLUDE (pickup_date) FROM fact"

ZONE_DAILY_METRICS = _with(*_STAR, DAILY_CTE) + "SELECT * FROM daily"

ZONE_MONTHLY_METRICS = _with(*_STAR, DAILY_CTE, MONTHLY_CTE) + "SELECT * FROM monthly"

ZONE_DAILY_PICKUPS = _with(*_STAR) + f"""SELECT pickup_date_key AS date_key, pickup_date AS full_date,
       pickup_location_key AS location_key, {_MEASURES}
FROM fact GROUP BY ALL"""

ZONE_DAILY_DROPOFFS = _with(*_STAR) + f"""SELECT dropoff_date_key AS date_key, pickup_date AS full_date,
       dropoff_location_key AS location_key, {_MEASURES}
FROM fact GROUP BY ALL"""

MISSING_FOREIGN_KEYS = _with(*_STAR) + """SELECT
  count(*) FILTER (WHERE pickup_date_key IS NULL OR dropoff_date_key IS NULL OR pickup_location_key IS NULL
                   OR dropoff_location_key IS NULL OR payment_type_key IS NULL) AS missing_any,
  count(*) FILTER (WHERE pickup_date_key IS NULL) AS missing_pickup_date_key,
  count(*) FILTER (WHERE dropoff_date_key IS NULL) AS missing_dropoff_date_key,
  count(*) FILTER (WHERE pickup_location_key IS NULL) AS missing_pickup_location_key,
  count(*) FILTER (WHERE dropoff_location_key IS NULL) AS missing_dropoff_location_key,
  count(*) FILTER (WHERE payment_type_key IS NULL) AS missing_payment_type_key
FROM fact"""

ORPHAN_ZONE_IDS = _with(RAW_CTE, BRONZE_CTE, SILVER_CTE, ZONES_CTE) + """SELECT location_id, location_role, count(*) AS trips FROM (
  SELECT pickup_location_id AS location_id, 'pickup' AS location_role FROM silver
  UNION ALL
  SELECT dropoff_location_id, 'dropoff' FROM silver)
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM silver_zones)
GROUP BY ALL"""

MONTHLY_RECONCILIATION_DIFFERENCES = _with(*_STAR, DAILY_CTE, MONTHLY_CTE) + """, per_fact AS (
  SELECT date_key // 10000 AS year, (date_key // 100) % 100 AS month, location_key, location_role,
         count(*) AS fact_trips, sum(total_amount) AS fact_total_amount
  FROM (SELECT pickup_date_key AS date_key, pickup_location_key AS location_key, 'pickup' AS location_role, total_amount
        FROM fact WHERE pickup_date > DATE '2024-01-01'
        UNION ALL
        SELECT dropoff_date_key, dropoff_location_key, 'dropoff', total_amount
        FROM fact WHERE pickup_date > DATE '2024-01-01')
  GROUP BY ALL)
SELECT coalesce(f.year, m.year) AS year, coalesce(f.month, m.month) AS month,
       coalesce(f.location_key, m.location_key) AS location_key,
       coalesce(f.location_role, m.location_role) AS location_role,
       f.fact_trips, m.total_trips AS table_trips, f.fact_total_amount, m.total_amount AS table_total_amount
FROM per_fact f FULL JOIN monthly m
  ON f.year IS NOT DISTINCT FROM m.year AND f.month IS NOT DISTINCT FROM m.month
 AND f.location_key IS NOT DISTINCT FROM m.location_key AND f.location_role IS NOT DISTINCT FROM m.location_role
WHERE f.fact_trips IS DISTINCT FROM m.total_trips
   OR (f.fact_total_amount IS NULL) <> (m.total_amount IS NULL)
   OR abs(f.fact_total_amount - m.total_amount) > greatest(abs(f.fact_total_amount), abs(m.total_amount)) * 1e-9"""

RANGE_VIOLATIONS = _with(*_STAR) + """SELECT 'bronze_passenger_nonpositive' AS rule_name,
       (SELECT count(*) FROM bronze WHERE passenger_count <= 0) AS violations
UNION ALL SELECT 'silver_passenger_negative', (SELECT count(*) FROM silver WHERE passenger_count < 0)
UNION ALL SELECT 'silver_total_negative', (SELECT count(*) FROM silver WHERE total_amount < 0)
UNION ALL SELECT 'silver_distance_nonpositive', (SELECT count(*) FROM silver WHERE trip_distance <= 0)
UNION ALL SELECT 'silver_fare_nonpositive', (SELECT count(*) FROM silver WHERE fare_amount <= 0)
UNION ALL SELECT 'fact_duration_negative', (SELECT count(*) FROM fact WHERE trip_duration_seconds < 0)"""

BRONZE_CHECK_COUNTS = _with(RAW_CTE, BRONZE_CTE) + f"""SELECT 'vendor_null' AS check_name,
       (SELECT count(*) FROM bronze WHERE VendorID IS NULL) AS violations
UNION ALL SELECT 'time_missing_or_reversed', (SELECT count(*) FROM bronze WHERE lpep_pickup_datetime IS NULL
       OR lpep_dropoff_datetime IS NULL OR lpep_dropoff_datetime < lpep_pickup_datetime)
UNION ALL SELECT 'location_null', (SELECT count(*) FROM bronze WHERE PULocationID IS NULL OR DOLocationID IS NULL)
UNION ALL SELECT 'passenger_nonpositive', (SELECT count(*) FROM bronze WHERE passenger_count <= 0)
UNION ALL SELECT 'zone_id_null', (SELECT count(*) FROM zone_lookup WHERE LocationID IS NULL)
UNION ALL SELECT 'borough_untrimmed', (SELECT count(*) FROM zone_lookup WHERE Borough IS NOT NULL AND {_trim("Borough")} <> Borough)
UNION ALL SELECT 'zone_untrimmed', (SELECT count(*) FROM zone_lookup WHERE Zone IS NOT NULL AND {_trim("Zone")} <> Zone)
UNION ALL SELECT 'service_zone_untrimmed', (SELECT count(*) FROM zone_lookup
       WHERE service_zone IS NOT NULL AND {_trim("service_zone")} <> service_zone)"""

SILVER_CHECK_COUNTS = _with(RAW_CTE, BRONZE_CTE, SILVER_CTE, ZONES_CTE) + """SELECT 'trip_id_null' AS check_name,
       (SELECT count(*) FROM silver WHERE trip_id IS NULL) AS violations
UNION ALL SELECT 'pickup_null', (SELECT count(*) FROM silver WHERE pickup_datetime IS NULL)
UNION ALL SELECT 'dropoff_before_pickup', (SELECT count(*) FROM silver WHERE dropoff_datetime < pickup_datetime)
UNION ALL SELECT 'passenger_negative', (SELECT count(*) FROM silver WHERE passenger_count < 0)
UNION ALL SELECT 'total_negative', (SELECT count(*) FROM silver WHERE total_amount < 0)
UNION ALL SELECT 'duplicate_trip_ids', (SELECT count(*) FROM (SELECT trip_id FROM silver GROUP BY trip_id HAVING count(*) > 1))
UNION ALL SELECT 'duplicate_zone_ids', (SELECT count(*) FROM (SELECT location_id FROM silver_zones GROUP BY location_id HAVING count(*) > 1))
UNION ALL SELECT 'payment_label_unlisted', (SELECT count(DISTINCT payment_type) FROM silver
       WHERE payment_type NOT IN ('Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown'))
UNION ALL SELECT 'borough_null', (SELECT count(*) FROM silver_zones WHERE borough IS NULL)"""

GOLD_CHECK_COUNTS = _with(*_STAR) + """SELECT 'duplicate_date_keys' AS check_name,
       (SELECT count(*) FROM (SELECT full_date FROM observed_dates GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'duplicate_location_keys', (SELECT count(*) FROM (SELECT location_key FROM dim_locations GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'duplicate_trip_keys', (SELECT count(*) FROM (SELECT trip_key FROM fact GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fact_missing_foreign_key', (SELECT count(*) FROM fact WHERE pickup_date_key IS NULL
       OR dropoff_date_key IS NULL OR pickup_location_key IS NULL OR dropoff_location_key IS NULL OR payment_type_key IS NULL)
UNION ALL SELECT 'negative_duration', (SELECT count(*) FROM fact WHERE trip_duration_seconds < 0)"""

UNACCEPTED_VALUES = _with(RAW_CTE, BRONZE_CTE, SILVER_CTE) + """SELECT DISTINCT 'payment_type' AS column_name, payment_type AS value
FROM silver WHERE payment_type NOT IN ('Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown')
UNION
SELECT DISTINCT 'store_and_fwd_flag', store_and_fwd_flag FROM bronze
WHERE store_and_fwd_flag NOT IN ('Y', 'N', 'Unknown')"""

# ---------------------------------------------------------------------------
# Reports

TRIP_VALUE_PERIODS = _with(RAW_CTE, BRONZE_CTE) + f"""SELECT trip_id,
       row_number() OVER t AS version_no, ingestion_ts AS valid_from, lead(ingestion_ts) OVER t AS valid_to,
       payment_type, tip_amount, total_amount
FROM (
  SELECT *, row_number() OVER o = 1 OR payment_type IS DISTINCT FROM lag(payment_type) OVER o
         OR tip_amount IS DISTINCT FROM lag(tip_amount) OVER o
         OR total_amount IS DISTINCT FROM lag(total_amount) OVER o AS opens
  FROM (
    SELECT trip_id, ingestion_ts, payment_type, tip_amount, total_amount,
           row_number() OVER (PARTITION BY trip_id, ingestion_ts ORDER BY total_amount DESC NULLS LAST,
                              payment_type ASC NULLS FIRST, tip_amount ASC NULLS FIRST) AS rn
    FROM bronze WHERE {_PAID_OK})
  WHERE rn = 1
  WINDOW o AS (PARTITION BY trip_id ORDER BY ingestion_ts))
WHERE opens
WINDOW t AS (PARTITION BY trip_id ORDER BY ingestion_ts)"""

HOURLY_LOAD_COUNTS = _with(RAW_CTE, BRONZE_CTE) + f""", kept AS (SELECT trip_id, ingestion_ts AS hour FROM bronze WHERE {_PAID_OK}),
births AS (SELECT trip_id, min(hour) AS born FROM kept GROUP BY 1),
trips AS (
SELECT hour, count(*) AS rows_kept,
       count(DISTINCT CASE WHEN hour = born THEN trip_id END) AS inserted,
       count(DISTINCT CASE WHEN hour > born THEN trip_id END) AS updated
FROM kept JOIN births USING (trip_id) GROUP BY 1)
SELECT arrival_hour, count(*) AS rows_landed, coalesce(any_value(rows_kept), 0) AS rows_kept,
       count(*) - coalesce(any_value(rows_kept), 0) AS rows_rejected,
       coalesce(any_value(inserted), 0) AS silver_inserted, coalesce(any_value(updated), 0) AS silver_updated,
       coalesce(any_value(inserted), 0) AS fact_inserted, coalesce(any_value(updated), 0) AS fact_updated
FROM raw LEFT JOIN trips ON arrival_hour = hour GROUP BY arrival_hour"""

UNREAD_AND_UNLISTED_FILES = """WITH loaded AS (
SELECT source_file FROM trip_records UNION SELECT source_file FROM trip_records_legacy)
SELECT source_file AS object_path, 'not_listed' AS problem, CAST(NULL AS BIGINT) AS size_bytes
FROM loaded WHERE source_file NOT IN (SELECT object_path FROM landing_objects)
UNION ALL
SELECT object_path,
       CASE WHEN right(object_path, 8) <> '.parquet' THEN 'wrong_suffix'
            WHEN NOT regexp_matches(object_path, '^raw/[0-9]{4}/[0-9]{2}/[0-9]{2}/([01][0-9]|2[0-3])/[^/]+$')
                 OR TRY_CAST(replace(substr(object_path, 5, 10), '/', '-') AS DATE) IS NULL THEN 'wrong_folder'
            WHEN size_bytes = 0 THEN 'empty' ELSE 'no_rows' END,
       size_bytes
FROM landing_objects
WHERE regexp_matches(lower(object_path), '[.]parquet([.]tmp)?$') AND object_path NOT IN (SELECT source_file FROM loaded)"""

CONFLICTING_ZONE_ROWS = _with(ZONES_CTE) + f"""SELECT location_id, borough, zone, service_zone, count(*) AS source_rows,
       EXISTS (SELECT 1 FROM silver_zones s WHERE s.location_id = a.location_id
               AND s.borough IS NOT DISTINCT FROM a.borough AND s.zone IS NOT DISTINCT FROM a.zone
               AND s.service_zone IS NOT DISTINCT FROM a.service_zone) AS kept
FROM (SELECT CAST(LocationID AS BIGINT) AS location_id, {_trim("Borough")} AS borough,
             {_trim("Zone")} AS zone, {_trim("service_zone")} AS service_zone FROM zone_lookup) a
WHERE location_id IN (SELECT location_id FROM trimmed_zones GROUP BY 1 HAVING count(*) > 1)
GROUP BY location_id, borough, zone, service_zone"""

ZONE_PAIRS = _with(*_STAR) + """, pairs AS (
SELECT p.location_id AS pickup_location_id, d.location_id AS dropoff_location_id,
       p.zone AS pickup_zone, d.zone AS dropoff_zone, count(*) AS trips,
       CAST(median(trip_duration_seconds) AS DOUBLE) AS median_duration_seconds
FROM fact JOIN dim_locations p ON p.location_key = pickup_location_key
JOIN dim_locations d ON d.location_key = dropoff_location_key
GROUP BY ALL)
SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_location_id) AS pickup_share,
       row_number() OVER (PARTITION BY pickup_location_id ORDER BY trips DESC, dropoff_location_id) AS destination_rank
FROM pairs"""

BOROUGH_REVENUE = _with(*_STAR) + """SELECT CAST(year(pickup_date) AS BIGINT) AS year,
       CAST(month(pickup_date) AS BIGINT) AS month, dayofweek(pickup_date) IN (0, 6) AS is_weekend,
       borough, payment_type, count(*) AS total_trips, sum(fare_amount) AS total_fare_amount,
       sum(tip_amount) AS total_tip_amount, sum(total_amount) AS total_amount
FROM fact LEFT JOIN dim_locations ON location_key = pickup_location_key
LEFT JOIN dim_payments ON payment_key = payment_type_key
GROUP BY ALL"""

# Jobs and the statements stating what they return.
HOURLY_ZONE_DEMAND = _with(RAW_CTE, BRONZE_CTE, SILVER_CTE, """starts AS (
SELECT pickup_location_id, CAST(pickup_datetime AS DATE) AS d, hour(pickup_datetime) AS h, count(*) AS n
FROM silver WHERE year(pickup_datetime) = 2025 AND pickup_location_id IS NOT NULL GROUP BY ALL
)""", """every_hour AS (
SELECT z.pickup_location_id, CAST(t AS DATE) AS d, hour(t) AS h
FROM (SELECT DISTINCT pickup_location_id FROM starts) z,
     generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-31 23:00', INTERVAL 1 HOUR) g(t)
)""") + """SELECT pickup_location_id, CAST(dayofweek(d) + 1 AS BIGINT) AS day_of_week,
       CAST(h AS BIGINT) AS hour_of_day, CAST(sum(coalesce(n, 0)) AS BIGINT) AS trips,
       avg(coalesce(n, 0)) AS mean_trips, CAST(median(coalesce(n, 0)) AS DOUBLE) AS median_trips,
       max(coalesce(n, 0)) AS peak_trips, (min({'less': -n, 'd': d}) FILTER (n IS NOT NULL)).d AS peak_date
FROM every_hour LEFT JOIN starts USING (pickup_location_id, d, h) GROUP BY ALL"""

MONTHS_AS_KNOWN = _with(RAW_CTE, BRONZE_CTE, """known_months AS (
SELECT DISTINCT CAST(date_trunc('month', arrival_hour AT TIME ZONE 'UTC') AS DATE) AS known_month FROM raw
)""", f"""as_known AS (
SELECT known_month, CAST(date_trunc('month', lpep_pickup_datetime) AS DATE) AS trip_month, total_amount
FROM bronze JOIN known_months ON ingestion_ts AT TIME ZONE 'UTC' < known_month + INTERVAL 1 MONTH
WHERE {_PAID_OK}
QUALIFY row_number() OVER (
    PARTITION BY known_month, trip_id ORDER BY ingestion_ts DESC, total_amount DESC NULLS LAST) = 1
)""") + """SELECT trip_month, known_month, count(*) AS trips,
       sum(total_amount) FILTER (total_amount >= 0) AS total_amount,
       count(*) / last_value(count(*)) OVER (PARTITION BY trip_month ORDER BY known_month
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS trips_share
FROM as_known GROUP BY trip_month, known_month"""


REFERENCE_SQL: dict[str, str] = {
    "raw_trip_unified_scan": UNIFIED_TRIP_ROWS,
    "arrival_range_scan": ARRIVAL_RANGE_ROWS,
    "hourly_file_manifest": HOURLY_PARQUET_FILES,
    "valid_interval_trips": VALID_INTERVAL_ROWS,
    "store_flag_fill": FILLED_STORE_FLAGS,
    "store_flag_decode": DECODED_STORE_FLAGS,
    "rate_code_decode": DECODED_RATE_CODES,
    "payment_type_decode": DECODED_PAYMENT_TYPES,
    "trip_type_decode": DECODED_TRIP_TYPES,
    "passenger_count_cleaning": CLEANED_PASSENGER_COUNTS,
    "zone_text_trim": TRIMMED_ZONE_ROWS,
    "trip_id_hash": TRIP_ID_HASHES,
    "dimension_surrogate_key": SURROGATE_KEYS,
    "calendar_attributes": PICKUP_CALENDAR,
    "trip_duration_seconds": TRIP_DURATIONS,
    "null_profile": RAW_NULL_PROFILE,
    "time_order_check": TIME_ORDER_ISSUES,
    "late_trip_arrivals": LATENESS_BANDS,
    "raw_duplicate_deliveries": IDENTICAL_DELIVERY_GROUPS,
    "ingest_file_audit": FILE_INGEST_AUDIT,
    "untrimmed_zone_text": UNTRIMMED_ZONE_VALUES,
    "rejected_trip_rows": REJECTED_TRIP_ROWS,
    "bronze_trip_ingest": BRONZE_TRIP_ROWS,
    "code_value_inventory": BRONZE_CODE_VALUES,
    "required_nulls": BRONZE_MISSING_ZONE_IDS,
    "duplicate_key_report": DUPLICATE_KEYS,
    "paid_negative_filter": PAID_TOTAL_KEPT_ROWS,
    "negative_amounts_to_null": NEGATIVES_NULLED,
    "trip_column_standardize": STANDARDIZED_TRIPS,
    "latest_trip_version": LATEST_VALID_VERSIONS,
    "trip_correction_changes": CORRECTED_TRIPS,
    "silver_trip_merge": SILVER_TRIPS,
    "observed_trip_dates": SILVER_TRIP_DATES,
    "silver_zone_load": SILVER_ZONES,
    "dim_dates_load": DATE_DIMENSION,
    "dim_locations_load": LOCATION_DIMENSION,
    "dim_payments_load": PAYMENT_DIMENSION,
    "fact_trips_load": FACT_TRIPS,
    "zone_daily_metrics_load": ZONE_DAILY_METRICS,
    "zone_monthly_metrics_load": ZONE_MONTHLY_METRICS,
    "zone_daily_pickup_metrics": ZONE_DAILY_PICKUPS,
    "zone_daily_dropoff_metrics": ZONE_DAILY_DROPOFFS,
    "missing_foreign_key_count": MISSING_FOREIGN_KEYS,
    "orphan_zone_ids": ORPHAN_ZONE_IDS,
    "aggregate_reconciliation": MONTHLY_RECONCILIATION_DIFFERENCES,
    "range_violation_counts": RANGE_VIOLATIONS,
    "bronze_quality_checks": BRONZE_CHECK_COUNTS,
    "silver_quality_checks": SILVER_CHECK_COUNTS,
    "gold_quality_checks": GOLD_CHECK_COUNTS,
    "unaccepted_values": UNACCEPTED_VALUES,
    "trip_version_history": TRIP_VALUE_PERIODS,
    "hourly_load_report": HOURLY_LOAD_COUNTS,
    "landing_load_gaps": UNREAD_AND_UNLISTED_FILES,
    "zone_lookup_conflicts": CONFLICTING_ZONE_ROWS,
    "zone_pair_flows": ZONE_PAIRS,
    "borough_payment_revenue": BOROUGH_REVENUE,
    "zone_hour_demand": HOURLY_ZONE_DEMAND,
    "monthly_figure_development": MONTHS_AS_KNOWN,
}
