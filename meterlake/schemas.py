"""Column lists, table schemas and code tables of the taxi-trip warehouse.

Everything that defines a value lives here as data, so that the operators
stay generic and take these tables as parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# The 21 trip columns of a landed trip file, in file order.
RAW_TRIP_COLUMNS = [
    "VendorID",
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "store_and_fwd_flag",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "trip_type",
    "congestion_surcharge",
    "cbd_congestion_fee",
]

# Landed files carry the arrival hour in their folder, raw/YYYY/MM/DD/HH/NAME.
SOURCE_FILE = "source_file"
ARRIVAL_HOUR = "arrival_hour"

# Whole-number identifiers: truncated to bigint on the way in.
ID_COLUMNS = ["VendorID", "PULocationID", "DOLocationID"]
TIME_COLUMNS = ["lpep_pickup_datetime", "lpep_dropoff_datetime"]
TEXT_COLUMNS = ["store_and_fwd_flag"]
# Codes, counts, distance and money: all doubles in bronze.
DOUBLE_COLUMNS = [
    c for c in RAW_TRIP_COLUMNS if c not in ID_COLUMNS + TIME_COLUMNS + TEXT_COLUMNS
]

# One set of types for both file layouts (the older layout stores codes as
# bigint and lacks cbd_congestion_fee; the current one stores ids as int).
UNIFIED_TRIP_TYPES: dict[str, T.DataType] = {
    **{c: T.LongType() for c in ID_COLUMNS},
    **{c: T.TimestampNTZType() for c in TIME_COLUMNS},
    **{c: T.StringType() for c in TEXT_COLUMNS},
    **{c: T.DoubleType() for c in DOUBLE_COLUMNS},
}

# Type names of the bronze trip table, per raw column.
BRONZE_TYPE_NAMES: dict[str, str] = {
    **{c: "bigint" for c in ID_COLUMNS},
    **{c: "timestamp" for c in TIME_COLUMNS},
    **{c: "string" for c in TEXT_COLUMNS},
    **{c: "double" for c in DOUBLE_COLUMNS},
}

BRONZE_TRIPS_DDL = (
    "trip_id STRING, VendorID BIGINT, lpep_pickup_datetime TIMESTAMP, "
    "lpep_dropoff_datetime TIMESTAMP, store_and_fwd_flag STRING, RatecodeID DOUBLE, "
    "PULocationID BIGINT, DOLocationID BIGINT, passenger_count DOUBLE, "
    "trip_distance DOUBLE, fare_amount DOUBLE, extra DOUBLE, mta_tax DOUBLE, "
    "tip_amount DOUBLE, tolls_amount DOUBLE, ehail_fee DOUBLE, "
    "improvement_surcharge DOUBLE, total_amount DOUBLE, payment_type DOUBLE, "
    "trip_type DOUBLE, congestion_surcharge DOUBLE, cbd_congestion_fee DOUBLE, "
    "ingestion_ts TIMESTAMP"
)

BRONZE_ZONES_DDL = (
    "LocationID BIGINT, Borough STRING, Zone STRING, service_zone STRING, "
    "ingestion_ts TIMESTAMP"
)

SILVER_TRIPS_DDL = (
    "trip_id STRING, vendor_id BIGINT, pickup_datetime TIMESTAMP_NTZ, "
    "dropoff_datetime TIMESTAMP_NTZ, store_and_fwd_flag STRING, rate_code STRING, "
    "pickup_location_id BIGINT, dropoff_location_id BIGINT, passenger_count BIGINT, "
    "passenger_count_status STRING, trip_distance DOUBLE, fare_amount DOUBLE, "
    "extra DOUBLE, mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, "
    "improvement_surcharge DOUBLE, congestion_surcharge DOUBLE, "
    "cbd_congestion_fee DOUBLE, total_amount DOUBLE, payment_type STRING, "
    "trip_type STRING, ingestion_ts TIMESTAMP, ingestion_date DATE"
)

SILVER_ZONES_DDL = "location_id BIGINT, borough STRING, zone STRING, service_zone STRING"

DIM_LOCATIONS_DDL = (
    "location_key STRING, location_id BIGINT, borough STRING, zone STRING, "
    "service_zone STRING"
)

DIM_PAYMENTS_DDL = "payment_key STRING, payment_type STRING"

DIM_DATES_DDL = (
    "date_key BIGINT, full_date DATE, year BIGINT, quarter BIGINT, month BIGINT, "
    "month_name STRING, week_of_year BIGINT, day_of_month BIGINT, day_of_week BIGINT, "
    "day_name STRING, is_weekend BOOLEAN"
)

FACT_TRIPS_DDL = (
    "trip_key STRING, pickup_date_key BIGINT, dropoff_date_key BIGINT, "
    "pickup_location_key STRING, dropoff_location_key STRING, payment_type_key STRING, "
    "passenger_count BIGINT, trip_distance DOUBLE, fare_amount DOUBLE, extra DOUBLE, "
    "mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, "
    "improvement_surcharge DOUBLE, congestion_surcharge DOUBLE, total_amount DOUBLE, "
    "trip_duration_seconds BIGINT, ingestion_ts TIMESTAMP, ingestion_date DATE"
)

DAILY_METRICS_DDL = (
    "date_key BIGINT, full_date DATE, location_key STRING, location_role STRING, "
    "total_fare_amount DOUBLE, total_tip_amount DOUBLE, total_amount DOUBLE, "
    "total_trips BIGINT, average_trip_duration DOUBLE, average_trip_distance DOUBLE"
)

MONTHLY_METRICS_DDL = (
    "year BIGINT, month BIGINT, month_start_date DATE, location_key STRING, "
    "location_role STRING, total_fare_amount DOUBLE, total_tip_amount DOUBLE, "
    "total_amount DOUBLE, total_trips BIGINT, average_trip_duration DOUBLE, "
    "average_trip_distance DOUBLE"
)

# Documented code labels. Codes are compared as doubles, so 1.5 matches none.
STORE_FLAG_LABELS = {"y": "Yes", "n": "No"}
RATE_CODE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
PAYMENT_TYPE_LABELS = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute"}
TRIP_TYPE_LABELS = {1: "Street-hail", 2: "Dispatch"}
UNKNOWN = "Unknown"

# Values the quality checks accept.
ACCEPTED_PAYMENT_LABELS = ["Credit card", "Cash", "No charge", "Dispute", "Unknown"]
ACCEPTED_STORE_FLAGS = ["Y", "N", "Unknown"]

# Payment codes whose trips must not carry a negative or unknown total.
PAID_PAYMENT_CODES = [1, 2]

# Columns nulled when negative on the way into silver.
NON_NEGATIVE_COLUMNS = [
    "trip_distance",
    "congestion_surcharge",
    "cbd_congestion_fee",
    "total_amount",
]

# Stamp used as the high-water mark of an empty table.
EPOCH_STAMP = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
# Daily metrics count only pickups strictly after this date.
DAILY_METRICS_FLOOR = dt.date(2024, 1, 1)
# Layer namespaces and their tables.
LAYER_TABLES: dict[str, dict[str, str]] = {
    "bronze": {
        "green_tripdata": BRONZE_TRIPS_DDL,
        "taxi_zone_lookup": BRONZE_ZONES_DDL,
    },
    "silver": {
        "green_tripdata": SILVER_TRIPS_DDL,
        "taxi_zone_lookup": SILVER_ZONES_DDL,
    },
    "gold": {
        "dim_locations": DIM_LOCATIONS_DDL,
        "dim_payments": DIM_PAYMENTS_DDL,
        "dim_dates": DIM_DATES_DDL,
        "fact_trips": FACT_TRIPS_DDL,
        "fact_zone_daily_metrics": DAILY_METRICS_DDL,
        "fact_zone_monthly_metrics": MONTHLY_METRICS_DDL,
    },
}


_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "TIMESTAMP": T.TimestampType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "DATE": T.DateType(),
    "BOOLEAN": T.BooleanType(),
    "DECIMAL(34,6)": T.DecimalType(34, 6),
}


def schema_of(columns: str) -> T.StructType:
    """StructType of a 'name TYPE, name TYPE' column list as written above."""
    fields = []
    for item in columns.split(", "):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


def columns_of(ddl: str) -> list[str]:
    return [f.name for f in schema_of(ddl).fields]
