"""Jobs that load the stored warehouse and read back what they wrote.

Each job creates a fresh warehouse in a new folder under the session's
checkpoint folder, loads the landed rows into it through the stored,
incremental loads of ``meterlake.plans.warehouse`` and returns the table it
is about, read back from storage.

Loading every landed row as one batch, each row stamped with its own arrival
hour and written to its hour's bronze partition, gives the same tables as
loading the hours one by one in order: every load keeps the latest version
per key and recomputes what a batch touches.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake import schemas as S
from meterlake.operators.audit import content_digest
from meterlake.plans import inputs
from meterlake.plans.table_checks import check_warehouse
from meterlake.plans.warehouse import HourlyLoader
from meterlake.session import run_dir
from meterlake.sources import landing
from meterlake.sources.tables import EXTRA_TABLES, Warehouse

UTC = dt.timezone.utc
# Load instant stamped on the bronze zone rows by the jobs below.
ZONES_LOADED_AT = dt.datetime(2026, 1, 1, tzinfo=UTC)


def new_warehouse(spark: SparkSession) -> Warehouse:
    wh = Warehouse(spark, run_dir(spark, "warehouse"))
    wh.create_layer_tables()
    return wh


def load_all(spark: SparkSession, data_dir: str, through: str = "monthly") -> Warehouse:
    """A new warehouse holding every landed row, loaded up to ``through``."""
    wh = new_warehouse(spark)
    loader = HourlyLoader(wh)
    loader.refresh(
        inputs.landed(spark, data_dir),
        zones=inputs.zones(spark, data_dir),
        zones_at=ZONES_LOADED_AT,
        through=through,
        copy=False,
    )
    return wh


def load_zones(spark: SparkSession, data_dir: str) -> Warehouse:
    """A new warehouse with the zone file in bronze and silver, and no trips."""
    wh = new_warehouse(spark)
    loader = HourlyLoader(wh)
    loader.load_bronze_zones(inputs.zones(spark, data_dir), ZONES_LOADED_AT)
    loader.load_silver_zones()
    return wh


def bronze_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = load_all(spark, data_dir, through="bronze")
    return wh.read("bronze", "green_tripdata")


def bronze_zone_load(spark: SparkSession, data_dir: str, at: dt.datetime = ZONES_LOADED_AT) -> DataFrame:
    """Load the zone rows into bronze twice; the second load replaces the first."""
    wh = new_warehouse(spark)
    loader = HourlyLoader(wh)
    zones = inputs.zones(spark, data_dir)
    loader.load_bronze_zones(zones, at - dt.timedelta(hours=1))
    loader.load_bronze_zones(zones, at)
    return wh.read("bronze", "taxi_zone_lookup")


def rejected_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that never reach silver, from the quarantine table that the
    bronze load writes beside bronze."""
    wh = load_all(spark, data_dir, through="bronze")
    return wh.read("bronze", "rejected_trips").select(*S.columns_of(EXTRA_TABLES["bronze"]["rejected_trips"]))


def silver_trip_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = load_all(spark, data_dir, through="silver_trips")
    return wh.read("silver", "green_tripdata")


def silver_zone_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load zones twice; the second load inserts nothing."""
    wh = load_zones(spark, data_dir)
    HourlyLoader(wh).load_silver_zones()
    return wh.read("silver", "taxi_zone_lookup")


def dim_dates_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_all(spark, data_dir, through="dimensions").read("gold", "dim_dates")


def dim_locations_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension, which needs the zone file alone."""
    wh = load_zones(spark, data_dir)
    HourlyLoader(wh).load_locations()
    return wh.read("gold", "dim_locations")


def dim_payments_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_all(spark, data_dir, through="dimensions").read("gold", "dim_payments")


def fact_trips_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_all(spark, data_dir, through="fact").read("gold", "fact_trips")


def zone_daily_metrics_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_all(spark, data_dir, through="daily").read("gold", "fact_zone_daily_metrics")


def zone_monthly_metrics_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_all(spark, data_dir).read("gold", "fact_zone_monthly_metrics")


def stored_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed row, then run all layers' quality checks on the stored tables."""
    return check_warehouse(load_all(spark, data_dir))


def partitioned_layout_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver written by ingestion date, clustered by zones, read back."""
    wh = load_all(spark, data_dir, through="silver_trips")
    return wh.read("silver", "green_tripdata").select(
        "trip_id", "pickup_location_id", "dropoff_location_id", "total_amount", "ingestion_ts", "ingestion_date"
    )


def hours_with_files(listing: DataFrame, start: dt.datetime, end: dt.datetime) -> list[dt.datetime]:
    """Arrival hours in [start, end] whose folder holds a trip file, in order.
    At most one entry per hour of the range."""
    manifest = landing.hourly_file_manifest(listing)
    rows = (
        manifest.filter(F.col(S.ARRIVAL_HOUR).between(F.lit(start), F.lit(end)))
        .select(S.ARRIVAL_HOUR)
        .distinct()
        .orderBy(S.ARRIVAL_HOUR)
        .collect()
    )
    return [r[0].replace(tzinfo=UTC) if r[0].tzinfo is None else r[0] for r in rows]


def hourly_backfill(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = dt.datetime(2025, 3, 1, 0, tzinfo=UTC),
    end: dt.datetime = dt.datetime(2025, 3, 31, 23, tzinfo=UTC),
    hours_per_load: int = 24,
) -> DataFrame:
    """Catch up a range of arrival hours from empty tables through bronze and
    silver, in arrival order; hours whose folder holds no trip file are
    skipped. Returns silver afterwards.

    By default one day of hours goes into each load: every row keeps the stamp
    of its own hour and the latest stamp wins, so this leaves the same tables
    as one load per hour while rewriting each silver partition once per day
    instead of once per hour."""
    wh = new_warehouse(spark)
    loader = HourlyLoader(wh)
    backfill(loader, spark, data_dir, start, end, hours_per_load=hours_per_load)
    return wh.read("silver", "green_tripdata")


def backfill(
    loader: HourlyLoader,
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime,
    end: dt.datetime,
    through: str = "silver_trips",
    hours_per_load: int = 1,
) -> None:
    """Run the hourly load over the hours of [start, end] that have trip
    files, strictly in order, ``hours_per_load`` consecutive such hours per
    load (1: one load per hour). Each landed file is stored once, so rerunning the range rewrites the same rows."""
    raw = inputs.landed(spark, data_dir)
    hours = hours_with_files(inputs.listing(spark, data_dir), start, end)
    for i in range(0, len(hours), hours_per_load):
        group = hours[i : i + hours_per_load]
        batch = raw.filter(F.col(S.ARRIVAL_HOUR).isin(*group))
        loader.refresh(batch, through=through)


def arrival_hour_replay(
    spark: SparkSession,
    data_dir: str,
    hour: dt.datetime = dt.datetime(2025, 6, 15, 12, tzinfo=UTC),
) -> DataFrame:
    """Load everything, then load ``hour`` again with its original stamp, and
    return silver. Fails if the replay has changed any table."""
    wh = load_all(spark, data_dir)
    before = table_digests(wh)
    replay_hour(HourlyLoader(wh), spark, data_dir, hour)
    changed = [name for name, digest in table_digests(wh).items() if digest != before[name]]
    if changed:
        raise RuntimeError(f"loading {hour} again changed {', '.join(changed)}")
    return wh.read("silver", "green_tripdata").select(
        "trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
        "dropoff_location_id", "passenger_count", "passenger_count_status", "trip_distance",
        "tip_amount", "total_amount", "payment_type", "ingestion_ts", "ingestion_date",
    )


def replay_hour(loader: HourlyLoader, spark: SparkSession, data_dir: str, hour: dt.datetime) -> None:
    """Run the hourly refresh for ``hour`` again from its landed files. An hour
    without files changes nothing."""
    if not hours_with_files(inputs.listing(spark, data_dir), hour, hour):
        return
    raw = inputs.landed(spark, data_dir).filter(F.col(S.ARRIVAL_HOUR) == F.lit(hour))
    loader.refresh(raw)


def hourly_refresh_all(
    spark: SparkSession,
    data_dir: str,
    hour: dt.datetime = dt.datetime(2025, 6, 15, 12, tzinfo=UTC),
) -> DataFrame:
    """Load the hours before ``hour``, then carry the files listed in ``hour``'s
    folder through all ten tables; one row says what this load did."""
    wh = new_warehouse(spark)
    loader = HourlyLoader(wh)
    raw = inputs.landed(spark, data_dir)
    zones = inputs.zones(spark, data_dir)
    earlier = raw.filter(F.col(S.ARRIVAL_HOUR) < F.lit(hour))
    loader.refresh(earlier, zones=zones, zones_at=hour, copy=False)
    files = landing.hourly_file_manifest(inputs.listing(spark, data_dir), hour).select(
        F.col("object_path").alias(S.SOURCE_FILE)
    )
    batch = raw.filter(F.col(S.ARRIVAL_HOUR) == F.lit(hour)).join(files, [S.SOURCE_FILE], "left_semi")
    report = loader.refresh(batch, zones=zones, zones_at=hour)
    return spark.createDataFrame(
        [(hour, report.rows_landed, report.rows_kept, report.rows_rejected, report.silver_inserted,
          report.silver_updated, report.fact_inserted, report.fact_updated)],
        f"{S.ARRIVAL_HOUR} TIMESTAMP, rows_landed BIGINT, rows_kept BIGINT, rows_rejected BIGINT, "
        "silver_inserted BIGINT, silver_updated BIGINT, fact_inserted BIGINT, fact_updated BIGINT")


def outage_catch_up(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = dt.datetime(2025, 3, 10, 0, tzinfo=UTC),
    end: dt.datetime = dt.datetime(2025, 3, 16, 23, tzinfo=UTC),
) -> DataFrame:
    """Load all arrival hours but those of an outage, then the missed ones, and
    return the monthly zone figures that this changed.

    The missed hours go through all tables as one late batch, each row with its
    own hour's stamp; where a later hour has already corrected a trip, the
    correction stays."""
    wh = new_warehouse(spark)
    loader = HourlyLoader(wh)
    raw = inputs.landed(spark, data_dir)
    missed = F.col(S.ARRIVAL_HOUR).between(F.lit(start), F.lit(end))
    loader.refresh(raw.filter(~missed), zones=inputs.zones(spark, data_dir), zones_at=ZONES_LOADED_AT,
                   copy=False)
    # Copied, as the catch-up overwrites the table.
    monthly = wh.read("gold", "fact_zone_monthly_metrics")
    copy = run_dir(spark, "monthly-before")
    monthly.write.parquet(copy)
    loader.refresh(raw.filter(missed))
    return restated_months(
        spark.read.schema(monthly.schema).parquet(copy), wh.read("gold", "fact_zone_monthly_metrics"))


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Monthly zone rows whose trips changed, or whose total changed by half a
    cent or more or between NULL and a value. A row absent before counts as no
    trips and a NULL total; NULL location keys match."""
    keys = ["year", "month", "location_key", "location_role"]
    old = before.select(*[F.col(k).alias(f"_{k}") for k in keys],
                        F.col("total_trips").alias("_trips"), F.col("total_amount").alias("amount_before"))
    both = after.join(old, [after[k].eqNullSafe(old[f"_{k}"]) for k in keys], "left").select(
        F.col("year").cast("long").alias("year"), F.col("month").cast("long").alias("month"),
        "location_key", "location_role",
        F.coalesce("_trips", F.lit(0)).cast("long").alias("trips_before"),
        F.col("total_trips").cast("long").alias("trips_after"),
        "amount_before", F.col("total_amount").alias("amount_after"))
    a, b = F.col("amount_before"), F.col("amount_after")
    return both.filter(
        (F.col("trips_before") != F.col("trips_after")) | (a.isNull() != b.isNull())
        | F.coalesce(F.abs(a - b) >= 0.005, F.lit(False)))


def table_digests(wh: Warehouse) -> dict[str, tuple]:
    """Row count and digest of each of the ten tables, by layer and name."""
    parts = [
        content_digest(wh.read(layer, table)).select(F.lit(f"{layer}.{table}").alias("name"), "row_count", "digest")
        for layer, tables in S.LAYER_TABLES.items() for table in tables
    ]
    return {name: tuple(rest) for name, *rest in reduce(DataFrame.unionByName, parts).collect()}
