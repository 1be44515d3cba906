"""Readers of a data folder holding the landed trip tables, the zone rows and
the landing listing, each a Parquet table named after its content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.session import use_partitions_for, use_warehouse_settings
from meterlake.sources.landing import hadoop_path, read_landed_tables

CURRENT_TRIPS = "trip_records"
LEGACY_TRIPS = "trip_records_legacy"
ZONES = "zone_lookup"
LISTING = "landing_objects"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both trip layouts under one schema, with source_file and arrival_hour."""
    use_warehouse_settings(spark)
    paths = [table_path(data_dir, CURRENT_TRIPS), table_path(data_dir, LEGACY_TRIPS)]
    places = [hadoop_path(spark, path) for path in paths]
    use_partitions_for(spark, sum(fs.getContentSummary(at).getLength() for fs, at in places))
    return read_landed_tables(spark, paths)


def layout_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Each trip layout as read, untouched."""
    use_warehouse_settings(spark)
    return {
        CURRENT_TRIPS: spark.read.parquet(table_path(data_dir, CURRENT_TRIPS)),
        LEGACY_TRIPS: spark.read.parquet(table_path(data_dir, LEGACY_TRIPS)),
    }


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    use_warehouse_settings(spark)
    return spark.read.parquet(table_path(data_dir, ZONES))


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    use_warehouse_settings(spark)
    return spark.read.parquet(table_path(data_dir, LISTING))
