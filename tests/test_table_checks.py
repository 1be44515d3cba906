"""The checks on stored tables find defects planted there, and nothing else."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterlake.plans.table_checks import check_warehouse
from meterlake.plans.warehouse import HourlyLoader
from meterlake.session import run_dir
from meterlake.sources.tables import Warehouse
from rows import UTC, landed, ts, zones

HOUR = dt.datetime(2025, 3, 1, 10, tzinfo=UTC)


@pytest.fixture(scope="module")
def warehouse(spark):
    wh = Warehouse(spark, run_dir(spark, "checked"))
    wh.create_layer_tables()
    trips = landed(spark, [
        {"lpep_pickup_datetime": ts(f"2025-03-01 0{h}:00"), "lpep_dropoff_datetime": ts(f"2025-03-01 0{h}:10")}
        for h in (7, 8)], HOUR)
    HourlyLoader(wh).refresh(trips, zones=zones(spark, [(1, "N", "One", "x"), (2, "S", "Two", "x")]), zones_at=HOUR)
    return wh


def found(wh):
    return {r["check_name"]: r["violations"] for r in check_warehouse(wh).collect() if r["violations"]}


def test_each_planted_defect_is_found(warehouse):
    wh = warehouse
    assert found(wh) == {}

    def damage(layer, table, **values):
        """Store one of the table's rows again with other values."""
        row = wh.read(layer, table, with_storage_columns=True).limit(1)
        for name, value in values.items():
            row = row.withColumn(name, F.lit(value).cast(row.schema[name].dataType))
        wh.append(layer, table, wh.stage(row))

    damage("bronze", "green_tripdata", VendorID=None, passenger_count=0)
    damage("bronze", "taxi_zone_lookup", Zone=" One")
    damage("silver", "green_tripdata", payment_type="Barter", total_amount=-1)
    damage("silver", "taxi_zone_lookup", borough=None)
    damage("gold", "dim_dates")
    damage("gold", "dim_locations")
    damage("gold", "fact_zone_monthly_metrics", location_key=-5)
    assert found(wh) == {
        "vendor_null": 1, "passenger_nonpositive": 1, "zone_untrimmed": 1,
        "payment_label_unlisted": 1, "total_negative": 1, "duplicate_trip_ids": 1,
        "duplicate_zone_ids": 1, "borough_null": 1,
        "duplicate_date_keys": 1, "duplicate_location_keys": 1, "monthly_total_mismatch": 1,
    }
    damage("gold", "fact_trips", payment_type_key=None, trip_duration_seconds=-1)
    after = found(wh)
    assert (after["duplicate_trip_keys"], after["fact_missing_foreign_key"], after["negative_duration"]) == (1, 1, 1)
    # Both roles' monthly totals now disagree with the fact, beside the row that has no trips.
    assert after["monthly_total_mismatch"] == 3
    # A trip counts once, though both of its zones are gone from the dimension.
    wh.replace_whole("gold", "dim_locations", wh.read("gold", "dim_locations").limit(0))
    assert found(wh)["orphan_location_keys"] == wh.read("gold", "fact_trips").count()
