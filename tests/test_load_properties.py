"""Properties of the stored loads: replaying a batch changes nothing, loading
hour by hour equals loading at once, and results do not depend on partitioning."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from meterlake import schemas as S
from meterlake.plans import layers
from meterlake.plans.warehouse import HourlyLoader
from meterlake.session import run_dir
from meterlake.sources.tables import Warehouse
from rows import UTC, landed, ts, zones

H1 = dt.datetime(2025, 3, 1, 10, tzinfo=UTC)
H2 = dt.datetime(2025, 3, 1, 11, tzinfo=UTC)
H3 = dt.datetime(2025, 3, 2, 2, tzinfo=UTC)
ZONES = [(1, "North", "One", "Boro Zone"), (2, "South", "Two", "Yellow Zone"), (3, " West", "Three ", "Boro Zone")]


def trip(p, d, **kw):
    return {"lpep_pickup_datetime": ts(p), "lpep_dropoff_datetime": ts(d), **kw}


def hours(spark):
    # Made-up deliveries over three arrival hours, with a repeat, a correction and rejects.
    h1 = landed(spark, [
        trip("2025-03-01 08:00", "2025-03-01 08:20", total_amount=20.0),
        trip("2025-03-01 08:00", "2025-03-01 08:20", total_amount=20.0),  # an exact repeat
        trip("2025-03-01 09:00", "2025-03-01 09:30", PULocationID=3, total_amount=9.0, payment_type=2.0),
        trip("2025-02-28 23:50", "2025-03-01 00:10", DOLocationID=None, total_amount=None, payment_type=3.0),
    ], H1)
    h2 = landed(spark, [
        trip("2025-03-01 08:00", "2025-03-01 08:20", total_amount=25.0, tip_amount=5.0),  # a correction
        trip("2025-03-01 10:00", "2025-03-01 10:05", total_amount=-3.0, payment_type=1.0),  # rejected
        trip("2025-03-01 10:30", "2025-03-01 10:10", total_amount=3.0),  # reversed times
    ], H2)
    h3 = landed(spark, [
        trip("2025-03-01 09:00", "2025-03-01 09:30", PULocationID=3, total_amount=9.5, payment_type=2.0),
        trip("2025-03-01 09:00", "2025-03-01 09:30", PULocationID=3, total_amount=-1.0, payment_type=1.0),
        trip("2025-03-02 01:00", "2025-03-02 01:15", VendorID=1, total_amount=12.0, _file=1),
    ], H3)
    return [(H1, h1), (H2, h2), (H3, h3)]


TABLES = [("bronze", "green_tripdata"), ("silver", "green_tripdata"), ("gold", "dim_dates"),
          ("gold", "dim_payments"), ("gold", "dim_locations"), ("gold", "fact_trips"),
          ("gold", "fact_zone_daily_metrics"), ("gold", "fact_zone_monthly_metrics")]


def snapshot(wh):
    out = {}
    for t in TABLES:
        df = wh.read(*t)
        out[t] = rows_of([r.asDict() for r in df.collect()], df.columns)
    return out


def new_loader(spark, name):
    wh = Warehouse(spark, run_dir(spark, name))
    wh.create_layer_tables()
    return wh, HourlyLoader(wh)


@pytest.fixture(scope="module")
def hour_by_hour(spark):
    wh, loader = new_loader(spark, "hourly")
    z = zones(spark, ZONES)
    for hour, batch in hours(spark):
        loader.refresh(batch, zones=z, zones_at=hour)
    return wh, loader


def test_hour_by_hour_equals_one_load(spark, hour_by_hour):
    wh, _ = hour_by_hour
    one, loader = new_loader(spark, "at-once")
    parts = [b for _, b in hours(spark)]
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2])
    loader.refresh(everything, zones=zones(spark, ZONES), zones_at=H1)
    a, b = snapshot(wh), snapshot(one)
    for t in TABLES:
        assert a[t] == b[t], t


def test_stored_tables_equal_recomputed_tables(spark, hour_by_hour):
    wh, _ = hour_by_hour
    parts = [b for _, b in hours(spark)]
    star = layers.Star(parts[0].unionByName(parts[1]).unionByName(parts[2]), zones(spark, ZONES))
    for (layer, table), df in [(("silver", "green_tripdata"), star.silver), (("gold", "fact_trips"), star.fact),
                               (("gold", "fact_zone_daily_metrics"), star.daily),
                               (("gold", "fact_zone_monthly_metrics"), star.monthly)]:
        stored = wh.read(layer, table)
        assert rows_of([r.asDict() for r in stored.collect()], stored.columns) == rows_of(
            [r.asDict() for r in df.collect()], stored.columns), table


def test_replaying_an_hour_changes_nothing(spark, hour_by_hour):
    wh, loader = hour_by_hour
    before = snapshot(wh)
    hour, batch = hours(spark)[1]
    loader.refresh(batch, zones=zones(spark, ZONES), zones_at=hour)
    after = snapshot(wh)
    for t in TABLES:
        assert before[t] == after[t], t


def test_bronze_keeps_repeats_and_quarantines_rejects(spark, hour_by_hour):
    wh, _ = hour_by_hour
    assert wh.read("bronze", "green_tripdata").count() == 9
    reasons = sorted(r.reason for r in wh.read("bronze", "rejected_trips").collect())
    assert reasons == ["paid_negative_or_unknown_total", "paid_negative_or_unknown_total", "reversed_time"]


def test_late_invalid_correction_keeps_older_version(spark, hour_by_hour):
    wh, _ = hour_by_hour
    row = [r for r in wh.read("silver", "green_tripdata").collect() if r.pickup_location_id == 3]
    assert len(row) == 1 and row[0].total_amount == 9.5


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from meterlake.plans import star_jobs

    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        narrow = star_jobs.star(spark, small_dir).monthly.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    wide = star_jobs.star(spark, small_dir).monthly.collect()
    cols = list(wide[0].asDict())
    assert rows_of([r.asDict() for r in narrow], cols) == rows_of([r.asDict() for r in wide], cols)


def test_backfill_batches_equal_hour_by_hour(spark, small_dir):
    from meterlake.plans import load_jobs

    start, end = dt.datetime(2025, 3, 1, tzinfo=UTC), dt.datetime(2025, 3, 2, 23, tzinfo=UTC)
    per_hour = load_jobs.hourly_backfill(spark, small_dir, start, end, hours_per_load=1)
    per_day = load_jobs.hourly_backfill(spark, small_dir, start, end, hours_per_load=24)
    cols = per_hour.columns
    a = rows_of([r.asDict() for r in per_hour.collect()], cols)
    assert a == rows_of([r.asDict() for r in per_day.collect()], cols)
    from meterlake.plans import inputs

    raw = inputs.landed(spark, small_dir).filter(F.col(S.ARRIVAL_HOUR).between(F.lit(start), F.lit(end)))
    assert a == rows_of([r.asDict() for r in layers.silver_trips(layers.bronze_trips(raw)).collect()], cols)
    assert sum(a.values()) > 0
