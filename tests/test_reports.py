"""Reports on hand-worked rows."""

import datetime as dt

from meterlake import schemas as S
from meterlake.plans import report_jobs
from rows import UTC, landed, ts, zones


def folder_of(tmp_path, trips, zone_rows):
    """A data folder with the given landed rows; the older layout is empty."""
    trips.write.parquet(f"{tmp_path}/trip_records.parquet")
    trips.limit(0).drop("cbd_congestion_fee").write.parquet(f"{tmp_path}/trip_records_legacy.parquet")
    zone_rows.write.parquet(f"{tmp_path}/zone_lookup.parquet")
    return str(tmp_path)


def hour(day: int, h: int) -> dt.datetime:
    return dt.datetime(2025, 5, day, h, tzinfo=UTC)


def trip(day: int, minute: int, **values) -> dict:
    return {"lpep_pickup_datetime": ts(f"2025-05-{day:02} 10:{minute:02}"),
            "lpep_dropoff_datetime": ts(f"2025-05-{day:02} 11:00"), **values}


def test_strict_daily_loads_freeze_dates(spark, tmp_path):
    batches = [
        (hour(2, 12), [trip(2, 1), trip(1, 1)]),   # the first load writes both dates
        (hour(2, 13), [trip(2, 2)]),               # its date is held already: missed
        (hour(5, 12), [trip(5, 1)]),               # later than all held: written whole
        (hour(5, 13), [trip(4, 1)]),               # a later date is held: never written
        (hour(5, 14), [trip(1, 1, total_amount=9.0)]),  # a correction: missed
    ]
    rows = None
    for at, trips in batches:
        part = landed(spark, trips, at)
        rows = part if rows is None else rows.unionByName(part)
    folder = folder_of(tmp_path, rows, zones(spark, [(1, "A", "x", "s"), (2, "B", "y", "s")]))
    found = {
        (r["full_date"].day, r["location_role"]): (r["frozen_trips"], r["missed_trips"], r["missed_total_amount"])
        for r in report_jobs.frozen_daily_rows(spark, folder).collect()
    }
    expected = {1: (1, 0, 3.0), 2: (1, 1, 6.0), 4: (0, 1, 6.0)}
    assert found == {(d, role): v for d, v in expected.items() for role in ("pickup", "dropoff")}


def test_history_reopens_a_value_that_returns(spark, tmp_path):
    totals = {12: 6.0, 13: 6.0, 14: 8.0, 15: -1.0, 16: 6.0}
    rows = None
    for h, total in totals.items():
        part = landed(spark, [trip(1, 1, total_amount=total)], hour(1, h))
        rows = part if rows is None else rows.unionByName(part)
    folder = folder_of(tmp_path, rows, zones(spark, []))
    history = report_jobs.trip_version_history(spark, folder).orderBy("version_no").selectExpr(
        "version_no", "hour(valid_from)", "hour(valid_to)", "total_amount")
    # The negative total is invalid on a card trip, so it opens no period.
    assert [tuple(r) for r in history.collect()] == [(1, 12, 14, 6.0), (2, 14, 16, 8.0), (3, 16, None, 6.0)]

    report = {r[S.ARRIVAL_HOUR].hour: (r["rows_kept"], r["rows_rejected"], r["silver_inserted"], r["fact_updated"])
              for r in report_jobs.hourly_load_report(spark, folder).collect()}
    assert report == {12: (1, 0, 1, 0), 13: (1, 0, 0, 1), 14: (1, 0, 0, 1), 15: (0, 1, 0, 0), 16: (1, 0, 0, 1)}


def test_demand_counts_hours_without_trips(spark, tmp_path):
    # Fridays of 2025: two trips on May 2, two on May 9, one on May 16; 49 without any.
    days = [2, 2, 9, 9, 16]
    rows = landed(spark, [trip(d, i) for i, d in enumerate(days)], hour(20, 1))
    found = {(r["day_of_week"], r["hour_of_day"]): r for r in report_jobs.zone_hour_demand(
        spark, folder_of(tmp_path, rows, zones(spark, []))).collect()}
    assert len(found) == 168
    friday = found.pop((6, 10))
    assert (friday["trips"], friday["median_trips"], friday["peak_trips"]) == (5, 0.0, 2)
    assert friday["mean_trips"] == 5 / 52 and friday["peak_date"] == dt.date(2025, 5, 2)
    assert {(r["trips"], r["peak_trips"], r["peak_date"]) for r in found.values()} == {(0, 0, None)}


def test_months_develop_through_late_trips_and_corrections(spark, tmp_path):
    arrivals = {
        5: [trip(1, 1), trip(1, 2)],
        6: [{"lpep_pickup_datetime": None}],             # nothing valid, but a month of its own
        8: [trip(1, 1, total_amount=10.0), trip(1, 3)],  # a correction and a late trip
    }
    rows = None
    for month, trips in arrivals.items():
        part = landed(spark, trips, dt.datetime(2025, month, 9, tzinfo=UTC))
        rows = part if rows is None else rows.unionByName(part)
    found = {r["known_month"].month: (r["trips"], r["total_amount"], r["trips_share"])
             for r in report_jobs.monthly_figure_development(
                 spark, folder_of(tmp_path, rows, zones(spark, []))).collect()}
    assert found == {5: (2, 12.0, 2 / 3), 6: (2, 12.0, 2 / 3), 8: (3, 22.0, 1.0)}
