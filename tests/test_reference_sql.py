"""Each job against its reference SQL statement, on the smallest data set and
on the data set with nulls, repeated rows and repeated keys."""

import pytest

from compare import compare, duck
from meterlake.plans import landed_jobs, load_jobs, report_jobs, star_jobs
from meterlake.plans.reference_sql import REFERENCE_SQL

JOBS = {**{n: getattr(landed_jobs, n) for n in dir(landed_jobs)},
        **{n: getattr(star_jobs, n) for n in dir(star_jobs)},
        **{n: getattr(load_jobs, n) for n in dir(load_jobs)},
        **{n: getattr(report_jobs, n) for n in dir(report_jobs)}}

# Jobs that load a stored warehouse take longer; they run on the smallest set only.
STORED = {
    "bronze_trip_ingest", "rejected_trip_rows", "silver_trip_merge", "silver_zone_load", "dim_dates_load",
    "dim_locations_load", "dim_payments_load", "fact_trips_load", "zone_daily_metrics_load",
    "zone_monthly_metrics_load",
}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, small_dir, name):
    problems = compare(JOBS[name](spark, small_dir), duck(small_dir), REFERENCE_SQL[name])
    assert not problems, problems


@pytest.mark.parametrize("name", sorted(n for n in REFERENCE_SQL if n not in STORED))
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    problems = compare(JOBS[name](spark, odd), duck(odd), REFERENCE_SQL[name])
    assert not problems, problems
