"""Timestamp jobs give the same answers whatever the session time zone."""

import pytest

from oracle import compare, data_dir, duckdb_rows
from tablecraft.plans import meter, meter_sql, weblog, weblog_sql

CASES = [
    (weblog.ingest_access_log_job, weblog_sql.INGEST_ACCESS_LOG_SQL),
    (weblog.hourly_requests_job, weblog_sql.HOURLY_REQUESTS_SQL),
    (weblog.late_log_lines_job, weblog_sql.LATE_LOG_LINES_SQL),
    (weblog.host_request_gaps_job, weblog_sql.HOST_REQUEST_GAPS_SQL),
    (meter.reading_gaps_job, meter_sql.READING_GAPS_SQL),
    (meter.weekly_habits_job, meter_sql.WEEKLY_HABITS_SQL),
    (meter.day_profile_job, meter_sql.DAY_PROFILE_SQL),
]


@pytest.fixture
def new_york(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("job, sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_is_zone_independent(new_york, job, sql):
    base = data_dir("sf0.01")
    df = job(new_york, base)
    cols, ref = duckdb_rows(sql, base)
    assert compare([tuple(r) for r in df.collect()], df.columns, ref, cols) is None
