"""Event-log jobs compared with plain SQL, plus loader behaviour on files the test writes."""

import os

import pytest
from sightline.plans import event_jobs as jobs
from sightline.plans import sql

CASES = [
    ("dedup_events", jobs.run_dedup_events),
    ("unsent_events", jobs.run_unsent_events),
    ("event_times", jobs.run_event_times),
    ("daily_violations", jobs.run_daily_violations),
    ("sync_events", jobs.run_sync_events),
    ("advance_ledger", jobs.run_advance_ledger),
    ("load_event_table", jobs.run_load_event_table),
    ("evidence_audit", jobs.run_evidence_audit),
    ("violation_incidents", jobs.run_violation_incidents),
]


def test_event_times_ignore_the_session_zone(spark):
    from sightline.functions.text import event_time_text, parse_event_time
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # 02:30 on that day does not exist there
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00",), ("3/10/2024 2:30",), ("junk",)], "t string")
        got = [r[0] for r in df.select(event_time_text(parse_event_time("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2024-03-10 02:30:00"] * 2 + [None]
