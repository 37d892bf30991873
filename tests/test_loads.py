"""Repeat-safe loads, batch and streaming, over staging runs that the tests lay out."""

import os
import time

import pytest
from pyspark.sql import functions as F
from sightline.functions.text import clock_instant, clock_time


def test_clock_times_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        t = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00.25' t")  # an hour that this zone skips
        got = t.select(F.unix_micros(clock_instant("t")).alias("us"), clock_time(clock_instant("t")).cast("string").alias("s"))
        assert tuple(got.first()) == (1710037800250000, "2024-03-10 02:30:00.25")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
