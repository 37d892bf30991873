"""Boundary vectors for the scalar functions, row rules, dedup, flags and the repeat-safe load."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from sightline.functions import (
     normalize_path, parse_event_time,
     source_basename,
)
from sightline.operators import cleaning, profiling
from sightline.schemas import WAREHOUSE_SCHEMA


def test_paths_and_names(spark):
    df = spark.createDataFrame([("a/b/c.jpg",), ("a\\b/c.jpg",), ("c.jpg",), (None,)], "p string")
    assert [r[0] for r in df.select(source_basename("p")).collect()] == ["c.jpg", "b/c.jpg", "c.jpg", None]
    assert [r[0] for r in df.select(normalize_path("p")).collect()] == ["a/b/c.jpg", "a/b/c.jpg", "c.jpg", None]


def test_parse_event_time(spark):
    df = spark.createDataFrame([("10/2/2024 4:19",), (" 2024-10-14 00:38:11 ",), ("2/30/2024 1:00",),
                                ("junk",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got == [dt.datetime(2024, 10, 2, 4, 19), dt.datetime(2024, 10, 14, 0, 38, 11), None, None, None, None]


def _staged(spark, rows):
    base = dict(detection_id="clip_0", source_type="video", source_id="Clip 1.MP4", frame_number=0, class_id=0,
                class_name="person", confidence=0.9, x_min=0, y_min=0, x_max=10, y_max=10, width=10, height=10,
                area_pixels=100, frame_width=100, frame_height=100, bbox_area_ratio=0.01, center_x=5, center_y=5,
                center_x_norm=0.05, center_y_norm=0.05, position_region="top-left", dominant_color_name="gray",
                dom_r=100, dom_g=100, dom_b=100, timestamp_sec=0.0, ingestion_date="2025-11-18",
                staging_file="detections_1.csv", row_in_file=0)
    out = []
    for i, r in enumerate(rows):
        d = dict(base, row_in_file=i)
        d.update(r)
        out.append(Row(**d))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in WAREHOUSE_SCHEMA.fields[:27])
    schema += ", ingestion_date string, staging_file string, row_in_file int"
    return spark.createDataFrame(out, schema)


def test_confidence_rules(spark):
    df = _staged(spark, [{"confidence": c, "x_min": i} for i, c in enumerate([0.5, 1.0, 0.49, -0.1, 1.01, None,
                                                                                float("nan")])])
    kept = sorted(r.confidence for r in cleaning.transform_detections(df).collect())
    assert kept == [0.5, 1.0]
    reasons = {r.reason: r.rows for r in cleaning.cleaning_audit(df).collect()}
    assert reasons == {"kept": 2, "low_confidence": 3, "bad_confidence": 2}


def test_dedup_keeps_first_arrival_after_filters(spark):
    df = _staged(spark, [{"confidence": 0.4}, {"confidence": 0.6}, {"confidence": 0.9}])
    assert [r.confidence for r in cleaning.transform_detections(df).collect()] == [0.6]


def test_normalise_and_bucket(spark):
    df = _staged(spark, [{"detection_id": "Clip 1.MP4_7", "class_name": None, "timestamp_sec": 9.999},
                         {"x_min": 1, "timestamp_sec": 9.9996},
                         {"x_min": 2, "source_type": "image", "timestamp_sec": 25.0}])
    rows = sorted(cleaning.transform_detections(df).collect(), key=lambda r: r.x_min)
    assert rows[0].detection_id == "clip 1.mp4_7" and rows[0].class_name == "unknown"
    assert [r.time_window_10s for r in rows] == [0, 1, 0]
    assert rows[0].ingestion_date == dt.datetime(2025, 11, 18)


def test_flags_on_four_columns(spark):
    df = spark.createDataFrame([(0.5, 0.9, 12.0, "image"), (0.5, 0.9, 12.0, "video"), (0.3, 0.7, 0.0, "video"),
                                (0.301, 0.69, 0.0, "video")],
                               "bbox_area_ratio double, confidence double, timestamp_sec double, source_type string")
    got = [tuple(r) for r in cleaning.time_bucket(cleaning.feature_flags(df))
           .select("is_large_object", "is_high_conf", "time_window_10s").collect()]
    assert got == [(1, 1, 0), (1, 1, 1), (0, 1, 0), (1, 0, 0)]


def test_skewness_correction(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (10,)], "v int")
    r = profiling.column_skewness(df, ["v"]).first()
    assert r.n == 4 and abs(r.skew - 1.469) < 1e-3
    const = spark.createDataFrame([(3,), (3,), (3,)], "v int")
    assert profiling.column_skewness(const, ["v"]).first().skew is None
    assert profiling.correlation_matrix(const.withColumn("w", F.col("v")), ["v", "w"]).first().corr is None


def test_auto_bins(spark):
    import numpy as np
    vals = [float(x) for x in np.random.default_rng(1).normal(50, 10, 500)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    assert profiling.auto_bins(df, "x") == len(np.histogram_bin_edges(vals, bins="auto")) - 1
    h = profiling.histogram(df, ["x"], bins=None)
    assert h.agg(F.sum("count")).first()[0] == 500


def test_density_by_group_and_pivot(spark):
    df = spark.createDataFrame([("a", 1.0, "x"), ("a", 2.0, "y"), ("a", 4.0, "x"), ("b", 3.0, "x"),
                                ("b", 5.0, "x")], "g string, v double, k string")
    d = profiling.density_by_group(df, "g", "v", points=5)
    assert sorted({r.g for r in d.collect()}) == ["a", "b"] and d.count() == 10
    p = profiling.crosstab(df, "g", "k", pivot=True).orderBy("g").collect()
    assert [(r.g, r.x, r.y) for r in p] == [("a", 2, 1), ("b", 2, 0)]


def test_scale_settings():
    from sightline.session import scale_settings
    big = scale_settings(100 * 1024 ** 4, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    small = scale_settings(10 * 1024 ** 2, cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16


def test_correlations_of_many_tasks(spark):
    import numpy as np
    rng = np.random.default_rng(2)
    x = rng.normal(1e7, 1, 500)  # far from zero, so that plain sums of squares would lose everything
    columns = {"x": x, "y": x + rng.normal(0, 1, 500), "z": rng.normal(0, 1, 500), "same": np.full(500, 0.1), "none": np.full(500, np.nan)}
    gaps = rng.random((5, 500)) < 0.2
    rows = [tuple(None if gaps[j, i] or np.isnan(c[i]) else float(c[i]) for j, c in enumerate(columns.values())) for i in range(500)]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` double" for c in columns))
    for tasks in (1, 7, 300):
        got = {(r.col_a, r.col_b): r.corr for r in profiling.correlation_matrix(df.repartition(tasks), list(columns)).collect()}
        assert len(got) == 25 and all(v is None for k, v in got.items() if {"same", "none"} & set(k))
        for i, a in enumerate("xyz"):
            for j, b in enumerate("xyz"):
                both = ~gaps[i] & ~gaps[j]
                assert abs(got[a, b] - np.corrcoef(columns[a][both], columns[b][both])[0, 1]) < 1e-7
    assert profiling.correlation_matrix(df.limit(0), ["x", "y"]).where("corr is not null").count() == 0
