"""Properties over generated staged rows: conservation, repeat-safety, shares and partition independence."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import rows_of
from sightline.operators import cleaning
from sightline.schemas import STAGED_FIELDS

SCHEMA = ", ".join(f"{n} {t.simpleString()}" for n, t in STAGED_FIELDS) + ", staging_file string, row_in_file int"

small_int = st.one_of(st.none(), st.integers(min_value=-5, max_value=40))
row = st.fixed_dictionaries({
    "detection_id": st.one_of(st.none(), st.sampled_from(["Cam_1", "cam_1", "clip.mp4_0", "a b_2", " "])),
    "source_type": st.sampled_from(["image", "video", "camera"]),
    "source_id": st.sampled_from(["clip.mp4", "IMG_1.jpg", "live_camera", "dir/x.jpg"]),
    "frame_number": st.integers(min_value=0, max_value=3),
    "class_id": st.one_of(st.none(), st.integers(min_value=0, max_value=2)),
    "class_name": st.one_of(st.none(), st.sampled_from(["person", "car", " ", "Person"])),
    "confidence": st.sampled_from([None, float("nan"), -0.1, 0.3, 0.49, 0.5, 0.7, 0.9, 1.0, 1.01, 1.5]),
    "x_min": small_int, "y_min": small_int, "x_max": small_int, "y_max": small_int,
    "bbox_area_ratio": st.one_of(st.none(), st.floats(min_value=0, max_value=1)),
    "timestamp_sec": st.one_of(st.none(), st.floats(min_value=0, max_value=100)),
    "dominant_color_name": st.sampled_from(["red", "gray", "mixed"]),
    "staging_file": st.sampled_from(["detections_a.csv", "detections_b.csv", "detections_c.csv"]),
})
batches = st.lists(row, min_size=0, max_size=40)


def frame(spark, rows):
    full = []
    for i, r in enumerate(rows):
        d = {n: None for n, _ in STAGED_FIELDS}
        d.update(frame_width=640, frame_height=480, ingestion_date="2024-10-01", row_in_file=i)
        d.update(r)
        full.append(d)
    cols = [n for n, _ in STAGED_FIELDS] + ["staging_file", "row_in_file"]
    return spark.createDataFrame([tuple(d[c] for c in cols) for d in full], SCHEMA)


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=batches)
def test_kept_plus_removed_is_input(spark, rows):
    df = frame(spark, rows)
    audit = {(r.staging_file, r.reason): r.rows for r in cleaning.cleaning_audit(df).collect()}
    assert sum(audit.values()) == len(rows)
    kept = sum(v for (_, reason), v in audit.items() if reason == "kept")
    assert kept == cleaning.transform_detections(df).count()
    for f in {r["staging_file"] for r in rows}:
        assert sum(v for (g, _), v in audit.items() if g == f) == sum(1 for r in rows if r["staging_file"] == f)


@SETTINGS
@given(rows=batches)
def test_repartitioning_changes_nothing(spark, rows):
    df = frame(spark, rows)
    assert rows_of(cleaning.transform_detections(df.repartition(5))) == rows_of(cleaning.transform_detections(df))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.one_of(st.none(), st.integers(min_value=-3, max_value=6).map(float),
                                 st.floats(min_value=-1e6, max_value=1e6)), min_size=0, max_size=30))
def test_exact_quantiles_match_linear_interpolation(spark, values):
    import numpy as np

    from sightline.operators.profiling import exact_quantiles

    df = spark.createDataFrame([("g", v) for v in values], "column string, value double")
    got = exact_quantiles(df, ["column"], [0.0, 0.25, 0.5, 0.75, 1.0]).collect()
    present = [v for v in values if v is not None]
    if not present:
        assert got == []
        return
    want = np.percentile(np.array(present), [0, 25, 50, 75, 100], method="linear")
    r = got[0]
    assert r.n == len(present)
    for i, w in enumerate(want):
        assert math.isclose(r[f"q{i}"], w, rel_tol=1e-9, abs_tol=1e-6)
