"""Physical plan checks: native code only in cleaning and reports, one shuffle to clean, pruned scans."""

import re

import pytest

from sightline.plans import detection_jobs as dj
from sightline.plans import event_jobs as ej
from sightline.operators.cleaning import coerce_staged

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning|Exchange rangepartitioning|Exchange SinglePartition", text))


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*?>)(?:,|\s|$)", text)


@pytest.mark.parametrize("name", [
    "transform_detections", "objects_per_class", "people_per_video", "mean_area_per_class", "colors_per_class",
    "objects_per_window", "detections_per_class", "cleaning_audit", "class_time_profile", "load_manifest",
])
def test_no_python_in_cleaning_and_reports(spark, data_dir, name):
    text = plan_text(getattr(dj, f"run_{name}")(spark, data_dir))
    assert not any(p in text for p in PYTHON_NODES), text


def test_transform_shuffles_once(spark, data_dir):
    text = plan_text(dj.run_transform_detections(spark, data_dir))
    assert exchanges(text) == 1, text


def test_rules_reach_the_scan(spark, data_dir):
    text = plan_text(dj.run_transform_detections(spark, data_dir))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", text).group(1)
    for c in ("detection_id", "x_min", "y_min", "x_max", "y_max"):
        assert f"IsNotNull({c})" in pushed


def test_reports_read_only_what_they_need(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    full = plan_text(dj.run_transform_detections(spark, data_dir))
    narrow = plan_text(dj.run_objects_per_class(spark, data_dir))
    n_full = full.split("ReadSchema: struct<")[1].split(">")[0].count(":")
    n_narrow = narrow.split("ReadSchema: struct<")[1].split(">")[0].count(":")
    assert n_narrow < n_full / 2, (n_narrow, n_full)
    assert "dominant_color_name" not in narrow.split("ReadSchema: struct<")[1].split(">")[0]
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_event_difference_is_an_equi_join(spark, data_dir):
    text = plan_text(ej.run_unsent_events(spark, data_dir))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "LeftAnti" in text


def test_typed_values_of_staged_text(spark):
    texts = [" 12 ", "12.0", "-7.9", "1e3", "3000000000", "-2147483648", "NaN", "inf", "1e999", "x", "", None]
    rows = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "i int, x_min string, confidence string")
    got = [(r.x_min, r.confidence) for r in coerce_staged(rows).orderBy("i").collect()]
    assert got == [(12, 12.0), (12, 12.0), (-7, -7.9), (1000, 1000.0), (None, 3e9), (-2147483648, -2147483648.0),
                   *[(None, None)] * 6]
