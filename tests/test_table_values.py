"""Values of table summaries, of the reports run together, and of tables combined by column name."""

import json

from conftest import duck_with_tables, rows_of
from sightline.operators import cleaning, profiling
from sightline.plans import detection_jobs as jobs
from sightline.sources.files import read_csv_inferred


def test_null_counts(spark):
    rows = [(1, float("nan"), None), (None, 2.0, ""), (3, None, "x"), (None, 1.0, None)]
    df = spark.createDataFrame(rows, "whole long, part double, text string")
    assert rows_of(cleaning.null_counts(df)) == [("part", 2), ("text", 2), ("whole", 2)]
    assert rows_of(cleaning.null_counts(df.where("false"))) == [("part", 0), ("text", 0), ("whole", 0)]


def test_approx_distinct_counts_are_near(spark, data_dir):
    con = duck_with_tables(data_dir, ["staged_detections"])
    got = dict(jobs.run_approx_distinct_counts(spark, data_dir).collect())
    assert len(got) == 5
    for column, about in got.items():
        exact = con.sql(f"SELECT count(DISTINCT {column}) FROM staged_detections").fetchall()[0][0]
        assert abs(about - exact) <= 0.05 * exact
    none = profiling.approx_distinct_counts(spark.createDataFrame([(None,)], "a string"))
    assert rows_of(none) == [("a", 0.0)]


def test_csv_types_are_inferred(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,n,share\nx,1,0.5\n\"y, z\",2,\n")
    df = read_csv_inferred(spark, str(tmp_path))
    assert dict(df.dtypes) == {"name": "string", "n": "int", "share": "double"}
    assert rows_of(df) == [("x", 1, 0.5), ("y, z", 2, None)]
