"""Profiling jobs compared with plain SQL over the survey, frame and revenue tables."""

import os

import pytest

from conftest import assert_same, data_root, duck_with_tables
from sightline.operators import profiling
from sightline.plans import profile_jobs as jobs
from sightline.plans import sql

CASES = [
    "table_info", "describe_numeric", "describe_categorical", "distinct_counts", "value_counts",
    "duplicate_count", "column_skewness", "box_stats", "histogram", "density", "correlation_matrix",
    "group_means", "crosstab", "faceted_means", "pair_density", "impute_median", "select_by_type",
    "ranked_group_counts", "top_categories", "counts_by_label", "head_tail", "revenue_job",
]
TABLES = ["fitness_survey", "video_frames", "revenue_records"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, name, folder):
    d = os.path.join(data_root(), folder)
    con = duck_with_tables(d, TABLES)
    fn = getattr(jobs, f"run_{name}")
    assert_same(fn(spark, d), con, sql.statement(name), tol=1e-9)


def test_one_hot_levels(spark, data_dir):
    from pyspark.sql import functions as F
    df = jobs.survey(spark, data_dir)
    out = jobs.run_one_hot(spark, data_dir)
    for c in jobs.SURVEY_TEXT:
        levels = sorted(r[0] for r in df.where(F.col(c).isNotNull()).select(c).distinct().collect())
        made = [x for x in out.columns if x.startswith(c + "_")]
        names = []
        for v in levels[1:]:  # names that differ in case alone cannot stand side by side
            same = sum(n.lower() == v.lower() for n in levels[1:levels.index(v)])
            names.append(f"{c}_{v}" + (f"_{same + 1}" if same else ""))
        assert made == names
    assert out.count() == df.count()


def test_one_hot_can_be_written_when_levels_differ_in_case(spark, tmp_path):
    df = spark.createDataFrame([("Female", 1), ("FEMALE", 2), ("Male", 3), (None, 4)], "g string, g_male int")
    out = profiling.one_hot(df, ["g"], drop_first=False)
    out.write.parquet(str(tmp_path / "t"))
    back = spark.read.parquet(str(tmp_path / "t"))
    assert back.columns == ["g_male", "g_FEMALE", "g_Female_2", "g_Male_2"] and back.count() == 4


def test_columns_without_values_keep_their_row(spark):
    df = spark.createDataFrame([(None, None)], "a string, n double")
    assert [tuple(r) for r in profiling.describe_categorical(df, ["a"]).collect()] == [("a", 0, 0, None, None)]
    assert [tuple(r) for r in profiling.describe_categorical(df.limit(0), ["a"]).collect()] == [("a", 0, 0, None, None)]
    assert profiling.describe_numeric(df.limit(0), ["n"]).first()["count"] == 0
    assert profiling.approx_quartiles(df, ["n"]).first()["n"] == 0


def test_box_stats_send_the_statistics_to_the_values(spark, tmp_path):
    # Few distinct values: a small file, but many rows.
    spark.range(200_000).selectExpr("'a' AS kind", "id % 101 AS x").write.parquet(str(tmp_path / "t"))
    out = profiling.box_stats(spark.read.parquet(str(tmp_path / "t")), "kind", ["x"])
    row = out.first()
    assert (row["q1"], row["median"], row["q3"], row["whisker_high"], row["outliers"]) == (25, 50, 75, 100, 0)
    sent = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].split("BroadcastExchange")[1:]
    assert sent and not any("Generate explode" in part for part in sent)
