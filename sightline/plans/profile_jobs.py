"""Profiling jobs over the survey, frame and revenue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import profiling as pr
from sightline.session import new_run_dir, read_table, table_path
from sightline.sources.files import read_csv_inferred, write_parquet_result

SURVEY = "fitness_survey"
SURVEY_NUMERIC = ["Age", "Education", "Usage", "Fitness", "Income", "Miles"]
SURVEY_TEXT = ["Product", "Gender", "MaritalStatus"]


def survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SURVEY)


def run_table_info(spark, data_dir):
    """Survey table shape: per column its type, non-null count, and the row and column counts."""
    return pr.table_info(survey(spark, data_dir))


def run_describe_numeric(spark, data_dir):
    """Count, mean, sample deviation, min, exact quartiles and max of each numeric survey column."""
    return pr.describe_numeric(survey(spark, data_dir), SURVEY_NUMERIC)


def run_describe_categorical(spark, data_dir):
    """Count, distinct count, commonest value and its frequency of each text survey column."""
    return pr.describe_categorical(survey(spark, data_dir), SURVEY_TEXT)


def run_distinct_counts(spark, data_dir):
    """Exact distinct non-null values of every survey column."""
    return pr.distinct_counts(survey(spark, data_dir))


def run_value_counts(spark, data_dir):
    """Count and share of each value of each text survey column."""
    return pr.value_counts(survey(spark, data_dir), SURVEY_TEXT)


def run_duplicate_count(spark, data_dir):
    """Rows, distinct rows and rows repeating an earlier row in the survey table."""
    return pr.duplicate_count(survey(spark, data_dir))


def run_column_skewness(spark, data_dir):
    """Bias-corrected sample skewness of each numeric survey column."""
    return pr.column_skewness(survey(spark, data_dir), SURVEY_NUMERIC)


def run_box_stats(spark, data_dir):
    """Box-plot figures of age, income and miles per product."""
    return pr.box_stats(survey(spark, data_dir), "Product", ["Age", "Income", "Miles"])


def run_histogram(spark, data_dir):
    """Ten-bin equal-width histograms of age and miles, every bin listed."""
    return pr.histogram(survey(spark, data_dir), ["Age", "Miles"], bins=10)


def run_density(spark, data_dir):
    """Gaussian kernel density of miles on a 200-point grid."""
    return pr.density(survey(spark, data_dir), "Miles", points=200)


def run_correlation_matrix(spark, data_dir):
    """Pearson correlation of every pair of numeric survey columns, in long form."""
    return pr.correlation_matrix(survey(spark, data_dir), SURVEY_NUMERIC)


def run_group_means(spark, data_dir):
    """Mean of each numeric survey measure per product."""
    return pr.group_means(survey(spark, data_dir), "Product", SURVEY_NUMERIC)


def run_crosstab(spark, data_dir):
    """Row counts per (product, gender) pair."""
    return pr.crosstab(survey(spark, data_dir), "Product", "Gender")


def run_faceted_means(spark, data_dir):
    """Mean miles per product, gender and marital status with a 95% normal interval."""
    return pr.faceted_means(survey(spark, data_dir), ["Product", "Gender", "MaritalStatus"], "Miles")


def run_pair_density(spark, data_dir):
    """Joint age-by-income counts on a 10 x 10 grid, per product."""
    return pr.pair_density(survey(spark, data_dir), "Product", "Age", "Income")


def run_impute_median(spark, data_dir):
    """Survey rows with missing numbers set to the column median and missing text to 'Unknown'."""
    return pr.impute_median(survey(spark, data_dir), ["Age", "Income", "Miles"], ["Gender", "MaritalStatus"])


def run_one_hot(spark, data_dir):
    """Survey rows with each text column replaced by indicator columns (first sorted level dropped)."""
    return pr.one_hot(survey(spark, data_dir), SURVEY_TEXT)


def run_select_by_type(spark, data_dir):
    """The survey's numeric columns only, every row kept."""
    return pr.select_by_type(survey(spark, data_dir), "numeric")


def run_ranked_group_counts(spark, data_dir):
    """Counts per (marital status, product), ranked from most to least frequent."""
    return pr.ranked_group_counts(survey(spark, data_dir), "MaritalStatus", "Product")


def run_top_categories(spark, data_dir):
    """The five commonest education levels with their share of all rows, listed by level."""
    return pr.top_categories(survey(spark, data_dir), "Education", 5)


def run_counts_by_label(spark, data_dir):
    """Row counts per fitness level, sorted by level."""
    return pr.counts_by_label(survey(spark, data_dir), "Fitness")


def run_head_tail(spark, data_dir):
    """The first and last five frames by frame id, without pixel bytes."""
    frames = read_table(spark, data_dir, "video_frames")
    return pr.head_tail(frames, "frame_id", ["frame_id", "source_id", "frame_number", "captured_at"], 5)


def revenue_by_region(sales: DataFrame) -> DataFrame:
    """Mean revenue per region over positive revenue; regions compared exactly, null its own group."""
    return (sales.where(F.col("revenue") > 0)
            .groupBy("region").agg(F.avg(F.col("revenue").cast("double")).alias("avg_revenue")))


def revenue_job(spark: SparkSession, input_path: str, output_path: str, fmt: str = "csv") -> DataFrame:
    """Read sales records with inferred types, keep positive revenue, write mean revenue per region.

    The result replaces the contents of ``output_path`` (Parquet); it is returned read back.
    """
    sales = read_csv_inferred(spark, input_path) if fmt == "csv" else spark.read.format(fmt).load(input_path)
    write_parquet_result(revenue_by_region(sales), output_path)
    return spark.read.parquet(output_path)


def run_revenue_job(spark, data_dir):
    """Mean positive revenue per region, written as a Parquet result folder and read back."""
    out = new_run_dir(spark, "revenue_job")
    return revenue_job(spark, table_path(data_dir, "revenue_records"), f"{out}/avg_revenue", fmt="parquet")
