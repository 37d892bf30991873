"""Generic file sources and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV file or folder with column types inferred from the data (one extra pass)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def write_parquet_result(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace a result folder with the DataFrame as Parquet; ``single_file`` coalesces to one file."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").parquet(path)
