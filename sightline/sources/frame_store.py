"""Frames kept in buckets by frame, so that jobs over pixels move boxes and events, never pixels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.session import check_place


def store_frames(frames: DataFrame, table: str, location: str, buckets: int) -> DataFrame:
    """Write frames as a catalog table whose files are dealt out by ``frame_id``, and read it back.

    A join of the table with boxes or events by ``frame_id`` then leaves the frames where they are: only the other
    side is shuffled.  Spark does so while ``buckets`` is at least ``spark.sql.shuffle.partitions``; choose it so that
    a bucket's frames are a few hundred megabytes.  The pixels move once, here.  An existing table of that name
    gets the frames as its new rows, and an error if it lies elsewhere.
    """
    spark = frames.sparkSession
    check_place(spark, table, location)
    (frames.repartition(buckets, "frame_id").write.mode("overwrite").format("parquet")
     .bucketBy(buckets, "frame_id").sortBy("frame_id").option("path", location).saveAsTable(table))
    return read_frames(spark, table)


def read_frames(spark: SparkSession, table: str) -> DataFrame:
    """The stored frames; passed to the pixel jobs like any other frames table."""
    return spark.table(table)
