"""Detection warehouse jobs over a folder of tables.

Each ``run_*`` function takes a session and the folder holding the tables and
returns a lazy DataFrame; jobs that load a warehouse write first and return
the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.text import source_basename
from sightline.operators import cleaning, profiling, reports
from sightline.operators.neighbours import BOX, FRAME_KEY, objects_together, person_context
from sightline.operators.tracks import object_tracks
from sightline.operators.warehouse_ops import existing_ids
from sightline.schemas import WAREHOUSE_COLUMNS
from sightline.session import read_table, settle

STAGED = "staged_detections"


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STAGED)


def warehouse_rows(spark: SparkSession, data_dir: str, columns=WAREHOUSE_COLUMNS) -> DataFrame:
    """The rows a full load of every staging file puts in the warehouse (only ``columns``)."""
    return cleaning.transform_detections(staged(spark, data_dir), columns=columns)


# Warehouse columns each report reads.
REPORT_COLUMNS = {
    "objects_per_class": ["detection_id", "class_id", "class_name"],
    "people_per_video": ["class_name", "source_type", "source_id"],
    "mean_area_per_class": ["class_name", "area_pixels", "bbox_area_ratio"],
    "colors_per_class": ["class_name", "dominant_color_name"],
    "objects_per_window": ["source_id", "source_type", "time_window_10s"],
    "detections_per_class": ["class_name"],
    "class_time_profile": ["source_type", "time_window_10s", "class_name", "detection_id", "source_id"],
    "load_manifest": ["time_window_10s"],
    "detection_summary": ["class_name", "source_type", "confidence", "frame_number"],
}


def report_input(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    return warehouse_rows(spark, data_dir, REPORT_COLUMNS[report])


def run_transform_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, dedup, normalise and type all staged detections (the 31 warehouse columns)."""
    return warehouse_rows(spark, data_dir)


def run_color_share_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw staging rows to the colour share per class in one job, without writing the table."""
    return reports.colors_per_class(report_input(spark, data_dir, "colors_per_class"))


def run_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per staging file charged to the first cleaning rule they fail, or kept."""
    return cleaning.cleaning_audit(staged(spark, data_dir))


def run_objects_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse report: frames (distinct detection ids) containing each class."""
    return reports.objects_per_class(report_input(spark, data_dir, "objects_per_class"))


def run_people_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse report: person sightings per video file."""
    return reports.people_per_video(report_input(spark, data_dir, "people_per_video"))


def run_mean_area_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse report: mean box area in pixels and as a frame share per class, largest share first."""
    return reports.mean_area_per_class(report_input(spark, data_dir, "mean_area_per_class"))


def run_colors_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse report: objects per class and dominant colour with each colour's share of its class."""
    return reports.colors_per_class(report_input(spark, data_dir, "colors_per_class"))


def run_objects_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse report: objects per source and 10-second bucket."""
    return reports.objects_per_window(report_input(spark, data_dir, "objects_per_window"))


def run_detections_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection rows per class name, most frequent first."""
    return reports.detections_per_class(report_input(spark, data_dir, "detections_per_class"))


def run_class_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects, frames and sources per 10-second bucket and class over video and camera sources."""
    return reports.class_time_profile(report_input(spark, data_dir, "class_time_profile"))


def run_load_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows to load per 10-second bucket and the 200-row insert batches each needs."""
    return reports.load_manifest(report_input(spark, data_dir, "load_manifest"))


def run_detection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the cleaned detections: counts, class and source lists, mean score, frames."""
    return reports.detection_summary(report_input(spark, data_dir, "detection_summary"))


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five warehouse reports over one load, as one long table (report, row as JSON)."""
    five = ["objects_per_class", "people_per_video", "mean_area_per_class", "colors_per_class",
            "objects_per_window"]
    cols = sorted({c for r in five for c in REPORT_COLUMNS[r]})
    # Cleaned once and written down, as every report reads the rows.
    return reports.reports_as_rows(reports.run_reports(settle(warehouse_rows(spark, data_dir, cols), "reports")))


def run_null_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the staged table has null cells (NaN included), how many, and their percentage."""
    return cleaning.null_summary(staged(spark, data_dir))


def run_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null cells (NaN included) per staged column."""
    return cleaning.null_counts(staged(spark, data_dir))


def run_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct class names of the staged rows."""
    return profiling.distinct_values(staged(spark, data_dir), "class_name")


def run_approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of the staged id, source, class, file and colour columns."""
    cols = ["detection_id", "source_id", "class_name", "staging_file", "dominant_color_name"]
    return profiling.approx_distinct_counts(staged(spark, data_dir), cols)


def run_approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of staged box area, area share, score and time."""
    cols = ["area_pixels", "bbox_area_ratio", "confidence", "timestamp_sec"]
    return profiling.approx_quartiles(staged(spark, data_dir), cols)


def run_source_basenames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct source path with the file name detection rows use as its id."""
    ids = staged(spark, data_dir).select("source_id").distinct()
    return ids.select("source_id", source_basename("source_id").alias("basename"))


def run_existing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeat-safe load's probe for the newest staging file against everything staged before it."""
    df = staged(spark, data_dir)
    latest = df.agg(F.max("staging_file")).first()[0]  # one scalar: the newest file name
    stored = cleaning.transform_detections(df.where(F.col("staging_file") < F.lit(latest)))
    batch = cleaning.transform_detections(df.where(F.col("staging_file") == F.lit(latest)))
    return existing_ids(batch, stored)


def run_person_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each detected person carries and how many objects are near them in the frame."""
    return person_context(cleaning.transform_detections(
        staged(spark, data_dir), columns=[*FRAME_KEY, "class_id", "class_name", *BOX]))


def run_objects_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which kinds of objects appear in the same frame, and how much more often than by chance."""
    return objects_together(cleaning.transform_detections(staged(spark, data_dir), columns=[*FRAME_KEY, "class_name"]))


def run_staging_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each staging run was written relative to the run dates of its rows."""
    return cleaning.staging_lag(staged(spark, data_dir))


def run_object_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each object followed through the frames of its video, so that individuals are counted."""
    rows = cleaning.transform_detections(staged(spark, data_dir), columns=["source_type", "source_id", "class_id", "frame_number", "confidence", *BOX])
    return object_tracks(rows.where("source_type = 'video'"))
