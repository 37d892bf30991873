"""Session helpers: building a session and locating shared working storage."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "sightline",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffles and splits skewed partitions at
    run time; time is read and written without a zone (UTC session clock).
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Full-size frames are about 0.9 MB each: 256 of them per Arrow batch is about 230 MB.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def scale_settings(input_bytes: int, cores: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict:
    """Partition settings sized to the input, for ``build_session(extra=...)``.

    Scan splits of ``target_partition_bytes``; shuffle partitions so that each
    holds about that much of the input (at least two waves of the cores), left
    for adaptive execution to coalesce when a stage's output is smaller; skew
    splitting above five times the median partition.  For 100 TB on 1000
    executors of 8 cores this gives about 400,000 shuffle partitions of 256 MB.
    """
    shuffle = max(2 * cores, -(-int(input_bytes) // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job-written tables.

    Read from the session's ``spark.checkpoint.dir`` setting (or the context's
    checkpoint directory), else the session's warehouse folder, where Spark
    keeps managed tables.  A job never picks a machine-local folder itself.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir", None)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared directory for one run of a job."""
    return f"{shared_dir(spark)}/sightline/{job}/{uuid.uuid4().hex[:12]}"


def settle(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage for the passes that follow."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def same_place(a: str, b: str) -> bool:
    """Whether two paths name one folder; ``file:/x``, ``file:///x`` and ``/x`` do."""
    plain = lambda path: re.sub(r"^file:/+|^/+", "/", path).rstrip("/")
    return plain(a) == plain(b)


def stored_at(spark: SparkSession, table: str) -> str | None:
    """Where a catalog table keeps its rows; None if there is no such table."""
    if not spark.catalog.tableExists(table):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").select("data_type").collect()
    return rows[-1][0] if rows else None


def check_place(spark: SparkSession, table: str, location: str) -> None:
    """Raise if a table of this name keeps its rows elsewhere, so that a load can't end up among them."""
    place = stored_at(spark, table)
    if place is not None and not same_place(place, location):
        raise ValueError(f"table {table} lies at {place}, not at {location}; choose another table name")


def table_path(data_dir: str, name: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(data_dir, name))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files`` would), once per context.

    Jobs with Arrow-batched Python passes pickle functions by reference to
    this package; executors need it on their path.  Call it before building
    the pass: a Python function takes the list of shipped files when it is
    wrapped, not when it runs.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_sightline_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    fd, path = tempfile.mkstemp(prefix="sightline-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(path)
    sc._sightline_shipped = True
