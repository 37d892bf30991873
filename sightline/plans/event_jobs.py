"""Event-log jobs: dedup, difference with the ledger, the loader run and the events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators import events as ev
from sightline.session import new_run_dir, read_table, same_place, stored_at, table_path
from sightline.sources import events_io

LOG = "violation_log"
LEDGER = "sent_ledger"
EVENTS_DB = "sightline_events"


def run_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct violation events with how many log rows carry each."""
    return ev.dedup_events(read_table(spark, data_dir, LOG))


def run_unsent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows the sent ledger does not hold (repeats kept)."""
    return ev.unsent_events(read_table(spark, data_dir, LOG), read_table(spark, data_dir, LEDGER))


def run_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event time text with its parsed timestamp."""
    return ev.event_times(read_table(spark, data_dir, LOG))


def run_daily_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct violation events per device, kind and calendar day."""
    return ev.daily_violations(read_table(spark, data_dir, LOG))


def run_violation_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of a device that follow each other closely, joined into incidents."""
    return ev.violation_incidents(read_table(spark, data_dir, LOG))


def run_evidence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged events whose evidence image is named wrongly or shared with another event."""
    return ev.evidence_audit(read_table(spark, data_dir, LOG))


def sync_events(spark: SparkSession, log_path: str, ledger_path: str, events_table: str,
                events_location: str, ledger_out: str, work_dir: str, fmt: str = "csv",
                ledger_fmt: str = "parquet", database_location: str | None = None,
                ledger_table: str | None = None) -> DataFrame:
    """One loader run: dedup the log, skip sent events, load the rest, write the advanced ledger.

    The new events are written once to ``work_dir`` (cutting the lineage), then
    appended with normalised paths to the external events table and added in
    raw form to the ledger, which is written to ``ledger_out`` (a new path: a
    ledger is never overwritten while it is being read).  The log is read as
    ``fmt``; the ledger is read and written as ``ledger_fmt``.  ``ledger_table``
    names a catalog table that always shows the current ledger (Parquet): once
    it exists the ledger is read where it lies, and ``ledger_path`` only serves
    the first run.  Returns the loaded rows as they went into the table.
    """
    if ledger_table:
        if ledger_fmt != "parquet":
            raise ValueError("a ledger with a catalog table is kept as Parquet")
        # A run that had switched the table before it was started again has no more need of the old ledger.
        current = stored_at(spark, ledger_table)
        if current and not same_place(current, ledger_out):
            ledger_path = current
    if ledger_out.rstrip("/") == ledger_path.rstrip("/"):
        raise ValueError("write the advanced ledger to a new path, not over the one being read")
    log, ledger = events_io.read_log_and_ledger(spark, log_path, ledger_path, fmt, ledger_fmt)
    # Each step leaves a marker in work_dir, so a run restarted with the same work_dir after a
    # failure resumes where it stopped; the append itself is repeatable, so no event is stored twice.
    raw_path = f"{work_dir}/loaded_raw"
    if not events_io.is_done(spark, f"{work_dir}/_decided"):
        ev.events_to_load(log, ledger).write.mode("overwrite").parquet(raw_path)
        events_io.mark_done(spark, f"{work_dir}/_decided")
    loaded_raw = spark.read.parquet(raw_path)
    events_io.create_events_table(spark, events_table, events_location, database_location)
    if not events_io.is_done(spark, f"{work_dir}/_appended"):
        events_io.append_events_once(spark, ev.normalize_event_paths(loaded_raw), events_table, events_location,
                                     work_dir)
        events_io.mark_done(spark, f"{work_dir}/_appended")
    if not events_io.is_done(spark, f"{work_dir}/_ledger"):
        ev.advance_ledger(ledger, loaded_raw).write.mode("overwrite").format(ledger_fmt).save(ledger_out)
        events_io.mark_done(spark, f"{work_dir}/_ledger")
    if ledger_table:
        events_io.switch_ledger(spark, ledger_table, ledger_out)
    return ev.normalize_event_paths(loaded_raw)


def _run_sync(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    run = new_run_dir(spark, "sync_events")
    table = f"{EVENTS_DB}.events_{run.rsplit('/', 1)[-1]}"
    loaded = sync_events(spark, table_path(data_dir, LOG), table_path(data_dir, LEDGER), table,
                         f"{run}/events_table", f"{run}/ledger", run, fmt="parquet", database_location=f"{run}/db",
                         ledger_table=f"{table}_sent")
    return loaded, f"{table}_sent"


def run_sync_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One loader run over the log and ledger tables; the loaded rows with normalised paths."""
    return _run_sync(spark, data_dir)[0]


def run_advance_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sent ledger after one loader run, by the table that names the current one."""
    return spark.table(_run_sync(spark, data_dir)[1])


def run_load_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the external delimited events table and append every log row, normalised; read it back."""
    run = new_run_dir(spark, "event_table")
    table = f"{EVENTS_DB}.events_{run.rsplit('/', 1)[-1]}"
    events_io.create_events_table(spark, table, f"{run}/events_table", f"{run}/db")
    events_io.append_events(spark, ev.normalize_event_paths(read_table(spark, data_dir, LOG)), table)
    return spark.table(table)
