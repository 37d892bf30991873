"""Text helpers: identifiers, paths, event times and evidence names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event time formats found in device logs: ISO and month-first US style.
US_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"  # month, day, year, hour, minute

# Evidence images: '<folder>/<label>_infraccion_<yyyy-MM-dd_HH-mm-ss>.jpg'.
EVIDENCE_FOLDER = "capturas"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def detection_id(source_id="source_id", frame_number="frame_number") -> Column:
    """Frame identifier ``<source_id>_<frame_number>``; it names a frame, not an object."""
    return F.concat(_c(source_id), F.lit("_"), _c(frame_number).cast("string"))


def object_id(key=("source_type", "source_id", "frame_number", "class_id", "x_min", "y_min", "x_max",
                    "y_max")) -> Column:
    """A per-object identifier: the object key (source, frame, class and box) as a JSON array.

    Equal for equal keys, different for different ones, never null.
    ``detection_id`` names a frame, so a repeat-safe load keyed on it drops
    new objects of a frame already stored; keying on this id instead keeps them.
    """
    return F.to_json(F.array(*[F.col(c).cast("string") for c in key]))


def frame_time(frame_number="frame_number", fps: float = 30.0, supplied=None) -> Column:
    """Seconds since the source opened: a supplied time when present, else ``frame_number / fps``.

    Using frame position instead of the wall clock makes 10-second buckets
    independent of how fast the frames were processed.
    """
    derived = _c(frame_number).cast("double") / F.lit(float(fps))
    return derived if supplied is None else F.coalesce(_c(supplied).cast("double"), derived)


def source_basename(path) -> Column:
    """Text after the last backslash if there is one, else after the last slash, else the whole value."""
    p = _c(path)
    return (F.when(p.contains("\\"), F.substring_index(p, "\\", -1))
            .otherwise(F.substring_index(p, "/", -1)))


def normalize_path(c) -> Column:
    """Every backslash replaced by a slash; null stays null."""
    return F.translate(_c(c), "\\", "/")


def parse_event_time(c) -> Column:
    """Mixed-format event time text to ``timestamp_ntz``; unreadable text gives null.

    Accepts ``yyyy-MM-dd HH:mm:ss`` and month-first ``M/d/yyyy H:mm`` after
    trimming; no time zone is applied.
    """
    t = F.trim(_c(c))
    iso = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), t)
    us = F.when(t.rlike(US_TIME), F.regexp_replace(t, US_TIME, "$3-$1-$2 $4:$5:00"))
    return F.coalesce(iso, us).try_cast("timestamp_ntz")


def clock_instant(c) -> Column:
    """The instant that a time without zone names in UTC, whatever the session zone (for watermarks)."""
    since = _c(c) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_seconds(since.cast("interval second").cast("decimal(18,6)"))


def clock_time(c) -> Column:
    """The time without zone that an instant shows in UTC: the inverse of :func:`clock_instant`."""
    seconds = (F.unix_micros(_c(c)).cast("decimal(20,0)") / F.lit(1000000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def evidence_name(label, ts, folder: str = EVIDENCE_FOLDER) -> Column:
    """Evidence image path ``<folder>/<label>_infraccion_<yyyy-MM-dd_HH-mm-ss>.jpg``."""
    return F.concat(F.lit(folder + "/"), _c(label), F.lit("_infraccion_"),
                    F.translate(event_time_text(ts), " :", "_-"), F.lit(".jpg"))


def event_time_text(ts) -> Column:
    """A timestamp written as ``yyyy-MM-dd HH:mm:ss`` event text."""
    return F.substring(_c(ts).cast("string"), 1, 19)  # formatting would pass through the session zone


def round_half_even(c, places: int = 3) -> Column:
    """Round a double half to even on its scaled binary value, like pandas ``round``.

    ``rint(x * 10^p) / 10^p``: Spark's ``bround`` works on the exact decimal
    expansion instead and differs on values such as 0.0005 stored as 0.000499...
    """
    scale = float(10 ** places)
    return F.rint(_c(c) * F.lit(scale)) / F.lit(scale)


def round_half_up(c, places: int) -> Column:
    """Round half away from zero (SQL ``round``) to a number of places, as a double."""
    return F.round(_c(c).cast("double"), places)
