"""Cleaning of staged detections: typing, row rules, dedup, normalisation and features.

Every step is a ``DataFrame -> DataFrame`` function built from native
expressions, so the whole chain compiles into whole-stage generated code.
The only shuffle is deduplication, which is a hash aggregation with a
map-side partial step: a key repeated on many rows (a re-staged run, a hot
camera) is folded to one row per task before anything moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.functions.text import round_half_even
from sightline.schemas import (
    DEDUP_KEY, DOUBLE_COLUMNS, INT_COLUMNS, REQUIRED_COLUMNS, STAGED_COLUMNS, WAREHOUSE_COLUMNS,
)

# Defaults of the cleaning rules and features.
MIN_CONFIDENCE = 0.5
HIGH_CONFIDENCE = 0.7
LARGE_OBJECT_RATIO = 0.3
TIME_BUCKET_SECONDS = 10
ROUNDED_COLUMNS = ["bbox_area_ratio", "center_x_norm", "center_y_norm", "timestamp_sec"]

# Reasons a staged row can be charged to, in rule order.
REASONS = ["null_key", "invalid_box", "bad_confidence", "low_confidence", "duplicate", "kept"]

# Arrival order of rows in the staging tables: file name, then line within the file.
STAGING_ORDER = ["staging_file", "row_in_file"]


def _to_double(c: str, dtype: T.DataType) -> str:
    d = f"CAST({c} AS DOUBLE)" if isinstance(dtype, T.NumericType) else f"TRY_CAST(CAST({c} AS STRING) AS DOUBLE)"
    # NaN and infinities are not measurements: they become null (Spark holds NaN above infinity).
    return f"CASE WHEN abs({d}) < DOUBLE('Infinity') THEN {d} END"


def _to_int(c: str, dtype: T.DataType) -> str:
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return f"CAST({c} AS INT)"
    if isinstance(dtype, T.StringType):
        # Plain integer text takes the cheap direct cast; '12.0' and friends go through double.
        return f"COALESCE(TRY_CAST({c} AS INT), TRY_CAST(TRY_CAST({c} AS DOUBLE) AS INT))"
    d = _to_double(c, dtype)
    return f"CASE WHEN abs({d}) < 2147483648D THEN CAST({d} AS INT) END"


def coerce_staged(df: DataFrame) -> DataFrame:
    """Give the staged columns their types; a value that does not parse becomes null.

    Integers are read through double (``'12.0'`` is 12), NaN becomes null and
    every other column passes unchanged.  On typed input this is a no-op.
    The expressions are SQL text, which is much quicker to build than columns
    and counts where small files are cleaned one by one.  They are kept short:
    Spark puts all columns of a text file into one method, and the JVM only
    compiles methods of up to 8000 bytes.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        c = f"`{name}`"
        if name in INT_COLUMNS:
            c = f"{_to_int(c, types[name])} AS {c}"
        elif name in DOUBLE_COLUMNS:
            c = f"{_to_double(c, types[name])} AS {c}"
        out.append(c)
    return df.selectExpr(*out)


def has_required(df_cols: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in df_cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def valid_box() -> Column:
    return (F.col("x_min") < F.col("x_max")) & (F.col("y_min") < F.col("y_max"))


def confidence_in_range() -> Column:
    c = F.col("confidence")
    return c.isNull() | ((c >= 0) & (c <= 1))


def confident(threshold: float = MIN_CONFIDENCE) -> Column:
    return F.coalesce(F.col("confidence") >= F.lit(threshold), F.lit(False))


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows missing the frame id or a box corner; other nulls stay."""
    return df.where(has_required())


def drop_invalid_boxes(df: DataFrame) -> DataFrame:
    """Keep boxes with ``x_min < x_max`` and ``y_min < y_max``; off-frame corners pass."""
    return df.where(valid_box())


def drop_bad_confidence(df: DataFrame) -> DataFrame:
    """Drop confidences outside [0, 1]; a null passes."""
    return df.where(confidence_in_range())


def min_confidence(df: DataFrame, threshold: float = MIN_CONFIDENCE) -> DataFrame:
    """Keep confidence ``>= threshold``; a null fails."""
    return df.where(confident(threshold))


def first_arrival(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first arriving row of each key.

    Implemented as ``min(struct(order..., row))`` per key: a hash aggregation
    whose partial step runs before the shuffle, so a heavily repeated key costs
    one row per map task, not one task holding all its copies.
    """
    payload = [c for c in df.columns if c not in key]
    arrival = ", ".join(f"`{c}` AS _o{i}" for i, c in enumerate(order))
    row = ", ".join(f"`{c}`" for c in payload)
    return (df.groupBy(*key).agg(F.expr(f"min(struct({arrival}, struct({row}) AS _row)) AS _first"))
            .select(*key, "_first._row.*")
            .select(*df.columns))


def dedup_detections(df: DataFrame, order: Sequence[str] = STAGING_ORDER,
                     key: Sequence[str] = DEDUP_KEY) -> DataFrame:
    """First row per (source, frame, class, box) in arrival order; confidence is not part of the key."""
    return first_arrival(df, key, order)


def normalize_detections(df: DataFrame) -> DataFrame:
    """Null class becomes ``unknown``; id lower-cased; ratio, centres and time rounded to 3 places."""
    repl = {
        "class_name": F.coalesce(F.col("class_name"), F.lit("unknown")),
        "detection_id": F.lower(F.col("detection_id")),
    }
    for c in ROUNDED_COLUMNS:
        repl[c] = round_half_even(F.col(c), 3)
    return df.withColumns(repl)


def ingestion_timestamp(c="ingestion_date") -> Column:
    """A ``yyyy-MM-dd`` run date as midnight of that date (timestamp without zone)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col.cast("string")).try_cast("date").cast("timestamp_ntz")


def feature_flags(df: DataFrame, large_ratio: float = LARGE_OBJECT_RATIO,
                  high_conf: float = HIGH_CONFIDENCE) -> DataFrame:
    """``is_large_object`` (ratio > 0.3) and ``is_high_conf`` (confidence >= 0.7) as 0/1 bytes."""
    return df.withColumns({
        "is_large_object": F.coalesce(F.col("bbox_area_ratio") > F.lit(large_ratio),
                                      F.lit(False)).cast("byte"),
        "is_high_conf": F.coalesce(F.col("confidence") >= F.lit(high_conf),
                                   F.lit(False)).cast("byte"),
    })


def time_bucket(df: DataFrame, seconds: int = TIME_BUCKET_SECONDS) -> DataFrame:
    """``time_window_10s``: 0 for images, otherwise ``floor(timestamp_sec / 10)``."""
    return df.withColumn(
        "time_window_10s",
        F.when(F.col("source_type") == "image", F.lit(0))
        .otherwise(F.floor(F.col("timestamp_sec") / F.lit(float(seconds))).cast("int")))


def clean_rows(df: DataFrame, threshold: float = MIN_CONFIDENCE) -> DataFrame:
    """The four row rules in order: required columns, valid box, confidence range, threshold."""
    return df.where(has_required() & valid_box() & confidence_in_range() & confident(threshold))


# Staged columns each derived warehouse column is computed from.
DERIVED_FROM = {
    "is_large_object": ["bbox_area_ratio"],
    "is_high_conf": ["confidence"],
    "time_window_10s": ["source_type", "timestamp_sec"],
}


def source_columns(columns: Sequence[str]) -> list[str]:
    """Staged columns needed to clean, dedup and produce the given warehouse columns."""
    need = set(REQUIRED_COLUMNS) | set(DEDUP_KEY) | {"confidence"}
    for c in columns:
        need.update(DERIVED_FROM.get(c, [c]))
    return [c for c in STAGED_COLUMNS if c in need]


def shape_warehouse(df: DataFrame, large_ratio: float = LARGE_OBJECT_RATIO,
                    high_conf: float = HIGH_CONFIDENCE, columns: Sequence[str] = WAREHOUSE_COLUMNS,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Normalise, type the run date, add flags and bucket; return ``keep`` and the warehouse columns asked for."""
    have = set(df.columns)
    repl = {}
    if "class_name" in have:
        repl["class_name"] = F.coalesce(F.col("class_name"), F.lit("unknown"))
    if "detection_id" in have:
        repl["detection_id"] = F.lower(F.col("detection_id"))
    for c in ROUNDED_COLUMNS:
        if c in have:
            repl[c] = round_half_even(F.col(c), 3)
    if "ingestion_date" in have:
        repl["ingestion_date"] = ingestion_timestamp()
    out = df.withColumns(repl)
    if "is_large_object" in columns or "is_high_conf" in columns:
        out = feature_flags(out, large_ratio, high_conf)
    if "time_window_10s" in columns:
        out = time_bucket(out)
    return out.select(*keep, *[c for c in WAREHOUSE_COLUMNS if c in columns])


def transform_detections(staged: DataFrame, order: Sequence[str] = STAGING_ORDER,
                         threshold: float = MIN_CONFIDENCE, large_ratio: float = LARGE_OBJECT_RATIO,
                         high_conf: float = HIGH_CONFIDENCE,
                         columns: Sequence[str] = WAREHOUSE_COLUMNS) -> DataFrame:
    """Staged rows to warehouse rows: clean, dedup by first arrival, normalise, type, add features.

    ``order`` names the arrival-order columns (they are dropped from the
    result).  ``columns`` narrows the output to the warehouse columns a
    consumer reads; only the staged columns those need (plus the rule and key
    columns) are read, so a report scans a third of the table, not all of it.
    """
    src = source_columns(columns)
    typed = coerce_staged(staged.select(*src, *[c for c in order if c not in src]))
    kept = dedup_detections(clean_rows(typed, threshold), order)
    return shape_warehouse(kept, large_ratio, high_conf, columns)


def transform_per_file(staged: DataFrame, file_col: str = "staging_file",
                       order: Sequence[str] = STAGING_ORDER,
                       threshold: float = MIN_CONFIDENCE,
                       columns: Sequence[str] = WAREHOUSE_COLUMNS) -> DataFrame:
    """Like :func:`transform_detections`, but each staging file is cleaned and deduplicated alone.

    The file column is kept in front of the warehouse columns.
    """
    src = source_columns(columns)
    typed = coerce_staged(staged.select(*dict.fromkeys([*src, file_col, *order])))
    kept = first_arrival(clean_rows(typed, threshold), [file_col, *DEDUP_KEY], order)
    return shape_warehouse(kept, columns=columns, keep=[file_col])


def failing_rule(threshold: float = MIN_CONFIDENCE) -> Column:
    """Name of the first row rule a typed staged row fails, or ``passed``."""
    return (F.when(~has_required(), "null_key")
            .when(~valid_box(), "invalid_box")
            .when(~confidence_in_range(), "bad_confidence")
            .when(~confident(threshold), "low_confidence")
            .otherwise("passed"))


def kept_rows(staged: DataFrame, order: Sequence[str] = STAGING_ORDER,
              threshold: float = MIN_CONFIDENCE) -> DataFrame:
    """Typed staged rows that pass every rule and arrive first for their key (arrival columns kept)."""
    cols = list(dict.fromkeys([*STAGED_COLUMNS, *order]))
    return dedup_detections(clean_rows(coerce_staged(staged.select(*cols)), threshold), order)


def cleaning_audit(staged: DataFrame, file_col: str = "staging_file",
                   order: Sequence[str] = STAGING_ORDER,
                   threshold: float = MIN_CONFIDENCE, kept: DataFrame | None = None) -> DataFrame:
    """Rows per (staging file, reason): the first rule each row fails, a later duplicate, or kept.

    Kept plus removed equals the input.  Duplicates per file are the rows that
    passed every rule minus the rows the dedup kept from that file.  ``kept``
    may pass in the dedup result of the same rows, so a load and its audit
    share one dedup pass.
    """
    cols = list(dict.fromkeys([*STAGED_COLUMNS, file_col, *order]))
    typed = coerce_staged(staged.select(*cols))
    tagged = typed.withColumn("reason", failing_rule(threshold))
    by_reason = tagged.groupBy(file_col, "reason").agg(F.count(F.lit(1)).alias("rows"))
    if kept is None:
        kept = first_arrival(tagged.where(F.col("reason") == "passed").select(*DEDUP_KEY, *order),
                             DEDUP_KEY, order)
    kept = kept.groupBy(file_col).agg(F.count(F.lit(1)).alias("kept"))
    passed = by_reason.where(F.col("reason") == "passed").select(file_col, F.col("rows").alias("passed"))
    split = (passed.join(kept, file_col, "left")
             .select(file_col, F.coalesce("kept", F.lit(0)).alias("kept"), "passed")
             .select(file_col, F.explode(F.array(
                 F.struct(F.lit("kept").alias("reason"), F.col("kept").cast("long").alias("rows")),
                 F.struct(F.lit("duplicate").alias("reason"),
                          (F.col("passed") - F.col("kept")).cast("long").alias("rows")))).alias("r"))
             .select(file_col, "r.reason", "r.rows"))
    return (by_reason.where(F.col("reason") != "passed").unionByName(split)
            .where(F.col("rows") > 0)
            .withColumnRenamed(file_col, "staging_file")
            .select("staging_file", "reason", F.col("rows").cast("long").alias("rows")))


def _is_null(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """Null cells per column (NaN counts as null), one row per column, zeros included."""
    fields = df.schema.fields
    agg = df.agg(*[F.count_if(_is_null(f.name, f.dataType)).alias(f"c{i}") for i, f in enumerate(fields)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.col(f"c{i}").cast("long").alias("nulls"))
        for i, f in enumerate(fields)]))
    return agg.select(stack.alias("s")).select("s.column", "s.nulls")


def null_summary(df: DataFrame) -> DataFrame:
    """One row: whether any cell is null, null cells, total cells and their percentage."""
    fields = df.schema.fields
    per_row = sum((_is_null(f.name, f.dataType).cast("long") for f in fields), F.lit(0).cast("long"))
    agg = df.agg(F.sum(per_row).alias("nulls"), F.count(F.lit(1)).alias("n"))
    ncols = len(fields)
    total = (F.col("n") * F.lit(ncols)).cast("long")
    nulls = F.coalesce(F.col("nulls"), F.lit(0)).cast("long")
    return agg.select(
        (nulls > 0).alias("has_nulls"),
        nulls.alias("null_cells"),
        total.alias("total_cells"),
        F.when(total > 0, F.lit(100.0) * nulls / total).otherwise(F.lit(0.0)).alias("null_pct"))


def staging_lag(staged: DataFrame, file_col: str = "staging_file") -> DataFrame:
    """Per staging run: when it was written (from its name), the run dates it carries, and the lag.

    A run file is named ``detections_<yyyyMMdd_HHmmss>.csv``; ``lag_days`` is
    the days between the newest run date of its rows and the day the file was
    written, so a run staged again or written late stands out.  Names that do
    not carry a stamp give a null write time.
    """
    stamp = F.regexp_extract(F.col(file_col), r"(\d{8}_\d{6})", 1)
    written = F.try_to_timestamp(F.when(stamp != "", stamp), F.lit("yyyyMMdd_HHmmss")).cast("timestamp_ntz")
    day = F.trim(F.col("ingestion_date").cast("string")).try_cast("date")
    g = staged.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("rows"), F.min(day).alias("first_run_date"), F.max(day).alias("last_run_date"),
        F.first(written).alias("written_at"))
    return g.select(F.col(file_col).alias("staging_file"), "written_at", "rows", "first_run_date",
                    "last_run_date",
                    F.datediff(F.to_date("written_at"), F.col("last_run_date")).alias("lag_days"))
