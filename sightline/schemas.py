"""Column lists and schemas shared by every stage."""

from pyspark.sql import types as T

# The 28 columns of a staging run file, in file order.
STAGED_FIELDS = [
    ("detection_id", T.StringType()),
    ("source_type", T.StringType()),
    ("source_id", T.StringType()),
    ("frame_number", T.IntegerType()),
    ("class_id", T.IntegerType()),
    ("class_name", T.StringType()),
    ("confidence", T.DoubleType()),
    ("x_min", T.IntegerType()),
    ("y_min", T.IntegerType()),
    ("x_max", T.IntegerType()),
    ("y_max", T.IntegerType()),
    ("width", T.IntegerType()),
    ("height", T.IntegerType()),
    ("area_pixels", T.IntegerType()),
    ("frame_width", T.IntegerType()),
    ("frame_height", T.IntegerType()),
    ("bbox_area_ratio", T.DoubleType()),
    ("center_x", T.IntegerType()),
    ("center_y", T.IntegerType()),
    ("center_x_norm", T.DoubleType()),
    ("center_y_norm", T.DoubleType()),
    ("position_region", T.StringType()),
    ("dominant_color_name", T.StringType()),
    ("dom_r", T.IntegerType()),
    ("dom_g", T.IntegerType()),
    ("dom_b", T.IntegerType()),
    ("timestamp_sec", T.DoubleType()),
    ("ingestion_date", T.StringType()),
]
STAGED_COLUMNS = [name for name, _ in STAGED_FIELDS]
STAGED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STAGED_FIELDS])

# The staging file read as text: every column a string, typed later by the cast step.
STAGED_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in STAGED_COLUMNS])

# Columns added by feature engineering.
FEATURE_FIELDS = [
    ("is_large_object", T.ByteType()),
    ("is_high_conf", T.ByteType()),
    ("time_window_10s", T.IntegerType()),
]

# The warehouse fact table: staged columns (ingestion_date as timestamp) plus features.
WAREHOUSE_FIELDS = [
    (n, T.TimestampNTZType() if n == "ingestion_date" else t) for n, t in STAGED_FIELDS
] + FEATURE_FIELDS
WAREHOUSE_COLUMNS = [name for name, _ in WAREHOUSE_FIELDS]
WAREHOUSE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in WAREHOUSE_FIELDS])

# Identity of one detected object, used by deduplication.
DEDUP_KEY = [
    "source_type", "source_id", "frame_number", "class_id",
    "x_min", "y_min", "x_max", "y_max",
]

# Columns that must be present for a row to be usable (the frame id and box corners).
REQUIRED_COLUMNS = ["detection_id", "x_min", "y_min", "x_max", "y_max"]

INT_COLUMNS = [n for n, t in STAGED_FIELDS if isinstance(t, T.IntegerType)]
DOUBLE_COLUMNS = [n for n, t in STAGED_FIELDS if isinstance(t, T.DoubleType)]

# The six text fields of a zone-violation event, in log order.
EVENT_COLUMNS = ["dispositivo", "tipoinfraccion", "imagen", "ubicacion", "zonainteres", "fechahora"]
EVENT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in EVENT_COLUMNS])

# Raw detector output for one frame: one row per box.
RAW_DETECTION_SCHEMA = T.StructType([
    T.StructField("frame_id", T.LongType(), False),
    T.StructField("pos", T.IntegerType(), False),
    T.StructField("class_id", T.IntegerType(), True),
    T.StructField("confidence", T.FloatType(), True),
    T.StructField("x1", T.FloatType(), True),
    T.StructField("y1", T.FloatType(), True),
    T.StructField("x2", T.FloatType(), True),
    T.StructField("y2", T.FloatType(), True),
])

# A decoded frame: row-major BGR bytes, 3 per pixel.
FRAME_SCHEMA = T.StructType([
    T.StructField("frame_id", T.LongType(), False),
    T.StructField("source_type", T.StringType(), True),
    T.StructField("source_id", T.StringType(), True),
    T.StructField("frame_number", T.IntegerType(), True),
    T.StructField("timestamp_sec", T.DoubleType(), True),
    T.StructField("captured_at", T.TimestampNTZType(), True),
    T.StructField("dispositivo", T.StringType(), True),
    T.StructField("frame_width", T.IntegerType(), True),
    T.StructField("frame_height", T.IntegerType(), True),
    T.StructField("pixels", T.BinaryType(), True),
])
