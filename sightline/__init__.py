"""sightline: object-detection data on Spark.

Detections from images, videos and camera feeds are enriched, cleaned,
deduplicated and loaded into Parquet warehouse tables, then reported by
class, source, colour and time window.  Zone-violation events, the event
loader that ships them, pixel jobs over frame tables and table profiling
are offered as composable DataFrame and Structured Streaming operators.
"""

__version__ = "0.1.0"
