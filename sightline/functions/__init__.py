"""Scalar Column functions: geometry, colour names, identifiers, paths and times."""
from sightline.functions.text import (
    detection_id, evidence_name, normalize_path, parse_event_time, round_half_even,
    source_basename,
)

__all__ = [
     "detection_id",
    "evidence_name", "normalize_path", "parse_event_time",
    "round_half_even", "source_basename",
]
