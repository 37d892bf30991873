"""DataFrame operators: cleaning, reports, events, zones, detections, pixels and profiling."""
