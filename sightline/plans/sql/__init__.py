"""Plain SQL statements of what several jobs compute, for checking them on another engine.

Each ``.sql`` file beside this module states one result over the raw tables
(registered as views under their table names).  Reports are written against
a ``warehouse`` relation; :func:`statement` prefixes the warehouse rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_WAREHOUSE_REPORTS = {
    "objects_per_class", "people_per_video", "mean_area_per_class",
    "objects_per_window", "detections_per_class", "class_time_profile", "load_manifest",
    "detection_summary", "person_context", "objects_together",
}


def text(name: str) -> str:
    """The raw text of one statement file."""
    return (_HERE / f"{name}.sql").read_text()


def _over(sql: str, where: str) -> str:
    return sql.replace(
        "FROM staged_detections",
        f"FROM (SELECT * FROM staged_detections WHERE {where}) AS staged_detections")


def _with(ctes: dict[str, str], body: str) -> str:
    """Prefix named relations to a statement, merging with its own WITH clause if it has one."""
    head = ",\n".join(f"{n} AS ({q})" for n, q in ctes.items())
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).lstrip()
    if body[:5].upper() == "WITH ":
        return f"WITH {head},\n{body[5:]}"
    return f"WITH {head}\n{body}"


def statement(name: str) -> str:
    """A complete statement for ``name`` over the raw tables."""
    if name in _WAREHOUSE_REPORTS:
        return _with({"warehouse": text("transform_detections")}, text(name))
    if name in ("frame_rollup", "annotation_overlay"):
        return _with({"detected": text("detect_objects")}, text(name))
    if name == "load_new_detections":
        by_file = (text("transform_detections")
                   .replace("SELECT lower(detection_id) AS detection_id,",
                            "SELECT staging_file, lower(detection_id) AS detection_id,")
                   .replace("PARTITION BY source_type,", "PARTITION BY staging_file, source_type,"))
        return _with({"warehouse_by_file": by_file}, text(name))
    if name == "existing_ids":
        latest = "(SELECT max(staging_file) FROM staged_detections)"
        before = _over(text("transform_detections"), f"staging_file < {latest}")
        last = _over(text("transform_detections"), f"staging_file = {latest}")
        return _with({"warehouse_before_latest": before, "warehouse_latest": last}, text("existing_ids"))
    return text(name)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
