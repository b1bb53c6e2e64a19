"""DuckDB statements of what the warehouse reports return, for testing the Spark jobs.

Each query's SQL lives in ``sql/<query>.sql`` and is appended to the shared
warehouse chain in ``sql/warehouse_model.sql`` (plus the detection CTEs for
the visual reports).  The input tables are DuckDB views named like the
Parquet tables.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")
_NEEDS_DETECTIONS = {"visual_classes", "weekly_visual_classes", "detection_coverage"}


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    skip = {"warehouse_model", "kept_detections"}
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem not in skip)


def reference_sql(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    parts = [(_DIR / "warehouse_model.sql").read_text()]
    if name in _NEEDS_DETECTIONS:
        parts.append((_DIR / "kept_detections.sql").read_text())
    parts.append((_DIR / f"{name}.sql").read_text())
    return "\n".join(parts)
