"""DuckDB statements that state the results of the jobs that need no HTML reading.

Each ``.sql`` file beside this module runs over the input tables registered
as views under their table names; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

import os

_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")

NAMES = [
    "page_health",
    "duplicate_captures",
    "late_arrivals",
    "seed_urls",
    "image_format_audit",
    "capture_durations",
    "page_scan",
    "listing_health_daily",
]


def statement(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def statements() -> dict[str, str]:
    return {name: statement(name) for name in NAMES}
