"""Reference SQL for the jobs whose result plain SQL can state.

Each ``reference_sql/<job>.sql`` file is written for DuckDB over the input tables
registered as views under their own names (``food_inspections``, ``address_points``,
...). The tests run a job and its reference SQL on the same data and compare results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("sanitas") / "reference_sql"
    out = {}
    for item in folder.iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
