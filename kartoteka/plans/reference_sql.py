"""Reference SQL of the jobs whose result plain SQL can state, one ``sql/<job>.sql`` file per job.

The statements are written for DuckDB over the same tables, each registered as a view under its table name,
and serve as an independent statement of what the Spark job computes.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files(__package__).joinpath("sql")
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in sorted(folder.iterdir(), key=lambda e: e.name) if entry.name.endswith(".sql")}
