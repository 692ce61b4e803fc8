"""Reference SQL for the jobs whose result can be stated in plain SQL.

Each ``sql/<job>.sql`` file computes what the job of the same name returns,
written independently over the raw tables (registered as views under their
table names).  The tests run both and compare the results as multisets.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map job name to its reference SQL text."""
    folder = resources.files("streamlens.plans").joinpath("sql")
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
