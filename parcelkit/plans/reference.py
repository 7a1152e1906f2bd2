"""Reference SQL of the jobs, for checking them on a single-node SQL engine.

Each ``sql/<job>.sql`` states what the job of that name returns with its
default parameters, written in the plain join-then-group form (DuckDB
dialect), over views named after the input tables. The jobs compute the same
results with plans shaped for scale; comparing the two checks those rewrites.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{job name: SQL text}`` for every job that has reference SQL."""
    folder = resources.files("parcelkit.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
