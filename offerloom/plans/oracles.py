"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state.

Each ``sql/<job>.sql`` file computes what the job of that name returns, over
the feed tables registered as views under their table names.  Tests compare
the Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text for every bundled statement."""
    folder = resources.files("offerloom.plans") / "sql"
    out = {}
    for f in sorted(folder.iterdir(), key=lambda p: p.name):
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
