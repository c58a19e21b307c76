"""Reference SQL (DuckDB dialect) for reports whose result plain SQL can state.

Each ``<query>.sql`` file computes, over the star tables registered as views
under their own names, what the Spark job of the same name returns. The test
suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
