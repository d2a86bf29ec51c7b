"""DuckDB SQL stating the expected rows of queries, kept beside the query code.

Each ``*.sql`` file in the library is named after the query it checks and runs
over the input tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

ROOT = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every SQL file in the package."""
    return {p.stem: p.read_text() for p in sorted(ROOT.rglob("*.sql"))}
