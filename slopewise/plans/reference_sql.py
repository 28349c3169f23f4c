"""DuckDB SQL that states what each query returns, kept beside the queries
as ``<query>.sql`` files in this folder. Tests run them over the same tables
and compare the results with the Spark jobs."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
