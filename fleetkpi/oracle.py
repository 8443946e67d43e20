"""SQL twins of the reports, written for DuckDB over the same tables.

Each ``<report>.sql`` file sits beside the module that computes the report
and states its result over whole tables with default parameters. Tests run
both and compare; the twins are not used by the reports themselves.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = ("operators", "plans", "streaming")


def sql_twins() -> dict[str, str]:
    """Report name -> SQL text, for every ``.sql`` file in the library."""
    here = Path(__file__).parent
    return {p.stem: p.read_text() for folder in _FOLDERS for p in sorted((here / folder).glob("*.sql"))}
