"""DuckDB SQL stating what some queries return, used by the test suite.

Each ``<query>.sql`` file reads the source tables as views named after them
(``ad_log``, ``media_script``, ...). Only queries whose result SQL can state
exactly have a file.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
