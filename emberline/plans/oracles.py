"""Reference SQL for the queries whose result SQL can state.

Each ``sql/<query>.sql`` file is DuckDB SQL over the stored tables (as views
under their table names) that returns what the query of the same name
computes. Tests compare the Spark jobs with them.

Some results hold evidence JSON with averages and deviations whose last
digit depends on summation order; their files start with a ``-- compare:``
line, and they are compared with the JSON parsed and numbers rounded rather
than as exact text.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")
TOLERANT_MARK = "-- compare:"


def all_oracles() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}


def tolerant_oracles() -> set[str]:
    return {name for name, sql in all_oracles().items() if sql.startswith(TOLERANT_MARK)}


def oracle_queries() -> dict[str, str]:
    """Oracles whose results equal the queries' results value for value."""
    return {n: s for n, s in all_oracles().items() if not s.startswith(TOLERANT_MARK)}
