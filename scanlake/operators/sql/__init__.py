"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file is one SELECT over the project's tables registered
as views under their names. The test suite runs the Spark query and the SQL
on the same tables and compares the rows.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
