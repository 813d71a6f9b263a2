"""Reference SQL of the jobs, for DuckDB over the landed tables registered as
views under their table names.  Each file states in plain SQL what one job
returns; the test suite compares every job with its file.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def sql_text(name: str) -> str:
    """The text of ``<name>.sql`` in this folder; ``{other}`` in it stands for the query in ``other.sql``."""
    return re.sub(r"\{([a-z_]+)\}", lambda other: f"({sql_text(other[1])})", (_HERE / f"{name}.sql").read_text())


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
