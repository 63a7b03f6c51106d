"""Plain SQL statements of what the queries return, used to test them on another engine.

Each statement is a DuckDB ``.sql`` file beside the code it describes. A line ``-- uses: a, b``
makes the statements of ``a.sql`` and ``b.sql`` available in it as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql_query(name: str) -> str:
    """The self-contained statement stored as ``<name>.sql``, over the standard tables."""
    statement = _find_sql_files()[name].read_text(encoding="utf-8")
    used = [
        part.strip()
        for line in _USES_PATTERN.findall(statement)
        for part in line.split(",")
    ]
    if not used:
        return statement
    tables = ",\n".join(f"{part} AS (\n{load_sql_query(part)})" for part in used)
    return f"WITH {tables}\nSELECT * FROM (\n{statement})\n"
