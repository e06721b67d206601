"""Reference SQL definitions of the queries.

Each package's ``sql`` directory holds a DuckDB statement over the input tables for every query
that can be expressed in SQL. The statements favour clarity over speed and serve as an
independent check of the Spark jobs. ``{{name}}`` expands to the shared fragment ``sql/parts/name.sql``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definitions() -> dict[str, str]:
    """Return the SQL statements keyed by query name, with shared fragments expanded."""
    fragments = {
        path.stem: path.read_text().strip()
        for path in _PACKAGE_DIR.glob("*/sql/parts/*.sql")
    }

    def expand(template: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: expand(fragments[match[1]]), template
        )

    return {
        path.stem: expand(path.read_text())
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }
