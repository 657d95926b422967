"""Reference SQL implementations of the jobs, in the DuckDB dialect.

The queries live in the ``sql`` directory next to each job's code, read the inputs as views of the
same name, and serve as an independent check of the Spark plans. ``${name}`` expands to the contents
of ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Load the named query and recursively expand its includes."""
    return re.sub(
        r"\$\{(\w+)}",
        lambda match: load_plain_sql(match[1]),
        _SQL_FILES[name].read_text(),
    )
