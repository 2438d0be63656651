"""Reference SQL queries, in the DuckDB dialect, that specify the expected job outputs.

Each spec is a ``.sql`` file next to its job, and the tests compare the job's output against it. Specs favor
readability over scalability. A ``{{name}}`` placeholder expands to the spec with that name.
"""

import re
from functools import cache
from pathlib import Path

_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_spec(name: str) -> bool:
    """Return whether a SQL spec with the given name exists."""
    return name in _find_sql_files()


def load_sql_spec(name: str) -> str:
    """Load a SQL spec and expand its placeholders. The query expects views named after the input tables."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _PLACEHOLDER_PATTERN.sub(lambda match: f"(\n{load_sql_spec(match[1])})", sql)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
