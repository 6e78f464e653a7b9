"""Reference SQL statements that define the expected result of each query.

Each package stores them in its ``sql`` folder. They use the DuckDB dialect and are not optimized for scale.
The tests run them against the input tables and compare the results with Spark's.
"""

import re
from pathlib import Path

_PACKAGE_ROOT = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load_statement(name: str) -> str:
    """Load ``<package>/sql/<name>.sql``, expanding each ``{{other}}`` include into a subquery."""
    (path,) = _PACKAGE_ROOT.glob(f"*/sql/{name}.sql")
    return expand_includes(path.read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` in ``sql`` with the named statement in parentheses."""
    return _INCLUDE.sub(lambda match: f"(\n{load_statement(match[1])})", sql)


def list_statement_names() -> set[str]:
    """Return the names of all reference SQL statements."""
    return {path.stem for path in _PACKAGE_ROOT.glob("*/sql/*.sql")}
