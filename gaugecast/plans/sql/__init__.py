"""DuckDB SQL reference implementations of each deterministic plan with its default options.

The statements favour readability over speed, and the tests compare plan results against them. In
a file, `$name` expands to the statement of that name as a subquery. Statements in `parts/` are
shared steps; some read a relation defined by the including statement.
"""

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the function names of the plans that have a SQL statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load and expand a SQL statement. It expects views named after the input tables."""
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    return expand_references(path.read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Replace each `$name` placeholder with the named statement as a subquery."""
    template = Template(sql)
    return template.substitute(
        {name: f"(\n{load_statement(name)})" for name in template.get_identifiers()}
    )
