"""Load the DuckDB statements in ``sql/`` that define each query's expected result."""

import re
from importlib.resources import files

FOLDER = files(__package__) / "sql"


def has_statement(name: str) -> bool:
    return (FOLDER / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load ``sql/<name>.sql`` and expand its subquery placeholders."""
    return expand_subqueries((FOLDER / f"{name}.sql").read_text())


def expand_subqueries(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the parenthesized query in ``sql/<name>.sql``."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)
