"""Reference SQL that specifies each query's expected result, in DuckDB's dialect.

Tests compare the Spark jobs against these readable, unoptimized definitions. Each is stored in the
``sql`` directory of the package that implements it; ``{{name}}`` includes another as a subquery.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def has_sql_spec(name: str) -> bool:
    return any(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))


def load_sql_spec(name: str) -> str:
    path = next(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise FileNotFoundError(f"No SQL statement named {name!r}")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql_spec(match[1])})",
        path.read_text(),
    )
