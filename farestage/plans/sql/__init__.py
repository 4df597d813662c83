"""DuckDB SQL reference implementations that the tests compare job results against.

Each file is named after its job and reads the input tables by name. ``@name`` references the result
of another file. The statements are written to be easy to verify, not to scale.
"""

import re
from importlib import resources


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def render_statement(name: str) -> str:
    """Load a SQL statement and recursively inline its ``@name`` references as subqueries."""
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"@(\w+)", lambda match: f"({render_statement(match[1])})", sql)
