"""Reference SQL implementations of the queries, used to verify their results in tests.

Each `.sql` file is stored next to the code it describes and is written in straightforward DuckDB SQL,
without regard for scale. `{{name}}` includes the statement from `name.sql`.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql_definitions(*extra_package_dirs: Path) -> dict[str, str]:
    """Return all SQL statements keyed by name, with includes expanded into subqueries."""
    sql_files = [
        path
        for package_dir in (_PACKAGE_DIR, *extra_package_dirs)
        for path in package_dir.glob("*/*.sql")
    ]
    templates = {path.stem: path.read_text(encoding="utf-8") for path in sql_files}

    def expand_includes(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: f"(\n{expand_includes(match[1])})", templates[name]
        )

    return {name: expand_includes(name) for name in templates}
