"""Load the reference SQL definitions of job outputs.

Each `.sql` file is stored next to the code that implements it and is written for DuckDB, over views named after the
feeds. A `{name}` placeholder references another definition. The tests compare Spark output with these definitions.
"""

import re
from pathlib import Path


def load_sql_definition(name: str, *extra_dirs: Path) -> str:
    """Return the statement in `<name>.sql`, with referenced definitions inlined as subqueries."""
    (path,) = _find_sql_files(name, extra_dirs)
    return expand_sql_references(path.read_text(encoding="utf-8"), *extra_dirs)


def expand_sql_references(statement: str, *extra_dirs: Path) -> str:
    """Replace each `{name}` placeholder in `statement` with that definition as a subquery."""
    return re.sub(
        r"\{([a-z]\w*)\}",
        lambda match: f"(\n{load_sql_definition(match[1], *extra_dirs)})",
        statement,
    )


def has_sql_definition(name: str, *extra_dirs: Path) -> bool:
    """Return whether `<name>.sql` exists in this package or under `extra_dirs`."""
    return bool(_find_sql_files(name, extra_dirs))


def _find_sql_files(name: str, extra_dirs: tuple[Path, ...]) -> list[Path]:
    return [
        path
        for root in (Path(__file__).parent, *extra_dirs)
        for path in root.rglob(f"{name}.sql")
    ]
