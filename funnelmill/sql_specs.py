"""Loader for the reference SQL that specifies each job's output.

Each ``.sql`` file is stored next to the job it describes. It is a deliberately naive DuckDB
implementation that ignores scalability, so it shares no optimizations with the Spark code
tested against it.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_REGEX = re.compile(r"\$\{(\w+)\}")


def load_sql_spec(name: str, *search_dirs: Path) -> str:
    """Load ``<name>.sql``, recursively replacing each ``${other}`` include with the contents of ``<other>.sql``.

    Searches ``search_dirs`` first, then the package directory.
    """
    path = _find_spec_path(name, search_dirs)
    if path is None:
        raise FileNotFoundError(f"there is no {name}.sql")
    return _INCLUDE_REGEX.sub(
        lambda match: load_sql_spec(match[1], *search_dirs),
        path.read_text(encoding="utf-8"),
    )


def has_sql_spec(name: str, *search_dirs: Path) -> bool:
    return _find_spec_path(name, search_dirs) is not None


def _find_spec_path(name: str, search_dirs: tuple[Path, ...]) -> Path | None:
    return next(
        (
            path
            for folder in (*search_dirs, _PACKAGE_DIR)
            for path in folder.rglob(f"{name}.sql")
        ),
        None,
    )
