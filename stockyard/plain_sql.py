"""Reference DuckDB SQL for each job, used by the tests to verify its result.

A job's query is stored as ``sql/<job>.sql`` in the job's package and is written for clarity rather
than scale. A ``-- include <package>/<name>`` line expands to the shared fragment of that name.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"^-- include (\w+)/(\w+)$", re.MULTILINE)


def load_plain_sql(job: Callable) -> str | None:
    """Load a job's reference SQL, or return None if it has none.

    The query uses the job's default parameters and expects the exported files as views.
    """
    package = job.__module__.rpartition(".")[0]
    return _read(package, job.__name__) if package else None


def _read(package: str, name: str) -> str | None:
    sql_file = resources.files(package) / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    sql = sql_file.read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: _read(f"{__package__}.{match[1]}", match[2]), sql
    )
