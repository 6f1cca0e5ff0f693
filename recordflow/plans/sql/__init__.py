"""Reference SQL for the jobs, one file per job, named after it.

Each file states in DuckDB SQL what its job returns, over views named after
the input tables. The tests run both and compare the rows; SQL exists only for
jobs whose result SQL can state without simplifying them. Steps that several
jobs share are in ``shared``; ``{name}`` in a file stands for ``shared/name.sql``.
"""

from __future__ import annotations

import re
from importlib import resources


def _read(*path: str) -> str:
    return resources.files(__name__).joinpath(*path).read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return re.sub(r"\{([a-z_]+)\}", lambda m: _read("shared", f"{m[1]}.sql").rstrip(), _read(f"{name}.sql"))


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
