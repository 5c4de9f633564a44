"""Reference SQL queries that define each job's expected output, in DuckDB's dialect.

A job's query is `sql/<job>.sql` next to its module. It is written for clarity, not for scale, and
the tests compare the job's output against it. A `$name` placeholder includes another SQL file from
the same directory or from `tripmill/sql`.
"""

import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template

_SHARED_SQL_DIR = Path(__file__).parent / "sql"


def get_job_sql(job: Callable) -> str | None:
    """Return the job's reference query over views named after the input tables, or None if absent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _render_template(path) if path.exists() else None


def get_shared_sql(name: str) -> str:
    """Return a rendered SQL fragment shared by the reference queries."""
    return _render_template(_SHARED_SQL_DIR / f"{name}.sql")


def _render_template(path: Path) -> str:
    template = Template(path.read_text(encoding="utf-8").strip())
    fragments = {}
    for name in template.get_identifiers():
        sibling = path.with_stem(name)
        fragments[name] = _render_template(
            sibling if sibling.exists() else _SHARED_SQL_DIR / sibling.name
        )
    return template.substitute(fragments)
