"""Reference DuckDB SQL for the queries, which the tests use to verify Spark's results.

Each statement is in the `sql` folder next to the query's module and is named after its function.
A `$name` placeholder expands to the contents of `name.sql`. This folder holds the shared fragments.
"""

import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template

_PACKAGE_ROOT = Path(__file__).parent.parent


def equivalent_sql(query: Callable) -> str | None:
    """Return the query's SQL over views named after the tables, or None if it has no SQL form."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _render_template(path) if path.exists() else None


def _render_template(path: Path) -> str:
    lines = path.read_text(encoding="utf-8").splitlines()
    template = Template("\n".join(line for line in lines if not line.startswith("--")))
    fragments = {
        name: next(_PACKAGE_ROOT.rglob(f"{name}.sql"))
        for name in template.get_identifiers()
    }
    return template.substitute(
        {name: _render_template(fragment) for name, fragment in fragments.items()}
    )
