"""Reference DuckDB queries that define each job's expected output.

A job's query lives in ``sql/<job>.sql`` next to its module. It is written for clarity rather than
scale, and the tests compare the Spark job's output against it. A query may reference the source
tables and, by file name, the shared relations defined under ``plans/sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "plans" / "sql"
_READ_DATE_PATTERN = re.compile(r"read_date\(([\w.]+)\)")
_STRICT_CAST = (
    "(CASE WHEN {0} >= '0001' AND regexp_full_match({0}, "
    r"'\d\d\d\d-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') "
    "THEN try_cast({0} AS TIMESTAMP) END)"
)


def load_expected_sql(job: Callable, query_name: str | None = None) -> str | None:
    """Return a job's standalone reference query, or None if the job has no SQL equivalent.

    ``query_name`` selects another file in the same directory that covers a subset of the output columns.
    """
    path = (
        Path(inspect.getfile(job)).parent / "sql" / f"{query_name or job.__name__}.sql"
    )
    return build_standalone_sql(path.read_text()) if path.exists() else None


def build_standalone_sql(query: str) -> str:
    """Prepend the shared relations a query depends on as CTEs, and expand the ``read_date(column)`` macro."""
    shared_sql = {path.stem: path.read_text() for path in _SHARED_SQL_DIR.glob("*.sql")}
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in shared_sql and name not in ctes:
                collect_ctes(shared_sql[name])
                ctes[name] = f"{name} AS (\n{shared_sql[name]})"

    collect_ctes(query)
    if ctes:
        query = "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query}\n)"
    return _READ_DATE_PATTERN.sub(lambda match: _STRICT_CAST.format(match[1]), query)
