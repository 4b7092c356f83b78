"""Reference DuckDB SQL for cross-checking Spark query results.

Each package stores its statements in ``sql/<name>.sql``. They read the input tables as views and
assume the UTC time zone. A first-line directive such as ``-- uses: a, b as c`` includes statement
``a`` as a CTE of the same name, and statement ``b`` as a CTE named ``c``.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"
_SQL_PATHS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether ``name`` has reference SQL. Approximate queries and ML models have none."""
    return name in _SQL_PATHS


def load_sql(name: str) -> str:
    """Load a SQL statement, recursively inlining its dependencies as CTEs."""
    sql = _SQL_PATHS[name].read_text(encoding="utf-8")
    if not sql.startswith(_USES_DIRECTIVE):
        return sql
    header, _, body = sql.partition("\n")
    dependencies = [
        dep.split() for dep in header.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    ctes = ",\n".join(f"{dep[-1]} AS (\n{load_sql(dep[0])})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
