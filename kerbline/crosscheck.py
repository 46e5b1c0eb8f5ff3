"""Reference SQL for cross-checking query results in DuckDB.

Each package stores its statements in ``sql/<query>.sql``. They read the landed tables as views of
the same names, and favour clarity over speed. A ``-- uses: a, b`` directive includes other
statements as CTEs. Each has the form ``[package/]name[ as alias]``; the package defaults to
``sources``.
"""

import re
from importlib import resources

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_DEPENDENCY_PATTERN = re.compile(r"(?:(\w+)/)?(\w+)(?: as (\w+))?")


def build_reference_sql(package: str, name: str) -> str:
    """Build self-contained SQL for the query ``name`` in a package such as ``reports``."""
    sql = (
        resources.files(f"kerbline.{package}")
        .joinpath(f"sql/{name}.sql")
        .read_text("utf-8")
    )
    ctes = [
        f"{alias or dep_name} AS (\n{build_reference_sql(dep_package or 'sources', dep_name)})"
        for dep_package, dep_name, alias in _DEPENDENCY_PATTERN.findall(
            ", ".join(_USES_DIRECTIVE_PATTERN.findall(sql))
        )
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})\n" if ctes else sql


def has_reference_sql(package: str, name: str) -> bool:
    """Check whether the query has reference SQL. Estimates and models have no exact reference."""
    return resources.files(f"kerbline.{package}").joinpath(f"sql/{name}.sql").is_file()
