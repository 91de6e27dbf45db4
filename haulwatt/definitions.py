"""Reference SQL definitions of the job results, in DuckDB's dialect.

The queries live in ``sql/`` next to the jobs, one file per result, and are written for clarity rather than
scale. A file that starts with ``-- uses: a, b`` reads the results of those other files as tables.
The warehouse tables must exist under their own names, and the time zone must be UTC.
"""

from __future__ import annotations

import re
from importlib.resources import files

from haulwatt.catalog import JOB_PACKAGES, discover_jobs


def _read_sql_sources() -> dict[str, str]:
    sql_files = (
        file for package in JOB_PACKAGES for file in (files(package) / "sql").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def _resolve_dependencies(name: str, sources: dict[str, str]) -> list[str]:
    """Return a SQL file's transitive dependencies in topological order."""
    header = re.match(r"-- uses: (.+)", sources[name])
    direct_deps = header[1].split(", ") if header else []
    return list(
        dict.fromkeys(
            node
            for dep in direct_deps
            for node in (*_resolve_dependencies(dep, sources), dep)
        )
    )


def load_all() -> dict[str, str]:
    """Return a self-contained query for each job whose result can be expressed exactly in SQL."""
    sources = _read_sql_sources()

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sources[cte]})"
            for cte in (*_resolve_dependencies(name, sources), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in discover_jobs() if name in sources}
