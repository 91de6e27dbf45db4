"""Reference DuckDB SQL queries that define the output of corpus jobs. They are written for clarity, not scale."""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files("haulwatt.llm") / "sql"

BENCHMARK_CONTAMINATION = (_SQL_DIR / "benchmark_contamination.sql").read_text(
    encoding="utf-8"
)
REPEATED_LINES = (_SQL_DIR / "repeated_lines.sql").read_text(encoding="utf-8")
