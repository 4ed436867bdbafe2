"""Reference implementations of the exact queries in plain DuckDB SQL.

The SQL favours readability and omits blocking, pre-aggregation and skew handling. The tests validate the
Spark queries against it. Each file declares its dependencies in a line such as ``-- uses: a, links_of(b)``,
where ``links_of(b)`` is ``links_of.sql`` with ``b`` substituted for ``{input}``, and is named ``links_of_b``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def has_definition(name: str) -> bool:
    return (SQL_DIR / f"{name}.sql").exists()


def resolve_definition_steps(name: str) -> dict[str, str]:
    """Return the SQL for ``name`` and its dependencies, keyed by step name, in topological order (``name`` last)."""
    steps: dict[str, str] = {}

    def add_step(reference: str) -> str:
        step_name = reference.replace("(", "_").rstrip(")")
        if step_name not in steps:
            file_name, _, argument = reference.removesuffix(")").partition("(")
            sql = (SQL_DIR / f"{file_name}.sql").read_text(encoding="utf-8")
            sql = sql.replace("{input}", add_step(argument)) if argument else sql
            for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
                for dependency in dependencies.split(", "):
                    add_step(dependency)
            steps[step_name] = sql
        return step_name

    add_step(name)
    return steps


def definition(name: str) -> str:
    """Build a self-contained SQL statement over ``dump_lines``, ``dump_chunks`` and ``infobox_triples``."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{sql})"
        for step, sql in resolve_definition_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
