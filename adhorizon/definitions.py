"""DuckDB reference queries for validating the Spark jobs' exact results against a second engine.

Each file in ``plans/sql`` and ``streaming/sql`` defines one result. It may select from the raw tables
and reference other definitions by file name.
"""

import re
from importlib import resources


def _load_definitions() -> dict[str, str]:
    folders = (
        resources.files("adhorizon") / package / "sql"
        for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text()
        for folder in folders
        for file in folder.iterdir()
    }


def build_sql_query(name: str) -> str:
    """Build a single query over the raw tables for the named result, with its dependencies as CTEs."""
    definitions = _load_definitions()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", definitions[cte_name]):
            if dependency in definitions and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{definitions[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
