"""Reference DuckDB SQL for the queries, run on the same tables to verify the Spark jobs.

The statements favor readability over performance. A statement declares its dependencies in a
``-- uses: a, b`` line.
"""

import re
from importlib.resources import files


def statement(name: str) -> str:
    """Return the SQL in ``<name>.sql`` with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
