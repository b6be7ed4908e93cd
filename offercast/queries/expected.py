"""Reference DuckDB SQL that computes each query's expected result from the same tables.

The statements in `sql/` are written independently of the Spark plans and favour clarity over performance.
A `-- uses: a, b as c` directive declares dependencies on `a.sql` and on `b.sql`, the latter aliased as `c`.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_expected_sql(name: str) -> str:
    """Build the query for `sql/<name>.sql`, including its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(file_stem: str, alias: str) -> None:
        if alias in ctes:
            return
        statement = (files(__package__) / "sql" / f"{file_stem}.sql").read_text(
            encoding="utf-8"
        )
        for directive in _USES_PATTERN.findall(statement):
            for dependency in directive.split(", "):
                dependency_stem, _, dependency_alias = dependency.partition(" as ")
                add_cte(dependency_stem, dependency_alias or dependency_stem)
        ctes[alias] = statement

    add_cte(name, name)
    definitions = ",\n".join(
        f"{alias} AS (\n{statement})" for alias, statement in ctes.items()
    )
    return f"WITH\n{definitions}\nSELECT * FROM {name}"
