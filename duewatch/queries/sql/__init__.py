"""Reference implementations of the queries in plain DuckDB SQL, not designed to scale.

Tests compare each query with its reference statement. A file may start with a ``-- uses:``
directive that lists the statements it depends on, each optionally aliased with ``as``.
"""

from __future__ import annotations

from importlib.resources import files

_USES_DIRECTIVE = "-- uses: "


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` with its dependencies as CTEs, to run against views of the tables."""
    ctes: dict[str, str] = {}

    def add_cte(source: str, alias: str) -> None:
        sql = files(__name__).joinpath(f"{source}.sql").read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.partition("\n")[0].removeprefix(_USES_DIRECTIVE).split(", ")
            ):
                add_cte(dependency.split()[0], dependency.split()[-1])
        ctes.setdefault(alias, sql)

    add_cte(name, name)
    definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
