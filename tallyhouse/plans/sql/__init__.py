"""Reference implementations of the queries in DuckDB SQL, used to verify the Spark jobs.

Each file is one SELECT over views named after the extracts. A ``-- uses: a, b`` directive makes ``a.sql`` and
``b.sql`` available to it as tables. The statements favour obvious correctness over performance.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    return (files(__name__) / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained statement for a SQL file, inlining its dependencies as common table expressions."""
    ctes = (
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    directives = (
        line.removeprefix(_USES_DIRECTIVE)
        for line in _read_sql(name).splitlines()
        if line.startswith(_USES_DIRECTIVE)
    )
    direct_deps = [
        dep.strip() for directive in directives for dep in directive.split(",")
    ]
    return [
        *(
            resolved_dep
            for dep in direct_deps
            for resolved_dep in _resolve_dependencies(dep)
        ),
        name,
    ]


def _read_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
