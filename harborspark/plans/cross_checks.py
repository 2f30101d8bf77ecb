"""Reference queries in DuckDB SQL for cross-checking plan output.

The SQL favours clarity over scalability. A file in ``sql/`` can declare dependencies on other files
with a directive such as ``-- uses: accepted_messages AS sensor_readings, detect_anomalies``.
"""

import re
from importlib.resources import files

USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def has_cross_check(plan_name: str) -> bool:
    """Return whether the plan has a reference query."""
    return _sql_path(plan_name).is_file()


def load_cross_check_sql(plan_name: str) -> str:
    """Build the plan's reference query, inlining its dependencies as CTEs.

    The query expects views named after the dataset's tables.
    """
    ctes: dict[str, str] = {}

    def add_cte(query_name: str, alias: str) -> None:
        sql = _sql_path(query_name).read_text(encoding="utf-8")
        for directive in USES_DIRECTIVE_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                dep_name, _, dep_alias = dependency.partition(" AS ")
                add_cte(dep_name, dep_alias or dep_name)
        ctes.setdefault(alias, sql)

    add_cte(plan_name, plan_name)
    definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {plan_name}"


def _sql_path(name: str):
    return files(__package__) / "sql" / f"{name}.sql"
