"""Reference implementations of the jobs in DuckDB SQL, used by tests to verify the results.

Each statement is a file in the ``sql`` folder next to its job. It can read the landing tables and
the results of any statements declared as dependencies in its ``-- uses:`` line.
"""

import re
from pathlib import Path

from houselights.functions.text import WHITE_SPACE

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def _json_field_macro(sql_type: str, *json_types: str) -> str:
    """Build a macro that extracts a JSON field, giving null unless its type is in `json_types`."""
    type_check = f"json_type({{0}}, {{1}}) IN ({', '.join(map(repr, json_types))})"
    return f"CASE WHEN {type_check} THEN try_cast(json_extract_string({{0}}, {{1}}) AS {sql_type}) END"


# SQL macros, invoked in statements as ``@name(arguments)``.
_MACROS = {
    "text": _json_field_macro("VARCHAR", "VARCHAR"),
    "integer": _json_field_macro("BIGINT", "BIGINT", "UBIGINT"),
    "number": _json_field_macro("DOUBLE", "BIGINT", "UBIGINT", "DOUBLE"),
    "boolean": _json_field_macro("BOOLEAN", "BOOLEAN"),
    "id": _json_field_macro("VARCHAR", "VARCHAR", "BIGINT", "UBIGINT"),
    "rounded": "({0} // {1} + floor(({0} % {1}) / {1} + 0.5)::BIGINT)",
    "trim": f"trim({{0}}, '{WHITE_SPACE}')",
    "digits": "regexp_full_match({0}, '[0-9]{{1,18}}')",
    "local": "timezone('Europe/London', timezone('UTC', {0}))",
    "json": "CASE WHEN json_valid({0}) THEN {0}::JSON END",
    "instant": (
        "CASE WHEN regexp_full_match({0}, '[0-9-]{{10}}T[0-9:.]+(Z|[+-][0-9:]+)')"
        " THEN timezone('UTC', try_cast({0} AS TIMESTAMPTZ)) END"
    ),
}


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_SQL_FILES)


def _expand_macro(call: re.Match) -> str:
    return _MACROS[call[1]].format(*call[2].split(", "))


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            _collect_dependencies(dependency, ctes)
    ctes[name] = re.sub(r"@(\w+)\(([^()]+)\)", _expand_macro, sql)


def render_statement(name: str) -> str:
    """Render the named statement as a single query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
