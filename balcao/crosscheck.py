"""Reference implementations of the exact queries in DuckDB SQL, used to validate Spark's results.

Each package stores these definitions in its ``sql`` folder, one file per result. A file can select from the exports,
the feeds, or any other definition by name. The ``later_`` prefix evaluates a definition against the next exports;
the ``merged_`` prefix evaluates it against the cleaned tables after the feeds are merged.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"(?<=\bFROM |\bJOIN )\w+")
_VARIANT_PREFIXES = ("later_", "merged_")


@cache
def definitions() -> dict[str, str]:
    """Return the SQL of every definition, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a definition, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in _TABLE_NAME_PATTERN.findall(_get_definition_sql(cte_name)):
            if dependency not in ctes and _get_definition_sql(dependency):
                add_cte(dependency)
        ctes[cte_name] = _get_definition_sql(cte_name)

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _get_definition_sql(name: str) -> str | None:
    for prefix in _VARIANT_PREFIXES:
        if name not in definitions() and (
            base_sql := definitions().get(name.removeprefix(prefix))
        ):
            return _TABLE_NAME_PATTERN.sub(
                lambda match, prefix=prefix: _resolve_variant_name(prefix, match[0]),
                base_sql,
            )
    return definitions().get(name)


@cache
def _resolve_variant_name(prefix: str, name: str) -> str:
    """Return a table's variant name for ``prefix``, or ``name`` if neither it nor any dependency has a variant."""
    if prefix == "later_" and name.startswith("raw_"):
        return prefix + name.removeprefix("raw_")
    depends_on_variant = any(
        _resolve_variant_name(prefix, dep) != dep
        for dep in _TABLE_NAME_PATTERN.findall(definitions().get(name, ""))
    )
    return (
        prefix + name if depends_on_variant or prefix + name in definitions() else name
    )
