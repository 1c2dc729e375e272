"""SQL expressions generated from table specs.

Most operate on multi-table input, where each row names its destination in ``target_table`` and
holds its values in columns named after that table's fields. This lets a single scan validate the
constraints of all tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from rolodisc.schema import Field, TableSpec

# Constraint types, in order of precedence when reporting a violation.
RULES = ("not_null", "length", "primary_key", "unique", "foreign_key")


def too_long(field: Field, value: str | None = None) -> str:
    """Return a predicate for text over ``max_length``, ignoring trailing spaces; false for null."""
    return f"coalesce(length(rtrim({value or field.name})) > {field.max_length}, false)"


def stored_value_expr(field: Field, value: str | None = None) -> str:
    """Return SQL that truncates text to ``max_length``. Valid text loses only trailing spaces."""
    value = value or field.name
    return f"substring({value}, 1, {field.max_length})" if field.max_length else value


def stored_column_exprs(spec: TableSpec) -> list[str]:
    """Return select expressions that convert a table's columns to their stored form."""
    return [f"{stored_value_expr(field)} AS {field.name}" for field in spec.fields]


def row_key(spec: TableSpec) -> str:
    """Return SQL that formats a row's key as comma-separated decimal values."""
    return f"concat_ws(',', {', '.join(spec.key)})"


def per_table_expr(
    specs: Iterable[TableSpec], build_expr: Callable[[TableSpec], str]
) -> str:
    """Return a CASE on ``target_table`` with one branch per spec; null for any other table."""
    branches = " ".join(f"WHEN '{spec.name}' THEN {build_expr(spec)}" for spec in specs)
    if not branches:
        raise ValueError("none of the tables declares such a rule")
    return f"CASE target_table {branches} END"


def value_violation_expr(specs: Iterable[TableSpec]) -> str:
    """Return SQL for the first row-level violation: 'not_null', 'length', or null if none."""

    def first_violation_expr(spec: TableSpec) -> str:
        missing = " OR ".join(
            f"{field.name} IS NULL" for field in spec.fields if field.required
        )
        overlong = " OR ".join(
            too_long(field) for field in spec.fields if field.max_length
        )
        return f"CASE WHEN {missing} THEN 'not_null' WHEN {overlong or 'false'} THEN 'length' END"

    return per_table_expr(specs, first_violation_expr)
