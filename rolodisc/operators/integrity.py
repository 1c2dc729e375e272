"""Table-wide integrity constraint checks for any tables that have a ``TableSpec``.

The checks take *lines*: rows with a ``line_id`` and the name of their table in ``target_table``.
Primary keys, unique values and foreign keys are normalized to *constraint keys* with a common
schema, so a single join or aggregation covers every table. A primary key may consist of one or two
integer columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.functions.rules import per_table_expr, stored_value_expr, too_long
from rolodisc.operators.joins import prefilter, skew_join, union_all
from rolodisc.schema import Tables, TableSpec, get_parent_specs
from rolodisc.sources.scratch import stage, stage_and_count

# The scope is a table name for primary and foreign keys, and "table.column" for unique values. The
# ids come first because Spark sorts fastest when the leading column has high cardinality.
CONSTRAINT_KEY_COLUMNS = ["first_id", "second_id", "scope", "text"]
KEY_RULES = ("primary_key", "unique", "foreign_key")


class Rule(NamedTuple):
    """A declared rule, checked by a row-level predicate (``broken_if``) or a constraint key (``mark``)."""

    name: str
    column: str
    broken_if: str | None = None
    scope: str | None = None
    mark: str | None = None


def declared_rules(spec: TableSpec) -> Iterator[Rule]:
    """Yield a table's rules with the SQL that checks them."""
    yield Rule(
        "primary_key",
        ",".join(spec.key),
        scope=spec.name,
        mark=_constraint_key_expr(*spec.key),
    )
    for field in spec.fields:
        if field.required:
            yield Rule("not_null", field.name, broken_if=f"{field.name} IS NULL")
        if field.max_length:
            yield Rule("length", field.name, broken_if=too_long(field))
        if field.unique:
            scope = f"{spec.name}.{field.name}"
            yield Rule(
                "unique",
                field.name,
                scope=scope,
                mark=_constraint_key_expr(text=field.name),
            )
        if field.parent:
            yield Rule(
                "foreign_key",
                field.name,
                scope=field.parent,
                mark=_constraint_key_expr(field.name),
            )


def feed_lines(feed: DataFrame, verb: str, specs: Sequence[TableSpec]) -> DataFrame:
    """Filter a feed by verb and target table. Redelivered lines are not deduplicated."""
    is_target_table = F.col("target_table").isin([spec.name for spec in specs])
    return feed.filter((F.col("verb") == verb) & is_target_table)


def as_lines(
    df: DataFrame, spec: TableSpec, line_id_expr: str = "CAST(NULL AS BIGINT)"
) -> DataFrame:
    """Convert a table's rows to lines; ``line_id_expr`` is the SQL that identifies a row."""
    cast_exprs = [
        f"CAST({field.name if field.name in df.columns else 'NULL'} AS {field.data_type})"
        for field in spec.fields
    ]
    lines = df.selectExpr(line_id_expr, f"'{spec.name}'", *cast_exprs)
    return lines.toDF("line_id", "target_table", *spec.columns)


def marks(
    lines: DataFrame, specs: Sequence[TableSpec], rule_names: Sequence[str], *keep: str
) -> DataFrame:
    """Return one row per line and constraint key for the given rules, with ``rule_name`` and ``column_name``.

    Keys that contain a null are dropped, as they cannot conflict and require no parent row.
    """

    def build_key_structs(spec: TableSpec) -> list[str]:
        return [
            f"struct({_rule_label_expr(rule)}, '{rule.scope}' AS scope, {rule.mark})"
            for rule in declared_rules(spec)
            if rule.name in rule_names
        ]

    return lines.selectExpr(*keep, _explode_line_expr(specs, build_key_structs)).dropna(
        subset=CONSTRAINT_KEY_COLUMNS
    )


def to_stored_form(lines: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Normalize unique text columns for storage, nulling values that exceed the length limit."""
    for spec in specs:
        for field in spec.fields:
            if field.unique and field.max_length:
                value_expr = f"""CASE WHEN target_table != '{spec.name}' THEN {field.name}
                                 WHEN NOT {too_long(field)} THEN {stored_value_expr(field)} END"""
                lines = lines.withColumn(field.name, F.expr(value_expr))
    return lines


def with_holders(
    batch_keys: DataFrame,
    tables: Tables,
    specs: Sequence[TableSpec],
    rule_names: Sequence[str],
) -> DataFrame:
    """Add ``is_stored`` and ``claims`` to the constraint keys returned by ``marks``.

    ``is_stored`` is true if a table already contains the key under one of ``rule_names``.
    ``claims`` counts its occurrences in the batch as a primary key or unique value. For a batch of
    moderate size the tables are scanned, not shuffled.
    """
    batch_keys, key_count = stage_and_count(batch_keys)
    stored = union_all(
        tables[spec.name].selectExpr(
            f"struct('{rule.scope}' AS scope, {rule.mark}) AS mark"
        )
        for spec in specs
        for rule in declared_rules(spec)
        if rule.name in rule_names
    )
    stored = prefilter(
        stored.selectExpr("mark.*", "NULL AS rule_name"),
        batch_keys,
        CONSTRAINT_KEY_COLUMNS,
        key_count,
    )
    key_usage = (
        stored.unionByName(batch_keys.select(*CONSTRAINT_KEY_COLUMNS, "rule_name"))
        .groupBy(CONSTRAINT_KEY_COLUMNS)
        .agg(
            F.expr("any(rule_name IS NULL) AS is_stored"),
            F.expr("count_if(rule_name != 'foreign_key') AS claims"),
        )
    )
    return skew_join(batch_keys, key_usage, CONSTRAINT_KEY_COLUMNS)


def check_not_null(lines: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Return one row per line and required column that is null."""
    violations = _row_faults(lines, specs, ["not_null"])
    return violations.selectExpr(
        "line_id", "target_table AS table_name", "column_name"
    ).distinct()


def check_length(lines: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Return one row per line and column that exceeds its length limit, ignoring trailing spaces."""

    def build_length_structs(spec: TableSpec) -> list[str]:
        return [
            f"""struct('{field.name}' AS column_name, length(rtrim({field.name})) AS text_length,
                       {field.max_length} AS max_length)"""
            for field in spec.fields
            if field.max_length
        ]

    lengths = lines.selectExpr(
        "line_id",
        "target_table AS table_name",
        _explode_line_expr(specs, build_length_structs),
    )
    return lengths.filter("text_length > max_length").distinct()


def check_primary_key(
    lines: DataFrame, specs: Sequence[TableSpec], tables: Tables
) -> DataFrame:
    """Return one row per incoming primary key that is duplicated in the batch or already stored."""
    row_key = per_table_expr(
        specs,
        lambda spec: f"concat_ws(',', {', '.join(CONSTRAINT_KEY_COLUMNS[: len(spec.key)])})",
    )
    return _clashes(lines, specs, tables, "primary_key").selectExpr(
        "target_table AS table_name",
        f"{row_key} AS row_key",
        "line_count",
        "first_line_id",
        "is_stored",
    )


def check_unique(
    lines: DataFrame, specs: Sequence[TableSpec], tables: Tables
) -> DataFrame:
    """Return one row per incoming unique-column value that is duplicated in the batch or already stored."""
    return _clashes(to_stored_form(lines, specs), specs, tables, "unique").selectExpr(
        "target_table AS table_name",
        "column_name",
        "text AS clash_value",
        "line_count AS offer_count",
        "is_stored",
    )


def check_foreign_key(
    lines: DataFrame, specs: Sequence[TableSpec], tables: Tables
) -> DataFrame:
    """Return one row per line and foreign key whose parent row is neither stored nor in the batch."""
    batch_keys = marks(
        lines, specs, ["primary_key", "foreign_key"], "line_id", "target_table"
    )
    return (
        with_holders(batch_keys, tables, get_parent_specs(specs), ["primary_key"])
        .filter("claims = 0 AND NOT is_stored")
        .selectExpr(
            "line_id",
            "target_table AS table_name",
            "column_name",
            "scope AS parent_table",
            "first_id AS missing_id",
        )
        .distinct()
    )


def find_violations(lines: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Return one row per line and violated rule. ``lines`` must contain all rows of all tables.

    Only the constraint keys are shuffled to find duplicates and orphaned foreign keys. The full
    rows are then joined to just those keys.
    """
    row_violations = _row_faults(lines, specs, ["not_null", "length"])
    keyed_lines = marks(lines, specs, KEY_RULES, "*")
    key_counts = keyed_lines.groupBy(CONSTRAINT_KEY_COLUMNS).agg(
        F.expr("count_if(rule_name != 'foreign_key') AS holders")
    )
    key_violations = skew_join(
        keyed_lines, stage(key_counts.filter("holders != 1")), CONSTRAINT_KEY_COLUMNS
    )
    key_violations = key_violations.filter(
        "holders = 0 OR rule_name != 'foreign_key'"
    ).select(row_violations.columns)
    return row_violations.union(key_violations).withColumnRenamed(
        "target_table", "table_name"
    )


def count_violations(
    violations: DataFrame, lines: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    """Count the rows checked and the violations per declared rule, including rules with none."""
    rule_structs = ", ".join(
        f"struct('{spec.name}' AS table_name, {_rule_label_expr(rule)})"
        for spec in specs
        for rule in declared_rules(spec)
    )
    rules = lines.sparkSession.sql(f"SELECT inline(array({rule_structs}))")
    row_counts = (
        lines.groupBy("target_table").count().toDF("table_name", "rows_checked")
    )
    violation_counts = violations.groupBy(rules.columns).agg(
        F.expr("count(*) AS violations")
    )
    return (
        rules.join(row_counts, "table_name", "left")
        .join(violation_counts, rules.columns, "left")
        .fillna(0)
    )


def _row_faults(
    lines: DataFrame, specs: Sequence[TableSpec], rule_names: Sequence[str]
) -> DataFrame:
    """Return one row per line and violated row-level rule in ``rule_names``."""

    def build_check_structs(spec: TableSpec) -> list[str]:
        return [
            f"struct({_rule_label_expr(rule)}, {rule.broken_if} AS is_broken)"
            for rule in declared_rules(spec)
            if rule.name in rule_names
        ]

    return (
        lines.selectExpr("*", _explode_line_expr(specs, build_check_structs))
        .filter("is_broken")
        .drop("is_broken")
    )


def _explode_line_expr(
    specs: Sequence[TableSpec], build_structs: Callable[[TableSpec], list[str]]
) -> str:
    """Build SQL that explodes a line into one row per struct of its table, or a null row if it has none.

    ``inline_outer`` avoids the emptiness check that would make Spark build every array twice.
    """
    applicable_specs = [spec for spec in specs if build_structs(spec)]
    array_expr = per_table_expr(
        applicable_specs, lambda spec: f"array({', '.join(build_structs(spec))})"
    )
    return f"inline_outer({array_expr})"


def _clashes(
    lines: DataFrame, specs: Sequence[TableSpec], tables: Tables, rule_name: str
) -> DataFrame:
    batch_keys = (
        marks(lines, specs, [rule_name], "line_id", "target_table")
        .groupBy(*CONSTRAINT_KEY_COLUMNS, "target_table", "rule_name", "column_name")
        .agg(
            F.expr("count(DISTINCT line_id) AS line_count"),
            F.expr("min(line_id) first_line_id"),
        )
    )
    return with_holders(batch_keys, tables, specs, [rule_name]).filter(
        "is_stored OR line_count > 1"
    )


def _constraint_key_expr(
    first_id: str = "0", second_id: str = "0", *, text: str = "''"
) -> str:
    return f"bigint({first_id}) AS first_id, bigint({second_id}) AS second_id, string({text}) AS text"


def _rule_label_expr(rule: Rule) -> str:
    return f"'{rule.name}' AS rule_name, '{rule.column}' AS column_name"
