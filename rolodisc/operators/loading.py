"""Load incoming lines into related tables while enforcing all declared constraints.

Lines are validated in *units* that load atomically: statements or single lines. The result is
equivalent to validating the units sequentially, parent tables first and then by id, so a rejected
unit reserves no key and cannot satisfy a foreign key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.changes import Changes
from rolodisc.functions.rules import RULES, stored_column_exprs, value_violation_expr
from rolodisc.functions.text import multiset_fingerprint
from rolodisc.operators import integrity
from rolodisc.operators.conflicts import walk_conflicts, with_conflict_group
from rolodisc.operators.integrity import CONSTRAINT_KEY_COLUMNS, KEY_RULES
from rolodisc.operators.joins import anti_join_large_table, skew_join, union_all
from rolodisc.operators.ordering import assign_keys, get_max_key
from rolodisc.schema import Tables, TableSpec, generations, get_parent_specs
from rolodisc.sources.scratch import stage, stage_and_count

UNIT_COLUMNS = ["unit", "target_table"]
# Constraint keys that can affect a unit's outcome: all except valid, uncontested claims.
_AFFECTS_VERDICT = "is_hopeless OR is_contested OR NOT is_claim"


def insert_rows(
    tables: Tables, spec: TableSpec, df: DataFrame, last_key: int | None = None
) -> Changes:
    """Insert rows into one table as a single statement; see ``load_statements``.

    If the key column is missing, keys are generated in row value order starting after ``last_key``,
    which defaults to the highest stored key. Rejected rows go to ``rejected_<table>`` and, as with
    a database sequence, their keys are not reused.
    """
    key_col, last_keys = spec.key[0], {}
    if len(spec.key) == 1 and key_col not in df.columns:
        last_key = (
            get_max_key(tables[spec.name], key_col) if last_key is None else last_key
        )
        df, last_keys[spec.name] = assign_keys(df, key_col, df.columns, last_key)
    numbered_df, _ = assign_keys(df, "line_id", df.columns)
    lines = integrity.as_lines(numbered_df, spec, "line_id").selectExpr(
        "*", "1L AS statement_id"
    )
    changes = load_statements(tables, lines, [spec])
    changes.append[f"rejected_{spec.name}"] = changes.append.pop("rejected_lines")
    changes.last_keys = last_keys
    return changes


def load_new_statements(
    tables: Tables, lines: DataFrame, specs: Sequence[TableSpec]
) -> Changes:
    """Load the statements not yet recorded in ``statement_outcomes``; see ``load_statements``.

    Outcomes are final, so late-arriving lines of an already processed statement are ignored.
    """
    if "statement_outcomes" in tables:
        processed_df = tables["statement_outcomes"].withColumnRenamed(
            "table_name", "target_table"
        )
        lines = anti_join_large_table(
            lines, processed_df, "statement_id", "target_table"
        )
    return load_statements(tables, lines, specs)


def load_statements(
    tables: Tables, lines: DataFrame, specs: Sequence[TableSpec]
) -> Changes:
    """Load multi-row insert statements, rejecting a whole statement if any line is invalid.

    In addition to the new table rows, appends one row per statement to ``statement_outcomes`` and
    the lines of rejected statements to ``rejected_lines``.
    """
    validated_df = judge_lines(tables, lines, specs, "statement_id")
    changes = _append_sound_lines(validated_df, specs)
    changes.append["rejected_lines"] = validated_df.filter("reason IS NOT NULL")
    statements_df = validated_df.groupBy(
        "statement_id", "target_table", "reason"
    ).count()
    changes.append["statement_outcomes"] = statements_df.selectExpr(
        "statement_id",
        "target_table AS table_name",
        "count AS line_count",
        "if(reason IS NULL, 'loaded', 'rejected') AS status",
        "reason",
    )
    return changes


def load_sound_lines(
    tables: Tables, lines: DataFrame, specs: Sequence[TableSpec]
) -> Changes:
    """Load every valid line, regardless of its statement.

    In addition to the new table rows, appends one row per line to ``line_outcomes`` and the
    rejected lines to ``quarantined_lines``. Lines that already have an outcome are skipped.
    """
    if "line_outcomes" in tables:
        lines = anti_join_large_table(lines, tables["line_outcomes"], "line_id")
    validated_df = judge_lines(tables, lines, specs, "line_id")
    changes = _append_sound_lines(validated_df, specs)
    changes.append["quarantined_lines"] = validated_df.filter("reason IS NOT NULL")
    changes.append["line_outcomes"] = validated_df.selectExpr(
        "line_id",
        "target_table AS table_name",
        "if(reason IS NULL, 'loaded', 'quarantined') AS status",
        "reason",
    )
    return changes


def judge_lines(
    tables: Tables, lines: DataFrame, specs: Sequence[TableSpec], unit_col: str
) -> DataFrame:
    """Deduplicate lines and add ``reason``: the first rule their unit violates, or null.

    ``unit_col`` is the column that groups and orders the lines of a table.
    """
    unit_lines_df = lines.selectExpr("*", f"{unit_col} AS unit")
    rejected_df = refused_units(
        stage(_doubtful_marks(tables, unit_lines_df, specs)), specs
    )
    validated_df = skew_join(
        unit_lines_df.distinct(), rejected_df, UNIT_COLUMNS, "left"
    )
    return stage(
        validated_df.select(*lines.columns, "reason"), partition_by="target_table"
    )


def refused_units(keys_df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Return the units that violate a rule, with the first violated rule as ``reason``.

    See ``_doubtful_marks`` for the contents of ``keys_df``.
    """
    violations_df = skew_join(
        keys_df.filter(_AFFECTS_VERDICT),
        _award_marks(keys_df, specs),
        CONSTRAINT_KEY_COLUMNS,
        "left",
    ).filter(
        "is_hopeless OR if(rule_name = 'foreign_key', owner IS NULL, owner < unit)"
    )
    rule_names = ", ".join(map(repr, RULES))
    first_rule = (
        f"elt(int(min(array_position(array({rule_names}), rule_name))), {rule_names})"
    )
    return violations_df.groupBy(UNIT_COLUMNS).agg(F.expr(f"{first_rule} AS reason"))


def value_faults(lines: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Return the units containing a line that violates a row-level constraint."""
    checked_df = lines.selectExpr(
        *UNIT_COLUMNS,
        f"{value_violation_expr(specs)} AS rule_name",
        "true AS is_hopeless",
    )
    return checked_df.filter("rule_name IS NOT NULL")


def _doubtful_marks(
    tables: Tables, lines: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    """Return each unit's claims (primary and unique keys) and foreign keys with no stored parent.

    ``is_hopeless`` flags keys that violate their constraint regardless of other units. Row-level
    violations are flagged the same way, with a null key. ``is_contested`` flags keys claimed by
    multiple units.
    """
    incoming_keys_df = (
        integrity.marks(
            integrity.to_stored_form(lines, specs),
            specs,
            KEY_RULES,
            "line_id",
            *UNIT_COLUMNS,
        )
        .groupBy(*UNIT_COLUMNS, "rule_name", *CONSTRAINT_KEY_COLUMNS)
        .agg(F.expr("min(line_id) < max(line_id) AS is_repeated"))
    )
    related_specs = list(dict.fromkeys([*specs, *get_parent_specs(specs)]))
    unresolved_df = (
        integrity.with_holders(
            incoming_keys_df, tables, related_specs, ["primary_key", "unique"]
        )
        .selectExpr(
            "*", "rule_name != 'foreign_key' AS is_claim", "claims > 1 AS is_contested"
        )
        .filter("is_claim OR NOT is_stored")
        .selectExpr("*", "is_claim AND (is_stored OR is_repeated) AS is_hopeless")
        .drop("is_stored", "is_repeated", "claims")
    )
    return union_all([unresolved_df, value_faults(lines, specs)])


def _append_sound_lines(validated_df: DataFrame, specs: Sequence[TableSpec]) -> Changes:
    valid_df = validated_df.filter("reason IS NULL")
    return Changes(
        append={
            spec.name: valid_df.filter(f"target_table = '{spec.name}'").selectExpr(
                stored_column_exprs(spec)
            )
            for spec in specs
        }
    )


def _award_marks(keys_df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Return the loaded keys that other units may claim or reference, with their unit as ``owner``.

    A unit loads if its foreign keys resolve, it has no other violation and it wins any conflict.
    """
    candidates_df, candidate_count = stage_and_count(_contenders(keys_df))
    conflicts_df = (
        stage(with_conflict_group(candidates_df, UNIT_COLUMNS, CONSTRAINT_KEY_COLUMNS))
        if candidate_count
        else None
    )
    owners_df = keys_df.selectExpr(*CONSTRAINT_KEY_COLUMNS, "unit AS owner").filter(
        "false"
    )
    for level_specs in generations(specs):
        # Tables without parents have no foreign keys; a constant false filter skips the scan.
        foreign_keys_df = _filter_by_table(keys_df, level_specs).filter(
            "NOT is_claim" if get_parent_specs(level_specs) else "false"
        )
        orphans_df = (
            skew_join(foreign_keys_df, owners_df, CONSTRAINT_KEY_COLUMNS, "left_anti")
            .select(UNIT_COLUMNS)
            .distinct()
        )
        granted_df = candidates_df.filter("false")
        if candidate_count:
            competing_df = skew_join(
                _filter_by_table(conflicts_df, level_specs),
                orphans_df,
                UNIT_COLUMNS,
                "left_anti",
            )
            if get_parent_specs(level_specs):
                competing_df = _thin_rivals(stage(competing_df))
            granted_df = walk_conflicts(
                competing_df,
                UNIT_COLUMNS,
                _grant_claims_in_order,
                granted_df.schema.toDDL(),
            )
        parent_specs = [spec for spec in level_specs if spec in get_parent_specs(specs)]
        resolved_df = granted_df.select(*CONSTRAINT_KEY_COLUMNS, "unit")
        if parent_specs:
            resolved_df = stage(
                resolved_df.union(
                    _unopposed_claims(
                        _filter_by_table(keys_df, parent_specs), orphans_df, granted_df
                    )
                )
            )
        owners_df = owners_df.union(resolved_df)
    return owners_df


def _unopposed_claims(
    keys_df: DataFrame, orphans_df: DataFrame, granted_df: DataFrame
) -> DataFrame:
    """Return the uncontested claims of accepted units."""
    flagged_df = keys_df.filter("is_hopeless OR is_claim AND is_contested").select(
        UNIT_COLUMNS
    )
    rejected_df = (
        union_all(
            [
                flagged_df,
                orphans_df,
                granted_df.selectExpr(*UNIT_COLUMNS, "true AS has_won"),
            ]
        )
        .groupBy(UNIT_COLUMNS)
        .agg(F.expr("count(has_won) AS wins"))
        .filter("wins = 0")
    )
    uncontested_df = keys_df.filter("is_claim AND NOT is_contested")
    return skew_join(uncontested_df, rejected_df, UNIT_COLUMNS, "left_anti").select(
        *CONSTRAINT_KEY_COLUMNS, "unit"
    )


def _filter_by_table(df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    return df.filter(F.col("target_table").isin([spec.name for spec in specs]))


def _contenders(keys_df: DataFrame) -> DataFrame:
    """Return the contested claims of units that can still load, pruning conflicts by aggregation.

    A unit's ``stake`` is a fingerprint of everything its outcome depends on: its contested keys and
    its references to new parents. Among units with the same fingerprint, only the first can load.
    Once a unit that depends on a single key is processed, that key is taken whatever the outcome.
    """
    fingerprints_df = (
        keys_df.filter(_AFFECTS_VERDICT)
        .groupBy(UNIT_COLUMNS)
        .agg(
            multiset_fingerprint("rule_name", *CONSTRAINT_KEY_COLUMNS).alias("stake"),
            F.expr("count(*) AS stake_size"),
            F.expr("any(is_hopeless) AS is_lost"),
        )
        .filter("NOT is_lost")
    )
    return _prune_claims(
        keys_df.filter("is_claim AND is_contested").select(
            *UNIT_COLUMNS, *CONSTRAINT_KEY_COLUMNS
        ),
        fingerprints_df,
    )


def _thin_rivals(competing_df: DataFrame) -> DataFrame:
    """Prune units whose foreign keys are resolved, so only contested keys affect their outcome."""
    fingerprints_df = competing_df.groupBy(UNIT_COLUMNS).agg(
        multiset_fingerprint(*CONSTRAINT_KEY_COLUMNS).alias("stake"),
        F.expr("count(*) AS stake_size"),
    )
    return _prune_claims(competing_df, fingerprints_df)


def _prune_claims(claims: DataFrame, fingerprints_df: DataFrame) -> DataFrame:
    """Return the claims of the first unit per fingerprint.

    Units that claim the same key as an earlier single-key unit are dropped.
    """
    earliest_df = stage(
        skew_join(claims, fingerprints_df, UNIT_COLUMNS)
        .groupBy("stake", "stake_size", *claims.drop("unit").columns)
        .agg(F.expr("min(unit) AS unit"))
    )
    single_key_df = earliest_df.filter("stake_size = 1").alias("deadline")
    join_conditions = [
        f"claim.{key} = deadline.{key}" for key in CONSTRAINT_KEY_COLUMNS
    ] + ["claim.unit > deadline.unit"]
    preempted_df = earliest_df.alias("claim").join(
        single_key_df, list(map(F.expr, join_conditions)), "left_semi"
    )
    return earliest_df.join(
        preempted_df.select(UNIT_COLUMNS), UNIT_COLUMNS, "left_anti"
    ).select(claims.columns)


def _grant_claims_in_order(claims: Iterator[tuple]) -> Iterator[tuple]:
    """Yield, in order, the claims of each unit whose keys are all still available."""
    granted_keys = set()
    for unit, unit_claims in groupby(claims, key=lambda claim: claim[:2]):
        requested_keys = {claim[2:] for claim in unit_claims}
        if granted_keys.isdisjoint(requested_keys):
            granted_keys |= requested_keys
            yield from (unit + key for key in requested_keys)
