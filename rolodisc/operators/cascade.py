"""Cascade deletes through foreign keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.changes import Changes
from rolodisc.functions.rules import row_key
from rolodisc.operators.integrity import as_lines
from rolodisc.operators.joins import skew_join, union_all
from rolodisc.schema import Tables, TableSpec, generations
from rolodisc.session import run_in_parallel
from rolodisc.sources.scratch import stage_and_count


def delete_rows(
    tables: Tables, spec: TableSpec, keys: DataFrame, specs: Sequence[TableSpec]
) -> Changes:
    """Delete rows from one table by key; see ``cascade_delete``."""
    keys = keys.select(*spec.key)
    lines = [
        as_lines(keys if other == spec else keys.limit(0), other) for other in specs
    ]
    return cascade_delete(tables, union_all(lines), specs)


def cascade_delete(
    tables: Tables, lines: DataFrame, specs: Sequence[TableSpec]
) -> Changes:
    """Delete the rows whose keys appear in ``lines``, cascading to child rows at any depth.

    Keys that match no existing row do not cascade. Each deleted row is appended to ``removed_rows``
    with its table, key and ``cause``: 'direct' if listed in ``lines``, otherwise 'cascade'.
    Duplicate rows are all deleted and reported once.
    """
    delete_keys: dict[str, DataFrame] = {}
    changes = Changes()

    def plan_deletes(spec: TableSpec) -> None:
        keys, count = stage_and_count(
            _doomed_keys(tables[spec.name], lines, spec, delete_keys)
        )
        delete_keys[spec.name] = keys
        if count:
            changes.remove[spec.name] = keys.select(*spec.key)

    for level in generations(specs):
        run_in_parallel(
            lines.sparkSession, [partial(plan_deletes, spec) for spec in level]
        )
    changes.append["removed_rows"] = union_all(
        delete_keys[spec.name].selectExpr(
            f"'{spec.name}' AS table_name", f"{row_key(spec)} AS row_key", "cause"
        )
        for spec in specs
    )
    return changes


def _doomed_keys(
    df: DataFrame, lines: DataFrame, spec: TableSpec, delete_keys: Tables
) -> DataFrame:
    """Return the keys to delete from a table, directly or by cascade, each with its ``cause``."""
    requested_keys = (
        lines.filter(F.col("target_table") == spec.name).select(*spec.key).distinct()
    )
    df = df.join(
        requested_keys.selectExpr("*", "'direct' AS cause"), list(spec.key), "left"
    )
    for fk in (fk for fk in spec.foreign_keys if fk.parent in delete_keys):
        parent_keys = delete_keys[fk.parent].toDF(fk.name, "parent_cause")
        cause = F.expr("coalesce(cause, nvl2(parent_cause, 'cascade', NULL))")
        df = skew_join(df, parent_keys, fk.name, "left")
        df = df.withColumn("cause", cause).drop("parent_cause")
    return df.filter("cause IS NOT NULL").select(*spec.key, "cause").distinct()
