"""The change set returned by an edit operator: rows to delete and rows to insert."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from rolodisc.schema import Tables


@dataclass
class Changes:
    """A group of related changes to multiple tables, keyed by table name.

    Attributes:
        remove: Key columns of the rows to delete. Deletes are applied before ``append``, so an
            update is a delete plus an insert.
        append: Rows to insert. If the table does not exist yet, it is created from these rows.
        replace: Rows that overwrite the entire table.
        last_keys: The highest key ever assigned per table, to be passed to the next batch.
    """

    remove: dict[str, DataFrame] = field(default_factory=dict)
    append: dict[str, DataFrame] = field(default_factory=dict)
    replace: dict[str, DataFrame] = field(default_factory=dict)
    last_keys: dict[str, int] = field(default_factory=dict)

    def result(self, tables: Tables, name: str) -> DataFrame:
        """Return the named table with the changes applied."""
        if name in self.replace:
            return self.replace[name]
        if name not in tables:
            return self.append[name]
        df = tables[name]
        if name in self.remove:
            delete_keys = self.remove[name]
            df = df.join(delete_keys, delete_keys.columns, "left_anti").select(
                df.columns
            )
        return df.unionByName(self.append[name]) if name in self.append else df

    def applied_to(self, tables: Tables) -> dict[str, DataFrame]:
        """Return all tables with the changes applied, without writing anything."""
        return {
            name: self.result(tables, name)
            for name in [*tables, *self.append, *self.replace]
        }
