"""A versioned output folder with atomic multi-table commits.

Spark commits one Parquet folder at a time, but a client must not be visible without its phones. So
a job writes new folders, ``<table>/v<version>-<step>``, and then records them in a JSON manifest
under ``_versions``. Readers use the latest manifest. It also records completed steps, which lets an
interrupted job resume. Nothing is overwritten or deleted, and the file system must support atomic
renames, as for Spark's streaming checkpoints.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from copy import deepcopy
from dataclasses import asdict
from functools import partial, reduce
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolodisc.changes import Changes
from rolodisc.schema import Field, TableSpec
from rolodisc.session import run_in_parallel
from rolodisc.sources.files import FileSystem
from rolodisc.sources.scratch import new_scratch_path, scratch_scope
from rolodisc.sources.tables import TableFolder, no_rows, write_parquet

_EMPTY_MANIFEST = {"version": 0, "tables": {}, "steps": {}, "last_keys": {}}


class Snapshot(Mapping[str, DataFrame]):
    """The tables at one version, keyed by name and isolated from later commits.

    The manifest lists each table's data folders with the version that added them, and any folders
    of tombstones (deleted keys). A tombstone applies only to rows from earlier versions.
    """

    def __init__(self, spark: SparkSession, root: str, manifest: dict) -> None:
        self.spark = spark
        self.root = root
        self.listing = manifest

    @property
    def version(self) -> int:
        return self.listing["version"]

    @property
    def last_keys(self) -> dict[str, int]:
        """The highest key ever assigned in each table that has been edited."""
        return dict(self.listing["last_keys"])

    def __getitem__(self, name: str) -> DataFrame:
        table = self.listing["tables"][name]
        columns = table["columns"]
        for path, fingerprint in table.get("borrowed", {}).items():
            fs = FileSystem(self.spark, path)
            if not fs.exists(path) or fs.fingerprint(path) != fingerprint:
                raise RuntimeError(
                    f"table {name} is built on {path}, which has changed since"
                )
        if not table["removals"]:
            return self._read(columns, table["folders"])
        versioned_dfs = [
            self._read(columns, [folder]).withColumn("_added", F.lit(version))
            for folder, version in table["folders"].items()
        ]
        df = reduce(DataFrame.union, versioned_dfs)
        key_types = {key: columns[key] for key in table["removal_keys"]}
        tombstones = self._read({**key_types, "_removed": "int"}, table["removals"])
        is_deleted = [df[key] == tombstones[key] for key in key_types] + [
            F.expr("_added < _removed")
        ]
        return df.join(tombstones, is_deleted, "left_anti").drop("_added")

    def __contains__(self, name: object) -> bool:
        return name in self.listing["tables"]

    def __iter__(self) -> Iterator[str]:
        return iter(self.listing["tables"])

    def __len__(self) -> int:
        return len(self.listing["tables"])

    def has_run(self, step: str, batch: int = 0) -> bool:
        """Return whether this batch of a step has been committed."""
        return self.listing["steps"].get(step, {"batch": -1})["batch"] >= batch

    def has_files(self, name: str) -> bool:
        """Return whether a table has any data folders."""
        return bool(self.listing["tables"][name]["folders"])

    def written(self, name: str) -> DataFrame:
        """Return only the rows that this version wrote to a table."""
        table = self.listing["tables"][name]
        folders = [
            folder
            for folder, version in table["folders"].items()
            if version == self.version
        ]
        return self._read(table["columns"], folders)

    def definition(self, name: str) -> TableSpec:
        """Return the spec that a table was created with."""
        spec = self.listing["tables"][name]["definition"]
        return TableSpec(
            name, tuple(spec["key"]), tuple(Field(**f) for f in spec["fields"])
        )

    def _read(self, columns: Mapping[str, str], folders: Iterable[str]) -> DataFrame:
        paths = [
            folder if ":" in folder else f"{self.root}/{folder}" for folder in folders
        ]
        if not paths:
            return no_rows(self.spark, columns.items())
        ddl = ", ".join(
            f"{column} {data_type}" for column, data_type in columns.items()
        )
        return self.spark.read.schema(ddl).parquet(*paths).selectExpr(*columns)


class Warehouse:
    """Commits changes under ``root``, or in temporary scratch space if no root is given.

    ``deferred_removals`` is how many batches of tombstones a table may accumulate before it is
    compacted. Streaming jobs raise it so that a small batch writes only its changes.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, deferred_removals: int = 0
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)
        self._deferred_removals = deferred_removals
        self._files = FileSystem(spark, self.root)

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot."""
        manifest_name = self._files.last_name(
            f"{self.root}/_versions", "[0-9]" * 6 + ".json"
        )
        return self._snapshot(
            int(manifest_name.removesuffix(".json")) if manifest_name else 0
        )

    def create_tables(
        self, specs: Iterable[TableSpec], start_from: TableFolder | None = None
    ) -> Snapshot:
        """Create any missing tables, leaving existing ones unchanged.

        New tables are empty, or reference the files in ``start_from``. Those files are never
        copied or modified. If they are modified externally, reading the table fails.
        """
        snapshot = self.latest()
        missing_specs = [spec for spec in specs if spec.name not in snapshot]
        if not missing_specs:
            return snapshot
        manifest = _next_manifest(snapshot)
        for spec in missing_specs:
            table = _new_table_entry(
                (field.name, field.data_type) for field in spec.fields
            )
            if start_from is not None:
                path = start_from.path(spec.name)
                start_from.check(spec.name)
                fs = FileSystem(self.spark, path)
                table["folders"][fs.absolute(path)] = 0
                table["borrowed"] = {fs.absolute(path): fs.fingerprint(path)}
            manifest["tables"][spec.name] = {**table, "definition": asdict(spec)}
        return self._commit(manifest)

    def apply(
        self, step: str, edit_fn: Callable[[Snapshot], Changes], batch: int = 0
    ) -> Snapshot:
        """Commit ``edit_fn(latest snapshot)`` unless this batch of the step is already committed.

        Returns the snapshot from the step's last commit. ``edit_fn`` must be deterministic,
        because a retry reuses any folders completed by an interrupted attempt.
        """
        snapshot = self.latest()
        if snapshot.has_run(step, batch):
            return self._snapshot(snapshot.listing["steps"][step]["version"])
        manifest = _next_manifest(snapshot)
        manifest["steps"][step] = {"batch": batch, "version": manifest["version"]}
        with scratch_scope(self.spark):
            changes = self._fold_removals(snapshot, edit_fn(snapshot))
            self._write(manifest, f"{step} {batch}", changes)
        return self._commit(manifest)

    def apply_if_changed(
        self, step: str, edit_fn: Callable[[Snapshot], Changes]
    ) -> Snapshot:
        """Apply a step that reads only the warehouse, unless it produced the latest version."""
        snapshot = self.latest()
        if snapshot.listing["steps"].get(step, {}).get("version") == snapshot.version:
            return snapshot
        return self.apply(step, edit_fn, batch=snapshot.version)

    def replace(
        self, tables: Mapping[str, DataFrame], partition_by: str | None = None
    ) -> Snapshot:
        """Replace the contents of the given tables in a single commit."""
        manifest = _next_manifest(self.latest())
        self._write(manifest, uuid4().hex, Changes(replace=dict(tables)), partition_by)
        return self._commit(manifest)

    def save(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace one table and read it back."""
        return self.replace({name: df}, partition_by)[name]

    def _fold_removals(self, snapshot: Snapshot, changes: Changes) -> Changes:
        """Convert deletes that cannot be deferred as tombstones into full table rewrites."""
        resolved = Changes(
            {}, dict(changes.append), dict(changes.replace), changes.last_keys
        )
        for name in filter(snapshot.__contains__, changes.remove):
            tombstone_batches = len(snapshot.listing["tables"][name]["removals"])
            if snapshot.has_files(name) and tombstone_batches < self._deferred_removals:
                resolved.remove[name] = changes.remove[name]
            else:
                resolved.replace[name] = changes.result(snapshot, name)
                resolved.append.pop(name, None)
        return resolved

    def _write(
        self,
        manifest: dict,
        write_id: str,
        changes: Changes,
        partition_by: str | None = None,
    ) -> None:
        """Write the data and tombstone folders for ``changes`` and record them in ``manifest``."""
        version = manifest["version"]
        tables = manifest["tables"]
        version_dir = f"v{version:06d}-{sha256(write_id.encode()).hexdigest()[:12]}"
        outputs = {}
        for name, df in changes.replace.items():
            tables[name] = {**tables.get(name, {}), **_new_table_entry(df.dtypes)}
        for name, df in {**changes.append, **changes.replace}.items():
            table = tables.setdefault(name, _new_table_entry(df.dtypes))
            if dict(df.dtypes) != table["columns"]:
                raise ValueError(
                    f"{name} has columns {table['columns']}, not {df.dtypes}"
                )
            table["folders"][f"{name}/{version_dir}"] = version
            outputs[f"{name}/{version_dir}"] = df
        for name, keys in changes.remove.items():
            tables[name]["removal_keys"] = keys.columns
            tables[name]["removals"].append(f"{name}/{version_dir}-removed")
            outputs[f"{name}/{version_dir}-removed"] = keys.withColumn(
                "_removed", F.lit(version)
            )
        manifest["last_keys"].update(changes.last_keys)
        write = partial(self._write_folder, partition_by=partition_by)
        run_in_parallel(
            self.spark, [partial(write, df, folder) for folder, df in outputs.items()]
        )

    def _write_folder(
        self, df: DataFrame, folder: str, partition_by: str | None
    ) -> None:
        if not self._files.exists(f"{self.root}/{folder}"):
            temp_path = self._draft_path()
            write_parquet(df, temp_path, partition_by)
            self._files.rename(temp_path, f"{self.root}/{folder}")

    def _commit(self, manifest: dict) -> Snapshot:
        """Commit a manifest atomically. If two writers race for a version, the second fails."""
        temp_path = self._draft_path()
        self._files.write_text(temp_path, json.dumps(manifest, indent=1))
        self._files.rename(temp_path, self._listing_path(manifest["version"]))
        return Snapshot(self.spark, self.root, manifest)

    def _snapshot(self, version: int) -> Snapshot:
        if not version:
            return Snapshot(self.spark, self.root, _EMPTY_MANIFEST)
        manifest = json.loads(self._files.read_text(self._listing_path(version)))
        return Snapshot(self.spark, self.root, manifest)

    def _listing_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:06d}.json"

    def _draft_path(self) -> str:
        return f"{self.root}/_drafts/{uuid4().hex}"


def _next_manifest(snapshot: Snapshot) -> dict:
    return {**deepcopy(snapshot.listing), "version": snapshot.version + 1}


def _new_table_entry(columns: Iterable[tuple[str, str]]) -> dict:
    return {"columns": dict(columns), "folders": {}, "removals": [], "borrowed": {}}
