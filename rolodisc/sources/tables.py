"""Tables stored as ``<name>.parquet`` files or folders, always read with their declared schema."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property
from hashlib import sha256
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

from rolodisc.schema import SPECS, TableSpec
from rolodisc.sources.files import FileSystem

# Tables that passed schema validation, as (path, modification time, declared schema DDL).
_validation_cache: set[tuple[str, int, str]] = set()


class TableFolder(Mapping[str, DataFrame]):
    """The declared tables and logs in one folder, keyed by name."""

    def __init__(
        self, spark: SparkSession, folder: str, specs: Mapping[str, TableSpec] = SPECS
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.specs = specs

    def __getitem__(self, name: str) -> DataFrame:
        spec = self.specs[name]
        self.check(name)
        df = self.spark.read.schema(spec.ddl).parquet(self.path(name))
        # Spark moves partition columns to the end, so restore the declared order.
        return df if df.columns == spec.columns else df.select(spec.columns)

    def __contains__(self, name: object) -> bool:
        return name in self.specs and self._files.exists(self.path(name))

    def __iter__(self) -> Iterator[str]:
        return (name for name in self.specs if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def fingerprint(self, *names: str) -> str:
        """Fingerprint the tables' current files to distinguish a rerun from a run on new input."""
        fs = self._files
        fingerprints = "\n".join(fs.fingerprint(self.path(name)) for name in names)
        return sha256(fingerprints.encode()).hexdigest()[:16]

    def check(self, name: str) -> None:
        """Raise if a table is missing or lacks a column, which Spark would fill with nulls."""
        spec = self.specs[name]
        path = self.path(name)
        fs = self._files
        if not fs.exists(path):
            raise FileNotFoundError(f"there is no table {name} in {self.folder}")
        cache_key = (path, fs.modified(path), spec.ddl)
        if (
            cache_key not in _validation_cache
            and self.spark.read.schema(spec.ddl).parquet(path).inputFiles()
        ):
            actual_columns = self.spark.read.parquet(path).columns
            if missing := [
                column for column in spec.columns if column not in actual_columns
            ]:
                raise ValueError(
                    f"table {name} in {self.folder} lacks {', '.join(missing)}"
                )
        _validation_cache.add(cache_key)

    def store(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Write a new table. Never overwrites an existing table, including a source of ``df``."""
        if name in self:
            target = urlparse(self._files.absolute(self.path(name))).path + "/"
            sources = (unquote(urlparse(file).path) + "/" for file in df.inputFiles())
            target_is_source = any(source.startswith(target) for source in sources)
            reason = "is being read" if target_is_source else "exists already"
            raise FileExistsError(
                f"refusing to write over {self.path(name)}: it {reason}"
            )
        write_parquet(
            df.select(self.specs[name].columns), self.path(name), partition_by
        )

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.folder)


def no_rows(spark: SparkSession, columns: Iterable[tuple[str, str]]) -> DataFrame:
    """Return a DataFrame with the given (name, type) columns that the optimizer knows is empty."""
    null_exprs = [f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns]
    return spark.range(1).selectExpr(null_exprs).filter("false")


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a new Parquet dataset, optionally partitioned by a column.

    Rebalancing avoids small files for rare values and splits skewed partitions across tasks.
    """
    if partition_by:
        df = df.hint("rebalance", partition_by)
    df.write.parquet(path, mode="errorifexists", partitionBy=partition_by)
