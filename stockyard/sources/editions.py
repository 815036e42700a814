"""Versioned output folders with atomic commits.

Overwriting Parquet in place deletes the old rows before the new ones are committed. A job instead
writes each *version* to a new numbered folder and adds a commit marker once all writes complete::

    output/edition-00000001/{stock, set_aside, _PUBLISHED}
    output/edition-00000002/{stock}                          uncommitted, ignored by readers

An output folder supports one writer at a time. Versions from earlier runs are never deleted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockyard.operators.tasks import repartition_by_workload
from stockyard.schema import TABLES
from stockyard.sources import files
from stockyard.sources.frames import create_small_df
from stockyard.sources.scratch import scratch_path
from stockyard.sources.tables import Tables

_VERSION_PREFIX = "edition-"
_COMMIT_MARKER = "_PUBLISHED"
# Memory footprint of a row with the columns of all tables, relative to a narrow row.
_TYPED_ROW_WEIGHT = 5


class Editions:
    """Manages the output versions under ``root``, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or scratch_path(spark, "output")
        self._own: list[files.ManagedFolder] = []

    def _names(self) -> list[str]:
        return [
            name
            for name in files.list_dir(self.spark, self.root)
            if name.startswith(_VERSION_PREFIX)
        ]

    def newest_first(self) -> Iterator[str]:
        """Yield the paths of committed versions, newest first."""
        for name in reversed(self._names()):
            if files.exists(self.spark, f"{self.root}/{name}/{_COMMIT_MARKER}"):
                yield f"{self.root}/{name}"

    def latest(self) -> str | None:
        return next(self.newest_first(), None)

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table from the latest committed version that contains it.

        If there is none, return an empty DataFrame when ``schema`` is given, and raise otherwise.
        """
        if path := next(self.folders(name), None):
            reader = (
                self.spark.read if schema is None else self.spark.read.schema(schema)
            )
            return reader.parquet(path)
        if schema is None:
            raise FileNotFoundError(f"No {name} has been published in {self.root}.")
        return create_small_df(self.spark, [], schema)

    def folders(self, name: str) -> Iterator[str]:
        """Iterate over the paths of ``name`` in committed versions that have it, newest first."""
        paths = (f"{version_path}/{name}" for version_path in self.newest_first())
        return (path for path in paths if files.exists(self.spark, path))

    def add(self, version_path: str, name: str, df: DataFrame) -> DataFrame:
        """Write this version's partition of an append-only table and read it back."""
        version_number = version_path.rpartition(_VERSION_PREFIX)[2]
        return files.write_and_read(df, f"{version_path}/{name}/added={version_number}")

    def read_all(self, name: str, schema: StructType | str) -> DataFrame:
        """Read an append-only table across all committed versions."""
        if paths := list(self.folders(name)):
            return self.spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )
        return create_small_df(self.spark, [], schema)

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield the path of the next version, and commit it if the block exits without error."""
        next_version = (
            max(
                (int(name.removeprefix(_VERSION_PREFIX)) for name in self._names()),
                default=0,
            )
            + 1
        )
        folder = files.ManagedFolder(
            self.spark, f"{self.root}/{_VERSION_PREFIX}{next_version:08d}"
        )
        yield folder.path
        files.touch(self.spark, f"{folder.path}/{_COMMIT_MARKER}")
        self._own.append(folder)

    def retire(self, keep: int) -> None:
        """Delete old versions committed by this instance, retaining the latest ``keep``.

        An older version is also retained while any of those still depends on one of its partitions.
        """
        superseded_partitions: set[str] = set()
        for age, folder in enumerate(self._own[::-1][keep - 1 :]):
            partitions = self._partitions(folder.path)
            if age and partitions <= superseded_partitions:
                self._own.remove(folder)
                folder.remove()
            superseded_partitions |= partitions

    def _partitions(self, version_path: str) -> set[str]:
        return {
            f"{table}/{entry}"
            for table in files.list_dir(self.spark, version_path)
            for entry in files.list_dir(self.spark, f"{version_path}/{table}")
            if "=" in entry
        }


class PartitionedTable:
    """A table partitioned by ``partition_column`` that supports atomic partition overwrites.

    A version stores only the partitions it overwrites. Each partition is read from the latest
    version that contains it. Partition values must be non-null numbers, dates or plain strings.
    """

    def __init__(self, store: Editions, name: str, schema: str, partition_column: str):
        self._editions = store
        self._spark = store.spark
        self._name = name
        self._schema = schema
        self._column = partition_column

    def write(
        self, version_path: str, df: DataFrame, partition_values: Iterable = ()
    ) -> None:
        """Overwrite the partitions in ``df``, and truncate any others in ``partition_values``."""
        table_path = f"{version_path}/{self._name}"
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        df.hint("rebalance", self._column).write.partitionBy(self._column).parquet(
            table_path
        )
        target_partitions = {f"{self._column}={value}" for value in partition_values}
        for empty_partition in target_partitions.difference(
            files.list_dir(self._spark, table_path)
        ):
            files.touch(self._spark, f"{table_path}/{empty_partition}/_REPLACED")

    def partitions(self) -> dict[str, str]:
        """Map each partition value, as a string, to the base path containing its latest data."""
        prefix = f"{self._column}="
        base_paths: dict[str, str] = {}
        for base_path in self._editions.folders(self._name):
            for name in files.list_dir(self._spark, base_path):
                if name.startswith(prefix):
                    base_paths.setdefault(name.removeprefix(prefix), base_path)
        return base_paths

    def read(self, partition_values: Iterable | None = None) -> DataFrame:
        """Read the whole table, or only the partitions in ``partition_values``."""
        base_paths = self.partitions()
        paths_by_base = defaultdict(list)
        for value in (
            base_paths
            if partition_values is None
            else base_paths.keys() & map(str, partition_values)
        ):
            paths_by_base[base_paths[value]].append(
                f"{base_paths[value]}/{self._column}={value}"
            )
        dfs = [
            self._spark.read.schema(self._schema)
            .option("basePath", base_path)
            .parquet(*paths)
            for base_path, paths in paths_by_base.items()
        ]
        return reduce(
            DataFrame.unionByName, dfs, create_small_df(self._spark, [], self._schema)
        )


class WorkingCopy:
    """A view of the stored tables with the latest version of a load or merge applied.

    A version may contain full replacement tables, under their own names, and appended records under
    ``rows``. Unchanged tables are not copied. Each version supersedes all earlier ones.
    """

    def __init__(self, store: Editions, stored: Tables):
        self._editions = store
        self._stored = stored

    def receive(self, version_path: str, raw_df: DataFrame) -> DataFrame:
        """Archive new raw rows and return all rows received so far, deduplicated.

        This lets a load reprocess earlier rows even after their source files are deleted.
        """
        existing_df = self._editions.read_all("received", raw_df.schema)
        new_df = raw_df.join(existing_df, "row_id", "left_anti").distinct()
        return existing_df.unionByName(
            self._editions.add(version_path, "received", new_df)
        )

    def append(self, version_path: str, df: DataFrame) -> None:
        """Append typed rows to their tables in a single pass, routing them by ``table_name``."""
        schema_columns = {name for table in TABLES.values() for name in table.columns}
        typed_df = df.select(
            "table_name", *[name for name in df.columns if name in schema_columns]
        )
        # The rows are mostly nulls: compact in a shuffle, but large when sorted for the write.
        repartitioned_df = repartition_by_workload(
            typed_df, typed_df.columns, typed_df.count() * _TYPED_ROW_WEIGHT
        )
        repartitioned_df.write.partitionBy("table_name").parquet(f"{version_path}/rows")

    def appended(self) -> dict[str, DataFrame]:
        """Return the appended rows by table name, omitting tables that have none."""
        return self._find("rows/table_name=")

    def tables(self) -> Tables:
        """Return a snapshot of the current tables, unaffected by later commits."""
        tables = self._stored.replacing(**self._find(""))
        combined_dfs = {
            name: tables[name].select(*appended_df.columns).unionByName(appended_df)
            for name, appended_df in self.appended().items()
        }
        return tables.replacing(**combined_dfs)

    def _find(self, prefix: str) -> dict[str, DataFrame]:
        spark = self._editions.spark
        version_path = self._editions.latest()
        return {
            name: spark.read.schema(table.ddl).parquet(path)
            for name, table in TABLES.items()
            if version_path
            and files.exists(spark, path := f"{version_path}/{prefix}{name}")
        }
