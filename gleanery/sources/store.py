"""A table store with atomic multi-table commits.

Spark writes one table at a time, so a job that fails midway would leave some outputs updated and
others stale. To avoid this, each batch writes to its own folder and then commits a small manifest
listing the folders that make up each table::

    root/_commits/000002.json          the latest manifest defines the current state
    root/000002-1f3a9c2e/sales/...     one batch of an incremental table: plain Parquet, CSV, JSON or text
    root/products.csv/...              a published table, at a stable path that any tool can read
    root/_earlier/000002/...           previous table versions archived by that run

Data is never overwritten or deleted. Use `unused_folders` to find what is safe to remove. Do not
clean up by age, since incremental tables still reference old folders. A store supports only one
writer at a time.
"""

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from gleanery.sources.storage import Folder, escape_glob, scratch_folder

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Reader and writer options that let each format round-trip losslessly.
FORMAT_OPTIONS = {
    "parquet": {},
    "text": {},
    "json": {"ignoreNullFields": False, "timestampFormat": _TIMESTAMP_FORMAT},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": _TIMESTAMP_FORMAT,
    },
}
_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class _TableWrite:
    table: str
    rows: DataFrame
    file_format: str
    partition_by: Column | None
    superseded: frozenset[str] | None


class Commit:
    """The pending writes for one batch, executed when the `TableStore.commit` context exits."""

    def __init__(self) -> None:
        self.writes: list[_TableWrite] = []
        self.withdrawn: list[str] = []

    def append(
        self,
        table: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Column | None = None,
    ):
        """Append rows to a table."""
        self.writes.append(
            _TableWrite(table, df, file_format, partition_by, frozenset())
        )

    def replace(self, table: str, df: DataFrame, file_format: str = "parquet"):
        """Replace the entire contents of a table."""
        self.writes.append(_TableWrite(table, df, file_format, None, None))

    def withdraw(self, table: str):
        """Drop a table from the store if it exists."""
        self.withdrawn.append(table)

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: Column, partitions: Iterable
    ):
        """Replace the given partitions (dates or numbers), preserving existing data in all others."""
        self.writes.append(
            _TableWrite(
                table, df, "parquet", partition_by, frozenset(map(str, partitions))
            )
        )


class TableStore:
    """The tables under a root folder, as of the latest commit this instance has loaded or written."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch_folder(spark, "output")
        self._root = Folder(spark, self.root)
        self._log = Folder(spark, f"{self.root}/_commits")
        versions = [
            int(name.removesuffix(".json"))
            for name in self._log.names()
            if name.endswith(".json")
        ]
        self._manifest = {"batches": [], "tables": {}}
        if versions:
            self._manifest = json.loads(
                self._log.read_text(f"{max(versions):06d}.json")
            )

    @property
    def batches(self) -> list[str]:
        """The names of the committed batches, oldest first."""
        return list(self._manifest["batches"])

    @property
    def tables(self) -> list[str]:
        return list(self._manifest["tables"])

    def partitions(self, table: str) -> list[str]:
        """Return a table's partition values as strings, or an empty list if the table does not exist."""
        return sorted(self._manifest["tables"].get(table, {}).get("folders", {}))

    def folders(self, table: str, partitions: Iterable | None = None) -> list[str]:
        """Return a table's current data folders, optionally limited to the given partitions."""
        entry = self._entry(table)
        partition_folders = entry["folders"]
        if entry.get("published") and not self._root.has(*partition_folders[""]):
            return [f"{self.root}/{table}"]
        selected = (
            partition_folders
            if partitions is None
            else sorted(set(map(str, partitions)))
        )
        return [
            f"{self.root}/{folder}"
            for partition in selected
            for folder in partition_folders.get(partition, [])
        ]

    def read(self, table: str, partitions: Iterable | None = None) -> DataFrame:
        """Read a table's current snapshot. Later commits do not affect the result, but publishing does."""
        entry = self._entry(table)
        schema = StructType.fromJson(entry["schema"])
        folders = [escape_glob(folder) for folder in self.folders(table, partitions)]
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        df = self.spark.read.load(
            folders, entry["format"], schema, **FORMAT_OPTIONS[entry["format"]]
        )
        # CSV cannot distinguish empty strings from nulls; tables written as CSV contain no null strings.
        return df.fillna("") if entry["format"] == "csv" else df

    def read_with(
        self, table: str, df: DataFrame, partitions: Iterable | None = None
    ) -> DataFrame:
        """Union a table's current rows with `df`, or return `df` if the table does not exist."""
        if table not in self.tables:
            return df
        return self.read(table, partitions).select(*df.columns).unionByName(df)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders: superseded data and output of failed batches. Call only between runs."""
        used = {
            folder.removeprefix(f"{self.root}/")
            for table in self.tables
            for folder in self.folders(table)
        }
        used_ancestors = {
            str(parent) for folder in used for parent in PurePosixPath(folder).parents
        }

        def find_unused(folder: str) -> list[str]:
            if folder not in used_ancestors:
                return [] if folder in used else [f"{self.root}/{folder}"]
            names = Folder(self.spark, f"{self.root}/{folder}").names()
            return [
                path
                for name in names
                if not name.startswith("_")
                for path in find_unused(f"{folder}/{name}")
            ]

        managed_folders = [
            name
            for name in self._root.names()
            if re.fullmatch(r"[0-9]{6}-[0-9a-f]{8}|_earlier", name)
        ]
        return [path for name in managed_folders for path in find_unused(name)]

    @contextmanager
    def commit(self, batch_name: str) -> Iterator[Commit]:
        """Collect a batch's writes, run them concurrently and commit them atomically. Empty commits are skipped."""
        commit = Commit()
        yield commit
        if commit.writes or commit.withdrawn:
            self._apply(commit, batch_name, published=False)

    @contextmanager
    def publish(self) -> Iterator[Commit]:
        """Commit whole tables and move each one to `<root>/<table>`.

        Tables are moved into place only after all writes finish, and previous versions are archived under `_earlier`,
        so a path never mixes data from two runs. On an object store, renaming a folder copies it and is not atomic.
        """
        commit = Commit()
        yield commit
        if any(write.superseded is not None for write in commit.writes):
            raise ValueError("only whole tables can be published")
        batch_folder = self._apply(
            commit, f"run-{len(self.batches) + 1}", published=True
        )
        for table in [*commit.withdrawn, *(write.table for write in commit.writes)]:
            if self._root.has(table):
                self._root.move(table, f"_earlier/{len(self.batches):06d}/{table}")
            if table not in commit.withdrawn:
                self._root.move(f"{batch_folder}/{table}", table)

    def _apply(self, commit: Commit, batch_name: str, published: bool) -> str:
        """Execute the writes, commit the manifest and return the batch folder name."""
        version = f"{len(self.batches) + 1:06d}"
        batch_folder = f"{version}-{uuid.uuid4().hex[:8]}"
        tables = {
            name: entry
            for name, entry in self._manifest["tables"].items()
            if name not in commit.withdrawn
        }

        def run_write(write: _TableWrite) -> dict:
            return self._write(
                write, f"{batch_folder}/{write.table}", tables.get(write.table)
            ) | {"published": published}

        with ThreadPoolExecutor() as pool:
            futures = {
                w.table: pool.submit(
                    inheritable_thread_target(self.spark)(run_write), w
                )
                for w in commit.writes
            }
        tables.update({table: future.result() for table, future in futures.items()})
        manifest = {"batches": [*self.batches, batch_name], "tables": tables}
        self._log.create_text(f"{version}.json", json.dumps(manifest))
        self._manifest = manifest
        return batch_folder

    def _entry(self, table: str) -> dict:
        if table not in self.tables:
            raise LookupError(f"no table {table} has been committed to {self.root}")
        return self._manifest["tables"][table]

    def _write(
        self, write: _TableWrite, folder: str, previous_entry: dict | None
    ) -> dict:
        """Write the rows and return the table's new manifest entry."""
        layout = {"format": write.file_format, "partition_by": str(write.partition_by)}
        folders = {}
        if previous_entry and write.superseded is not None:
            if any(previous_entry[key] != value for key, value in layout.items()):
                raise ValueError(
                    f"table {write.table} is stored with another format or partitioning than {layout}"
                )
            folders = {
                name: paths
                for name, paths in previous_entry["folders"].items()
                if name not in write.superseded
            }
        path = f"{self.root}/{folder}"
        options = FORMAT_OPTIONS[write.file_format]
        if write.partition_by is None:
            write.rows.write.save(path, write.file_format, **options)
            new_folders = {"": folder}
        else:
            df = write.rows.withColumn(_PARTITION_COLUMN, write.partition_by).hint(
                "rebalance", _PARTITION_COLUMN
            )
            df.write.save(
                path, write.file_format, partitionBy=_PARTITION_COLUMN, **options
            )
            names = [
                name
                for name in Folder(self.spark, path).names()
                if name.startswith(f"{_PARTITION_COLUMN}=")
            ]
            new_folders = {name.partition("=")[2]: f"{folder}/{name}" for name in names}
        for partition, new_folder in new_folders.items():
            folders[partition] = [*folders.get(partition, []), new_folder]
        return {**layout, "schema": write.rows.schema.jsonValue(), "folders": folders}
