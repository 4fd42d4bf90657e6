"""A Parquet table store with atomic multi-table commits.

Spark writes each result to a new folder under ``tables/``. A numbered JSON manifest under ``commits/``
then lists the folders that make up each table. Readers use the latest commit, so a job that fails
midway leaves the store unchanged, and a table can be overwritten by a query that reads it. Nothing is
deleted: ``Store.unused_folders`` lists the folders that a retention policy can remove.
"""

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adhorizon.errors import ConcurrentChangeError, NoDataError
from adhorizon.runtime import new_work_folder
from adhorizon.sources import files

COMPRESSION = "zstd"


class Snapshot:
    """The tables and metadata (``notes``) of one commit. A table has a schema and named parts, one folder each."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        version: int,
        tables: dict[str, dict],
        notes: dict[str, Any],
    ):
        self.spark = spark
        self.path = path
        self.version = version
        self.tables = tables
        self.notes = notes

    def parts(self, table: str) -> dict[str, str]:
        """Map each part of ``table`` to its folder relative to the store; empty if the table was never written."""
        return self.tables[table]["parts"] if table in self.tables else {}

    def folder(self, name: str) -> str:
        """Return the full path of a single-part entry."""
        if name not in self.tables:
            raise NoDataError(f"No '{name}' has been committed in {self.path}.")
        (folder,) = self.parts(name).values()
        return f"{self.path}/{folder}"

    def parts_holding(self, table: str, keys: DataFrame) -> list[str]:
        """Return the parts of ``table`` that contain any of ``keys``. Only the key columns are read."""
        key_folders = self.read(table).select(
            *keys.columns, F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
        )
        matches = (
            key_folders.join(keys, keys.columns, "left_semi")
            .drop(*keys.columns)
            .distinct()
            .collect()
        )
        return [
            part
            for part, folder in self.parts(table).items()
            if any(uri.endswith(folder) for (uri,) in matches)
        ]

    def read(self, table: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read ``table``, optionally restricted to the given parts."""
        if table not in self.tables:
            raise NoDataError(f"No table '{table}' has been committed in {self.path}.")
        folders = [
            folder
            for part, folder in self.parts(table).items()
            if parts is None or part in parts
        ]
        schema = StructType.fromJson(self.tables[table]["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )


class Transaction(Snapshot):
    """A pending commit. It reads its own writes, and each write returns the rows read back from storage."""

    def replace(self, table: str, rows: DataFrame, **options: Any) -> DataFrame:
        """Overwrite the table with ``rows``. ``options`` are passed to the Parquet writer."""
        return self._add_part(table, rows, kept={}, **options)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table."""
        return self._add_part(table, rows, kept=self.parts(table))

    def compact(self, table: str, parts: Collection[str], rows: DataFrame) -> DataFrame:
        """Replace the given parts with a single part containing ``rows``."""
        return self._add_part(
            table,
            rows,
            {
                part: path
                for part, path in self.parts(table).items()
                if part not in parts
            },
        )

    def reserve(self, name: str) -> str:
        """Allocate a folder for an artifact with its own writer, such as a model, replacing any previous entry."""
        folder = self._new_folder(name)
        self.tables[name] = {"parts": {folder: folder}}
        return self.folder(name)

    def replace_parts(
        self,
        table: str,
        rows: DataFrame,
        partition_col: str,
        sort_cols: Collection[str],
    ) -> DataFrame:
        """Overwrite only the partitions present in ``rows``. ``partition_col`` names the parts and is not stored."""
        folder = self._new_folder(table)
        writer = rows.sortWithinPartitions(partition_col, *sort_cols).write.option(
            "compression", COMPRESSION
        )
        writer.partitionBy(partition_col).parquet(f"{self.path}/{folder}")
        partition_dirs = files.list_names(self.spark, f"{self.path}/{folder}")
        new_parts = {
            name.removeprefix(f"{partition_col}="): f"{folder}/{name}"
            for name in partition_dirs
        }
        return self._record(
            table, rows.drop(partition_col), self.parts(table), new_parts
        )

    def forget(self, table: str) -> None:
        """Drop ``table`` from this commit unless it is written again."""
        self.tables.pop(table, None)

    def _add_part(
        self, table: str, rows: DataFrame, kept: dict[str, str], **options: Any
    ) -> DataFrame:
        folder = self._new_folder(table)
        rows.write.option("compression", COMPRESSION).options(**options).parquet(
            f"{self.path}/{folder}"
        )
        return self._record(table, rows, kept, {folder: folder})

    def _record(
        self, table: str, rows: DataFrame, kept: dict, new_parts: dict
    ) -> DataFrame:
        self.tables[table] = {
            "schema": rows.schema.jsonValue(),
            "parts": kept | new_parts,
        }
        return self.read(table, new_parts)

    @staticmethod
    def _new_folder(table: str) -> str:
        return f"tables/{table}-{uuid.uuid4().hex}"


class Store:
    """A versioned set of tables under ``path``. Supports concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def version(self) -> int:
        """Return the latest commit version, or 0 for a new store."""
        return files.get_max_file_number(self.spark, f"{self.path}/commits", ".json")

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the store at ``version``, which defaults to the latest."""
        version = self.version() if version is None else version
        return Snapshot(self.spark, self.path, version, **self._load(version))

    def read(self, table: str) -> DataFrame:
        """Read ``table`` from the latest snapshot."""
        return self.snapshot().read(table)

    @contextmanager
    def change(
        self, base_snapshot: Snapshot | None = None, **notes: Any
    ) -> Iterator[Transaction]:
        """Open a transaction that atomically commits the block's writes and ``notes``, unless the block raises.

        If the writes depend on a previously read snapshot, pass it as ``base_snapshot``. The commit then
        fails if another commit has been made since that snapshot (optimistic concurrency control).
        """
        version = base_snapshot.version if base_snapshot else self.version()
        txn = Transaction(self.spark, self.path, version + 1, **self._load(version))
        txn.notes.update(notes)
        yield txn
        manifest = json.dumps({"tables": txn.tables, "notes": txn.notes})
        if not files.create_text(self.spark, self._commit_path(txn.version), manifest):
            raise ConcurrentChangeError(
                f"Another job has changed {self.path} in the meantime."
            )

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the latest commit. They are safe to delete while no job uses the store."""
        if not files.exists(self.spark, f"{self.path}/tables"):
            return []
        snapshot = self.snapshot()
        used_folders = {
            folder
            for table in snapshot.tables
            for folder in snapshot.parts(table).values()
        }
        used_parents = {folder.rpartition("/")[0] for folder in used_folders}

        def iter_unused_folders(parent: str) -> Iterator[str]:
            for folder in (
                f"{parent}/{name}"
                for name in files.list_names(self.spark, f"{self.path}/{parent}")
            ):
                if folder in used_parents:
                    yield from iter_unused_folders(folder)
                elif folder not in used_folders:
                    yield f"{self.path}/{folder}"

        return list(iter_unused_folders("tables"))

    def _load(self, version: int) -> dict[str, dict]:
        if version == 0:
            return {"tables": {}, "notes": {}}
        return json.loads(files.read_text(self.spark, self._commit_path(version)))

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"


def open_store(spark: SparkSession, path: str | None, purpose: str) -> Store:
    """Open the store at ``path``, or a new store in the shared work folder if no path is given."""
    return Store(spark, path or new_work_folder(spark, purpose))
