"""Streaming file sources for the platform exports and the upload archive."""

import math
from functools import partial

from pyspark.sql import DataFrame

from adhorizon.errors import InvalidExportError
from adhorizon.runtime import run_concurrently
from adhorizon.sources import files
from adhorizon.sources.platforms import check_exports, find_platforms, union_raw_rows
from adhorizon.sources.store import Store
from adhorizon.sources.uploads import UPLOADS_SCHEMA, UPLOADS_TABLE, archive_path

# Target number of micro-batches for processing a backlog, subject to MAX_FILES_PER_BATCH.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def _prepare_source_folder(store: Store, name: str, path: str, schema: str) -> str:
    """Return the folder to stream from. A folder is used in place; a single file is split once and staged in the store.

    New rows cannot be identified in a rewritten file, so later runs raise an error if the file has changed.
    """
    spark = store.spark
    staging_store = Store(spark, f"{store.path}/feeds/{name}")
    if not staging_store.version():
        if files.is_folder(spark, path):
            return path
        rows = spark.read.schema(schema).parquet(path)
        with staging_store.change(stamp=files.get_size_and_mtime(spark, path)) as txn:
            txn.replace(
                name, rows, maxRecordsPerFile=math.ceil(rows.count() / BACKLOG_BATCHES)
            )
    if staging_store.snapshot().notes.get("stamp") != files.get_size_and_mtime(
        spark, path
    ):
        raise InvalidExportError(
            f"{path} has changed since the stream in {store.path} took it in. Run the stream on a new store; "
            "to keep one going, make the table a folder and deliver new rows as new files."
        )
    return staging_store.snapshot().folder(name)


def open_feed(store: Store, name: str, path: str, schema: str) -> DataFrame:
    """Stream the Parquet table at ``path`` in several micro-batches, for the job that writes to ``store``."""
    folder = _prepare_source_folder(store, name, path, schema)
    n_files = files.count_names(store.spark, folder, files.DATA_FILES)
    files_per_batch = min(
        max(math.ceil(n_files / BACKLOG_BATCHES), 1), MAX_FILES_PER_BATCH
    )
    return (
        store.spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def stream_raw_rows(store: Store, data_dir: str) -> DataFrame:
    """Read the platform exports in ``data_dir`` as one stream of raw rows. Raise if a required column is missing."""
    check_exports(store.spark, data_dir)
    platforms = find_platforms(store.spark, data_dir)
    readers = [
        partial(
            open_feed, store, platform.table, platform.path(data_dir), platform.schema
        )
        for platform in platforms
    ]
    return union_raw_rows(
        dict(zip(platforms, run_concurrently(store.spark, *readers), strict=True))
    )


def stream_uploads(store: Store, data_dir: str) -> DataFrame:
    """Read the upload archive in ``data_dir`` as a stream."""
    return open_feed(store, UPLOADS_TABLE, archive_path(data_dir), UPLOADS_SCHEMA)
