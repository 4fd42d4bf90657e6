"""List, read and write named files on the executors, for jobs that have a folder per advertiser.

Spark's built-in readers collect the full listing in one process and skip empty files and names that
start with ``_`` or ``.``; its writers generate their own file names. Here each file is represented by a row:
``root`` is a URI that PyArrow can open (a shared disk, HDFS, S3, GCS or Azure) and ``path`` is relative to it.
"""

import hashlib
import io
import uuid
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adhorizon.runtime import register_pickle_by_value, repartition_by_keys

register_pickle_by_value(__name__)

FileLocator = Callable[[dict], tuple[FileSystem, str]]
# Errors specific to a single file. Any other error, such as a timeout, fails the task so that it is retried.
FILE_ACCESS_ERRORS = (FileNotFoundError, PermissionError)
# Arrow rows converted to Python objects at a time. Kept small because a row may hold a whole document.
SLICE_ROWS = 128


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), SLICE_ROWS):
            yield from batch.slice(offset, SLICE_ROWS).to_pylist()


def _make_locator() -> FileLocator:
    """Return a function that resolves a row to its filesystem and path, caching one connection per root."""
    connect = cache(FileSystem.from_uri)

    def locate(row: dict) -> tuple[FileSystem, str]:
        fs, folder = connect(row["root"])
        return fs, f"{folder.rstrip('/')}/{row['path']}"

    return locate


def open_file(locate: FileLocator, row: dict) -> io.BufferedReader:
    """Open the file referenced by ``row`` for buffered reading."""
    fs, path = locate(row)
    return io.BufferedReader(fs.open_input_file(path), 1 << 18)


def flat_map_rows(
    rows: DataFrame,
    func: Callable[[FileLocator, dict], Iterator[dict]],
    extra_schema: str,
    size: int = 64,
) -> DataFrame:
    """Emit each row once per set of ``extra_schema`` values that ``func`` yields, in batches of ``size`` rows."""
    schema = StructType([*rows.schema, *StructType.fromDDL(extra_schema)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locate = _make_locator()
        output_rows = (
            row | values for row in _iter_rows(batches) for values in func(locate, row)
        )
        return map(
            partial(pa.RecordBatch.from_pylist, schema=arrow_schema),
            batched(output_rows, size),
        )

    return rows.mapInArrow(map_batches, schema)


def _iter_folder_entries(locate: FileLocator, folder: dict) -> Iterator[dict]:
    fs, path = locate(folder)
    entries = [entry for entry in fs.get_file_info(FileSelector(path)) if entry.is_file]
    for entry in entries:
        yield {
            "file_name": entry.base_name,
            "size": entry.size,
            "changed_at": (entry.mtime_ns or 0) // 1000,
        }
    if not entries:
        yield {}


def list_files(folders: DataFrame) -> DataFrame:
    """List each folder's files non-recursively, with ``path``, ``file_name``, ``size`` and ``changed_at`` in UTC.

    A folder without files produces one row in which the last three columns are null.
    """
    listing = flat_map_rows(
        folders,
        _iter_folder_entries,
        "file_name string, size bigint, changed_at timestamp_ntz",
        size=10_000,
    )
    return listing.withColumn(
        "path", F.concat_ws("/", F.nullif("path", F.lit("")), "file_name")
    )


def _with_content(
    rows: DataFrame, name: str, read_func: Callable[[io.BufferedReader], bytes]
) -> DataFrame:
    def read_file(locate: FileLocator, row: dict) -> Iterator[dict]:
        try:
            with open_file(locate, row) as file:
                yield {name: read_func(file)}
        except FILE_ACCESS_ERRORS:
            yield {name: None}

    return flat_map_rows(
        repartition_by_keys(rows, "path"), read_file, f"{name} binary", size=8
    )


def with_file_text(rows: DataFrame) -> DataFrame:
    """Add each file's content as ``text``; null if the file is missing or access is denied."""
    contents = _with_content(rows, "text", lambda file: file.read())
    return contents.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


def with_file_md5(rows: DataFrame) -> DataFrame:
    """Add each file's ``content_md5``, computed in chunks; null if the file is missing or access is denied."""
    digests = _with_content(
        rows, "content_md5", lambda file: hashlib.file_digest(file, "md5").digest()
    )
    return digests.withColumn("content_md5", F.lower(F.hex("content_md5")))


def _write(root: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    locate = _make_locator()
    for relative_path, rows in groupby(_iter_rows(batches), itemgetter("path")):
        fs, path = locate({"root": root, "path": relative_path})
        folder = path.rpartition("/")[0]
        fs.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        with fs.open_output_stream(temp_path, buffer_size=1 << 18) as file:
            for row in rows:
                file.write(f"{row['line']}\n".encode())
        fs.move(temp_path, path)
    yield from ()


def write_files(lines: DataFrame, root: str, *order: Column | str) -> None:
    """Write one file per ``path`` under ``root``, containing its ``line`` values sorted by ``order``.

    Each file is replaced atomically, so readers and retried tasks never see a partial write.
    """
    sorted_lines = (
        lines.repartition("path")
        .sortWithinPartitions("path", *order)
        .select("path", "line")
    )
    sorted_lines.mapInArrow(partial(_write, root), "path string").write.format(
        "noop"
    ).mode("append").save()
