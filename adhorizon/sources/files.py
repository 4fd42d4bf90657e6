"""Small-file I/O and folder listings on any file system that Spark can access."""

import re
import uuid

from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import SparkSession

# Glob pattern for the files that Spark reads as table data.
DATA_FILES = "[!_.]*"
_GLOB_CHARACTER = re.compile(r"[*?{}\[\]\\]")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, PyArrow-compatible URI that resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return re.sub(
        "^s3[an]:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the subfolder names in ``folder``, or an empty list if it does not exist."""
    fs, path = FileSystem.from_uri(to_uri(spark, folder))
    entries = fs.get_file_info(FileSelector(path, allow_not_found=True))
    return [entry.base_name for entry in entries if entry.type == FileType.Directory]


def get_size_and_mtime(spark: SparkSession, path: str) -> list[int]:
    """Return a file's size in bytes and its modification time."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return [status.getLen(), status.getModificationTime()]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small folder, excluding hidden files and markers such as ``_SUCCESS``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def count_names(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries in ``folder`` that match a glob pattern. Return 0 if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return 0
    return len(
        fs.listStatus(
            hadoop_path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        )
    )


def get_max_file_number(spark: SparkSession, folder: str, extension: str) -> int:
    """Return the highest number among files named ``<zero-padded number><extension>``, or 0 if there are none."""
    fs, pattern = _resolve_hadoop_path(
        spark, _GLOB_CHARACTER.sub(r"\\\g<0>", folder) + f"/[0-9]*{extension}"
    )
    # Matches are sorted, so only the last few need to be fetched from the JVM.
    entries = fs.globStatus(pattern) or []
    stems = (
        entry.getPath().getName().removesuffix(extension) for entry in reversed(entries)
    )
    return next((int(stem) for stem in stems if stem.isdecimal()), 0)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path``, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a file containing ``text``. Return ``False`` if ``path`` already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return not fs.exists(hadoop_path) and fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    )
