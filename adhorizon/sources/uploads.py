"""Load advertisers' CSV uploads from an archive table or from folders, with one row per file.

Archive rows contain the file content in ``csv_text``. Rows from a folder listing contain the file's
location and ``size`` instead, so that files can be filtered before they are opened.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adhorizon.errors import NoDataError
from adhorizon.runtime import materialise, repartition_by_keys
from adhorizon.sources import files, task_files

UPLOADS_TABLE = "export_files"
UPLOADS_SCHEMA = "file_id bigint, advertiser_id bigint, file_name string, uploaded_at timestamp_ntz, csv_text string"
# Files larger than this are read in blocks of this size.
BLOCK_BYTES = 8 << 20


def archive_path(data_dir: str) -> str:
    """Return the path of the upload archive in ``data_dir``."""
    return f"{data_dir}/{UPLOADS_TABLE}.parquet"


def list_folders(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """List the files in the named folders under ``root`` as uploads. The name "" refers to ``root`` itself.

    The folder name becomes ``advertiser_id`` and the modification time becomes ``uploaded_at``. A modified
    file gets a new ``file_id``. The listing runs on the executors and is materialised, so all downstream
    steps see the same files. A folder without files produces one row with a null ``file_name``.
    """
    if not names or not files.is_folder(spark, root):
        raise NoDataError(f"There are no files in {root}.")
    folders = repartition_by_keys(
        spark.createDataFrame(pa.table({"advertiser_id": names, "path": names})), "path"
    )
    listing = task_files.list_files(
        folders.withColumn("root", F.lit(files.to_uri(spark, root)))
    )
    listing = listing.select(
        F.xxhash64("root", "path", "changed_at", "size").alias("file_id"), "*"
    )
    return materialise(
        listing.withColumnRenamed("changed_at", "uploaded_at"), "listing"
    )


def list_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the uploads in ``data_dir`` from its archive table, falling back to its advertiser folders."""
    if files.exists(spark, archive_path(data_dir)):
        return spark.read.schema(UPLOADS_SCHEMA).parquet(archive_path(data_dir))
    return list_folders(spark, data_dir, files.list_subfolders(spark, data_dir))


def has_text_column(uploads: DataFrame) -> bool:
    """Return whether the uploads contain inline text rather than file locations."""
    return "csv_text" in uploads.columns


def is_large() -> Column:
    """Return a predicate that matches listed files larger than one block."""
    return F.col("size") > BLOCK_BYTES


def with_text(uploads: DataFrame) -> DataFrame:
    """Add ``csv_text`` if absent; null for missing or inaccessible files. Filter out large files first."""
    if has_text_column(uploads):
        return uploads
    return task_files.with_file_text(uploads).withColumnRenamed("text", "csv_text")


def with_digest(uploads: DataFrame) -> DataFrame:
    """Add ``content_md5`` to uploads of any size; null if the content is unavailable."""
    if has_text_column(uploads):
        return uploads.withColumn("content_md5", F.md5("csv_text"))
    return task_files.with_file_md5(uploads)
