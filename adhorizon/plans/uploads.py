"""Reports on advertisers' CSV uploads, from file discovery to normalised facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adhorizon.functions.file_names import infer_channel, infer_fallback_type, is_csv
from adhorizon.operators import (
    diagnosis,
    folders,
    large_exports,
    upload_history,
    uploads,
)
from adhorizon.plans.inspection import process_by_size, extract_upload_facts
from adhorizon.runtime import materialise
from adhorizon.sources.store import open_store
from adhorizon.sources.uploads import list_uploads

HISTORY = "upload_history"
_FEED_UPLOAD_KEY = (*folders.FEED_KEY, "uploaded_at")


def _list_all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_uploads(spark, data_dir).filter("file_name IS NOT NULL")


def _list_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_uploads(spark, data_dir).filter(is_csv(F.col("file_name")))


def _list_routed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return folders.routed(list_uploads(spark, data_dir))


def _with_null_cell_count(texts: DataFrame) -> DataFrame:
    return uploads.scan(texts).withColumn("n_null_cells", uploads.count_null_cells())


def _inspect_spend_unit(texts: DataFrame) -> DataFrame:
    return uploads.with_spend_unit(uploads.inspect(texts))


def source_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each file's platform and flag the file to load for each advertiser and platform."""
    return folders.discover(_list_all_files(spark, data_dir))


def file_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's channel and the fallback campaign type to use if it has no type column."""
    file_name = F.col("file_name")
    return _list_all_files(spark, data_dir).select(
        "file_id",
        infer_channel(file_name).alias("channel"),
        infer_fallback_type(file_name).alias("fallback_type"),
    )


def export_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CSV file is readable, with its column names, record count and null cell count."""
    scanned = process_by_size(
        _list_csv_files(spark, data_dir),
        _with_null_cell_count,
        large_exports.with_null_cells,
    )
    return scanned.select(
        "file_id", "readable", "column_names", "n_records", "n_null_cells"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each readable file: numeric or text, distinct values, and whether it contains dates."""
    profiled = process_by_size(
        _list_csv_files(spark, data_dir),
        lambda texts: uploads.with_profile(uploads.scan(texts)),
    )
    return profiled.select("file_id", F.inline("profile"))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source column mapped to each of the ten roles, for every readable file."""
    return (
        process_by_size(_list_csv_files(spark, data_dir))
        .filter("readable")
        .select("*", F.explode("roles").alias("role", "position"))
        .select(
            "file_id",
            "role",
            "position",
            F.get("column_names", "position").alias("column_name"),
        )
    )


def spend_unit_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each file reports spend in micros, and return its total spend in currency units."""
    return (
        process_by_size(
            _list_csv_files(spark, data_dir),
            _inspect_spend_unit,
            large_exports.with_spend_figures,
        )
        .withColumn("spend_column", uploads.header_of("spend"))
        .filter("spend_column IS NOT NULL")
        .select(
            "file_id",
            "spend_column",
            "n_positive",
            "median_positive",
            "is_micros",
            "total_spend",
        )
    )


def normalize_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise every loadable file in the archive to the fact schema, regardless of platform or age."""
    return extract_upload_facts(_list_csv_files(spark, data_dir))


def loader_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the assumptions made when loading each file: fallbacks for missing columns and spend read as micros."""
    return diagnosis.guesses(
        process_by_size(_list_csv_files(spark, data_dir), _inspect_spend_unit)
    )


def export_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in columns or roles between an advertiser's consecutive uploads for a platform."""
    return upload_history.detect_schema_changes(
        process_by_size(_list_routed_files(spark, data_dir))
    )


def export_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign days that each upload adds, removes or restates compared with the previous upload."""
    facts = extract_upload_facts(_list_routed_files(spark, data_dir), _FEED_UPLOAD_KEY)
    amounts = facts.select(
        *_FEED_UPLOAD_KEY, "file_id", "date", "campaign_id", "spend", "revenue"
    )
    return upload_history.detect_restatements(materialise(amounts, "upload-facts"))


def stitch_upload_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge each advertiser's overlapping uploads into one history, using the latest upload for each day.

    Overwrite the stored history, sorted by advertiser, and return the stored table.
    """
    facts = materialise(
        extract_upload_facts(_list_routed_files(spark, data_dir), _FEED_UPLOAD_KEY),
        "upload-facts",
    )
    with open_store(spark, store_dir, "history").change() as change:
        return change.replace(
            HISTORY,
            upload_history.select_latest_facts(facts).orderBy(
                *folders.FEED_KEY, "date", "campaign_id"
            ),
        )
