"""Incremental upload ingestion, deduplicated so that identical content is normalised once per advertiser and platform."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adhorizon.functions.file_names import infer_channel, infer_fallback_type
from adhorizon.operators.folders import FEED_KEY, UPLOAD_ORDER, only, routed
from adhorizon.operators.skew import salted_left_join
from adhorizon.plans.inspection import extract_upload_facts
from adhorizon.runtime import materialise
from adhorizon.schema import FACT_COLUMNS
from adhorizon.sources.store import Snapshot, Store, open_store
from adhorizon.sources.uploads import has_text_column, list_uploads, with_digest

SEEN_FILES = "seen_files"
CONTENTS = "contents"
UPLOAD_FACTS = "upload_facts"
CONTENT_KEY = [*FEED_KEY, "content_md5"]
OUTCOME_COLUMNS = ["loaded_file_id", "n_facts", "revenue"]

SECOND_RUN_START = datetime.date(2026, 12, 15)


def _find_candidate_files(files: DataFrame, seen_files: DataFrame) -> DataFrame:
    """Return files that may be new. Archives are only filtered by the earliest new upload time, to avoid shuffling text."""
    new_files = files.join(seen_files, "file_id", "left_anti")
    if not has_text_column(files):
        return new_files
    (min_uploaded_at,) = new_files.agg(F.min("uploaded_at").cast("string")).first()
    return files.filter(
        F.col("uploaded_at") >= F.lit(min_uploaded_at).cast("timestamp_ntz")
    )


def ingest_new_uploads(store: Store, uploads: DataFrame) -> None:
    """Register unseen uploads in the store and append the facts of those with new content.

    Files are deduplicated by content hash before the text of the new ones is fetched. The facts and the
    file list are committed atomically, so an interrupted run is safe to retry.
    """
    snapshot = store.snapshot()
    files = routed(uploads)
    seen_files = snapshot.read(SEEN_FILES) if SEEN_FILES in snapshot.tables else None
    if seen_files is not None:
        files = _find_candidate_files(files, seen_files)
    new_files = materialise(
        with_digest(files).select(*FEED_KEY, *UPLOAD_ORDER, "file_name", "content_md5"),
        "digests",
    )
    if (
        seen_files is not None
        and (new_files := new_files.join(seen_files, "file_id", "left_anti")).isEmpty()
    ):
        return

    new_contents = new_files.groupBy(*CONTENT_KEY).agg(
        F.min("file_id").alias("file_id")
    )
    if seen_files is not None:
        new_contents = new_contents.join(
            seen_files.select(*CONTENT_KEY).distinct(), CONTENT_KEY, "left_anti"
        )
    files_to_load = only(files, new_contents.select("file_id", "content_md5"))
    with store.change(snapshot) as txn:
        facts = extract_upload_facts(files_to_load, [*CONTENT_KEY, "has_types"]).drop(
            "file_id", "channel"
        )
        facts_by_content = txn.append(UPLOAD_FACTS, facts).groupBy(*CONTENT_KEY)
        txn.append(
            CONTENTS,
            facts_by_content.agg(
                F.count("*").alias("n_facts"), F.sum("revenue").alias("revenue")
            ),
        )
        txn.append(SEEN_FILES, new_files)


def read_manifest(snapshot: Snapshot) -> DataFrame:
    """Return every seen file with its status: ``loaded``, ``reused`` or ``rejected``.

    Among uploads with identical content, the earliest counts as loaded, even if they were ingested out of
    order. A loadable file has at least five valid dates, so content without facts must have been rejected.
    """
    seen_files = snapshot.read(SEEN_FILES)
    first_uploads = seen_files.groupBy(*CONTENT_KEY).agg(
        F.min(F.struct(*UPLOAD_ORDER))["file_id"].alias("loaded_file_id")
    )
    action = (
        F.when(F.isnull("loaded_file_id"), "rejected")
        .when(F.col("loaded_file_id") == F.col("file_id"), "loaded")
        .otherwise("reused")
    )
    manifest = salted_left_join(
        seen_files,
        snapshot.read(CONTENTS).join(first_uploads, CONTENT_KEY),
        CONTENT_KEY,
        "file_id",
    )
    return manifest.select(
        "file_id", *CONTENT_KEY, action.alias("action"), *OUTCOME_COLUMNS, "file_name"
    )


def read_stored_facts(snapshot: Snapshot, manifest: DataFrame) -> DataFrame:
    """Return the stored facts for the given manifest rows.

    Facts are looked up by content key. The channel and fallback campaign type come from each file's own name.
    """
    inferred_columns = [
        infer_channel(F.col("file_name")).alias("channel"),
        infer_fallback_type(F.col("file_name")).alias("fallback"),
    ]
    files = manifest.filter("action != 'rejected'").select(
        "file_id", *CONTENT_KEY, *inferred_columns
    )
    return (
        salted_left_join(files, snapshot.read(UPLOAD_FACTS), CONTENT_KEY, "file_id")
        .withColumn("campaign_type", F.expr("IF(has_types, campaign_type, fallback)"))
        .select("advertiser_id", "file_id", *FACT_COLUMNS)
    )


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    second_run: datetime.date = SECOND_RUN_START,
) -> DataFrame:
    """Ingest the uploads from before ``second_run``, rerun on all uploads and return the resulting manifest."""
    uploads = list_uploads(spark, data_dir)
    store = open_store(spark, store_dir, "uploads")
    ingest_new_uploads(
        store,
        uploads.filter(F.col("uploaded_at") < F.lit(second_run).cast("timestamp_ntz")),
    )
    ingest_new_uploads(store, uploads)
    return read_manifest(store.snapshot()).drop("file_name")
