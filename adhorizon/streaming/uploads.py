"""Streaming validation and normalisation of CSV uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adhorizon.operators.folders import FEED_KEY, UPLOAD_ORDER, own_issues, routed
from adhorizon.operators.uploads import (
    inspect,
    normalise_uploads,
    aggregate_file_totals,
)
from adhorizon.runtime import cached, run_concurrently
from adhorizon.sources.store import Transaction, Snapshot, open_store
from adhorizon.streaming.batches import (
    run_available_now,
    current,
    is_fragmented,
    upsert_rows,
)
from adhorizon.streaming.feeds import stream_uploads

FEEDS = "feeds"
FEED_FACTS = "feed_facts"
REJECTED = "rejected_files"


def _get_current_file_ids(feeds_df: DataFrame) -> DataFrame:
    return feeds_df.filter("current IS NOT NULL").select("current.file_id")


def read_current_facts(snapshot: Snapshot) -> DataFrame:
    """Read the facts from the latest loadable file for each advertiser and platform."""
    return snapshot.read(FEED_FACTS).join(
        _get_current_file_ids(current(snapshot, FEEDS, FEED_KEY)),
        "file_id",
        "left_semi",
    )


def _update_feeds(change: Transaction, files_df: DataFrame) -> DataFrame:
    """Return the updated file counts and current file for each feed in ``files_df``."""

    def aggregate_by_feed(df: DataFrame) -> DataFrame:
        counts = (F.sum(name).alias(name) for name in ("n_files", "n_rejected"))
        return df.groupBy(*FEED_KEY).agg(*counts, F.max("current").alias("current"))

    is_loadable = F.col("loadable")
    status_columns = {
        "n_files": F.lit(1),
        "n_rejected": (~is_loadable).cast("int"),
        "current": F.when(is_loadable, F.struct(*UPLOAD_ORDER)),
    }
    feeds_df = aggregate_by_feed(files_df.withColumns(status_columns))
    if FEEDS not in change.tables:
        return feeds_df
    return aggregate_by_feed(
        feeds_df.unionByName(
            current(change, FEEDS, FEED_KEY).join(feeds_df, list(FEED_KEY), "left_semi")
        )
    )


def _ingest_batch(change: Transaction, inspected: DataFrame) -> None:
    if is_fragmented(change, FEED_FACTS):
        change.replace(FEED_FACTS, read_current_facts(change))
        change.replace(REJECTED, change.read(REJECTED))
    with cached(inspected) as files_df:
        feeds_df = upsert_rows(change, FEEDS, FEED_KEY, _update_feeds(change, files_df))
        latest_files_df = files_df.join(
            _get_current_file_ids(feeds_df), "file_id", "left_semi"
        )
        reasons = own_issues().alias("reasons")
        rejected_df = files_df.filter("NOT loadable").select(
            *FEED_KEY, *UPLOAD_ORDER, "file_name", reasons
        )
        run_concurrently(
            change.spark,
            lambda: change.append(
                FEED_FACTS, normalise_uploads(latest_files_df, FEED_KEY)
            ),
            lambda: change.append(REJECTED, rejected_df),
        )


def stream_export_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest the latest loadable file for each advertiser and platform, and return the status of each feed.

    An invalid or older file never replaces the current one. Rejected files are stored with their rejection reasons.
    """
    store = open_store(spark, store_dir, "upload-stream")
    inspected_df = inspect(routed(stream_uploads(store, data_dir)))
    snapshot = run_available_now(inspected_df, store, _ingest_batch)
    totals_df = aggregate_file_totals(snapshot.read(FEED_FACTS), FEED_KEY)
    return (
        current(snapshot, FEEDS, FEED_KEY)
        .withColumn("file_id", F.col("current.file_id"))
        .join(totals_df, [*FEED_KEY, "file_id"], "left")
        .withColumnRenamed("file_id", "current_file_id")
        .fillna(0, ["n_facts", "spend", "revenue"])
        .select(
            *FEED_KEY,
            "n_files",
            "n_rejected",
            "current_file_id",
            "n_facts",
            "spend",
            "revenue",
            "last_date"
        )
    )
