"""Apply streaming micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adhorizon.sources.store import Transaction, Snapshot, Store

BATCH_ID = "batch_id"
# Compaction threshold: this many appended parts are merged into one, dropping superseded rows.
MAX_PARTS = 24


def apply_once(
    store: Store,
    apply: Callable[[Transaction, DataFrame], object],
    batch: DataFrame,
    batch_id: int,
) -> None:
    """Commit a batch's changes atomically with its batch ID. Replaying a batch leaves the store unchanged."""
    snapshot = store.snapshot()
    if batch_id <= snapshot.notes.get(BATCH_ID, -1):
        # Stateful operators only advance their own state if the batch is consumed.
        batch.write.format("noop").mode("append").save()
        return
    with store.change(snapshot, **{BATCH_ID: batch_id}) as change:
        apply(change, batch)


def run_available_now(
    stream_df: DataFrame,
    store: Store,
    apply: Callable[[Transaction, DataFrame], object],
    output_mode: str = "append",
) -> Snapshot:
    """Process all new input since the store's last checkpoint, then stop and return the latest snapshot."""
    query = (
        stream_df.writeStream.foreachBatch(
            lambda batch, batch_id: apply_once(store, apply, batch, batch_id)
        )
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return store.snapshot()


def is_fragmented(snapshot: Snapshot, table: str) -> bool:
    """Return whether ``table`` has enough parts to need compaction."""
    return len(snapshot.parts(table)) >= MAX_PARTS


def _get_latest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest_batch_id = F.max(BATCH_ID).over(Window.partitionBy(*keys))
    return (
        rows.withColumn("latest", latest_batch_id)
        .filter(f"{BATCH_ID} = latest")
        .drop("latest")
    )


def current(snapshot: Snapshot, table: str, keys: Sequence[str]) -> DataFrame:
    """Return each key's rows from the latest batch that upserted it into ``table``."""
    return _get_latest_rows(snapshot.read(table), keys).drop(BATCH_ID)


def upsert_rows(
    change: Transaction, table: str, keys: Sequence[str], rows: DataFrame
) -> DataFrame:
    """Upsert ``rows`` by appending them as the latest version of their keys, and return them as stored.

    Compaction is tiered: ``MAX_PARTS`` batches are merged into one part, ``MAX_PARTS`` such parts into
    a larger one, and so on. Each row is therefore rewritten only a logarithmic number of times.
    """
    batch_id = change.notes[BATCH_ID]
    upserted_df = change.append(
        table, rows.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
    ).drop(BATCH_ID)
    tiers_to_compact = next(
        tier for tier in count() if (batch_id + 1) % MAX_PARTS ** (tier + 1)
    )
    if tiers_to_compact:
        parts_to_compact = list(change.parts(table))[
            -tiers_to_compact * (MAX_PARTS - 1) - 1 :
        ]
        change.compact(
            table,
            parts_to_compact,
            _get_latest_rows(change.read(table, parts_to_compact), keys),
        )
    return upserted_df


def upsert_stream_aggregates(
    totals: DataFrame, store: Store, table: str, keys: Sequence[str]
) -> DataFrame:
    """Run a streaming aggregation, upsert the groups updated by each batch, and return all groups."""
    snapshot = run_available_now(
        totals,
        store,
        lambda change, updates_df: upsert_rows(change, table, keys, updates_df),
        "update",
    )
    return current(snapshot, table, keys)
