"""Incremental updates to stored facts and models from new deliveries, including late-arriving rows."""

import datetime
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adhorizon.functions.seasonality import point_total
from adhorizon.operators.facts import MERGE_RULES, fingerprint
from adhorizon.operators.fitting import fit_models, with_names
from adhorizon.operators.series import (
    collect_histories,
    series_totals,
    with_series_keys,
)
from adhorizon.plans.ingest import (
    DELIVERIES,
    FACTS,
    last_merged_facts,
    merge_into_facts,
)
from adhorizon.plans.inputs import DELIVERY_START, read_checked_rows, received_before
from adhorizon.plans.models import MODELS, fit_named_models, store_models, utc_now
from adhorizon.runtime import materialise
from adhorizon.schema import DEFAULT_HORIZON, FACT_COLUMNS, FACT_KEY, SERIES_KEY
from adhorizon.sources.store import Transaction, Snapshot, Store, open_store

log = logging.getLogger(__name__)


def get_affected_series(snapshot: Snapshot) -> DataFrame:
    """Return the series affected by the last merge, including both old and new series if a campaign type changed."""
    campaign_types = F.explode(
        F.array_distinct(F.array_compact(F.array("campaign_type", "old_campaign_type")))
    )
    facts = last_merged_facts(snapshot).withColumn("campaign_type", campaign_types)
    return with_series_keys(facts).select(*SERIES_KEY).distinct()


def _refit_affected_series(txn: Transaction) -> None:
    """Refit the affected series. Other campaigns' facts are only aggregated into the roll-ups, in the scan stage.

    The new models are appended as a separate part, so finished campaigns end up in parts that are not rewritten.
    """
    affected = materialise(get_affected_series(txn), "touched-series")
    join_keys = list(SERIES_KEY)
    facts = txn.read(FACTS)
    campaigns = affected.filter("level = 'campaign'").selectExpr(
        "series_id AS campaign_id", "channel"
    )
    campaign_facts = facts.join(campaigns, ["campaign_id", "channel"], "left_semi")
    rollups = (
        series_totals(facts)
        .filter("level != 'campaign'")
        .join(affected, join_keys, "left_semi")
    )
    histories = collect_histories(
        rollups.unionByName(series_totals(campaign_facts).filter("level = 'campaign'"))
    )
    if stale_parts := txn.parts_holding(MODELS, affected):
        txn.compact(
            MODELS,
            stale_parts,
            txn.read(MODELS, stale_parts).join(affected, join_keys, "left_anti"),
        )
    txn.append(MODELS, with_names(fit_models(histories), campaign_facts))
    txn.notes["trained_at"] = utc_now()


def _drop_derived_tables(txn: Transaction) -> None:
    """Drop stale training outputs from the commit so that readers cannot mix them with the updated facts."""
    if stale_tables := sorted(set(txn.tables) - {FACTS, DELIVERIES, MODELS}):
        for table in stale_tables:
            txn.forget(table)
        txn.notes.update(outdated=stale_tables, features_input=None)
        log.warning(
            "These tables of %s are outdated until it is trained again: %s.",
            txn.path,
            ", ".join(stale_tables),
        )


def apply_delivery(store: Store, rows: DataFrame) -> Snapshot:
    """Upsert cleaned rows into the stored facts and, if the store has models, refit the affected ones.

    Both updates are written in one commit, which is returned. Deliveries are identified by a content
    fingerprint, so reapplying one is a no-op that returns the original commit. Features, the tree check and
    the training summary remain only in earlier commits and are listed in the ``outdated`` note.
    """
    delivery_hash = fingerprint(rows.select(*FACT_KEY, *MERGE_RULES))
    snapshot = store.snapshot()
    delivery_log = store.spark.range(1).select(
        F.lit(delivery_hash).alias("content"),
        F.lit(snapshot.version + 1).alias("version"),
    )
    if DELIVERIES in snapshot.tables:
        if (
            existing_delivery := snapshot.read(DELIVERIES)
            .filter(F.col("content") == delivery_hash)
            .first()
        ):
            return store.snapshot(existing_delivery.version)
        delivery_log = delivery_log.union(snapshot.read(DELIVERIES))
    with store.change(snapshot) as txn:
        merge_into_facts(txn, rows)
        if MODELS in txn.tables:
            _refit_affected_series(txn)
        _drop_derived_tables(txn)
        txn.replace(DELIVERIES, delivery_log.hint("rebalance"))
    return txn


def _upsert_action(old_value_column: str) -> Column:
    return (
        F.when(F.isnull(old_value_column), "inserted")
        .otherwise("updated")
        .alias("action")
    )


def get_fact_changes(commit: Snapshot) -> DataFrame:
    """Return the facts that a delivery inserted or updated, with their previous spend and revenue."""
    facts = last_merged_facts(commit)
    return facts.select(
        *FACT_COLUMNS,
        _upsert_action("old_spend"),
        "n_new_rows",
        "old_spend",
        "old_revenue",
    )


def get_model_changes(
    store: Store, commit: Snapshot, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Return each refitted series' observation count, last date and point total before and after a delivery."""
    metrics = {
        "n_obs": F.col("n_obs"),
        "last_date": F.col("last_date"),
        "point_total": point_total(horizon),
    }

    def read_metrics(snapshot: Snapshot, prefix: str) -> DataFrame:
        columns = [expr.alias(prefix + name) for name, expr in metrics.items()]
        return snapshot.read(MODELS).select(*SERIES_KEY, *columns)

    return (
        read_metrics(commit, "")
        .join(get_affected_series(commit), list(SERIES_KEY), "left_semi")
        .join(
            read_metrics(store.snapshot(commit.version - 1), "old_"),
            list(SERIES_KEY),
            "left",
        )
        .select(
            *SERIES_KEY,
            _upsert_action("old_n_obs"),
            *(prefix + name for name in metrics for prefix in ("old_", "")),
        )
    )


def _split_by_arrival(
    rows: DataFrame, cutoff_date: datetime.date
) -> tuple[DataFrame, DataFrame]:
    return rows.filter(received_before(cutoff_date)), rows.filter(
        ~received_before(cutoff_date)
    )


def upsert_late_rows(
    spark: SparkSession, data_dir: str, delivery_start: datetime.date = DELIVERY_START
) -> DataFrame:
    """Store the facts received before ``delivery_start``, upsert the remaining rows and return the changes."""
    initial_rows, delivery_rows = _split_by_arrival(
        read_checked_rows(spark, data_dir), delivery_start
    )
    store = open_store(spark, None, "facts")
    with store.change() as txn:
        merge_into_facts(txn, initial_rows)
    return get_fact_changes(apply_delivery(store, delivery_rows))


def refit_changed_series(
    spark: SparkSession, data_dir: str, delivery_start: datetime.date = DELIVERY_START
) -> DataFrame:
    """Store models fitted on rows received before ``delivery_start``, upsert the rest and return the model changes."""
    initial_rows, delivery_rows = _split_by_arrival(
        read_checked_rows(spark, data_dir), delivery_start
    )
    store = open_store(spark, None, "models")
    with store.change() as txn:
        store_models(txn, fit_named_models(merge_into_facts(txn, initial_rows)))
    return get_model_changes(store, apply_delivery(store, delivery_rows))
