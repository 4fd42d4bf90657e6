"""Data quality reports on the platform exports and the fact table."""

import datetime
import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adhorizon.operators import quality
from adhorizon.operators.sketches import profile_table
from adhorizon.plans.inputs import read_facts, read_rows
from adhorizon.runtime import materialise
from adhorizon.sources.platforms import (
    Platform,
    to_raw_rows,
    check_exports,
    union_raw_rows,
    read_exports,
)
from adhorizon.sources.store import open_store

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
DIRTY_COLUMNS = ("channel", "row_id", "raw_date", "problems", "dropped")


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise counts, date range, zero-budget campaigns, revenue without spend and missing channels in one row."""
    return quality.describe_facts(read_facts(spark, data_dir)).select(
        "row_count",
        "campaign_count",
        "channel_count",
        "date_min",
        "date_max",
        "span_days",
        "zero_budget_campaigns",
        "revenue_without_spend_rows",
        "missing_channels",
        "n_warnings",
    )


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and revenue between the raw exports and the fact table, per channel."""
    return quality.reconcile(union_raw_rows(read_exports(spark, data_dir)))


def _find_dirty_rows(platform: Platform, export: DataFrame) -> DataFrame:
    raw_df = to_raw_rows(
        platform, export.withColumn("original", F.struct("*")), "original"
    )
    original_record = F.when(F.col("dropped"), F.col("original")).alias(platform.table)
    return quality.find_invalid_rows(raw_df, platform.own_measures).select(
        *DIRTY_COLUMNS, original_record
    )


def dirty_rows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the raw rows that cleaning drops or repairs, with the reasons.

    Dropped rows are written to ``quarantine``, with their original columns in a struct named after the source table.
    """
    check_exports(spark, data_dir)
    exports = read_exports(spark, data_dir)
    platform_dfs = (
        _find_dirty_rows(platform, export) for platform, export in exports.items()
    )
    dirty_df = materialise(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), platform_dfs),
        "dirty-rows",
    )
    source_columns = [platform.table for platform in exports]
    with open_store(spark, store_dir, "quarantine").change() as change:
        change.replace(
            QUARANTINE,
            dirty_df.filter("dropped").select(
                "channel", "row_id", "problems", *source_columns
            ),
        )
    return dirty_df.select(*DIRTY_COLUMNS)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fact keys with multiple source rows, and how much exact duplicates inflate their totals."""
    return quality.find_duplicate_keys(read_rows(spark, data_dir))


def campaign_type_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from each platform's type labels to the common taxonomy, with spend per label."""
    return quality.type_mapping(read_rows(spark, data_dir))


def attribution_lag_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's revenue attribution lag, which shows how incomplete the most recent days are."""
    return quality.lag_curve(read_rows(spark, data_dir))


def revenue_nowcast(
    spark: SparkSession, data_dir: str, as_of: datetime.date | None = None
) -> DataFrame:
    """Estimate each channel's final revenue for the 90 days up to ``as_of``, allowing for late-arriving revenue.

    ``as_of`` defaults to the last day of regular data arrivals. Later rows are excluded with a warning.
    """
    arrivals = read_rows(spark, data_dir).withColumn(
        "received_at", F.col("received_at").cast("date")
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("revenue", "n_rows"))
    arrivals = materialise(
        arrivals.groupBy("channel", "date", "received_at").agg(*sum_exprs), "arrivals"
    )
    as_of = as_of or quality.infer_as_of_date(arrivals.select("received_at"))
    (n_excluded,) = (
        arrivals.filter(F.greatest("date", "received_at") > as_of)
        .agg(F.sum("n_rows"))
        .first()
    )
    if n_excluded:
        log.warning(
            "%d rows arrive or are dated after %s and are left out of the nowcast.",
            n_excluded,
            as_of,
        )
    return quality.nowcast(arrivals, as_of)


def approx_export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and approximate distinct counts for every raw column, in one pass per export."""
    profiles = [
        profile_table(export).select(F.lit(platform.table).alias("table_name"), "*")
        for platform, export in read_exports(spark, data_dir).items()
    ]
    return reduce(DataFrame.union, profiles)
