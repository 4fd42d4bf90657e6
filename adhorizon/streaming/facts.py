"""Streaming jobs that incrementally update the fact table and daily channel totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adhorizon.operators.facts import MERGE_RULES, clean_rows
from adhorizon.operators.features import with_channel_ratios
from adhorizon.plans.ingest import FACTS, merge_into_facts
from adhorizon.schema import FACT_COLUMNS, FACT_KEY, MEASURES
from adhorizon.sources.store import open_store
from adhorizon.streaming.batches import run_available_now, upsert_stream_aggregates
from adhorizon.streaming.campaign_state import pre_aggregate
from adhorizon.streaming.feeds import stream_raw_rows

CHANNEL_DAYS = "channel_days"
CHANNEL_DAY_KEY = ["date", "channel"]


def stream_fact_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge each batch into the fact table, including arbitrarily late rows, and return the table."""
    store = open_store(spark, store_dir, "fact-stream")
    rows = clean_rows(stream_raw_rows(store, data_dir)).select(*FACT_KEY, *MERGE_RULES)
    facts = run_available_now(rows, store, merge_into_facts).read(FACTS)
    return facts.select(
        *FACT_COLUMNS,
        "n_rows",
        F.col("received_at").cast("date").alias("last_received_date")
    )


def stream_channel_daily(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the daily channel totals updated by each batch, and return the latest totals for all days.

    The state holds the totals and the campaign-day keys used for deduplication, so a campaign that appears
    in several batches is counted once per day. Each batch looks up only the keys it contains.
    """
    store = open_store(spark, store_dir, "channel-stream")
    rows = clean_rows(stream_raw_rows(store, data_dir)).select(*FACT_KEY, *MEASURES)
    new_campaign_days = (
        pre_aggregate(rows, FACT_KEY)
        .dropDuplicates()
        .withColumn("n_campaigns", F.lit(1))
    )
    sums = (F.sum(name).alias(name) for name in (*MEASURES, "n_campaigns"))
    totals = (
        rows.unionByName(new_campaign_days, allowMissingColumns=True)
        .groupBy(*CHANNEL_DAY_KEY)
        .agg(*sums)
    )
    return upsert_stream_aggregates(
        with_channel_ratios(totals), store, CHANNEL_DAYS, CHANNEL_DAY_KEY
    )
