"""Stateful streaming aggregations for feed quality, sliding-window ROAS and actuals versus plan."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adhorizon.functions.arithmetic import ratio, ratio_to_amount
from adhorizon.functions.seasonality import point_total
from adhorizon.functions.values import clean_measure, is_day, is_negative
from adhorizon.operators.backtests import known_on
from adhorizon.operators.facts import clean_rows, merge_rows
from adhorizon.operators.fitting import fit_models
from adhorizon.operators.series import series_histories, with_series_keys
from adhorizon.plans.inputs import read_checked_rows
from adhorizon.schema import DEFAULT_HORIZON, MEASURES, SERIES_KEY
from adhorizon.sources.store import Transaction, open_store
from adhorizon.streaming.batches import run_available_now, upsert_stream_aggregates
from adhorizon.streaming.feeds import stream_raw_rows

FEED_QUALITY = "feed_quality"
SLIDING_ROAS = "sliding_roas"
PLAN = "plan"
ACTUALS = "actuals"

WINDOW_DAYS = 7
PLAN_DATE = datetime.date(2026, 12, 1)


def daily_feed_quality(raw_df: DataFrame) -> DataFrame:
    """Count the raw rows with each data quality issue, per channel and received date."""
    spend = clean_measure(F.col("spend"))
    revenue = clean_measure(F.col("revenue"))
    issue_conditions = {
        "missing_id_rows": F.isnull("campaign_id"),
        "negative_rows": F.greatest(*(is_negative(F.col(name)) for name in MEASURES)),
        "revenue_without_spend_rows": (revenue > 0) & (spend == 0),
        "late_rows": F.datediff("received_date", F.col("raw_date").try_cast("date"))
        > 1,
    }
    has_valid_date = F.col("dated")
    return (
        raw_df.withColumns(
            {
                "dated": is_day(F.col("raw_date")),
                "received_date": F.col("received_at").cast("date"),
            }
        )
        .groupBy("channel", "received_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~has_valid_date).alias("bad_date_rows"),
            *(
                F.count_if(has_valid_date & condition).alias(name)
                for name, condition in issue_conditions.items()
            ),
        )
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Track daily counts per feed of invalid dates, missing ids, negative values, revenue without spend and late rows."""
    store = open_store(spark, store_dir, "quality-stream")
    counts_df = daily_feed_quality(stream_raw_rows(store, data_dir))
    return upsert_stream_aggregates(
        counts_df, store, FEED_QUALITY, ["channel", "received_date"]
    )


def aggregate_sliding_windows(
    daily_df: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Sum daily totals per channel and campaign type over windows of ``window_days`` days with a one-day slide."""
    window_starts = F.sequence(F.date_sub("date", window_days - 1), "date")
    return (
        daily_df.withColumn("window_start", F.explode(window_starts))
        .groupBy(
            "channel",
            "campaign_type",
            "window_start",
            F.date_add("window_start", window_days - 1).alias("window_end"),
        )
        .agg(*(F.sum(name).alias(name) for name in ("n_rows", "spend", "revenue")))
        .withColumn("roas", ratio("revenue", "spend"))
    )


def stream_sliding_roas(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Track seven-day spend, revenue and ROAS per channel and campaign type.

    The state store holds one aggregate per channel, campaign type and day. These aggregates are exploded
    into windows, which avoids duplicating every input row.
    """

    def write_windows(txn: Transaction, batch_df: DataFrame) -> None:
        txn.replace(SLIDING_ROAS, aggregate_sliding_windows(batch_df))

    store = open_store(spark, store_dir, "roas-stream")
    daily_df = (
        clean_rows(stream_raw_rows(store, data_dir))
        .groupBy("channel", "campaign_type", "date")
        .agg(*(F.sum(name).alias(name) for name in ("n_rows", "spend", "revenue")))
    )
    return run_available_now(daily_df, store, write_windows, "complete").read(
        SLIDING_ROAS
    )


def build_plan_as_of(
    df: DataFrame, plan_date: datetime.date, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Forecast revenue and spend for each series active on ``plan_date``, using only data available by that date."""
    models_df = fit_models(
        series_histories(merge_rows(df.filter(known_on() <= plan_date)))
    )
    return models_df.filter(F.col("last_date") == plan_date).select(
        *SERIES_KEY,
        point_total(horizon).alias("planned_revenue"),
        (F.col("spend_mean") * horizon).alias("planned_spend"),
    )


def stream_forecast_tracking(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    plan_date: datetime.date = PLAN_DATE,
) -> DataFrame:
    """Track actual revenue against the 30-day plan for each active series.

    The first run on a store persists the plan and its date; later runs reuse both.
    """
    store = open_store(spark, store_dir, "tracking-stream")
    if PLAN not in store.snapshot().tables:
        with store.change(plan_date=plan_date.isoformat()) as txn:
            txn.replace(
                PLAN, build_plan_as_of(read_checked_rows(spark, data_dir), plan_date)
            )
    days_ahead = F.datediff(
        "date", F.lit(store.snapshot().notes["plan_date"]).cast("date")
    )
    totals_df = (
        with_series_keys(
            clean_rows(stream_raw_rows(store, data_dir)).filter(
                days_ahead.between(1, DEFAULT_HORIZON)
            )
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("revenue").alias("actual_revenue"),
            F.sum("spend").alias("actual_spend"),
            F.max("date").alias("last_actual_date"),
        )
    )
    actuals_df = upsert_stream_aggregates(totals_df, store, ACTUALS, SERIES_KEY)
    joined_df = (
        store.read(PLAN)
        .join(actuals_df, list(SERIES_KEY), "left")
        .fillna(0.0, ["actual_revenue", "actual_spend"])
    )
    return joined_df.withColumn(
        "attainment", ratio_to_amount("actual_revenue", "planned_revenue")
    )
