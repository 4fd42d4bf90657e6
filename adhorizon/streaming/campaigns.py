"""Streaming jobs that recompute a campaign's forecast and flights whenever it receives new rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adhorizon.functions.arithmetic import ratio
from adhorizon.functions.seasonality import point_total
from adhorizon.operators.campaigns import CAMPAIGN_KEY, merge_flights
from adhorizon.operators.facts import clean_rows
from adhorizon.operators.fitting import fit_models, with_trend_label
from adhorizon.schema import DEFAULT_HORIZON
from adhorizon.sources.store import Transaction, open_store
from adhorizon.streaming.batches import run_available_now, current, upsert_rows
from adhorizon.streaming.campaign_state import stream_updated_histories
from adhorizon.streaming.feeds import stream_raw_rows

FORECASTS = "campaign_forecasts"
FLIGHTS = "flights"


def _update_forecasts(change: Transaction, touched: DataFrame) -> None:
    histories = touched.selectExpr(
        "'campaign' AS level", "channel", "campaign_id AS series_id", "history"
    )
    forecasts = with_trend_label(fit_models(histories)).select(
        "channel",
        F.col("series_id").alias("campaign_id"),
        "n_obs",
        "last_date",
        "revenue_mean",
        "spend_mean",
        "trend_slope",
        "trend",
        point_total(DEFAULT_HORIZON).alias("point_total"),
    )
    roas = ratio("point_total", F.col("spend_mean") * DEFAULT_HORIZON)
    upsert_rows(
        change, FORECASTS, CAMPAIGN_KEY, forecasts.withColumn("point_roas", roas)
    )


def stream_campaign_forecast(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refit and upsert the 30-day point forecast of each updated campaign, and return the latest forecasts.

    A late-arriving row can shift the index of every later day, so each campaign's daily totals are kept in state.
    """
    store = open_store(spark, store_dir, "forecast-stream")
    updated_histories = stream_updated_histories(
        clean_rows(stream_raw_rows(store, data_dir))
    )
    return current(
        run_available_now(updated_histories, store, _update_forecasts),
        FORECASTS,
        CAMPAIGN_KEY,
    )


def _update_flights(change: Transaction, touched: DataFrame) -> None:
    days = touched.select(*CAMPAIGN_KEY, F.inline("history")).selectExpr(
        "*", "date AS start_date", "date AS end_date"
    )
    upsert_rows(change, FLIGHTS, CAMPAIGN_KEY, merge_flights(days))


def stream_campaign_flights(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Split each campaign's spend into flights at gaps longer than a week, and return all flights.

    A late-arriving row can extend a flight or merge two, so all flights of an updated campaign are rewritten.
    """
    store = open_store(spark, store_dir, "flight-stream")
    updated_histories = stream_updated_histories(
        clean_rows(stream_raw_rows(store, data_dir)).filter("spend > 0")
    )
    return current(
        run_available_now(updated_histories, store, _update_flights),
        FLIGHTS,
        CAMPAIGN_KEY,
    )
