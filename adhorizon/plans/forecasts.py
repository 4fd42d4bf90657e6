"""Forecasts and narrative summaries computed directly from the platform exports."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adhorizon.operators import forecasting, narrative, portfolio
from adhorizon.operators.fitting import fit_models
from adhorizon.operators.quality import infer_as_of_date
from adhorizon.operators.series import channel_histories, series_histories
from adhorizon.plans.inputs import read_facts, read_histories, read_rows
from adhorizon.plans.models import read_models
from adhorizon.runtime import materialise
from adhorizon.schema import (
    DEFAULT_HORIZON,
    FACT_KEY,
    FORECAST_VALUES,
    HISTORICAL_ROAS_RANGE,
    HORIZON,
    REVENUE_RANGE,
    SERIES_KEY,
)


def _fit_unnamed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_models(read_histories(spark, data_dir))


def _build_blended_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.blend_forecasts(
        forecasting.forecast(fit_models(channel_histories(read_rows(spark, data_dir))))
    )


def point_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' expected daily revenue for the next 90 days, with running totals."""
    return forecasting.project_days(_fit_unnamed_models(spark, data_dir))


def bootstrap_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deciles of each series' bootstrapped 90-day revenue totals."""
    return forecasting.forecast_percentiles(_fit_unnamed_models(spark, data_dir))


def parametric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and ROAS prediction intervals for series with too little history to bootstrap."""
    intervals = forecasting.parametric_ranges(_fit_unnamed_models(spark, data_dir))
    return intervals.select(*SERIES_KEY, HORIZON, "n_obs", *FORECAST_VALUES)


def series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the P10, P50 and P90 of each series' total revenue and ROAS over 30, 60 and 90 days."""
    forecasts = forecasting.forecast(_fit_unnamed_models(spark, data_dir))
    return forecasts.select(
        *SERIES_KEY, HORIZON, "method", "point_total", *FORECAST_VALUES
    )


def forecast_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast with its assumed spend, historical ROAS range and observation count."""
    return forecasting.forecast(read_models(spark, data_dir)).select(
        *SERIES_KEY,
        "campaign_name",
        "campaign_type",
        HORIZON,
        *FORECAST_VALUES,
        "spend_assumed",
        *HISTORICAL_ROAS_RANGE,
        "n_obs",
        "last_date",
    )


def top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten campaigns with the highest median forecast revenue for each horizon."""
    return portfolio.select_top_campaigns(
        forecasting.forecast(read_models(spark, data_dir))
    ).select(
        HORIZON,
        "rank",
        "channel",
        F.col("series_id").alias("campaign_id"),
        "campaign_name",
        "campaign_type",
        *FORECAST_VALUES,
    )


def blended_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portfolio revenue and revenue-weighted ROAS for each horizon."""
    return _build_blended_forecast(spark, data_dir).drop("ranking")


def channel_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by forecast revenue and report each one's share of the portfolio."""
    return portfolio.channel_contributions(_build_blended_forecast(spark, data_dir))


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive summary and its supporting metrics for each horizon."""
    return narrative.with_portfolio_summary(
        _build_blended_forecast(spark, data_dir)
    ).select(
        HORIZON,
        "channels",
        *FORECAST_VALUES,
        "top_channel",
        "top_share_pct",
        "second_channel",
        "second_share_pct",
        "summary",
    )


def forecast_labels(
    spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Label each series' forecast with its revenue trend, confidence and ROAS trajectory."""
    return narrative.with_labels(
        forecasting.forecast(_fit_unnamed_models(spark, data_dir), [horizon])
    ).select(
        *SERIES_KEY,
        "n_obs",
        *REVENUE_RANGE,
        "roas_p50",
        "hist_roas_p50",
        "trend",
        "confidence",
        "roas_change_pct",
        "roas_trajectory",
    )


def series_summaries(
    spark: SparkSession, data_dir: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Return a three-sentence summary of each series' forecast."""
    return narrative.with_series_summary(
        forecasting.forecast(read_models(spark, data_dir), [horizon])
    ).select(
        *SERIES_KEY,
        "series_key",
        *REVENUE_RANGE,
        "trend",
        "confidence",
        "roas_trajectory",
        "summary",
    )


def level_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's forecast with the totals of its campaign-type and campaign forecasts."""
    return portfolio.compare_hierarchy_totals(_fit_unnamed_models(spark, data_dir))


def reconciled_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = DEFAULT_HORIZON,
    as_of: datetime.date | None = None,
) -> DataFrame:
    """Forecast revenue for campaigns with spend in the week up to ``as_of``, reconciled to their channel totals.

    ``as_of`` defaults to the last day of regular spending. Facts dated later are excluded.
    """
    facts = materialise(
        read_facts(spark, data_dir).select(
            *FACT_KEY, "campaign_type", "spend", "revenue"
        ),
        "facts",
    )
    as_of = as_of or infer_as_of_date(facts.filter("spend > 0").select("date"))
    active_histories = series_histories(facts.filter(F.col("date") <= as_of)).filter(
        portfolio.is_active(as_of)
    )
    models = fit_models(active_histories).drop("residual_pool", *HISTORICAL_ROAS_RANGE)
    return portfolio.allocate_to_campaigns(materialise(models, "models"), horizon)
