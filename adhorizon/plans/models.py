"""Fit and store the series models, and report on their components."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adhorizon.operators import fitting
from adhorizon.operators.facts import merge_rows
from adhorizon.operators.series import explode_histories, series_histories
from adhorizon.plans.inputs import read_histories, read_rows
from adhorizon.schema import HISTORICAL_ROAS_RANGE, SEED, SERIES_KEY
from adhorizon.sources.platforms import check_exports
from adhorizon.sources.store import Transaction, Store, open_store

MODELS = "series_models"


def utc_now() -> str:
    """Return the current UTC time as an ISO 8601 string."""
    return datetime.datetime.now(datetime.UTC).isoformat(timespec="seconds")


def fit_named_models(
    facts: DataFrame, scope: Sequence[str] = (), rows: DataFrame | None = None
) -> DataFrame:
    """Fit a model for every series in ``facts``, taking names from the cleaned ``rows`` if provided."""
    models = fitting.fit_models(series_histories(facts, scope))
    return fitting.with_names(models, facts if rows is None else rows, scope)


def read_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit named models on the platform exports in ``data_dir`` without storing them."""
    rows = read_rows(spark, data_dir)
    return fit_named_models(merge_rows(rows), rows=rows)


def store_models(change: Transaction, models: DataFrame) -> DataFrame:
    """Overwrite the stored models, record the training timestamp and seed, and return the stored table."""
    change.notes.update(trained_at=utc_now(), seed=SEED)
    return change.replace(MODELS, models)


def fit_and_store(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> Store:
    """Fit every series in the exports and commit the models, the only input that forecasting needs."""
    check_exports(spark, data_dir)
    store = open_store(spark, model_dir, "models")
    with store.change() as change:
        store_models(change, read_models(spark, data_dir))
    return store


def series_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit and store a model for every channel, campaign type and campaign, then read the models back."""
    return fit_and_store(spark, data_dir, model_dir).read(MODELS)


def _read_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitting.fit_trends(read_histories(spark, data_dir))


def series_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and spend for every channel, campaign type and campaign, indexed in date order."""
    return explode_histories(read_histories(spark, data_dir))


def series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' least-squares revenue trend, labelled rising, stable, declining or flat."""
    return fitting.with_trend_label(_read_trends(spark, data_dir)).select(
        *SERIES_KEY,
        "n_obs",
        "revenue_mean",
        "revenue_std",
        "intercept",
        "trend_slope",
        "relative_slope",
        "trend"
    )


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' day-of-week effects on revenue, relative to its trend."""
    return fitting.weekday_effects(_read_trends(spark, data_dir))


def fit_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series' daily revenue into trend, weekday effect and residual."""
    return fitting.decompose(_read_trends(spark, data_dir))


def historical_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' historical daily ROAS percentiles, computed over days with spend."""
    roas_ranges = fitting.with_roas_range(read_histories(spark, data_dir))
    return roas_ranges.select(*SERIES_KEY, "n_spend_days", *HISTORICAL_ROAS_RANGE)


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when revenue deviates sharply from the fit, such as promotions and tracking outages."""
    return fitting.detect_anomalies(fit_residuals(spark, data_dir))


def trend_season_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternately refit trends and weekday multipliers so weekly seasonality does not bias short series' trends."""
    return fitting.refit_until_converged(_read_trends(spark, data_dir))
