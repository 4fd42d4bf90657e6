"""Channel revenue ensemble that blends a boosted-tree forecast with the statistical forecast."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adhorizon.functions.calendar import CALENDAR_COLUMNS, calendar_features
from adhorizon.functions.trees import fit_trees
from adhorizon.operators.backtests import split_holdout
from adhorizon.operators.boosting import FULL_MODEL, as_vector
from adhorizon.operators.features import CHANNEL_LAGS, CHANNEL_WINDOWS
from adhorizon.operators.fitting import fit_models
from adhorizon.operators.forecasting import REVENUE_DECIMALS, Z_90, forecast
from adhorizon.runtime import register_pickle_by_value, repartition_by_keys
from adhorizon.schema import DEFAULT_HORIZON, HORIZON, REVENUE_RANGE, SERIES_KEY

register_pickle_by_value(__name__)

BACKTEST_WINDOWS = 3


def _level_and_lag_features(history: np.ndarray) -> tuple[float, list[float]]:
    """Return the level (trailing four-week mean revenue) and the lags and shorter rolling means as offsets from it."""
    *rolling_means, level = (
        history[-window_size:].mean() for window_size in CHANNEL_WINDOWS
    )
    lags = [history[-lag] if len(history) >= lag else level for lag in CHANNEL_LAGS]
    return level, [value - level for value in lags + rolling_means]


def _forecast_recursively(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
    """Train on the observed days, then predict the rest one day at a time, feeding each prediction into the next.

    Trees cannot extrapolate beyond their training range, so the target is a day's deviation from the
    recent level rather than its revenue. The first day has no prior level, so its deviation is zero.
    """
    days = days.sort_values("date")
    calendar = np.stack(days["calendar"])
    revenue = days["revenue"].to_numpy(copy=True)
    n_obs = days["revenue"].count()
    levels, train_features = zip(
        *(_level_and_lag_features(revenue[: max(day, 1)]) for day in range(n_obs)),
        strict=True,
    )
    model = fit_trees(
        np.hstack([train_features, calendar[:n_obs]]),
        revenue[:n_obs] - levels,
        FULL_MODEL,
    )
    for day in range(n_obs, len(days)):
        level, features = _level_and_lag_features(revenue[:day])
        revenue[day] = max(
            level + model.predict(np.array([[*features, *calendar[day]]]))[0], 0.0
        )
    return pd.DataFrame([(*key, revenue[n_obs:].sum())])


def forecast_boosted_totals(
    train_df: DataFrame, horizon: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Forecast each series' ``boosted_total`` for the ``horizon`` days after its ``origin``, using only prior data."""
    keys = [*scope, *SERIES_KEY]
    days = (
        train_df.withColumn(
            "dates", F.expr(f"history.date || sequence(origin + 1, origin + {horizon})")
        )
        .select(
            *keys,
            F.inline(
                F.arrays_zip(
                    F.col("dates").alias("date"),
                    F.col("history.revenue").alias("revenue"),
                )
            ),
        )
        .withColumns(calendar_features("date"))
        .select(*keys, "date", "revenue", as_vector(CALENDAR_COLUMNS).alias("calendar"))
    )
    schema = days.select(*keys, F.col("revenue").alias("boosted_total")).schema
    return (
        repartition_by_keys(days, *keys)
        .groupBy(*keys)
        .applyInPandas(_forecast_recursively, schema)
    )


def blend_with_trees(
    channel_histories: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    n_folds: int = BACKTEST_WINDOWS,
) -> DataFrame:
    """Blend the boosted-tree and statistical forecasts into one revenue prediction interval per channel.

    Both models are backtested on the last ``n_folds`` windows and weighted by inverse mean squared error
    (Bates and Granger, 1969), or equally if there is too little history to backtest. The interval keeps
    the statistical spread around the weighted median and widens as the two models disagree.
    """
    fold = F.col("trial")
    fold_histories = channel_histories.withColumn(
        "trial", F.explode(F.sequence(F.lit(0), F.lit(n_folds)))
    )
    train_df = split_holdout(fold_histories, fold * horizon, horizon)
    statistical_forecasts = forecast(fit_models(train_df), [horizon])
    channel_forecasts = (
        statistical_forecasts.join(
            forecast_boosted_totals(train_df, horizon, ["trial"]),
            ["trial", *SERIES_KEY],
        )
        .groupBy("channel", HORIZON)
        .agg(
            *(
                F.min_by(name, fold).alias(name)
                for name in (*REVENUE_RANGE, "boosted_total")
            ),
            F.avg(F.when(fold > 0, F.expr("revenue_p50 - actual") ** 2)).alias(
                "statistical_mse"
            ),
            F.avg(F.when(fold > 0, F.expr("boosted_total - actual") ** 2)).alias(
                "boosted_mse"
            ),
        )
    )
    lower, median, upper, boosted = map(F.col, (*REVENUE_RANGE, "boosted_total"))
    weight = F.coalesce(
        F.try_divide("statistical_mse", F.expr("statistical_mse + boosted_mse")),
        F.lit(0.5),
    )
    blended_median = weight * boosted + (1 - weight) * median
    disagreement = Z_90 * F.sqrt(weight * (1 - weight)) * (boosted - median)
    blended_quantiles = (
        F.greatest(blended_median - F.hypot(median - lower, disagreement), F.lit(0.0)),
        blended_median,
        blended_median + F.hypot(upper - median, disagreement),
    )
    return channel_forecasts.select(
        "channel",
        HORIZON,
        *(
            F.round(value, REVENUE_DECIMALS).alias(name)
            for name, value in zip(REVENUE_RANGE, blended_quantiles, strict=True)
        ),
        median.alias("statistical_p50"),
        F.round(boosted, REVENUE_DECIMALS).alias("boosted_total"),
        weight.alias("boosted_weight"),
        F.sqrt("statistical_mse").alias("statistical_rmse"),
        F.sqrt("boosted_mse").alias("boosted_rmse"),
    )
