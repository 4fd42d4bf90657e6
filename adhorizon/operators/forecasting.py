"""Forecast from fitted models. No history is required, and prediction intervals are computed without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adhorizon.functions.arithmetic import array_sum, ratio
from adhorizon.functions.binding import built_once
from adhorizon.functions.bootstrap import MIN_POOL_SIZE, bootstrap_percentiles
from adhorizon.functions.seasonality import daily_points, point_revenue, point_total
from adhorizon.schema import (
    HORIZON,
    HORIZONS,
    PERCENTILES,
    REVENUE_RANGE,
    ROAS_RANGE,
    SERIES_KEY,
)

# The z-score of the 90th percentile, and the decimal precision of published forecasts.
Z_90 = 1.2816
REVENUE_DECIMALS = 2
ROAS_DECIMALS = 3

DECILES = tuple(range(10, 100, 10))


def validate_horizon(horizon: int) -> None:
    """Raise ``ValueError`` if ``horizon`` is not a supported forecast horizon."""
    if not isinstance(horizon, int) or horizon not in HORIZONS:
        raise ValueError(
            f"The horizon must be one of {', '.join(map(str, HORIZONS))} days, not {horizon!r}."
        )


def explode_horizons(df: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Repeat each row once per horizon."""
    return df.withColumn(HORIZON, F.explode(F.lit(list(horizons))))


def project_days(
    models: DataFrame, days: int = max(HORIZONS), scope: Sequence[str] = ()
) -> DataFrame:
    """Project each model's daily revenue for ``days`` days after its last date, with running totals."""
    running_window = (
        Window.partitionBy(*scope, *SERIES_KEY)
        .orderBy("day_ahead")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        models.withColumn("day_ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
        .select(
            *scope,
            *SERIES_KEY,
            "day_ahead",
            F.date_add("last_date", "day_ahead").alias("date"),
            point_revenue(F.col("day_ahead")).alias("point_revenue"),
        )
        .withColumn("point_total", F.sum("point_revenue").over(running_window))
    )


def point_totals(models: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Return one row per model and horizon, with its ``point_total``."""
    return explode_horizons(models, horizons).withColumn(
        "point_total", point_total(HORIZON)
    )


@built_once
def _normal_range() -> list[Column]:
    total = F.col("point_total")
    margin = Z_90 * F.col("revenue_std") * F.sqrt(HORIZON)
    return [F.greatest(total - margin, F.lit(0.0)), total, total + margin]


@built_once
def _roas_range() -> dict[str, Column]:
    return {
        roas: ratio(revenue, "spend_assumed")
        for roas, revenue in zip(ROAS_RANGE, REVENUE_RANGE, strict=True)
    }


def _with_ranges(totals: DataFrame, revenue_range: Sequence[Column]) -> DataFrame:
    """Add the revenue and ROAS prediction intervals, assuming that spend stays at its daily mean."""
    spend = F.col("spend_mean") * F.col(HORIZON)
    forecasts = totals.withColumns(
        {"spend_assumed": spend, **dict(zip(REVENUE_RANGE, revenue_range, strict=True))}
    )
    return forecasts.withColumns(_roas_range())


def parametric_ranges(
    models: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute unrounded normal prediction intervals for models with too little history to bootstrap."""
    return _with_ranges(
        point_totals(models.filter(F.col("n_obs") < MIN_POOL_SIZE), horizons),
        _normal_range(),
    )


def forecast(models: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Forecast the P10, P50 and P90 of total revenue and ROAS for each model and horizon.

    ``method`` is ``bootstrap`` when there are enough residuals to resample, otherwise ``parametric``.
    """
    resampled = (
        models.withColumn("points", daily_points(max(horizons)))
        .withColumn(
            "resampled",
            bootstrap_percentiles("points", "residual_pool", horizons, PERCENTILES),
        )
        .select("*", F.posexplode(F.lit(list(horizons))).alias("window", HORIZON))
        .withColumns(
            {
                "method": F.when(F.col("resampled").isNull(), "parametric").otherwise(
                    "bootstrap"
                ),
                "point_total": array_sum(F.slice("points", 1, HORIZON)),
            }
        )
    )
    offset = F.col("window") * len(PERCENTILES)
    revenue = [
        F.coalesce(F.get("resampled", offset + i), fallback)
        for i, fallback in enumerate(_normal_range())
    ]
    decimals = dict.fromkeys(REVENUE_RANGE, REVENUE_DECIMALS) | dict.fromkeys(
        ROAS_RANGE, ROAS_DECIMALS
    )
    return (
        _with_ranges(resampled, revenue)
        .withColumns({name: F.round(name, scale) for name, scale in decimals.items()})
        .drop("points", "resampled", "window", "residual_pool", "seasonal_dow")
    )


def forecast_percentiles(
    models: DataFrame,
    horizon: int = max(HORIZONS),
    percentiles: Sequence[int] = DECILES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return bootstrapped revenue with one row per model and percentile, skipping models with too few residuals."""
    resampled = (
        models.filter(F.col("n_obs") >= MIN_POOL_SIZE)
        .withColumn("points", daily_points(horizon))
        .withColumns(
            {
                "pool_size": F.size("residual_pool"),
                "point_total": array_sum("points"),
                "fan": bootstrap_percentiles(
                    "points", "residual_pool", [horizon], percentiles
                ),
            }
        )
    )
    return resampled.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percent")
    ).select(
        *scope,
        *SERIES_KEY,
        "percent",
        "pool_size",
        "point_total",
        F.get("fan", "index").alias("revenue"),
    )
