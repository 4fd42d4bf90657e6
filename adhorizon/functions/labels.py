"""Categorical labels for trends, prediction intervals and ROAS changes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adhorizon.functions.seasonality import TREND_FLOOR

# Label thresholds: daily slope / mean revenue, P10-P90 width / P50, and ROAS change in percent.
TREND_THRESHOLD = 0.01
HIGH_CONFIDENCE_WIDTH = 0.3
MODERATE_CONFIDENCE_WIDTH = 0.7
ROAS_CHANGE_THRESHOLD = 5


def relative_slope(slope: Column, mean: Column) -> Column:
    """Return the daily slope as a fraction of mean revenue."""
    return slope / F.greatest(mean, F.lit(TREND_FLOOR))


def trend_label(slope: Column, mean: Column) -> Column:
    """Label the trend ``rising``, ``stable`` or ``declining``, or ``flat`` if the series has no revenue."""
    rel_slope = relative_slope(slope, mean)
    return (
        F.when(mean <= 0, "flat")
        .when(rel_slope > TREND_THRESHOLD, "rising")
        .when(rel_slope < -TREND_THRESHOLD, "declining")
        .otherwise("stable")
    )


def confidence_label(p10: Column, p50: Column, p90: Column) -> Column:
    """Label confidence ``high``, ``moderate`` or ``low`` by relative interval width; ``low`` if the median is 0."""
    rel_width = F.try_divide(p90 - p10, p50)
    return (
        F.when(rel_width < HIGH_CONFIDENCE_WIDTH, "high")
        .when(rel_width < MODERATE_CONFIDENCE_WIDTH, "moderate")
        .otherwise("low")
    )


def percent_change(new: Column, old: Column) -> Column:
    """Return the percent change from ``old`` to ``new``, or null if ``old`` is 0."""
    return F.try_divide(100 * (new - old), old)


def trajectory_label(change_pct: Column) -> Column:
    """Label a ROAS change ``improving``, ``steady`` or ``softening``, or ``insufficient_history`` if null."""
    return (
        F.when(change_pct.isNull(), "insufficient_history")
        .when(change_pct > ROAS_CHANGE_THRESHOLD, "improving")
        .when(change_pct < -ROAS_CHANGE_THRESHOLD, "softening")
        .otherwise("steady")
    )
