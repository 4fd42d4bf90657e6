"""Linear trend and day-of-week seasonality model, as expressions over one row per series.

Each daily observation has a time index ``t``, a ``weekday`` (Monday is 0) and a ``revenue``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adhorizon.functions.arithmetic import array_sum, sorted_median
from adhorizon.functions.binding import built_once, let

DAYS_IN_WEEK = 7
# Lower bound for the trend when used as a divisor, and clipping bounds for each weekday's median ratio.
TREND_FLOOR = 1e-6
MIN_RATIO = 0.3
MAX_RATIO = 3.0


def split_by_weekday(days: Column) -> Column:
    """Split daily observations into seven arrays by weekday, starting with Monday."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(DAYS_IN_WEEK - 1)),
        lambda weekday: F.filter(days, lambda day: day["weekday"] == weekday),
    )


def clipped_ratios(days_by_weekday: Column, intercept: Column, slope: Column) -> Column:
    """Return the clipped median revenue-to-trend ratio per weekday, or 1 for a weekday with no observations."""

    def detrend(day: Column) -> Column:
        return day["revenue"] / F.greatest(
            intercept + slope * day["t"], F.lit(TREND_FLOOR)
        )

    def clipped_median(sorted_ratios: Column) -> Column:
        median = F.coalesce(sorted_median(sorted_ratios), F.lit(1.0))
        return F.least(F.greatest(median, F.lit(MIN_RATIO)), F.lit(MAX_RATIO))

    ratios = F.transform(
        days_by_weekday, lambda days: F.sort_array(F.transform(days, detrend))
    )
    return F.transform(ratios, clipped_median)


def normalise_to_unit_mean(ratios: Column) -> Column:
    """Rescale the seven clipped ratios to seasonal multipliers with a mean of 1."""
    return let(
        ratios,
        lambda values: F.transform(
            values, lambda ratio: ratio / (array_sum(values) / DAYS_IN_WEEK)
        ),
    )


def point_revenue(day_ahead: Column) -> Column:
    """Return the revenue point forecast ``day_ahead`` days after the model's last date.

    The trend is centred on ``n_obs / 2``, half a step behind the fitted line, and floored at 0.
    """
    trend = F.col("revenue_mean") + F.col("trend_slope") * (
        F.col("n_obs") / 2 + day_ahead - 1
    )
    multiplier = F.get("seasonal_dow", F.weekday(F.date_add("last_date", day_ahead)))
    return F.greatest(trend, F.lit(0.0)) * multiplier


@built_once
def daily_points(days: int | str) -> Column:
    """Return daily revenue point forecasts for the next ``days`` days (an integer or a column name)."""
    return F.transform(F.expr(f"sequence(1, {days})"), point_revenue)


def point_total(days: int | str) -> Column:
    """Return the total forecast revenue over the next ``days`` days (an integer or a column name)."""
    return array_sum(daily_points(days))
