"""Safe division, conditional sums and order statistics of arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts below one cent are too small to divide by.
MIN_AMOUNT = 0.01


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def ratio(numerator: Column | str, divisor: Column | str) -> Column:
    """Return ``numerator / divisor`` if the divisor is positive, otherwise 0."""
    divisor = _to_column(divisor)
    return F.when(divisor > 0, _to_column(numerator) / divisor).otherwise(0.0)


def ratio_to_amount(numerator: Column | str, amount: Column | str) -> Column:
    """Return ``numerator / amount``, or null if the amount is below one cent."""
    amount = _to_column(amount)
    return F.when(amount >= MIN_AMOUNT, _to_column(numerator) / amount)


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows in a group that match ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, _to_column(value)).otherwise(0.0))


def median_exceeds(value: Column, threshold: float) -> Column:
    """Check in constant memory whether a group's exact median exceeds ``threshold``; false if it has no values.

    Compares the counts on each side of the threshold. On a tie, the median is the mean of each side's closest value.
    """
    above = F.when(value > threshold, value)
    below = F.when(value <= threshold, value)
    count_diff = F.count(above) - F.count(below)
    midpoint = F.coalesce((F.min(above) + F.max(below)) / 2, F.lit(threshold))
    return F.when(count_diff == 0, midpoint > threshold).otherwise(count_diff > 0)


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles from left to right, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def sorted_median(sorted_values: Column) -> Column:
    """Return the median of a sorted array, or null if empty. Averages the middle two values for an even size."""
    size = F.array_size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def efficiency_ratios() -> dict[str, Column]:
    """Return expressions for ROAS, cost per click, click-through rate (%) and conversion rate (%)."""
    return {
        "roas": ratio("revenue", "spend"),
        "cpc": ratio("spend", "clicks"),
        "ctr": ratio(100 * F.col("clicks"), "impressions"),
        "cvr": ratio(100 * F.col("conversions"), "clicks"),
    }
