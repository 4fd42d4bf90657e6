"""Pure-Python reference implementation of the time series model and forecast, one series at a time."""

import math
import statistics
from dataclasses import dataclass

import numpy as np

from adhorizon.schema import FORECAST_VALUES, REVENUE_RANGE, ROAS_RANGE, SERIES_KEY
from tests.support.builders import day
from tests.support.compare import group_by_key


def fit_line(values: list[float]) -> tuple[float, float]:
    """Fit a least-squares linear trend and return its intercept and slope."""
    if len(values) == 1:
        return values[0], 0.0
    slope, intercept = statistics.linear_regression(range(len(values)), values)
    return intercept, slope


@dataclass
class Series:
    """Linear trend and weekly seasonality model, fitted to date-ordered rows of date, revenue and spend."""

    rows: list[dict]

    def __post_init__(self):
        self.revenue = [row["revenue"] for row in self.rows]
        self.last_date = self.rows[-1]["date"]
        self.spend_mean = statistics.fmean(row["spend"] for row in self.rows)
        self.line = fit_line(self.revenue)
        self.week = self.multipliers(*self.line)

    def multipliers(self, intercept: float, slope: float) -> list[float]:
        ratios_by_weekday = [[] for _ in range(7)]
        for t, row in enumerate(self.rows):
            ratios_by_weekday[row["date"].weekday()].append(
                row["revenue"] / max(intercept + slope * t, 1e-6)
            )
        clipped = [
            min(max(statistics.median(ratios or [1.0]), 0.3), 3.0)
            for ratios in ratios_by_weekday
        ]
        return [7 * value / sum(clipped) for value in clipped]

    def pool(self) -> list[float]:
        intercept, slope = self.line
        fitted = [
            max((intercept + slope * t) * self.week[row["date"].weekday()], 0)
            for t, row in enumerate(self.rows)
        ]
        return [
            actual - predicted
            for actual, predicted in zip(self.revenue, fitted, strict=True)
        ][-180:]

    def points(self, horizon: int) -> list[float]:
        start_level = statistics.fmean(self.revenue) + self.line[1] * len(self.rows) / 2
        weekdays = [day(step + 1, self.last_date).weekday() for step in range(horizon)]
        return [
            max(start_level + self.line[1] * step, 0.0) * self.week[weekday]
            for step, weekday in enumerate(weekdays)
        ]

    def total(self, horizon: int) -> float:
        return math.fsum(self.points(horizon))

    def quantiles(self, horizon: int, percentiles: list[float]) -> np.ndarray:
        """Bootstrap percentiles of the horizon total, using an independent RNG and far more samples than the library."""
        sampled_residuals = np.random.default_rng(1).choice(
            self.pool(), (8_000, horizon)
        )
        return np.percentile(
            np.maximum(sampled_residuals + self.points(horizon), 0).sum(axis=1),
            percentiles,
        )

    def until(self, cutoff_date) -> "Series | None":
        rows = [row for row in self.rows if row["date"] <= cutoff_date]
        return Series(rows) if rows else None

    def after(self, origin, horizon: int) -> list[float]:
        return [
            row["revenue"]
            for row in self.rows
            if origin < row["date"] <= day(horizon, origin)
        ]


def get_series_keys(row: dict) -> list[tuple]:
    """Return the channel, campaign type and campaign series keys for a fact or cleaned row."""
    ids_by_level = {
        "channel": "ALL",
        "campaign_type": row["campaign_type"],
        "campaign": row["campaign_id"],
    }
    return [
        (level, row["channel"], series_id) for level, series_id in ids_by_level.items()
    ]


def build_all_series(
    daily_rows: list[dict], scope_cols: tuple[str, ...] = ()
) -> dict[tuple, Series]:
    groups = group_by_key(
        sorted(daily_rows, key=lambda row: row["date"]), *scope_cols, *SERIES_KEY
    )
    return {key: Series(rows) for key, rows in groups.items()}


def assert_forecast(row: dict, series: Series, horizon: int) -> None:
    """Assert that the forecast values present in ``row`` are within tolerance of the reference distribution."""
    if len(series.rows) >= 5:
        bounds = series.quantiles(horizon, [5, 15, 43, 57, 85, 95]).reshape(3, 2)
    else:
        total = series.total(horizon)
        margin = (
            1.2816
            * math.sqrt(horizon)
            * (statistics.stdev(series.revenue) if len(series.rows) > 1 else 0)
        )
        bounds = [
            (value, value) for value in (max(total - margin, 0), total, total + margin)
        ]
    spend = series.spend_mean * horizon or math.inf
    for revenue_col, roas_col, (lower, upper) in zip(
        REVENUE_RANGE, ROAS_RANGE, bounds, strict=True
    ):
        assert lower - 0.0051 <= row[revenue_col] <= upper + 0.0051, row
        assert row[revenue_col] == round(row[revenue_col], 2), row
        if roas_col in row:
            assert (
                abs(row[roas_col] - row[revenue_col] / spend)
                <= 0.00051 + 0.0051 / spend
            ), row
    assert 0 <= row["revenue_p10"] <= row["revenue_p50"] <= row["revenue_p90"]


def assert_blend(row: dict, channel_rows: list[dict]) -> None:
    assert all(row[name] is not None for name in FORECAST_VALUES)
    for revenue_col, roas_col in zip(REVENUE_RANGE, ROAS_RANGE, strict=True):
        total = sum(channel[revenue_col] for channel in channel_rows)
        assert abs(row[revenue_col] - total) < 0.001
        assert (
            abs(
                row[roas_col]
                - sum(
                    channel[roas_col] * channel[revenue_col] for channel in channel_rows
                )
                / (total or 1)
            )
            < 0.00051
        )
