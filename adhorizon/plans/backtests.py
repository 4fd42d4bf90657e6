"""Backtests of forecast accuracy and prediction interval calibration."""

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adhorizon.operators import backtests
from adhorizon.plans.inputs import read_histories, read_rows
from adhorizon.sources.store import open_store

log = logging.getLogger(__name__)


def get_month_ends(end_date: datetime.date, count: int) -> tuple[datetime.date, ...]:
    """Return ``end_date`` and the preceding month ends, ``count`` dates in total, in ascending order."""
    dates = [end_date]
    while len(dates) < count:
        dates.append(dates[-1].replace(day=1) - datetime.timedelta(days=1))
    return tuple(reversed(dates))


BACKTEST_ORIGINS = get_month_ends(datetime.date(2026, 9, 30), 12)


def holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each series' point forecast and a mean baseline on its held-out last month."""
    return backtests.holdout_errors(read_histories(spark, data_dir))


def rolling_origin_backtest(
    spark: SparkSession,
    data_dir: str,
    origins: Sequence[datetime.date] = BACKTEST_ORIGINS,
) -> DataFrame:
    """Forecast from the rows available at each origin and score the results by horizon, level and channel."""
    return backtests.score_backtest(
        backtests.run_rolling_backtest(read_rows(spark, data_dir), origins)
    )


def interval_calibration(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report whether each series' held-out revenue fell inside its prediction interval.

    The results are written to ``calibration``. The coverage rate and mean pinball loss per level and
    channel are written to ``calibration_summary`` and logged.
    """
    with open_store(spark, store_dir, "calibration").change() as txn:
        coverage = txn.replace(
            "calibration", backtests.holdout_coverage(read_histories(spark, data_dir))
        )
        summary = txn.replace(
            "calibration_summary", backtests.coverage_by_level(coverage)
        )
    for row in sorted(summary.collect()):
        log.info(
            "%(channel)s, %(level)s: %(share_inside).2f inside, mean loss %(mean_pinball_loss).2f",
            row.asDict(),
        )
    return coverage


def calibration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often held-out revenue fell below, inside and above the prediction interval, per level and channel."""
    return backtests.coverage_by_level(
        backtests.holdout_coverage(read_histories(spark, data_dir))
    )
