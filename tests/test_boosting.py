"""Tests for the tree models: cross-validation folds, holdout accuracy and reproducibility."""

import datetime
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from adhorizon.operators.ensemble import blend_with_trees
from adhorizon.schema import CHANNELS
from tests.support.builders import day, make_series_df
from tests.support.compare import close, index_by_key, records


def get_fold_ranges(n_rows: int) -> list[range]:
    """Return the test row indices of each cross-validation fold."""
    n_folds = min(5, max(2, n_rows // 30)) if n_rows >= 20 else 0
    fold_size = n_rows // (n_folds + 1)
    return [
        range(n_rows - offset * fold_size, n_rows - (offset - 1) * fold_size)
        for offset in range(n_folds, 0, -1)
    ]


def baseline_errors(revenue: list[float]) -> list[float]:
    train_means = {
        test_indices: statistics.fmean(revenue[: test_indices.start])
        for test_indices in get_fold_ranges(len(revenue))
    }
    return [
        statistics.fmean(abs(revenue[index] - mean) for index in test_indices)
        for test_indices, mean in train_means.items()
    ]


@pytest.fixture(scope="module")
def channel_days(sql):
    return sorted(
        sql.rows("channel_totals"), key=lambda row: (row["date"], row["channel"])
    )


def make_campaign_days_df(spark, n_campaigns: int):
    rng = np.random.default_rng(0)
    rows = [
        (
            day(n),
            CHANNELS[campaign_id % 3],
            str(campaign_id),
            max(0.0, round(scale * rng.normal(1 + n % 7, 2), 2)),
        )
        for campaign_id, scale in enumerate(rng.lognormal(4, 1, n_campaigns).tolist())
        for n in range(50)
    ]
    return spark.createDataFrame(
        rows, "date date, channel string, campaign_id string, revenue double"
    )


def test_blend_favors_model_with_lower_backtest_error(spark):
    revenue_by_series = {
        "step": [100] * 150 + [900] * 150,
        "line": range(100, 1600, 5),
        "new": [100, 120],
    }
    revenue_by_series["spike"] = [100] * 809 + [3000] + [100] * 90
    series_df = make_series_df(
        spark, **{name: (revenue, 10) for name, revenue in revenue_by_series.items()}
    )
    rows = index_by_key(
        blend_with_trees(series_df.withColumn("channel", F.col("series_id"))), "channel"
    )
    assert rows["step"]["boosted_weight"] > 0.9
    assert rows["step"]["revenue_p50"] == pytest.approx(30 * 900, rel=0.02)
    assert rows["spike"]["boosted_weight"] < 0.1
    assert rows["new"]["boosted_weight"] == 0.5
    assert rows["line"]["revenue_p50"] == pytest.approx(
        sum(range(1600, 1750, 5)), rel=0.01
    )
