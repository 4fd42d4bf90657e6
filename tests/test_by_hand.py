"""Test reports on small synthetic datasets against hand-calculated expected values."""

import math

import pytest

from adhorizon.plans import forecasts, models, quality
from tests.support.builders import day, morning, make_export_row, write_exports
from tests.support.compare import close, records


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    """Unless a row says otherwise: spend 10, revenue 50, 5 clicks, 100 impressions, 2 conversions, budget 20."""
    rows = [
        make_export_row(day(0)),
        make_export_row(day(0)),
        make_export_row(
            day(0),
            spend=0.0,
            revenue=20.0,
            daily_budget=0.0,
            received_at=morning(day(9)),
        ),
        make_export_row(day(3), campaign_name="Summer sale", spend=30.0, revenue=-7.0),
        make_export_row(day(4), revenue=60.0),
        make_export_row(
            day(5),
            campaign_id=2,
            campaign_type="PerformanceMax",
            spend=0.0,
            daily_budget=None,
            revenue=20.0,
        ),
        make_export_row("Total", revenue=1000.0),
    ]
    return write_exports(tmp_path_factory.mktemp("by-hand"), bing=rows)


def assert_rows(result_df, columns: str, expected: list[tuple]) -> None:
    actual = sorted(
        list(row.values()) for row in records(result_df.select(*columns.split()))
    )
    assert close(actual, list(map(list, expected))), actual


def make_constant_revenue_rows(
    campaign_id: int | None, day_offsets: range, revenue: float, **overrides
) -> list[dict]:
    return [
        make_export_row(day(n), campaign_id=campaign_id, revenue=revenue, **overrides)
        for n in day_offsets
    ]


def test_level_coherence_double_counts_ended_campaign(spark, tmp_path):
    data_dir = write_exports(
        tmp_path,
        google=make_constant_revenue_rows(1, range(10), 10.0)
        + make_constant_revenue_rows(2, range(10, 50), 10.0),
    )
    columns = "forecast_period_days channel_total types_total ended_campaigns_total campaigns_ratio"
    expected = [(30, 300, 300, 300, 2), (60, 600, 600, 0, 2), (90, 900, 900, 0, 2)]
    assert_rows(forecasts.level_coherence(spark, data_dir), columns, expected)


def test_revenue_anomalies_detects_single_spike_in_flat_series(spark, tmp_path):
    data_dir = write_exports(
        tmp_path,
        google=make_constant_revenue_rows(1, range(29), 100.0)
        + make_constant_revenue_rows(1, range(14, 15), 290.0),
    )
    expected = [(day(14), 390, 110, 280, 28 / math.sqrt(29), "spike")] * 3
    assert_rows(
        models.revenue_anomalies(spark, data_dir),
        "date revenue fitted residual z_score direction",
        expected,
    )


def test_revenue_nowcast_ignores_outlier_report_and_arrival_dates(
    spark, tmp_path, caplog
):
    settled_rows = [
        make_export_row(day(0), revenue=amount, received_at=morning(day(lag)))
        for lag, amount in ((1, 50), (2, 30), (9, 20))
    ]
    outlier_rows = [
        make_export_row(day(5), received_at=morning(day(9000))),
        make_export_row(day(133), received_at=morning(day(103))),
    ]
    data_dir = write_exports(
        tmp_path,
        google=settled_rows
        + make_constant_revenue_rows(1, range(100, 103), 40.0)
        + outlier_rows,
    )
    columns = "date age_days revenue completeness expected_revenue"
    expected = [
        (day(100), 3, 40, 0.8, 50),
        (day(101), 2, 40, 0.8, 50),
        (day(102), 1, 40, 0.5, 80),
    ]
    assert_rows(quality.revenue_nowcast(spark, data_dir), columns, expected)
    assert f"2 rows arrive or are dated after {day(103)}" in caplog.text
    assert_rows(
        quality.revenue_nowcast(spark, data_dir, day(101)),
        columns,
        [(day(100), 1, 40, 0.5, 80)],
    )


def test_reconciled_forecast_includes_only_campaigns_with_recent_spend(spark, tmp_path):
    active_rows = (
        make_constant_revenue_rows(1, range(20), 60.0)
        + make_constant_revenue_rows(2, range(10, 20), 30.0)
        + make_constant_revenue_rows(None, range(20), 10.0)
    )
    inactive_rows = make_constant_revenue_rows(
        3, range(10), 30.0
    ) + make_constant_revenue_rows(4, range(20), 50.0, spend=0.0)
    outlier_rows = [
        make_export_row(day(400), campaign_id=5, spend=0.0),
        make_export_row(day(900), campaign_id=6),
    ]
    result_df = forecasts.reconciled_forecast(
        spark,
        write_exports(tmp_path, google=active_rows + inactive_rows + outlier_rows),
    )
    expected = [
        ("1", 0.6, 2700, "planned"),
        ("2", 0.3, 1350, "planned"),
        ("Unknown", 0.1, 450, "unallocated"),
    ]
    assert_rows(result_df, "campaign_id share reconciled_total status", expected)
