"""Tests for model fitting and forecasting, using worked examples and per-series reference simulations."""

import pytest
from pyspark.sql import functions as F

from adhorizon.functions.labels import confidence_label, trajectory_label, trend_label
from adhorizon.operators.fitting import fit_models
from adhorizon.operators.forecasting import forecast
from adhorizon.operators.narrative import with_labels, with_portfolio_summary
from adhorizon.operators.portfolio import select_top_campaigns, blend_forecasts
from adhorizon.plans import forecasts, models
from adhorizon.schema import (
    FORECAST_VALUES,
    HISTORICAL_ROAS_RANGE,
    HORIZON,
    REVENUE_RANGE,
    ROAS_RANGE,
    SERIES_KEY,
)
from tests.support.builders import make_series_df
from tests.support.compare import (
    assert_rows_match,
    close,
    group_by_key,
    index_by_key,
    select_fields,
    records,
)
from tests.support.plain_models import (
    build_all_series,
    assert_blend,
    assert_forecast,
    fit_line,
)

FORECAST_SCHEMA = (
    f"level string, channel string, series_id string, {HORIZON} int, point_total double, "
    + ", ".join(f"{name} double" for name in FORECAST_VALUES)
)


@pytest.fixture(scope="module")
def series(sql):
    return build_all_series(sql.rows("series_daily"))


@pytest.fixture(scope="module")
def ranges(spark, data_dir):
    return index_by_key(
        forecasts.series_forecast(spark, data_dir), *SERIES_KEY, HORIZON
    )


@pytest.fixture(scope="module")
def labels(spark, data_dir):
    return index_by_key(forecasts.forecast_labels(spark, data_dir), *SERIES_KEY)


@pytest.fixture(scope="module")
def stored(sql):
    return index_by_key(sql.rows("series_models"), *SERIES_KEY)


def rank_by_median_revenue(ranges, level, horizon):
    rows = [
        row
        for row in ranges.values()
        if row["level"] == level and row[HORIZON] == horizon
    ]
    return sorted(
        rows, key=lambda row: (-row["revenue_p50"], row["series_id"], row["channel"])
    )


def test_forecasts_match_worked_examples(spark):
    examples_df = make_series_df(
        spark,
        one_day=([100], 20),
        line=(range(100, 240, 10), 50),
        short=([100, 200, 300], 50),
        falling=(range(70, 0, -10), 10),
        zeros=([0] * 10, 0),
    )
    expected = {
        "one_day": ([3.5, 5, 6.5], [3000] * 3, [5] * 3, ["stable", "high", "steady"]),
        "line": (
            [2.26, 3.3, 4.34],
            [11_400] * 3,
            [7.6] * 3,
            ["rising", "high", "improving"],
        ),
        "short": (
            [2.4, 4, 5.6],
            [53_298.04, 54_000, 54_701.96],
            [35.532, 36, 36.468],
            ["rising", "high", "improving"],
        ),
        "falling": (
            [1.6, 4, 6.4],
            [5] * 3,
            [0.017] * 3,
            ["declining", "high", "softening"],
        ),
        "zeros": ([0] * 3, [0] * 3, [0] * 3, ["flat", "low", "insufficient_history"]),
    }
    column_groups = (
        HISTORICAL_ROAS_RANGE,
        REVENUE_RANGE,
        ROAS_RANGE,
        ("trend", "confidence", "roas_trajectory"),
    )
    rows = index_by_key(
        with_labels(forecast(fit_models(examples_df), [30])), "series_id"
    )
    for name, values in expected.items():
        assert close(
            [[rows[name][column] for column in group] for group in column_groups],
            list(values),
        ), name


def test_seasonal_multipliers_are_clipped_before_normalisation(spark):
    (model,) = records(
        fit_models(make_series_df(spark, thursdays=([0, 0, 0, 700, 0, 0, 0], 1)))
    )
    assert close(model["seasonal_dow"], [0.4375] * 3 + [4.375] + [0.4375] * 3)
    assert close(model["residual_pool"], [-43.75] * 3 + [262.5] + [-43.75] * 3)


def test_labels_at_threshold_boundaries(spark):
    lit = F.lit
    labels_df = spark.range(1).select(
        *(trend_label(lit(slope), lit(100.0)) for slope in (1.0, 1.01, -1.0, -1.01)),
        *(
            confidence_label(lit(100.0), lit(100.0), lit(p90))
            for p90 in (129.9, 130.0, 169.9, 170.0)
        ),
        *(trajectory_label(lit(change_pct)) for change_pct in (5.0, 5.1, -5.0, -5.1)),
    )
    expected = "stable rising stable declining high moderate moderate low steady improving steady softening"
    assert list(labels_df.first()) == expected.split()


def test_forecast_is_independent_of_partitioning_and_other_series_and_horizons(spark):
    noisy_series = {
        f"s{size}": ([(t * 37 + size) % 101 for t in range(size)], 10)
        for size in (4, 5, 9, 60, 200)
    }
    models_df = fit_models(make_series_df(spark, **noisy_series))
    batch_forecast_df = forecast(models_df.repartition(3), [30, 60, 90]).filter(
        f"series_id = 's60' AND {HORIZON} = 60"
    )
    assert records(batch_forecast_df) == records(
        forecast(models_df.filter("series_id = 's60'"), [60])
    )


def test_prediction_intervals_match_reference_distributions(ranges, series):
    assert len(ranges) == 3 * len(series)
    for (*key, horizon), row in ranges.items():
        reference = series[tuple(key)]
        assert row["method"] == (
            "bootstrap" if len(reference.rows) >= 5 else "parametric"
        )
        assert close(row["point_total"], reference.total(horizon))
        assert_forecast(row, reference, horizon)


def test_bootstrap_deciles_match_reference_within_tolerance(spark, data_dir, series):
    deciles_by_series = group_by_key(
        records(forecasts.bootstrap_deciles(spark, data_dir).orderBy("percent")),
        *SERIES_KEY,
    )
    assert set(deciles_by_series) == {
        key for key, reference in series.items() if len(reference.rows) >= 5
    }
    for key, deciles in deciles_by_series.items():
        percentiles, revenue = [row["percent"] for row in deciles], [
            row["revenue"] for row in deciles
        ]
        lower, upper = series[key].quantiles(
            90,
            [[percentile + offset for percentile in percentiles] for offset in (-7, 7)],
        )
        assert percentiles == list(range(10, 100, 10))
        assert revenue == sorted(revenue)
        assert all(lower - 1e-6 <= revenue)
        assert all(revenue <= upper + 1e-6)
        assert deciles[0]["pool_size"] == len(series[key].pool())
        assert close(deciles[0]["point_total"], series[key].total(90))


def test_forecast_with_history(spark, data_dir, ranges, stored):
    history_columns = (
        "campaign_name",
        "campaign_type",
        *HISTORICAL_ROAS_RANGE,
        "n_obs",
        "last_date",
    )
    expected = [
        select_fields(row, *SERIES_KEY, HORIZON, *FORECAST_VALUES)
        | select_fields(stored[key[:3]], *history_columns)
        | {"spend_assumed": stored[key[:3]]["spend_mean"] * row[HORIZON]}
        for key, row in ranges.items()
    ]
    assert_rows_match(forecasts.forecast_with_history(spark, data_dir), expected)


def test_top_campaigns(spark, data_dir, ranges, stored):
    expected = [
        select_fields(row, HORIZON, "channel", *FORECAST_VALUES)
        | {"rank": rank, "campaign_id": row["series_id"]}
        | select_fields(
            stored["campaign", row["channel"], row["series_id"]],
            "campaign_name",
            "campaign_type",
        )
        for horizon in (30, 60, 90)
        for rank, row in enumerate(
            rank_by_median_revenue(ranges, "campaign", horizon)[:10], start=1
        )
    ]
    assert_rows_match(forecasts.top_campaigns(spark, data_dir), expected)


def test_top_campaigns_breaks_ties_by_lexicographic_id_then_channel(spark):
    campaigns = [("Meta Ads", "10"), ("Bing Ads", "9"), ("Bing Ads", "10")]
    tied_df = spark.createDataFrame(
        [("campaign", *key, 30, *[1.0] * 7) for key in campaigns], FORECAST_SCHEMA
    )
    top_df = (
        select_top_campaigns(tied_df, 2).orderBy("rank").select("channel", "series_id")
    )
    assert list(map(tuple, top_df.collect())) == [
        ("Bing Ads", "10"),
        ("Meta Ads", "10"),
    ]


def test_blend_weights_roas_by_revenue_and_fills_missing_horizons(spark):
    channels = [
        ("channel", "Bing Ads", "ALL", 30, 99.0, 80.0, 100.0, 120.0, 1.6, 2.0, 2.4),
        ("channel", "Meta Ads", "ALL", 30, 301.0, 240.0, 300.0, 360.0, 4.8, 6.0, 7.2),
        ("channel", "Meta Ads", "ALL", 60, *[0.0] * 7),
    ]
    rows = index_by_key(
        with_portfolio_summary(
            blend_forecasts(spark.createDataFrame(channels, FORECAST_SCHEMA))
        ),
        HORIZON,
    )
    assert [rows[30][name] for name in FORECAST_VALUES] == [320, 400, 480, 4, 5, 6]
    assert all(
        rows[horizon][name] == 0 for name in FORECAST_VALUES for horizon in (60, 90)
    )
    channel_stats = [
        (row["n_channels"], row["top_share_pct"], row["second_channel"])
        for _, row in sorted(rows.items())
    ]
    assert channel_stats == [(2, 75, "Bing Ads"), (1, 0, None), (0, None, None)]
    assert [rows[horizon]["summary"].count(". ") + 1 for horizon in (30, 60, 90)] == [
        4,
        3,
        2,
    ]


def test_portfolio_views_are_consistent_with_channel_forecasts(spark, data_dir, ranges):
    blended = index_by_key(forecasts.blended_forecast(spark, data_dir), HORIZON)
    summaries = index_by_key(forecasts.portfolio_summary(spark, data_dir), HORIZON)
    expected_shares = []
    for horizon in (30, 60, 90):
        channels, summary = (
            rank_by_median_revenue(ranges, "channel", horizon),
            summaries[horizon],
        )
        assert_blend(blended[horizon], channels)
        assert_blend(summary, channels)
        assert close(
            blended[horizon]["point_total"], sum(row["point_total"] for row in channels)
        )
        horizon_shares = [
            select_fields(row, HORIZON, "channel", "point_total", "revenue_p50")
            | {
                "rank": rank,
                "share_pct": 100 * row["revenue_p50"] / blended[horizon]["revenue_p50"],
            }
            for rank, row in enumerate(channels, start=1)
        ]
        expected_shares += horizon_shares
        revenue_sentence, roas_sentence, *ranking_sentences = summary["summary"].split(
            ". "
        )
        assert summary["channels"] == ", ".join(
            sorted(row["channel"] for row in channels)
        )
        assert summary["channels"] in revenue_sentence
        assert f"{horizon} days" in revenue_sentence
        assert all(
            f"{summary[name]:,.0f}" in revenue_sentence for name in REVENUE_RANGE
        )
        assert all(f"{summary[name]:.2f}" in roas_sentence for name in ROAS_RANGE)
        for prefix, row, sentence in zip(
            ("top", "second"), horizon_shares[:2], ranking_sentences, strict=True
        ):
            assert summary[f"{prefix}_channel"] == row["channel"]
            assert close(summary[f"{prefix}_share_pct"], row["share_pct"])
            expected_substrings = (
                row["channel"],
                f"{row['share_pct']:.0f}%",
                f"{row['revenue_p50']:,.0f}",
            )
            assert all(substring in sentence for substring in expected_substrings)
    assert_rows_match(forecasts.channel_contribution(spark, data_dir), expected_shares)


def test_labels_are_consistent_with_series_metrics(labels, ranges, stored, sql):
    trends = index_by_key(sql.rows("series_trend"), *SERIES_KEY)
    expected = []
    for key, model in stored.items():
        row = ranges[(*key, 30)]
        hist_roas = model["hist_roas_p50"]
        relative_width = (
            (row["revenue_p90"] - row["revenue_p10"]) / row["revenue_p50"]
            if row["revenue_p50"]
            else 1
        )
        change_pct = (
            100 * (row["roas_p50"] - hist_roas) / hist_roas if hist_roas else None
        )
        trajectory = change_pct is not None and (
            "improving"
            if change_pct > 5
            else "softening" if change_pct < -5 else "steady"
        )
        expected.append(
            select_fields(row, *SERIES_KEY, *REVENUE_RANGE, "roas_p50")
            | select_fields(model, "n_obs", "hist_roas_p50")
            | {"trend": trends[key]["trend"]}
            | {
                "confidence": (
                    "high"
                    if relative_width < 0.3
                    else "moderate" if relative_width < 0.7 else "low"
                )
            }
            | {
                "roas_change_pct": change_pct,
                "roas_trajectory": trajectory or "insufficient_history",
            }
        )
    assert_rows_match(labels.values(), expected)


def test_series_summaries_match_forecast_values_and_labels(
    spark, data_dir, labels, stored
):
    summaries = index_by_key(forecasts.series_summaries(spark, data_dir), *SERIES_KEY)
    assert set(summaries) == set(labels)
    for (level, channel, series_id), row in summaries.items():
        label_row = labels[level, channel, series_id]
        campaign_name = stored[level, channel, series_id]["campaign_name"]
        key_parts = {
            "channel": [channel],
            "campaign_type": [channel, series_id],
            "campaign": [channel, campaign_name, series_id],
        }
        shared_columns = (*REVENUE_RANGE, "trend", "confidence", "roas_trajectory")
        assert row["series_key"] == "|".join(key_parts[level])
        assert select_fields(row, *shared_columns) == select_fields(
            label_row, *shared_columns
        )
        revenue_sentence, confidence_sentence, roas_sentence = (
            row["summary"].replace(row["series_key"], "KEY").split(". ")
        )
        expected_substrings = [
            level.replace("_", " "),
            "KEY",
            row["trend"],
            f"{label_row['n_obs']} day",
            "30 days",
        ]
        assert all(
            substring in revenue_sentence
            for substring in expected_substrings
            + [f"{row[name]:,.0f}" for name in REVENUE_RANGE]
        )
        volatility = {"high": "low", "moderate": "meaningful", "low": "substantial"}[
            row["confidence"]
        ]
        assert f"{row['confidence']} confidence" in confidence_sentence
        assert f"{volatility} volatility" in confidence_sentence
        assert row["roas_trajectory"].replace("_", " ") in roas_sentence
        assert (
            row["roas_trajectory"] not in ("improving", "softening")
            or f"{label_row['roas_change_pct']:+.1f}%" in roas_sentence
        )


def test_trend_and_seasonality_are_refitted_until_convergence(spark, data_dir, series):
    def refit_until_converged(reference):
        multipliers = [1.0] * 7
        for iteration in range(1, 11):
            coefficients = fit_line(
                [
                    row["revenue"] / multipliers[row["date"].weekday()]
                    for row in reference.rows
                ]
            )
            previous_multipliers, multipliers = multipliers, reference.multipliers(
                *coefficients
            )
            converged = (
                max(
                    abs(old - new)
                    for old, new in zip(previous_multipliers, multipliers, strict=True)
                )
                <= 0.001
            )
            if converged:
                break
        fitted_params = {
            "intercept": coefficients[0],
            "trend_slope": coefficients[1],
            "seasonal_dow": multipliers,
        }
        return {"rounds": iteration, "converged": converged} | fitted_params

    expected = [
        dict(zip(SERIES_KEY, key, strict=True)) | refit_until_converged(reference)
        for key, reference in series.items()
    ]
    assert_rows_match(models.trend_season_refit(spark, data_dir), expected)
