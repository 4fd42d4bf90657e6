"""Holdout and rolling-origin backtests that compare forecasts with actuals."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adhorizon.functions.arithmetic import array_sum
from adhorizon.functions.binding import evaluate_once
from adhorizon.functions.seasonality import point_total
from adhorizon.operators.facts import merge_rows
from adhorizon.operators.fitting import fit_models
from adhorizon.operators.forecasting import forecast, point_totals
from adhorizon.operators.series import collect_histories, sum_per_day, with_series_keys
from adhorizon.schema import (
    DEFAULT_HORIZON,
    FACT_KEY,
    HORIZON,
    HORIZONS,
    PERCENTILES,
    REVENUE_RANGE,
    SERIES_KEY,
)

# Half a cent: an actual this close to a published bound counts as inside the prediction interval.
ROUNDING_TOLERANCE = 0.005


def known_on() -> Column:
    """Return the earliest forecast origin that can use a cleaned row, allowing for a one-day reporting lag."""
    return F.greatest("date", F.date_sub(F.col("received_at").cast("date"), 1))


def _days_after(days: Column, origin: Column, horizon: Column | int) -> Column:
    return F.filter(
        days, lambda day: F.datediff(day["date"], origin).between(1, horizon)
    )


def split_holdout(
    histories: DataFrame, holdout_days: Column | int, horizon: int
) -> DataFrame:
    """Remove the last ``holdout_days`` days from each series' history and add the holdout actuals.

    ``origin`` is the last training date; ``actual`` and ``actual_days`` cover the ``horizon``
    calendar days after it. Series with no training data left are dropped.
    """
    cutoff = F.date_sub(F.element_at("whole", -1)["date"], holdout_days)
    test_window = _days_after(F.col("whole"), F.col("origin"), horizon)
    full_histories = histories.withColumnRenamed("history", "whole")
    return (
        evaluate_once(
            full_histories, history=F.filter("whole", lambda day: day["date"] <= cutoff)
        )
        .filter(F.size("history") > 0)
        .withColumn("origin", F.try_element_at("history", F.lit(-1))["date"])
        .withColumns(
            {
                "actual": array_sum(test_window["revenue"]),
                "actual_days": F.size(test_window).cast("bigint"),
            }
        )
        .drop("whole")
    )


def holdout_errors(histories: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Compute each series' holdout error for the model and for a daily-mean baseline."""
    totals = fit_models(split_holdout(histories, horizon, horizon)).select(
        *SERIES_KEY,
        "origin",
        F.col("n_obs").alias("n_train"),
        "actual_days",
        point_total(horizon).alias("forecast"),
        (horizon * F.col("revenue_mean")).alias("baseline"),
        "actual",
    )
    return totals.selectExpr(
        "*", "forecast - actual AS error", "baseline - actual AS baseline_error"
    )


def holdout_coverage(histories: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Check each series' holdout revenue against its prediction interval and compute the mean pinball loss."""
    actual = F.col("actual")
    outcome = (
        F.when(F.col("revenue_p10") - actual > ROUNDING_TOLERANCE, "below")
        .when(actual - F.col("revenue_p90") > ROUNDING_TOLERANCE, "above")
        .otherwise("inside")
    )
    errors = {
        percent / 100: actual - F.col(name)
        for percent, name in zip(PERCENTILES, REVENUE_RANGE, strict=True)
    }
    loss = sum(
        F.greatest(quantile * error, (quantile - 1) * error)
        for quantile, error in errors.items()
    ) / len(errors)
    return forecast(
        fit_models(split_holdout(histories, horizon, horizon)), [horizon]
    ).select(
        *SERIES_KEY,
        "origin",
        "actual",
        *REVENUE_RANGE,
        outcome.alias("outcome"),
        loss.alias("pinball_loss"),
    )


def coverage_by_level(outcomes: DataFrame) -> DataFrame:
    """Compute the shares of outcomes below, inside and above the interval, and the mean loss, per level and channel."""
    labels = ("below", "inside", "above")
    return outcomes.groupBy("level", "channel").agg(
        F.count("*").alias("n_series"),
        *(
            F.avg((F.col("outcome") == label).cast("int")).alias(f"share_{label}")
            for label in labels
        ),
        F.avg("pinball_loss").alias("mean_pinball_loss"),
    )


def _build_fact_versions(
    rows: DataFrame, origins: Sequence[datetime.date]
) -> DataFrame:
    """Build point-in-time fact versions, valid from origin index ``since`` (inclusive) to ``until`` (exclusive).

    Index ``len(origins)`` represents the present, when every row is available.
    """
    first_origin_index = F.expr(
        " + ".join(f"int(known_on > DATE '{origin}')" for origin in origins)
    )
    increments = merge_rows(
        rows.withColumn("known_on", known_on()).withColumn("since", first_origin_index),
        scope=["since"],
    )
    fact_window = Window.partitionBy(*FACT_KEY).orderBy("since")
    return increments.select(
        *FACT_KEY,
        "since",
        F.lead("since", default=len(origins) + 1).over(fact_window).alias("until"),
        F.min_by("campaign_type", "row_id").over(fact_window).alias("campaign_type"),
        F.sum("revenue").over(fact_window).alias("revenue"),
        F.sum("spend").over(fact_window).alias("spend"),
    )


def run_rolling_backtest(
    rows: DataFrame,
    origins: Sequence[datetime.date],
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Return the ``point_total`` forecast and the ``actual`` per origin, horizon and series active at that origin.

    Each forecast uses only the cleaned rows available at its origin. The rows are read once, and a series
    is replicated per origin only after its last shuffle.
    """
    origins = sorted(origins)
    validity_cols = ["since", "until"]
    series_facts = with_series_keys(_build_fact_versions(rows, origins)).select(
        *validity_cols, *SERIES_KEY, "date", "revenue", "spend"
    )
    # A roll-up's fact versions have overlapping validity ranges, so re-aggregate its few totals per origin.
    rollups = sum_per_day(series_facts.filter("level != 'campaign'"), validity_cols)
    rollups = rollups.withColumn("since", F.expr("explode(sequence(since, until - 1))"))
    rollups = sum_per_day(
        rollups.withColumn("until", F.col("since") + 1), validity_cols
    )
    series_by_origin = (
        collect_histories(
            rollups.union(series_facts.filter("level = 'campaign'")),
            extra=validity_cols,
        )
        .withColumnRenamed("history", "versions")
        .select("*", F.posexplode(F.lit(origins)).alias("number", "origin"))
        .filter("origin BETWEEN versions[0].date AND element_at(versions, -1).date")
    )
    active_series = evaluate_once(
        series_by_origin,
        history=F.expr(
            "filter(versions, day -> day.since <= number AND number < day.until)"
        ),
        later=F.expr(
            f"filter(versions, day -> day.until > {len(origins)} AND day.date > origin)"
        ),
    ).filter("try_element_at(history, -1).date = origin")
    actual = array_sum(
        _days_after(F.col("later"), F.col("origin"), F.col(HORIZON))["revenue"]
    )
    totals = point_totals(fit_models(active_series), horizons)
    return totals.select(
        "origin", HORIZON, *SERIES_KEY, "point_total", actual.alias("actual")
    )


def score_backtest(results: DataFrame) -> DataFrame:
    """Compute totals and the weighted absolute percentage error (WAPE) per origin, horizon, level and channel."""
    totals = results.groupBy("origin", HORIZON, "level", "channel").agg(
        F.count("*").alias("n_series"),
        F.sum("point_total").alias("forecast"),
        F.sum("actual").alias("actual"),
        F.sum(F.abs(F.col("point_total") - F.col("actual"))).alias("abs_error"),
    )
    return totals.withColumn("wape", F.try_divide("abs_error", "actual"))
