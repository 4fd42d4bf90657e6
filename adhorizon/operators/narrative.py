"""Deterministic labels and plain-language summaries of forecasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adhorizon.functions.labels import (
    confidence_label,
    percent_change,
    trajectory_label,
)
from adhorizon.functions.text import fill, signed_one_place, two_places, whole_units
from adhorizon.operators.fitting import with_trend_label
from adhorizon.schema import REVENUE_RANGE, ROAS_RANGE

_RANGE = "{low} (P10), {middle} (P50) and {high} (P90)"


def revenue_range_text() -> Column:
    """Format P10, P50 and P90 revenue in whole units."""
    p10, p50, p90 = map(whole_units, REVENUE_RANGE)
    return fill(_RANGE, low=p10, middle=p50, high=p90)


def roas_range_text() -> Column:
    """Format P10, P50 and P90 ROAS to two decimal places."""
    p10, p50, p90 = map(two_places, ROAS_RANGE)
    return fill(_RANGE, low=p10, middle=p50, high=p90)


def caveats(horizon: int) -> list[str]:
    """Return the assumptions and limitations to consider when planning with a forecast."""
    return [
        f"Every figure is a total over the {horizon} days, not a daily value.",
        "Each platform's own attribution of revenue is taken as true.",
        "The ranges reflect past volatility only, so they do not cover events that the history lacks.",
        "Every series is forecast independently, so campaigns and types need not add up to their channel.",
        "No targets or recommendations are applied; the forecast describes and does not advise.",
    ]


def with_labels(forecasts: DataFrame) -> DataFrame:
    """Add ``trend``, ``confidence``, ``roas_change_pct`` and ``roas_trajectory`` to forecasts."""
    roas_change = percent_change(F.col("roas_p50"), F.col("hist_roas_p50"))
    return with_trend_label(forecasts).withColumns(
        {
            "confidence": confidence_label(*map(F.col, REVENUE_RANGE)),
            "roas_change_pct": roas_change,
            "roas_trajectory": trajectory_label(roas_change),
        }
    )


def with_series_summary(forecasts: DataFrame) -> DataFrame:
    """Add the labels, a readable ``series_key`` and a three-sentence ``summary`` to forecasts with campaign names."""
    level = F.col("level")
    confidence = F.col("confidence")
    trajectory = F.col("roas_trajectory")
    series_key = (
        F.when(level == "channel", F.col("channel"))
        .when(level == "campaign_type", F.concat_ws("|", "channel", "series_id"))
        .otherwise(F.concat_ws("|", "channel", "campaign_name", "series_id"))
    )
    revenue_text = fill(
        "The {level} {series_key} has had a {trend} revenue trend over {n_obs} {days} with history, "
        "and its revenue in the next {forecast_period_days} days is forecast at {revenue}.",
        level=F.translate(level, "_", " "),
        days=F.when(F.col("n_obs") == 1, "day").otherwise("days"),
        revenue=revenue_range_text(),
    )
    confidence_text = fill(
        "The forecast has {confidence} confidence, given {volatility} volatility in past revenue.",
        volatility=F.when(confidence == "high", "low")
        .when(confidence == "low", "substantial")
        .otherwise("meaningful"),
    )
    roas_change_text = fill(
        "ROAS is {roas_trajectory}, at {change}% against its past median.",
        change=signed_one_place("roas_change_pct"),
    )
    roas_text = (
        F.when(
            trajectory == "insufficient_history",
            "There is insufficient history to tell the direction of ROAS.",
        )
        .when(trajectory == "steady", "ROAS is steady against its past median.")
        .otherwise(roas_change_text)
    )
    labelled = with_labels(forecasts).withColumn("series_key", series_key)
    return labelled.withColumn(
        "summary", F.concat_ws(" ", revenue_text, confidence_text, roas_text)
    )


def with_portfolio_summary(blended: DataFrame) -> DataFrame:
    """Add the channel list, the two largest channels and an executive ``summary`` to blended forecasts."""

    def format_rank(entry: Column, ordinal: str) -> Column:
        return fill(
            "{name} ranks {place}, with {share}% of the total and a P50 revenue of {revenue}.",
            name=entry["channel"],
            place=F.lit(ordinal),
            share=whole_units(entry["share_pct"]),
            revenue=whole_units(entry["revenue_p50"]),
        )

    top = F.get("ranking", 0)
    second = F.get("ranking", 1)
    channels = F.array_join(F.sort_array("ranking.channel"), ", ")
    revenue_text = fill(
        "In the next {forecast_period_days} days, revenue from {channels} is forecast at {revenue}.",
        channels=F.when(channels == "", "no channel").otherwise(channels),
        revenue=revenue_range_text(),
    )
    roas_text = fill(
        "The revenue-weighted ROAS comes to {roas}.", roas=roas_range_text()
    )
    return blended.withColumns(
        {
            "channels": channels,
            "top_channel": top["channel"],
            "top_share_pct": top["share_pct"],
            "second_channel": second["channel"],
            "second_share_pct": second["share_pct"],
            "summary": F.concat_ws(
                " ",
                revenue_text,
                roas_text,
                format_rank(top, "first"),
                format_rank(second, "second"),
            ),
        }
    )
