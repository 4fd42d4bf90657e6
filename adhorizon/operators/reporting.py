"""Build the content of the forecast report and the planning summary as small DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adhorizon.functions.text import fill
from adhorizon.operators import narrative
from adhorizon.operators.portfolio import select_top_campaigns, blend_forecasts
from adhorizon.schema import ALL, FORECAST_VALUES, HORIZON


def build_report_entries(
    forecasts: DataFrame, horizon: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Return forecast values and summaries for the blended total, channels, campaign types and top campaigns."""
    rollups = forecasts.filter("level != 'campaign'").withColumns(
        {"rank": F.lit(0), "section": F.col("level")}
    )
    campaigns = select_top_campaigns(forecasts, scope=scope).withColumn(
        "section", F.lit("top_campaign")
    )
    position = F.row_number().over(
        Window.partitionBy(*scope, "section").orderBy("rank", "series_key")
    )
    content_cols = [*FORECAST_VALUES, "summary", *scope]
    series = narrative.with_series_summary(rollups.unionByName(campaigns)).select(
        "section",
        position.alias("position"),
        F.col("series_key").alias("entry_key"),
        *content_cols,
    )
    total = narrative.with_portfolio_summary(
        blend_forecasts(forecasts, [horizon], scope)
    )
    return series.union(
        total.select(F.lit("blended"), F.lit(1), F.lit(ALL), *content_cols)
    )


def _section_lines(section: str, lines: list[Column]) -> Column:
    channel = F.col("channel") if section == "channel" else F.lit(None).cast("string")
    section_cols = [F.lit(section).alias("section"), channel.alias("channel")]
    return F.array(*(F.struct(*section_cols, line.alias("line")) for line in lines))


def build_summary_lines(
    forecasts: DataFrame, horizon: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Build the numbered Markdown lines: title, overview, blended intervals, one block per channel and assumptions."""
    range_lines = [
        fill("- Revenue: {range}", range=narrative.revenue_range_text()),
        fill("- ROAS: {range}", range=narrative.roas_range_text()),
    ]
    channel_lines = _section_lines(
        "channel", [fill("### {channel}"), F.col("summary"), *range_lines]
    )
    channel_blocks = (
        narrative.with_series_summary(forecasts.filter("level = 'channel'"))
        .groupBy(*scope, HORIZON)
        .agg(F.flatten(F.sort_array(F.collect_list(channel_lines))).alias("blocks"))
    )
    document = F.concat(
        _section_lines(
            "title",
            [
                F.lit(f"# Revenue forecast for the next {horizon} days"),
                fill("Channels: {channels}"),
            ],
        ),
        _section_lines("overview", [F.col("summary")]),
        _section_lines("blended", range_lines),
        F.coalesce("blocks", F.array()),
        _section_lines(
            "assumptions", [F.lit(caveat) for caveat in narrative.caveats(horizon)]
        ),
    )
    return (
        narrative.with_portfolio_summary(blend_forecasts(forecasts, [horizon], scope))
        .join(channel_blocks, [*scope, HORIZON], "left")
        .select(*scope, F.posexplode(document).alias("index", "entry"))
        .select(*scope, (F.col("index") + 1).alias("line_no"), "entry.*")
    )
