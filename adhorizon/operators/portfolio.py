"""Portfolio-level views of series forecasts: the blended total, rankings and published predictions."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adhorizon.functions.arithmetic import ratio, ratio_to_amount, sum_if
from adhorizon.functions.binding import built_once
from adhorizon.functions.seasonality import point_total
from adhorizon.operators.forecasting import (
    REVENUE_DECIMALS,
    ROAS_DECIMALS,
    explode_horizons,
    point_totals,
)
from adhorizon.schema import (
    ALL,
    ALL_CAMPAIGNS,
    ALL_TYPES,
    FORECAST_VALUES,
    HORIZON,
    HORIZONS,
    REVENUE_RANGE,
    ROAS_RANGE,
    UNKNOWN,
)

TOP_CAMPAIGNS = 10
MAX_IDLE_DAYS = 7
PREDICTION_COLUMNS = (
    "campaign_id",
    "campaign_name",
    "channel",
    "campaign_type",
    HORIZON,
    *FORECAST_VALUES,
)


@built_once
def _blend_totals() -> list[Column]:
    ranking_entry = F.struct(
        (-F.col("revenue_p50")).alias("order"), "channel", "point_total", "revenue_p50"
    )
    return [
        F.count("channel").alias("n_channels"),
        F.sum("point_total").alias("point_total"),
        *(
            F.round(F.sum(revenue), REVENUE_DECIMALS).alias(revenue)
            for revenue in REVENUE_RANGE
        ),
        *(
            F.round(
                ratio(F.sum(F.col(roas) * F.col(revenue)), F.sum(revenue)),
                ROAS_DECIMALS,
            ).alias(roas)
            for roas, revenue in zip(ROAS_RANGE, REVENUE_RANGE, strict=True)
        ),
        F.sort_array(
            F.collect_list(F.when(F.col("channel").isNotNull(), ranking_entry))
        ).alias("ranking"),
    ]


def blend_forecasts(
    forecasts: DataFrame, horizons: Sequence[int] = HORIZONS, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the published channel forecasts into one portfolio forecast per horizon.

    At each percentile, revenue is summed across channels and ROAS is the revenue-weighted mean.
    ``ranking`` lists the channels by descending median revenue, each with its percentage share.
    If ``scope`` is empty, every horizon gets a row even when there are no channels.
    """
    channels = forecasts.filter("level = 'channel'").select(
        *scope, HORIZON, "channel", "point_total", *FORECAST_VALUES
    )
    if not scope:
        horizon_rows = explode_horizons(
            forecasts.sparkSession.range(1, numPartitions=1), horizons
        ).select(HORIZON)
        channels = channels.unionByName(horizon_rows, allowMissingColumns=True).fillna(
            0.0
        )
    blended = channels.groupBy(*scope, HORIZON).agg(*_blend_totals())
    ranking_with_shares = F.transform(
        "ranking",
        lambda entry: entry.withField(
            "share_pct", ratio(100 * entry["revenue_p50"], "revenue_p50")
        ),
    )
    return blended.withColumn("ranking", ranking_with_shares)


def channel_contributions(blended: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per horizon and channel, with the channel's rank and share of median revenue."""
    return blended.select(
        *scope, HORIZON, F.posexplode("ranking").alias("index", "entry")
    ).select(
        *scope,
        HORIZON,
        "entry.channel",
        "entry.point_total",
        "entry.revenue_p50",
        (F.col("index") + 1).alias("rank"),
        "entry.share_pct",
    )


def select_top_campaigns(
    forecasts: DataFrame, limit: int = TOP_CAMPAIGNS, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` campaign forecasts by median revenue per horizon, with their ``rank``.

    Spark applies the rank limit in each task before the shuffle, so only each task's top rows are shuffled.
    """
    rank_window = Window.partitionBy(*scope, HORIZON).orderBy(
        F.desc("revenue_p50"), "series_id", "channel"
    )
    ranked = forecasts.filter("level = 'campaign'").withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("rank") <= limit)


def build_predictions(
    forecasts: DataFrame, horizons: Sequence[int], scope: Sequence[str] = ()
) -> DataFrame:
    """Build the published table from forecasts with campaign names, adding the blended total as channel ``ALL``."""
    campaign_id = F.when(F.col("level") == "campaign", F.col("series_id")).otherwise(
        ALL_CAMPAIGNS
    )
    sentinels = {
        "campaign_id": ALL_CAMPAIGNS,
        "campaign_name": ALL_CAMPAIGNS,
        "channel": ALL,
        "campaign_type": ALL_TYPES,
    }
    series = forecasts.withColumn("campaign_id", campaign_id)
    total = blend_forecasts(forecasts, horizons, scope).withColumns(
        {name: F.lit(value) for name, value in sentinels.items()}
    )
    return series.select(*scope, *PREDICTION_COLUMNS).union(
        total.select(*scope, *PREDICTION_COLUMNS)
    )


def compare_hierarchy_totals(
    models: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compare each channel's point total with the sums over its campaign types and campaigns, per horizon.

    A campaign has ended if its forecast period ends on or before the channel's last date. Totals are
    pre-aggregated by last date, so the window that finds the channel's date scales with days, not campaigns.
    """
    level = F.col("level")
    channel_date = F.max(F.when(level == "channel", F.col("last_date"))).over(
        Window.partitionBy("channel", HORIZON)
    )
    totals = (
        point_totals(models, horizons)
        .groupBy("channel", HORIZON, "level", "last_date")
        .agg(F.sum("point_total").alias("total"))
        .withColumn("ended", F.datediff(channel_date, "last_date") >= F.col(HORIZON))
        .groupBy("channel", HORIZON)
        .agg(
            sum_if(level == "channel", "total").alias("channel_total"),
            sum_if(level == "campaign_type", "total").alias("types_total"),
            sum_if(level == "campaign", "total").alias("campaigns_total"),
            sum_if((level == "campaign") & F.col("ended"), "total").alias(
                "ended_campaigns_total"
            ),
        )
    )
    return totals.withColumns(
        {
            f"{prefix}_ratio": ratio_to_amount(f"{prefix}_total", "channel_total")
            for prefix in ("types", "campaigns")
        }
    )


def is_active(as_of: datetime.date, max_idle_days: int = MAX_IDLE_DAYS) -> Column:
    """Check whether a series' ``history`` has spend no earlier than ``max_idle_days`` before ``as_of``."""
    return F.exists(
        "history",
        lambda day: (day["spend"] > 0)
        & (F.date_add(day["date"], max_idle_days) >= as_of),
    )


def allocate_to_campaigns(models: DataFrame, horizon: int) -> DataFrame:
    """Allocate each channel's point total to its campaigns in ``models``, in proportion to their point totals.

    If no campaign has forecast revenue, the total is split equally. The share for rows without a campaign ID
    has ``status`` ``unallocated``; all others are ``planned``. ``models`` is scanned several times, and
    both broadcast tables have one row per channel.
    """
    totals = models.withColumn("point_total", point_total(horizon))
    channels = totals.filter("level = 'channel'").selectExpr(
        "channel", "point_total AS channel_total"
    )
    campaigns = totals.filter("level = 'campaign'").join(
        F.broadcast(channels), "channel"
    )
    sums = campaigns.groupBy("channel").agg(
        F.sum("point_total").alias("running_total"), F.count("*").alias("n_running")
    )
    share = F.coalesce(
        F.try_divide("point_total", "running_total"), 1 / F.col("n_running")
    )
    return campaigns.join(F.broadcast(sums), "channel").select(
        "channel",
        F.col("series_id").alias("campaign_id"),
        F.lit(horizon).alias(HORIZON),
        "point_total",
        share.alias("share"),
        (share * F.col("channel_total")).alias("reconciled_total"),
        F.when(F.col("series_id") == UNKNOWN, "unallocated")
        .otherwise("planned")
        .alias("status"),
    )
