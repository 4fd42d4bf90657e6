"""Build daily time series from facts at three levels: channel, campaign type and campaign.

A series has at most one entry per calendar day, regardless of the number of raw rows. Its ``history``
therefore fits in a single row, and no series becomes a hot key.

``scope`` lists additional key columns, such as ``advertiser_id``, that identify a portfolio.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adhorizon.schema import ALL, LEVELS, SERIES_KEY

_SERIES_ID_SQL = {
    "channel": f"'{ALL}'",
    "campaign_type": "campaign_type",
    "campaign": "campaign_id",
}


def with_series_keys(facts: DataFrame, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Repeat each row once per level, adding the corresponding ``level`` and ``series_id``."""
    stack_args = ", ".join(f"'{level}', {_SERIES_ID_SQL[level]}" for level in levels)
    return facts.selectExpr(
        "*", f"stack({len(levels)}, {stack_args}) AS (level, series_id)"
    )


def sum_per_day(keyed_rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sum revenue and spend per series and date. The input must have the series key columns."""
    sums = (F.sum(name).alias(name) for name in ("revenue", "spend"))
    return keyed_rows.groupBy(*scope, *SERIES_KEY, "date").agg(*sums)


def series_totals(facts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return revenue and spend per series and date. Dates without facts are omitted.

    Facts are already at campaign-day grain, so only the two roll-ups are aggregated. Partial aggregation reduces
    them to a few rows per day before their shuffle. Both branches of the union reuse the same shuffle of the facts.
    """
    keyed_rows = with_series_keys(facts).select(
        *scope, *SERIES_KEY, "date", "revenue", "spend"
    )
    return sum_per_day(keyed_rows.filter("level != 'campaign'"), scope).union(
        keyed_rows.filter("level = 'campaign'")
    )


def collect_histories(
    totals: DataFrame, scope: Sequence[str] = (), extra: Sequence[str] = ()
) -> DataFrame:
    """Return one row per series, with a date-sorted ``history`` of date, revenue, spend and any ``extra`` columns.

    Repartition first: on a cluster each task holds about one day per series, so partial aggregation would not help.
    The highest-cardinality key goes first because Spark sorts by a prefix of the leading key.
    """
    keys = [*scope, "series_id", "channel"]
    daily_rows = totals.repartition(*keys).withColumn(
        "day", F.struct("date", "revenue", "spend", *extra)
    )
    return daily_rows.groupBy(*keys, "level").agg(
        F.sort_array(F.collect_list("day")).alias("history")
    )


def series_histories(facts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build the history of every series in ``facts``."""
    return collect_histories(series_totals(facts, scope), scope)


def channel_histories(df: DataFrame) -> DataFrame:
    """Build channel-level histories only. Cleaned rows can be passed directly, without merging them into facts."""
    return collect_histories(sum_per_day(with_series_keys(df, ["channel"])))


def explode_histories(histories: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Explode histories into one row per series and date, with ``t`` as the zero-based index within the series."""
    daily_rows = histories.select("*", F.posexplode_outer("history").alias("t", "day"))
    return daily_rows.select(
        *scope, *SERIES_KEY, "day.date", "t", "day.revenue", "day.spend"
    )
