"""Data quality checks for raw rows and facts. Checks report issues and never remove data."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from adhorizon.functions.arithmetic import ratio, sum_if
from adhorizon.functions.values import clean_measure, is_day, is_finite, is_negative
from adhorizon.schema import CHANNELS, FACT_KEY, MEASURES

NO_TYPE = "(none)"
# Attribution window: platforms keep attributing revenue to a date for about three months.
SETTLE_DAYS = 90


def has_revenue_without_spend() -> Column:
    """Check for revenue on a day with zero spend, which suggests late attribution."""
    return (F.col("revenue") > 0) & (F.col("spend") == 0)


def describe_facts(
    facts: DataFrame,
    scope: Sequence[str] = (),
    expected_channels: Sequence[str] = CHANNELS,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Summarise facts per scope: counts, date range, missing channels, warning counts and ``sum_cols`` totals."""
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sum_cols]
    campaign_stats = facts.groupBy(
        *scope, "campaign_name", "channel", "campaign_type"
    ).agg(
        F.count("*").alias("n_facts"),
        F.min("date").alias("date_min"),
        F.max("date").alias("date_max"),
        F.bool_or(F.col("daily_budget") == 0).alias("lacks_budget"),
        F.count_if(has_revenue_without_spend()).alias("n_credits"),
        *sums,
    )
    totals = campaign_stats.groupBy(*scope).agg(
        F.coalesce(F.sum("n_facts"), F.lit(0)).alias("row_count"),
        F.count_distinct("campaign_name").alias("campaign_count"),
        F.sort_array(F.collect_set("channel")).alias("channels"),
        F.size(F.collect_set("campaign_type")).cast("bigint").alias("type_count"),
        F.min("date_min").alias("date_min"),
        F.max("date_max").alias("date_max"),
        F.count_distinct(F.when(F.col("lacks_budget"), F.col("campaign_name"))).alias(
            "zero_budget_campaigns"
        ),
        F.coalesce(F.sum("n_credits"), F.lit(0)).alias("revenue_without_spend_rows"),
        *sums,
    )
    missing_channels = F.array_except(F.lit(sorted(expected_channels)), "channels")
    return totals.withColumns(
        {
            "channel_count": F.size("channels").cast("bigint"),
            "span_days": F.datediff("date_max", "date_min") + 1,
            "missing_channels": missing_channels,
            "n_warnings": F.expr(
                "int(zero_budget_campaigns > 0) + int(revenue_without_spend_rows > 0)"
            )
            + F.size(missing_channels),
        }
    )


def build_warnings(summary: Row) -> list[str]:
    """Build the warning messages for one row of ``describe_facts`` output."""
    checks = (
        (summary.zero_budget_campaigns, "campaign names have days without a budget."),
        (
            summary.revenue_without_spend_rows,
            "facts have revenue but no spend, which suggests late attribution.",
        ),
    )
    return [
        *(f"{count:,} {message}" for count, message in checks if count),
        *(
            f"{channel} has no facts and will not be forecast."
            for channel in summary.missing_channels
        ),
    ]


def find_invalid_rows(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Return the raw rows that cleaning drops or repairs, with error codes in ``problems`` and a ``dropped`` flag."""
    error_codes = [
        F.when(F.col("dropped"), "bad_date"),
        F.when(F.col("campaign_id").isNull(), "missing_id"),
        F.when(F.coalesce("campaign_name", F.lit("")) == "", "missing_name"),
    ]
    for name in measures:
        value = F.col(name)
        error_codes.append(
            F.when(value.isNull(), f"missing_{name}")
            .when(~is_finite(value), f"invalid_{name}")
            .when(value < 0, f"negative_{name}")
        )
    return (
        raw.withColumn("dropped", ~is_day(F.col("raw_date")))
        .filter(F.coalesce(*error_codes).isNotNull())
        .withColumn("problems", F.sort_array(F.array_compact(F.array(*error_codes))))
    )


def reconcile(raw: DataFrame) -> DataFrame:
    """Reconcile raw row counts and revenue per channel, showing what is dropped, merged, clamped or retained."""
    revenue = F.col("revenue")
    raw_date = F.col("raw_date")
    date = F.when(is_day(raw_date), raw_date.try_cast("date"))
    key_totals = raw.groupBy("channel", date.alias("date"), "campaign_id").agg(
        F.count("*").alias("n_rows"),
        sum_if(is_finite(revenue), revenue).alias("signed"),
        sum_if(is_negative(revenue), -revenue).alias("clamped"),
        F.sum(clean_measure(revenue)).alias("cleaned"),
    )
    has_valid_date = F.col("date").isNotNull()
    return key_totals.groupBy("channel").agg(
        F.sum("n_rows").alias("raw_rows"),
        F.sum(F.when(has_valid_date, 0).otherwise(F.col("n_rows"))).alias(
            "dropped_rows"
        ),
        F.sum(F.when(has_valid_date, F.col("n_rows") - 1).otherwise(0)).alias(
            "merged_rows"
        ),
        F.count("date").alias("fact_rows"),
        F.sum("signed").alias("raw_revenue"),
        sum_if(~has_valid_date, "signed").alias("dropped_revenue"),
        sum_if(has_valid_date, "clamped").alias("clamped_revenue"),
        sum_if(has_valid_date, "cleaned").alias("fact_revenue"),
    )


def find_duplicate_keys(df: DataFrame) -> DataFrame:
    """Find fact keys shared by multiple cleaned rows, with totals including and excluding exact duplicates."""
    distinct_rows = df.groupBy(
        *FACT_KEY, "campaign_name", "campaign_type", *MEASURES
    ).agg(F.count("*").alias("copies"))
    return (
        distinct_rows.groupBy(*FACT_KEY)
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("n_distinct_rows"),
            *(
                F.sum(F.col(name) * F.col("copies")).alias(name)
                for name in ("spend", "revenue", "daily_budget")
            ),
            *(F.sum(name).alias(f"distinct_{name}") for name in ("spend", "revenue")),
            F.max("daily_budget").alias("max_budget"),
        )
        .filter(F.col("n_rows") > 1)
    )


def type_mapping(df: DataFrame) -> DataFrame:
    """Return each channel's raw-to-normalised campaign type mapping, with row counts, campaign counts and spend."""
    labelled = df.fillna({"raw_type": NO_TYPE})
    totals = labelled.groupBy("channel", "raw_type", "campaign_type").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("campaign_id").alias("n_campaigns"),
        F.sum("spend").alias("spend"),
    )
    return totals.withColumn(
        "spend_share",
        ratio("spend", F.sum("spend").over(Window.partitionBy("channel"))),
    )


def lag_curve(df: DataFrame) -> DataFrame:
    """Compute row counts, revenue and cumulative revenue share per channel and arrival lag in days."""
    lags = df.groupBy(
        "channel",
        F.datediff(F.col("received_at").cast("date"), "date").alias("lag_days"),
    ).agg(
        F.count("*").alias("n_rows"),
        F.sum("revenue").alias("revenue"),
        sum_if(F.col("spend") == 0, "revenue").alias("revenue_without_spend"),
    )
    lag_window = Window.partitionBy("channel").orderBy("lag_days")
    total = F.sum("revenue").over(
        lag_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return lags.withColumn(
        "cumulative_share", ratio(F.sum("revenue").over(lag_window), total)
    )


def infer_as_of_date(dates_df: DataFrame) -> datetime.date:
    """Infer the as-of date from a single-column DataFrame, for jobs that are not given one.

    Use the latest date with at least two others in the preceding six days, so that far-future outliers are
    ignored. Fall back to the maximum date if none qualifies. Only distinct dates are collected to the driver.
    """
    dates = sorted(date for (date,) in dates_df.distinct().collect())
    candidates = [
        date for date, earlier in zip(dates[2:], dates) if (date - earlier).days < 7
    ]
    return max(candidates or dates, default=datetime.date.min)


def nowcast(
    df: DataFrame, as_of: datetime.date, settle_days: int = SETTLE_DAYS
) -> DataFrame:
    """Return the revenue received so far and the estimated final revenue for each channel's unsettled dates.

    Age is measured relative to ``as_of``; rows received or dated after it are excluded.
    ``completeness`` is the fraction of revenue that settled dates had received by the same age. The
    estimate is null if completeness is unknown or 0.
    """
    received = df.withColumn("arrived", F.col("received_at").cast("date")).filter(
        F.greatest("date", "arrived") <= as_of
    )
    arrivals = received.groupBy("channel", "date", "arrived")
    age = F.datediff(F.lit(as_of), "date")
    arrivals = arrivals.agg(F.sum("revenue").alias("revenue")).withColumn("age", age)
    is_settled = F.col("age") >= settle_days
    # Aggregate both on one key: age_days is the current age for unsettled dates and the arrival lag for settled ones.
    revenue_by_age = arrivals.groupBy(
        "channel",
        F.when(is_settled, F.datediff("arrived", "date"))
        .otherwise(F.col("age"))
        .alias("age_days"),
    ).agg(
        F.max(F.when(~is_settled, F.col("date"))).alias("date"),
        sum_if(~is_settled, "revenue").alias("revenue"),
        sum_if(is_settled, "revenue").alias("settled_revenue"),
    )
    age_window = Window.partitionBy("channel").orderBy("age_days")
    total = F.sum("settled_revenue").over(
        age_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    completeness = F.try_divide(F.sum("settled_revenue").over(age_window), total)
    return (
        revenue_by_age.select(
            "channel", "date", "age_days", "revenue", completeness.alias("completeness")
        )
        .filter("date IS NOT NULL")
        .withColumn("expected_revenue", F.try_divide("revenue", "completeness"))
    )
