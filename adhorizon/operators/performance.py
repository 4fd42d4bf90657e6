"""Historical performance metrics: efficiency ratios, monthly totals, budget utilisation and ROAS percentiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adhorizon.functions.arithmetic import efficiency_ratios, ratio, sum_if
from adhorizon.operators.fitting import MIN_ROAS_DAYS
from adhorizon.schema import ALL, ALL_TYPES, FACT_KEY, PERCENTILES

BUDGET_TOLERANCE = 0.001


def fact_kpis(facts: DataFrame) -> DataFrame:
    """Compute ROAS, cost per click, click-through rate and conversion rate for each fact row."""
    return facts.select(
        *FACT_KEY, *(value.alias(name) for name, value in efficiency_ratios().items())
    )


def monthly_kpis(facts: DataFrame) -> DataFrame:
    """Compute monthly totals and ratios per channel and campaign type, per channel, and for the whole portfolio."""
    sums = [
        F.sum(name).alias(name)
        for name in ("spend", "revenue", "clicks", "impressions")
    ]
    keys = ["month", "channel", "campaign_type"]
    campaign_months = (
        facts.withColumn("month", F.trunc("date", "month"))
        .groupBy(*keys, "campaign_id")
        .agg(*sums)
    )
    ratios = efficiency_ratios()
    return (
        campaign_months.withColumn(
            "campaign", F.concat_ws("|", "channel", "campaign_id")
        )
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(*sums, F.count_distinct("campaign").alias("n_campaigns"))
        .fillna({"channel": ALL, "campaign_type": ALL_TYPES})
        .withColumns({name: ratios[name] for name in ("roas", "cpc", "ctr")})
    )


def budget_utilisation(facts: DataFrame) -> DataFrame:
    """Compare spend to budget per campaign and month. Spend on days without a budget is reported separately."""
    has_budget = F.col("daily_budget") > 0
    is_over_budget = has_budget & (
        F.col("spend") - F.col("daily_budget") > BUDGET_TOLERANCE
    )
    return (
        facts.groupBy("channel", "campaign_id", F.trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(has_budget).alias("budgeted_days"),
            F.count_if(is_over_budget).alias("over_budget_days"),
            F.sum("daily_budget").alias("budget"),
            sum_if(has_budget, "spend").alias("budgeted_spend"),
            sum_if(~has_budget, "spend").alias("unbudgeted_spend"),
        )
        .withColumn("budget_util", ratio("budgeted_spend", "budget"))
    )


def daily_roas_percentiles(df: DataFrame) -> DataFrame:
    """Return a single row of exact daily portfolio ROAS percentiles, from facts or cleaned rows.

    Days without spend are excluded. If fewer than three days remain, the percentiles are 0.
    """
    daily_roas = df.groupBy("date").agg(
        F.try_divide(F.sum("revenue"), F.sum("spend")).alias("roas")
    )
    n_days = F.count("roas")
    return daily_roas.agg(
        n_days.alias("n_days"),
        *(
            F.when(n_days >= MIN_ROAS_DAYS, F.percentile("roas", percentile / 100))
            .otherwise(0.0)
            .alias(f"global_roas_p{percentile}")
            for percentile in PERCENTILES
        ),
    )
