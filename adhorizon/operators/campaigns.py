"""Campaign lifecycle analysis: name history, coverage gaps, flights and families."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adhorizon.functions.arithmetic import sum_if
from adhorizon.operators.components import connected_components
from adhorizon.operators.quality import has_revenue_without_spend
from adhorizon.operators.skew import with_group_aggregates
from adhorizon.runtime import materialise
from adhorizon.schema import UNKNOWN

CAMPAIGN_KEY = ("channel", "campaign_id")
MAX_FLIGHT_GAP_DAYS = 7


def build_name_history(facts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each campaign's name and type, with one row and validity range per version."""
    campaign_window = Window.partitionBy(*CAMPAIGN_KEY).orderBy("date")
    attributes = F.struct("campaign_name", "campaign_type")
    versions = (
        facts.withColumn(
            "changed", ~attributes.eqNullSafe(F.lag(attributes).over(campaign_window))
        )
        .withColumn("version", F.count_if("changed").over(campaign_window).cast("int"))
        .groupBy(*CAMPAIGN_KEY, "version", "campaign_name", "campaign_type")
        .agg(
            F.min("date").alias("valid_from"),
            F.count("*").alias("n_days"),
            F.sum("revenue").alias("revenue"),
        )
    )
    valid_to = F.date_sub(
        F.lead("valid_from").over(Window.partitionBy(*CAMPAIGN_KEY).orderBy("version")),
        1,
    )
    return versions.withColumn("valid_to", valid_to).select(
        *CAMPAIGN_KEY,
        "version",
        "campaign_name",
        "campaign_type",
        "valid_from",
        "valid_to",
        "n_days",
        "revenue",
    )


def summarise_coverage(facts: DataFrame) -> DataFrame:
    """Summarise each campaign's forecast reliability issues: gaps, staleness, zero budget, revenue without spend."""
    gap = (
        F.datediff(
            "date",
            F.lag("date").over(Window.partitionBy(*CAMPAIGN_KEY).orderBy("date")),
        )
        - 1
    )
    is_revenue_without_spend = has_revenue_without_spend()
    return (
        facts.withColumn("gap", F.coalesce(gap, F.lit(0)))
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("n_days"),
            F.sum("gap").alias("missing_days"),
            F.max("gap").alias("longest_gap"),
            F.datediff(facts.select(F.max("date")).scalar(), F.max("date")).alias(
                "days_stale"
            ),
            F.count_if(F.col("daily_budget") == 0).alias("zero_budget_days"),
            F.count_if(is_revenue_without_spend).alias("revenue_without_spend_days"),
            sum_if(is_revenue_without_spend, "revenue").alias("revenue_without_spend"),
        )
    )


def merge_flights(flights: DataFrame, max_gap: int = MAX_FLIGHT_GAP_DAYS) -> DataFrame:
    """Merge each campaign's flights that overlap or are at most ``max_gap`` days apart."""
    campaign_window = Window.partitionBy(*CAMPAIGN_KEY).orderBy("start_date")
    prev_max_end = F.max("end_date").over(
        campaign_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        flights.withColumn(
            "after_pause", F.datediff("start_date", prev_max_end) > max_gap
        )
        .withColumn("flight", F.count_if("after_pause").over(campaign_window))
        .groupBy(*CAMPAIGN_KEY, "flight")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            *(F.sum(name).alias(name) for name in ("n_rows", "spend", "revenue")),
        )
        .drop("flight")
    )


def find_campaign_families(facts: DataFrame) -> DataFrame:
    """Group campaigns that are connected through shared names, across all dates and channels.

    For each of its names, a campaign is linked only to the minimum node with that name, so a generic name
    shared by millions of campaigns yields one edge per campaign instead of all pairs.
    """
    campaign_names = materialise(
        facts.filter(F.col("campaign_id") != UNKNOWN)
        .groupBy(*CAMPAIGN_KEY, "campaign_name")
        .agg(F.min("date").alias("first_date"), F.sum("revenue").alias("revenue"))
        .withColumn("node", F.concat_ws("|", *CAMPAIGN_KEY)),
        "campaign-names",
    )
    named_nodes = campaign_names.filter(F.col("campaign_name") != UNKNOWN).select(
        "campaign_name", "node"
    )
    edges = with_group_aggregates(
        named_nodes, ["campaign_name"], "node", parent=(F.min, "node")
    )
    members = (
        campaign_names.groupBy("node", *CAMPAIGN_KEY)
        .agg(F.min("first_date").alias("first_date"), F.sum("revenue").alias("revenue"))
        .join(connected_components(edges), "node", "left")
        .withColumn("family", F.coalesce("parent", "node"))
    )
    family_aggs = {
        "n_members": (F.sum, F.lit(1)),
        "family_first_date": (F.min, "first_date"),
        "family_revenue": (F.sum, "revenue"),
    }
    return with_group_aggregates(members, ["family"], "node", **family_aggs).select(
        *CAMPAIGN_KEY, "family", *family_aggs
    )
