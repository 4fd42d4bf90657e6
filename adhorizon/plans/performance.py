"""Reports on historical performance and campaign metadata."""

from pyspark.sql import DataFrame, SparkSession

from adhorizon.operators import campaigns, performance, sketches
from adhorizon.plans.inputs import read_facts, read_rows


def row_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROAS, cost per click, click-through rate and conversion rate per campaign and day."""
    return performance.fact_kpis(read_facts(spark, data_dir))


def monthly_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly totals and ratios by campaign type, by channel and for the whole portfolio."""
    return performance.monthly_kpis(read_facts(spark, data_dir))


def campaign_budget_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute budget utilisation and overspend frequency per campaign and month."""
    return performance.budget_utilisation(read_facts(spark, data_dir))


def global_roas_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio's daily ROAS percentiles across all channels."""
    return performance.daily_roas_percentiles(read_rows(spark, data_dir))


def approx_roas_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time percentiles of campaign-day ROAS by channel and campaign type."""
    return sketches.roas_benchmarks(read_facts(spark, data_dir))


def approx_active_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count campaigns with spend per channel and day, with approximate rolling 7- and 28-day distinct counts."""
    return sketches.active_campaigns(read_facts(spark, data_dir))


def campaign_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's name and type history. Forecasts use only the first name and type."""
    return campaigns.build_name_history(read_facts(spark, data_dir))


def campaign_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's date gaps, staleness, days without budget and revenue without spend."""
    return campaigns.summarise_coverage(read_facts(spark, data_dir))


def campaign_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group relaunched and renamed campaigns into families linked by shared names."""
    return campaigns.find_campaign_families(read_facts(spark, data_dir))
