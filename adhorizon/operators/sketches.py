"""Approximate aggregations using mergeable sketches, for groups too large for exact percentiles or distinct counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adhorizon.schema import ALL, PERCENTILES, ROAS_RANGE

# Relative error is about 0.1% for percentile ranks and about 0.8% for distinct counts (2^14 HLL registers).
PERCENTILE_ACCURACY = 1000
SKETCH_BITS = 14


def _distinct_sketch(value: Column) -> Column:
    """Build an HLL sketch of the non-null values. Hash them first to support any type, NaN and empty strings."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS)


def roas_benchmarks(facts: DataFrame) -> DataFrame:
    """Estimate campaign-day ROAS percentiles per channel and campaign type, for each month and for all time."""
    percentiles = F.percentile_approx(
        "roas", [percentile / 100 for percentile in PERCENTILES], PERCENTILE_ACCURACY
    )
    return (
        facts.filter(F.col("spend") > 0)
        .withColumn("roas", F.col("revenue") / F.col("spend"))
        .withColumn(
            "period",
            F.explode(
                F.array(F.substring(F.col("date").cast("string"), 1, 7), F.lit(ALL))
            ),
        )
        .groupBy("channel", "campaign_type", "period")
        .agg(
            F.count("*").alias("n_facts"),
            *(percentiles[index].alias(name) for index, name in enumerate(ROAS_RANGE)),
        )
    )


def active_campaigns(
    facts: DataFrame, window_lengths: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Count campaigns with spend per channel and date, both on that day (exact) and in trailing windows (approximate).

    One sketch is built per day. Only the sketches are replicated across the trailing windows that include them.
    """
    has_spend = F.col("spend") > 0
    daily_sketches = facts.groupBy("channel", "date").agg(
        F.count_if(has_spend).alias("active"),
        _distinct_sketch(F.when(has_spend, F.col("campaign_id"))).alias("sketch"),
    )
    age = F.col("age")
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_lengths) - 1)))
        )
        .groupBy("channel", F.date_add("date", age).alias("date"))
        .agg(
            F.max(F.when(age == 0, F.col("active"))).alias("active_1d"),
            *(
                F.hll_sketch_estimate(
                    F.hll_union_agg(F.when(age < length, F.col("sketch")))
                ).alias(f"active_{length}d")
                for length in window_lengths
            ),
        )
        .filter(F.col("active_1d").isNotNull())
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Profile a DataFrame in a single pass, returning row, null and approximate distinct counts for each column."""
    n_rows = F.count("*")
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            n_rows.alias("n_rows"),
            (n_rows - F.count(df[position])).alias("n_nulls"),
            F.hll_sketch_estimate(_distinct_sketch(df[position])).alias("n_distinct"),
        )
        for position, name in enumerate(df.columns)
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(
        F.inline_outer("profiles")
    )
