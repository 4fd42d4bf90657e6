"""Clean raw rows and aggregate them into one fact per campaign and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adhorizon.functions.binding import built_once
from adhorizon.functions.values import (
    TAXONOMY,
    clean_label,
    clean_measure,
    normalise_campaign_type,
    is_day,
)
from adhorizon.schema import FACT_KEY, MEASURES, MICROS_PER_UNIT


@built_once
def _cleaning_expressions() -> dict[str, Column]:
    measures = {name: clean_measure(F.col(name)) for name in MEASURES}
    measures["spend"] /= F.when(F.col("is_micros"), MICROS_PER_UNIT).otherwise(1)
    return {
        "date": F.col("raw_date").try_cast("date"),
        "campaign_id": clean_label(F.col("campaign_id")),
        "campaign_name": clean_label(F.col("campaign_name")),
        "campaign_type": F.coalesce(
            "assumed_type", normalise_campaign_type(F.col("raw_type"))
        ),
        "n_rows": F.lit(1).cast("bigint"),
        **measures,
    }


def clean_rows(raw_df: DataFrame) -> DataFrame:
    """Drop rows without a valid date and normalise the rest. Supports batch and streaming DataFrames.

    Expects ``raw_date``, ``campaign_id``, ``campaign_name``, ``raw_type``, the measure columns,
    ``is_micros`` (whether spend is in micros) and ``assumed_type`` (overrides ``raw_type`` if not null).
    Other columns pass through. ``n_rows`` starts at 1 and tracks the source row count in later merges.
    """
    return raw_df.filter(is_day(F.col("raw_date"))).withColumns(_cleaning_expressions())


_TAXONOMY_SQL = f"array{TAXONOMY!r}"

# Aggregate expression for each column. All are associative, so facts can be merged incrementally.
# Campaign type is aggregated by its taxonomy index: a string buffer would prevent hash aggregation.
MERGE_RULES = {
    **{name: f"sum({name})" for name in MEASURES},
    "campaign_name": "min_by(campaign_name, row_id)",
    "campaign_type": f"{_TAXONOMY_SQL}[min_by(array_position({_TAXONOMY_SQL}, campaign_type), row_id) - 1]",
    "n_rows": "sum(n_rows)",
    "row_id": "min(row_id)",
    "received_at": "max(received_at)",
}


def merge_rows(
    rows: DataFrame, scope: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate cleaned rows or facts into one fact per ``scope``, date, channel and campaign.

    Measures are summed, including duplicates; name and type come from the smallest ``row_id``. Only
    columns present in ``rows`` are aggregated, along with any ``extra_aggs``. Partial aggregation before
    the shuffle limits skew: even a very large campaign shuffles only one row per day and task.

    Bulk export rows are grouped by ``numeric_id``, which is cheaper to hash and shuffle than the
    string ID. Drop that column to group by a modified ``campaign_id``.
    """
    input_columns = set(rows.columns)
    agg_exprs = [
        F.expr(f"{rule} AS {name}")
        for name, rule in MERGE_RULES.items()
        if name in input_columns
    ]
    if "numeric_id" not in input_columns:
        return rows.groupBy(*scope, *FACT_KEY).agg(*agg_exprs, *extra_aggs)
    campaign_id = clean_label(F.col("numeric_id").cast("string")).alias("campaign_id")
    return (
        rows.groupBy(*scope, "date", "channel", "numeric_id")
        .agg(campaign_id, *agg_exprs, *extra_aggs)
        .drop("numeric_id")
    )


def fingerprint(rows: DataFrame) -> str:
    """Compute a content checksum in a single pass, independent of row order and partitioning."""
    checksum = F.sum(F.xxhash64(*rows.columns).cast("decimal(20, 0)"))
    return rows.agg(F.concat_ws(":", F.count("*"), checksum)).first()[0]
