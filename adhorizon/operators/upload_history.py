"""Change detection and latest-fact selection across the uploads of a feed (one advertiser and platform)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adhorizon.operators.folders import FEED_KEY, UPLOAD_ORDER
from adhorizon.operators.skew import with_previous
from adhorizon.operators.uploads import header_of
from adhorizon.schema import FACT_COLUMNS, ROLES

RESTATEMENT_TOLERANCE = 0.001
# Uploads with the same timestamp are split into buckets of at most 2^20 file ids.
ID_BUCKET_BITS = 20


def _with_previous_upload(files: DataFrame, *columns: str) -> DataFrame:
    """Add the preceding upload's id and ``columns`` as ``previous``, dropping the first upload of each feed.

    One feed may hold a large share of all files, so the lag runs per timestamp, then per hour, then per feed.
    """
    timestamp_bucket = F.struct("uploaded_at", F.shiftright("file_id", ID_BUCKET_BITS))
    hour_bucket = F.struct(F.to_date("uploaded_at"), F.hour("uploaded_at"))
    lagged = with_previous(
        files,
        FEED_KEY,
        UPLOAD_ORDER,
        F.struct("file_id", *columns),
        [timestamp_bucket, hour_bucket],
    )
    return lagged.filter("previous IS NOT NULL").withColumn(
        "previous_file_id", F.col("previous.file_id")
    )


def detect_schema_changes(inspected: DataFrame) -> DataFrame:
    """Return the readable uploads whose headers or detected roles differ from the previous readable upload."""
    roles = F.lit(sorted(ROLES))
    schemas = inspected.filter("readable").select(
        *FEED_KEY,
        *UPLOAD_ORDER,
        "column_names",
        F.transform(roles, header_of).alias("role_headers"),
    )

    def role_changed(_: Column, index: Column) -> Column:
        return ~F.get("role_headers", index).eqNullSafe(
            F.get("previous.role_headers", index)
        )

    changes = {
        "added_columns": F.sort_array(
            F.array_except("column_names", "previous.column_names")
        ),
        "removed_columns": F.sort_array(
            F.array_except("previous.column_names", "column_names")
        ),
        "changed_roles": F.filter(roles, role_changed),
    }
    return (
        _with_previous_upload(schemas, "column_names", "role_headers")
        .withColumns(changes)
        .filter(F.size(F.concat(*changes)) > 0)
        .select("file_id", "previous_file_id", *FEED_KEY, *changes)
    )


def detect_restatements(facts: DataFrame) -> DataFrame:
    """Return the facts ``added``, ``removed`` or ``changed`` between consecutive uploads on overlapping dates.

    ``facts`` holds normalised uploads with their feed key and upload time, and is scanned twice.
    """
    date_ranges = facts.groupBy(*FEED_KEY, *UPLOAD_ORDER).agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    pair_key = ["file_id", "previous_file_id", "advertiser_id"]
    overlaps = _with_previous_upload(date_ranges, "first", "last").selectExpr(
        *pair_key,
        "greatest(first, previous.first) AS first",
        "least(last, previous.last) AS last",
        "stack(2, 'old', previous_file_id, 'new', file_id) AS (side, side_id)",
    )
    measure_aggs = {
        f"{side}_{measure}": F.max(F.when(F.col("side") == side, F.col(measure)))
        for measure in ("spend", "revenue")
        for side in ("old", "new")
    }
    max_abs_diff = F.expr(
        "greatest(abs(new_spend - old_spend), abs(new_revenue - old_revenue))"
    )
    change_type = (
        F.when(F.isnull("old_spend"), "added")
        .when(F.isnull("new_spend"), "removed")
        .when(max_abs_diff > RESTATEMENT_TOLERANCE, "changed")
    )
    return (
        facts.select(
            F.col("file_id").alias("side_id"), "date", "campaign_id", "spend", "revenue"
        )
        .join(overlaps.filter("first <= last"), "side_id")
        .filter("date BETWEEN first AND last")
        .groupBy(*pair_key, "date", "campaign_id")
        .agg(*(expr.alias(name) for name, expr in measure_aggs.items()))
        .select(
            *pair_key, "date", "campaign_id", change_type.alias("change"), *measure_aggs
        )
        .filter("change IS NOT NULL")
    )


def select_latest_facts(facts: DataFrame) -> DataFrame:
    """For each feed and day, return the facts of the latest upload whose date range covers that day.

    Facts missing from that upload are treated as deleted. ``n_uploads`` counts the uploads containing the
    fact. ``facts`` holds normalised uploads with their feed key and upload time, and is scanned twice. With
    partial aggregation, each task emits one row per day and campaign, however many uploads a feed has.
    """
    upload = F.struct(*UPLOAD_ORDER)
    day_key = [*FEED_KEY, "date"]
    date_ranges = facts.groupBy(*FEED_KEY, *UPLOAD_ORDER).agg(
        F.sequence(F.min("date"), F.max("date")).alias("days")
    )
    latest_uploads = (
        date_ranges.withColumn("date", F.explode("days"))
        .groupBy(*day_key)
        .agg(F.max(upload)["file_id"].alias("file_id"))
    )
    value_columns = [
        name for name in FACT_COLUMNS if name not in ("date", "campaign_id")
    ]
    latest_facts = facts.groupBy(*day_key, "campaign_id").agg(
        F.max(F.struct(*UPLOAD_ORDER, *value_columns)).alias("latest"),
        F.count("*").alias("n_uploads"),
    )
    current_facts = latest_facts.select("*", "latest.*").join(
        latest_uploads, [*day_key, "file_id"], "left_semi"
    )
    return current_facts.select(*FEED_KEY, "file_id", *FACT_COLUMNS, "n_uploads")
