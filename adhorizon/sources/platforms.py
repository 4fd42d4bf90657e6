"""Schemas, readers and validation for the ad platforms' fixed-schema bulk exports."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adhorizon.errors import InvalidExportError, NoDataError
from adhorizon.functions.values import parse_decimal
from adhorizon.runtime import run_concurrently
from adhorizon.schema import BING_ADS, GOOGLE_ADS, MEASURES, META_ADS, REQUIRED_ROLES
from adhorizon.sources import files

# Metadata columns that a feed adds to every row: its position in the feed and its arrival time.
FEED_COLUMNS = ("row_id", "received_at")


@dataclass(frozen=True, eq=False)
class Platform:
    """A platform's export location, declared schema and role-to-column mapping."""

    channel: str
    table: str
    columns: dict[str, str]
    roles: dict[str, str]
    spend_in_micros: bool = False
    assumed_type: str = ""

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def own_measures(self) -> list[str]:
        """The measures deduplicated by source column, keeping the first measure mapped to each."""
        columns = [self.roles[measure] for measure in MEASURES]
        return [
            measure
            for index, measure in enumerate(MEASURES)
            if columns[index] not in columns[:index]
        ]

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.table}.parquet"


GOOGLE = Platform(
    channel=GOOGLE_ADS,
    table="google_stats",
    columns={
        "row_id": "bigint",
        "segments_date": "string",
        "campaign_id": "bigint",
        "campaign_name": "string",
        "campaign_advertising_channel_type": "string",
        "metrics_cost_micros": "bigint",
        "metrics_conversions_value": "double",
        "metrics_clicks": "bigint",
        "metrics_impressions": "bigint",
        "metrics_conversions": "double",
        "metrics_video_views": "bigint",
        "campaign_budget_amount": "double",
        "received_at": "timestamp_ntz",
    },
    roles={
        "date": "segments_date",
        "campaign_id": "campaign_id",
        "campaign_name": "campaign_name",
        "campaign_type": "campaign_advertising_channel_type",
        "spend": "metrics_cost_micros",
        "revenue": "metrics_conversions_value",
        "clicks": "metrics_clicks",
        "impressions": "metrics_impressions",
        "conversions": "metrics_conversions",
        "daily_budget": "campaign_budget_amount",
    },
    spend_in_micros=True,
)

BING = Platform(
    channel=BING_ADS,
    table="bing_stats",
    columns={
        "row_id": "bigint",
        "time_period": "string",
        "campaign_id": "bigint",
        "campaign_name": "string",
        "campaign_type": "string",
        "spend": "string",
        "revenue": "string",
        "total_clicks": "bigint",
        "impressions": "bigint",
        "conversions": "bigint",
        "daily_budget": "string",
        "received_at": "timestamp_ntz",
    },
    roles={
        "date": "time_period",
        "campaign_id": "campaign_id",
        "campaign_name": "campaign_name",
        "campaign_type": "campaign_type",
        "spend": "spend",
        "revenue": "revenue",
        "clicks": "total_clicks",
        "impressions": "impressions",
        "conversions": "conversions",
        "daily_budget": "daily_budget",
    },
)

META = Platform(
    channel=META_ADS,
    table="meta_stats",
    columns={
        "row_id": "bigint",
        "date_start": "string",
        "campaign_id": "bigint",
        "campaign_name": "string",
        "spend": "double",
        "conversion": "double",
        "link_clicks": "bigint",
        "impressions": "bigint",
        "reach": "bigint",
        "daily_budget": "double",
        "received_at": "timestamp_ntz",
    },
    roles={
        "date": "date_start",
        "campaign_id": "campaign_id",
        "campaign_name": "campaign_name",
        "spend": "spend",
        "revenue": "conversion",
        "clicks": "link_clicks",
        "impressions": "impressions",
        "conversions": "conversion",
        "daily_budget": "daily_budget",
    },
    assumed_type="Social",
)

PLATFORMS = (GOOGLE, BING, META)

Exports = dict[Platform, DataFrame]


def has_exports(spark: SparkSession, data_dir: str) -> bool:
    """Return whether any platform has an export in ``data_dir``."""
    return any(files.exists(spark, platform.path(data_dir)) for platform in PLATFORMS)


def find_platforms(spark: SparkSession, data_dir: str) -> list[Platform]:
    """Return the platforms that have an export in ``data_dir``, raising ``NoDataError`` if there are none."""
    available_platforms = [
        platform
        for platform in PLATFORMS
        if files.exists(spark, platform.path(data_dir))
    ]
    if not available_platforms:
        expected_paths = ", ".join(platform.path(data_dir) for platform in PLATFORMS)
        raise NoDataError(
            f"No platform export found; expected at least one of {expected_paths}."
        )
    return available_platforms


def read_exports(spark: SparkSession, data_dir: str) -> Exports:
    """Read each export in ``data_dir`` with its declared schema."""
    return {
        platform: spark.read.schema(platform.schema).parquet(platform.path(data_dir))
        for platform in find_platforms(spark, data_dir)
    }


def check_exports(spark: SparkSession, data_dir: str) -> None:
    """Validate the exports in ``data_dir``, raising a single error that lists all missing required columns."""

    def find_missing_columns(platform: Platform) -> list[str]:
        path = platform.path(data_dir)
        if not files.count_names(spark, path, files.DATA_FILES):
            return []
        present = {name.lower() for name in spark.read.parquet(path).columns}
        required = {
            platform.roles[role]: role for role in REQUIRED_ROLES
        } | dict.fromkeys(FEED_COLUMNS, "feed")
        return [
            f"{platform.table}.{name} ({role})"
            for name, role in required.items()
            if name not in present
        ]

    checks = [
        partial(find_missing_columns, platform)
        for platform in find_platforms(spark, data_dir)
    ]
    missing = [
        column for columns in run_concurrently(spark, *checks) for column in columns
    ]
    if missing:
        raise InvalidExportError(
            f"Required columns are missing in {data_dir}: {', '.join(missing)}."
        )


def to_raw_rows(platform: Platform, export: DataFrame, *extra_exprs: str) -> DataFrame:
    """Map an export to the common raw schema, naming columns by role without cleaning their values.

    Measures are signed doubles: null if missing and NaN if unparseable.
    """
    roles = platform.roles
    string_columns = [
        roles[role] for role in MEASURES if platform.columns[roles[role]] == "string"
    ]
    if string_columns:
        export = export.withColumns(
            {name: parse_decimal(F.col(name)) for name in string_columns}
        )
    return export.selectExpr(
        f"'{platform.channel}' AS channel",
        *FEED_COLUMNS,
        f"{roles['date']} AS raw_date",
        f"{roles['campaign_id']} AS numeric_id",
        f"string({roles['campaign_id']}) AS campaign_id",
        f"{roles['campaign_name']} AS campaign_name",
        f"string({roles.get('campaign_type', 'NULL')}) AS raw_type",
        *(f"double({roles[role]}) AS {role}" for role in MEASURES),
        f"nullif('{platform.assumed_type}', '') AS assumed_type",
        f"{platform.spend_in_micros} AS is_micros",
        *extra_exprs,
    )


def union_raw_rows(exports: Exports) -> DataFrame:
    """Union the raw rows of all platforms into one batch or streaming DataFrame."""
    return reduce(
        DataFrame.union,
        (to_raw_rows(platform, export) for platform, export in exports.items()),
    )
