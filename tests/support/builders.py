"""Builders for small test exports and uploads. All names and figures are synthetic."""

import datetime
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from adhorizon.sources.platforms import BING, GOOGLE, META, Platform
from adhorizon.sources.uploads import UPLOADS_SCHEMA, archive_path

MONDAY = datetime.date(2024, 1, 1)
HEADER = "day,campaign_id,campaign_name,campaign_type,spend,revenue,clicks,impressions,conversions,budget"

_ARROW_TYPES = {
    "bigint": "int64",
    "string": "string",
    "double": "float64",
    "timestamp_ntz": "timestamp[us]",
}


def day(offset: int, start: datetime.date = MONDAY) -> datetime.date:
    return start + datetime.timedelta(days=offset)


def morning(date: datetime.date) -> datetime.datetime:
    return datetime.datetime.combine(date, datetime.time(6))


def make_export_row(date: datetime.date | str | None = MONDAY, **overrides) -> dict:
    """Build an export row keyed by column role. ``received_at`` defaults to the next morning."""
    is_date = isinstance(date, datetime.date)
    return {
        "date": date.isoformat() if is_date else date,
        "campaign_id": 1,
        "campaign_name": "Spring sale",
        "campaign_type": "SEARCH",
        "spend": 10.0,
        "revenue": 50.0,
        "clicks": 5,
        "impressions": 100,
        "conversions": 2,
        "daily_budget": 20.0,
        "received_at": morning(day(1, date if is_date else MONDAY)),
    } | overrides


def _to_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    fields = (field.split() for field in schema.split(", "))
    return pa.Table.from_pylist(
        rows,
        pa.schema([(name, _ARROW_TYPES[spark_type]) for name, spark_type in fields]),
    )


def make_export_table(platform: Platform, export_rows: Iterable[dict]) -> pa.Table:
    """Convert rows keyed by role to the platform's schema and units. ``row_id`` defaults to a sequential ID."""
    rows = []
    for default_row_id, export_row in enumerate(export_rows, start=1000):
        row = {
            "row_id": export_row.get("row_id", default_row_id),
            "received_at": export_row["received_at"],
        }
        for role, column in platform.roles.items():
            value = export_row[role]
            if value is not None and role == "spend" and platform.spend_in_micros:
                value = round(value * 1_000_000)
            row.setdefault(
                column,
                (
                    str(value)
                    if value is not None and platform.columns[column] == "string"
                    else value
                ),
            )
        rows.append(row)
    return _to_arrow_table(rows, platform.schema)


def write_exports(data_dir: Path, google=None, bing=None, meta=None) -> str:
    """Write one Parquet file for each given platform and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for platform, export_rows in ((GOOGLE, google), (BING, bing), (META, meta)):
        if export_rows is not None:
            pq.write_table(
                make_export_table(platform, export_rows), platform.path(str(data_dir))
            )
    return str(data_dir)


def append_file(path: str, table: pa.Table) -> None:
    """Append a Parquet file to the table directory at ``path``."""
    Path(path).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, Path(path, f"delivery-{len(list(Path(path).iterdir())):03d}.parquet")
    )


def csv_text(
    day_offsets: Iterable[int] = range(6),
    header: str = HEADER,
    revenue: float = 50,
    extra: Sequence[str] = (),
) -> str:
    """Return a valid CSV export for one campaign, followed by any ``extra`` lines."""
    lines = [
        f"{day(offset)},7,Spring sale,SEARCH,{10 + offset},{revenue + offset},5,100,2,20"
        for offset in day_offsets
    ]
    return "\n".join([header, *lines, *extra]) + "\n"


def make_upload(
    file_id: int,
    text: str | None,
    file_name: str = "google.csv",
    advertiser_id: int = 1,
    uploaded_at=None,
) -> dict:
    uploaded_at = uploaded_at or morning(MONDAY) + datetime.timedelta(minutes=file_id)
    return {
        "file_id": file_id,
        "advertiser_id": advertiser_id,
        "file_name": file_name,
        "uploaded_at": uploaded_at,
        "csv_text": text,
    }


def make_uploads_table(uploads: list[dict]) -> pa.Table:
    return _to_arrow_table(uploads, UPLOADS_SCHEMA)


def write_uploads(data_dir: Path, uploads: list[dict]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_uploads_table(uploads), archive_path(str(data_dir)))
    return str(data_dir)


def make_series_df(
    spark: SparkSession, **series: tuple[Sequence[float], float]
) -> DataFrame:
    """Build daily campaign histories starting on a Monday from ``(revenues, daily_spend)`` pairs."""
    rows = [
        (
            "campaign",
            "Google Ads",
            series_id,
            [
                (day(t), float(revenue), float(spend))
                for t, revenue in enumerate(revenues)
            ],
        )
        for series_id, (revenues, spend) in series.items()
    ]
    history_type = "array<struct<date date, revenue double, spend double>>"
    return spark.createDataFrame(
        rows, f"level string, channel string, series_id string, history {history_type}"
    )
