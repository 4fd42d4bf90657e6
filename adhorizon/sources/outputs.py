"""Read and write output files: predictions as CSV, a JSON report and a Markdown summary.

All files have fixed names and are written by the executors. A run overwrites files but never deletes them.
With a ``scope``, such as the advertiser, output is partitioned into one folder per scope value.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adhorizon.functions.text import fill
from adhorizon.schema import FORECAST_VALUES
from adhorizon.sources import files, task_files

PREDICTIONS_FOLDER = "predictions"
PREDICTIONS_FILE = "predictions.csv"
REPORT_FILE = "forecast_report.json"
SUMMARY_FILE = "forecast_summary.md"
ROWS_PER_FILE = 1_000_000

# Use RFC 4180 quoting and disable trimming so that names round-trip unchanged.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Maps each report section to its key in the JSON document.
_REPORT_LISTS = {
    "channel": "channel_forecasts",
    "campaign_type": "campaign_type_forecasts",
    "top_campaign": "top_campaigns",
}
_ENTRY_FIELDS = ("entry_key", *FORECAST_VALUES, "summary")
_ENTRY_TYPE = f"struct<entry_key string, {', '.join(f'{name} double' for name in FORECAST_VALUES)}, summary string>"

_HEADINGS = {
    "overview": "## Overview",
    "blended": "## All channels together",
    "channel": "## By channel",
    "assumptions": "## Assumptions",
}
_GENERATED_AT_PREFIX = "Generated at "


def _path(scope: Sequence[str], name: str) -> Column:
    return fill("".join(f"{key}={{{key}}}/" for key in scope) + name).alias("path")


def _write(lines: DataFrame, output_dir: str, *order: str) -> None:
    task_files.write_files(lines, files.to_uri(lines.sparkSession, output_dir), *order)


def _read(scope_df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Add the ``text`` of each scope's file. ``scope_df`` holds the scope columns, or a single row if unscoped."""
    root = F.lit(files.to_uri(scope_df.sparkSession, output_dir)).alias("root")
    return task_files.with_file_text(
        scope_df.select("*", root, _path(scope_df.columns, name))
    )


def _write_csv(rows: DataFrame, paths: DataFrame, output_dir: str) -> None:
    """Write a CSV file for each of ``paths``, containing a header and the ``rows`` with that ``path``."""
    columns = rows.drop("path").columns
    headers = paths.select(
        "path", F.lit(False).alias("is_record"), F.lit(",".join(columns)).alias("line")
    )
    records = rows.select(
        "path", F.lit(True), F.to_csv(F.struct(columns), _CSV_OPTIONS)
    )
    _write(headers.union(records), output_dir, "is_record", "line")


def write_predictions(predictions: DataFrame, output_dir: str, n_series: int) -> None:
    """Overwrite the CSV files in ``output_dir/predictions``. ``n_series`` is the approximate row count.

    Rows are hash-partitioned across at least as many numbered files as already exist, so no stale rows remain.
    """
    spark = predictions.sparkSession
    folder = f"{output_dir}/{PREDICTIONS_FOLDER}"
    n_files = max(
        n_series // ROWS_PER_FILE + 1, files.get_max_file_number(spark, folder, ".csv")
    )

    def build_path(index: Column) -> Column:
        return F.format_string("%05d.csv", index + 1).alias("path")

    rows_with_path = predictions.select(
        "*", build_path(F.pmod(F.xxhash64("campaign_id"), F.lit(n_files)))
    )
    _write_csv(
        rows_with_path,
        spark.range(n_files, numPartitions=1).select(build_path(F.col("id"))),
        folder,
    )


def write_predictions_per(
    scope: Sequence[str], predictions: DataFrame, output_dir: str
) -> None:
    """Write one CSV file for each value of ``scope``. ``predictions`` is evaluated twice."""
    rows_with_path = predictions.select("*", _path(scope, PREDICTIONS_FILE)).drop(
        *scope
    )
    _write_csv(rows_with_path, rows_with_path.select("path").distinct(), output_dir)


def read_predictions(
    spark: SparkSession, output_dir: str, schema: StructType
) -> DataFrame:
    """Read the prediction CSV files in ``output_dir``."""
    reader = spark.read.schema(schema).options(
        header=True, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
    return reader.csv(f"{output_dir}/{PREDICTIONS_FOLDER}")


def write_reports(
    entries: DataFrame,
    output_dir: str,
    header: dict[str, Any],
    assumptions: Sequence[str],
    scope: Sequence[str] = (),
) -> None:
    """Write one JSON report per scope. Each has only a few dozen entries, regardless of input size."""

    def collect_section(name: str) -> Column:
        numbered_entry = F.struct("position", F.struct(*_ENTRY_FIELDS).alias("entry"))
        return F.sort_array(
            F.collect_list(F.when(F.col("section") == name, numbered_entry))
        )["entry"]

    fields = {
        **{name: F.lit(value) for name, value in header.items()},
        "channels": collect_section("channel")["entry_key"],
        "blended": collect_section("blended")[0],
        **{key: collect_section(name) for name, key in _REPORT_LISTS.items()},
        "assumptions": F.lit(list(assumptions)),
    }
    document = F.to_json(
        F.struct(*(value.alias(name) for name, value in fields.items())),
        {"pretty": "true"},
    )
    _write(
        entries.groupBy(_path(scope, REPORT_FILE)).agg(document.alias("line")),
        output_dir,
    )


def read_reports(scope_df: DataFrame, output_dir: str) -> DataFrame:
    """Read each scope's report as one row per entry, numbered within its section."""
    array_fields = "".join(
        f"{key} array<{_ENTRY_TYPE}>, " for key in _REPORT_LISTS.values()
    )
    schema = f"horizon_days int, channels array<string>, blended {_ENTRY_TYPE}, {array_fields}assumptions array<string>"
    empty_entry = F.from_json(F.lit("{}"), _ENTRY_TYPE)
    sections = {
        "blended": F.array("blended"),
        **{name: F.col(key) for name, key in _REPORT_LISTS.items()},
        "assumption": F.transform(
            "assumptions", lambda text: empty_entry.withField("summary", text)
        ),
    }
    entries_by_section = F.map_from_arrays(
        F.lit(list(sections)), F.array(*sections.values())
    )
    return (
        _read(scope_df, output_dir, REPORT_FILE)
        .select(
            *scope_df.columns,
            F.inline(F.array(F.from_json("text", schema, {"mode": "FAILFAST"}))),
        )
        .select("*", F.explode(entries_by_section).alias("section", "entries"))
        .select("*", F.posexplode("entries").alias("index", "entry"))
        .selectExpr(
            *scope_df.columns,
            "section",
            "index + 1 AS position",
            "horizon_days",
            "channels",
            "entry.*",
        )
    )


def write_summaries(
    lines: DataFrame, output_dir: str, generated_at: str, scope: Sequence[str] = ()
) -> None:
    """Write each scope's summary lines, a few per channel, as one Markdown document with section headings."""
    section = F.col("section")
    heading = F.coalesce(
        *(F.when(section == name, text) for name, text in _HEADINGS.items())
    )
    text = F.concat_ws(
        "\n\n",
        F.concat(F.lit("\n"), heading),
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"],
        F.when(section == "title", _GENERATED_AT_PREFIX + generated_at),
    )
    sections = lines.groupBy(_path(scope, SUMMARY_FILE), section)
    _write(
        sections.agg(F.min("line_no").alias("first"), text.alias("line")),
        output_dir,
        "first",
    )


def read_summaries(scope_df: DataFrame, output_dir: str) -> DataFrame:
    """Read each scope's summary lines with their section and channel, excluding headings and the timestamp."""
    line = F.col("line")
    window = Window.partitionBy("path").orderBy("index")
    heading_section = F.coalesce(
        *(F.when(line == text, name) for name, text in _HEADINGS.items())
    )
    last_channel = F.last(
        F.when(line.startswith("### "), F.substr(line, F.lit(5))), ignorenulls=True
    ).over(window)
    return (
        _read(scope_df, output_dir, SUMMARY_FILE)
        .select(
            "*",
            F.posexplode(F.split(F.btrim("text", F.lit("\n")), "\n\n")).alias(
                "index", "line"
            ),
        )
        .withColumn(
            "section",
            F.coalesce(
                F.last(heading_section, ignorenulls=True).over(window), F.lit("title")
            ),
        )
        .filter(heading_section.isNull() & ~line.startswith(_GENERATED_AT_PREFIX))
        .withColumn("channel", F.when(F.col("section") == "channel", last_channel))
        .select(
            *scope_df.columns,
            F.row_number().over(window).alias("line_no"),
            "section",
            "channel",
            "line",
        )
    )
