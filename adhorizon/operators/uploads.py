"""Convert uploads with unknown schemas to unified facts: scan, profile, detect roles and normalise.

Each upload is a single self-contained row, so every step is an array expression evaluated in the JVM,
and profiling shuffles no cell data regardless of archive size. Exports too large for one row are
handled by ``operators.large_exports``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adhorizon.functions.arithmetic import array_sum, sorted_median
from adhorizon.functions.binding import built_once, evaluate_once, let
from adhorizon.functions.csv_text import (
    parse_cell,
    fields_of,
    is_index_header,
    split_lines,
)
from adhorizon.functions.file_names import infer_channel, infer_fallback_type
from adhorizon.functions.roles import (
    DATE_SAMPLE_SIZE,
    MICROS_MEDIAN,
    MIN_DISTINCT_DATES,
    ROLE_RULES,
    Rules,
    missing_roles,
    detect_roles,
)
from adhorizon.functions.values import (
    DECIMAL_PATTERN,
    count_distinct_numbers,
    is_day,
    is_positive,
    parse_decimal,
)
from adhorizon.operators.facts import clean_rows, merge_rows
from adhorizon.schema import FACT_COLUMNS, MEASURES, MICROS_PER_UNIT, ROLES

_FILE_METADATA_COLUMNS = (
    "advertiser_id",
    "file_id",
    "source",
    "file_name",
    "uploaded_at",
    "content_md5",
    "column_names",
)
_INSPECTION_COLUMNS = ("roles", "missing_roles", "loadable", "is_micros")


class Inspection(NamedTuple):
    """Inspection results: one metadata row per file in ``files``, and its cells in any number of ``parts`` rows."""

    files: DataFrame
    parts: DataFrame

    @classmethod
    def of(cls, files: DataFrame, parts: DataFrame) -> "Inspection":
        """Select the columns used downstream, so that inspections from different code paths can be unioned."""
        metadata_columns = [
            name for name in _FILE_METADATA_COLUMNS if name in files.columns
        ]
        return cls(
            files.select(
                *metadata_columns,
                *_INSPECTION_COLUMNS,
                "readable",
                "fault",
                "n_records",
                "profile"
            ),
            parts.select(
                *metadata_columns, *_INSPECTION_COLUMNS, "first_record", "cells"
            ),
        )


@built_once
def _parse_fields() -> Column:
    return F.transform("lines", fields_of)


@built_once
def _unreadable_reason() -> Column:
    """Return the reason a file is unreadable, or null if it is readable."""
    n_columns = F.size(F.get("rows", 0))
    return (
        F.when(F.isnull("rows"), "its content is lost or locked")
        .when(F.size("rows") == 0, "it is empty")
        .when(
            F.exists("rows", F.isnull),
            "a quote is unclosed or does not enclose a whole field",
        )
        .when(
            F.exists("rows", lambda fields: F.size(fields) > n_columns),
            "a record has more fields than the header",
        )
    )


@built_once
def _data_column_positions() -> Column:
    """Return the positions of the non-index columns, or null for an unreadable file."""
    header = F.get("rows", 0)
    positions = F.sequence(F.lit(0), F.size(header) - 1)
    return F.when(
        F.isnull("fault"),
        F.filter(positions, lambda position: ~is_index_header(F.get(header, position))),
    )


@built_once
def _content_columns() -> dict[str, Column]:
    header = F.get("rows", 0)
    records = F.slice("rows", 2, F.size("rows"))
    is_readable = F.isnotnull("kept")

    def parse_column(position: Column) -> Column:
        return F.transform(records, lambda record: parse_cell(F.get(record, position)))

    return {
        "readable": is_readable,
        "column_names": F.transform("kept", lambda position: F.get(header, position)),
        "n_records": F.when(is_readable, F.size("rows") - 1).cast("bigint"),
        "cells": F.transform("kept", parse_column),
    }


def scan_lines(files: DataFrame) -> DataFrame:
    """Like ``scan``, for files already split into ``lines``."""
    parsed = evaluate_once(files, rows=_parse_fields()).drop("lines")
    validated = evaluate_once(parsed, fault=_unreadable_reason()).withColumn(
        "kept", _data_column_positions()
    )
    return evaluate_once(validated, **_content_columns()).drop("rows", "kept")


def scan(uploads: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with ``readable``, ``column_names``, ``n_records`` and column-major ``cells``.

    Index columns are dropped and short records are padded. A file is unreadable if its content or header is
    missing, its quoting is malformed or a record is longer than its header. It then gets a ``fault`` and
    null content columns.
    """
    return scan_lines(
        uploads.withColumn("lines", split_lines(F.col("csv_text"))).drop("csv_text")
    )


def count_null_cells() -> Column:
    """Count the null cells in a scanned file."""
    return F.array_size(F.filter(F.flatten("cells"), F.isnull)).cast("bigint")


def _profile_column(cells: Column, position: Column) -> Column:
    values = F.array_compact(cells)

    def build_profile(distinct_strings: Column, numeric: Column) -> Column:
        n_distinct = F.when(
            numeric, count_distinct_numbers(distinct_strings)
        ).otherwise(F.size(distinct_strings))
        is_date_sample = F.forall(F.slice(values, 1, DATE_SAMPLE_SIZE), is_day)
        return F.struct(
            position.alias("position"),
            F.get("column_names", position).alias("column_name"),
            F.when(numeric, "numeric").otherwise("text").alias("kind"),
            F.size(values).cast("bigint").alias("n_values"),
            n_distinct.cast("bigint").alias("n_distinct"),
            (
                ~numeric
                & (F.size(distinct_strings) >= MIN_DISTINCT_DATES)
                & is_date_sample
            ).alias("is_date"),
        )

    def infer_type_and_profile(distinct_strings: Column) -> Column:
        is_numeric = (F.col("n_records") > 0) & F.forall(
            distinct_strings, lambda text: text.rlike(DECIMAL_PATTERN)
        )
        return let(is_numeric, lambda numeric: build_profile(distinct_strings, numeric))

    return let(F.array_compact(F.array_distinct(cells)), infer_type_and_profile)


@built_once
def _profile_columns() -> Column:
    return F.transform("cells", _profile_column)


def with_profile(scanned: DataFrame) -> DataFrame:
    """Add ``profile`` with each column's inferred type, non-null count, distinct count and ``is_date`` flag."""
    return evaluate_once(scanned, profile=_profile_columns())


def with_roles(profiled: DataFrame, rules: Rules = ROLE_RULES) -> DataFrame:
    """Add each file's ``roles``, its ``missing_roles`` and whether it is ``loadable``."""
    detected = evaluate_once(profiled, roles=detect_roles("profile", rules))
    return detected.withColumn(
        "missing_roles", missing_roles(F.col("roles"))
    ).withColumn("loadable", F.size("missing_roles") == 0)


def inspect(uploads: DataFrame, rules: Rules = ROLE_RULES) -> DataFrame:
    """Scan and profile uploads and detect their column roles. Each row holds all of a file's records."""
    return with_roles(with_profile(scan(uploads)), rules).withColumn(
        "first_record", F.lit(0).cast("bigint")
    )


def header_of(role: Column | str) -> Column:
    """Return the header of the column mapped to ``role`` in an inspected file, or null if there is none."""
    return F.get("column_names", F.col("roles")[role])


def _cells_for_role(role: str) -> Column:
    return F.coalesce(F.get("cells", F.col("roles")[role]), F.array())


@built_once
def positive_spend() -> Column:
    """Return the positive values of the spend column in ascending order."""
    return F.sort_array(
        F.filter(F.transform(_cells_for_role("spend"), parse_decimal), is_positive)
    )


def with_spend_unit(inspected: DataFrame) -> DataFrame:
    """Add ``n_positive``, ``median_positive``, ``is_micros`` and ``total_spend``, computed over all records."""
    median = sorted_median(F.col("positive"))
    is_micros = F.coalesce(median > MICROS_MEDIAN, F.lit(False))
    return evaluate_once(inspected, positive=positive_spend()).withColumns(
        {
            "n_positive": F.size("positive").cast("bigint"),
            "median_positive": median,
            "is_micros": is_micros,
            "total_spend": array_sum("positive")
            / F.when(is_micros, MICROS_PER_UNIT).otherwise(1),
        }
    )


@built_once
def _records_and_defaults() -> list[Column]:
    """Return expressions for each file's records (one field per role) and the fallbacks for missing columns."""
    roles = F.col("roles")
    file_name = F.col("file_name")
    cells = {role: _cells_for_role(role) for role in ROLES}
    cells["conversions"] = F.when(
        roles["conversions"].isNull(), cells["revenue"]
    ).otherwise(cells["conversions"])
    return [
        infer_channel(file_name).alias("channel"),
        F.when(roles["campaign_type"].isNull(), infer_fallback_type(file_name)).alias(
            "assumed_type"
        ),
        roles["campaign_id"].isNotNull().alias("has_ids"),
        F.arrays_zip(*(column.alias(role) for role, column in cells.items())).alias(
            "records"
        ),
    ]


@built_once
def _raw_row_columns() -> dict[str, Column]:
    record = F.col("record")
    return {
        "raw_date": record["date"],
        "campaign_id": F.when(F.col("has_ids"), record["campaign_id"]).otherwise(
            F.col("row_id").cast("string")
        ),
        "campaign_name": record["campaign_name"],
        "raw_type": record["campaign_type"],
        **{measure: parse_decimal(record[measure]) for measure in MEASURES},
    }


def extract_cleaned_records(
    inspected: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the cleaned rows of each loadable file, numbered by ``row_id``, with the file's ``extra_columns``.

    Without an id column, each record is its own campaign. Without a conversions column, revenue is used.
    The spend unit is detected per input row unless an ``is_micros`` column is present.
    """
    loadable = inspected.filter("loadable")
    if "is_micros" not in loadable.columns:
        loadable = with_spend_unit(loadable)
    files = loadable.select(
        *extra_columns, "file_id", "is_micros", "first_record", *_records_and_defaults()
    )
    records = files.select("*", F.posexplode_outer("records").alias("index", "record"))
    return clean_rows(
        records.withColumn("row_id", F.expr("first_record + index")).withColumns(
            _raw_row_columns()
        )
    )


def normalise_uploads(
    inspected: DataFrame,
    extra_columns: Sequence[str] = (),
    spend_in_micros: bool | None = None,
) -> DataFrame:
    """Return each loadable file's facts with its ``extra_columns``. ``n_records`` counts the records merged per fact.

    The spend unit is detected per file unless specified. If the uploads are partitioned by ``file_id``
    or by ``extra_columns``, the merge needs no shuffle; otherwise it shuffles pre-aggregated facts.
    """
    if spend_in_micros is not None:
        inspected = inspected.withColumn("is_micros", F.lit(spend_in_micros))
    facts = merge_rows(
        extract_cleaned_records(inspected, extra_columns), [*extra_columns, "file_id"]
    )
    return facts.select(
        *extra_columns, "file_id", *FACT_COLUMNS, F.col("n_rows").alias("n_records")
    )


def aggregate_file_totals(
    facts: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the fact count, total spend, total revenue and last date of each normalised file."""
    return facts.groupBy(*extra_columns, "file_id").agg(
        F.count("*").alias("n_facts"),
        F.sum("spend").alias("spend"),
        F.sum("revenue").alias("revenue"),
        F.max("date").alias("last_date"),
    )
