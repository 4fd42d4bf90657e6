"""Test the cleaning rules and data quality reports on handcrafted rows."""

import math

import pytest

from adhorizon.plans import forecasts, quality
from adhorizon.plans.inputs import read_facts, read_rows
from adhorizon.sources.platforms import BING
from adhorizon.sources.store import Store
from tests.support.builders import (
    day,
    make_export_table,
    make_export_row,
    write_exports,
)
from tests.support.compare import index_by_key, records
from tests.support.made_up import BAD_DATES


def get_cleaned_values(spark, tmp_path, column: str, **exports) -> list:
    return [
        row[column]
        for row in read_rows(spark, write_exports(tmp_path, **exports))
        .orderBy("row_id")
        .collect()
    ]


def test_keeps_only_valid_dates_in_expected_format(spark, tmp_path):
    export_rows = [
        make_export_row(text) for text in (*BAD_DATES, "2024-1-2", "2024-02-29")
    ]
    assert get_cleaned_values(spark, tmp_path, "date", google=export_rows) == [
        day(1),
        day(59),
    ]


def test_amount_strings_are_parsed_strictly(spark, tmp_path):
    expected_amounts = {"1.240E+03": 1240, " 7.5 ": 7.5, "+.5": 0.5, "5.": 5}
    expected_amounts |= dict.fromkeys(
        ["-3", "$12.40", "12,40", "NaN", "inf", "1e999", "1d", "\t4", "", None], 0
    )
    assert get_cleaned_values(
        spark,
        tmp_path,
        "spend",
        bing=[make_export_row(spend=text) for text in expected_amounts],
    ) == list(expected_amounts.values())


def test_campaign_type_matching_ignores_case_but_not_whitespace(spark, tmp_path):
    expected_types = {"search": "Search", "Performance_Max": "Performance Max"}
    expected_types |= dict.fromkeys(
        ["SEARCH ", "PerformanceMax", "Performance Max", None], "Other"
    )
    export_rows = [
        make_export_row(campaign_type=raw_type) for raw_type in expected_types
    ]
    assert get_cleaned_values(
        spark, tmp_path, "campaign_type", google=export_rows
    ) == list(expected_types.values())


def test_fact_sums_measures_and_uses_name_from_smallest_row_id(spark, tmp_path):
    export_rows = [
        make_export_row(
            row_id=9, campaign_id=None, campaign_name="Later", revenue=math.nan
        ),
        make_export_row(row_id=3, campaign_id=None, campaign_name="a|b", revenue=8.0),
    ]
    (fact,) = read_facts(spark, write_exports(tmp_path, meta=export_rows)).collect()
    assert (fact.campaign_id, fact.campaign_name, fact.campaign_type) == (
        "Unknown",
        "a-b",
        "Social",
    )
    assert (
        fact.spend,
        fact.revenue,
        fact.conversions,
        fact.daily_budget,
        fact.n_rows,
    ) == (20, 8, 8, 40, 2)


def test_dropped_rows_are_quarantined_with_their_original_columns(spark, tmp_path):
    export_rows = [
        make_export_row("Total", spend="--", campaign_id=None),
        make_export_row(revenue="-1"),
        make_export_row(),
    ]
    rows = index_by_key(
        quality.dirty_rows(
            spark, write_exports(tmp_path, bing=export_rows), str(tmp_path / "store")
        ),
        "dropped",
    )
    assert rows[False]["problems"] == ["negative_revenue"]
    (quarantined_row,) = records(
        Store(spark, str(tmp_path / "store")).read(quality.QUARANTINE)
    )
    assert (
        quarantined_row["problems"]
        == rows[True]["problems"]
        == ["bad_date", "invalid_spend", "missing_id"]
    )
    assert (
        quarantined_row[BING.table]
        == make_export_table(BING, export_rows).to_pylist()[0]
    )
