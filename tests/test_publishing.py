"""End-to-end tests for training and publishing through the library API and the CLI."""

import csv
import json
import tracemalloc

import pyarrow as pa
import pytest

from adhorizon import cli
from adhorizon.errors import NoDataError
from adhorizon.plans import forecasts, publishing, training
from adhorizon.schema import (
    FORECAST_VALUES,
    HORIZON,
    REVENUE_RANGE,
    ROAS_RANGE,
    SERIES_KEY,
)
from adhorizon.sources import outputs, task_files
from tests.support.builders import csv_text, day, make_export_row, write_exports
from tests.support.compare import (
    assert_rows_match,
    group_by_key,
    index_by_key,
    select_fields,
    records,
)
from tests.support.plain_models import assert_blend

PREDICTION_HEADER = [
    "campaign_id",
    "campaign_name",
    "channel",
    "campaign_type",
    HORIZON,
    *FORECAST_VALUES,
]


@pytest.fixture(scope="module")
def outlook(spark, data_dir):
    """Return the 30-day forecast for each series, including its names and summary."""
    forecasts_by_key = index_by_key(
        forecasts.forecast_with_history(spark, data_dir).filter(f"{HORIZON} = 30"),
        *SERIES_KEY,
    )
    return [
        forecasts_by_key[key] | row
        for key, row in index_by_key(
            forecasts.series_summaries(spark, data_dir), *SERIES_KEY
        ).items()
    ]


def filter_by_level(rows, level):
    return sorted(
        (row for row in rows if row["level"] == level),
        key=lambda row: row["series_key"],
    )


def read_csv_rows(output_dir) -> list[dict]:
    rows = []
    for path in output_dir.rglob("*.csv"):
        with path.open(newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_failed_or_empty_training_leaves_no_loadable_model(
    spark, tmp_path, monkeypatch
):
    model_dir = str(tmp_path / "model")
    with pytest.raises(NoDataError, match="valid date"):
        training.train_bundle(
            spark,
            write_exports(tmp_path / "undated", google=[make_export_row("Total")]),
            model_dir,
        )
    monkeypatch.setattr(training, "store_check_model", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        training.train_bundle(
            spark,
            write_exports(tmp_path / "sound", google=[make_export_row()]),
            model_dir,
        )
    with pytest.raises(NoDataError):
        publishing.Publisher(spark, model_dir, str(tmp_path / "output"))


@pytest.mark.parametrize("horizon", [0, 45, 30.0, "30"])
def test_unsupported_horizons_are_rejected(spark, tmp_path, horizon):
    with pytest.raises(ValueError, match="30, 60, 90"):
        publishing.Publisher(spark, str(tmp_path), str(tmp_path), horizon)


def test_predictions_round_trip_through_csv(spark, data_dir, outlook, tmp_path):
    rows = records(publishing.predictions(spark, data_dir, str(tmp_path)))
    (total_row,) = (row for row in rows if row["channel"] == "ALL")
    assert_blend(total_row, filter_by_level(outlook, "channel"))
    assert list(total_row.values())[:5] == [
        "ALL_CAMPAIGNS",
        "ALL_CAMPAIGNS",
        "ALL",
        "ALL_TYPES",
        30,
    ]
    series_rows = [
        row
        | {
            "campaign_id": (
                row["series_id"] if row["level"] == "campaign" else "ALL_CAMPAIGNS"
            )
        }
        for row in outlook
    ]
    assert_rows_match(
        rows,
        [total_row, *(select_fields(row, *PREDICTION_HEADER) for row in series_rows)],
    )
    csv_rows = read_csv_rows(tmp_path)
    assert list(csv_rows[0]) == PREDICTION_HEADER
    assert sorted(row["campaign_name"] for row in csv_rows) == sorted(
        row["campaign_name"] for row in rows
    )


def test_rerun_with_fewer_rows_leaves_no_stale_output(
    spark, data_dir, tmp_path, monkeypatch
):
    output_dir = tmp_path / "output"
    monkeypatch.setattr(outputs, "ROWS_PER_FILE", 6)
    publishing.predictions(spark, data_dir, str(output_dir))
    assert len(list(output_dir.rglob("*.csv"))) > 2
    assert (
        publishing.predictions(
            spark,
            write_exports(tmp_path, meta=[make_export_row()]),
            str(output_dir),
            60,
        ).count()
        == 4
    )
    assert [row[HORIZON] for row in read_csv_rows(output_dir)] == ["60"] * 4


def test_forecast_report_round_trips_through_json(spark, data_dir, outlook, tmp_path):
    report_df = publishing.forecast_report(spark, data_dir, str(tmp_path))
    sections = group_by_key(records(report_df.orderBy("position")), "section")
    campaigns = filter_by_level(outlook, "campaign")
    ranked_campaigns = sorted(
        campaigns,
        key=lambda row: (-row["revenue_p50"], row["series_id"], row["channel"]),
    )
    expected_by_section = {
        level: filter_by_level(outlook, level) for level in ("channel", "campaign_type")
    } | {"top_campaign": ranked_campaigns[:10]}
    for section, rows in expected_by_section.items():
        expected = [
            {
                "section": section,
                "position": position,
                "horizon_days": 30,
                "entry_key": row["series_key"],
            }
            | select_fields(row, *FORECAST_VALUES, "summary")
            for position, row in enumerate(rows, start=1)
        ]
        assert_rows_match(sections[section,], expected)
    (blended,), assumptions = sections["blended",], sections["assumption",]
    assert_blend(blended, expected_by_section["channel"])
    assert blended["entry_key"] == "ALL"
    assert f"{blended['revenue_p50']:,.0f}" in blended["summary"]
    expected_substrings = (
        "total over the 30 days",
        "attribution",
        "past volatility",
        "independently",
        "recommendations",
    )
    for row, substring in zip(assumptions, expected_substrings, strict=True):
        assert substring in row["summary"]
        assert row["entry_key"] is None
        assert row["revenue_p50"] is None
    document = json.loads((tmp_path / "forecast_report.json").read_text())
    assert document["generated_at"] >= document["trained_at"]
    assert (document["seed"], document["horizon_days"]) == (42, 30)
    assert document["channels"] == [
        row["channel"] for row in expected_by_section["channel"]
    ]


def test_summary_document_lines_are_in_order(spark, data_dir, outlook, tmp_path):
    rows = records(
        publishing.forecast_summary_document(spark, data_dir, str(tmp_path)).orderBy(
            "line_no"
        )
    )
    channels = filter_by_level(outlook, "channel")
    expected_sections = (
        ["title"] * 2
        + ["overview"]
        + ["blended"] * 2
        + ["channel"] * 4 * len(channels)
        + ["assumptions"] * 5
    )
    assert [(row["line_no"], row["section"]) for row in rows] == list(
        enumerate(expected_sections, start=1)
    )
    expected_channels = [channel["channel"] for channel in channels for _ in range(4)]
    assert [row["channel"] for row in rows] == [None] * 5 + expected_channels + [
        None
    ] * 5
    assert "30" in rows[0]["line"]
    assert ", ".join(channel["channel"] for channel in channels) in rows[1]["line"]
    for channel in channels:
        heading, summary, revenue_line, roas_line = (
            row["line"] for row in rows if row["channel"] == channel["channel"]
        )
        assert heading == f"### {channel['channel']}"
        assert summary == channel["summary"]
        assert all(f"{channel[name]:,.0f}" in revenue_line for name in REVENUE_RANGE)
        assert all(f"{channel[name]:.2f}" in roas_line for name in ROAS_RANGE)
    markdown_lines = [
        line
        for line in (tmp_path / "forecast_summary.md").read_text().splitlines()
        if line
    ]
    assert [
        line for line in markdown_lines if not line.startswith(("## ", "Generated at"))
    ] == [row["line"] for row in rows]
    assert len(markdown_lines) == len(rows) + 5


def test_run_folders_command_processes_multiple_advertisers(spark, tmp_path):
    for advertiser, text in {"tea": csv_text(), "rugs": csv_text(range(3))}.items():
        (tmp_path / "data" / advertiser).mkdir(parents=True)
        (tmp_path / "data" / advertiser / "bing.csv").write_text(text)
    assert (
        cli.main(
            [
                "run-folders",
                *(str(tmp_path / name) for name in ("data", "model", "output")),
            ]
        )
        == 0
    )
    assert [path.name for path in (tmp_path / "output").glob("adv*")] == [
        "advertiser_id=tea"
    ]
    assert len(read_csv_rows(tmp_path / "output")) == 4


def test_writer_peak_python_memory_is_bounded(tmp_path):
    batch = pa.record_batch(
        {"path": ["report.json"] * 3000, "line": ["x" * 4000] * 3000}
    )
    tracemalloc.start()
    try:
        list(task_files._write(tmp_path.as_uri(), iter([batch])))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (tmp_path / "report.json").stat().st_size == 3000 * 4001
    assert peak_bytes < batch.nbytes / 10
