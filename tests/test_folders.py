"""Tests for advertiser folders: validation, loading, incremental ingestion and the end-to-end pipeline."""

import csv
import hashlib
import json
import os
from pathlib import Path

import pytest

from adhorizon.errors import NoDataError
from adhorizon.plans import folders, incremental
from adhorizon.plans import uploads as reports
from adhorizon.schema import CHANNELS, FACT_COLUMNS, FORECAST_VALUES, SERIES_KEY
from adhorizon.sources import task_files, uploads
from adhorizon.sources.store import Store
from adhorizon.sources.uploads import list_uploads, with_text
from tests.support.builders import (
    HEADER,
    csv_text,
    day,
    make_upload,
    make_uploads_table,
)
from tests.support.compare import (
    assert_rows_match,
    group_by_key,
    index_by_key,
    select_fields,
    records,
)
from tests.support.plain_models import (
    build_all_series,
    assert_blend,
    assert_forecast,
    get_series_keys,
)
from tests.support.plain_uploads import Upload, archive_in


@pytest.fixture
def archive(data_dir):
    return archive_in(data_dir)


def expected_validation(archive):
    facts_by_advertiser = group_by_key(archive.folder_facts, "advertiser_id")
    advertisers_with_sources = {advertiser for advertiser, _ in archive.chosen}
    for advertiser in {file.advertiser for file in archive.files}:
        facts = facts_by_advertiser.get((advertiser,), [])
        channels = {fact["channel"] for fact in facts}
        load_status = (
            "loaded" if advertiser in advertisers_with_sources else "no_sources"
        )
        yield {
            "advertiser_id": advertiser,
            "status": "rejected" if advertiser in archive.rejected else load_status,
            "missing_channels": sorted(set(CHANNELS) - channels),
            "row_count": len(facts),
            "campaign_count": len({fact["campaign_name"] for fact in facts}),
            "channel_count": len(channels),
            "date_min": min((fact["date"] for fact in facts), default=None),
            "date_max": max((fact["date"] for fact in facts), default=None),
            "zero_budget_campaigns": len(
                {fact["campaign_name"] for fact in facts if not fact["daily_budget"]}
            ),
            "revenue_without_spend_rows": sum(
                fact["revenue"] > 0 and not fact["spend"] for fact in facts
            ),
        }


def test_preflight_reports_all_issues_grouped_by_folder(
    spark, data_dir, archive, tmp_path
):
    assert_rows_match(
        folders.schema_preflight(spark, data_dir, str(tmp_path)), archive.issues
    )
    messages = index_by_key(
        Store(spark, str(tmp_path)).read(folders.NOTICES), "advertiser_id"
    )
    assert set(messages) == archive.rejected
    assert all(
        issue["detail"] in messages[issue["advertiser_id"]]["message"]
        for issue in archive.issues
    )


def test_ingest_loads_valid_folders_and_reports_invalid_folders_once(
    spark, data_dir, archive, tmp_path
):
    assert_rows_match(
        folders.ingest_export_folders(spark, data_dir, str(tmp_path)),
        archive.folder_facts,
    )
    store = Store(spark, str(tmp_path))
    validation = list(expected_validation(archive))
    assert_rows_match(store.read(folders.VALIDATION), validation)
    notices = group_by_key(records(store.read(folders.NOTICES)), "severity")
    failed_advertisers = [
        row["advertiser_id"] for row in validation if row["status"] != "loaded"
    ]
    assert sorted(
        notice["advertiser_id"] for notice in notices.get(("error",), [])
    ) == sorted(failed_advertisers)
    n_unrecognised_files = sum(
        file.is_csv and not file.source for file in archive.files
    )
    n_missing_channels = sum(
        len(row["missing_channels"]) for row in validation if row["status"] == "loaded"
    )
    assert (
        len(notices.get(("warning",), [])) == n_unrecognised_files + n_missing_channels
    )


def test_folder_validation_report(spark, data_dir, archive):
    assert_rows_match(
        folders.folder_validation_report(spark, data_dir), expected_validation(archive)
    )


def test_files_are_read_from_one_folder_per_advertiser(spark, tmp_path):
    root = tmp_path / "up loads"
    files = {
        "Tea & Co/Google Ads 100% a+b (1).csv": csv_text(),
        "Tea & Co/old google.csv": 'broken"',
        "Tea & Co/notes.txt": "made up for the test",
        "Tea & Co/archive/meta.csv": 'broken"',
        "shop=2/bing.csv": "\ufeff" + csv_text(range(7), HEADER.upper()),
        "meta.csv": csv_text(),
    }
    for age, (name, text) in enumerate(files.items()):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text)
        os.utime(root / name, (10**9 - age, 10**9 - age))
    upload_rows = with_text(list_uploads(spark, str(root))).collect()
    text_by_path = {
        f"{row.advertiser_id}/{row.file_name}": row.csv_text for row in upload_rows
    }
    assert text_by_path == {
        name: text for name, text in files.items() if name.count("/") == 1
    }
    counts_df = (
        folders.ingest_export_folders(spark, str(root))
        .groupBy("advertiser_id", "channel")
        .count()
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        ("Tea & Co", "Google Ads", 6),
        ("shop=2", "Bing Ads", 7),
    ]


def write_folders(root: Path, files: dict[str, str]) -> str:
    """Write the files under `root` with increasing modification times and return the root path."""
    for index, (name, text) in enumerate(files.items()):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
        os.utime(root / name, (10**9 + index, 10**9 + index))
    return str(root)


def test_validation_report_covers_empty_and_hidden_files_and_folders(spark, tmp_path):
    files = {
        "underscore/_google.csv": csv_text(),
        "_dot/.bing.csv": csv_text(),
        "emptied/google.csv": csv_text(),
        "emptied/google_new.csv": "",
        "half/google.csv": csv_text(),
        "half/meta.csv": "",
    }
    (tmp_path / "vacant").mkdir()
    report_df = folders.folder_validation_report(spark, write_folders(tmp_path, files))
    expected = {
        "underscore": "loaded",
        "_dot": "loaded",
        "emptied": "rejected",
        "half": "rejected",
    }
    assert dict(report_df.select("advertiser_id", "status").collect()) == expected | {
        "vacant": "no_sources"
    }


def use_tiny_blocks(monkeypatch) -> None:
    """Force block reads for files over 600 bytes; any whole-file read drops those files."""
    original_with_file_text = task_files.with_file_text
    monkeypatch.setattr(uploads, "BLOCK_BYTES", 600)
    monkeypatch.setattr(
        task_files,
        "with_file_text",
        lambda files_df: original_with_file_text(files_df.filter("size <= 600")),
    )


def test_large_files_load_in_blocks_alongside_small_files(spark, tmp_path, monkeypatch):
    use_tiny_blocks(monkeypatch)
    micros_csv_body = "".join(
        f"{day(n // 2)},{n + 1}000000,{n},3,4\r\n" for n in range(90)
    )
    valid_files = {
        "large/google.csv": "Day,Cost,Conv. value,Clicks,Impressions\r\n"
        + micros_csv_body,
        "large/bing.csv": csv_text(),
        "other/meta.csv": csv_text([n % 30 for n in range(70)]),
    }
    invalid_files = {
        "broken/meta.csv": csv_text(range(50), extra=['made up and broken"']),
        "worded/meta.csv": csv_text(
            range(50), extra=["2025-01-01,7,a,SEARCH,--,1,1,1,1,20"]
        ),
    }
    store = Store(spark, str(tmp_path / "store"))
    facts_df = folders.ingest_export_folders(
        spark, write_folders(tmp_path / "data", valid_files | invalid_files), store.path
    )
    expected = [
        fact
        for name, text in valid_files.items()
        for fact in Upload(**make_upload(0, text, name)).facts.values()
    ]
    assert_rows_match(
        facts_df.select(*FACT_COLUMNS),
        [select_fields(fact, *FACT_COLUMNS) for fact in expected],
    )
    notices = group_by_key(
        records(store.read(folders.NOTICES)), "advertiser_id", "severity"
    )
    assert "a quote is unclosed" in notices["broken", "error"][0]["message"]
    assert "'--' in record 51" in notices["worded", "error"][0]["message"]
    assert len(notices["large", "guess"]) == 6


@pytest.mark.parametrize(
    "report",
    [
        reports.export_scan,
        reports.column_profile,
        reports.column_roles,
        reports.spend_unit_detection,
        reports.loader_notices,
        reports.export_layout_drift,
        reports.stitch_upload_history,
        incremental.incremental_ingest,
    ],
)
def test_report_is_identical_for_whole_file_and_block_reads(
    spark, tmp_path, monkeypatch, report
):
    header = "Day,Cost,Conv. value,Clicks,Impressions\n"
    files = {
        "shop/google.csv": csv_text(),
        "shop/google 2.csv": header
        + "".join(f"{day(n // 2)},{9_000_000 + n // 3},{n},,4\n" for n in range(90)),
        "shop/meta.csv": csv_text(range(41)),
        "shop/meta again.csv": csv_text(range(41)),
        "idle/bing.csv": header
        + "".join(f"{day(n)},{-n},{n},3,4\n" for n in range(50)),
        "broken/meta.csv": csv_text(range(50), extra=['made up and broken"']),
    }
    root = write_folders(tmp_path, files)
    whole_file_rows = records(report(spark, root))
    use_tiny_blocks(monkeypatch)
    assert whole_file_rows
    assert_rows_match(report(spark, root), whole_file_rows)


def test_list_uploads_raises_for_empty_or_missing_root(spark, tmp_path):
    for root in (tmp_path, tmp_path / "absent"):
        with pytest.raises(NoDataError):
            list_uploads(spark, str(root))


def read_store_manifest(store: Store):
    return incremental.read_manifest(store.snapshot())


def test_late_arriving_older_duplicate_becomes_the_loaded_file(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for files in (
        [make_upload(5, csv_text())],
        [make_upload(5, csv_text()), make_upload(2, csv_text())],
    ):
        incremental.ingest_new_uploads(
            store, spark.createDataFrame(make_uploads_table(files))
        )
    rows = (
        read_store_manifest(store)
        .select("file_id", "action", "loaded_file_id")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [(2, "loaded", 2), (5, "reused", 2)]
    assert store.read(incremental.UPLOAD_FACTS).count() == 6


def test_incremental_ingest_manifest_and_stored_facts(
    spark, data_dir, archive, tmp_path
):
    expected, first_file_by_key = [], {}
    for file in (file for file in archive.files if file.source):
        digest = (
            None if file.text is None else hashlib.md5(file.text.encode()).hexdigest()
        )
        first_file = first_file_by_key.setdefault(
            (file.advertiser, file.source, digest), file
        )
        revenue = sum(fact["revenue"] for fact in first_file.facts.values())
        load_result = {
            "loaded_file_id": first_file.id,
            "n_facts": len(first_file.facts),
            "revenue": revenue,
        }
        expected.append(
            {
                "file_id": file.id,
                "advertiser_id": file.advertiser,
                "source": file.source,
                "content_md5": digest,
            }
            | {
                "action": (
                    "rejected"
                    if file.missing_roles
                    else "loaded" if first_file is file else "reused"
                )
            }
            | (dict.fromkeys(load_result) if file.missing_roles else load_result)
        )
    assert_rows_match(
        incremental.incremental_ingest(spark, data_dir, str(tmp_path)), expected
    )

    store = Store(spark, str(tmp_path))
    n_loaded_facts = sum(
        row["n_facts"] for row in expected if row["action"] == "loaded"
    )
    assert store.read(incremental.UPLOAD_FACTS).count() == n_loaded_facts
    stored_facts_df = incremental.read_stored_facts(
        store.snapshot(), read_store_manifest(store)
    ).drop("advertiser_id")
    assert_rows_match(
        stored_facts_df,
        [
            select_fields(fact, *stored_facts_df.columns)
            for f in archive.files
            if f.source
            for fact in f.facts.values()
        ],
    )

    version = store.version()
    incremental.ingest_new_uploads(store, list_uploads(spark, data_dir))
    assert store.version() == version
    assert not store.unused_folders()


def test_retry_after_failed_ingest_has_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    uploads_df = spark.createDataFrame(
        make_uploads_table([make_upload(1, csv_text()), make_upload(2, csv_text())])
    )
    store = Store(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("adhorizon.sources.files.create_text", lambda *_: 1 / 0)
        incremental.ingest_new_uploads(store, uploads_df)
    incremental.ingest_new_uploads(store, uploads_df)
    assert dict(read_store_manifest(store).select("file_id", "action").collect()) == {
        1: "loaded",
        2: "reused",
    }
    assert store.read(incremental.UPLOAD_FACTS).count() == 6


def _series_days(facts):
    series_facts = [
        fact | dict(zip(SERIES_KEY, key, strict=True))
        for fact in facts
        for key in get_series_keys(fact)
    ]
    series_facts.sort(key=lambda fact: fact["file_id"])
    for daily_facts in group_by_key(
        series_facts, "advertiser_id", "level", "channel", "series_id", "date"
    ).values():
        yield daily_facts[0] | {
            name: sum(fact[name] for fact in daily_facts)
            for name in ("revenue", "spend")
        }


def test_predictions_are_generated_per_advertiser(spark, data_dir, archive, tmp_path):
    model_dir = str(tmp_path / "models")
    output_dir = str(tmp_path / "output")
    rows = records(
        folders.train_and_predict_folders(spark, data_dir, model_dir, output_dir)
    )
    rows_by_key = index_by_key(
        rows, "advertiser_id", "channel", "campaign_type", "campaign_id"
    )
    reference_series = build_all_series(
        list(_series_days(archive.folder_facts)), ("advertiser_id",)
    )
    for (advertiser, level, channel, series_id), series in reference_series.items():
        first_row = series.rows[0]
        is_campaign = level == "campaign"
        campaign_type = (
            "ALL_TYPES" if level == "channel" else first_row["campaign_type"]
        )
        row = rows_by_key[
            advertiser,
            channel,
            campaign_type,
            series_id if is_campaign else "ALL_CAMPAIGNS",
        ]
        assert row["campaign_name"] == (
            first_row["campaign_name"] if is_campaign else "ALL_CAMPAIGNS"
        )
        assert_forecast(row, series, 30)

    rows_by_advertiser = group_by_key(rows, "advertiser_id")
    assert len(rows) == len(reference_series) + len(rows_by_advertiser)
    for (advertiser,), advertiser_rows in rows_by_advertiser.items():
        channels = [
            row
            for row in advertiser_rows
            if row["campaign_type"] == "ALL_TYPES" and row["channel"] != "ALL"
        ]
        assert_blend(
            rows_by_key[advertiser, "ALL", "ALL_TYPES", "ALL_CAMPAIGNS"], channels
        )
        csv_path = Path(output_dir, f"advertiser_id={advertiser}", "predictions.csv")
        header, *lines = csv.reader(csv_path.read_text().splitlines())
        assert header == list(advertiser_rows[0])[1:]
        assert len(lines) == len(advertiser_rows)

    assert_rows_match(
        folders.predict_folders(Store(spark, model_dir), output_dir)[0], rows
    )


def test_folder_forecast_reports_match_advertiser_predictions(
    spark, data_dir, archive, tmp_path
):
    rows = records(
        folders.folder_forecast_reports(
            spark, data_dir, output_dir=str(tmp_path)
        ).orderBy("position")
    )
    facts_by_advertiser = group_by_key(archive.folder_facts, "advertiser_id")
    assert group_by_key(rows, "advertiser_id").keys() == facts_by_advertiser.keys()
    for (advertiser,), advertiser_rows in group_by_key(rows, "advertiser_id").items():
        folder, sections = tmp_path / f"advertiser_id={advertiser}", group_by_key(
            advertiser_rows, "section"
        )
        channels = sorted(
            {fact["channel"] for fact in facts_by_advertiser[advertiser,]}
        )
        assert all(
            (row["channels"], row["horizon_days"]) == (channels, 30)
            for row in advertiser_rows
        )
        assert all(
            [row["position"] for row in section_rows]
            == list(range(1, len(section_rows) + 1))
            for section_rows in sections.values()
        )
        assert [row["entry_key"] for row in sections["channel",]] == channels

        prediction_rows = list(
            csv.DictReader((folder / "predictions.csv").read_text().splitlines())
        )
        campaigns = [
            row for row in prediction_rows if row["campaign_id"] != "ALL_CAMPAIGNS"
        ]
        ranked_campaigns = sorted(
            campaigns,
            key=lambda row: (
                -float(row["revenue_p50"]),
                row["campaign_id"],
                row["channel"],
            ),
        )
        expected_rows = [
            row for row in prediction_rows if row["channel"] == "ALL"
        ] + ranked_campaigns[:10]
        for entry, row in zip(
            sections["blended",] + sections["top_campaign",], expected_rows, strict=True
        ):
            assert all(entry[name] == float(row[name]) for name in FORECAST_VALUES)

        lines = sections["document",]
        expected_keys = (
            ["title"] * 2
            + ["overview"]
            + ["blended"] * 2
            + ["channel"] * 4 * len(channels)
            + ["assumptions"] * 5
        )
        assert [line["entry_key"] for line in lines] == expected_keys
        assert lines[2]["summary"] == sections["blended",][0]["summary"]
        assert all(
            line["summary"] in (folder / "forecast_summary.md").read_text()
            for line in lines
        )
        assert json.loads((folder / "forecast_report.json").read_text())["seed"] == 42


def test_unsupported_horizon_fails_fast(spark, tmp_path):
    with pytest.raises(ValueError, match="30, 60, 90"):
        folders.train_and_predict_folders(spark, str(tmp_path), horizon=45)
