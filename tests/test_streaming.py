"""Streams span multiple micro-batches and produce the same result after restarts, replays and late-arriving data."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from adhorizon.errors import InvalidExportError
from adhorizon.sources.platforms import GOOGLE, PLATFORMS
from adhorizon.sources.store import Store
from adhorizon.sources.uploads import archive_path
from adhorizon.streaming import batches, campaigns, facts, monitors, uploads
from tests.support import made_up
from tests.support.builders import (
    csv_text,
    day,
    append_file,
    make_export_table,
    make_export_row,
    make_upload,
    make_uploads_table,
    write_exports,
)
from tests.support.compare import (
    SqlResults,
    assert_rows_match,
    index_by_key,
    select_fields,
    records,
)
from tests.support.plain_uploads import archive_in

SQL_DEFINITION_BY_JOB = {
    facts.stream_fact_upsert: "counted_facts",
    facts.stream_channel_daily: "channel_totals",
    campaigns.stream_campaign_forecast: "campaign_point_forecasts",
    campaigns.stream_campaign_flights: "campaign_flights",
    monitors.stream_sliding_roas: "sliding_roas",
    monitors.stream_quality_monitor: "feed_quality",
}


@pytest.fixture(scope="module")
def shuffled_dir(tmp_path_factory):
    """Return a directory of synthetic exports randomly split into three files per platform."""
    data_dir = str(tmp_path_factory.mktemp("deliveries"))
    for platform, rows in zip(
        PLATFORMS, made_up.generate_exports().values(), strict=True
    ):
        table = make_export_table(platform, rows)
        shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))
        for file_index in range(3):
            append_file(
                platform.path(data_dir), table.take(shuffled_indices[file_index::3])
            )
    return data_dir


def stop_after_second_commit(job, spark, data_dir, store_dir, monkeypatch):
    """Run the job and inject a failure after the second batch is committed to the store but not yet checkpointed."""
    original_apply_once = batches.apply_once

    def apply_then_fail(store, apply_batch, batch_df, batch_id):
        original_apply_once(store, apply_batch, batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(batches, "apply_once", apply_then_fail)
        job(spark, data_dir, store_dir)


@pytest.mark.parametrize("job", SQL_DEFINITION_BY_JOB)
def test_resumed_stream_with_out_of_order_rows_matches_batch_result(
    spark, shuffled_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(batches, "MAX_PARTS", 2)
    stop_after_second_commit(job, spark, shuffled_dir, str(tmp_path), monkeypatch)
    assert_rows_match(
        job(spark, shuffled_dir, str(tmp_path)),
        SqlResults(shuffled_dir).rows(SQL_DEFINITION_BY_JOB[job]),
    )
    assert Store(spark, str(tmp_path)).version() == 3


def test_late_row_merges_flights_and_republishes_only_affected_campaign(
    spark, tmp_path
):
    data_dir = str(tmp_path)
    store = Store(spark, str(tmp_path / "store"))

    def ingest_and_get_flights(rows):
        append_file(GOOGLE.path(data_dir), make_export_table(GOOGLE, rows))
        flights_df = campaigns.stream_campaign_flights(
            spark, data_dir, store.path
        ).filter("campaign_id = '1'")
        return sorted(
            (row.start_date, row.end_date, row.n_rows) for row in flights_df.collect()
        )

    initial_rows = [
        make_export_row(day(0)),
        make_export_row(day(7)),
        make_export_row(day(15)),
        make_export_row(day(11), spend=0.0),
        make_export_row(campaign_id=2),
    ]
    assert ingest_and_get_flights(initial_rows) == [
        (day(0), day(7), 2),
        (day(15), day(15), 1),
    ]
    assert ingest_and_get_flights([make_export_row(day(8))]) == [(day(0), day(15), 4)]
    assert store.read(campaigns.FLIGHTS).filter("batch_id = 1").count() == 1


@pytest.mark.parametrize(
    "job",
    [
        campaigns.stream_campaign_forecast,
        campaigns.stream_campaign_flights,
        facts.stream_channel_daily,
    ],
)
def test_single_row_batch_writes_one_row_without_reading_stored_tables(
    spark, tmp_path, job
):
    data_dir = str(tmp_path)
    store = Store(spark, str(tmp_path / "store"))
    append_file(
        GOOGLE.path(data_dir),
        make_export_table(
            GOOGLE, [make_export_row(day(n), campaign_id=n % 5) for n in range(40)]
        ),
    )
    job(spark, data_dir, store.path)
    # Corrupt the stored Parquet files so that any read of an existing table fails.
    for path in Path(store.path, "tables").rglob("*.parquet"):
        path.write_bytes(b"spoilt")
    append_file(
        GOOGLE.path(data_dir), make_export_table(GOOGLE, [make_export_row(day(2))])
    )
    job(spark, data_dir, store.path)
    (table,) = (snapshot := store.snapshot()).tables
    assert snapshot.read(table, list(snapshot.parts(table))[1:]).count() == 1


def test_rejects_modified_single_file_export(spark, tmp_path):
    data_dir = write_exports(tmp_path, meta=[make_export_row()])
    store_dir = str(tmp_path / "store")
    for _ in range(2):
        assert facts.stream_fact_upsert(spark, data_dir, store_dir).count() == 1
    with pytest.raises(InvalidExportError, match="has changed"):
        facts.stream_fact_upsert(
            spark,
            write_exports(tmp_path, meta=[make_export_row(), make_export_row(day(1))]),
            store_dir,
        )


def test_late_historical_rows_do_not_change_plan(spark, tmp_path):
    data_dir, plan_date = str(tmp_path), day(9)

    def ingest_and_get_tracking_metrics(rows):
        append_file(GOOGLE.path(data_dir), make_export_table(GOOGLE, rows))
        tracking_df = monitors.stream_forecast_tracking(
            spark, data_dir, str(tmp_path / "store"), plan_date
        )
        return set(
            tracking_df.select(
                "planned_revenue", "actual_revenue", "last_actual_date", "attainment"
            ).collect()
        )

    assert ingest_and_get_tracking_metrics(
        [make_export_row(day(n)) for n in range(10)]
    ) == {(1500, 0, None, 0)}
    new_rows = [
        make_export_row(day(3), revenue=9000.0),
        make_export_row(day(39), revenue=300.0),
        make_export_row(day(40)),
    ]
    assert ingest_and_get_tracking_metrics(new_rows) == {(1500, 300, day(39), 0.2)}


def test_upload_ingestion_resumes_after_failure(spark, data_dir, tmp_path, monkeypatch):
    archive = archive_in(data_dir)
    store = Store(spark, str(tmp_path))
    expected_feeds, expected_facts = [], []
    for (advertiser_id, source), files in archive.feeds.items():
        valid_files = [file for file in files if not file.missing_roles]
        current_facts = list(valid_files[-1].facts.values()) if valid_files else []
        expected_facts += [
            {"advertiser_id": advertiser_id, "source": source} | fact
            for fact in current_facts
        ]
        expected_feeds.append(
            {"advertiser_id": advertiser_id, "source": source}
            | {"n_files": len(files), "n_rejected": len(files) - len(valid_files)}
            | {
                "current_file_id": valid_files[-1].id if valid_files else None,
                "n_facts": len(current_facts),
            }
            | {
                metric: sum(fact[metric] for fact in current_facts)
                for metric in ("spend", "revenue")
            }
            | {"last_date": max((fact["date"] for fact in current_facts), default=None)}
        )
    monkeypatch.setattr(batches, "MAX_PARTS", 2)
    stop_after_second_commit(
        uploads.stream_export_ingest, spark, data_dir, store.path, monkeypatch
    )
    assert_rows_match(
        uploads.stream_export_ingest(spark, data_dir, store.path), expected_feeds
    )
    assert store.version() >= 3
    assert_rows_match(uploads.read_current_facts(store.snapshot()), expected_facts)

    rejected_by_file_id = index_by_key(store.read(uploads.REJECTED), "file_id")
    expected_reasons = {
        f.id: f.missing_roles if f.readable else [f.name]
        for f in archive.files
        if f.source and f.missing_roles
    }
    assert {
        file_id: [reason["detail"] for reason in row["reasons"]]
        for file_id, row in rejected_by_file_id.items()
    } == expected_reasons


def test_invalid_or_older_upload_does_not_replace_current_file(spark, tmp_path):
    for upload in (
        make_upload(5, csv_text(range(7))),
        make_upload(9, None),
        make_upload(2, csv_text()),
    ):
        append_file(archive_path(str(tmp_path)), make_uploads_table([upload]))
    (feed,) = records(uploads.stream_export_ingest(spark, str(tmp_path)))
    assert list(
        select_fields(
            feed, "n_files", "n_rejected", "current_file_id", "n_facts"
        ).values()
    ) == [3, 1, 5, 7]
