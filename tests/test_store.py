"""Tests for the store and the jobs that persist facts, models and features across failures and reruns."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adhorizon.errors import ConcurrentChangeError, InvalidExportError, NoDataError
from adhorizon.operators.facts import fingerprint
from adhorizon.plans.models import series_models
from adhorizon.plans.publishing import predictions
from adhorizon.sources.platforms import GOOGLE
from adhorizon.sources.store import Transaction, Store
from adhorizon.streaming.facts import stream_fact_upsert
from adhorizon.streaming.monitors import stream_forecast_tracking
from tests.support.builders import make_export_table, make_export_row
from tests.support.compare import records


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def ids(df):
    return sorted(row.id for row in df.collect())


def stop(*_, **__):
    raise InterruptedError


def read_stored_dates(store, table):
    partition_dirs = [
        Path(store.path, folder)
        for _, folder in sorted(store.snapshot().parts(table).items())
    ]
    files = [
        file for folder in partition_dirs for file in sorted(folder.glob("*.parquet"))
    ]
    return [date for file in files for date in pq.read_table(file)["date"].to_pylist()]


def test_transactions_are_atomic(spark, store):
    with pytest.raises(NoDataError):
        store.read("numbers")
    with store.change(step=1) as txn:
        txn.replace("numbers", spark.range(2))
    with pytest.raises(InterruptedError), store.change(step=2) as txn:
        txn.append("numbers", spark.range(5, 6))
        assert ids(txn.read("numbers")) == [0, 1, 5]
        stop()
    assert ids(store.read("numbers")) == [0, 1]
    assert store.snapshot().notes == {"step": 1}
    with store.change() as txn:
        txn.replace("numbers", txn.read("numbers").selectExpr("id + 10 AS id"))
    assert ids(store.read("numbers")) == [10, 11]
    assert ids(store.snapshot(1).read("numbers")) == [0, 1]
    assert len(store.unused_folders()) == 2


def test_only_written_partitions_are_overwritten(spark, store):
    for df in (spark.range(4), spark.range(10, 11), spark.range(0)):
        with store.change() as txn:
            txn.replace_parts(
                "numbers", df.withColumn("parity", F.col("id") % 2), "parity", ["id"]
            )
    assert ids(store.read("numbers")) == [1, 3, 10]
    assert ids(store.snapshot().read("numbers", ["7"])) == []
    initial_paths = {
        partition: f"{store.path}/{folder}"
        for partition, folder in store.snapshot(1).parts("numbers").items()
    }
    assert initial_paths["0"] in store.unused_folders()
    assert not any(
        initial_paths["1"].startswith(folder) for folder in store.unused_folders()
    )


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(ConcurrentChangeError), store.change(
        writer="slow"
    ), store.change(writer="fast"):
        pass
    assert store.snapshot().notes == {"writer": "fast"}


def test_commit_from_stale_snapshot_is_rejected(store):
    stale_snapshot = store.snapshot()
    with store.change():
        pass
    with pytest.raises(ConcurrentChangeError), store.change(stale_snapshot):
        pass


def test_store_tolerates_missing_old_commit_file(store):
    for step in range(3):
        with store.change(step=step):
            pass
    Path(store.path, "commits", "0000000001.json").unlink()
    assert store.snapshot().notes == {"step": 2}
    with store.change() as txn:
        assert txn.version == 4


def test_fingerprint_depends_on_content_not_row_order(spark):
    df = spark.range(50)
    assert fingerprint(df) == fingerprint(df.repartition(5))
    variants = (df, df.union(df), df.selectExpr("id + 1"), df.limit(0))
    assert len(set(map(fingerprint, variants))) == len(variants)


@pytest.mark.parametrize(
    "job", [series_models, predictions, stream_fact_upsert, stream_forecast_tracking]
)
def test_batch_and_streaming_jobs_fail_fast_on_missing_columns(
    spark, tmp_path, monkeypatch, job
):
    table = make_export_table(GOOGLE, [make_export_row()]).drop_columns(
        ["metrics_conversions_value", "metrics_clicks"]
    )
    pq.write_table(table, GOOGLE.path(str(tmp_path)))
    monkeypatch.setattr(Transaction, "replace", stop)
    with pytest.raises(
        InvalidExportError, match="metrics_conversions_value.*metrics_clicks"
    ):
        job(spark, str(tmp_path))


def test_tables_are_written_with_zstd_compression(spark, tmp_path):
    with Store(spark, str(tmp_path)).change() as txn:
        txn.replace("whole", spark.range(1, numPartitions=1))
        txn.replace_parts(
            "parted", spark.range(1).selectExpr("id", "id AS part"), "part", ["id"]
        )
    column_chunks = [
        pq.read_metadata(path).row_group(0).column(0)
        for path in tmp_path.rglob("part-*.parquet")
    ]
    assert [chunk.compression for chunk in column_chunks] == ["ZSTD", "ZSTD"]
