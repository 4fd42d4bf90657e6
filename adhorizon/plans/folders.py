"""Batch loading, training and forecasting for advertiser folders, with each advertiser processed independently."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adhorizon.functions.roles import ROLE_RULES, Rules
from adhorizon.operators import diagnosis, folders
from adhorizon.operators.facts import merge_rows
from adhorizon.operators.forecasting import validate_horizon
from adhorizon.operators.large_exports import inspect_parts
from adhorizon.operators.uploads import (
    Inspection,
    inspect,
    normalise_uploads,
    with_spend_unit,
)
from adhorizon.plans.models import fit_named_models, store_models
from adhorizon.plans.publishing import Publisher
from adhorizon.runtime import (
    configured,
    materialise,
    repartition_by_keys,
    new_work_folder,
)
from adhorizon.schema import DEFAULT_HORIZON
from adhorizon.sources.csv_blocks import read_parts
from adhorizon.sources.store import Transaction, Store, open_store
from adhorizon.sources.uploads import has_text_column, is_large, list_uploads, with_text

log = logging.getLogger(__name__)

ADVERTISER_KEY = ("advertiser_id",)
FOLDER_FACTS = "folder_facts"
ISSUES = "issues"
VALIDATION = "validation"
NOTICES = "notices"
# Cap the Arrow batch size: model and report rows are several kilobytes each, and Spark defaults to 10,000 per batch.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def inspect_selected_files(uploads: DataFrame, rules: Rules = ROLE_RULES) -> Inspection:
    """Parse each folder's selected files once, large ones in blocks, and materialise them in the shared work folder."""

    def inspect_whole_files(files: DataFrame) -> Inspection:
        inspected = materialise(
            with_spend_unit(inspect(with_text(files), rules)).drop("positive"),
            "csv-files",
        )
        return Inspection.of(inspected, inspected)

    selected_files = folders.chosen(uploads)
    if (
        has_text_column(uploads)
        or (large_files := selected_files.filter(is_large())).isEmpty()
    ):
        return inspect_whole_files(selected_files)
    block_inspection = inspect_parts(large_files, read_parts(large_files), rules)
    return Inspection(
        *map(
            DataFrame.union,
            inspect_whole_files(selected_files.filter(~is_large())),
            block_inspection,
        )
    )


def _check_and_normalise(
    txn: Transaction, inspection: Inspection
) -> tuple[DataFrame, DataFrame]:
    """Store and return all validation issues and the facts of the folders that have none."""
    issues = txn.replace(ISSUES, folders.find_issues(inspection.files))
    facts = normalise_uploads(inspection.parts, ADVERTISER_KEY).drop("n_records")
    # The join's shuffle also clusters facts by advertiser, splitting large advertisers across several tasks.
    valid_facts = facts.join(issues.hint("shuffle_hash"), "advertiser_id", "left_anti")
    return issues, txn.replace(
        FOLDER_FACTS, valid_facts.sortWithinPartitions(*ADVERTISER_KEY)
    )


def read_folder_facts(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the issues and facts of the uploads' folders, persisted in the shared work folder."""
    with open_store(uploads.sparkSession, None, "folders").change() as txn:
        return _check_and_normalise(txn, inspect_selected_files(uploads))


def merge_across_files(facts: DataFrame) -> DataFrame:
    """Merge to one fact per advertiser, date, channel and campaign, in case two files share a channel label."""
    return merge_rows(facts.withColumn("row_id", F.col("file_id")), ADVERTISER_KEY)


def _store_notices(txn: Transaction, notices: DataFrame) -> None:
    for severity, count in (
        txn.replace(NOTICES, notices).groupBy("severity").count().collect()
    ):
        log.warning(
            "%d %s messages are in the table '%s' of %s.",
            count,
            severity,
            NOTICES,
            txn.path,
        )


def load_folders(
    txn: Transaction, uploads: DataFrame, rules: Rules = ROLE_RULES
) -> DataFrame:
    """Write the facts of all valid folders, clustered by advertiser, and return the stored table.

    Also writes the ``issues``, one ``validation`` row per folder and the ``notices`` for advertisers.
    """
    inspection = inspect_selected_files(uploads, rules)
    issues, facts = _check_and_normalise(txn, inspection)
    validation = txn.replace(
        VALIDATION, folders.validate_folders(uploads, issues, facts)
    )
    diagnostics = diagnosis.explain(issues, inspection)
    guesses = diagnosis.guesses(inspection.files)
    _store_notices(
        txn, folders.folder_notices(uploads, diagnostics, guesses, validation)
    )
    return facts


def rejection_diagnosis(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each folder's issues with the details needed to fix them: columns, roles and the first invalid cell.

    Each folder's issues are also stored as one message.
    """
    inspection = inspect_selected_files(list_uploads(spark, data_dir))
    with open_store(spark, store_dir, "preflight").change() as txn:
        diagnostics = txn.replace(
            ISSUES, diagnosis.explain(folders.find_issues(inspection.files), inspection)
        )
        _store_notices(txn, folders.rejection_notices(diagnostics))
    return diagnostics


def schema_preflight(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return all issues that prevent a folder from loading. Each folder's issues are also stored as one message."""
    diagnostics = rejection_diagnosis(spark, data_dir, store_dir)
    return diagnostics.select("advertiser_id", "file_id", "source", "issue", "detail")


def ingest_export_folders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Discover, validate and normalise every advertiser's exports, write the facts and return the stored table."""
    with open_store(spark, store_dir, "folders").change() as txn:
        facts = load_folders(txn, list_uploads(spark, data_dir))
    return facts


def folder_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status, missing channels and data quality warnings of each advertiser's folder."""
    uploads = list_uploads(spark, data_dir)
    return folders.validate_folders(uploads, *read_folder_facts(uploads))


def train_folders(store: Store, uploads: DataFrame, rules: Rules = ROLE_RULES) -> None:
    """Load the folders, fit series models per advertiser and commit the models and facts together."""
    with store.change() as txn:
        facts = merge_across_files(load_folders(txn, uploads, rules))
        store_models(
            txn,
            repartition_by_keys(
                fit_named_models(facts, ADVERTISER_KEY), "advertiser_id", "series_id"
            ),
        )


def predict_folders(
    store: Store, output_dir: str, horizon: int = DEFAULT_HORIZON
) -> list[DataFrame]:
    """Write and return each advertiser's predictions, report and summary using the stored models."""
    with configured(store.spark, SMALL_ARROW_BATCH_CONF):
        return Publisher(
            store.spark, store.path, output_dir, horizon, ADVERTISER_KEY
        ).write_all()


def _run(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    output_dir: str | None,
    horizon: int,
) -> list:
    validate_horizon(horizon)
    store = open_store(spark, model_dir, "folder-models")
    train_folders(store, list_uploads(spark, data_dir))
    return predict_folders(
        store, output_dir or new_work_folder(spark, "output"), horizon
    )


def train_and_predict_folders(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Train and store models per advertiser and return the predictions. Rejected folders do not block the others."""
    predictions, _, _ = _run(spark, data_dir, model_dir, output_dir, horizon)
    return predictions


def folder_forecast_reports(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Train and predict, then return each advertiser's report entries and summary lines from its output files.

    Summary lines have ``section`` set to ``document`` and their original section in ``entry_key``.
    """
    _, report_entries, summary_lines = _run(
        spark, data_dir, model_dir, output_dir, horizon
    )
    summary_lines = summary_lines.selectExpr(
        *ADVERTISER_KEY,
        "'document' AS section",
        "line_no AS position",
        "section AS entry_key",
        "line AS summary",
    )
    advertiser_window = Window.partitionBy(*ADVERTISER_KEY)
    rows = report_entries.unionByName(summary_lines, allowMissingColumns=True)
    return rows.withColumns(
        {
            name: F.max(name).over(advertiser_window)
            for name in ("horizon_days", "channels")
        }
    )
