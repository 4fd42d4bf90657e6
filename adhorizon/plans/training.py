"""Training job: turn exports into a bundle of facts, features, series models and a boosted-tree cross-check model."""

import json
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from adhorizon.errors import NoDataError
from adhorizon.functions.roles import PORTFOLIO_RULES, Rules
from adhorizon.functions.trees import Boosting
from adhorizon.operators.boosting import FULL_MODEL, cross_validate
from adhorizon.operators.performance import daily_roas_percentiles
from adhorizon.plans.boosting import store_check_model
from adhorizon.plans.csv_folder import find_csv_files, read_csv_files
from adhorizon.plans.features import store_channel_features, store_detail_features
from adhorizon.plans.ingest import load_facts
from adhorizon.plans.inputs import read_checked_rows
from adhorizon.plans.models import fit_named_models, store_models
from adhorizon.runtime import run_concurrently
from adhorizon.schema import LEVELS, PERCENTILES, SEED
from adhorizon.sources import files
from adhorizon.sources.platforms import find_platforms, has_exports
from adhorizon.sources.store import Transaction, Store, open_store

SUMMARY = "training_summary"


def _train_and_validate_trees(
    change: Transaction, facts: DataFrame, trees: Boosting
) -> float:
    """Store the feature matrix and its tree model, and return the cross-validated MAE (0 if there are no folds)."""
    feature_matrix = store_channel_features(change, facts)
    fold_metrics, _ = run_concurrently(
        change.spark,
        partial(cross_validate, feature_matrix, trees),
        partial(store_check_model, change, feature_matrix, trees),
    )
    return fold_metrics.agg(F.avg("mae")).first()[0] or 0.0


def _summarise(
    models: DataFrame, description: Row, roas: Row, cv_mae: float
) -> DataFrame:
    metrics = {
        "seed": F.lit(SEED),
        "n_rows_ingested": F.lit(description.row_count).cast("bigint"),
        "n_channels": F.lit(description.channel_count).cast("bigint"),
        "channels_present": F.lit(description.channels),
        "n_campaign_types": F.lit(description.type_count).cast("bigint"),
        "n_campaigns": F.lit(description.campaign_count).cast("bigint"),
        "date_min": F.lit(description.date_min),
        "date_max": F.lit(description.date_max),
        "gbr_cv_mae": F.lit(cv_mae),
        **{
            f"global_roas_p{percentile}": F.lit(roas[f"global_roas_p{percentile}"])
            for percentile in PERCENTILES
        },
        **{
            f"n_{level}_models": F.count_if(F.col("level") == level) for level in LEVELS
        },
    }
    return models.agg(*(expr.alias(name) for name, expr in metrics.items()))


def train(
    rows: DataFrame, store: Store, sources: dict[str, str], trees: Boosting = FULL_MODEL
) -> DataFrame:
    """Train on cleaned ``rows`` and return a one-row summary, also written to ``training_summary.json``.

    The bundle is committed atomically: until the commit completes, readers see the previous bundle, if any.
    """
    spark = store.spark
    with store.change(sources=sources, features_input=None, outdated=[]) as change:
        facts, description = load_facts(change, rows)
        if not description.row_count:
            raise NoDataError(
                f"There is no row with a valid date in {', '.join(sources.values())}."
            )
        cv_mae, models, roas, _ = run_concurrently(
            spark,
            partial(_train_and_validate_trees, change, facts, trees),
            partial(store_models, change, fit_named_models(facts)),
            daily_roas_percentiles(facts).first,
            partial(store_detail_features, change, facts),
        )
        summary = change.replace(SUMMARY, _summarise(models, description, roas, cv_mae))
    payload = {
        key: change.notes[key] for key in ("trained_at", "sources", "warnings")
    } | summary.first().asDict()
    files.write_text(
        spark,
        f"{store.path}/{SUMMARY}.json",
        json.dumps(payload, indent=2, default=str) + "\n",
    )
    return summary


def train_bundle(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    rules: Rules = PORTFOLIO_RULES,
    trees: Boosting = FULL_MODEL,
) -> DataFrame:
    """Validate the exports in ``data_dir``, train on them and store the bundle in ``model_dir``.

    ``data_dir`` contains either the platforms' bulk exports or CSV files named after their platforms.
    """
    if has_exports(spark, data_dir):
        rows = read_checked_rows(spark, data_dir)
        sources = {
            platform.table: platform.path(data_dir)
            for platform in find_platforms(spark, data_dir)
        }
    else:
        csv_files = find_csv_files(spark, data_dir)
        rows = read_csv_files(csv_files, rules)
        sources = {
            file.source: f"{data_dir}/{file.file_name}" for file in csv_files.collect()
        }
    return train(rows, open_store(spark, model_dir, "bundle"), sources, trees)
