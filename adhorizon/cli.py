"""Command-line interface with one subcommand per scheduled job."""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from adhorizon.errors import ConcurrentChangeError, InvalidExportError, NoDataError
from adhorizon.functions.roles import (
    PORTFOLIO_RULES,
    ROLE_RULES,
    Rules,
    with_header_overrides,
)
from adhorizon.plans import (
    csv_folder,
    deliveries,
    features,
    folders,
    incremental,
    ingest,
    publishing,
    training,
)
from adhorizon.plans.inputs import read_checked_rows
from adhorizon.plans.uploads import stitch_upload_history
from adhorizon.runtime import build_session
from adhorizon.schema import DEFAULT_HORIZON, HORIZONS, ROLES
from adhorizon.sources.platforms import has_exports
from adhorizon.sources.store import Store
from adhorizon.sources.uploads import list_uploads
from adhorizon.streaming import campaigns, facts, monitors, uploads

log = logging.getLogger("adhorizon")

STREAMS = {
    "facts": facts.stream_fact_upsert,
    "channel-days": facts.stream_channel_daily,
    "campaign-forecasts": campaigns.stream_campaign_forecast,
    "flights": campaigns.stream_campaign_flights,
    "sliding-roas": monitors.stream_sliding_roas,
    "feed-quality": monitors.stream_quality_monitor,
    "uploads": uploads.stream_export_ingest,
}


def _role_and_header(text: str) -> tuple[str, str]:
    role, _, header = text.partition("=")
    if role not in ROLES or not header:
        raise argparse.ArgumentTypeError(
            f"expected ROLE=HEADER with one of the roles {', '.join(ROLES)}"
        )
    return role, header


ARGUMENTS = {
    "job": {"choices": STREAMS},
    "data": {"help": "folder with the input"},
    "model": {"help": "folder of the stored models"},
    "store": {"help": "folder of the job's stored tables"},
    "output": {"help": "folder for the published files"},
    "plan_date": {
        "type": datetime.date.fromisoformat,
        "help": "last day before the plan, as yyyy-MM-dd",
    },
    "--horizon": {
        "type": int,
        "choices": HORIZONS,
        "default": DEFAULT_HORIZON,
        "help": "days to forecast",
    },
    "--column": {
        "type": _role_and_header,
        "action": "append",
        "metavar": "ROLE=HEADER",
        "help": "take this CSV column for a role instead of detecting one",
    },
    "--force": {
        "action": "store_true",
        "help": "rebuild even if the input is unchanged",
    },
    "--large-account": {
        "action": "store_true",
        "help": "accept any number of campaign ids and budgets in a CSV file",
    },
}


def _apply_column_overrides(
    args: argparse.Namespace, rules: Rules = PORTFOLIO_RULES
) -> Rules:
    return with_header_overrides(rules, **dict(args.column or ()))


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on bulk exports or a folder of CSV files and save the model bundle."""
    training.train_bundle(spark, args.data, args.model, _apply_column_overrides(args))


def predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the predictions, report and summary from saved models."""
    publishing.Publisher(spark, args.model, args.output, args.horizon).write_all()


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, then predict."""
    train(spark, args)
    predict(spark, args)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest bulk exports or a folder of CSV files, overwriting the fact table."""
    if has_exports(spark, args.data):
        ingest.ingest_facts(spark, args.data, args.store)
    else:
        csv_folder.ingest_csv_folder(
            spark, args.data, args.store, _apply_column_overrides(args)
        )


def update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a delivery of new rows into the fact table and refit the affected models."""
    deliveries.apply_delivery(
        Store(spark, args.store), read_checked_rows(spark, args.data)
    )


def refresh_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the feature tables if the bulk exports have changed."""
    features.refresh_features(
        Store(spark, args.store), read_checked_rows(spark, args.data), args.force
    )


def load_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Normalise new uploads, skipping content that has already been ingested."""
    incremental.ingest_new_uploads(
        Store(spark, args.store), list_uploads(spark, args.data)
    )


def stitch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge each advertiser's overlapping uploads and save the full history."""
    stitch_upload_history(spark, args.data, args.store)


def train_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load each advertiser's folder, then train and save its models."""
    rules = _apply_column_overrides(
        args, PORTFOLIO_RULES if args.large_account else ROLE_RULES
    )
    folders.train_folders(
        Store(spark, args.model), list_uploads(spark, args.data), rules
    )


def predict_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each advertiser's predictions, report and summary from its saved models."""
    folders.predict_folders(Store(spark, args.model), args.output, args.horizon)


def run_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, then predict, for every advertiser."""
    train_folders(spark, args)
    predict_folders(spark, args)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on all data that has arrived since its last run."""
    STREAMS[args.job](spark, args.data, args.store)


def track(spark: SparkSession, args: argparse.Namespace) -> None:
    """Snapshot a 30-day plan if the store has none, then track new revenue against it."""
    monitors.stream_forecast_tracking(spark, args.data, args.store, args.plan_date)


_DETECTION_OPTIONS = ("--column", "--large-account")
COMMANDS: dict[Callable, Sequence[str]] = {
    run: ("data", "model", "output", "--horizon", "--column"),
    train: ("data", "model", "--column"),
    predict: ("model", "output", "--horizon"),
    run_folders: ("data", "model", "output", "--horizon", *_DETECTION_OPTIONS),
    train_folders: ("data", "model", *_DETECTION_OPTIONS),
    predict_folders: ("model", "output", "--horizon"),
    load: ("data", "store", "--column"),
    stitch: ("data", "store"),
    load_uploads: ("data", "store"),
    update: ("data", "store"),
    refresh_features: ("data", "store", "--force"),
    stream: ("job", "data", "store"),
    track: ("data", "store", "plan_date"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``command`` to its handler."""
    parser = argparse.ArgumentParser(
        "adhorizon", description="Forecast advertising revenue and ROAS on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in COMMANDS.items():
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for name in arg_names:
            sub.add_argument(name, **ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except (NoDataError, InvalidExportError, ConcurrentChangeError) as error:
        log.error("%s", error)
        return 1
    return 0
