"""Forecasting job: publish forecast files from stored models, without reading historical data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adhorizon.operators import reporting
from adhorizon.operators.forecasting import validate_horizon, forecast
from adhorizon.operators.narrative import caveats
from adhorizon.operators.portfolio import build_predictions
from adhorizon.plans.models import MODELS, fit_and_store, utc_now
from adhorizon.runtime import run_concurrently, materialise, new_work_folder
from adhorizon.schema import DEFAULT_HORIZON, SEED
from adhorizon.sources import outputs
from adhorizon.sources.store import Store


class Publisher:
    """Write forecasts from the models in ``model_dir`` to ``output_dir``, overwriting existing output.

    If ``scope`` columns are given (e.g. advertiser), each group gets separate files built from its own series.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_dir: str,
        output_dir: str,
        horizon: int = DEFAULT_HORIZON,
        scope: Sequence[str] = (),
    ):
        validate_horizon(horizon)
        self.spark = spark
        self.output_dir = output_dir
        self.horizon = horizon
        self.scope = scope
        self.bundle = Store(spark, model_dir).snapshot()
        self.models = self.bundle.read(MODELS)
        self.forecasts = forecast(self.models, [horizon])

    def _owners(self) -> DataFrame:
        return (
            self.models.select(*self.scope).distinct()
            if self.scope
            else self.spark.range(1).select()
        )

    def write_predictions(self) -> DataFrame:
        """Write each series' prediction intervals and the blended total as CSV, and return the written rows."""
        predictions_df = build_predictions(self.forecasts, [self.horizon], self.scope)
        if self.scope:
            outputs.write_predictions_per(self.scope, predictions_df, self.output_dir)
            return predictions_df
        outputs.write_predictions(predictions_df, self.output_dir, self.models.count())
        return outputs.read_predictions(
            self.spark, self.output_dir, predictions_df.schema
        )

    def write_report(self) -> DataFrame:
        """Write the JSON report and read its entries back."""
        header = {
            "generated_at": utc_now(),
            "trained_at": self.bundle.notes["trained_at"],
            "seed": SEED,
            "horizon_days": self.horizon,
        }
        entries = reporting.build_report_entries(
            self.forecasts, self.horizon, self.scope
        )
        outputs.write_reports(
            entries, self.output_dir, header, caveats(self.horizon), self.scope
        )
        return outputs.read_reports(self._owners(), self.output_dir)

    def write_summary(self) -> DataFrame:
        """Write the Markdown summary and read its lines back, excluding section headings."""
        lines = reporting.build_summary_lines(self.forecasts, self.horizon, self.scope)
        outputs.write_summaries(lines, self.output_dir, utc_now(), self.scope)
        return outputs.read_summaries(self._owners(), self.output_dir)

    def write_all(self) -> list[DataFrame]:
        """Materialise the forecasts once, then write and return the predictions, report and summary."""
        self.forecasts = materialise(self.forecasts, "forecasts")
        return run_concurrently(
            self.spark, self.write_predictions, self.write_report, self.write_summary
        )


def _fit_and_build_publisher(
    spark: SparkSession, data_dir: str, output_dir: str | None, horizon: int
) -> Publisher:
    validate_horizon(horizon)
    return Publisher(
        spark,
        fit_and_store(spark, data_dir).path,
        output_dir or new_work_folder(spark, "output"),
        horizon,
    )


def predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Fit and store the models, then publish prediction intervals for every channel, type, campaign and the total."""
    return _fit_and_build_publisher(
        spark, data_dir, output_dir, horizon
    ).write_predictions()


def forecast_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Fit and store the models, then publish the JSON report."""
    return (
        _fit_and_build_publisher(spark, data_dir, output_dir, horizon)
        .write_report()
        .drop("channels")
    )


def forecast_summary_document(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Fit and store the models, then publish the planning summary."""
    return _fit_and_build_publisher(
        spark, data_dir, output_dir, horizon
    ).write_summary()
