"""Input readers and filters shared by most jobs."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adhorizon.operators.facts import clean_rows, merge_rows
from adhorizon.operators.series import series_histories
from adhorizon.sources.platforms import check_exports, union_raw_rows, read_exports

# Jobs that replay an update treat rows received on or after this date as the new delivery.
DELIVERY_START = datetime.date(2026, 12, 1)


def received_before(cutoff_date: datetime.date) -> Column:
    """Return a predicate for rows received before ``cutoff_date``. It is pushed down to the Parquet scan."""
    return F.col("received_at") < F.lit(cutoff_date).cast("timestamp_ntz")


def read_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, unmerged rows of the platform exports in ``data_dir``."""
    return clean_rows(union_raw_rows(read_exports(spark, data_dir)))


def read_checked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``read_rows``, but raise if a required column is missing. Used by jobs that persist their results."""
    check_exports(spark, data_dir)
    return read_rows(spark, data_dir)


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact per date, channel and campaign."""
    return merge_rows(read_rows(spark, data_dir))


def read_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of every channel, campaign type and campaign."""
    return series_histories(read_facts(spark, data_dir))
