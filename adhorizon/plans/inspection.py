"""Inspect uploads of any size: small files as one row each, large files in blocks."""

from collections.abc import Callable, Sequence
from operator import attrgetter

from pyspark.sql import DataFrame

from adhorizon.operators.large_exports import inspect_parts
from adhorizon.operators.uploads import (
    Inspection,
    header_of,
    inspect,
    normalise_uploads,
)
from adhorizon.sources.csv_blocks import read_parts
from adhorizon.sources.uploads import has_text_column, is_large, with_text


def process_by_size(
    uploads: DataFrame,
    process_small: Callable[[DataFrame], DataFrame] = inspect,
    process_large: Callable[[Inspection], DataFrame] = attrgetter("files"),
) -> DataFrame:
    """Apply ``process_small`` to the text of small uploads and ``process_large`` to the inspection of large ones.

    The results are unioned by name, with missing columns filled with nulls.
    """
    if (
        has_text_column(uploads)
        or (large_uploads := uploads.filter(is_large())).isEmpty()
    ):
        return process_small(with_text(uploads))
    small_results = process_small(with_text(uploads.filter(~is_large())))
    return small_results.unionByName(
        process_large(inspect_parts(large_uploads, read_parts(large_uploads))),
        allowMissingColumns=True,
    )


def extract_upload_facts(
    uploads: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the facts of each loadable upload plus ``extra_columns``, which may include ``has_types``."""

    def to_facts(inspected: DataFrame) -> DataFrame:
        return normalise_uploads(
            inspected.withColumn("has_types", header_of("campaign_type").isNotNull()),
            extra_columns,
        )

    return process_by_size(
        uploads,
        lambda texts: to_facts(inspect(texts)),
        lambda inspection: to_facts(inspection.parts),
    )
