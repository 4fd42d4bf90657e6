"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from adhorizon.runtime import configured, materialise

# Maximum number of hot keys to broadcast. Every other key holds at most 1 / HOT_KEYS of the rows.
HOT_KEYS = 10_000
# Number of rows of an Arrow batch converted to Python objects at a time.
SLICE_ROWS = 256
STAGING_WRITE_CONF = {
    # Once a result is staged to shared storage, its shuffle files only waste executor disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "11m",
    # Spark regenerates the plan description after every stage and retains the latest one for each query.
    "spark.sql.ui.explainMode": "simple",
    # Use a shuffled hash join instead of a sort-merge join when every partition of one side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


class CachedBroadcast:
    """A broadcast object of bounded size, pickled with its classes so executors don't need them installed.

    Each worker deserialises ``value`` once and caches it across tasks.
    """

    def __init__(self, spark: SparkSession, value: Any):
        self._box = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    @property
    def value(self) -> Any:
        """The broadcast object, deserialised on first access."""
        cache = self._box.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["packed"])
        return cache["value"]


def identity() -> Column:
    """Return the document key, ``struct(id, hash)``. It is never null, and duplicate rows share it even with a null id."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def stage_to_storage(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly materialise ``rows`` to shared storage, so they survive executor loss, and free their shuffle files."""
    with configured(rows.sparkSession, STAGING_WRITE_CONF):
        return materialise(rows, label)


def unused_column_name(rows: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``rows``."""
    return "_" * (max(map(len, rows.columns)) + 1)


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column, replacing any column of the same name."""
    temp_name = unused_column_name(rows)
    rows = rows.withColumn(temp_name, struct_col)
    return rows.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in rows.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def join_doc_column(
    docs: DataFrame, doc_results: DataFrame, column: str, doc_key: Column | None = None
) -> DataFrame:
    """Left-join ``column`` from ``doc_results`` onto ``docs``. Unmatched documents get null.

    ``doc_results`` must have at most one row per document key ``doc``.
    """
    join_key = unused_column_name(docs)
    keyed_docs = docs.withColumn(
        join_key, identity() if doc_key is None else doc_key
    ).drop(column)
    return keyed_docs.join(
        doc_results.select(F.col("doc").alias(join_key), column), join_key, "left"
    ).drop(join_key)


def join_counts_with_skew(
    rows: DataFrame,
    counts: DataFrame,
    join_keys: Sequence[str],
    size: str,
    merge: bool = False,
) -> DataFrame:
    """Inner-join skewed ``rows`` to ``counts``, which has one narrow row per key with its row count in column ``size``.

    A key is hot if it holds more than ``1 / HOT_KEYS`` of the rows, so there are fewer than ``HOT_KEYS``
    of them. Hot keys are broadcast to avoid shuffling their rows. Both inputs are read more than once and
    should be staged. ``merge`` forces a sort-merge join for the remaining keys, however small their files are.
    """
    join_keys, (total_rows,) = list(join_keys), counts.agg(F.sum(size)).first()
    hot_counts = counts.where(F.col(size) > (total_rows or 0) // HOT_KEYS)
    cold_rows = rows.join(
        F.broadcast(hot_counts.select(join_keys)), join_keys, "left_anti"
    )
    cold_rows = cold_rows.join(counts.hint("merge") if merge else counts, join_keys)
    return rows.join(F.broadcast(hot_counts), join_keys).unionByName(cold_rows)


def _slice_to_python(columns: Sequence[pa.Array], offset: int) -> list[list]:
    """Convert a slice of each column to Python objects. Arrays become NumPy arrays and structs become dicts."""
    return [
        column.slice(offset, SLICE_ROWS).to_numpy(zero_copy_only=False).tolist()
        for column in columns
    ]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting one slice at a time."""
    for batch in batches:
        for offset in range(0, len(batch), SLICE_ROWS):
            yield from zip(*_slice_to_python(batch.columns, offset))


def batched_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that calls it once per row, for logic that loops over a whole text.

    The UDF is marked non-deterministic only to stop the optimizer from inlining it into filters and evaluating it twice.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for offset in range(0, len(columns[0]), SLICE_ROWS):
            results.append(
                pa.array(
                    list(map(func, *_slice_to_python(columns, offset))), arrow_type
                )
            )
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, return_type).asNondeterministic()
