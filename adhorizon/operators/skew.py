"""Skew-resistant alternatives to joins and window functions for groups that may be too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 4096

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def _with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    return rows.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(SALT_BUCKETS)))


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **totals: AggregateSpec
) -> DataFrame:
    """Add group-level aggregates to each row, such as ``first=(F.min, "date")``. Keys must not be null.

    Groups are salted on the ``salt_by`` column and aggregated in two stages: per salt bucket, then across
    buckets. Each function must therefore be valid on its own partial results: ``sum``, ``min`` or ``max``.
    """
    salted = _with_salt(rows, salt_by)
    bucket_aggs = salted.groupBy(*keys, "salt").agg(
        *(func(value).alias(name) for name, (func, value) in totals.items())
    )
    group_window = Window.partitionBy(*keys)
    bucket_aggs = bucket_aggs.withColumns(
        {name: func(name).over(group_window) for name, (func, _) in totals.items()}
    )
    return salted.join(bucket_aggs, [*keys, "salt"]).drop("salt")


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join skewed ``rows`` to a ``lookup`` with few rows per key, replicating those for each salt bucket in use."""
    salted = _with_salt(rows, salt_by)
    salted_lookup = salted.select(*keys, "salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "salt"], "left").drop("salt")


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    buckets: Sequence[Column],
) -> DataFrame:
    """Add ``previous``, a skew-resistant ``lag`` of the non-null ``value`` within each group, sorted by ``order_by``.

    ``buckets`` split the sort order into contiguous ranges, from fine to coarse. Each pass resolves all
    rows but the first in each bucket. Only those first rows, each carrying its bucket's last value, share
    a window partition at the next coarser level. The final pass spans the whole group.
    """
    rows = rows.withColumns(
        {"last_value": value, "previous": F.when(F.lit(False), value)}
    )
    for bucket in (*buckets, F.lit(0)):
        resolved_salt = F.when(F.col("previous").isNotNull(), F.xxhash64(*order_by))
        window = Window.partitionBy(*keys, resolved_salt, bucket).orderBy(*order_by)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        rows = rows.withColumns(
            {
                "previous": F.coalesce("previous", F.lag("last_value").over(window)),
                "last_value": F.last("last_value").over(unbounded_window),
            }
        )
    return rows.drop("last_value")
