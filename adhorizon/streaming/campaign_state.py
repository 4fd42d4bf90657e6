"""Maintain daily campaign totals as keyed state, so that a batch loads only the campaigns it updates."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from adhorizon.operators.campaigns import CAMPAIGN_KEY
from adhorizon.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_TOTALS = ("n_rows", "spend", "revenue")
_FIELDS = ("day", *_TOTALS)


def pre_aggregate(
    rows: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum ``sum_cols`` per key within each Arrow batch to reduce hot-key skew before a stateful shuffle."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = (
                pa.table(batch)
                .group_by(list(keys), use_threads=False)
                .aggregate([(name, "sum") for name in sum_cols])
            )
            yield from sums.rename_columns(batch.column_names).to_batches()

    projected_rows = rows.select(*keys, *sum_cols)
    return projected_rows.mapInArrow(
        aggregate_batches, projected_rows.schema.toNullable()
    )


def _update_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new totals into the state: a matrix of doubles with a row per field and a column per day, in date order."""
    daily_totals = np.frombuffer(state.get[0] if state.exists else b"").reshape(
        len(_FIELDS), -1
    )
    for batch in batches:
        combined = np.hstack(
            [daily_totals, [batch[name].to_numpy(float) for name in _FIELDS]]
        )
        unique_days, day_indices = np.unique(combined[0], return_inverse=True)
        daily_totals = np.array(
            [
                unique_days,
                *(np.bincount(day_indices, values) for values in combined[1:]),
            ]
        )
    state.update((daily_totals.tobytes(),))
    yield pd.DataFrame([(*key, *daily_totals)], columns=[*CAMPAIGN_KEY, *_FIELDS])


def stream_updated_histories(rows: DataFrame) -> DataFrame:
    """Emit the full ``history`` of each campaign updated by a batch, given a stream of cleaned rows.

    A history lists ``date``, ``revenue``, ``spend`` and ``n_rows`` in date order. State for other
    campaigns is not read.
    """
    schema = ", ".join(
        [
            *(f"{name} string" for name in CAMPAIGN_KEY),
            *(f"{name} array<double>" for name in _FIELDS),
        ]
    )
    updates = (
        pre_aggregate(
            rows.withColumn("day", F.unix_date("date")), [*CAMPAIGN_KEY, "day"], _TOTALS
        )
        .groupBy(*CAMPAIGN_KEY)
        .applyInPandasWithState(
            _update_state, schema, "days binary", "append", GroupStateTimeout.NoTimeout
        )
    )
    day_expr = "struct(date_from_unix_date(int(own.day)) AS date, own.revenue, own.spend, bigint(own.n_rows) AS n_rows)"
    return updates.selectExpr(
        *CAMPAIGN_KEY,
        f"transform(arrays_zip({', '.join(_FIELDS)}), own -> {day_expr}) AS history",
    )
