"""Bootstrap percentiles of forecast totals, computed by a pandas UDF over two array columns."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from adhorizon.schema import SEED

RESAMPLES = 2000
MIN_POOL_SIZE = 5


def bootstrap_percentiles(
    points: Column | str,
    residuals: Column | str,
    horizons: Sequence[int],
    percentiles: Sequence[int],
    seed: int = SEED,
) -> Column:
    """Return percentiles of the resampled totals in horizon order, or null if there are too few residuals.

    Each resample adds a random residual to each daily point forecast, floors each day at 0 and sums them.
    All series share one seeded matrix of uniform samples, generated day by day, so results are
    independent of row order, partitioning, other series and the other requested horizons.
    """

    @F.pandas_udf("array<double>")
    def resample(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        uniform = np.random.default_rng(seed).random((max(horizons), RESAMPLES))
        day_indices = np.arange(len(uniform))[:, None]
        samples = np.empty_like(uniform)
        for batch_points, batch_residuals in batches:
            results = np.full(len(batch_residuals), None)
            pool_sizes = batch_residuals.map(len).to_numpy()
            for size in np.unique(pool_sizes[pool_sizes >= MIN_POOL_SIZE]):
                sample_indices = (uniform * size).astype(np.intp) + day_indices * size
                for row in np.flatnonzero(pool_sizes == size):
                    outcomes = np.maximum(
                        batch_points.iat[row][:, None] + batch_residuals.iat[row], 0.0
                    )
                    outcomes.take(sample_indices, out=samples, mode="clip")
                    totals = np.sort(
                        [samples[:horizon].sum(axis=0) for horizon in horizons]
                    )
                    results[row] = np.percentile(totals, percentiles, axis=1).T.ravel()
            yield pd.Series(results)

    return resample(points, residuals)
