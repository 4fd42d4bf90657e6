"""Fit a trend, weekday seasonality and residual model to every series.

Each step depends on the previous one: trend line, then weekday medians, then residuals. All of them run
on the single row that holds a series' history, so fitting needs no shuffle, sort or Python UDF.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adhorizon.functions.arithmetic import array_sum, ratio
from adhorizon.functions.binding import built_once, evaluate_once, let
from adhorizon.functions.labels import relative_slope, trend_label
from adhorizon.functions.seasonality import (
    DAYS_IN_WEEK,
    clipped_ratios,
    normalise_to_unit_mean,
    split_by_weekday,
)
from adhorizon.schema import (
    ALL_CAMPAIGNS,
    ALL_TYPES,
    HISTORICAL_ROAS_RANGE,
    PERCENTILES,
    SERIES_KEY,
)

RESIDUAL_POOL_SIZE = 180
# With fewer spend days than this, the ROAS range falls back to the mean scaled by these factors.
MIN_ROAS_DAYS = 3
FALLBACK_ROAS_FACTORS = (0.7, 1.0, 1.3)

MODEL_PARAMETERS = (
    "n_obs",
    "last_date",
    "revenue_mean",
    "revenue_std",
    "spend_mean",
    "trend_slope",
    "seasonal_dow",
    "residual_pool",
    *HISTORICAL_ROAS_RANGE,
)


def _array_sum_sql(array_sql: str, term_sql: str) -> str:
    return f"aggregate({array_sql}, 0D, (total, day) -> total + {term_sql})"


def fit_trends(histories: DataFrame) -> DataFrame:
    """Add each series' summary statistics, least-squares fit of revenue on ``t``, and indexed ``days`` array."""
    stats = evaluate_once(
        histories,
        n_obs=F.expr("bigint(size(history))"),
        revenue_mean=F.expr(
            f"{_array_sum_sql('history', 'day.revenue')} / size(history)"
        ),
        days=F.expr(
            "transform(history, (day, t) -> struct(t, day.date, weekday(day.date) AS weekday, day.revenue))"
        ),
    )
    sum_of_products = _array_sum_sql(
        "days", "(day.t - (n_obs - 1) / 2) * (day.revenue - revenue_mean)"
    )
    sum_of_squares = _array_sum_sql("days", "pow(day.revenue - revenue_mean, 2)")
    slope = F.expr(
        f"IF(n_obs > 1, {sum_of_products} / ((pow(n_obs, 3) - n_obs) / 12), 0D)"
    )
    return evaluate_once(stats, trend_slope=slope).selectExpr(
        "*",
        "revenue_mean - trend_slope * (n_obs - 1) / 2 AS intercept",
        f"IF(n_obs > 1, sqrt({sum_of_squares} / (n_obs - 1)), 0D) AS revenue_std",
        f"{_array_sum_sql('history', 'day.spend')} / n_obs AS spend_mean",
        "element_at(history, -1).date AS last_date",
    )


def with_roas_range(histories: DataFrame) -> DataFrame:
    """Add ``n_spend_days`` and the exact, interpolated percentiles of ROAS over those days."""

    def percentile_sql(percent: int) -> str:
        rank = f"{percent / 100}D * (size(daily_roas) - 1)"
        lower, upper = (
            f"get(daily_roas, int({round_fn}({rank})))"
            for round_fn in ("floor", "ceil")
        )
        return f"coalesce({lower} + ({upper} - {lower}) * ({rank} % 1), 0D)"

    daily_roas = "sort_array(transform(filter(history, day -> day.spend > 0), day -> day.revenue / day.spend))"
    return histories.selectExpr("*", f"{daily_roas} AS daily_roas").selectExpr(
        "* EXCEPT (daily_roas)",
        "bigint(size(daily_roas)) AS n_spend_days",
        *(
            f"IF(size(daily_roas) >= {MIN_ROAS_DAYS}, {percentile_sql(percent)}, {factor}D * {percentile_sql(50)}) AS {name}"
            for name, percent, factor in zip(
                HISTORICAL_ROAS_RANGE, PERCENTILES, FALLBACK_ROAS_FACTORS, strict=True
            )
        ),
    )


def with_trend_label(df: DataFrame) -> DataFrame:
    """Add ``relative_slope`` and ``trend`` to fitted trends, models or their forecasts."""
    slope = F.col("trend_slope")
    mean = F.col("revenue_mean")
    return df.withColumns(
        {
            "relative_slope": relative_slope(slope, mean),
            "trend": trend_label(slope, mean),
        }
    )


def _weekday_ratios() -> Column:
    return clipped_ratios(
        split_by_weekday(F.col("days")), F.col("intercept"), F.col("trend_slope")
    )


@built_once
def _weekday_multipliers() -> Column:
    return normalise_to_unit_mean(_weekday_ratios())


def _with_seasonality(trends: DataFrame) -> DataFrame:
    return evaluate_once(trends, seasonal_dow=_weekday_multipliers())


def _decompose_day(day: Column) -> dict[str, Column]:
    trend = F.col("intercept") + F.col("trend_slope") * day["t"]
    multiplier = F.get("seasonal_dow", day["weekday"])
    fitted = F.greatest(trend * multiplier, F.lit(0.0))
    return {
        "trend_value": trend,
        "multiplier": multiplier,
        "fitted": fitted,
        "residual": day["revenue"] - fitted,
    }


def _is_in_residual_pool(day: Column) -> Column:
    return day["t"] >= F.col("n_obs") - RESIDUAL_POOL_SIZE


@built_once
def _residual_pool() -> Column:
    return F.transform(
        F.filter("days", _is_in_residual_pool),
        lambda day: _decompose_day(day)["residual"],
    )


def fit_models(histories: DataFrame) -> DataFrame:
    """Replace each series' ``history`` with the fitted model parameters needed for forecasting."""
    models = _with_seasonality(fit_trends(histories)).withColumn(
        "residual_pool", _residual_pool()
    )
    return with_roas_range(models).selectExpr(
        *histories.drop("history").columns, *MODEL_PARAMETERS
    )


def with_names(
    models: DataFrame, rows: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add the earliest name and type to each campaign model, and placeholder labels to each roll-up.

    ``rows`` can be facts or cleaned rows; passing cleaned rows avoids merging them first. Date and ``row_id``
    are packed into one numeric sort key, so that the full scan uses hash aggregation instead of a sort.
    """
    sort_key = F.expr(
        "CAST(unix_date(date) AS decimal(7)) * 100000000000000000000BD + row_id"
    )
    earliest_labels = (
        rows.groupBy(*scope, "campaign_id", "channel", "campaign_name", "campaign_type")
        .agg(F.min(sort_key).alias("order"))
        .groupBy(
            *scope,
            F.col("campaign_id").alias("series_id"),
            "channel",
            F.lit("campaign").alias("level"),
        )
        .agg(
            F.min(F.struct("order", "campaign_name", "campaign_type")).alias("earliest")
        )
    )
    return models.join(earliest_labels, [*scope, *SERIES_KEY], "left").selectExpr(
        *scope,
        *SERIES_KEY,
        f"coalesce(earliest.campaign_name, '{ALL_CAMPAIGNS}') AS campaign_name",
        f"coalesce(earliest.campaign_type, IF(level = 'channel', '{ALL_TYPES}', series_id)) AS campaign_type",
        *MODEL_PARAMETERS,
    )


def weekday_effects(trends: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per fitted trend and weekday, with its day count, clipped median ratio and multiplier."""
    weekday_stats = evaluate_once(trends, clipped_ratio=_weekday_ratios()).withColumns(
        {
            "n_days": F.transform(
                split_by_weekday(F.col("days")),
                lambda days: F.size(days).cast("bigint"),
            ),
            "multiplier": normalise_to_unit_mean(F.col("clipped_ratio")),
        }
    )
    effects = F.posexplode(F.arrays_zip("n_days", "clipped_ratio", "multiplier")).alias(
        "day_of_week", "effect"
    )
    return weekday_stats.select("*", effects).select(
        *scope, *SERIES_KEY, "day_of_week", "effect.*"
    )


def decompose(trends: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Decompose each fitted series into trend, weekday effect and residual, with one row per day."""
    day = F.col("day")
    return (
        _with_seasonality(trends)
        .withColumn("day", F.explode_outer("days"))
        .select(
            *scope,
            *SERIES_KEY,
            "day.date",
            "day.revenue",
            *(value.alias(name) for name, value in _decompose_day(day).items()),
            _is_in_residual_pool(day).alias("in_pool"),
        )
    )


def detect_anomalies(
    decomposed: DataFrame,
    scope: Sequence[str] = (),
    z_threshold: float = 3.0,
    min_days: int = 28,
    min_stddev: float = 0.01,
) -> DataFrame:
    """Return the days whose residual is more than ``z_threshold`` standard deviations from the series' mean residual.

    Series with fewer than ``min_days`` days or a residual standard deviation of at most ``min_stddev`` are skipped.
    """
    series_window = Window.partitionBy(*scope, *SERIES_KEY)
    stddev = F.stddev_samp("residual").over(series_window)
    is_eligible = (F.count("*").over(series_window) >= min_days) & (stddev > min_stddev)
    z_score = F.when(
        is_eligible,
        (F.col("residual") - F.avg("residual").over(series_window)) / stddev,
    )
    return (
        decomposed.select(
            *scope,
            *SERIES_KEY,
            "date",
            "revenue",
            "fitted",
            "residual",
            z_score.alias("z_score"),
        )
        .filter(F.abs("z_score") > z_threshold)
        .withColumn(
            "direction", F.when(F.col("z_score") > 0, "spike").otherwise("drop")
        )
    )


def _fit_deseasonalised_trend(multipliers: Column) -> Column:
    """Fit a least-squares line to revenue divided by its weekday multiplier, using the per-weekday sums."""
    n = F.col("n_obs").cast("double")
    total, moment = (
        array_sum(F.zip_with(sums, multipliers, lambda a, b: a / b))
        for sums in ("totals", "moments")
    )
    slope = ratio(moment, n * (n * n - 1) / 12)
    return F.struct(
        (total / n - slope * (n - 1) / 2).alias("intercept"), slope.alias("trend_slope")
    )


def refit_until_converged(
    trends: DataFrame,
    scope: Sequence[str] = (),
    tolerance: float = 0.001,
    max_iterations: int = 10,
) -> DataFrame:
    """Alternately refit the trend and weekday multipliers until no multiplier changes by more than ``tolerance``.

    Each series iterates independently within its own row, up to ``max_iterations`` times, so the whole
    fit takes a single pass over the data.
    """
    t_mean = (F.col("n_obs") - 1) / 2
    weekday_sums = evaluate_once(
        evaluate_once(trends, weekdays=split_by_weekday(F.col("days"))),
        totals=F.transform("weekdays", lambda days: array_sum(days["revenue"])),
        moments=F.transform(
            "weekdays",
            lambda days: array_sum(
                F.transform(days, lambda day: (day["t"] - t_mean) * day["revenue"])
            ),
        ),
    )

    def build_state(
        iteration: Column, converged: Column, trend: Column, multipliers: Column
    ) -> Column:
        return F.struct(
            iteration.alias("rounds"),
            converged.alias("converged"),
            trend.alias("line"),
            multipliers.alias("seasonal_dow"),
        )

    def iterate(prev_state: Column, iteration: Column) -> Column:
        def has_converged(multipliers: Column) -> Column:
            return (
                F.array_max(
                    F.zip_with(
                        multipliers,
                        prev_state["seasonal_dow"],
                        lambda a, b: F.abs(a - b),
                    )
                )
                <= tolerance
            )

        def update_state(trend: Column) -> Column:
            ratios = clipped_ratios(
                F.col("weekdays"), trend["intercept"], trend["trend_slope"]
            )
            return let(
                normalise_to_unit_mean(ratios),
                lambda multipliers: build_state(
                    iteration, has_converged(multipliers), trend, multipliers
                ),
            )

        return F.when(prev_state["converged"], prev_state).otherwise(
            let(_fit_deseasonalised_trend(prev_state["seasonal_dow"]), update_state)
        )

    initial_multipliers = F.array_repeat(F.lit(1.0), DAYS_IN_WEEK)
    initial_state = build_state(
        F.lit(0),
        F.lit(False),
        F.struct("intercept", "trend_slope"),
        initial_multipliers,
    )
    final_state = F.aggregate(
        F.sequence(F.lit(1), F.lit(max_iterations)), initial_state, iterate
    )
    return evaluate_once(weekday_sums, last=final_state).select(
        *scope,
        *SERIES_KEY,
        "last.rounds",
        "last.converged",
        "last.line.*",
        "last.seasonal_dow",
    )
