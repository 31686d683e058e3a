"""Short-term bucket size forecasts.

A bucket's size is modelled as flat, linear, compound, or cyclic (filling up and then being purged by a
retention policy). Each bucket uses the model with the lowest error on its own recent history. Fitting uses only
window functions and one aggregation per bucket, so it adds no shuffle beyond the one for the daily sizes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    median,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from bytetally.operators.usage import bucket_sizes, filter_by_date_range
from bytetally.schemas import BUCKET_KEY, DAY_COLUMN

# Validation horizon for trend models. If it equalled a cycle length, the flat model would appear to fit that cycle.
VALIDATION_DAYS = 5
# Cap on each day's validation error, so that glitches do not drive model selection.
MAX_VALIDATION_ERROR = 0.1
# Cycle models also repeat noise, so their validation error is multiplied by this factor.
CYCLE_PENALTY_FACTOR = 1.5
# The size at the origin is treated as a glitch if its relative error against the recent trend exceeds this.
GLITCH_ERROR, GLITCH_DAYS = 0.15, 5


@dataclass(frozen=True)
class ForecastSettings:
    """Lookback windows and limits for fitting the forecast models.

    Growth is estimated, and models are compared, over the last ``fit_days``. ``cycles`` lists the candidate
    retention periods in days; each is forecast from its last three periods. Compound growth is capped at
    ``max_daily_rate``, since faster growth is never sustained.
    """

    fit_days: int = 56
    cycles: Sequence[int] = (7, 14, 30)
    max_daily_rate: float = 0.1


def relative_error(predicted: Column, actual: Column) -> Column:
    """Return the absolute difference divided by the sum: 0 if exact, 1 at worst, null if either size is null."""
    return when(predicted == actual, 0.0).otherwise(
        F.abs(predicted - actual) / (predicted + actual)
    )


def _trend_predictions(level: Column, days_ahead: Column) -> dict[str, Column]:
    """Extrapolate ``level`` by ``days_ahead`` with each trend model, using the bucket's ``step`` and ``rate``."""
    return {
        "flat": level,
        "linear": level + greatest(col("step") * days_ahead, -level),
        "compound": level * exp(col("rate") * days_ahead),
    }


def _median_of_three(first: Column, second: Column, third: Column) -> Column:
    """Return the median of three values, or one of the non-null values if some are null."""
    return greatest(least(first, second), least(greatest(first, second), third))


def _fit_models(
    sizes: DataFrame, origin: date, settings: ForecastSettings
) -> DataFrame:
    """Return one row per bucket with the parameters of every model and the best model's name in ``model``."""
    size = col("size_gib")
    age = col("age")
    cycles = settings.cycles
    date_window = Window.partitionBy(*BUCKET_KEY).orderBy(age.desc())
    previous_size = F.lag(size).over(date_window)
    gap_days = F.lag(age).over(date_window) - age
    history = sizes.withColumn("age", datediff(lit(origin), DAY_COLUMN)).withColumns(
        {
            "step": (size - previous_size) / gap_days,
            "rate": log(try_divide(size, previous_size)) / gap_days,
        }
        | {
            f"before_{lag}": F.max(size).over(date_window.rangeBetween(-lag, -lag))
            for lag in {VALIDATION_DAYS, *cycles}
        }
    )
    # Use medians so that a bulk load or a purge is not mistaken for growth.
    is_recent = age < settings.fit_days
    bucket_window = Window.partitionBy(*BUCKET_KEY)
    medians = {
        name: median(when(is_recent, col(name))).over(bucket_window)
        for name in ("step", "rate")
    }
    history = history.withColumns(medians).fillna(0.0, list(medians))
    history = history.withColumn("rate", least("rate", lit(settings.max_daily_rate)))

    def validation_error(predicted: Column) -> Column:
        error = least(relative_error(predicted, size), lit(MAX_VALIDATION_ERROR))
        return coalesce(avg(when(is_recent & predicted.isNotNull(), error)), lit(1.0))

    trends = _trend_predictions(col(f"before_{VALIDATION_DAYS}"), lit(VALIDATION_DAYS))
    errors = {model: validation_error(predicted) for model, predicted in trends.items()}
    errors |= {
        f"cycle_{cycle}": CYCLE_PENALTY_FACTOR
        * validation_error(col(f"before_{cycle}"))
        for cycle in cycles
    }
    # Break ties in favour of the model listed first, which is the simpler one.
    ranking = (
        struct(errors[model], lit(index), lit(model).alias("model"))
        for index, model in enumerate(errors)
    )
    return history.groupBy(*BUCKET_KEY).agg(
        count("*").alias("observed_days"),
        F.max(when(age == 0, size)).alias("origin_gib"),
        median(when(age < GLITCH_DAYS, _trend_predictions(size, age)["linear"])).alias(
            "typical_gib"
        ),
        F.max("step").alias("step"),
        F.max("rate").alias("rate"),
        map_from_entries(
            collect_list(when(age < 3 * max(cycles), struct(age, size)))
        ).alias("by_age"),
        least(*ranking)["model"].alias("model"),
    )


def forecast_sizes(
    snapshots: DataFrame,
    origin: date,
    horizon_days: int = 14,
    min_observed_days: int = 28,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Forecast daily sizes after ``origin`` for each bucket observed on that date. Later snapshots are never read."""
    fitted = _fit_models(
        bucket_sizes(filter_by_date_range(snapshots, None, origin)), origin, settings
    )
    origin_size = col("origin_gib")
    typical_size = col("typical_gib")
    days_ahead = col("ahead")
    level = when(
        relative_error(origin_size, typical_size) > GLITCH_ERROR, typical_size
    ).otherwise(origin_size)

    forecasts = _trend_predictions(level, days_ahead)
    for cycle in settings.cycles:
        same_phase_sizes = (
            try_element_at("by_age", pmod(-days_ahead, lit(cycle)) + lag * cycle)
            for lag in range(3)
        )
        forecasts[f"cycle_{cycle}"] = coalesce(
            _median_of_three(*same_phase_sizes), forecasts["linear"]
        )
    predicted = coalesce(
        *(when(col("model") == model, value) for model, value in forecasts.items())
    )
    return (
        fitted.filter(
            origin_size.isNotNull() & (col("observed_days") >= min_observed_days)
        )
        .withColumn("ahead", explode(sequence(lit(1), lit(horizon_days))))
        .select(
            *BUCKET_KEY,
            date_add(lit(origin), days_ahead).alias("forecast_date"),
            predicted.alias("predicted_gib"),
            "origin_gib",
            "model",
        )
    )


def backtest(
    snapshots: DataFrame,
    origin: date,
    horizon_days: int = 14,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Join the forecast from ``origin`` to the ``actual_gib`` of each holdout day, which is null if unobserved."""
    holdout = filter_by_date_range(
        snapshots, origin + timedelta(days=1), origin + timedelta(days=horizon_days)
    )
    actual = bucket_sizes(holdout).withColumnsRenamed(
        {DAY_COLUMN: "forecast_date", "size_gib": "actual_gib"}
    )
    predicted = forecast_sizes(snapshots, origin, horizon_days, settings=settings)
    return predicted.join(actual, [*BUCKET_KEY, "forecast_date"], "left")


def backtest_errors(backtest_results: DataFrame) -> DataFrame:
    """Return one row with the mean holdout error of the forecast and of a naive no-change baseline."""
    actual = col("actual_gib")
    return backtest_results.agg(
        count(actual).alias("held_back_days"),
        avg(relative_error(col("predicted_gib"), actual)).alias("forecast_error"),
        avg(relative_error(col("origin_gib"), actual)).alias("no_change_error"),
    )
