"""Plans for forecasting, clustering and other models. Each fit writes and logs its evaluation metrics."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bytetally.models import baseline, clusters, forecast, idle, rates, segments, spikes
from bytetally.operators.usage import bucket_sizes, daily_usage
from bytetally.plans.cost import cost_at_historical_prices
from bytetally.plans.workspace import Workspace
from bytetally.schemas import BUCKET_KEY
from bytetally.sources.inputs import BILL, HISTORY
from bytetally.sources.scratch import write_report

log = logging.getLogger(__name__)


def _report_model_metrics(metrics_df: DataFrame, output_dir: str) -> None:
    log.info(
        "%s: %s", output_dir, write_report(metrics_df, output_dir).first().asDict()
    )


def size_level_segments(
    spark: SparkSession, data_dir: str, penalty: float = 0.5
) -> DataFrame:
    """Split each bucket's size history into piecewise-constant segments at its change points."""
    return segments.segment_size_history(
        bucket_sizes(HISTORY.read(spark, data_dir)), penalty
    )


def clipped_growth_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline daily growth per region and storage class, removing outliers by sigma clipping."""
    return baseline.sigma_clipped_baseline(
        baseline.daily_growth(daily_usage(HISTORY.read(spark, data_dir)))
    )


def bucket_size_forecast(
    spark: SparkSession,
    data_dir: str,
    origin: date = date(2025, 4, 16),
    fit_days: int = forecast.ForecastSettings.fit_days,
    cycles: Sequence[int] = forecast.ForecastSettings.cycles,
    max_daily_rate: float = forecast.ForecastSettings.max_daily_rate,
    work_dir: str | None = None,
) -> DataFrame:
    """Forecast each bucket's size for the two weeks after ``origin``, alongside the held-out actuals.

    Trends are fitted on the last ``fit_days`` days, with growth capped at ``max_daily_rate``. Retention
    ``cycles`` are extrapolated from their last three periods.
    """
    workspace = Workspace(spark, work_dir)
    settings = forecast.ForecastSettings(fit_days, cycles, max_daily_rate)
    predictions = forecast.backtest(
        HISTORY.read(spark, data_dir), origin, settings=settings
    )
    backtest_results = write_report(predictions, f"{workspace.reports}/forecast")
    _report_model_metrics(
        forecast.backtest_errors(backtest_results),
        f"{workspace.reports}/forecast_errors",
    )
    return backtest_results.select(
        *BUCKET_KEY, "forecast_date", "predicted_gib", "actual_gib"
    )


def idle_bucket_prediction(
    spark: SparkSession,
    data_dir: str,
    origin: date = date(2025, 3, 31),
    training_weeks: int = idle.DEFAULT_TRAINING_WEEKS,
    work_dir: str | None = None,
) -> DataFrame:
    """Predict each bucket's probability of staying unchanged for 30 days after ``origin``, alongside the outcome.

    The model is trained on all buckets, using one date from each of the last ``training_weeks`` weeks with known labels.
    """
    workspace = Workspace(spark, work_dir)
    predictions = idle.predict_idle(
        bucket_sizes(HISTORY.read(spark, data_dir)),
        origin,
        training_weeks=training_weeks,
    )
    _report_model_metrics(
        idle.prediction_errors(predictions),
        f"{workspace.reports}/idle_prediction_errors",
    )
    return predictions


def growth_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 6),
    weeks: int = 16,
    work_dir: str | None = None,
) -> DataFrame:
    """Cluster buckets by growth profile, and write the centroids and cluster sizes to a report."""
    workspace = Workspace(spark, work_dir)
    clustering = clusters.cluster_growth(
        HISTORY.read(spark, data_dir), first_day, weeks
    )
    write_report(clustering.centres, f"{workspace.reports}/cluster_centres")
    return clustering.members


def effective_rate_fit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit the effective price per GiB-month for each region and storage class from billing data."""
    workspace = Workspace(spark, work_dir)
    fit_result = rates.fit_rates(
        daily_usage(HISTORY.read(spark, data_dir)), BILL.read(spark, data_dir)
    )
    loss_cols = lit(fit_result.loss).alias("loss"), lit(
        fit_result.zero_rate_loss
    ).alias("zero_rate_loss")
    _report_model_metrics(
        spark.range(1, numPartitions=1).select(*loss_cols),
        f"{workspace.reports}/rate_fit_loss",
    )
    return fit_result.rates


def spend_spike_explanation(
    spark: SparkSession, data_dir: str, max_slices: int = 3
) -> DataFrame:
    """Detect spikes in total spend and attribute each to at most ``max_slices`` contributing slices."""
    return spikes.explain_spikes(cost_at_historical_prices(spark, data_dir), max_slices)
