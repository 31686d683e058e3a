"""Collector health reports: run outcomes, failure causes and collection gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    lead,
    lit,
    max_by,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from bytetally.functions.choices import first_match
from bytetally.functions.times import utc_date
from bytetally.operators.usage import observation_day
from bytetally.schemas import DAY_COLUMN, RUN_KEY

NO_MESSAGE = "(no message)"


def _is_successful() -> Column:
    # A killed attempt has no exit code.
    return col("exit_code").eqNullSafe(0)


def summarize_runs(attempts: DataFrame) -> DataFrame:
    """Return one row per run. All tasks in a run do the same work, so a run succeeds if any attempt does."""
    is_successful = _is_successful()
    outcome = first_match(
        [
            (bool_or(is_successful & (col("attempt") == 0)), "first_try"),
            (bool_or(is_successful), "after_retry"),
        ],
        "failed",
    )
    return attempts.groupBy(*RUN_KEY).agg(
        count("*").alias("attempt_count"),
        count_if(~is_successful).alias("failed_attempts"),
        outcome.alias("outcome"),
        F.min(when(is_successful, col("finished_at"))).alias("succeeded_at"),
        max_by(
            "error_message", when(~is_successful, struct("started_at", "attempt_id"))
        ).alias("last_error"),
    )


def get_failed_runs(attempts: DataFrame) -> DataFrame:
    """Return the runs with no successful attempt."""
    return summarize_runs(attempts).filter(col("outcome") == "failed").select(*RUN_KEY)


def get_successful_runs(attempts: DataFrame) -> DataFrame:
    """Return the successful runs, with the start time of the first successful attempt as ``polled_at``."""
    return (
        attempts.filter(_is_successful())
        .groupBy(*RUN_KEY)
        .agg(F.min("started_at").alias("polled_at"))
    )


def summarize_failure_causes(attempts: DataFrame) -> DataFrame:
    """Count the affected, recovered and permanently failed runs per day and failure cause.

    A run's cause is the first line of its last error, with numbers masked so that similar errors group together.
    """
    error_signature = regexp_replace(
        substring_index("last_error", "\n", 1), "[0-9]+", "#"
    )
    day = utc_date("scheduled_at").alias("run_date")
    cause = coalesce(error_signature, lit(NO_MESSAGE)).alias("cause")
    is_failed = col("outcome") == "failed"
    runs_with_failures = summarize_runs(attempts).filter(col("failed_attempts") > 0)
    return runs_with_failures.groupBy(day, cause).agg(
        count("*").alias("run_count"),
        F.sum("failed_attempts").alias("failed_attempts"),
        count_if(~is_failed).alias("recovered_runs"),
        count_if(is_failed).alias("lost_runs"),
        count_distinct(when(is_failed, col("gcp_project"))).alias(
            "projects_with_lost_runs"
        ),
    )


def find_collection_gaps(snapshots: DataFrame, attempts: DataFrame) -> DataFrame:
    """Find each project's date ranges with no snapshots, and count the runs logged during them."""
    valid_snapshots = snapshots.filter(
        col("gcp_project").isNotNull() & col("observed_at").isNotNull()
    )
    day_after_history = valid_snapshots.select(
        date_add(utc_date(F.max("observed_at")), 1)
    ).scalar()
    observations = valid_snapshots.select(
        "gcp_project", observation_day(valid_snapshots)
    )
    runs = summarize_runs(attempts).select(
        "gcp_project", utc_date("scheduled_at").alias(DAY_COLUMN), "outcome"
    )
    daily_activity = (
        observations.unionByName(runs, allowMissingColumns=True)
        .groupBy("gcp_project", DAY_COLUMN)
        .agg(
            bool_or(col("outcome").isNull()).alias("is_observed"),
            count("outcome").alias("logged_runs"),
            count_if(col("outcome") == "failed").alias("failed_runs"),
        )
        .withColumn("horizon", day_after_history)
        .filter(col(DAY_COLUMN) < col("horizon"))
    )

    # Forward-fill the last observed day to group it with the unobserved days that follow.
    project_window = Window.partitionBy("gcp_project").orderBy(DAY_COLUMN)
    last_seen = F.max(when(col("is_observed"), col(DAY_COLUMN))).over(project_window)
    candidate_gaps = (
        daily_activity.withColumn("last_seen", last_seen)
        .filter(col("last_seen").isNotNull())
        .groupBy("gcp_project", "last_seen", "horizon")
        .agg(
            *(
                F.sum(when(col("is_observed"), 0).otherwise(col(name))).alias(name)
                for name in ("logged_runs", "failed_runs")
            )
        )
        .withColumn(
            "next_seen",
            lead("last_seen").over(
                Window.partitionBy("gcp_project").orderBy("last_seen")
            ),
        )
    )
    gap_end = date_sub(coalesce("next_seen", "horizon"), 1)
    return candidate_gaps.select(
        "gcp_project",
        date_add("last_seen", 1).alias("gap_start"),
        gap_end.alias("gap_end"),
        datediff(gap_end, "last_seen").alias("missing_days"),
        col("next_seen").isNull().alias("is_open"),
        "logged_runs",
        "failed_runs",
    ).filter(col("missing_days") > 0)
