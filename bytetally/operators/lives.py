"""Infer when usage keys start and end. The history records no deletions: a deleted key just stops appearing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    date_add,
    datediff,
    explode,
    first,
    lead,
    lit,
    when,
)

from bytetally.schemas import DAY_COLUMN, USAGE_KEY
from bytetally.sources.scratch import materialize

# Snapshots arrive late, so a usage key missing only from the history's last few days is not treated as ended.
DEFAULT_GRACE_DAYS = 3


def _summarize_usage_keys(usage: DataFrame) -> DataFrame:
    """Return one row per usage key with its ``project_first_day`` and ``project_next_day``.

    ``project_next_day`` is the project's first observed day after the key was last seen, if any.
    """
    # The set is bounded by the number of days, regardless of project size. Materializing it gives it its own
    # shuffle into the join, which lets adaptive query execution (AQE) split a large project's skewed partition.
    project_days = materialize(
        usage.groupBy("gcp_project").agg(collect_set(DAY_COLUMN).alias("days"))
    )
    last_seen_by_key = usage.groupBy(*USAGE_KEY).agg(
        F.max(DAY_COLUMN).alias("last_seen")
    )
    return last_seen_by_key.join(project_days.hint("merge"), "gcp_project").select(
        *USAGE_KEY,
        array_min("days").alias("project_first_day"),
        array_min(F.filter("days", lambda day: day > col("last_seen"))).alias(
            "project_next_day"
        ),
    )


def build_usage_timeline(
    usage: DataFrame,
    grace_days: int = DEFAULT_GRACE_DAYS,
    end_silent_projects: bool = False,
) -> DataFrame:
    """Convert daily usage to validity intervals, where ``until`` (exclusive) is the day of the next known size.

    A size stays valid across missed runs, and the last size stays valid to the end of the history. A usage
    key that never reappears while its project keeps reporting has ended: it gets a tombstone row (size 0,
    ``is_end``) on the project's next observed day. A project that stops reporting entirely may just have a
    broken collector; with ``end_silent_projects`` its keys also end, the day after they were last seen.

    ``project_first_day`` distinguishes data present when observation began from data added later.
    """
    usage = materialize(usage).filter(col(DAY_COLUMN).isNotNull())
    last_day = lit(usage.select(F.max(DAY_COLUMN)).first()[0]).cast("date")

    # A summary row has a null day, so it sorts first and the window propagates its values to the key's other rows.
    # A join would have to broadcast a table that grows with the number of keys, or shuffle all usage again.
    with_summary_rows = usage.filter(col("gcp_project").isNotNull()).unionByName(
        materialize(_summarize_usage_keys(usage)), allowMissingColumns=True
    )
    day_window = Window.partitionBy(*USAGE_KEY).orderBy(DAY_COLUMN)
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summary_columns = {
        name: first(name).over(running_window)
        for name in ("project_first_day", "project_next_day")
    }
    enriched = with_summary_rows.withColumns(
        summary_columns | {"next_day": lead(DAY_COLUMN).over(day_window)}
    ).filter(col(DAY_COLUMN).isNotNull())

    next_day = col("next_day")
    first_missing_day = coalesce(
        "project_next_day", when(lit(end_silent_projects), date_add(DAY_COLUMN, 1))
    )
    ended_on = when(
        next_day.isNull() & (datediff(last_day, DAY_COLUMN) > grace_days),
        first_missing_day,
    )
    intervals = enriched.withColumns(
        {"ended_on": ended_on, "until": coalesce(next_day, ended_on)}
    )

    is_end = col("is_end")
    end_flags = when(col("ended_on").isNull(), lit([False])).otherwise(
        lit([False, True])
    )
    return (
        intervals.withColumn("is_end", explode(end_flags))
        .withColumns(
            {
                DAY_COLUMN: when(is_end, col("ended_on")).otherwise(col(DAY_COLUMN)),
                "gibibytes": when(is_end, 0.0).otherwise(col("gibibytes")),
                "until": coalesce(when(~is_end, col("until")), date_add(last_day, 1)),
            }
        )
        .drop("ended_on", "next_day", "project_next_day")
    )
