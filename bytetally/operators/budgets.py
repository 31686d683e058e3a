"""Compare spend against budgets, which may be revised at any time."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from bytetally.functions.times import month_start, utc_date
from bytetally.operators.spend import PROJECT_MONTH_KEY
from bytetally.schemas import DAY_COLUMN


def _latest_daily_budgets(budgets: DataFrame) -> DataFrame:
    """Return the latest valid ``budget`` revision set on each day, per project and month."""
    amount = col("amount_usd")
    valid_budgets = budgets.filter(
        col("gcp_project").isNotNull() & (amount >= 0) & (amount < math.inf)
    )
    dated_budgets = valid_budgets.withColumns(
        {"usage_month": month_start("budget_month"), DAY_COLUMN: utc_date("set_at")}
    )
    latest_revision = F.max(struct("set_at", "budget_id", amount.alias("budget_usd")))
    return dated_budgets.groupBy(*PROJECT_MONTH_KEY, DAY_COLUMN).agg(
        latest_revision.alias("budget")
    )


def budget_alerts(month_to_date: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return, per project and month, the first day on which projected spend exceeded that day's budget.

    ``exceeded_date`` is the first day on which actual spend exceeded it. A budget takes effect on the day it
    is set, so a later increase does not retract an alert. Revisions are unioned with spend and forward-filled,
    which finds each day's budget without a range join.
    """
    daily_spend = month_to_date.withColumn("usage_month", month_start(DAY_COLUMN))
    effective_budget = F.max("budget").over(
        Window.partitionBy(*PROJECT_MONTH_KEY).orderBy(DAY_COLUMN)
    )
    timeline = daily_spend.unionByName(
        _latest_daily_budgets(budgets), allowMissingColumns=True
    ).withColumn("budget", effective_budget)

    budget_usd = col("budget.budget_usd")
    alert = struct(
        col(DAY_COLUMN).alias("alert_date"),
        "budget.budget_id",
        budget_usd,
        "month_to_date_usd",
        "projected_month_usd",
    )
    monthly_alerts = timeline.groupBy("gcp_project", "usage_month").agg(
        F.min(when(col("projected_month_usd") > budget_usd, alert)).alias("alert"),
        F.min(when(col("month_to_date_usd") > budget_usd, col(DAY_COLUMN))).alias(
            "exceeded_date"
        ),
    )
    return monthly_alerts.filter("alert IS NOT NULL").select(
        "gcp_project", "usage_month", "alert.*", "exceeded_date"
    )
