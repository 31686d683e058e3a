"""Monthly billing close: per-bucket statements that are immutable once their month is closed."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_sub, greatest, lit, when

from bytetally.functions.times import month_start, utc_date
from bytetally.schemas import BUCKET_KEY
from bytetally.sources.days import collect_distinct_days, build_day_filter
from bytetally.sources.scratch import materialize
from bytetally.sources.versioned_table import VersionedTable

log = logging.getLogger(__name__)

MONTH = "statement_month"
DEFAULT_DAYS_TO_CLOSE = 3


class UnbalancedStatementsError(RuntimeError):
    """Statements do not reconcile with the bill because a line in a closed month was added, changed or removed."""


class BillingStatements(VersionedTable):
    """Table of monthly statements. A month closes ``days_to_close`` days after it ends, at midnight UTC."""

    def __init__(
        self, spark: SparkSession, path: str, days_to_close: int = DEFAULT_DAYS_TO_CLOSE
    ):
        columns = f"""
            {MONTH} DATE, gcp_project STRING, bucket_name STRING, line_count BIGINT, charge_micros BIGINT,
            credit_micros BIGINT, adjustment_micros BIGINT, total_micros BIGINT, is_closed BOOLEAN
        """
        super().__init__(spark, path, columns, partition_by=MONTH)
        self.days_to_close = days_to_close

    def _post(self, lines: DataFrame) -> DataFrame:
        """Deduplicate billing lines and aggregate them by statement month and bucket.

        A line is posted to its usage month, or to ``open_month`` if the usage month was closed at export time.
        """
        open_month = month_start(date_sub(utc_date("export_time"), self.days_to_close))
        usage_month = month_start("usage_date")
        cost = col("cost_micros")
        is_late = usage_month < open_month

        def sum_cost_if(condition: Column) -> Column:
            return F.sum(when(condition, cost).otherwise(0))

        deduplicated = lines.select(
            "line_id", *BUCKET_KEY, "usage_date", "export_time", cost
        ).distinct()
        return deduplicated.groupBy(
            greatest(usage_month, open_month).alias(MONTH), *BUCKET_KEY
        ).agg(
            count("*").alias("line_count"),
            sum_cost_if(~is_late & (cost >= 0)).alias("charge_micros"),
            sum_cost_if(~is_late & (cost < 0)).alias("credit_micros"),
            sum_cost_if(is_late).alias("adjustment_micros"),
            F.sum(cost).alias("total_micros"),
            F.max(open_month).alias("open_month"),
        )

    def close(self, lines: DataFrame) -> None:
        """Update the statements from all billing lines to date, leaving already closed months unchanged.

        Nothing is published unless the closed and updated statements together reconcile with the bill.
        """
        closed_months = collect_distinct_days(self.read().filter("is_closed"), MONTH)
        posted = materialize(self._post(lines))
        first_open_month = posted.select(F.max("open_month")).scalar()
        updates = posted.filter(~build_day_filter(closed_months, MONTH)).withColumn(
            "is_closed", col(MONTH) < first_open_month
        )

        statements = self.read(closed_months).unionByName(updates.drop("open_month"))
        statement_totals = statements.agg(
            coalesce(F.sum("line_count"), lit(0)), F.sum("total_micros")
        ).first()
        bill_totals = (
            lines.select("line_id", "cost_micros")
            .distinct()
            .agg(count("*"), F.sum("cost_micros"))
            .first()
        )
        if statement_totals != bill_totals:
            raise UnbalancedStatementsError(
                f"lines and micros are {tuple(statement_totals)}, but {tuple(bill_totals)} in the bill"
            )
        self.replace(updates, set(self.days()) - set(closed_months))
        log.info(
            "published statements for %d billing lines; %d months were closed before",
            bill_totals[0],
            len(closed_months),
        )
