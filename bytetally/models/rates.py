"""Estimate the effective price per GiB-month for each region and storage class from billing data.

The model is weighted non-negative least squares. One aggregation reduces the examples to the non-zero
entries of the normal equations, one per pair of rates that some project uses together. The sparse system is
solved on the driver, so the number of passes over the data does not depend on the rates.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    inline,
    sqrt,
    struct,
    xxhash64,
)

from bytetally.operators.billing import (
    filter_to_billed_months,
    monthly_bills,
    filter_storage_lines,
)
from bytetally.operators.spend import PROJECT_MONTH_KEY, with_gib_months
from bytetally.schemas import PRICE_COLUMN, PRICE_KEY
from bytetally.sources.scratch import materialize

# Maximum gap between the fitted and the optimal loss, as a fraction of the loss with all-zero rates.
TOLERANCE = 1e-7


class RateFit(NamedTuple):
    """The fitted rates, their loss, and the baseline loss with all-zero rates."""

    rates: DataFrame
    loss: float
    zero_rate_loss: float


def _build_examples(usage: DataFrame, billing_lines: DataFrame) -> DataFrame:
    """Return usage ``x`` and monthly bill ``y`` per project, month and price key.

    Both are divided by the square root of the project's total usage for that month.
    """
    billing_lines = filter_storage_lines(billing_lines)
    positive_usage = filter_to_billed_months(
        with_gib_months(usage), billing_lines
    ).filter(col("gib_months") > 0)
    monthly_usage = positive_usage.groupBy(*PROJECT_MONTH_KEY, *PRICE_KEY).agg(
        F.sum("gib_months").alias("gib_months")
    )
    billed_usage = monthly_usage.join(
        monthly_bills(billing_lines).filter(col("billed_usd") > 0),
        list(PROJECT_MONTH_KEY),
    )
    scale = sqrt(F.sum("gib_months").over(Window.partitionBy(*PROJECT_MONTH_KEY)))
    return billed_usage.select(
        *PROJECT_MONTH_KEY,
        *PRICE_KEY,
        (col("gib_months") / scale).alias("x"),
        (col("billed_usd") / scale).alias("y")
    )


class NormalEquations(NamedTuple):
    """Normal equations for usage ``A`` and bills ``y``: ``A'A`` in sparse COO format, ``A'y`` and ``y'y``."""

    rows: np.ndarray
    columns: np.ndarray
    cells: np.ndarray
    target: np.ndarray
    zero_rate_loss: float

    def times(self, rates: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product of ``A'A`` and ``rates``."""
        return np.bincount(
            self.rows, self.cells * rates[self.columns], len(self.target)
        )

    def loss(self, rates: np.ndarray) -> float:
        """Return the sum of squared errors for ``rates``."""
        return max(
            float(rates @ (self.times(rates) - 2 * self.target)) + self.zero_rate_loss,
            0.0,
        )


def solve_non_negative(equations: NormalEquations) -> np.ndarray:
    """Solve for non-negative rates whose loss is guaranteed to be within ``TOLERANCE`` of the optimum.

    Uses accelerated projected gradient descent (Beck and Teboulle, 2009). Usage is non-negative, so with the
    columns scaled to unit norm, the norm of the optimal solution is at most that of ``y``. This bounds the number
    of iterations, even with collinear columns, and by convexity gives a gradient-based early stopping criterion.
    """
    rows, columns, values, target, zero_rate_loss = equations
    norms = np.sqrt(np.bincount(rows, values * (rows == columns), len(target)))
    scaled = equations._replace(
        cells=values / (norms[rows] * norms[columns]), target=target / norms
    )
    lipschitz_bound = np.max(scaled.times(np.ones(len(target))), initial=1)

    current = lookahead = np.zeros(len(target))
    for step in range(math.ceil(2 * math.sqrt(lipschitz_bound / TOLERANCE))):
        gradient = scaled.times(lookahead) - scaled.target
        optimality_gap = 2 * (
            gradient @ lookahead
            + np.linalg.norm(np.minimum(gradient, 0)) * math.sqrt(zero_rate_loss)
        )
        if optimality_gap <= TOLERANCE * zero_rate_loss and (lookahead >= 0).all():
            return lookahead / norms
        projected = np.maximum(lookahead - gradient / lipschitz_bound, 0)
        current, lookahead = projected, projected + step / (step + 3) * (
            projected - current
        )
    return current / norms


def fit_rates(usage: DataFrame, billing_lines: DataFrame) -> RateFit:
    """Fit one rate per region and storage class so that each project's monthly usage best predicts its bill."""
    term = struct(xxhash64(*PRICE_KEY).alias("key"), *PRICE_KEY, "x")
    by_project_month = _build_examples(usage, billing_lines).groupBy(*PROJECT_MONTH_KEY)
    examples = materialize(
        by_project_month.agg(collect_list(term).alias("terms"), F.max("y").alias("y"))
    )

    terms = examples.select("terms", "y", inline("terms"))
    aggregations = count("*").alias("example_count"), F.sum(col("x") * col("y")).alias(
        "target"
    )
    key_stats = (
        terms.groupBy("key", *PRICE_KEY).agg(*aggregations).toArrow().sort_by("key")
    )
    term_pairs = terms.select("key", "x", explode("terms").alias("other"))
    gram_entries = term_pairs.groupBy("key", col("other.key").alias("other")).agg(
        F.sum(col("x") * col("other.x"))
    )
    row_keys, column_keys, values = (
        column.to_numpy() for column in gram_entries.toArrow().columns
    )

    rows, columns = (
        np.searchsorted(key_stats["key"].to_numpy(), keys)
        for keys in (row_keys, column_keys)
    )
    zero_rate_loss = examples.select(F.sum(col("y") ** 2)).first()[0] or 0.0
    equations = NormalEquations(
        rows, columns, values, key_stats["target"].to_numpy(), zero_rate_loss
    )
    solution = solve_non_negative(equations)
    fitted_rates = key_stats.select([*PRICE_KEY, "example_count"]).append_column(
        PRICE_COLUMN, [solution]
    )
    return RateFit(
        usage.sparkSession.createDataFrame(fitted_rates),
        equations.loss(solution),
        zero_rate_loss,
    )
