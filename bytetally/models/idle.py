"""Predict which buckets will not change in the next month and are therefore safe to move to a colder class.

The features capture how often and how recently a bucket changed. The probability of staying idle is the smoothed
historical idle rate of buckets with the same features, so training is a single aggregation at any scale.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lag,
    lit,
    var_pop,
    when,
)

from bytetally.functions.choices import first_match
from bytetally.operators.skew import broadcast_if_small
from bytetally.schemas import BUCKET_KEY, DAY_COLUMN
from bytetally.sources.scratch import materialize

FEATURE_COLUMNS = ("activity", "quiet", "is_empty")
DEFAULT_TRAINING_WEEKS = 6
# Smoothing weight: beyond this many examples, a feature combination outweighs the prior for its activity level.
PRIOR_EXAMPLES = 20


def _build_examples(
    sizes: DataFrame, origins: Sequence[date], horizon_days: int, min_observed_days: int
) -> DataFrame:
    """Build point-in-time features and the ``stayed_idle`` label for each origin and each bucket observed on it."""
    size = col("size_gib")
    changes = sizes.withColumn(
        "changed",
        size != lag(size).over(Window.partitionBy(*BUCKET_KEY).orderBy(DAY_COLUMN)),
    )
    changes_by_origin = changes.withColumn("origin", explode(lit(list(origins))))

    age = datediff("origin", DAY_COLUMN)
    changed = col("changed")
    is_past = age >= 0
    in_horizon = age.between(-horizon_days, -1)
    past_changes = count_if(is_past & changed)
    changes_often = 3 * past_changes >= count_if(is_past)
    activity = first_match(
        [
            (past_changes == 0, "never"),
            (changes_often, "daily"),
            (past_changes <= 2, "rare"),
        ],
        "some",
    )
    idle_days = coalesce(F.min(when(is_past & changed, age)), F.max(age))
    recency = first_match(
        [(idle_days < 3, "no"), (idle_days < 14, "days"), (idle_days < 30, "weeks")],
        "months",
    )
    examples = changes_by_origin.groupBy(*BUCKET_KEY, "origin").agg(
        activity.alias("activity"),
        recency.alias("quiet"),
        F.max(when(age == 0, size == 0)).alias("is_empty"),
        when(
            count_if(in_horizon) >= min_observed_days,
            count_if(in_horizon & changed) == 0,
        ).alias("stayed_idle"),
    )
    return examples.filter(col("is_empty").isNotNull())


def _estimate_idle_probabilities(examples: DataFrame, origin: date) -> DataFrame:
    """Estimate ``idle_probability`` for each feature combination from the labelled examples before ``origin``."""
    label = when(col("origin") < origin, col("stayed_idle"))
    counts = examples.groupBy(*FEATURE_COLUMNS).agg(
        count(label).alias("known"), count_if(label).alias("idle")
    )
    activity_window = Window.partitionBy("activity")
    prior = (F.sum("idle").over(activity_window) + 0.5) / (
        F.sum("known").over(activity_window) + 1
    )
    smoothed_rate = (col("idle") + PRIOR_EXAMPLES * prior) / (
        col("known") + PRIOR_EXAMPLES
    )
    return counts.select(*FEATURE_COLUMNS, smoothed_rate.alias("idle_probability"))


def predict_idle(
    sizes: DataFrame,
    origin: date,
    horizon_days: int = 30,
    min_observed_days: int = 15,
    training_weeks: int = DEFAULT_TRAINING_WEEKS,
) -> DataFrame:
    """Return each bucket's ``idle_probability`` for the days after ``origin``, with the actual outcome if known.

    The training set is all buckets on ``training_weeks`` dates, one week apart. The latest date is a full
    horizon before the origin, so no snapshot after the origin leaks into a probability.
    """
    training_origins = [
        origin - timedelta(days=horizon_days, weeks=weeks)
        for weeks in range(training_weeks)
    ]
    examples = materialize(
        _build_examples(
            sizes, [origin, *training_origins], horizon_days, min_observed_days
        )
    )
    predictions = examples.filter(col("origin") == origin).join(
        broadcast_if_small(_estimate_idle_probabilities(examples, origin)),
        list(FEATURE_COLUMNS),
    )
    return predictions.select(*BUCKET_KEY, "idle_probability", "stayed_idle")


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout Brier score of the model and of always predicting the true idle rate."""
    label = col("stayed_idle").cast("double")
    return predictions.agg(
        count(label).alias("labelled_buckets"),
        avg(F.pow(col("idle_probability") - label, 2)).alias("prediction_error"),
        var_pop(label).alias("constant_error"),
    )
