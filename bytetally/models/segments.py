"""Change point detection: split each bucket's history into constant-level segments to date bulk loads and deletions."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    arrays_zip,
    col,
    collect_list,
    get,
    inline,
    lit,
    log1p,
    pandas_udf,
    sort_array,
    struct,
)

from bytetally.functions.units import BYTES_PER_GIB
from bytetally.schemas import BUCKET_KEY, DAY_COLUMN

# The solver is vectorized over this many series at a time, so that each matrix fits in the CPU cache.
_SERIES_PER_MATRIX = 256


def _optimal_change_points(values: Column, penalty: float) -> Column:
    """Return the segment boundaries ``[0, ..., n]`` that minimise squared error plus ``penalty`` per segment.

    Uses optimal partitioning (Jackson et al., 2005): the best segmentation of the first ``end`` values is
    the best segmentation of a shorter prefix plus one final segment. The helpers are nested so that they
    are serialized with the UDF, and executors do not need this package installed.
    """

    def find_last_segment_starts(matrix: np.ndarray) -> np.ndarray:
        num_series, length = matrix.shape
        prefix_sums = np.pad(matrix.cumsum(axis=1), ((0, 0), (1, 0)))
        # The sum of squares is the same for every segmentation, so a segment's cost reduces to -sum**2 / length.
        min_costs = np.zeros((num_series, length + 1))
        starts = np.zeros((num_series, length + 1), dtype=int)
        for end in range(1, length + 1):
            costs = min_costs[:, :end] - (
                prefix_sums[:, [end]] - prefix_sums[:, :end]
            ) ** 2 / np.arange(end, 0, -1)
            starts[:, end] = costs.argmin(axis=1)
            min_costs[:, end] = costs[np.arange(num_series), starts[:, end]] + penalty
        return starts

    def solve_chunk(chunk: pd.Series) -> list[list[int]]:
        matrix = np.zeros((len(chunk), chunk.map(len).max()))
        for row, series in zip(matrix, chunk):
            row[: len(series)] = series - series.mean()
        solutions = []
        for starts, series in zip(find_last_segment_starts(matrix), chunk):
            boundaries = [len(series)]
            while boundaries[-1] > 0:
                boundaries.append(starts[boundaries[-1]])
            solutions.append(boundaries[::-1])
        return solutions

    @pandas_udf("array<int>")
    def find_change_points(batch: pd.Series) -> pd.Series:
        chunks = (
            batch.iloc[offset : offset + _SERIES_PER_MATRIX]
            for offset in range(0, len(batch), _SERIES_PER_MATRIX)
        )
        return pd.Series(
            [boundaries for chunk in chunks for boundaries in solve_chunk(chunk)],
            dtype=object,
        )

    return find_change_points(values)


def segment_size_history(sizes: DataFrame, penalty: float = 0.5) -> DataFrame:
    """Split each bucket's observed days into the segments that best fit the logarithm of its size.

    A bucket has at most one value per calendar day, so each collected history is small regardless of data volume.
    """
    log_size = log1p(col("size_gib") * BYTES_PER_GIB).alias("level")
    histories = sizes.groupBy(*BUCKET_KEY).agg(
        sort_array(collect_list(struct(DAY_COLUMN, "size_gib", log_size))).alias("days")
    )
    segmented = histories.withColumn(
        "cuts", _optimal_change_points(col("days.level"), penalty)
    )

    segment_count = array_size("cuts") - 1
    bounds = arrays_zip(
        F.slice("cuts", 1, segment_count), F.slice("cuts", 2, segment_count)
    )
    segments = segmented.select(
        *BUCKET_KEY, "days", inline(bounds).alias("start", "end")
    )
    start, end = col("start"), col("end")
    total_gib = aggregate(
        F.slice("days", start + 1, end - start),
        lit(0.0),
        lambda acc, day: acc + day["size_gib"],
    )
    return segments.select(
        *BUCKET_KEY,
        get("days", start)[DAY_COLUMN].alias("start_date"),
        get("days", end - 1)[DAY_COLUMN].alias("end_date"),
        (end - start).alias("observed_days"),
        (total_gib / (end - start)).alias("mean_gib"),
    )
