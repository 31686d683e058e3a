"""Mix sources to target weights using capped water-filling and seeded resampling.

The sampling plan has one row per source: its number of full epochs, and a cutoff on the seeded hash (``draw``)
below which documents get one extra copy. Documents are never sorted or grouped, and sources are never collected.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_repeat,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from bytetally.llm.frames import unique_column_name
from bytetally.operators.skew import materialize_for_join
from bytetally.sources.scratch import materialize

# Each source's 63-bit cutoff is resolved in three passes: the top ten bits, the next ten, then the exact draw.
_CUTOFF_BIT_SHIFTS = (63, 53, 43, 0)
# Approximate number of documents past the cutoff considered for filling the remaining gap (less than one document).
_MAX_FILLER_CANDIDATES = 256


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``budget_share`` times the corpus size, with each source capped at ``max_epochs``."""

    budget_share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 42

    def __post_init__(self):
        if not (0 <= self.budget_share < math.inf and 0 < self.max_epochs < math.inf):
            raise ValueError(
                "need a finite budget_share of 0 or more and a finite, positive max_epochs"
            )


def water_fill(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's ``target`` size, given its ``source_size`` and non-negative ``weight``.

    The budget is allocated by weight. Sources that reach their cap are clamped, and the remainder is redistributed
    among the others until none exceeds its cap. If all sources are capped, the rest of the budget goes unused.
    """
    cap = col("source_size") * float(settings.max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        )
        corpus_size, capped_size, uncapped_weight = sources.agg(*sums).first()
        next_level = (
            (settings.budget_share * corpus_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(cap, weight * level))
        level = next_level


def _refine_cutoff(
    draws: DataFrame, plan: DataFrame, current_shift: int, next_shift: int
) -> DataFrame:
    """Advance each ``cutoff`` past the hash buckets that fit within ``missing``, and subtract their size from it."""
    group_cols = [name for name in plan.columns if name != "cutoff"]
    candidates = draws.join(materialize_for_join(plan), "source").filter(
        shiftright("draw", current_shift) == shiftright("cutoff", current_shift)
    )
    bucket = shiftleft(shiftright("draw", next_shift), next_shift).alias("cutoff")
    buckets = candidates.groupBy(*group_cols, bucket).agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("cutoff")
    ) - col("size")
    adjusted = buckets.withColumn("missing", col("missing") - preceding_size)
    return adjusted.filter("missing >= 0 AND missing < size").drop("size")


def _select_fillers(draws: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Return each ``cutoff`` with its ``fillers``: the draws from the cutoff on that best approximate ``missing``.

    The document at the cutoff would overshoot the target. Documents that fit are added greedily in draw order,
    and the closest selection seen is returned, even if its last document overshoots.
    """
    # Draws are uniformly distributed, so the hash range to search can be derived from the source's document count.
    is_candidate = (col("draw") - col("cutoff")).between(
        0, 2.0**63 * _MAX_FILLER_CANDIDATES / col("documents")
    )
    candidates = draws.join(materialize_for_join(cutoffs), "source").filter(
        is_candidate
    )
    sorted_candidates = sort_array(collect_list(struct("draw", "size"))).alias("line")
    grouped = candidates.groupBy("source", "cutoff", "missing").agg(sorted_candidates)

    def make_selection(gap: Column, selected_draws: Column) -> Column:
        return struct(gap.alias("gap"), selected_draws.alias("taken"))

    def update_selection(acc: Column, document: Column) -> Column:
        current, best = acc["fitting"], acc["best"]
        extended = make_selection(
            current["gap"] - document["size"],
            array_append(current["taken"], document["draw"]),
        )
        return struct(
            when(extended["gap"] >= 0, extended).otherwise(current).alias("fitting"),
            when(F.abs(extended["gap"]) < F.abs(best["gap"]), extended)
            .otherwise(best)
            .alias("best"),
        )

    initial = make_selection(col("missing"), array().cast("array<long>"))
    result = aggregate(
        "line",
        struct(initial.alias("fitting"), initial.alias("best")),
        update_selection,
    )
    return grouped.select("source", "cutoff", result["best"]["taken"].alias("fillers"))


def _build_sampling_plan(
    draws: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return each source's size, target, full ``epochs``, and the ``cutoff`` and ``fillers`` for its partial epoch."""
    sizes = draws.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sources = water_fill(
        materialize(sizes.join(weights, "source", "left").fillna({"weight": 0.0})),
        settings,
    )
    sources = sources.withColumn("wanted", F.round("target").cast("long"))

    remainders = sources.filter("source_size > 0").selectExpr(
        "source", "documents", "wanted % source_size AS missing"
    )
    cutoffs = remainders.filter("missing > 0").withColumn("cutoff", lit(0).cast("long"))
    for current_shift, next_shift in pairwise(_CUTOFF_BIT_SHIFTS):
        cutoffs = _refine_cutoff(draws, cutoffs, current_shift, next_shift)
    partial_epochs = _select_fillers(draws, cutoffs)
    epochs = expr("wanted DIV greatest(source_size, 1)").alias("epochs")
    return sources.select("source", "source_size", "target", epochs).join(
        partial_epochs, "source", "left"
    )


def with_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    sampling_key: Column,
    settings: MixSettings = MixSettings(),
    source_col: str = "source",
    output_col: str = "mix",
) -> DataFrame:
    """Add a struct with the source's ``source_size`` and ``target``, and the row's ``repeats`` in the mix.

    ``weights`` must contain the source column and ``weight``. Repeat counts within a source differ by at most
    one, and each source is within half a document of its target. ``sampling_key`` and the seed determine
    which rows get an extra copy, so results are deterministic regardless of partitioning.

    Null is a valid source. Sources without a finite, positive weight get no repeats; if a source has several
    weights, the largest is used. A null or negative size counts as 0. Rows with the same key are sampled as one
    document. An existing ``output_col`` is overwritten, and other columns pass through. Empty input gives empty output.
    """
    source = struct(col(source_col).alias("name"))
    draw = shiftrightunsigned(xxhash64(sampling_key, lit(settings.seed)), 1)
    doc_sizes = docs.select(
        source.alias("source"), draw.alias("draw"), greatest(size, lit(0)).alias("size")
    )
    draws = materialize(
        doc_sizes.groupBy("source", "draw").agg(
            F.sum("size").cast("long").alias("size")
        )
    )

    source_weights = weights.select(
        source.alias("source"), col("weight").cast("double")
    )
    valid_weights = source_weights.filter(
        (col("weight") > 0) & (col("weight") < math.inf)
    )
    plan = _build_sampling_plan(
        draws,
        valid_weights.groupBy("source").agg(F.max("weight").alias("weight")),
        settings,
    )

    plan_col = unique_column_name(docs, "plan")
    source_plan = col(plan_col)
    joined = docs.join(
        materialize_for_join(plan.select(struct("*").alias(plan_col))),
        source == source_plan["source"],
    )
    extra_copy = when(
        (draw < source_plan["cutoff"]) | array_contains(source_plan["fillers"], draw), 1
    ).otherwise(0)
    fields = {
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "repeats": source_plan["epochs"] + extra_copy,
    }
    mix = struct(*(value.alias(field) for field, value in fields.items()))
    return joined.withColumn(output_col, mix).drop(plan_col)


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    sampling_key: Column,
    settings: MixSettings = MixSettings(),
    source_col: str = "source",
) -> DataFrame:
    """Return the mixed dataset, emitting each row unchanged as many times as computed by ``with_mix``."""
    mix_col = unique_column_name(docs, "mix")
    mixed = with_mix(docs, weights, size, sampling_key, settings, source_col, mix_col)
    return mixed.withColumn(
        mix_col, explode(array_repeat(lit(0), col(mix_col)["repeats"].cast("int")))
    ).drop(mix_col)
