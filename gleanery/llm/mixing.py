"""Mix data sources according to a curriculum of sampling weights that change during training.

Training time runs from 0 to 1. Integrating a source's weight over that interval gives its share of the budget, and
integrating up to a given time gives its cumulative word demand. Each source's documents are sampled in a random
order, repeated every epoch. Inverting the cumulative demand at a document's midpoint gives its position in training
time, and a range sort by position interleaves all sources in the scheduled proportions.

Only ids and sizes are shuffled until the final sort of the texts. A dominant source is split into slices to handle
skew, and the source table is never collected to the driver, so millions of sources are supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from gleanery.functions.expressions import constant, let
from gleanery.llm.text import WORD, text_or_empty
from gleanery.operators.joins import lookup_join
from gleanery.operators.ordering import number_rows, with_running_aggregates, total
from gleanery.operators.staging import checkpoint


@dataclass(frozen=True)
class MixBudget:
    """Word budget for a mix: `corpus_share` times the corpus size, with at most `max_epochs` passes over each source."""

    corpus_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Compute and checkpoint `doc_id`, `source` and the word count (`size`) of each document.

    A null text has size 0. Rows are deduplicated by id and source, keeping the largest size.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("bigint")
    return checkpoint(
        docs.groupBy("doc_id", "source").agg(F.max(word_count).alias("size"))
    )


def build_round_robin_schedule(
    doc_sizes: DataFrame, curves: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign weight `curves` to sources round-robin, with sources in code point order and nulls last."""
    sources = doc_sizes.select(
        col("source").isNull().alias("unnamed"), "source"
    ).distinct()
    curve_index = (col("rank") - 1) % len(curves)
    weights = constant([list(curve) for curve in curves], "array<array<double>>")[
        curve_index
    ]
    return number_rows(sources, ["unnamed", "source"], "rank").select(
        "source", weights.alias("weights")
    )


def plan_mix(
    doc_sizes: DataFrame, schedule: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Add `source_size`, the source's `target` and training `positions` to the output of `compute_document_sizes`.

    `schedule` has one row per `source` with its `weights`: non-negative values at evenly spaced times from 0 to 1,
    linearly interpolated. A single value is a constant weight. Any budget a source cannot fill within `max_epochs`
    is redistributed to the others by weight. Each source ends within half a document of its target.

    Null is treated as a regular source. Sources without weights and documents without words are never sampled.
    The plan is deterministic for a given input and seed, regardless of partitioning. Empty input produces empty output.
    """
    # Wrap the source in a struct to get a null-safe join key.
    keyed = doc_sizes.withColumn("key", struct("source"))
    curves = schedule.select(
        struct("source").alias("key"), _knots(col("weights")).alias("knots")
    )
    sources = (
        keyed.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(curves, "key", "left")
    )
    sources = _with_targets(
        checkpoint(sources.withColumn("areas", _cumulative_areas(col("knots")))), budget
    )

    with_sort_key = keyed.withColumn("lot", xxhash64("doc_id", lit(budget.seed)))
    with_offsets = with_running_aggregates(
        with_sort_key, ["source"], ["lot", "doc_id"], ahead=total(col("size"))
    )
    epochs = sequence(lit(0), lit(budget.max_epochs - 1))
    midpoints = transform(
        epochs,
        lambda epoch: epoch * col("source_size") + col("ahead") + col("size") / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled_midpoints, lambda midpoint: _inverse_cdf(midpoint / col("target"))
    )
    plan = lookup_join(with_offsets, sources, ["key"], ["doc_id"], "inner").withColumn(
        "positions", positions
    )
    return checkpoint(
        plan.select("doc_id", "source", "size", "source_size", "target", "positions")
    )


def assign_training_steps(plan: DataFrame) -> DataFrame:
    """Return one row per sample, range-sorted: `doc_id`, `source`, `size`, `epoch`, `position` and a 1-based `step`."""
    samples = plan.select(
        "doc_id", "source", "size", posexplode("positions").alias("epoch", "position")
    )
    return number_rows(samples, ["position", "source", "doc_id"], "step")


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of `docs`, with all columns, as many times as `plan` samples it, range-sorted by position."""
    join_key = struct("doc_id", "source").alias("document")
    sampled = plan.where("size(positions) > 0").select(join_key, "positions")
    sampled_docs = lookup_join(
        docs.select(join_key, struct("*").alias("row")),
        sampled,
        ["document"],
        [],
        "inner",
    )
    return (
        sampled_docs.withColumn("position", explode("positions"))
        .orderBy("position", "document")
        .select("row.*")
    )


def _knots(weights: Column) -> Column:
    values = transform(
        weights, lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    return when(size(weights) == 1, concat(values, values)).when(
        size(weights) > 1, values
    )


def _cumulative_areas(knots: Column) -> Column:
    """Integrate the weight from time 0 to each knot by the trapezoid rule, which is exact for piecewise linear curves."""

    def integrate_to_knot(weight: Column, index: Column) -> Column:
        weight_sum = aggregate(
            F.slice(knots, 1, index + 1), lit(0.0), lambda acc, x: acc + x
        )
        return (weight_sum - (knots[0] + weight) / 2) / (size(knots) - 1)

    return transform(knots, integrate_to_knot)


def _inverse_cdf(fraction: Column) -> Column:
    """Return the time at which a source reaches `fraction` of its total demand. The CDF is quadratic between knots."""
    knots, areas = col("knots"), col("areas")
    num_segments = size(knots) - 1
    target_area = fraction * element_at(areas, -1)

    def solve_in_segment(segment: Column) -> Column:
        remaining_area = (target_area - areas[segment]) * num_segments
        start_weight = knots[segment]
        weight_at_target = sqrt(
            greatest(
                start_weight * start_weight
                + 2 * (knots[segment + 1] - start_weight) * remaining_area,
                lit(0.0),
            )
        )
        return (
            segment
            + coalesce(
                try_divide(2 * remaining_area, start_weight + weight_at_target),
                lit(0.0),
            )
        ) / num_segments

    return let(
        size(
            F.filter(
                F.slice(areas, 2, num_segments - 1), lambda area: area < target_area
            )
        ),
        solve_in_segment,
    )


def _with_targets(sources: DataFrame, budget: MixBudget) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    weight = coalesce(element_at("areas", -1), lit(0.0))
    capacity = (budget.max_epochs * col("source_size")).cast("double")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (level * weight >= capacity)
        remaining_budget = budget.corpus_share * F.sum("source_size") - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level * (1 + 1e-12):
            return sources.withColumn("target", least(level * weight, capacity))
        level = next_level
