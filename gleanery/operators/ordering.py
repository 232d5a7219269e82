"""Row numbers and running aggregates without shuffling a whole group to one task.

A plain window sorts each group in a single task, and an unpartitioned window does so for the whole
table. These operators range-partition the rows into slices of similar size, run the window within each
slice, and adjust the result with one summary row per slice. Slice boundaries are sampled, but they only
affect load balancing, never the result. Columns sort ascending with nulls first.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    greatest,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from gleanery import settings
from gleanery.functions.expressions import constant
from gleanery.operators.staging import (
    checkpoint_with_metrics,
    prevent_pushdown,
    task_count,
)

_SAMPLES_PER_SLICE = 40


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows of a group, with mergeable partial results."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    value: Callable[[Sequence[str]], Column]


def total(amount: Column) -> RunningAggregate:
    """Sum `amount` over the preceding rows; 0 for a group's first row. `total(lit(1))` counts them."""
    zero = lit(0)
    return RunningAggregate(
        F.sum,
        lambda a, b: coalesce(a, zero) + coalesce(b, zero),
        lambda order_by: amount,
    )


def previous_row(*columns: str) -> RunningAggregate:
    """Select the previous row's sort columns and `columns` as a struct; null for the first row."""
    return RunningAggregate(
        F.max, greatest, lambda order_by: struct(*order_by, *columns)
    )


def previous_non_null_row(column: str) -> RunningAggregate:
    """Like `previous_row`, but select the nearest preceding row where `column` is not null."""
    return RunningAggregate(
        F.max,
        greatest,
        lambda order_by: when(col(column).isNotNull(), struct(*order_by, column)),
    )


def earliest_row(*columns: str) -> RunningAggregate:
    """Select the sort columns and `columns` of the group's first row as a struct; null for that row itself."""
    return RunningAggregate(F.min, least, lambda order_by: struct(*order_by, *columns))


def number_rows(
    rows: DataFrame, order_by: Sequence[str], name: str, reread: bool = False
) -> DataFrame:
    """Assign consecutive row numbers starting at 1. The output partitions follow the same order.

    `rows` is read several times, so it is checkpointed first. Set `reread` to skip the checkpoint when `rows`
    only selects from materialized data and is therefore deterministic and cheap to recompute.
    """
    sliced, _, num_slices = _assign_slices(rows, order_by, reread)
    sizes = dict(sliced.groupBy("_slice").count().collect()) if num_slices > 1 else {}
    offsets = constant(
        [0, *accumulate(sizes.get(index, 0) for index in range(num_slices))],
        "array<bigint>",
    )
    number = offsets[col("_slice")] + row_number().over(
        Window.partitionBy("_slice").orderBy(*order_by)
    )
    return (
        sliced.repartitionById(num_slices, "_slice")
        .withColumn(name, number)
        .drop("_slice")
        .sortWithinPartitions(name)
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows with the same `keys`."""
    sliced, boundaries, num_slices = _assign_slices(rows, [*keys, *order_by])
    frame = (Window.unboundedPreceding, -1)
    slice_window = (
        Window.partitionBy(*keys, "_slice").orderBy(*order_by).rowsBetween(*frame)
    )
    partials = {
        name: agg.aggregate(agg.value(order_by)) for name, agg in aggregates.items()
    }
    result = sliced.repartitionById(num_slices, "_slice").withColumns(
        {n: p.over(slice_window) for n, p in partials.items()}
    )
    if num_slices == 1:
        return result.withColumns(
            {n: agg.merge(lit(None), col(n)) for n, agg in aggregates.items()}
        ).drop("_slice")

    def is_boundary_group(index: Column) -> Column:
        return struct(*keys) == struct(
            *[get(boundaries, index)[name].alias(name) for name in keys]
        )

    # Only a group that contains a boundary can span slices, so there are at most two summaries per slice.
    spanning = sliced.where(
        is_boundary_group(col("_slice") - 1) | is_boundary_group(col("_slice"))
    )
    summaries = spanning.groupBy(*keys, "_slice").agg(
        *[partial.alias(name) for name, partial in partials.items()]
    )
    carry_window = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*frame)
    carry = struct(
        *[
            agg.aggregate(col(name)).over(carry_window).alias(name)
            for name, agg in aggregates.items()
        ]
    )
    # Join on a struct so that null group keys match.
    carry_lookup = broadcast(
        summaries.select(struct(*keys).alias("_group"), "_slice", carry.alias("_carry"))
    )
    return (
        result.withColumn("_group", struct(*keys))
        .join(carry_lookup, ["_group", "_slice"], "left")
        .withColumns(
            {
                name: agg.merge(col("_carry")[name], col(name))
                for name, agg in aggregates.items()
            }
        )
        .drop("_group", "_slice", "_carry")
    )


def _assign_slices(
    rows: DataFrame, order_by: Sequence[str], reread: bool = False
) -> tuple[DataFrame, Column, int]:
    """Return the checkpointed rows with a `_slice` column, the array of slice boundaries, and the slice count."""
    spark = rows.sparkSession
    rows, metrics = (
        (rows, {"size": rows.count()})
        if reread
        else checkpoint_with_metrics(rows, size=count("*"))
    )
    target_slices = min(
        task_count(spark),
        math.ceil(metrics["size"] / settings.MIN_SLICE_ROWS.get(spark)),
    )
    sort_key = struct(*order_by)
    split_points = []
    if target_slices > 1:
        fraction = min(1.0, target_slices * _SAMPLES_PER_SLICE / metrics["size"])
        sample = (
            rows.sample(fraction, seed=0).select(to_json(sort_key), *order_by).collect()
        )
        sample.sort(key=lambda row: [(value is not None, value) for value in row[1:]])
        split_points = [
            sample[len(sample) * index // target_slices][0]
            for index in range(1, target_slices)
            if sample
        ]
    boundaries = sort_array(
        from_json(
            lit(f"[{','.join(split_points)}]"), ArrayType(rows.select(*order_by).schema)
        )
    )
    # Binary search for the number of boundaries at or before the row. Each step references the previous one
    # three times, so without `prevent_pushdown` a pushed-down filter would triple in size with every step.
    sliced = rows.withColumn("_slice", lit(0))
    slice_id = col("_slice")
    for stride in (
        2**power for power in reversed(range(len(split_points).bit_length()))
    ):
        step = when(
            get(boundaries, slice_id + stride - 1) <= sort_key, slice_id + stride
        ).otherwise(slice_id)
        sliced = prevent_pushdown(sliced.withColumn("_slice", step), "_slice")
    return sliced, boundaries, len(split_points) + 1
