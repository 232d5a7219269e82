"""Exact medians per group, avoiding Spark's built-in `median`, which holds a whole group in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from gleanery.operators.joins import lookup_join
from gleanery.operators.ordering import with_running_aggregates, total
from gleanery.operators.staging import checkpoint


def exact_medians(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the `median` and `value_count` of non-null values per key, averaging the middle two for even counts."""
    frequencies = (
        rows.where(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_times"))
    )
    histogram = checkpoint(frequencies)
    group_sizes = histogram.groupBy(*keys).agg(F.sum("_times").alias("value_count"))
    cumulative = with_running_aggregates(
        histogram, keys, [value_col], _below=total(col("_times"))
    )
    is_middle = col("value_count").between(
        2 * col("_below"), 2 * (col("_below") + col("_times"))
    )
    middle_values = lookup_join(
        cumulative, group_sizes, keys, spread_by=[value_col], how="inner"
    ).where(is_middle)
    return middle_values.groupBy(*keys, "value_count").agg(
        avg(value_col).alias("median")
    )
