"""Per-key row selection. Each task pre-aggregates its own rows, so hot keys do not cause skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from gleanery.operators.joins import lookup_join, split_match_candidates
from gleanery.operators.staging import task_count


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`.

    `aggregates` are computed over all rows of the key and replace columns of the same name.
    """
    return _one_per_key(min_by, rows, keys, order_by, aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`. See `first_per_key`."""
    return _one_per_key(max_by, rows, keys, order_by, aggregates)


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible duplicates and rows whose key is guaranteed to be unique.

    Only key hashes are shuffled. The candidates can include false positives, so they must still be grouped by the
    actual keys. `rows` is read once here and once for each output, so checkpoint it first.
    """
    hashed = rows.withColumn("_hash", xxhash64(*keys))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    )
    candidates, unique_rows = split_match_candidates(hashed, duplicate_hashes)
    return candidates.drop("_hash"), unique_rows.drop("_hash")


def with_first_occurrence(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_columns: Sequence[str] = (),
    among: Column | None = None,
) -> DataFrame:
    """Link each duplicate to the first row with the same key. `order_by` must have no ties.

    Adds `original`, a struct of the first row's `order_by` and `extra_columns` values plus `copies`,
    the row count for the key. It is null for first occurrences and for rows excluded by the `among`
    predicate. Only possible duplicates are grouped and joined. `rows` is read several times.
    """
    is_eligible = lit(True) if among is None else among
    first = min_by(struct(*order_by, *extra_columns), struct(*order_by)).withField(
        "copies", count("*")
    )
    candidates, unique_rows = split_duplicate_candidates(rows, keys)
    originals = (
        candidates.where(is_eligible)
        .groupBy(*keys)
        .agg(first.alias("original"))
        .where("original.copies > 1")
    )
    is_later = struct(*order_by) > struct(
        *[col("original")[name].alias(name) for name in order_by]
    )
    original = when(
        is_eligible & col("original").isNotNull() & is_later, col("original")
    )
    joined = lookup_join(candidates, originals, keys, spread_by=order_by, reread=True)
    return joined.withColumn("original", original).unionByName(
        unique_rows, allowMissingColumns=True
    )


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first `n` rows for each key, with their 1-based `rank` and the key's `group_size`.

    Rows are ranked within salt buckets first, so only each bucket's top rows reach the key's final task.
    """
    by_salt = Window.partitionBy(
        *keys, pmod(xxhash64(*order_by), lit(task_count(rows.sparkSession)))
    )
    by_key = Window.partitionBy(*keys)
    local_top = rows.withColumns(
        {
            "rank": row_number().over(by_salt.orderBy(*order_by)),
            "group_size": count("*").over(by_salt),
        }
    ).where(col("rank") <= n)
    size = F.sum(when(col("rank") == 1, col("group_size"))).over(by_key)
    ranked = local_top.withColumn("group_size", size).withColumn(
        "rank", row_number().over(by_key.orderBy(*order_by))
    )
    return ranked.where(col("rank") <= n)


def _one_per_key(
    selector: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    payload = struct(
        *[name for name in rows.columns if name not in keys and name not in aggregates]
    )
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    selected = rows.groupBy(*keys).agg(
        selector(payload, struct(*order_by)).alias("_row"), *agg_exprs
    )
    return selected.select(*keys, "_row.*", *aggregates)
