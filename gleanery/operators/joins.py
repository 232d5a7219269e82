"""Skew-resistant many-to-one joins that never send all rows of a hot key to one task."""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from gleanery import settings
from gleanery.operators.staging import (
    checkpoint,
    checkpoint_with_metrics,
    is_materialized,
    row_bytes,
)

_SAMPLES_PER_PART = 100
# A lookup is broadcast on every iteration only if this many copies together fit within the broadcast threshold.
_USUAL_PASSES = 32
# Keys per 64-bit Bloom filter word. The false positive rate is 2% at the first density and 40% at the second.
_FEWEST_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 32
# Materialized rows do not change, so a lookup's size is measured once and cached for repeated joins.
_MEASURED_BYTES: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    reread: bool = False,
) -> DataFrame:
    """Join `rows` to a `lookup` with few rows per key. `how` is 'left', 'inner', 'semi' or 'anti'.

    The lookup is broadcast if its measured size is small enough. Otherwise a shuffle join is used, and each hot
    key is salted into as many buckets as it needs by hashing `spread_by`: columns that vary within a key.
    Leave `spread_by` empty to skip hot key detection when `rows` is not skewed.

    Detection takes a second pass over `rows`, so they are checkpointed first. Set `reread` to skip the
    checkpoint when recomputing them is cheaper.
    """
    lookup, can_broadcast = materialize_lookup(lookup)
    if can_broadcast:
        return rows.join(broadcast(lookup), list(keys), how)
    if rows.isStreaming or not spread_by:
        return rows.join(_prevent_broadcast(lookup), list(keys), how)
    if not reread and not is_materialized(rows):
        rows = checkpoint(rows)
    return _salted_join(rows, lookup, list(keys), spread_by, how)


def sparse_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an 'inner' or 'semi' `lookup_join` optimized for `rows` that rarely match and are cheap to recompute.

    If the lookup is too large to broadcast, a Bloom filter of its keys drops most unmatched rows before the shuffle.
    """
    if how not in ("inner", "semi"):
        raise ValueError(
            f"a sparse join keeps only matching rows, so it cannot be {how!r}"
        )
    lookup, can_broadcast = materialize_lookup(lookup)
    candidates = rows if can_broadcast else _apply_bloom_filter(rows, lookup, keys)
    return lookup_join(candidates, lookup, keys, spread_by, how, reread=True)


def iterative_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Run a left `lookup_join` optimized for loops that reuse the same materialized lookup.

    Data movement per iteration scales with `rows`, not the lookup. Unless the lookup is tiny, it is broadcast only
    when `rows` is at least as large. Otherwise a Bloom filter of the row keys prunes the lookup before the shuffle.
    """
    spark = rows.sparkSession
    lookup, _ = materialize_lookup(lookup)
    if _MEASURED_BYTES[lookup] * _USUAL_PASSES < settings.BROADCAST_BYTES.get(spark):
        return lookup_join(rows, lookup, keys, spread_by)
    rows, metrics = checkpoint_with_metrics(
        rows, count=F.count("*"), size=F.sum(row_bytes(rows))
    )
    if (metrics["size"] or 0) >= _MEASURED_BYTES[lookup]:
        return lookup_join(rows, lookup, keys, spread_by)
    pruned_lookup = _apply_bloom_filter(lookup, rows, keys, metrics["count"])
    if spread_by and metrics["count"] > settings.HOT_KEY_ROWS.get(spark):
        return _salted_join(rows, pruned_lookup, list(keys), spread_by, "left")
    return rows.join(pruned_lookup.hint("merge"), list(keys), "left")


def prefilter_by_keys(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Filter `rows` to the keys in `lookup` without a shuffle, with false positives if it is too large to broadcast."""
    lookup, can_broadcast = materialize_lookup(lookup)
    keys = lookup.columns
    return (
        rows.join(broadcast(lookup), keys, "semi")
        if can_broadcast
        else _apply_bloom_filter(rows, lookup, keys)
    )


def split_match_candidates(
    rows: DataFrame, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches for the keys in `lookup` and definite non-matches."""
    lookup, _ = materialize_lookup(lookup)
    keys = lookup.columns
    return _apply_bloom_filter(rows, lookup, keys), _apply_bloom_filter(
        rows, lookup, keys, how="anti"
    )


def materialize_lookup(lookup: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized lookup and whether its uncompressed size is below the broadcast threshold."""
    if lookup not in _MEASURED_BYTES:
        total_bytes = F.sum(row_bytes(lookup))
        if is_materialized(lookup):
            size = lookup.agg(total_bytes).first()[0]
        else:
            lookup, metrics = checkpoint_with_metrics(lookup, size=total_bytes)
            size = metrics["size"]
        _MEASURED_BYTES[lookup] = size or 0
    return lookup, _MEASURED_BYTES[lookup] < settings.BROADCAST_BYTES.get(
        lookup.sparkSession
    )


def asof_join(
    rows: DataFrame,
    history: DataFrame,
    key: str,
    day: str,
    valid_from: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join each row to the `history` row with the same key and the latest `valid_from` date on or before `day`.

    `history` must have one row per key and date. It is expanded to one row per calendar day, which turns
    the range join into an equi-join; its size per key is bounded by the date range.
    """
    next_valid_from = lead(valid_from).over(Window.partitionBy(key).orderBy(valid_from))
    periods = history.withColumn(
        "_until", coalesce(date_sub(next_valid_from, 1), valid_from)
    )
    daily_history = checkpoint(
        periods.withColumn("_day", explode(sequence(valid_from, "_until"))).drop(
            "_until"
        )
    )
    latest_dates = history.groupBy(key).agg(F.max(valid_from).alias("_day"))
    clamped = lookup_join(rows, latest_dates, [key], spread_by).withColumn(
        "_day", when(col(day) > col("_day"), col("_day")).otherwise(col(day))
    )
    return lookup_join(clamped, daily_history, [key, "_day"], spread_by).drop("_day")


def _apply_bloom_filter(
    rows: DataFrame,
    build_side: DataFrame,
    keys: Sequence[str],
    count: int | None = None,
    how: str = "semi",
) -> DataFrame:
    """Return all rows whose keys are in `build_side`, plus some false positives.

    `build_side` must have been measured by `materialize_lookup`, unless its row `count` is given.
    The filter is a table of 64-bit words in which each key sets two bits. It never exceeds the broadcast threshold.
    All rows pass if it would be too saturated to help, or if the key types, and therefore their hashes, differ.
    With `how` set to 'anti', returns the rows that do not pass.
    """
    max_keys = (
        _MEASURED_BYTES[build_side] // (8 * len(build_side.columns))
        if count is None
        else count
    )
    num_words = min(
        max_keys // _FEWEST_KEYS_PER_WORD + 1,
        settings.BROADCAST_BYTES.get(rows.sparkSession) // 16,
    )
    if (
        max_keys >= num_words * _MOST_KEYS_PER_WORD
        or rows.select(*keys).dtypes != build_side.select(*keys).dtypes
    ):
        return rows if how == "semi" else rows.limit(0)
    key_hash = xxhash64(*keys)

    def bit_mask(shift: int) -> Column:
        position = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), position)

    word = pmod(shiftright(key_hash, 12), lit(num_words))
    mask = bit_mask(0).bitwiseOR(bit_mask(6))
    bloom = build_side.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return rows.join(
        broadcast(bloom),
        (word == col("_word")) & (col("_bits").bitwiseAND(mask) == mask),
        how,
    )


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    rows_per_task = settings.HOT_KEY_ROWS.get(rows.sparkSession)
    key_hash = xxhash64(*keys)
    fraction = min(1.0, _SAMPLES_PER_PART / rows_per_task)
    sampled = rows.select(key_hash.alias("_key")).sample(fraction, seed=0)
    bucket_counts = sampled.groupBy("_key").agg(
        ceil(F.count("*") / (fraction * rows_per_task)).alias("_parts")
    )
    hot_keys, metrics = checkpoint_with_metrics(
        bucket_counts.where("_parts > 1"), keys=F.count("*")
    )
    if not metrics["keys"]:
        return rows.join(_prevent_broadcast(lookup), keys, how)
    # Safe to broadcast: at most about 16 bytes for every `rows_per_task` rows, or 80 MB for a trillion rows.
    hot_keys = broadcast(hot_keys)
    num_buckets = coalesce("_parts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, key_hash == col("_key"), "left")
            .withColumn("_salt", salt)
            .drop("_key", "_parts")
        )

    key_casts = {key: col(key).cast(rows.schema[key].dataType) for key in keys}
    salted = add_salt(rows, pmod(xxhash64(*spread_by), num_buckets))
    replicated = add_salt(
        lookup.withColumns(key_casts), explode(sequence(lit(0), num_buckets - 1))
    )
    return salted.join(_prevent_broadcast(replicated), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _prevent_broadcast(large: DataFrame) -> DataFrame:
    """Hint a sort-merge join only if Spark would auto-broadcast `large` based on its compressed size estimate."""
    estimated_bytes = int(
        large._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    broadcast_threshold = (
        large.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return large.hint("merge") if estimated_bytes <= broadcast_threshold else large
