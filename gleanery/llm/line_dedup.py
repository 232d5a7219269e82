"""Remove exact and near-duplicate lines across a corpus, using only built-in Spark functions.

1. Compute a MinHash signature of each distinct line's character shingles and split it into LSH bands.
2. Compare the lines in each LSH bucket with the bucket's hub by exact Jaccard similarity.
3. Compare members still outside a bucket's main component with the rest of the bucket, skipping pairs that a
   parity bitmap proves to be below the threshold (Sandes et al., "Bitmap Filter", Information Systems 2020).
4. Merge verified edges by distributed union-find and keep the first occurrence in each connected component.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from random import Random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_union,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    encode,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    replace,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from gleanery.functions.expressions import let
from gleanery.llm import buckets
from gleanery.llm.text import has_word, split_lines
from gleanery.operators.graphs import connected_components
from gleanery.operators.joins import lookup_join, sparse_join
from gleanery.operators.staging import (
    checkpoint,
    checkpoint_with_metrics,
    prevent_pushdown,
)

_BITMAP_NUM_WORDS = 16
# UTF-32 uses four bytes per character, so a shingle can be sliced without scanning from the start of the line.
_CHAR_BYTES = 4
# Updating all running minima costs more than hashing, so batch several shingles into each row of the aggregation.
_SHINGLES_PER_ROW = 16
# With ten hashes expected below the ceiling, one minimum in 22,000 exceeds it, unless the line has repeated shingles.
_EXPECTED_HASHES_BELOW_CEILING = 10


@dataclass(frozen=True)
class LineDedupConfig:
    """Similarity threshold and MinHash LSH parameters for line deduplication.

    Lines match if their sets of `shingle_chars`-character shingles have a Jaccard similarity of at least
    `min_percent`. A pair with similarity s shares a bucket with probability 1 - (1 - s ** band_rows) ** bands:
    98.5% at 80% and 99.98% at 90%, regardless of line length. Exact duplicates are always found.
    """

    shingle_chars: int = 8
    min_percent: int = 80
    bands: int = 8
    band_rows: int = 4


def dedup_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate lines across `docs` (`doc_id`, `text`).

    Returns `doc_id`, the deduplicated `text`, `n_lines` and `removed_lines` for each input row.

    Lines are split on line feeds and numbered from 0. In each connected component of matching lines, the one with the
    smallest document id and line number is kept; `removed_lines` lists the line numbers of the others. Shingles are
    compared by their 64-bit hashes, and a line shorter than the shingle size is treated as a single shingle.

    Blank lines are always kept. A null text stays null and has no lines. Duplicate rows get the same result, and rows
    with a null id are left unchanged. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select("doc_id", "text")
    line_numbers = sort_array(collect_set("line_no")).alias("removed")
    annotated = lookup_join(
        texts,
        find_duplicate_lines(texts, config).groupBy("doc_id").agg(line_numbers),
        ["doc_id"],
        [],
    )
    removed = coalesce("removed", array().cast("array<int>"))

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), removed)
        return array_join(
            transform(retained_indices, lambda line_no: lines[line_no]), "\n"
        )

    text = col("text")
    deduped_text = when(isnull("removed"), text).otherwise(
        let(split_lines(text), rebuild_text)
    )
    n_lines = zeroifnull(
        octet_length(text) - octet_length(replace(text, lit("\n"))) + 1
    ).cast("bigint")
    return annotated.select(
        "doc_id",
        deduped_text.alias("text"),
        n_lines.alias("n_lines"),
        removed.alias("removed_lines"),
    )


def find_duplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return `doc_id` and `line_no` of each line `dedup_lines` removes, with its component's `first` occurrence."""
    lines = (
        docs.where("doc_id is not null")
        .select("doc_id", posexplode(split_lines(col("text"))).alias("line_no", "line"))
        .withColumn("node", xxhash64("line"))
    )
    signatures = _compute_signatures(lines.where(has_word(col("line"))), config)
    members = buckets.find_shared_buckets(signatures)
    exact_duplicates = signatures.where("copies > 1").selectExpr(
        "node", "false as compared"
    )
    candidate_nodes = (
        exact_duplicates.union(members.selectExpr("node", "true"))
        .groupBy("node")
        .agg(F.max("compared").alias("compared"))
    )
    # The checksum distinguishes lines whose 64-bit hashes collide.
    candidate_lines = sparse_join(
        lines, candidate_nodes, ["node"], ["doc_id", "line_no"]
    ).selectExpr(
        "doc_id",
        "line_no",
        "node",
        "crc32(line) as checksum",
        "if(compared, line, null) as line",
    )
    occurrences = checkpoint(candidate_lines)
    first_per_node = occurrences.groupBy("node").agg(
        F.min(struct("doc_id", "line_no", "checksum", "line")).alias("at")
    )
    distinct_lines = checkpoint(first_per_node.select("node", "at.*"))
    components = _find_components(
        members, distinct_lines.where("line is not null").select("node", "line"), config
    )

    node_roots = lookup_join(
        distinct_lines.drop("line"), components, ["node"], []
    ).withColumn("root", coalesce("root", "node"))
    first_per_component = node_roots.groupBy("root").agg(
        F.min(struct("doc_id", "line_no")).alias("first")
    )
    canonical_lookup = lookup_join(
        node_roots, first_per_component, ["root"], ["node"], "inner"
    ).select("node", "checksum", "first")
    annotated = lookup_join(
        occurrences.drop("line"),
        canonical_lookup,
        ["node", "checksum"],
        ["doc_id", "line_no"],
        "inner",
    )
    return annotated.where(struct("doc_id", "line_no") > col("first")).select(
        "doc_id", "line_no", "first"
    )


def _compute_signatures(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Compute and checkpoint `node`, `copies` and `buckets` for each distinct line.

    Long lines have small MinHash values. Capping hashes at a ceiling makes the minima much faster to find, because
    nearly every comparison then has the same outcome. The few lines with a capped minimum are recomputed uncapped.
    """
    signatures, metrics = checkpoint_with_metrics(
        _compute_min_hashes(lines, config, _EXPECTED_HASHES_BELOW_CEILING),
        missed=count_if(~col("exact")),
    )
    if metrics["missed"]:
        inexact_lines = sparse_join(
            lines,
            signatures.where("not exact").select("node"),
            ["node"],
            ["doc_id", "line_no"],
            "semi",
        )
        signatures = signatures.where("exact").union(
            checkpoint(_compute_min_hashes(inexact_lines, config))
        )
    return signatures.drop("exact")


def _compute_min_hashes(
    lines: DataFrame, config: LineDedupConfig, expected_below_ceiling: int | None = None
) -> DataFrame:
    """Return `node`, `copies` and `buckets` for each distinct line, and whether the buckets are `exact`.

    Each shingle is hashed once, to 32 bits. Each permutation multiplies that hash by its own random odd multiplier,
    modulo 2 ** 32, so bands miss independently even for lines with very few shingles.
    The ceiling is set so that, on average, `expected_below_ceiling` hashes per permutation fall below it.
    """
    utf32_line = col("wide")
    start = col("start")
    last_start = col("last")
    ceiling = col("ceiling")
    # Deduplicate first, so each signature is computed once and aggregating the minima needs no further shuffle.
    distinct_lines = lines.groupBy("node").agg(
        count("*").alias("copies"), F.min("line").alias("line")
    )
    encoded = distinct_lines.select(
        "node", "copies", encode("line", "UTF-32").alias("wide")
    )
    starts = sequence(lit(1), last_start, lit(_CHAR_BYTES * _SHINGLES_PER_ROW))
    ceiling_expr = (
        ceil(expected_below_ceiling * _CHAR_BYTES * 2**32 / last_start)
        if expected_below_ceiling
        else lit(2**32)
    )
    with_ceiling = encoded.withColumn(
        "last", _last_shingle_start(utf32_line, config)
    ).withColumn("ceiling", ceiling_expr)
    # Pad a line's last row by repeating its last shingle, which does not affect the minima.
    positions = [
        least(start + _CHAR_BYTES * i, last_start) for i in range(_SHINGLES_PER_ROW)
    ]
    hashes = {
        f"hash{i}": shiftrightunsigned(_hash_shingle(utf32_line, position, config), 32)
        for i, position in enumerate(positions)
    }
    # 31-bit multipliers keep the products from overflowing a bigint.
    multipliers = Random(0).sample(range(1, 2**31, 2), config.bands * config.band_rows)
    permuted = [
        ", ".join(f"({name} * {multiplier}L) & {2**32 - 1}" for name in hashes)
        for multiplier in multipliers
    ]
    min_hash_exprs = [F.expr(f"min(least(ceiling, {values}))") for values in permuted]
    min_hash_cols = [f"minimum{i}" for i in range(len(min_hash_exprs))]
    with _unchecked_arithmetic(lines.sparkSession):
        shingles = with_ceiling.withColumn("start", explode(starts)).withColumns(hashes)
        signatures = shingles.groupBy("node", "copies", "ceiling").agg(
            *[expr.alias(name) for expr, name in zip(min_hash_exprs, min_hash_cols)]
        )
    band_hashes = [
        xxhash64(lit(band), *min_hash_cols[band :: config.bands])
        for band in range(config.bands)
    ]
    is_exact = array_max(array(*min_hash_cols)) < ceiling
    return signatures.select(
        "node", "copies", array(*band_hashes).alias("buckets"), is_exact.alias("exact")
    )


@contextmanager
def _unchecked_arithmetic(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable ANSI mode to avoid the cost of overflow checks.

    This applies to transformations defined inside the context, regardless of when they run. They must not overflow.
    """
    ansi_enabled = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", False)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi_enabled)


def _find_components(
    members: DataFrame, lines: DataFrame, config: LineDedupConfig
) -> DataFrame:
    """Return the component `root` of each `node` connected to a smaller node through similar bucket members."""
    components = connected_components(
        _verify_pairs(buckets.star_edges(members).toDF("a", "b"), lines, config)
    )
    unresolved = buckets.find_unresolved_buckets(members, components)
    bitmaps = _build_bitmaps(
        lookup_join(lines, unresolved.select("node").distinct(), ["node"], [], "semi"),
        config,
    )
    spokes = lookup_join(unresolved, bitmaps, ["node"], [], "inner")
    centre_cols = ["node", "component", *bitmaps.columns[1:]]
    centres = spokes.where("component != lead").select(
        "bucket", *[col(c).alias(f"centre_{c}") for c in centre_cols]
    )
    bucket_pairs = lookup_join(
        spokes, centres, ["bucket"], ["node"], "inner", reread=True
    )

    # The Hamming distance between bitmaps is a lower bound on the symmetric difference of the shingle sets.
    hamming_distance = sum(
        bit_count(col(f"bits{i}").bitwiseXOR(col(f"centre_bits{i}")))
        for i in range(_BITMAP_NUM_WORDS)
    )
    min_difference = greatest(hamming_distance, F.abs(col("size") - col("centre_size")))
    scaled_limit = (100 - config.min_percent) * (col("size") + col("centre_size"))
    needs_comparison = (col("component") == col("lead")) | (
        col("component") < col("centre_component")
    )
    candidates = bucket_pairs.where(
        needs_comparison & ((100 + config.min_percent) * min_difference <= scaled_limit)
    )
    pairs = candidates.selectExpr("centre_node as a", "node as b").distinct()
    return buckets.merge_components(components, _verify_pairs(pairs, lines, config))


def _build_bitmaps(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return each `node` with its shingle set `size` and a parity bitmap in which each shingle toggles one bit."""
    shingles = lines.select(
        "node",
        explode(array_distinct(_shingle_hashes(col("line"), config))).alias("hash"),
    )
    word_index = pmod(shiftright("hash", 6), lit(_BITMAP_NUM_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(hash & 63))")
    bitmap_words = [
        bit_xor(when(word_index == i, bit_mask).otherwise(0)).alias(f"bits{i}")
        for i in range(_BITMAP_NUM_WORDS)
    ]
    return shingles.groupBy("node").agg(count("*").alias("size"), *bitmap_words)


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, config: LineDedupConfig
) -> DataFrame:
    """Return the node pairs (`a`, `b`) whose lines meet the Jaccard similarity threshold."""
    line_pairs = pairs = checkpoint(pairs)
    for side, other_side in ("ab", "ba"):
        # Only broadcast or shuffle lines that are referenced by a pair.
        referenced_lines = sparse_join(
            lines.toDF(side, f"line_{side}"),
            pairs.select(side).distinct(),
            [side],
            [],
            "semi",
        )
        line_pairs = lookup_join(
            line_pairs, referenced_lines, [side], [other_side], "inner", reread=True
        )
    shingle_cols = {
        f"of_{side}": _shingle_hashes(col(f"line_{side}"), config) for side in "ab"
    }
    with_shingles = prevent_pushdown(
        line_pairs.withColumns(shingle_cols), *shingle_cols
    )
    with_overlap = prevent_pushdown(
        with_shingles.withColumn(
            "shared", size(array_intersect("of_a", "of_b")).cast("bigint")
        ),
        "shared",
    )

    def meets_threshold(union_size: Column) -> Column:
        return 100 * col("shared") >= config.min_percent * union_size.cast("bigint")

    # Duplicate shingles can only inflate the upper bound, so most similar pairs pass without computing the exact union.
    max_union_size = size("of_a") + size("of_b") - col("shared")
    exact_union_size = size(array_union("of_a", "of_b"))
    return with_overlap.where(
        meets_threshold(max_union_size) | meets_threshold(exact_union_size)
    ).select("a", "b")


def _shingle_hashes(line: Column, config: LineDedupConfig) -> Column:
    def hash_shingles(utf32_line: Column) -> Column:
        starts = sequence(
            lit(1), _last_shingle_start(utf32_line, config), lit(_CHAR_BYTES)
        )
        return transform(starts, lambda start: _hash_shingle(utf32_line, start, config))

    return let(encode(line, "UTF-32"), hash_shingles)


def _last_shingle_start(utf32_line: Column, config: LineDedupConfig) -> Column:
    return greatest(length(utf32_line) - _CHAR_BYTES * config.shingle_chars + 1, lit(1))


def _hash_shingle(utf32_line: Column, start: Column, config: LineDedupConfig) -> Column:
    return xxhash64(substring(utf32_line, start, _CHAR_BYTES * config.shingle_chars))
