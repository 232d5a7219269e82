"""Detect near-duplicate documents using one-permutation MinHash, LSH banding and star-graph candidate edges.

1. Hash each shingle once and assign it to one bin of the signature. Fill empty bins by optimal
   densification (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", ICML 2017).
2. Collapse documents with identical shingle sets into one node, so exact duplicates add no comparisons.
3. Bucket nodes by band, and compare each with its bucket's hub on the full shingle sets.
4. Make each member still outside its bucket's main component the centre of a new star.

Stars are compared in tiles of bounded size, and each tile emits only verified edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from gleanery.llm import arrays, buckets
from gleanery.llm.arrays import Batches
from gleanery.operators.graphs import connected_components
from gleanery.operators.joins import lookup_join, sparse_join
from gleanery.operators.staging import checkpoint

_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `min_percent`. A pair with similarity s shares no bucket with probability (1 - s ** band_rows) ** bands:
    two in a million at 75% and five in a billion at 80%. `tile_shingles` limits memory per task and does not
    affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    band_rows: int = 5
    tile_shingles: int = 100_000


def find_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs` (`doc_id`, `text`).

    Texts are ASCII-lowercased and split on ASCII whitespace. `component_id` is the smallest id in the connected
    component of matching documents, and that document is marked `kept`. Shingles are compared by their 64-bit hashes.

    A text shorter than the shingle size is treated as a single shingle. Null or blank texts have no shingles and never
    match. Duplicate rows get the same result. Rows with a null id never match and are always kept. Other columns
    are ignored, and empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    signatures = checkpoint(_compute_signatures(texts, config))
    eligible = signatures.where("n_shingles > 0 and doc_id is not null")
    digest_groups = checkpoint(
        eligible.groupBy("digest").agg(
            F.min("doc_id").alias("node"), count("*").alias("copies")
        )
    )
    nodes = lookup_join(
        eligible.withColumnRenamed("doc_id", "node"),
        digest_groups,
        ["digest", "node"],
        [],
        "inner",
    )
    components = _find_components(
        buckets.find_shared_buckets(
            checkpoint(nodes.select("node", "buckets", "copies"))
        ),
        texts,
        config,
    )

    duplicate_groups = lookup_join(digest_groups, components, ["node"], []).where(
        "copies > 1 or root is not null"
    )
    canonical_lookup = duplicate_groups.select(
        "digest", coalesce("root", "node").alias("first")
    )
    annotated = lookup_join(
        signatures.drop("buckets"), canonical_lookup, ["digest"], ["doc_id"]
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("first", "doc_id"))
    is_canonical = component_id.eqNullSafe(col("doc_id"))
    return annotated.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep only the canonical document of each `find_near_duplicates` component, preserving all columns."""
    duplicate_ids = (
        find_near_duplicates(docs, config).where("not kept").select("doc_id")
    )
    return lookup_join(docs, duplicate_ids, ["doc_id"], [], "anti").to(docs.schema)


def _find_components(
    members: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the component `root` of each `node` connected to a smaller node through similar bucket members."""
    member_ids = members.select(col("node").alias("doc_id")).distinct()
    shingle_table = checkpoint(
        _build_shingle_table(
            sparse_join(texts, member_ids, ["doc_id"], [], "semi"), config
        )
    )
    stars = members.selectExpr(
        "hub as star", "node", "node as component", "node = hub as is_centre"
    ).distinct()
    components = connected_components(
        _find_verified_edges(stars, shingle_table, config)
    )

    # Buckets with the same `lead` mostly contain the same nodes, so compare them together instead of once per band.
    unresolved = checkpoint(
        buckets.find_unresolved_buckets(members, components)
        .select("lead", "node", "component")
        .distinct()
    )
    candidates = lookup_join(
        unresolved,
        _prune_candidates(unresolved, shingle_table, config),
        ["node"],
        [],
        "semi",
    )
    stars = candidates.selectExpr(
        "lead as star", "node", "component", "component != lead as is_centre"
    )
    return buckets.merge_components(
        components, _find_verified_edges(stars, shingle_table, config)
    )


def _prune_candidates(
    nodes: DataFrame, shingle_table: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the nodes that share enough shingles with other components to possibly meet the similarity threshold.

    This prunes, in linear time, the many documents that share buckets only because of a common passage.
    """
    node_sets = sparse_join(
        shingle_table, nodes.select("node", "component").distinct(), ["node"], []
    )
    node_shingles = node_sets.select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = (
        node_shingles.groupBy("shingle")
        .agg((F.min("component") < F.max("component")).alias("common"))
        .where("common")
    )
    overlaps = lookup_join(
        node_shingles,
        shared_shingles.select("shingle"),
        ["shingle"],
        ["node"],
        "semi",
        reread=True,
    )
    overlap_counts = overlaps.groupBy("node", "size").count()
    return overlap_counts.where(
        100 * col("count") >= config.min_percent * col("size")
    ).select("node")


def _find_verified_edges(
    stars: DataFrame, shingle_table: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return component edges (`a`, `b`) where a centre is similar to another node of the same `star`.

    A star's centres and nodes are each partitioned into blocks. Each tile compares one centre block with one node block.
    """
    star_members = checkpoint(
        lookup_join(stars, shingle_table.select("node", "size"), ["node"], [], "inner")
    )

    def count_blocks(size: Column) -> Column:
        return ceil(F.sum(size) / config.tile_shingles)

    grids = star_members.groupBy("star").agg(
        count_blocks(when(col("is_centre"), col("size"))).alias("height"),
        count_blocks(col("size")).alias("width"),
    )
    height = col("height")
    width = col("width")
    node_hash = xxhash64("node")

    def assign_tile(row: Column, column: Column, as_centre: bool) -> Column:
        return struct(
            xxhash64("star", row, column).alias("tile"),
            lit(as_centre).alias("as_centre"),
        )

    spoke_tiles = transform(
        sequence(lit(0), height - 1),
        lambda row: assign_tile(row, pmod(node_hash, width), False),
    )
    centre_tiles = transform(
        sequence(lit(0), width - 1),
        lambda column: assign_tile(pmod(node_hash, height), column, True),
    )
    assignments = lookup_join(
        star_members, grids.where("height > 0"), ["star"], ["node"], "inner"
    ).select(
        "node",
        "component",
        when(col("is_centre"), concat(centre_tiles, spoke_tiles))
        .otherwise(spoke_tiles)
        .alias("at"),
    )
    tiles = sparse_join(shingle_table, assignments, ["node"], []).select(
        inline("at"), "component", "shingles"
    )

    def verify_tiles(batches: Batches) -> Batches:
        edges = []
        for _, members in groupby(
            _iter_tile_members(batches), key=lambda member: member[0]
        ):
            edges += _find_edges_in_tile(
                [member[1:] for member in members], config.min_percent
            )
            if len(edges) >= 10_000:
                yield _edges_to_batch(edges)
                edges = []
        yield _edges_to_batch(edges)

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_tiles, "a bigint, b bigint")
    )


def _iter_tile_members(batches: Batches) -> Iterator[tuple[int, bool, int, np.ndarray]]:
    for batch in batches:
        shingles = np.split(
            batch["shingles"].flatten().to_numpy(),
            np.cumsum(batch["shingles"].value_lengths()),
        )
        yield from zip(
            *(batch[name].to_pylist() for name in ("tile", "as_centre", "component")),
            shingles,
        )


def _edges_to_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _find_edges_in_tile(
    members: list[tuple[bool, int, np.ndarray]], min_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield enough edges to connect each centre's component to the components of all spokes similar to that centre."""
    spokes = [
        (component, shingles)
        for as_centre, component, shingles in members
        if not as_centre
    ]
    if not spokes:
        return
    components = np.array([component for component, _ in spokes])
    sizes = np.array([len(shingles) for _, shingles in spokes])
    vocabulary, codes = np.unique(
        np.concatenate([shingles for _, shingles in spokes]), return_inverse=True
    )
    starts = arrays.lengths_to_offsets(sizes)[:-1]
    for centre_component, shingles in (member[1:] for member in members if member[0]):
        indices = np.minimum(np.searchsorted(vocabulary, shingles), len(vocabulary) - 1)
        in_centre = np.zeros(len(vocabulary), np.int32)
        in_centre[indices[vocabulary[indices] == shingles]] = 1
        overlap_counts = np.add.reduceat(in_centre[codes], starts, dtype=np.int64)
        matched_components = np.unique(
            components[
                100 * overlap_counts
                >= min_percent * (sizes + len(shingles) - overlap_counts)
            ]
        )
        yield from (
            (centre_component, other)
            for other in matched_components.tolist()
            if other != centre_component
        )
        components[np.isin(components, matched_components)] = centre_component


def _compute_signatures(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return `doc_id`, `n_shingles`, a 128-bit `digest` of the shingle set, and its LSH `buckets`, one per band."""
    num_bins = config.bands * config.band_rows

    def compute_batch_signatures(batches: Batches) -> Batches:
        probes = probe_orders(num_bins)
        for chunk in arrays.split_batches(batches, "text", _CHUNK_BYTES):
            shingles, offsets = shingle_sets(chunk["text"], config.shingle_words)
            min_hashes = one_permutation_hashes(shingles, offsets, probes) + np.arange(
                num_bins, dtype=np.uint64
            )
            band_hashes = (
                arrays.mix64(min_hashes).reshape(-1, config.band_rows).sum(axis=1)
            )
            digest_halves = [
                arrays.row_sums(values, offsets)
                for values in (shingles, arrays.mix64(shingles))
            ]
            row_offsets = np.arange(len(chunk) + 1)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": arrays.binary_array(
                        np.column_stack(digest_halves).ravel(), 2 * row_offsets
                    ),
                    "buckets": arrays.list_array(
                        band_hashes.view(np.int64), config.bands * row_offsets
                    ),
                }
            )

    return texts.mapInArrow(
        compute_batch_signatures,
        "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>",
    )


def _build_shingle_table(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    def extract_shingles(batches: Batches) -> Batches:
        for chunk in arrays.split_batches(batches, "text", _CHUNK_BYTES):
            values, offsets = shingle_sets(chunk["text"], config.shingle_words)
            shingles = arrays.list_array(values.view(np.int64), offsets)
            yield pa.record_batch(
                {
                    "node": chunk["doc_id"],
                    "size": np.diff(offsets),
                    "shingles": shingles,
                }
            )

    return texts.mapInArrow(
        extract_shingles, "node bigint, size bigint, shingles array<bigint>"
    ).where("size > 0")


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as flat values and offsets."""
    data, byte_offsets = arrays.raw_bytes(pc.ascii_lower(texts))
    starts, ends, word_offsets = arrays.word_spans(
        arrays.is_non_whitespace(data), byte_offsets
    )
    word_counts = np.diff(word_offsets)
    # Zero-pad each text so that one shorter than `width` still produces a full shingle.
    padded_offsets = arrays.lengths_to_offsets(word_counts + width)
    word_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    word_hashes[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = (
        arrays.hash_spans(data, starts, ends)
    )
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        window_hashes *= 0x9E3779B97F4A7C15
        window_hashes += word_hashes[shift : shift + len(window_hashes)]
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = arrays.mix64(
        window_hashes[arrays.concat_ranges(padded_offsets[:-1], sizes)]
    )
    offsets = arrays.lengths_to_offsets(sizes)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first_occurrence = arrays.is_run_start(shingles)
    is_first_occurrence[offsets[:-1][sizes > 0]] = True
    return (
        shingles[is_first_occurrence],
        arrays.lengths_to_offsets(is_first_occurrence)[offsets],
    )


def probe_orders(num_bins: int) -> np.ndarray:
    """Return a separate random probe order per bin. Entry (a, i) is the bin that empty bin i probes on attempt a."""
    return np.argsort(
        arrays.mix64(np.arange(1, num_bins * num_bins + 1, dtype=np.uint64)).reshape(
            num_bins, num_bins
        ),
        axis=0,
    )


def one_permutation_hashes(
    shingles: np.ndarray, offsets: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Return the minimum hash per bin for each sorted set. Empty bins copy the first non-empty bin they probe."""
    num_bins, sizes = len(probes), np.diff(offsets)
    flat_bins = np.repeat(np.arange(len(sizes)) * num_bins, sizes) + (
        (shingles >> 32) * num_bins >> 32
    ).view(np.int64)
    min_indices = np.flatnonzero(arrays.is_run_start(flat_bins))
    min_hashes = np.zeros((len(sizes), num_bins), np.uint64)
    is_filled = np.zeros((len(sizes), num_bins), bool)
    min_hashes.ravel()[flat_bins[min_indices]] = shingles[min_indices]
    is_filled.ravel()[flat_bins[min_indices]] = True
    rows, empty_bins = np.nonzero(~is_filled & (sizes > 0)[:, None])
    for probe in probes:
        if not len(rows):
            break
        source_bins = probe[empty_bins]
        found = is_filled[rows, source_bins]
        min_hashes[rows[found], empty_bins[found]] = min_hashes[
            rows[found], source_bins[found]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
    return min_hashes
