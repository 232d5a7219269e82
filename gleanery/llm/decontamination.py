"""Detect benchmark items in a corpus, including paraphrases, using latent semantic retrieval.

1. Embed the items and the corpus in a shared latent space (see `latent`).
2. Slide an item-sized window over every document and keep windows with high cosine similarity as candidates. Exact
   matches are always candidates: they are looked up by a checksum of their words, regardless of the surrounding text.
3. Verify each candidate by the word-level longest common subsequence (LCS) of the item and the surrounding text. A
   lower threshold applies if the answer is also present, and matching a single passage of a long item is sufficient.

The benchmark is the query set. It is sent to executors in blocks of bounded size, and the corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    xxhash64,
)

from gleanery.llm import arrays, latent
from gleanery.llm.arrays import Batches
from gleanery.operators.joins import lookup_join
from gleanery.operators.ordering import with_running_aggregates, total
from gleanery.operators.staging import checkpoint, checkpoint_with_metrics

_STRIDE_WORDS = 8
_MAX_WINDOW_STRIDES = 8
_SEARCH_WORDS = 2**15
_PREFIX_BUCKETS = 2**20
_VERIFY_BYTES = 2**24
_VERIFY_CELLS = 2**20
_MATCH_SCHEMA = (
    "doc_id bigint, item_id bigint, cosine double, overlap double, has_answer boolean"
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Match thresholds and search settings for benchmark decontamination.

    A window is a candidate if its cosine similarity reaches `min_cosine` in a `rank`-dimensional space. It is a leak if
    `min_overlap` of the item's words occur around it in order, or `min_overlap_with_answer` of them plus the full
    answer. An item without an answer uses its last `closing_words` words instead. Items with fewer than `min_words`
    words are skipped as common phrases. A benchmark larger than `block_bytes` is searched one block at a time.

    Items over 64 words are searched as overlapping passages of 33 to 64 words, and also count as leaked if
    `min_overlap` of one passage's words occur in order. The reported overlap is always a fraction of the whole item.
    """

    rank: int = 128
    min_cosine: float = 0.35
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.55
    closing_words: int = 5
    min_words: int = 5
    block_bytes: int = 2**20


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int | None
    terms: np.ndarray
    answer: np.ndarray

    def spans(self) -> list[slice]:
        """Return equal-length passage slices with 50% overlap, so any excerpt of that length covers most of one."""
        num_parts = math.ceil(len(self.terms) / (_MAX_WINDOW_STRIDES * _STRIDE_WORDS))
        length = math.ceil(len(self.terms) / num_parts)
        starts = np.linspace(0, len(self.terms) - length, 2 * num_parts - 1, dtype=int)
        return [slice(start, start + length) for start in starts]

    def passages(self) -> list[np.ndarray]:
        return [self.terms[span] for span in self.spans()]


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the sorted matching `item_ids` and their maximum `overlap` per row of `docs`."""
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    leaks_by_doc = (
        find_leaks(docs, benchmark, config)
        .groupBy("doc_id")
        .agg(item_ids, F.max("overlap").alias("overlap"))
    )
    return lookup_join(docs.select("doc_id"), leaks_by_doc, ["doc_id"], []).select(
        "doc_id",
        col("overlap").isNotNull().alias("contaminated"),
        coalesce("item_ids", array().cast("array<bigint>")).alias("item_ids"),
        coalesce("overlap", lit(0.0)).alias("overlap"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the documents matched by `find_leaks`, preserving all columns."""
    contaminated_ids = find_leaks(docs, benchmark, config).select("doc_id").distinct()
    return lookup_join(docs, contaminated_ids, ["doc_id"], [], "anti").to(docs.schema)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, `item_id`, best `cosine`, best `overlap` and `has_answer` for each item found in a document.

    `docs` has `doc_id` and `text`; `benchmark` has `item_id`, `text` and optionally `answer`. Matching ignores case,
    punctuation and whitespace. Null or empty texts never match. Rows with the same id are treated as one document,
    documents with a null id are skipped, and items are deduplicated. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    texts = docs.where("doc_id is not null").select(
        col("doc_id").cast("bigint"), make_valid_utf8("text")
    )
    corpus = checkpoint(latent.build_term_table(texts.toDF("doc_id", "text")))
    weights = latent.fit_term_weights(corpus)
    match_dfs = [docs.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0)]
    for items in filter(None, _iter_item_blocks(benchmark, config)):
        space = latent.fit_space(
            corpus,
            weights,
            [passage for item in items for passage in item.passages()],
            config.rank,
        )
        match_dfs.append(
            checkpoint(
                corpus.mapInArrow(
                    _LeakSearcher(items, space, config).matches, _MATCH_SCHEMA
                )
            )
        )
    max_aggs = [F.max(name).alias(name) for name in ("cosine", "overlap", "has_answer")]
    return (
        reduce(DataFrame.union, match_dfs).groupBy("doc_id", "item_id").agg(*max_aggs)
    )


def _iter_item_blocks(
    benchmark: DataFrame, config: DecontaminationConfig
) -> Iterator[list[_BenchmarkItem]]:
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    columns = [
        make_valid_utf8(coalesce(text.cast("string"), lit("")))
        for text in (col("text"), answer)
    ]
    items = (
        benchmark.select(col("item_id").cast("bigint"), *columns)
        .toDF("item_id", "text", "answer")
        .distinct()
    )
    keyed_items = items.select("*", lit(0).alias("all"), xxhash64("*").alias("lot"))
    keyed_items = with_running_aggregates(
        keyed_items,
        ["all"],
        ["lot"],
        ahead=total(octet_length("text") + octet_length("answer")),
    )
    item_blocks = keyed_items.withColumn(
        "block", expr(f"ahead div {config.block_bytes}")
    )
    item_blocks, metrics = checkpoint_with_metrics(item_blocks, last=F.max("block"))
    for block in range((metrics["last"] or 0) + 1):
        table = item_blocks.where(col("block") == block).toArrow().sort_by("lot")
        packed_terms = (
            latent.extract_terms(table[name].combine_chunks())
            for name in ("text", "answer")
        )
        texts, answers = (
            np.split(terms, offsets[1:-1]) for terms, offsets in packed_terms
        )
        yield [
            _BenchmarkItem(
                item_id,
                terms,
                answer if len(answer) else terms[-config.closing_words :],
            )
            for item_id, terms, answer in zip(
                table["item_id"].to_pylist(), texts, answers
            )
            if len(terms) >= config.min_words
        ]


class _LeakSearcher:
    """Searches batches of a term table for one block of benchmark items."""

    def __init__(
        self,
        items: list[_BenchmarkItem],
        space: latent.LatentSpace,
        config: DecontaminationConfig,
    ):
        self._items = items
        self._space = space
        self._search = config
        spans_by_item = [item.spans() for item in items]
        self._passages = [passage for item in items for passage in item.passages()]
        self._lengths = np.array([len(passage) for passage in self._passages])
        self._item_of = np.repeat(
            np.arange(len(items)), [len(spans) for spans in spans_by_item]
        )
        self._offset_in_item = np.array(
            [span.start for spans in spans_by_item for span in spans]
        )
        self._strides = -(-self._lengths // _STRIDE_WORDS)
        self._probes = space.probes(self._passages)
        self._shortest = self._lengths.min()
        self._is_opening = np.zeros(_PREFIX_BUCKETS, bool)
        self._is_opening[
            [
                _checksum(passage[: self._shortest]) % _PREFIX_BUCKETS
                for passage in self._passages
            ]
        ] = True
        self._checksums = np.array([_checksum(passage) for passage in self._passages])
        self._by_checksum = np.argsort(self._checksums)

    def matches(self, batches: Batches) -> Batches:
        for chunk in arrays.split_batches(batches, "terms", _VERIFY_BYTES):
            terms, offsets = latent.unpack_terms(chunk["terms"])
            doc_idx, starts, passage_ids, cosines = map(
                np.concatenate, zip(*self._candidates(terms, offsets))
            )
            item_order = np.argsort(passage_ids, kind="stable")
            for start, stop in arrays.find_key_runs(
                self._item_of[passage_ids[item_order]]
            ):
                item = self._items[self._item_of[passage_ids[item_order[start]]]]
                num_splits = math.ceil((stop - start) * len(item.terms) / _VERIFY_CELLS)
                for indices in np.array_split(item_order[start:stop], num_splits):
                    leak_idx, overlaps, has_answer = self._verify(
                        item,
                        passage_ids[indices],
                        terms,
                        starts[indices],
                        offsets,
                        doc_idx[indices],
                    )
                    if len(leak_idx):
                        yield pa.record_batch(
                            {
                                "doc_id": chunk["doc_id"].take(
                                    doc_idx[indices[leak_idx]]
                                ),
                                "item_id": pa.array(
                                    [item.item_id] * len(leak_idx), pa.int64()
                                ),
                                "cosine": np.minimum(
                                    cosines[indices[leak_idx]], 1, dtype=float
                                ),
                                "overlap": overlaps,
                                "has_answer": has_answer,
                            }
                        )

    def _candidates(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield document index, position in `terms`, passage id and cosine for windows similar to a same-width passage."""
        for start, stop in arrays.chunk_by_size(
            np.diff(offsets) + _MAX_WINDOW_STRIDES * _STRIDE_WORDS, _SEARCH_WORDS
        ):
            doc_range = np.arange(start, stop)
            yield from self._copies(terms, offsets, doc_range)
            yield from self._close_windows(
                terms, offsets, doc_range, 0, self._strides.max()
            )
            # Single-stride windows would not overlap, so start one at every word.
            if self._shortest <= _STRIDE_WORDS:
                for shift in range(1, _STRIDE_WORDS):
                    yield from self._close_windows(terms, offsets, doc_range, shift, 1)

    def _copies(
        self, terms: np.ndarray, offsets: np.ndarray, doc_range: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidates in the contiguous `doc_range` that have exactly a passage's words, and so a cosine of 1."""
        base_offset = offsets[doc_range[0]]
        running_sums = arrays.lengths_to_offsets(
            terms[base_offset : offsets[doc_range[-1] + 1]]
        )
        prefix_checksums = (
            running_sums[self._shortest :] - running_sums[: -self._shortest]
        )
        starts = np.flatnonzero(
            self._is_opening[prefix_checksums & (_PREFIX_BUCKETS - 1)]
        )
        doc_idx = np.searchsorted(offsets, base_offset + starts, "right") - 1
        remaining_words = offsets[doc_idx + 1] - base_offset - starts
        for length in np.unique(self._lengths):
            passage_ids = self._by_checksum[self._lengths[self._by_checksum] == length]
            valid_idx = np.flatnonzero(remaining_words >= length)
            checksums = (
                running_sums[starts[valid_idx] + length]
                - running_sums[starts[valid_idx]]
            )
            low, high = (
                self._checksums[passage_ids].searchsorted(checksums, side)
                for side in ("left", "right")
            )
            if len(hits := valid_idx.repeat(high - low)):
                yield doc_idx[hits], base_offset + starts[hits], passage_ids[
                    arrays.concat_ranges(low, high - low)
                ], np.ones(len(hits))

    def _close_windows(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        doc_range: np.ndarray,
        shift: int,
        max_strides: int,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidates in `doc_range` by cosine similarity, using windows that start `shift` words into each stride."""
        word_counts = np.maximum(offsets[doc_range + 1] - offsets[doc_range] - shift, 0)
        shifted_docs = terms[
            arrays.concat_ranges(offsets[doc_range] + shift, word_counts)
        ], arrays.lengths_to_offsets(word_counts)
        rows, row_offsets = latent.to_bucket_rows(
            *shifted_docs, _STRIDE_WORDS, _MAX_WINDOW_STRIDES
        )
        doc_idx = np.repeat(doc_range, np.diff(row_offsets))
        positions = (
            offsets[doc_idx]
            + shift
            + _STRIDE_WORDS * arrays.concat_ranges(0, np.diff(row_offsets))
        )
        vectors, squared_norms = self._space.embed(rows)
        window_vectors = np.zeros_like(vectors)
        window_squared_norms = np.zeros_like(squared_norms)
        for width in range(1, max_strides + 1):
            num_windows = len(rows) - width + 1
            window_vectors[:num_windows] += vectors[width - 1 :]
            window_squared_norms[:num_windows] += squared_norms[width - 1 :]
            is_valid = (doc_idx[:num_windows] == doc_idx[width - 1 :]) & (
                window_squared_norms[:num_windows] > 0
            )
            norms = np.where(
                is_valid, np.sqrt(window_squared_norms[:num_windows]), np.inf
            )
            passage_ids = np.flatnonzero(self._strides == width)
            dot_products = self._probes[passage_ids] @ window_vectors[:num_windows].T
            query, window = np.divmod(
                np.flatnonzero(dot_products >= self._search.min_cosine * norms),
                num_windows,
            )
            yield doc_idx[window], positions[window], passage_ids[query], dot_products[
                query, window
            ] / norms[window]

    def _verify(
        self,
        item: _BenchmarkItem,
        passage_ids: np.ndarray,
        terms: np.ndarray,
        starts: np.ndarray,
        offsets: np.ndarray,
        doc_idx: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of candidates confirmed as leaks, their overlaps and whether the answer occurs nearby."""
        config = self._search
        item_starts = starts - self._offset_in_item[passage_ids]
        regions = _extract_regions(
            terms, item_starts, offsets, doc_idx, len(item.terms), len(item.answer)
        )
        overlaps = common_subsequence_lengths(item.terms, regions) / len(item.terms)
        is_confirmed = overlaps >= config.min_overlap
        for passage_id in np.unique(
            passage_ids[~is_confirmed & (self._lengths[passage_ids] < len(item.terms))]
        ):
            passage = self._passages[passage_id]
            pending_idx = np.flatnonzero(~is_confirmed & (passage_ids == passage_id))
            passage_regions = _extract_regions(
                terms, starts[pending_idx], offsets, doc_idx[pending_idx], len(passage)
            )
            is_confirmed[pending_idx] = (
                common_subsequence_lengths(passage, passage_regions) / len(passage)
                >= config.min_overlap
            )
        eligible_idx = np.flatnonzero(
            is_confirmed | (overlaps >= config.min_overlap_with_answer)
        )
        answer_windows = sliding_window_view(
            regions[eligible_idx], len(item.answer), axis=1
        )
        has_answer = (answer_windows == item.answer).all(axis=2).any(axis=1)
        is_leak = has_answer | is_confirmed[eligible_idx]
        return (
            eligible_idx[is_leak],
            overlaps[eligible_idx[is_leak]],
            has_answer[is_leak],
        )


def _checksum(terms: np.ndarray) -> int:
    """Sum the term hashes. For any window of a text, this equals the difference of two running sums."""
    return int(terms.sum(dtype=np.int64))


def _extract_regions(
    terms: np.ndarray,
    starts: np.ndarray,
    offsets: np.ndarray,
    doc_idx: np.ndarray,
    length: int,
    trailing: int = 0,
) -> np.ndarray:
    """Return one row per start: `length + trailing` terms plus a margin on both sides, zeroed outside the document."""
    margin = 2 * _STRIDE_WORDS + length // 4
    positions = starts[:, None] + np.arange(-margin, length + trailing + margin)
    in_document = (positions >= offsets[doc_idx, None]) & (
        positions < offsets[doc_idx + 1, None]
    )
    return terms.take(positions, mode="clip") * in_document


def common_subsequence_lengths(sequence: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the LCS length of `sequence` with each row, filling the dynamic programming table one row at a time."""
    lengths = np.zeros((len(rows), rows.shape[1] + 1), np.int32)
    for value in sequence:
        np.maximum.accumulate(
            np.maximum(lengths[:, 1:], lengths[:, :-1] + (rows == value)),
            axis=1,
            out=lengths[:, 1:],
        )
    return lengths[:, -1]
