"""Latent semantic analysis of TF-IDF passages, using a distributed randomised SVD over the whole corpus.

The passages are the rows of a matrix A, which is never materialised. Each task multiplies its rows by a thin matrix,
and Spark sums the products. The first pass computes A^T A Omega for a random Omega; its orthonormal basis Q
approximately spans the leading singular vectors. The second pass computes (AQ)^T (AQ), whose eigenvectors recover them
(Halko, Martinsson and Tropp, "Finding Structure with Randomness", SIAM Review 2011).

The space is fitted for a fixed set of search queries. The vocabulary is limited to query terms, since no other term
contributes to a dot product with a query. The queries get the same total weight as the corpus passages, so that a
large corpus cannot dominate the fit.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gleanery.llm import arrays
from gleanery.llm.arrays import Batches

# Terms are 32-bit word hashes, bucketed by their high bits for counting. Bucket 0 is reserved for padding.
_BUCKET_SHIFT = 12
_BUCKETS = 2 ** (32 - _BUCKET_SHIFT)
_PASSAGE_WORDS = 32
_OVERSAMPLING = 16
_CHUNK_BYTES = 2**19
# Non-ASCII punctuation, symbols and whitespace.
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pN\pM]"


def extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise texts into lowercase alphanumeric terms and return the term hashes and per-text offsets."""
    data, byte_offsets = arrays.raw_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " ")
    )
    in_word = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    starts, ends, word_offsets = arrays.word_spans(in_word, byte_offsets)
    return (
        np.maximum(
            arrays.hash_spans(data, starts, ends).astype(np.uint32), 1 << _BUCKET_SHIFT
        ),
        word_offsets,
    )


def build_term_table(texts: DataFrame) -> DataFrame:
    """Return `doc_id` and the binary-packed `terms` of each `text`."""

    def pack_terms(batches: Batches) -> Batches:
        for chunk in arrays.split_batches(batches, "text", 2**20):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "terms": arrays.binary_array(*extract_terms(chunk["text"])),
                }
            )

    return texts.mapInArrow(pack_terms, "doc_id bigint, terms binary")


def unpack_terms(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the `terms` column from `build_term_table` into term hashes and offsets."""
    data, byte_offsets = arrays.raw_bytes(packed)
    return data.view(np.uint32), byte_offsets // 4


def to_bucket_rows(
    terms: np.ndarray, offsets: np.ndarray, width: int, min_rows: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of bucket ids per `width` consecutive terms, with duplicates zeroed, and per-text row offsets."""
    term_counts = np.diff(offsets)
    row_offsets = arrays.lengths_to_offsets(
        np.maximum(-(-term_counts // width), min_rows)
    )
    rows = np.zeros((row_offsets[-1], width), np.int32)
    rows.ravel()[arrays.concat_ranges(width * row_offsets[:-1], term_counts)] = (
        terms >> _BUCKET_SHIFT
    )
    rows.sort(axis=1)
    rows[:, 1:] *= rows[:, 1:] != rows[:, :-1]
    return rows, row_offsets


@dataclass(frozen=True)
class TermWeights:
    """The inverse document frequency of each bucket, and the number of `passages` in the corpus."""

    idf: np.ndarray
    passages: int


def fit_term_weights(corpus: DataFrame) -> TermWeights:
    """Compute each bucket's IDF over the passages of `corpus`, the output of `build_term_table`."""

    def accumulate_frequencies(frequencies: np.ndarray, batches: Batches) -> None:
        for rows in _passages(batches):
            np.add.at(frequencies, rows[rows > 0], 1.0)
            frequencies[0] += len(rows)

    frequencies = arrays.sum_over_tasks(corpus, accumulate_frequencies, (_BUCKETS,))
    # Adding 1 keeps an item detectable even if it has leaked into most of the corpus.
    idf = 1 + np.log((frequencies[0] + 1) / (frequencies + 1)).astype(np.float32)
    idf[0] = 0
    return TermWeights(idf, int(frequencies[0]))


@dataclass(frozen=True)
class LatentSpace:
    """A fitted projection. `columns` maps each bucket to a row of `vectors`: its IDF-weighted latent vector, or zeros."""

    idf: np.ndarray
    columns: np.ndarray
    vectors: np.ndarray

    def embed(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the latent vector of each bucket row and the squared norm of its full TF-IDF vector."""
        embeddings = np.zeros((len(rows), self.vectors.shape[1]), np.float32)
        for column in self.columns.take(rows.T):
            embeddings += self.vectors.take(column, axis=0)
        weights = self.idf.take(rows)
        return embeddings, np.einsum("ij,ij->i", weights, weights)

    def probes(self, queries: Sequence[np.ndarray]) -> np.ndarray:
        """Return one probe vector per query for estimating cosine similarity.

        The estimate is the probe's dot product with a latent vector, divided by the norm of the full TF-IDF vector.
        Each probe is rescaled to compensate for projection loss, so that an exact copy of its query scores exactly 1.
        """
        embeddings, squared_norms = self.embed(_query_rows(queries))
        projected_squared_norms = np.maximum(
            np.einsum("ij,ij->i", embeddings, embeddings), 1e-12
        )
        return embeddings * (np.sqrt(squared_norms) / projected_squared_norms)[:, None]


def fit_space(
    corpus: DataFrame, weights: TermWeights, queries: Sequence[np.ndarray], rank: int
) -> LatentSpace:
    """Fit the top `rank` right singular vectors of the L2-normalised `corpus` passages and `queries`."""
    query_rows = _query_rows(queries)
    vocabulary = np.union1d(query_rows, [0])
    columns = np.zeros(_BUCKETS, np.int32)
    columns[vocabulary] = np.arange(len(vocabulary))
    term_weights = weights.idf[vocabulary, None]

    def build_space(basis: np.ndarray) -> LatentSpace:
        return LatentSpace(
            weights.idf, columns, np.ascontiguousarray(term_weights * basis, np.float32)
        )

    def aggregate_passages(accumulate, space: LatentSpace, shape: tuple) -> np.ndarray:
        def accumulate_partition(total: np.ndarray, batches: Batches) -> None:
            for rows in _passages(batches):
                accumulate(total, rows, space)

        query_total = np.zeros(shape)
        accumulate(query_total, query_rows, space)
        return query_total / len(queries) + arrays.sum_over_tasks(
            corpus, accumulate_partition, shape
        ) / max(weights.passages, 1)

    omega = np.random.default_rng(0).standard_normal(
        (len(vocabulary), min(rank + _OVERSAMPLING, len(vocabulary)))
    )
    basis, _ = np.linalg.qr(
        term_weights
        * aggregate_passages(_add_term_projections, build_space(omega), omega.shape)
    )
    _, eigenvectors = np.linalg.eigh(
        aggregate_passages(_add_gram, build_space(basis), (basis.shape[1],) * 2)
    )
    return build_space(basis @ eigenvectors[:, -rank:])


def _add_term_projections(
    total: np.ndarray, rows: np.ndarray, space: LatentSpace
) -> None:
    """Add each passage's projection to its terms' rows of `total`, giving A^T A Omega before the final term weighting."""
    embeddings, squared_norms = space.embed(rows)
    embeddings /= squared_norms[:, None]
    columns = space.columns.take(rows)
    passage_indices, positions = np.nonzero(columns)
    postings = np.sort(
        columns[passage_indices, positions].astype(np.int64) << 32 | passage_indices
    )
    terms = postings >> 32
    passages = postings & 0xFFFFFFFF
    starts = np.flatnonzero(arrays.is_run_start(terms))
    lengths = np.diff(starts, append=len(terms))
    # Sum posting lists of equal length together as one dense block.
    for length in np.unique(lengths):
        block_starts = starts[lengths == length]
        total[terms[block_starts]] += embeddings.take(
            passages[block_starts + np.arange(length)[:, None]], axis=0
        ).sum(axis=0)


def _add_gram(total: np.ndarray, rows: np.ndarray, space: LatentSpace) -> None:
    embeddings, squared_norms = space.embed(rows)
    embeddings /= np.sqrt(squared_norms)[:, None]
    total += embeddings.T @ embeddings


def _passages(batches: Batches) -> Iterator[np.ndarray]:
    for chunk in arrays.split_batches(batches, "terms", _CHUNK_BYTES):
        yield to_bucket_rows(*unpack_terms(chunk["terms"]), _PASSAGE_WORDS)[0]


def _query_rows(queries: Sequence[np.ndarray]) -> np.ndarray:
    lengths = np.array([len(terms) for terms in queries])
    return to_bucket_rows(
        np.concatenate(queries), arrays.lengths_to_offsets(lengths), lengths.max()
    )[0]
