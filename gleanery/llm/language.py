"""Language identification using unigram models over a fixed subword vocabulary, marginalised over all segmentations.

Each language is a probability distribution over the pieces of one public vocabulary. The likelihood of a text is the
sum, over all segmentations, of the product of the piece probabilities (Kudo, "Subword Regularization", ACL 2018).
The forward algorithm computes that sum, and expectation maximisation with forward-backward counts learns the
probabilities. Pieces never cross word boundaries, so a text's likelihood is the product of its word likelihoods, and
both training and scoring operate on distinct words.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gleanery.llm import arrays
from gleanery.llm.arrays import Batches
from gleanery.operators.staging import checkpoint_with_metrics

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Longer words are split into parts of this size, not truncated. With the smoothing below, this prevents underflow.
_PART_BYTES = 32
_SMOOTHING_WEIGHT = 1e-3
_CHUNK_BYTES = 2**23
_LATTICE_CELLS = 2**20


def read_vocabulary(path: str) -> list[bytes]:
    """Read the pieces from a .tiktoken rank file, which has one base64-encoded piece and its rank per line."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line
    ]


class PieceTrie:
    """Trie over a vocabulary plus all single bytes, for vectorised prefix matching of many words."""

    def __init__(self, vocabulary: Sequence[bytes]):
        self.pieces = sorted(
            {*filter(None, vocabulary), *(bytes([value]) for value in range(256))}
        )
        children, terminal_nodes = {}, []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node * 256 + byte, len(children) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(children))
        self._piece_at = np.full(len(children) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def matches(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each length, the indices of the spans of `data` that start with a piece that long, and the piece ids."""
        spans = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.int64)
        length = 0
        while len(spans):
            nodes = (
                self._edges.get_indexer(nodes * 256 + data[starts[spans] + length]) + 1
            )
            length += 1
            pieces = self._piece_at[nodes]
            matched_idx = np.flatnonzero(pieces >= 0)
            yield length, spans[matched_idx], pieces[matched_idx]
            active_idx = np.flatnonzero(
                (nodes > 0) & (starts[spans] + length < ends[spans])
            )
            spans = spans[active_idx]
            nodes = nodes[active_idx]


class Lattice:
    """Segmentation lattice for a batch of words. An n-byte word has n + 1 nodes and one arc per piece occurrence."""

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = arrays.raw_bytes(words)
        lengths = np.diff(offsets)
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = self._first + lengths
        self._nodes = len(data) + len(words)
        # Groups of arcs, ordered by start position within the word. Each group has at most one arc per word.
        self._arcs = []
        for position in range(lengths.max(initial=0)):
            active_words = np.flatnonzero(lengths > position)
            for length, matched_idx, pieces in trie.matches(
                data, offsets[active_words] + position, offsets[active_words + 1]
            ):
                sources = self._first[active_words[matched_idx]] + position
                self._arcs.append((sources, sources + length, pieces))

    def likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return likelihoods per word and language, summed over segmentations. `probabilities` has one row per piece."""
        return self._forward(probabilities)[self._last]

    def expected_counts(
        self, probabilities: np.ndarray, occurrences: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts under one language's probabilities, weighting each word by its `occurrences`."""
        forward = self._forward(probabilities)
        backward = np.zeros(self._nodes)
        backward[self._last] = occurrences / forward[self._last]
        counts = np.zeros(len(probabilities))
        for sources, targets, pieces in reversed(self._arcs):
            arc_backward = probabilities[pieces] * backward[targets]
            backward[sources] += arc_backward
            np.add.at(counts, pieces, forward[sources] * arc_backward)
        return counts

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros((self._nodes, *probabilities.shape[1:]))
        forward[self._first] = 1
        for sources, targets, pieces in self._arcs:
            forward[targets] = forward.take(targets, 0) + forward.take(
                sources, 0
            ) * probabilities.take(pieces, 0)
        return forward


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models. `probabilities` has one row per piece of `trie` and one column per language, in sorted order."""

    languages: list[str]
    trie: PieceTrie
    probabilities: np.ndarray


def fit_languages(
    labelled_docs: DataFrame, vocabulary: Sequence[bytes], iterations: int = 3
) -> LanguageModel:
    """Fit a model on all words in `labelled_docs` (`text`, `lang`), skipping rows with a null `lang`.

    The model size is the vocabulary size times the number of languages, which must not exceed `MAX_LANGUAGES`.
    """
    texts = labelled_docs.where("lang is not null").select("lang", "text")
    partial_counts = texts.mapInArrow(
        _count_words, "lang string, word binary, occurrences bigint"
    )
    word_counts = partial_counts.groupBy("lang", "word").agg(
        F.sum("occurrences").alias("occurrences")
    )
    word_counts, metrics = checkpoint_with_metrics(word_counts, count=count("*"))
    language_rows = (
        word_counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
        if metrics["count"]
        else []
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang has more than {MAX_LANGUAGES} different values"
        )

    languages = sorted(row.lang for row in language_rows)
    trie = PieceTrie(vocabulary)
    shape = (len(trie.pieces), len(languages))
    uniform = 1 / len(trie.pieces)
    model = LanguageModel(languages, trie, np.full(shape, uniform))
    for _ in range(iterations if languages else 0):
        counts = arrays.sum_over_tasks(
            word_counts, partial(_add_expected_counts, model), shape
        )
        model = LanguageModel(
            languages,
            trie,
            (1 - _SMOOTHING_WEIGHT) * counts / counts.sum(0)
            + _SMOOTHING_WEIGHT * uniform,
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the most likely language `lang_pred` and its `score` for each row of `docs` (`doc_id`, `text`).

    The score is the language's posterior probability under a uniform prior, and ties are broken by language name. Null
    texts and texts with no letters get 'und' and 0, as do all texts if the model has no languages. Each row is scored
    independently on its full text, so null or duplicate ids and other columns have no effect. Empty input produces
    empty output.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"),
        "text",
        col("text").rlike(r"\p{L}").alias("has_letter"),
    )
    if not model.languages:
        return texts.select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )

    def predict(batches: Batches) -> Batches:
        for chunk in arrays.split_batches(
            batches, "text", _CHUNK_BYTES * 8 // max(8, len(model.languages))
        ):
            scores = log_likelihoods(chunk["text"], model)
            posteriors = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            has_letter = chunk["has_letter"].fill_null(False)
            labels = pc.if_else(
                has_letter,
                pa.array(model.languages).take(scores.argmax(axis=1)),
                UNDETERMINED,
            )
            columns = {
                "doc_id": chunk["doc_id"],
                "lang_pred": labels,
                "score": pc.if_else(has_letter, posteriors, 0.0),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def log_likelihoods(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return the log-likelihood of each text under each language."""
    words, offsets = _dictionary_encode_words(texts)
    lengths = pc.binary_length(words.dictionary).to_numpy()
    word_ids = words.indices.to_numpy()
    word_log_probs = np.zeros((len(model.languages), len(lengths)))
    for start, stop in arrays.chunk_by_size(
        lengths, _LATTICE_CELLS // max(4, len(model.languages))
    ):
        lattice = Lattice(words.dictionary[start:stop], model.trie)
        word_log_probs[:, start:stop] = np.log(
            lattice.likelihoods(model.probabilities)
        ).T
    return np.column_stack(
        [arrays.row_sums(log_probs[word_ids], offsets) for log_probs in word_log_probs]
    )


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded words and per-text offsets. Words get the single leading space the vocabulary expects."""
    data, offsets = arrays.raw_bytes(texts)
    data = np.insert(
        np.where(arrays.is_non_whitespace(data), data, np.uint8(0x20)),
        offsets[:-1],
        0x20,
    )
    offsets = offsets + np.arange(len(offsets))
    is_space = data == 0x20
    redundant_spaces = np.flatnonzero(is_space & np.append(is_space[1:], True))
    data = np.delete(data, redundant_spaces)
    offsets = offsets - np.searchsorted(redundant_spaces, offsets)
    is_boundary = np.append(data == 0x20, True)
    starts = np.flatnonzero(is_boundary)
    extra_parts = (np.diff(starts) - 1) // _PART_BYTES
    long_words = np.flatnonzero(extra_parts)
    is_boundary[
        np.repeat(starts[long_words], extra_parts[long_words])
        + _PART_BYTES * arrays.concat_ranges(1, extra_parts[long_words])
    ] = True
    word_offsets = np.flatnonzero(is_boundary)
    return arrays.binary_array(data, word_offsets).dictionary_encode(), np.searchsorted(
        word_offsets, offsets
    )


def _count_words(batches: Batches) -> Batches:
    for language, batch in _group_by_language(batches):
        for chunk in arrays.split_batches([batch], "text", _CHUNK_BYTES):
            words, _ = _dictionary_encode_words(chunk["text"])
            counts = np.bincount(words.indices.to_numpy())
            labels = pa.repeat(language, len(counts))
            yield pa.record_batch(
                {"lang": labels, "word": words.dictionary, "occurrences": counts}
            )


def _add_expected_counts(
    model: LanguageModel, counts: np.ndarray, batches: Batches
) -> None:
    for language, batch in _group_by_language(batches):
        language_idx = model.languages.index(language)
        probabilities = model.probabilities[:, language_idx].copy()
        occurrences = batch["occurrences"].to_numpy()
        counts[:, language_idx] += Lattice(batch["word"], model.trie).expected_counts(
            probabilities, occurrences
        )


def _group_by_language(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in arrays.coalesce_batches(batches, 2**22):
        for language in batch["lang"].unique().to_pylist():
            yield language, batch.filter(pc.equal(batch["lang"], language))
