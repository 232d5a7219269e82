"""Tests for language identification: the forward algorithm against brute-force segmentation, and held-out accuracy."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gleanery.llm import language, queries
from gleanery.llm.language import (
    LanguageModel,
    PieceTrie,
    fit_languages,
    identify_languages,
)
from tests.comparing import collect_rows
from tests.llm.corpora import (
    with_conflicting_columns,
    table,
    with_edge_case_rows,
    split_words,
)

VOCABULARY = [b" a", b"ab", b"ba", b" ab", b"aba", b"bab", "é".encode(), " é".encode()]
TEXTS = ["abab a\tbaé", " \n", "é  ababab", None, "b"]


def segmentations(word, pieces):
    if not word:
        return [[]]
    prefix_ids = [index for index, piece in enumerate(pieces) if word.startswith(piece)]
    return [
        [piece_id, *rest]
        for piece_id in prefix_ids
        for rest in segmentations(word[len(pieces[piece_id]) :], pieces)
    ]


def space_prefixed_words(text):
    return [f" {word}".encode() for word in split_words(text)]


def test_likelihoods_sum_over_all_segmentations():
    trie = PieceTrie(VOCABULARY)
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(trie.pieces)), 2).T

    def compute_likelihood(word):
        return sum(
            probabilities[piece_ids].prod(axis=0)
            for piece_ids in segmentations(word, trie.pieces)
        )

    expected = [
        sum(
            (np.log(compute_likelihood(word)) for word in space_prefixed_words(text)),
            np.zeros(2),
        )
        for text in TEXTS
    ]
    model = LanguageModel(["x", "y"], trie, probabilities)
    assert np.allclose(language.log_likelihoods(pa.array(TEXTS), model), expected)


def test_single_em_iteration_matches_expected_counts(spark):
    model = fit_languages(
        table(spark, [(text, "x") for text in TEXTS], "text string, lang string"),
        VOCABULARY,
        1,
    )
    pieces, counts = model.trie.pieces, Counter()
    for word in (word for text in TEXTS for word in space_prefixed_words(text)):
        weights = {
            tuple(piece_ids): len(pieces) ** -len(piece_ids)
            for piece_ids in segmentations(word, pieces)
        }
        for piece_ids, weight in weights.items():
            for piece_id in piece_ids:
                counts[piece_id] += weight / math.fsum(weights.values())
    expected = [counts[index] / counts.total() for index in range(len(pieces))]
    assert model.probabilities[:, 0] == pytest.approx(expected, rel=2e-3, abs=1e-5)


def test_language_is_predicted_only_for_texts_with_letters(spark):
    training_rows = [
        ("abab ab", "x"),
        ("cdcd cd", "y"),
        ("cdcd cd", "z"),
        ("abab", None),
        (None, "w"),
        (" ", "w"),
    ]
    model = fit_languages(
        with_conflicting_columns(
            table(spark, training_rows, "text string, lang string")
        ),
        VOCABULARY,
    )
    rows = with_edge_case_rows(["ab " * 50, "ab " * 2000 + "cd " * 9000])
    predictions = collect_rows(
        identify_languages(with_conflicting_columns(table(spark, rows)), model)
    )
    assert model.languages == ["x", "y", "z"]
    assert predictions[:2] == [(0, "x", 1.0), (1, "y", 0.5)]
    for (doc_id, text), (actual_id, lang_pred, score) in zip(
        rows, predictions, strict=True
    ):
        has_letter = any(char.isalpha() for char in text or "")
        assert (actual_id, lang_pred != "und", 0 < score <= 1) == (
            doc_id,
            has_letter,
            has_letter,
        )


def test_held_out_accuracy_meets_threshold(spark, typical_dir):
    predictions_df = queries.document_languages(spark, typical_dir).where("held_out")
    eval_rows = predictions_df.join(
        queries.read_corpus_table(spark, typical_dir, "documents"), "doc_id"
    ).collect()
    assert len(eval_rows) > 250
    assert sum(row.lang_pred == row.lang for row in eval_rows) >= 0.97 * len(eval_rows)


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_languages(table(spark, [], "text string, lang string"), VOCABULARY)
    assert collect_rows(identify_languages(table(spark, [(1, "ab")]), model)) == [
        (1, "und", 0.0)
    ]
    assert identify_languages(table(spark, []), model).isEmpty()
