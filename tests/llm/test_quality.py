"""Tests that quality metrics match brute-force counts and that the score separates low-quality from normal text."""

import math
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gleanery.llm import queries
from gleanery.llm.quality import (
    QualityRules,
    assess_quality,
    drop_low_quality,
    fit_log_ratios,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    with_conflicting_columns,
    table,
    with_edge_case_rows,
    split_words,
)


def expected_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_metrics_match_brute_force_and_only_heuristics_apply_without_trusted_text(
    spark,
):
    generator = TextGenerator()
    repetitive_texts = [
        "".join(generator.choices(["a ", "b ", "c\n"], k=generator.randint(4, 60)))
        for _ in range(150)
    ]
    boundary_texts = [
        f"a b c d e {' '.join(map(str, range(count)))} a b c d e" for count in (39, 40)
    ]
    rows = with_edge_case_rows(repetitive_texts + boundary_texts)
    docs_df = with_conflicting_columns(table(spark, rows))
    quality_df = assess_quality(docs_df, fit_log_ratios(docs_df, docs_df.limit(0)))
    assert_same_rows(
        quality_df,
        [
            (
                doc_id,
                *expected_quality_metrics(text),
                not expected_quality_metrics(text)[-1],
                0.0,
            )
            for doc_id, text in rows
        ],
    )


def test_score_is_mean_log_ratio_of_hashed_ngram_counts(spark, either_size):
    generator = TextGenerator()
    rules = QualityRules(buckets=512)
    # These texts are deliberately corrupted to simulate low-quality documents.
    corrupted_texts = [generator.text(50).replace(" ", "!! ") for _ in range(8)]
    texts = [generator.text(50) + "." for _ in range(30)] + corrupted_texts + ["", "a"]
    punctuation = re.escape(string.punctuation)
    tokens = [
        re.findall(rf"[^\s{punctuation}]+|[{punctuation}]+", text) for text in texts
    ]
    ngrams = [
        [(token, None) for token in doc] + list(zip(doc, doc[1:])) for doc in tokens
    ]
    distinct_ngrams_df = table(
        spark, {ngram for doc in ngrams for ngram in doc}, "a string, b string"
    )
    bucket_by_ngram = {
        (a, b): value % 512
        for a, b, value in distinct_ngrams_df.select(
            "a", "b", F.hash("a", "b")
        ).collect()
    }
    trusted_counts, raw_counts = (
        Counter(bucket_by_ngram[ngram] for doc in corpus for ngram in doc)
        for corpus in (ngrams[:20], ngrams)
    )
    trusted_fraction = trusted_counts.total() / raw_counts.total()
    log_ratios = {
        key: math.log((trusted_counts[key] + 5) / (count * trusted_fraction + 5))
        for key, count in raw_counts.items()
    }
    expected = [
        sum(log_ratios[bucket_by_ngram[ngram]] for ngram in doc) / max(len(doc), 1)
        for doc in ngrams
    ]

    docs_df = with_conflicting_columns(table(spark, enumerate(texts)))
    model = fit_log_ratios(
        docs_df, table(spark, zip([*range(20), 3, None, 999]), "doc_id bigint"), rules
    )
    assert [
        row.score
        for row in assess_quality(docs_df, model, rules).sort("doc_id").collect()
    ] == pytest.approx(expected)
    filtered_df = drop_low_quality(docs_df, model, rules)
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_same_rows(filtered_df.select("doc_id"), zip(range(30)))


def test_held_out_accuracy_meets_threshold_per_class(spark, typical_dir):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, typical_dir, name)
        for name in ("documents", "labels")
    )
    model = fit_log_ratios(
        docs_df, queries.trusted_documents(spark, typical_dir).where("doc_id % 2 = 0")
    )
    held_out_df = labels_df.where("doc_id % 2 = 1")
    eval_rows = [
        row
        for row in assess_quality(docs_df, model).join(held_out_df, "doc_id").collect()
        if not row.base_failed
    ]
    for quality in (0, 1):
        is_correct = [
            row.kept == bool(quality) for row in eval_rows if row.quality == quality
        ]
        assert len(is_correct) >= 5 and sum(is_correct) >= 0.95 * len(is_correct)


def test_empty_input_returns_no_rows(spark):
    docs_df = table(spark, [])
    assert assess_quality(docs_df, fit_log_ratios(docs_df, docs_df)).isEmpty()
