"""Tests that source targets match exact water-filling and that the training order follows the schedule."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from gleanery.llm import mixing
from gleanery.llm.queries import CURRICULUM
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    with_conflicting_columns,
    table,
    with_edge_case_rows,
    split_words,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
SCHEDULE_SCHEMA = "source string, weights array<double>"


def brute_force_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, targets = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }, {}
    while True:
        level = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_targets = {
            source: 3 * sizes[source]
            for source in weights
            if level * weights[source] > 3 * sizes[source]
        }
        if not capped_targets:
            return targets | {
                source: level * weight for source, weight in weights.items()
            }
        targets |= capped_targets
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


def build_mix_plan(docs_df):
    sizes_df = mixing.compute_document_sizes(docs_df)
    return mixing.plan_mix(
        sizes_df, mixing.build_round_robin_schedule(sizes_df, CURRICULUM)
    )


def test_sampled_sizes_are_within_half_a_document_of_exact_targets(spark, either_size):
    rng = random.Random(0)
    sources = ["hot"] * 20 + ["Zeta", "alpha", "alpha", "é", "￮", "😀", "", None, None]
    texts = ["w " * rng.randint(0, 900) for _ in range(400)]
    rows = [
        (doc_id, text, sources[(doc_id or 0) % len(sources)])
        for doc_id, text in with_edge_case_rows(texts)
    ]
    rows += [(1000, None, "wordless"), (1001, "a b", "beta")]
    sizes = Counter()
    for _, text, source in set(rows):
        sizes[source] += len(split_words(text))
    plan_rows = build_mix_plan(
        with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    ).collect()
    assert len(plan_rows) == len(set(rows))
    for source, target in brute_force_targets(sizes).items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert (
            abs(sum(row.size * len(row.positions) for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        sample_counts = [len(row.positions) for row in source_rows if row.size] or [0]
        assert max(sample_counts) <= min(3, min(sample_counts) + 1)
    assert_same_rows(
        build_mix_plan(table(spark, rows[::-1], DOCUMENTS_SCHEMA).repartition(7)),
        map(tuple, plan_rows),
    )


def test_cumulative_sample_counts_follow_integrated_weights(spark):
    weight_curves = {
        "rising": [0.0, 2.0],
        "fading": [2.0, 0.0],
        "steady": [1.0],
        "late": [0.0, 0.0, 4.0],
        "off": [0.0],
    }
    integrals = {
        "rising": lambda t: t * t,
        "fading": lambda t: 2 * t - t * t,
        "steady": lambda t: t,
    }
    integrals |= {
        "late": lambda t: max(0, 2 * t - 1) ** 2,
        "off": lambda t: 0,
        "unlisted": lambda t: 0,
    }
    docs_df = table(
        spark,
        [(doc_id, "w", list(integrals)[doc_id % 6]) for doc_id in range(1200)],
        DOCUMENTS_SCHEMA,
    )
    plan_df = mixing.plan_mix(
        mixing.compute_document_sizes(docs_df),
        table(spark, weight_curves.items(), SCHEDULE_SCHEMA),
    )
    steps = mixing.assign_training_steps(plan_df).collect()
    assert [row.step for row in steps] == list(range(1, 1201))
    assert [row.position for row in steps] == sorted(row.position for row in steps)
    for progress in (0.1, 0.5, 0.75, 1):
        sample_counts = Counter(row.source for row in steps if row.position <= progress)
        assert all(
            abs(sample_counts[source] - 300 * integral(progress)) <= 0.501
            for source, integral in integrals.items()
        )
    ordered_df = mixing.apply_mix_plan(with_conflicting_columns(docs_df), plan_df)
    assert ordered_df.columns == [*docs_df.columns, *CONFLICTING_COLUMNS]
    assert [row.doc_id for row in ordered_df.collect()] == [row.doc_id for row in steps]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_yields_no_samples(spark, rows):
    assert collect_rows(build_mix_plan(table(spark, rows, DOCUMENTS_SCHEMA))) == [
        (1, None, 0, 0, 0.0, [])
    ] * len(rows)
