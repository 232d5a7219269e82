"""Tests that sharding co-locates linked documents while keeping shards balanced and slots contiguous."""

import random
from collections import Counter

from pyspark.sql.functions import col

from gleanery.llm.sharding import assign_shards, shard_documents
from tests.brute_force.common import group
from tests.comparing import assert_same_rows
from tests.llm.corpora import with_conflicting_columns, table, with_edge_case_rows

LINKS_SCHEMA = "a bigint, b bigint"


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_label_propagation_reduces_edge_cut_when_shards_are_full(spark):
    rng = random.Random(0)
    links = [
        (node, node // 12 * 12 + rng.randrange(12))
        for node in range(240)
        for _ in range(4)
    ]
    assignments = assign_shards(
        spark.range(240).toDF("doc_id"),
        table(spark, links, LINKS_SCHEMA),
        4,
        max_sweeps=5,
    ).collect()
    assert_balanced_and_contiguous(assignments, 4)
    shard_by_id = {row.doc_id: row.shard for row in assignments}
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b in links) < 0.25 * len(links)


def test_duplicate_texts_are_colocated_up_to_shard_capacity(spark, either_size):
    texts = (
        ["hot"] * 60
        + [f"group {i % 6}" for i in range(18)]
        + [f"alone {i}" for i in range(80)]
    )
    rows = with_edge_case_rows(texts)
    assignments = shard_documents(
        with_conflicting_columns(table(spark, rows)), 7, [-col("doc_id")]
    ).collect()
    assert_balanced_and_contiguous(assignments, 7)
    assert_same_rows(
        [(row.doc_id, row.text, row.node) for row in assignments],
        [(*row, "extra") for row in rows],
    )
    shard_counts = {
        text: Counter(row.shard for row in text_rows)
        for text, text_rows in group(assignments, lambda row: row.text).items()
    }
    assert all(len(shard_counts[f"group {i}"]) == 1 for i in range(6))
    assert max(shard_counts["hot"].values()) >= len(rows) // 7 - 3
    for shard_rows in group(
        [row for row in assignments if row.doc_id is not None], lambda row: row.shard
    ).values():
        ids_in_slot_order = [
            row.doc_id for row in sorted(shard_rows, key=lambda row: row.slot)
        ]
        assert ids_in_slot_order == sorted(ids_in_slot_order, reverse=True)


def test_assignment_ignores_invalid_links_and_is_deterministic(spark):
    docs_df = spark.range(5).toDF("doc_id")
    assignments = assign_shards(docs_df, table(spark, [], LINKS_SCHEMA), 8).collect()
    assert_balanced_and_contiguous(assignments, 8)
    invalid_links_df = table(spark, [(1, 1), (None, 2), (3, 99)], LINKS_SCHEMA)
    assert_same_rows(
        assign_shards(docs_df.repartition(3), invalid_links_df, 8),
        map(tuple, assignments),
    )


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(table(spark, []), 3, [col("doc_id")]).isEmpty()
