"""Tests for the predefined queries and the corpus pipeline on typical input tables."""

import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gleanery.llm import queries, sql
from tests.brute_force.common import group
from tests.comparing import assert_same_rows
from tests.llm.corpora import split_words
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.llm.test_quality import expected_quality_metrics
from tests.llm.test_sharding import assert_balanced_and_contiguous


def read_texts_by_id(data_dir, table_name):
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet")
            .select([0, 1])
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize("name", ["near_duplicate_documents", "archived_pages"])
def test_query_matches_sql_on_typical_data(spark, typical_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{typical_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(sql, name.upper()))
        result_df = getattr(queries, name)(spark, typical_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_curriculum_mix_samples_whole_documents_to_source_targets(spark, typical_dir):
    mix_rows = queries.curriculum_mix(spark, typical_dir).collect()
    word_counts = {
        doc_id: len(split_words(text))
        for doc_id, text in read_texts_by_id(typical_dir, "documents").items()
    }
    assert {row.doc_id: row.size for row in mix_rows} == word_counts
    assert all(
        row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in mix_rows
    )
    for source_rows in group(mix_rows, lambda row: row.source).values():
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )


def test_each_document_is_assigned_one_shard_slot(spark, typical_dir):
    assignments = queries.document_shards(spark, typical_dir).collect()
    assert_balanced_and_contiguous(assignments, queries.SHARDS)
    contents = {
        doc_id: text.encode()
        for doc_id, text in read_texts_by_id(typical_dir, "documents").items()
    }
    expected = [
        (doc_id, len(content) + 16, zlib.crc32(content), "rows")
        for doc_id, content in contents.items()
    ]
    assert_same_rows([row[:4] for row in assignments], expected)


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, typical_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "scratch_folder", lambda spark, purpose: str(tmp_path)
    )
    sharded_rows = corpus_pipeline.run(spark, typical_dir).collect()
    stage_outputs = [
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        output.column_names == pq.read_schema(f"{typical_dir}/documents.parquet").names
        for output in stage_outputs
    )
    filtered_ids, deduped_ids, decontaminated_ids, mixed_ids = (
        output["doc_id"].to_pylist() for output in stage_outputs
    )
    texts = read_texts_by_id(typical_dir, "documents")
    benchmark_items = read_texts_by_id(typical_dir, "benchmark").values()

    labels = read_texts_by_id(typical_dir, "labels")
    assert labels.keys() & filtered_ids == {
        doc_id
        for doc_id in labels
        if labels[doc_id] and not expected_quality_metrics(texts[doc_id])[-1]
    }
    assert set(deduped_ids) == {
        doc_id
        for doc_id, *_, is_kept in brute_force_near_duplicates(
            [(filtered_id, texts[filtered_id]) for filtered_id in filtered_ids]
        )
        if is_kept
    }
    assert set(decontaminated_ids) == {
        doc_id
        for doc_id in deduped_ids
        if not any(item in texts[doc_id] for item in benchmark_items)
    }
    assert (
        len(texts)
        > len(filtered_ids)
        > len(deduped_ids)
        > len(decontaminated_ids)
        > len(set(mixed_ids))
    )
    assert (
        set(mixed_ids) < set(decontaminated_ids)
        and 1 < max(Counter(mixed_ids).values()) <= 3
    )

    assert_balanced_and_contiguous(sharded_rows, queries.SHARDS)
    assert_same_rows(
        [(row.doc_id, row.text) for row in sharded_rows],
        [(doc_id, texts[doc_id]) for doc_id in mixed_ids],
    )
    for shard_rows in group(sharded_rows, lambda row: row.shard).values():
        curriculum_order = iter(mixed_ids)
        assert all(
            row.doc_id in curriculum_order
            for row in sorted(shard_rows, key=lambda row: row.slot)
        )
