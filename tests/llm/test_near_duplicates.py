"""Tests that near-duplicate clusters match a brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from gleanery.llm import near_duplicates
from gleanery.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    with_conflicting_columns,
    brute_force_components,
    table,
    with_edge_case_rows,
    split_words,
)


def shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_near_duplicates(rows):
    roots = brute_force_components(
        {doc_id: shingles(text) for doc_id, text in rows if doc_id is not None}, 75
    )
    return [
        (doc_id, len(shingles(text)), roots.get(doc_id), roots.get(doc_id) == doc_id)
        for doc_id, text in rows
    ]


def make_near_duplicate_texts():
    """Generate exact duplicates, variants above and below the threshold, chained edits and texts sharing a prefix."""
    generator = TextGenerator()
    original = generator.text(140)
    prefix = generator.text(80)
    edit_chain = [generator.text(100)]
    for _ in range(25):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    prefixed_texts = [
        f"{prefix} {generator.text(generator.randint(8, 40))}" for _ in range(60)
    ]
    texts = (
        [original] * 80
        + [generator.edited(original, generator.randint(1, 7)) for _ in range(80)]
        + edit_chain
        + prefixed_texts
    )
    texts += [generator.edited(text, 1) for text in prefixed_texts[:10]] + [
        "p q r s t u v",
        "p q r s t u v w",
        "p q r s t u",
    ]
    generator.shuffle(texts)
    return texts


def test_clusters_match_brute_force(spark, either_size):
    rows = with_edge_case_rows(make_near_duplicate_texts())
    clusters_df = find_near_duplicates(
        with_conflicting_columns(table(spark, rows)), MinHashConfig(tile_shingles=2000)
    )
    assert_same_rows(clusters_df, brute_force_near_duplicates(rows))


def test_links_similar_documents_that_do_not_match_bucket_representative(spark):
    generator = TextGenerator(1)
    prefix = generator.text(200)
    endings = [generator.text(50) for _ in range(12)]
    rows = list(
        enumerate(
            f"{prefix} {ending}{suffix}"
            for ending in endings
            for suffix in ("", " more")
        )
    )
    # With one row per band, the shared prefix puts nearly all texts into the same few LSH buckets.
    clusters_df = find_near_duplicates(
        table(spark, rows), MinHashConfig(bands=3, band_rows=1)
    )
    assert_same_rows(
        clusters_df.select("doc_id", "component_id"),
        [(doc_id, doc_id // 2 * 2) for doc_id, _ in rows],
    )


@pytest.mark.parametrize("length", [12, 60, 1000])
def test_minhash_signatures_estimate_jaccard_similarity(length):
    generator = TextGenerator(2)
    originals = [generator.text(length) for _ in range(60)]
    texts = [
        text
        for original in originals
        for text in (original, generator.edited(original, length // 12))
    ]
    shingle_hashes, offsets = near_duplicates.shingle_sets(pa.array(texts), 5)
    signatures = near_duplicates.one_permutation_hashes(
        shingle_hashes, offsets, near_duplicates.probe_orders(240)
    )
    shingle_sets = list(map(shingles, texts))
    mean_jaccard = np.mean(
        [len(a & b) / len(a | b) for a, b in zip(shingle_sets[::2], shingle_sets[1::2])]
    )
    assert signatures.all()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        mean_jaccard, abs=0.02
    )


def test_deduplication_keeps_lowest_doc_id_and_preserves_columns(spark):
    rows = [("Same words", 7), ("same  words", 3), (None, 4), (None, 5)]
    docs_df = with_conflicting_columns(table(spark, rows, "text string, doc_id int"))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == ["text", "doc_id", *CONFLICTING_COLUMNS]
    assert_same_rows(deduplicated_df.select("doc_id"), [(3,), (4,), (5,)])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).isEmpty()
