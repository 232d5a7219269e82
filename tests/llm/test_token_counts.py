"""Tests that token counts match the tokenizer libraries and are cached once per text and tokenizer."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import col, trim

from gleanery.llm.token_counts import CACHE_TABLE, TokenizerFile, count_tokens
from gleanery.sources.store import TableStore
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import with_conflicting_columns, table, with_edge_case_rows


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_counter(name):
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        )
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def byte_bpe():
    return TokenizerFile.load(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer(spark, name):
    rows = with_edge_case_rows(["Hello, world", "They'll  go\n\n on "])
    reference_counter = make_reference_counter(name)
    counts_df = count_tokens(
        with_conflicting_columns(table(spark, rows)),
        TokenizerFile.load(get_tokenizer_path(name)),
        TableStore(spark),
    )
    assert_same_rows(
        counts_df,
        [
            (doc_id, len((text or "").encode()), reference_counter(text or ""))
            for doc_id, text in rows
        ],
    )


def test_per_word_encoding_matches_full_text_counts(byte_bpe):
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        " ",
        "'s",
        "'",
        "ll",
        "a",
        "é",
        "7",
        "!",
        "😀",
        "<|endoftext|>",
        "\x1f",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5000)]
    assert byte_bpe.counter()(pa.array(texts)).tolist() == list(
        map(make_reference_counter("byte_bpe_50k.json"), texts)
    )


def test_only_distinct_cache_misses_are_encoded(spark, tmp_path, byte_bpe, either_size):
    def run_and_get_cache_stats(texts, tokenizer):
        count_tokens(
            table(spark, enumerate(texts)), tokenizer, TableStore(spark, tmp_path)
        )
        cache = TableStore(spark, tmp_path)
        return len(cache.batches), cache.read(CACHE_TABLE).count()

    assert run_and_get_cache_stats(["one"] * 40 + ["two", None, ""], byte_bpe) == (1, 3)
    assert run_and_get_cache_stats(["two", "one"], byte_bpe) == (1, 3)
    assert run_and_get_cache_stats(["two", "three"], byte_bpe) == (2, 4)
    assert run_and_get_cache_stats(
        ["two"], TokenizerFile(byte_bpe.library, byte_bpe.content + b"\n")
    ) == (3, 5)


def test_cache_hit_on_normalised_text_returns_cached_count(spark, byte_bpe):
    cache = TableStore(spark)
    count_tokens(table(spark, [(1, "one")]), byte_bpe, cache)
    with cache.commit("marked") as commit:
        commit.replace(
            CACHE_TABLE,
            cache.read(CACHE_TABLE).withColumn("n_tokens", col("n_tokens") + 100),
        )
    assert collect_rows(
        count_tokens(table(spark, [(2, " one ")]), byte_bpe, cache, trim)
    ) == [(2, 3, 101)]


def test_empty_input_returns_no_rows(spark, byte_bpe):
    assert count_tokens(table(spark, []), byte_bpe, TableStore(spark)).isEmpty()
