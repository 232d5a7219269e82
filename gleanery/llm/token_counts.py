"""Token counting with a cache keyed by content digest and tokenizer digest.

The first pass hashes the corpus and joins the digests to the cached counts. The second pass encodes one row per
missing digest and appends the counts to the cache in a single commit. Duplicate texts are therefore encoded once,
a rerun encodes nothing, and changing the tokenizer or library never returns stale counts.
"""

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    unhex,
    xxhash64,
)

from gleanery.llm import arrays
from gleanery.llm.arrays import Batches
from gleanery.llm.text import text_or_empty
from gleanery.operators.joins import lookup_join
from gleanery.operators.staging import checkpoint, checkpoint_with_metrics
from gleanery.sources.store import TableStore

CACHE_TABLE = "token_counts"

_CHUNK_BYTES = 2**24
_ENCODE_BYTES = 2**16


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file's `content` and the `library` that loads it. Executors do not need a copy of the file."""

    library: str
    content: bytes

    @classmethod
    def load(cls, path: str) -> "TokenizerFile":
        """Load a `tokenizers` .json file or a `sentencepiece` .model file."""
        library_by_suffix = {".json": "tokenizers", ".model": "sentencepiece"}
        if Path(path).suffix not in library_by_suffix:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return cls(library_by_suffix[Path(path).suffix], Path(path).read_bytes())

    @property
    def version(self) -> str:
        """A digest of everything besides the text that affects a count: library, library version and file content."""
        return hashlib.sha256(
            f"{self.library} {metadata.version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def counter(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that counts the tokens in each text, with no added special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: _count_by_text(
                texts, lambda batch: processor.encode(batch, num_threads=1)
            )
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        count_fn = (
            _count_by_word
            if _encodes_words_independently(json.loads(self.content))
            else _count_by_text
        )
        return lambda texts: count_fn(
            texts,
            lambda batch: tokenizer.encode_batch_fast(batch, add_special_tokens=False),
        )


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache: TableStore,
    normalise: Callable[[Column], Column] = make_valid_utf8,
) -> DataFrame:
    """Return `doc_id` and the normalised text's `n_bytes` and `n_tokens` for each row of `docs` (`doc_id`, `text`).

    The default normalisation only repairs invalid UTF-8, so counts reflect the original texts. Null text is treated
    as empty. Counts depend only on each row's text, so null or duplicate ids and other columns have no effect.
    Empty input returns no rows. A commit is made only on a cache miss or when the cache is new.
    """
    texts = docs.select("doc_id", normalise(text_or_empty()).alias("text"))
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    digests = checkpoint(
        texts.select(
            "doc_id", "digest", octet_length("text").cast("bigint").alias("n_bytes")
        )
    )
    version = tokenizer.version

    def read_cache() -> DataFrame:
        return (
            cache.read(CACHE_TABLE)
            .where(col("tokenizer") == version)
            .select("digest", "n_tokens")
        )

    # Key rows by a hash of id and content, which is never null and distinguishes rows that share an id.
    row_key = xxhash64("doc_id", "digest")
    unique_digests = digests.groupBy("digest").agg(F.min(row_key).alias("row"))
    is_new_cache = CACHE_TABLE not in cache.tables
    missing = (
        unique_digests
        if is_new_cache
        else unique_digests.join(read_cache(), "digest", "anti")
    )
    missing, metrics = checkpoint_with_metrics(missing.select("row"), count=count("*"))
    if is_new_cache or metrics["count"]:
        misses = lookup_join(
            texts.withColumn("row", row_key), missing, ["row"], [], "semi"
        ).select("digest", "text")
        with cache.commit(f"{metrics['count']} counts for {version}") as commit:
            commit.append(
                CACHE_TABLE,
                _encode(misses, tokenizer)
                .distinct()
                .withColumn("tokenizer", lit(version)),
            )
    return lookup_join(digests, read_cache(), ["digest"], ["doc_id"]).select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _encode(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def encode(batches: Batches) -> Batches:
        count_fn = tokenizer.counter()
        for chunk in arrays.split_batches(batches, "text", _CHUNK_BYTES):
            yield pa.record_batch(
                {"digest": chunk["digest"], "n_tokens": count_fn(chunk["text"])}
            )

    return texts.mapInArrow(encode, "digest binary, n_tokens bigint")


def _count_by_text(texts: pa.Array, encode: Callable[[list[str]], list]) -> np.ndarray:
    counts = np.zeros(len(texts), np.int64)
    for start, stop in arrays.chunk_by_size(
        pc.binary_length(texts).to_numpy(), _ENCODE_BYTES
    ):
        counts[start:stop] = list(
            map(len, encode(texts[start:stop].to_numpy(zero_copy_only=False).tolist()))
        )
    return counts


def _count_by_word(texts: pa.Array, encode: Callable[[list[str]], list]) -> np.ndarray:
    """Split the texts wherever a space follows a visible ASCII character, and encode each distinct word once."""
    data, text_offsets = arrays.raw_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = arrays.binary_array(data, word_offsets).dictionary_encode()
    counts = _count_by_text(words.dictionary.cast(pa.string()), encode)
    return arrays.row_sums(
        counts[words.indices.to_numpy()], np.searchsorted(word_offsets, text_offsets)
    )


def _encodes_words_independently(config: dict) -> bool:
    """Return whether the tokenizer splits at the boundaries of `_count_by_word` and uses no context across them."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )
