"""Queries that run the corpus operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, md5, size, unhex

from gleanery.llm import (
    chat,
    decontamination,
    language,
    line_dedup,
    mixing,
    near_duplicates,
    quality,
    sharding,
    token_counts,
    warc,
)
from gleanery.llm.text import text_or_empty
from gleanery.operators.joins import lookup_join
from gleanery.operators.staging import checkpoint
from gleanery.sources.store import TableStore

CONTEXT_TOKENS = 512
SHARDS = 40
# Storage overhead per document, excluding its text.
ROW_OVERHEAD_BYTES = 16
# Source weights at the start, middle and end of training. They average 5 (decreasing), 2 (constant) and 1 (increasing).
CURRICULUM = ((7.0, 5.0, 3.0), (2.0, 2.0, 2.0), (0.25, 0.75, 2.25))
# Pages have no capture timestamp, and a fixed value keeps the archive reproducible.
CAPTURE_TIME = "1970-01-01T00:00:00Z"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `pages` or `conversations`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents that are labelled high quality and not labelled toxic."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .where("quality = 1 and not toxic <=> 1")
        .select("doc_id")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return near_duplicates.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per document, the number of words the curriculum samples and the first training step that uses it."""
    sizes = mixing.compute_document_sizes(
        read_corpus_table(spark, data_dir, "documents")
    )
    plan = mixing.plan_mix(sizes, mixing.build_round_robin_schedule(sizes, CURRICULUM))
    steps_by_doc = mixing.assign_training_steps(plan).groupBy("doc_id")
    sampled = steps_by_doc.agg(
        F.sum("size").alias("taken"), F.min("step").alias("first_step")
    )
    mixed = lookup_join(plan, sampled, ["doc_id"], []).fillna({"taken": 0})
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_step"
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are exact or near duplicates of earlier lines in the corpus."""
    deduplicated = line_dedup.dedup_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.withColumn("n_removed", size("removed_lines").cast("bigint"))


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. The third of the documents marked `held_out` is excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    vocabulary = language.read_vocabulary(
        _tokenizer_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.where(~held_out), vocabulary)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using trusted documents as the target distribution."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality.assess_quality(
        docs, quality.fit_log_ratios(docs, trusted_documents(spark, data_dir))
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document and flag context window overflows. Uses a new cache if no `cache_dir`."""
    tokenizer = token_counts.TokenizerFile.load(
        _tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(docs, tokenizer, TableStore(spark, cache_dir))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive a WARC record for each page, then restore the records and return their metadata."""
    archive = TableStore(spark, archive_dir)
    warc.archive_pages(
        read_corpus_table(spark, data_dir, "pages"), archive, data_dir, CAPTURE_TIME
    )
    return warc.restore_records(archive).select(
        warc.parse_page_id(warc.header_field("WARC-Record-ID", "record")).alias(
            "page_id"
        ),
        length("payload").cast("bigint").alias("payload_bytes"),
        col("digest").alias("payload_digest"),
        warc.header_field("WARC-Type", "record").alias("record_type"),
        warc.parse_page_id(warc.header_field("WARC-Refers-To", "record")).alias(
            "refers_to"
        ),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and co-locating identical texts where possible."""
    content = text_or_empty().cast("binary")
    metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        unhex(md5("text")).alias("digest"),
    )
    metadata = checkpoint(metadata)
    assigned = sharding.assign_shards(
        metadata.drop("digest"), sharding.build_group_edges(metadata, "digest"), SHARDS
    )
    balance_mode = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", balance_mode, "shard", "slot", grown_shard
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop conversations that are snapshots of a longer one and render the rest as ChatML with training spans."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains benchmark items, and which ones."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
