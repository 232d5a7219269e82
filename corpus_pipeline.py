"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output and the input table directory. Its result is written as
Parquet to the shared checkpoint directory and read back, so executor loss never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
)

from gleanery.llm import decontamination, mixing, near_duplicates, quality, sharding
from gleanery.llm.queries import (
    CURRICULUM,
    SHARDS,
    read_corpus_table,
    trusted_documents,
)
from gleanery.sources.storage import scratch_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that are too short, too repetitive or too dissimilar to the trusted documents."""
    return quality.drop_low_quality(
        docs, quality.fit_log_ratios(docs, trusted_documents(spark, sf_dir))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times and sort the samples into training order."""
    sizes = mixing.compute_document_sizes(docs)
    return mixing.apply_mix_plan(
        docs,
        mixing.plan_mix(sizes, mixing.build_round_robin_schedule(sizes, CURRICULUM)),
    )


def shard_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns. Slots follow the stored row order, so each shard preserves curriculum order."""
    # Part file numbers can exceed five digits, so sort by file name length first.
    file_name = input_file_name()
    stored_order = [
        length(file_name),
        file_name,
        input_file_block_start(),
        monotonically_increasing_id(),
    ]
    return sharding.shard_documents(docs, SHARDS, stored_order)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("mixing", mix_by_curriculum),
    ("sharding", shard_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs
